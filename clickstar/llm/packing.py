"""Packing token sequences into fixed-length windows.

Documents longer than a window are first cut into full windows; what remains of
them, and all shorter documents, are packed best fit, longest first. Each task
packs its own documents in blocks, so nothing is shuffled and memory stays
bounded.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.tokens import encoder, text_slices

SEPARATOR_ID = 1
WINDOW = 2048


class OpenWindows:
    """Open windows by remaining room. A segment tree over the room counts them,
    so the tightest window that still fits is found in logarithmic time."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(self._leaves)]

    def _change(self, room: int, by: int) -> None:
        node = room + self._leaves
        while node:
            self._count[node] += by
            node >>= 1

    def add(self, window: int, room: int) -> None:
        self._windows[room].append(window)
        self._change(room, 1)

    def tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of at least
        ``length``, and that room."""
        node = length + self._leaves
        if not self._count[node]:
            while node > 1 and (node & 1 or not self._count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._count[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._change(room, -1)
        return self._windows[room].pop(), room


def best_fit_decreasing(lengths: list[int], capacity: int) -> tuple[list[tuple[int, int]], list[int]]:
    """A window and an offset in it for each length (each at most ``capacity``),
    and how full each window is."""
    open_, filled = OpenWindows(capacity), []
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        window, room = open_.tightest(lengths[i]) or (len(filled), capacity)
        if window == len(filled):
            filled.append(0)
        placed[i] = (window, filled[window])
        filled[window] += lengths[i]
        if room > lengths[i]:
            open_.add(window, room - lengths[i])
    return placed, filled


def _power_cuts(filled: int) -> list[int]:
    """Where to cut a part-filled window so that each part's length is a power of
    two, largest first: such sequences need no padding."""
    cuts, at = [], 0
    while filled > at:
        cuts.append(at)
        at += 1 << ((filled - at).bit_length() - 1)
    return cuts


def _pack_block(pieces: list[tuple], capacity: int, max_padding: int) -> list[tuple]:
    """``pieces`` are (document, start, ids, tokens of the document). Returns
    (piece, sequence, offset) rows; a window with more than ``max_padding`` free
    places becomes several sequences, and pieces are cut where these meet."""
    placed, filled = best_fit_decreasing([len(p[2]) for p in pieces], capacity)
    starts, base = {}, 0
    for window, full in enumerate(filled):
        cuts = _power_cuts(full) if capacity - full > max_padding else [0]
        starts[window] = (base, np.array([*cuts, full]))
        base += len(cuts)
    out = []
    for (doc, start, ids, n), (window, offset) in zip(pieces, placed):
        first, cuts = starts[window]
        at = 0
        while at < len(ids):
            k = int(np.searchsorted(cuts, offset + at, "right")) - 1
            end = min(len(ids), int(cuts[k + 1]) - offset)
            out.append((doc, start + at, ids[at:end], n, first + k, offset + at - int(cuts[k])))
            at = end
    return out


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, window: int = WINDOW,
                   block_tokens: int = 4_000_000, max_padding: int = 64, with_ids: bool = False) -> DataFrame:
    """One row per packed piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset`` and, if asked for, the piece's token ``ids``.

    A document is its token ids and a closing separator; a null or empty text is
    the separator alone, and repeated rows are packed each. ``start`` counts the
    document's ids before the piece, ``offset`` the sequence's. Sequences hold at
    most ``window`` ids, documents are cut only at full windows and in the few
    windows that stay emptier than ``max_padding`` allows. ``tokenizer_path`` is
    a file every executor can read (by default ``word_bpe_49k.json`` in the
    folder named by TOKENIZER_DIR).
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
              "offset long" + ", ids array<int>" * with_ids)

    def rows(block: list[tuple], base: int, doc_type: pa.DataType) -> tuple[pa.RecordBatch, int]:
        packed = _pack_block(block, window, max_padding)
        doc, start, ids, n, sequence, offset = zip(*packed)
        columns = [pa.array(doc, doc_type), pa.array(start, pa.int64()), pa.array(map(len, ids), pa.int64()),
                   pa.array((zlib.crc32(i.astype("<u4").tobytes()) for i in ids), pa.int64()), pa.array(n, pa.int64()),
                   pa.array([base + s for s in sequence], pa.int64()), pa.array(offset, pa.int64())]
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        if with_ids:
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            columns.append(pa.ListArray.from_arrays(ends, np.concatenate(ids).astype(np.int32)))
            names.append("ids")
        return pa.RecordBatch.from_arrays(columns, names), base + max(sequence) + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        next_id = TaskContext.get().partitionId() << 33
        block, held = [], 0
        for batch in text_slices(batches, "text", 8_000_000):
            ids, offsets = encode(batch["text"])
            doc_type = batch.schema.field("doc_id").type
            for k, doc in enumerate(batch["doc_id"].to_pylist()):
                own = np.append(ids[offsets[k]:offsets[k + 1]], np.uint32(SEPARATOR_ID))
                block += [(doc, s, own[s:s + window], len(own)) for s in range(0, len(own), window)]
                held += len(own)
                if held >= block_tokens:
                    out, next_id = rows(block, next_id, doc_type)
                    yield out
                    block, held = [], 0
        if block:
            yield rows(block, next_id, doc_type)[0]

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(pack, schema)
