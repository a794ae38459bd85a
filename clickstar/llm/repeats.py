"""Removing passages that repeat an earlier passage, byte by byte.

A byte goes if it lies in a 100-byte string that also starts earlier in the
corpus. One suffix array over everything would not fit a task, so passages are
first brought together: each 100-byte window is keyed by the smallest hash among
its 32-byte pieces, its anchor, which equal windows share. Windows in a row with
the same anchor form a unit. Units that are equal throughout settle by grouping;
those that share only their anchor are searched with a suffix array, where the
previous and next smaller positions give each window's earlier matches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.llm.shingles import mixed, prefix_hashes, raw_bytes
from clickstar.llm.storage import stored
from clickstar.llm.tokens import text_slices

LENGTH = 100
PIECE = 32
PLACE = "id long, version int, start int"
#: Anchors with more different units than this are settled window by window.
MANY_UNITS = 20_000


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``id`` (rows without one come last) and ``version``, which
    tells different texts with the same id apart."""
    version = F.pmod(F.xxhash64("text"), F.lit(1 << 16)).cast("int")
    return docs.withColumns({"id": F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)), "version": version})


def _smallest_place(keys: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours, by doubling."""
    span = 1
    while 2 * span <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    return np.minimum(keys[:len(keys) - (width - span)], keys[width - span:])


def window_units(raw: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Units of all texts: ``text`` (its number), ``start`` in it, ``n`` windows,
    and the hashes ``anchor`` and ``unit``."""
    if len(raw) < LENGTH:
        none = np.zeros(0, np.int64)
        return dict.fromkeys(("text", "start", "n", "anchor", "unit"), none)
    span_hash = prefix_hashes(raw.astype(np.uint64) + np.uint64(1))
    at = np.arange(len(raw) - PIECE + 1)
    pieces = mixed(span_hash(at, at + PIECE))
    low = np.uint64((1 << 31) - 1)
    chosen = (_smallest_place(pieces & ~low | at.astype(np.uint64), LENGTH - PIECE + 1) & low).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(chosen)]
    start = np.arange(len(chosen))
    inside = np.flatnonzero(start + LENGTH <= offsets[text + 1])
    chosen, text = chosen[inside], text[inside]
    new = np.flatnonzero(np.r_[True, (np.diff(chosen) != 0) | (np.diff(text) != 0)][:len(chosen)])
    n = np.diff(np.r_[new, len(chosen)])
    first, anchor = inside[new], chosen[new]
    whole = span_hash(first, first + n - 1 + LENGTH)
    shape = ((anchor - first) * 128 + n).astype(np.uint64)
    return {"text": text[new], "start": first - offsets[text[new]], "n": n, "anchor": pieces[anchor].view(np.int64),
            "unit": mixed(whole + mixed(shape)).view(np.int64)}


def units(docs: DataFrame) -> DataFrame:
    """All units of keyed documents."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 500_000):
            u = window_units(*raw_bytes(batch["text"]))
            own = [batch[c].take(pa.array(u["text"])) for c in ("id", "version")]
            yield pa.RecordBatch.from_arrays(
                [*own, pa.array(u["start"], pa.int32()), pa.array(u["n"], pa.int32()), pa.array(u["anchor"]), pa.array(u["unit"])],
                ["id", "version", "start", "n", "anchor", "unit"])

    return docs.select("id", "version", "text").mapInArrow(find, f"{PLACE}, n int, anchor long, unit long")


def _dense(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.uint64)


def earlier_matches(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each of the increasing window ``starts``, whether its longest previous
    factor among them reaches 100 bytes."""
    padded = np.r_[data, np.zeros(2 * LENGTH, np.uint8)]
    rank = np.zeros(len(data) + LENGTH, np.uint64)
    for k in range(8):
        rank = rank << np.uint64(8) | padded[k:k + len(rank)]
    rank = _dense(rank)
    for step in (8, 16, 32):  # ranks of the next 16, 32 and 64 bytes
        rank = _dense(rank << np.uint64(32) | np.r_[rank[step:], np.zeros(step, np.uint64)])
    window = rank[starts] << np.uint64(32) | rank[starts + LENGTH - 64]
    order = np.argsort(window, kind="stable").astype(np.int64)  # suffix order, as far as 100 bytes tell
    window, n = window[order], len(order)
    found = np.zeros(n, bool)
    for step in (-1, 1):  # previous, then next smaller position in suffix order
        position = np.r_[order, -1]  # the end, also met as index -1, is smaller than all
        to = np.r_[np.arange(n) + step, n]
        to[to < 0] = n
        while (far := np.flatnonzero(position[to[:n]] > order)).size:
            to[far] = to[to[far]]
        found |= (to[:n] < n) & (window[np.minimum(to[:n], n - 1)] == window)
    out = np.zeros(n, bool)
    out[order] = found
    return out


def _unit_windows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a batch's units, the start of each window, and its unit."""
    size = batch["n"].to_numpy() + (LENGTH - 1)
    begin = np.cumsum(size) - size
    n = batch["n"].to_numpy()
    unit = np.repeat(np.arange(len(n)), n)
    window = np.arange(len(unit)) - np.repeat(np.cumsum(n) - n, n)
    return np.frombuffer(b"".join(batch["bytes"].to_pylist()), np.uint8), begin[unit] + window, unit


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of units, sorted by anchor, that repeat an earlier unit's windows."""

    def spans(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).sort_by([(c, "ascending") for c in ("id", "version", "start")])
        batch = table.combine_chunks().to_batches()[0]
        data, starts, unit = _unit_windows(batch)
        hit = np.flatnonzero(earlier_matches(data, starts))
        place = starts[hit]
        new = np.flatnonzero(np.r_[True, (np.diff(place) != 1) | (np.diff(unit[hit]) != 0)][:len(hit)])
        last = np.r_[new[1:], len(hit)] - 1 if len(hit) else new
        rows = pa.array(unit[hit[new]])
        begin = np.cumsum(batch["n"].to_numpy() + (LENGTH - 1)) - batch["n"].to_numpy() - (LENGTH - 1)
        own = lambda h: batch["start"].to_numpy()[unit[h]] + starts[h] - begin[unit[h]]
        return pa.RecordBatch.from_arrays(
            [batch["id"].take(rows), batch["version"].take(rows), pa.array(own(hit[new]), pa.int32()),
             pa.array(own(hit[last]) + LENGTH, pa.int32())], ["id", "version", "low", "high"])

    held, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor = batch["anchor"].to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(anchor)) + 1).tolist(), len(anchor)]
        begin = 0
        for a, b in zip(edges, edges[1:]):
            if size > 20_000 and (a or held and held[-1]["anchor"][-1].as_py() != anchor[0]):
                if a > begin:
                    held.append(batch.slice(begin, a - begin))
                yield spans(held)
                held, size, begin = [], 0, a
            size += b - a
        held.append(batch.slice(begin))
    if held:
        yield spans(held)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row with a hash for each single window."""
    for batch in batches:
        data, starts, unit = _unit_windows(batch)
        if len(data):
            rows, first = pa.array(unit), np.searchsorted(unit, unit)
            hashes = mixed(prefix_hashes(data.astype(np.uint64) + np.uint64(1))(starts, starts + LENGTH)).view(np.int64)
            own = batch["start"].to_numpy()[unit] + np.arange(len(unit)) - first
            yield pa.RecordBatch.from_arrays(
                [*[batch[c].take(rows) for c in ("id", "version", "anchor")], pa.array(own, pa.int32()), pa.array(hashes)],
                ["id", "version", "anchor", "start", "window"])


def _cut(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The bytes of the units at ``places``, taken from their documents."""
    wanted = places.groupBy("id", "version").agg(F.collect_list(F.struct("start", "n", "anchor", "many")).alias("units"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 4_000_000):
            raw, offsets = raw_bytes(batch["text"])
            own = batch["units"].flatten()
            doc = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch["units"]).to_numpy())
            start, n, anchor, many = own.flatten()
            low = offsets[doc] + start.to_numpy()
            high = low + n.to_numpy() + (LENGTH - 1)
            data = raw.tobytes()
            yield pa.RecordBatch.from_arrays(
                [*[batch[c].take(pa.array(doc)) for c in ("id", "version")], start, n, anchor, many,
                 pa.array([data[a:b] for a, b in zip(low.tolist(), high.tolist())], pa.binary())],
                ["id", "version", "start", "n", "anchor", "many", "bytes"])

    texts = docs.select("id", "version", "text").join(wanted, ["id", "version"])
    return texts.mapInArrow(cut, f"{PLACE}, n int, anchor long, many boolean, bytes binary")


def _is_first() -> Column:
    return F.struct("id", "version", "start") == F.col("first")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``id, version, low, high``: byte ranges of keyed documents that repeat
    earlier text. They may overlap."""
    found = units(docs)
    anchors = stored(found.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated-anchors")
    met = stored(found.join(anchors, "anchor"), "met-units")
    kinds = stored(met.groupBy("anchor", "unit").agg(F.min(F.struct("id", "version", "start")).alias("first"), F.any_value("n").alias("n")), "unit-kinds")
    end = F.col("start") + F.col("n") + F.lit(LENGTH - 1)
    copies = met.join(kinds.select("anchor", "unit", "first"), ["anchor", "unit"]).where(~_is_first())
    copies = stored(copies.select("id", "version", F.col("start").alias("low"), end.alias("high")), "copied-units")
    mixed_ = stored(kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1"), "mixed-anchors")
    places = kinds.join(mixed_, "anchor").select("first.*", "n", "anchor", (F.col("kinds") > MANY_UNITS).alias("many"))
    texts = stored(_cut(docs, places), "unit-texts")
    spans = "id long, version int, low int, high int"
    few = texts.where("not many").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_search, spans)
    windows = texts.where("many").mapInArrow(_windows, "id long, version int, anchor long, start int, window long")
    firsts = stored(windows.groupBy("anchor", "window").agg(F.min(F.struct("id", "version", "start")).alias("first")), "first-windows")
    later = windows.join(firsts, ["anchor", "window"]).where(~_is_first()).select(
        "id", "version", F.col("start").alias("low"), (F.col("start") + F.lit(LENGTH)).alias("high"))
    return copies.unionByName(few).unionByName(later)


def _kept(raw: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """What sorted ``spans`` leave of a text, and how many separate runs they cover."""
    parts, end, runs = [], 0, 0
    for s in spans:
        if s["low"] > end or not runs:
            parts.append(raw[end:s["low"]])
            runs += 1
        end = max(end, s["high"])
    return b"".join([*parts, raw[end:]]), runs


def without_repeats(docs: DataFrame, with_bytes: bool = False) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``
    and, if asked for, the ``kept`` bytes.

    Every byte goes that a 100-byte string covers which also starts earlier: in a
    document with a smaller id, or further up in the same one. A null text counts
    as empty. Rows without an id come after all others; rows that repeat an id
    and a text count as one document.
    """
    own = keyed(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    spans = stored(repeated_spans(own).groupBy("id", "version").agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("spans")), "repeated-spans")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 8_000_000):
            raws = [t.encode() for t in batch["text"].to_pylist()]
            kept = [_kept(raw, spans or []) for raw, spans in zip(raws, batch["spans"].to_pylist())]
            columns = {"doc_id": batch["doc_id"], "n_bytes": pa.array(map(len, raws), pa.int64()),
                       "n_removed": pa.array((len(r) - len(k) for r, (k, _) in zip(raws, kept)), pa.int64()),
                       "n_spans": pa.array((n for _, n in kept), pa.int64()),
                       "kept_sha256": pa.array(hashlib.sha256(k).hexdigest() for k, _ in kept)}
            if with_bytes:
                columns["kept"] = pa.array((k for k, _ in kept), pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_bytes
    return own.join(spans, ["id", "version"], "left").select("doc_id", "text", "spans").mapInArrow(finish, schema)
