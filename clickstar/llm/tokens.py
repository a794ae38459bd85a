"""Fast encoding of many texts with a word-level BPE tokenizer file."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


#: The tokenizer's results take many times the memory of the ids in them.
AT_ONCE = 10_000


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words seen before.

    It suits tokenizers that drop white space and never join text across it:
    there, a text's ids are those of its words in turn. It remembers at most
    ``max_words`` words; further ones are encoded anew in each batch.
    """

    def __init__(self, path: str, max_words: int = 800_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {}
        self._max_words = max_words

    def _ids(self, words: list[str]) -> list[bytes]:
        known = self._known
        new = [w for w in words if w not in known]
        fresh = {}
        for start in range(0, len(new), AT_ONCE):
            some = new[start:start + AT_ONCE]
            encoded = self._tokenizer.encode_batch_fast(some, add_special_tokens=False)
            fresh |= {w: np.array(e.ids, np.uint32).tobytes() for w, e in zip(some, encoded)}
        if len(known) + len(fresh) <= self._max_words:
            known.update(fresh)
            return [known[w] for w in words]
        return [known[w] if w in known else fresh[w] for w in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, and where each text's begin; the
        last offset is the number of ids. Null counts as empty."""
        lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = lists.flatten().dictionary_encode()
        ids = self._ids(coded.dictionary.to_pylist())
        length = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        start = np.cumsum(length) - length
        word = coded.indices.to_numpy(zero_copy_only=False)
        n = length[word]
        end = np.concatenate([[0], np.cumsum(n)])
        pool = np.frombuffer(b"".join(ids), np.uint32)
        gathered = pool[np.repeat(start[word] - end[:-1], n) + np.arange(end[-1])]
        offsets = np.asarray(lists.offsets) - lists.offsets[0].as_py()
        return gathered, end[offsets]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(path)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``max_bytes`` of text; one longer text
    is a piece of its own."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, done + max_bytes, "right")))
            yield batch.slice(start, end - start)
            start = end
