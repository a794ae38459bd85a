"""Hashes of word shingles, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa

WIDTH = 5

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
#: A-Z in lower case, all bytes from 1 on so that leading zero bytes count too.
_FOLD = np.array([b + 33 if 65 <= b <= 90 else b + 1 for b in range(256)], np.uint64)
_SPACE = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(n: int, base: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def prefix_hashes(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives the hashes of many spans of ``values``, from their
    starts and ends; equal spans have equal hashes wherever they lie."""
    n = len(values)
    size = 1 << max(20, n.bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(size, _BASE)[:n])])
    back = _powers(size, pow(_BASE, -1, 1 << 64))
    return lambda start, end: (sums[end] - sums[start]) * back[start]


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and each text's offsets. Null
    counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word between ASCII white space, A-Z in lower case, and
    where each text's words begin."""
    n = len(raw)
    word = np.zeros(n + 2, bool)
    word[1:-1] = ~_SPACE[raw]
    first = word[1:-1].copy()
    first[1:] &= ~word[1:-2]
    heads = offsets[:-1][np.diff(offsets) > 0]
    first[heads] = word[1:-1][heads]  # a word ends where its text ends
    start = np.flatnonzero(first)
    last = word[1:-1] & ~word[2:]
    last[offsets[1:][np.diff(offsets) > 0] - 1] = word[1:-1][offsets[1:][np.diff(offsets) > 0] - 1]
    end = np.flatnonzero(last) + 1
    return mixed(prefix_hashes(_FOLD[raw])(start, end)), np.searchsorted(start, offsets)


def text_shingles(words: np.ndarray) -> np.ndarray:
    """A hash for each run of five words, whatever text they are from."""
    runs = words.copy()
    for k in range(1, WIDTH):
        runs = mixed(runs[:-1] + np.uint64(k)) + words[k:] if len(runs) > 1 else runs[:0]
    return mixed(runs)


def list_array(arrays: list[np.ndarray]) -> pa.Array:
    """Hashes as an Arrow array of lists of signed numbers."""
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's five-word shingles. A shorter
    text is one shingle; a text without words has none. Hashes have 63 bits, so
    they keep their order as signed numbers."""
    words, at = word_hashes(*raw_bytes(texts))
    runs = text_shingles(words) >> np.uint64(1)
    sets = []
    for a, b in zip(at, at[1:]):
        if b - a >= WIDTH:
            sets.append(np.unique(runs[a:b - WIDTH + 1]))
        else:
            short = np.uint64(b - a)
            for w in words[a:b]:
                short = mixed(np.array([short], np.uint64))[0] ^ w
            sets.append(np.array([short] if b > a else [], np.uint64) >> np.uint64(1))
    return sets
