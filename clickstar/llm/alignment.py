"""How the tokens of two tokenizers correspond.

Both tokenizers cut the same bytes. Where tokens of both end at the same byte, the
text falls into groups of tokens that stand for each other. The common ends are
found by divide and conquer; a stretch without one is a group. Tokens whose bytes
overlap are linked, and the corpus counts how often each two ids are.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.llm.storage import stored
from clickstar.llm.tokens import text_slices

#: Neither tokenizer has a token that crosses a single space between two words, so
#: texts are cut there and each different piece is encoded once a batch.
WORD_END = re.compile(r"(?<=\S) (?=\S)")
#: Id pairs that hold at least this part of all links are at most as many as its
#: inverse. They are looked up where the documents are; only others are joined.
FREQUENT = 1 / 100_000
SLICE_BYTES = 4_000_000


def byte_level_alphabet() -> dict[str, int]:
    """The character that a byte-level vocabulary writes for each byte: printable
    Latin-1 stands for itself, the rest for the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenizerPair:
    """A byte-level BPE and a sentence-piece tokenizer, and the bytes of their tokens."""

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._bytes = Tokenizer.from_file(byte_path)
        self._bytes.encode_special_tokens = True
        self._pieces = SentencePieceProcessor(model_file=piece_path)
        alphabet = byte_level_alphabet()
        vocabulary = self._bytes.get_vocab()
        self.spelled_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.spelled_a[i] = bytes(alphabet[c] for c in token) if all(c in alphabet for c in token) else token.encode()
        model = self._pieces
        self.spelled_b = [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
                          else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]

        self.length_a, self.length_b = (np.array(list(map(len, s)), np.int64) for s in (self.spelled_a, self.spelled_b))
        #: Each id followed by a comma, a bar and a semicolon.
        self.written = np.array([[f"{i}{mark}" for mark in ",|;"] for i in range(max(len(self.spelled_a), len(self.spelled_b)))], object)

    def encode(self, words: list[str], at_once: int = 20_000) -> tuple[list[list[int]], list[list[int]]]:
        """Both tokenizers' ids for each of ``words`` after a space."""
        first = []
        for start in range(0, len(words), at_once):
            some = [" " + w for w in words[start:start + at_once]]
            first += [e.ids for e in self._bytes.encode_batch_fast(some, add_special_tokens=False)]
        return first, self._pieces.encode(words, num_threads=1)


@lru_cache(maxsize=1)
def tokenizer_pair(byte_path: str, piece_path: str) -> TokenizerPair:
    """One pair for all tasks of a Python worker."""
    return TokenizerPair(byte_path, piece_path)


def common_ends(a: np.ndarray, b: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of the ascending ends ``a`` are also in ``b``; those at the positions
    ``known`` are.

    What lies between known ends is open. Each open stretch is searched from its
    middle outwards, one bisection in ``b`` at a time and all stretches at once. A
    common end divides its stretch in two, which are searched in turn; a stretch
    that has none is done.
    """
    common = np.zeros(len(a), bool)
    common[known] = True
    low, high = np.append(0, known + 1)[:-1], known
    tried = np.zeros(len(known), np.int64)
    while len(low):
        left = tried < high - low
        low, high, tried = low[left], high[left], tried[left]
        at = (low + high) // 2 + np.where(tried % 2, -1, 1) * ((tried + 1) // 2)
        hit = b[np.searchsorted(b, a[at])] == a[at]
        cut, miss = at[hit], ~hit
        common[cut] = True
        low, high = np.concatenate([low[miss], low[hit], cut + 1]), np.concatenate([high[miss], cut, high[hit]])
        tried = np.concatenate([tried[miss] + 1, np.zeros(2 * len(cut), np.int64)])
    return common


class AlignedWords:
    """Groups and links within each of a list of words. ``groups`` has a word's as
    ``a1,a2|b1;a3|b2,b3;``."""

    def __init__(self, words: list[str], pair: TokenizerPair):
        a, b = pair.encode(words)
        self.same = np.ones(len(words), bool)
        for k, word in enumerate(words):
            spelled = b" " + word.encode()
            if b"".join(map(pair.spelled_a.__getitem__, a[k])) != spelled or b"".join(map(pair.spelled_b.__getitem__, b[k])) != spelled:
                self.same[k], a[k], b[k] = False, [], []
        self.n_a, self.n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (a, b))
        ids_a, ids_b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a, b))
        ends_a, ends_b = np.cumsum(pair.length_a[ids_a]), np.cumsum(pair.length_b[ids_b])
        last_a, last_b = np.cumsum(self.n_a), np.cumsum(self.n_b)
        # Between two ends of any token, one token of each tokenizer overlap.
        ends = np.union1d(ends_a, ends_b)
        self.links = ids_a[np.searchsorted(ends_a, ends)] << 32 | ids_b[np.searchsorted(ends_b, ends)]
        self.link_start = np.append(0, np.searchsorted(ends, np.append(0, ends_a)[last_a], "right"))
        cut_a = common_ends(ends_a, ends_b, last_a[self.n_a > 0] - 1)
        cut_b = np.zeros(len(ends_b), bool)
        cut_b[np.searchsorted(ends_b, ends_a[cut_a])] = True
        self.n_groups = np.diff(np.append(0, np.cumsum(cut_a))[np.append(0, last_a)])
        # Each group's ids of one tokenizer, then those of the other.
        before_a, before_b = np.append(0, np.flatnonzero(cut_a) + 1), np.append(0, np.flatnonzero(cut_b) + 1)
        written = np.empty(len(ids_a) + len(ids_b), object)
        written[np.arange(len(ids_a)) + before_b[np.cumsum(cut_a) - cut_a]] = pair.written[ids_a, np.where(cut_a, 1, 0)]
        written[np.arange(len(ids_b)) + before_a[np.cumsum(cut_b) - cut_b + 1]] = pair.written[ids_b, np.where(cut_b, 2, 0)]
        parts, at = written.tolist(), np.append(0, last_a + last_b).tolist()
        self.groups = ["".join(parts[i:j]) for i, j in zip(at, at[1:])]


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers from each start on, one range after another."""
    ends = np.cumsum(length)
    return np.repeat(start - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)


def aligned_texts(texts: list[str | None], pair: TokenizerPair) -> dict[str, pa.Array]:
    """Columns ``n_a, n_b, n_groups, n_links, groups, links`` for a batch of texts."""
    index: dict[str, int] = {}
    codes = [[index.setdefault(w, len(index)) for w in WORD_END.split(text)] if text else [] for text in texts]
    words = AlignedWords(list(index), pair)
    codes = [c if words.same[c].all() else [] for c in codes]
    groups = ["".join(map(words.groups.__getitem__, c))[:-1] for c in codes]
    doc = np.repeat(np.arange(len(texts)), list(map(len, codes)))
    flat = np.fromiter(chain.from_iterable(codes), np.int64)

    def total(of_word: np.ndarray) -> pa.Array:
        sums = np.zeros(len(texts), np.int64)
        np.add.at(sums, doc, of_word[flat])
        return pa.array(sums)

    n_links = np.diff(words.link_start)
    kinds, kind = np.unique(words.links, return_inverse=True)
    kind = kind[_ranges(words.link_start[flat], n_links[flat])]
    held, times = np.unique(np.repeat(doc, n_links[flat]) * max(1, len(kinds)) + kind, return_counts=True)
    owner, kind = np.divmod(held, max(1, len(kinds)))
    links = pa.StructArray.from_arrays([pa.array(kinds[kind]), pa.array(times)], ["pair", "times"])
    offsets = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32))
    return {"n_a": total(words.n_a), "n_b": total(words.n_b), "n_groups": total(words.n_groups), "n_links": total(n_links),
            "groups": pa.array(groups, pa.large_string()).cast(pa.string()), "links": pa.ListArray.from_arrays(offsets, links)}


def align_tokens(docs: DataFrame, byte_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """One row per document: ``doc_id, n_a, n_b, n_groups, n_links, groups, links``.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``; ``links`` lists each different pair of
    linked ids (``a << 32 | b``) and its ``times``. A text that is null or empty, or
    that a tokenizer doesn't give back byte for byte, has no tokens: zeros, an
    empty text and an empty list. Repeated rows are aligned each. The tokenizer
    files must be readable by every executor; by default they are
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder named by
    TOKENIZER_DIR.
    """
    byte_path = byte_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    piece_path = piece_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(byte_path, piece_path)
        for batch in text_slices(batches, "text", SLICE_BYTES):
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"]} | aligned_texts(batch["text"].to_pylist(), pair))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        align, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<pair:long,times:long>>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, count, best`` for each pair of ids that is linked anywhere: how many
    links hold it, and whether no other pair with its second id has more."""
    link = aligned.select(F.explode("links").alias("link")).select("link.pair", "link.times")
    counts = link.groupBy("pair").agg(F.sum("times").alias("count"))
    most = F.max("count").over(Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF)))
    return counts.select("pair", "count", (F.col("count") == most).alias("best"))


def link_sums(aligned: DataFrame) -> DataFrame:
    """``row, n_best, count_sum`` for rows of ``aligned`` (with a ``row`` number)
    that have links: how many are their second id's most frequent, and the sum of
    all links' counts."""
    counts = stored(pair_counts(aligned), "pair-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    often = counts.where(F.col("count") >= total * FREQUENT).orderBy("pair").toArrow()
    pairs, count, best = (often[c].to_numpy() for c in ("pair", "count", "best"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch["links"].flatten()
            pair, times = (links.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            row = np.repeat(np.arange(batch.num_rows), np.diff(np.asarray(batch["links"].offsets)))
            at = np.minimum(np.searchsorted(pairs, pair), max(0, len(pairs) - 1))
            known = pairs[at] == pair if len(pairs) else np.zeros(len(pair), bool)
            sums = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(sums[0], row[known], times[known] * best[at[known]])
            np.add.at(sums[1], row[known], times[known] * count[at[known]])
            ends = np.searchsorted(row[~known], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "row": batch["row"], "n_best": pa.array(sums[0]), "count_sum": pa.array(sums[1]),
                "rest": pa.ListArray.from_arrays(ends, links.filter(pa.array(~known)))})

    looked_up = stored(aligned.select("row", "links").mapInArrow(
        look_up, "row long, n_best long, count_sum long, rest array<struct<pair:long,times:long>>"), "link-sums")
    rare = looked_up.select("row", F.explode("rest").alias("link")).select("row", "link.pair", "link.times").join(counts, "pair")
    summed = rare.select("row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("times") * F.col("count")).alias("count_sum"))
    return looked_up.select("row", "n_best", "count_sum").unionByName(summed).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def alignment_report(docs: DataFrame, **paths) -> DataFrame:
    """One row per document: the counts of :func:`align_tokens`, the groups' SHA-256
    (empty without tokens), and how common the document's links are (``n_best``,
    ``count_sum``)."""
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stored(align_tokens(docs, **paths).withColumns({"row": F.monotonically_increasing_id(), "groups_sha256": digest}).drop("groups"), "aligned")
    return aligned.drop("links").join(link_sums(aligned), "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
