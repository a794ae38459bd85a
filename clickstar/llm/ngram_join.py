"""Documents that share nearly all of their word n-grams.

An exact set-similarity join by grouped prefixes. A document's n-grams are put in
one global order, rarest first; two documents can only be similar if they share
one of their first few. Documents of equal size whose first few are the same form
a group. Groups are filtered against each other, and only pairs of groups that
pass are expanded into documents and checked on full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.llm.components import components
from clickstar.llm.shingles import list_array, mixed, raw_bytes, word_hashes
from clickstar.llm.storage import stored
from clickstar.llm.tokens import text_slices

SIMILARITY = 90  # per cent of the union that two documents must share
WIDTH = 3
#: N-grams are counted by hash bucket; 2**18 counters set apart those in more
#: than about one document of a thousand.
BUCKET_BITS = 18
#: Lists with more groups than this are compared in several tasks.
BLOCK = 1000
SLICE_BYTES = 500_000


def ngrams(texts: pa.Array, width: int = WIDTH) -> Iterator[np.ndarray]:
    """63-bit hashes of each text's runs of ``width`` words, repeats included. A
    shorter text is one run; a text without words has none."""
    words, at = word_hashes(*raw_bytes(texts))
    runs = words
    for k in range(1, width):
        runs = mixed(runs[:-1] + np.uint64(k)) + words[k:] if len(runs) > 1 else runs[:0]
    runs = mixed(runs) >> np.uint64(1)
    for a, b in zip(at, at[1:]):
        if b - a >= width:
            yield runs[a:b - width + 1]
        else:
            short = np.full(min(1, b - a), b - a, np.uint64)
            for w in words[a:b]:
                short = mixed(short) ^ w
            yield short >> np.uint64(1)


def bucket_levels(docs: DataFrame) -> np.ndarray:
    """How frequent n-grams are, by hash bucket, on a logarithmic scale up to 63.
    The driver holds one number a bucket, whatever the size of the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in text_slices(batches, "text", SLICE_BYTES):
            for grams in ngrams(batch["text"]):
                np.add.at(total, (grams >> np.uint64(63 - BUCKET_BITS)).astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    levels = np.zeros(1 << BUCKET_BITS, np.uint64)
    levels[counts["bucket"].to_numpy()] = np.minimum(63, np.round(2 * np.log2(counts["n"].to_numpy() + 1)))
    return levels


def prefix_length(n: int) -> int:
    """Of ``n`` n-grams in global order, how many come first in the sense that any
    similar document has one of them."""
    return n - -(-n * SIMILARITY // 100) + 1 if n else 0


def bitmap(grams: np.ndarray) -> np.ndarray:
    """A set of n-grams as bits, about as many as it has members."""
    bits = np.zeros(1 << max(6, len(grams).bit_length()), np.uint8)
    bits[grams & np.uint64(len(bits) - 1)] = 1
    return np.packbits(bits, bitorder="little").view(np.uint64)


def surely_apart() -> Column:
    """Whether the sets of ``n_a, bits_a`` and ``n_b, bits_b`` can't be similar: each
    bit that differs stands for an n-gram of its own that only one of them has."""

    def halved(bits: str, other: str) -> Column:
        half = F.expr(f"cast(size({bits}) / 2 as int)")
        folded = F.zip_with(F.slice(bits, 1, half), F.slice(bits, half + 1, half), lambda x, y: x.bitwiseOR(y))
        return F.when(F.size(bits) > F.size(other), folded).otherwise(F.col(bits))

    differing = F.zip_with(halved("bits_a", "bits_b"), halved("bits_b", "bits_a"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(differing, F.lit(0), lambda total, n: total + n) * (100 + SIMILARITY) > (100 - SIMILARITY) * (F.col("n_a") + F.col("n_b"))


def prefixes(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, same`` (equal for equal sets), ``form`` (equal for
    equal sizes and prefixes), ``prefix`` and ``bits``."""
    levels = bucket_levels(docs)

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda a: hashlib.blake2b(a.tobytes(), digest_size=16).digest()
        for batch in text_slices(batches, "text", SLICE_BYTES):
            sets = [np.unique(g) for g in ngrams(batch["text"])]
            first = []
            for s in sets:
                rank = levels[(s >> np.uint64(63 - BUCKET_BITS)).astype(np.int64)] << np.uint64(57) | s >> np.uint64(6)
                first.append(np.sort(rank)[:prefix_length(len(s))])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, sets), pa.int64()), pa.array(map(digest, sets), pa.binary()),
                 pa.array((digest(np.append(f, np.uint64(len(s)))) for f, s in zip(first, sets)), pa.binary()), list_array(first),
                 list_array(list(map(bitmap, sets)))],
                ["doc_id", "n_shingles", "same", "form", "prefix", "bits"])

    return docs.select("doc_id", "text").mapInArrow(order, "doc_id long, n_shingles long, same binary, form binary, prefix array<long>, bits array<long>")


def full_sets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and all its ``grams``."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            sets = [np.unique(g) for g in ngrams(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], list_array(sets)], ["doc_id", "grams"])

    return docs.select("doc_id", "text").mapInArrow(whole, "doc_id long, grams array<long>")


def verified(pairs: DataFrame, texts: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose full sets are similar. Bitmaps exclude
    most others, so that few full sets have to be moved."""
    known = texts.select("doc_id", "n_shingles", "bits")
    pairs = stored(pairs.distinct().join(known.toDF("a", "n_a", "bits_a"), "a").join(known.toDF("b", "n_b", "bits_b"), "b").where(
        ~surely_apart()).select("a", "b"), "candidate-pairs")
    ends = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = stored(full_sets(docs.join(ends, "doc_id", "left_semi")), "full-sets")
    both = pairs.join(sets.toDF("a", "grams_a"), "a").join(sets.toDF("b", "grams_b"), "b")
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    return stored(both.where(100 * common >= SIMILARITY * (F.size("grams_a") + F.size("grams_b") - common)).select("a", "b"), "similar-pairs")


def can_match(n: str, position: str, m: str, other_position: str) -> Column:
    """Length filter, and positional filter for the first n-gram that two sets
    share: with all later ones in common they must reach the similarity."""
    most = F.least(F.col(n) - F.col(position), F.col(m) - F.col(other_position))
    return (100 * F.least(n, m) >= SIMILARITY * F.greatest(n, m)) & (100 * most >= SIMILARITY * (F.col(n) + F.col(m) - most))


def group_lists(groups: DataFrame) -> DataFrame:
    """``gram, form, head, n, at`` for each n-gram in the prefixes of several groups."""
    grams = groups.select("form", "head", F.col("n_shingles").alias("n"), F.posexplode("prefix").alias("at", "gram"))
    counts = stored(grams.groupBy("gram").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "gram-counts")
    return stored(grams.join(counts, "gram"), "group-lists")


def first_links(texts: DataFrame, groups: DataFrame, lists: DataFrame, docs: DataFrame) -> DataFrame:
    """Links to one document a group and one group a list. They join most copies,
    however many there are, with one pair each."""
    inside = texts.join(groups.select("form", "head"), "form").where("doc_id != head").select(F.col("head").alias("a"), F.col("doc_id").alias("b"))
    # The group with the fewest rare n-grams before this one is most like the rest.
    centre = lists.groupBy("gram").agg(F.min(F.struct("at", "head", "n")).alias("centre"))
    met = lists.join(centre, "gram").select("head", "n", "at", F.col("centre.head").alias("a"), F.col("centre.n").alias("m"), F.col("centre.at").alias("q"))
    between = met.where((F.col("head") != F.col("a")) & can_match("n", "at", "m", "q")).select("a", F.col("head").alias("b"))
    return verified(inside.union(between), texts, docs)


def open_group_pairs(lists: DataFrame, spans: DataFrame) -> DataFrame:
    """Pairs ``form, other`` of groups that may hold similar documents not yet
    connected. ``spans`` has each group's smallest and largest component. Long lists
    are dealt out over tasks."""
    held = lists.join(spans, "form")
    mixed_ = held.groupBy("gram").agg(F.min("low").alias("least"), F.max("high").alias("most")).where("least < most").select("gram")
    left = stored(held.join(mixed_, "gram").withColumn("parts", F.ceil(F.col("size") / BLOCK).cast("int")), "open-lists")
    right = left.select("gram", *[F.col(c).alias(f"{c}_b") for c in ("form", "head", "n", "at", "low", "high")],
                        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    dealt = left.withColumn("part", F.pmod(F.xxhash64("form"), "parts").cast("int"))
    connected = (F.col("low") == F.col("high")) & (F.col("low_b") == F.col("high_b")) & (F.col("low") == F.col("low_b"))
    pairs = dealt.join(right, ["gram", "part"]).where((F.col("head") < F.col("head_b")) & ~connected & can_match("n", "at", "n_b", "at_b"))
    alone = spans.where("low < high").select("form", F.col("form").alias("other"))
    return pairs.select("form", F.col("form_b").alias("other")).distinct().union(alone)


def similar_documents(texts: DataFrame, docs: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all similar ones of ``texts``."""
    groups = stored(texts.groupBy("form").agg(F.min("doc_id").alias("head"), F.any_value("n_shingles").alias("n_shingles"),
                                              F.any_value("prefix").alias("prefix")), "prefix-groups")
    lists = group_lists(groups)
    links = first_links(texts, groups, lists, docs)
    found = components(links).toDF("doc_id", "component")
    members = stored(texts.select("form", "doc_id").join(found, "doc_id", "left").select(
        "form", "doc_id", F.coalesce("component", "doc_id").alias("component")), "group-members")
    spans = members.groupBy("form").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    expanded = open_group_pairs(lists, spans).join(members, "form").join(
        members.select(F.col("form").alias("other"), F.col("doc_id").alias("b"), F.col("component").alias("component_b")), "other")
    apart = expanded.where("component != component_b and (form != other or doc_id < b)").select(
        F.least("doc_id", "b").alias("a"), F.greatest("doc_id", "b").alias("b"))
    return links.unionByName(verified(apart, texts, docs))


def ngram_classes(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Documents are linked when their sets of three-word n-grams share at least 90%
    of their union; ``component_id`` is the smallest id that links lead to. Null
    texts and texts without words link to nothing. Rows that repeat an id count
    as one document. A row without an id can't be linked; its component is null.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    all_ = stored(prefixes(docs), "prefixes")
    known = all_.where("doc_id is not null and n_shingles > 0")
    texts = stored(known.groupBy("same").agg(F.min("doc_id").alias("doc_id"), *[F.any_value(c).alias(c) for c in ("n_shingles", "form", "prefix", "bits")]),
                   "distinct-texts")
    # The smallest different sets that can be similar have n and n + 1 n-grams.
    smallest = -(-SIMILARITY // (100 - SIMILARITY))
    found = components(similar_documents(texts.where(F.col("n_shingles") >= smallest), docs)).toDF("doc_id", "component_id")
    named = stored(texts.select("same", "doc_id").join(found, "doc_id", "left").select(
        "same", F.coalesce("component_id", "doc_id").alias("component_id")), "text-components")
    linked = known.join(named, "same").select("doc_id", "n_shingles", "component_id")
    alone = all_.where("doc_id is null or n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone)
