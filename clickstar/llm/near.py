"""Near-duplicate documents by MinHash.

One hash function maps a document's word shingles to numbers; the smallest of
them are its sketch. Documents that are alike share most of their sketch, so
inverted lists of sketch values bring candidates together, the sketch of a
pair's union estimates their similarity, and the full sets confirm it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.llm.components import components
from clickstar.llm.shingles import list_array, shingle_sets
from clickstar.llm.storage import stored
from clickstar.llm.tokens import text_slices

SIMILARITY = 75  # per cent of the union that two documents must share
SKETCH = 32
#: Of 32 sketch values, similar documents share 24 on average and fewer than 12
#: in about one pair of a million.
SURELY_SHARED = 12
#: Lists with more members left than this are not compared pair by pair.
FEW = 32


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, same`` (equal for equal shingle sets) and ``sketch``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 500_000):
            sets = shingle_sets(batch["text"])
            same = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, sets), pa.int64()), pa.array(same, pa.binary()),
                 list_array([s[:SKETCH] for s in sets])], ["doc_id", "n_shingles", "same", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, same binary, sketch array<long>")


def full_sets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and all its ``shingles``."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 500_000):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], list_array(shingle_sets(batch["text"]))], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(whole, "doc_id long, shingles array<long>")


def needed(n_shingles: Column) -> Column:
    """How many sketch values a document shares with any similar one. Sets of up
    to 24 shingles and all sets similar to them are sketched whole."""
    return F.when(n_shingles <= SKETCH * SIMILARITY // 100, F.ceil(n_shingles * SIMILARITY / 100)).otherwise(SURELY_SHARED)


def inverted_lists(texts: DataFrame) -> DataFrame:
    """``value, doc_id, n, common``: sketch values in several documents, without
    each document's most frequent ones; ``common`` tells how widespread all values
    of the document are. Documents that share ``needed`` values still
    share one of the rest, and very common passages bring nobody together."""
    values = texts.select("doc_id", F.col("n_shingles").alias("n"), F.explode("sketch").alias("value"))
    counts = stored(values.groupBy("value").agg(F.count(F.lit(1)).alias("times")).where("times > 1"), "sketch-counts")
    rarest_last = Window.partitionBy("doc_id").orderBy(F.desc("times"), F.desc("value"))
    ranked = values.join(counts, "value").withColumns({
        "rank": F.row_number().over(rarest_last), "common": F.sum("times").over(Window.partitionBy("doc_id"))})
    return stored(ranked.where(F.col("rank") >= needed(F.col("n"))).select("value", "doc_id", "n", "common"), "inverted-lists")


def _alike_in_size(n: str, m: str) -> Column:
    return F.least(n, m) * 100 >= F.greatest(n, m) * SIMILARITY


def confirmed(pairs: DataFrame, texts: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a, b``) that are similar: first by the estimate from
    the union's sketch, then exactly, on the full sets of the documents left."""
    sketch = lambda end: texts.select(F.col("doc_id").alias(end), F.col("sketch").alias(f"sketch_{end}"), F.col("n_shingles").alias(f"n_{end}"))
    both = pairs.join(sketch("a"), "a").join(sketch("b"), "b")
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    shared = F.size(F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b")))
    likely = stored(both.where(shared >= F.least(needed(F.col("n_a")), needed(F.col("n_b")))).select("a", "b"), "likely-pairs")
    ends = likely.select(F.col("a").alias("doc_id")).union(likely.select("b")).distinct()
    sets = stored(full_sets(docs.join(ends, "doc_id", "left_semi")), "full-sets")
    whole = likely.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return stored(whole.where(100 * common >= SIMILARITY * (F.size("set_a") + F.size("set_b") - common)).select("a", "b"), "similar-pairs")


def _reaches(common: Column, total: Column) -> Column:
    """Whether two sets with ``total`` members, counted apart, are similar."""
    return 100 * common >= SIMILARITY * (total - common)


def compared_with_base(lists: DataFrame, docs: DataFrame) -> DataFrame:
    """One text, the ``base``, is chosen for each of the long ``lists``: the one
    that its members met most often at the head of lists. Returns for each base and
    member what the member has ``outside`` the base, how many shingles it has
    ``inside``, the base's size ``m``, and whether both are similar (``near``)."""
    most = lambda key: F.max(F.struct("count", (-F.col(key)).alias("low")))
    usual = lists.groupBy("doc_id", "a").count().groupBy("doc_id").agg(most("a").alias("top")).select("doc_id", (-F.col("top.low")).alias("base"))
    chosen = lists.join(usual, "doc_id").groupBy("value", "base").count().groupBy("value").agg(most("base").alias("top"))
    family = stored(lists.join(chosen, "value").select((-F.col("top.low")).alias("base"), "doc_id", "n", "group").distinct(), "families")
    ends = family.select("doc_id").union(family.select("base")).distinct()
    sets = stored(full_sets(docs.join(ends, "doc_id", "left_semi")), "family-sets")
    both = family.join(sets, "doc_id").join(sets.toDF("base", "whole"), "base").select(
        "base", "doc_id", "n", "group", F.size("whole").alias("m"), F.array_except("shingles", "whole").alias("outside"))
    inside = F.col("n") - F.size("outside")
    return stored(both.withColumns({"inside": inside, "near": _reaches(inside, F.col("n") + F.col("m"))}), "compared-with-base")


def family_pairs(compared: DataFrame) -> DataFrame:
    """Pairs ``a, b`` that may be similar though not both are similar to their base.

    Either they share a shingle outside the base, which copies edited apart
    rarely do; or all they share is inside it, and each has enough there. The
    second kind needs a text smaller than the base."""
    other = lambda df: df.toDF(*[c if c in ("base", "shingle") else f"{c}_b" for c in df.columns])
    apart = (F.col("group") != F.col("group_b")) & ~(F.col("near") & F.col("near_b")) & _alike_in_size("n", "n_b")
    need = F.greatest(F.lit(1), F.ceil(F.col("n") * SIMILARITY / 100) - F.col("inside"))
    tokens = compared.select("base", "doc_id", "n", "group", "near", need.alias("need"), F.explode("outside").alias("shingle"))
    counts = stored(tokens.groupBy("base", "shingle").agg(F.count(F.lit(1)).alias("times")).where("times > 1"), "outside-counts")
    rarest_last = Window.partitionBy("base", "doc_id").orderBy(F.desc("times"), F.desc("shingle"))
    ranked = tokens.join(counts, ["base", "shingle"]).withColumn("rank", F.row_number().over(rarest_last))
    lists = stored(ranked.where("rank >= need").select("base", "shingle", "doc_id", "n", "group", "near"), "outside-lists")
    outside = lists.join(other(lists), ["base", "shingle"]).where(apart & (F.col("doc_id") < F.col("doc_id_b")))
    close = compared.where(100 * F.col("inside") >= SIMILARITY * F.col("n")).drop("outside")
    inside = close.where("not near").join(other(close.where("n < m")), "base").where(
        apart & _reaches(F.least("inside", "inside_b"), F.col("n") + F.col("n_b")))
    ends = [F.least("doc_id", "doc_id_b").alias("a"), F.greatest("doc_id", "doc_id_b").alias("b")]
    return outside.select(*ends).union(inside.select(*ends)).distinct()


def similar_links(texts: DataFrame, docs: DataFrame) -> DataFrame:
    """Links that connect all similar texts. Every list's members are first
    compared with the one whose sketch is most widespread: in a group of edited
    copies, that is often the text the others were made from. One pair a member thus
    joins most groups. Members still in different groups are compared with each
    other in short lists, and by what sets them apart from one text in long ones."""
    lists = inverted_lists(texts)
    heads = stored(lists.groupBy("value").agg(F.max(F.struct("common", (-F.col("doc_id")).alias("low"), "n")).alias("head"), F.count(F.lit(1)).alias("size"))
                   .where("size > 1").select("value", (-F.col("head.low")).alias("a"), F.col("head.n").alias("m")), "list-heads")
    stars = lists.join(heads, "value").where(_alike_in_size("n", "m") & (F.col("doc_id") != F.col("a")))
    near = confirmed(stars.select("a", F.col("doc_id").alias("b")).distinct(), texts, docs)
    group = components(near).toDF("doc_id", "group")
    members = lists.drop("common").join(heads, "value").join(group, "doc_id", "left").select(
        "value", "doc_id", "n", F.coalesce("group", "doc_id").alias("group"), "a")
    members = stored(members, "list-members")
    mixed = members.groupBy("value").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count(F.lit(1)).alias("size")).where("low < high")
    open_ = stored(members.join(mixed.select("value", "size"), "value").where("doc_id != a"), "open-lists")
    short = open_.where(F.col("size") <= FEW).drop("size", "a")
    other = short.select("value", F.col("doc_id").alias("b"), F.col("n").alias("m"), F.col("group").alias("group_b"))
    across = short.join(other, "value").where((F.col("group") != F.col("group_b")) & (F.col("doc_id") < F.col("b")) & _alike_in_size("n", "m"))
    compared = compared_with_base(open_.where(F.col("size") > FEW), docs)
    pairs = across.select(F.col("doc_id").alias("a"), "b").union(family_pairs(compared)).distinct()
    to_base = compared.where("near and doc_id != base").select(F.col("base").alias("a"), F.col("doc_id").alias("b"))
    return near.unionByName(to_base).unionByName(confirmed(pairs, texts, docs))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their sets of five-word shingles share at least 75%
    of their union; ``component_id`` is the smallest id that links lead to. Null
    texts and texts without words link to nothing. Rows that repeat an id count
    as one document: they are kept or dropped together. A row without an id
    can't be linked and is kept.
    """
    all_ = stored(sketches(docs.withColumn("doc_id", F.col("doc_id").cast("long"))), "sketches")
    known = all_.where("doc_id is not null and n_shingles > 0")
    texts = stored(known.groupBy("same").agg(F.min("doc_id").alias("doc_id"), F.any_value("n_shingles").alias("n_shingles"),
                                             F.any_value("sketch").alias("sketch")), "distinct-texts")
    group = components(similar_links(texts, docs)).toDF("doc_id", "component_id")
    named = stored(texts.select("same", "doc_id").join(group, "doc_id", "left").select(
        "same", F.coalesce("component_id", "doc_id").alias("component_id")), "text-components")
    linked = known.join(named, "same").select("doc_id", "n_shingles", "component_id")
    alone = all_.where("doc_id is null or n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates of an earlier document."""
    dropped = stored(near_duplicates(docs).where("not kept").select("doc_id").distinct(), "near-duplicates")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
