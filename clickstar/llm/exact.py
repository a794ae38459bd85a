"""Exact deduplication of whole texts.

Most texts of a corpus occur once. A counting Bloom filter over text hashes
finds the rows that may have a twin; only those are grouped, and all other rows
pass straight through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.llm.storage import stored

WHITE_RUN = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_RUN, " ")


def _filter_cells(hashes: DataFrame, words: int) -> DataFrame:
    """``hashes`` with its place in the filter: one 64-bit word of ``words`` and
    two different bits inside it."""
    spread = F.xxhash64("sha", F.lit(1))
    first = F.pmod(spread, F.lit(64))
    second = F.pmod(first + 1 + F.pmod(F.shiftrightunsigned(spread, 8), F.lit(63)), F.lit(64))
    return hashes.select("*", F.pmod(F.xxhash64("sha"), F.lit(words)).alias("word"),
                         first.cast("int").alias("bit1"), second.cast("int").alias("bit2"))


def possibly_repeated(hashes: DataFrame, bits_per_row: int = 16) -> tuple[DataFrame, DataFrame]:
    """Split rows with a binary column ``sha`` into those whose value may occur
    more than once and those whose value certainly occurs once.

    The first pass counts hits for each bit of the filter and keeps the bits hit
    at least twice; the second tests both bits of each row. A repeated value
    always passes; about one unique value in a hundred does too. The filter
    grows with the rows and is broadcast only while Spark finds it small enough.
    """
    words = max(1, hashes.count() * bits_per_row // 64)
    placed = _filter_cells(hashes, words)
    hits = placed.select("word", F.explode(F.array("bit1", "bit2")).alias("bit")).groupBy("word", "bit").count()
    bits = hits.where("count > 1").groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    bits = stored(bits, "repeat-filter")
    mask = F.expr("shiftleft(1L, bit1) | shiftleft(1L, bit2)")
    tested = placed.join(bits, "word", "left").withColumn(
        "maybe", F.coalesce(F.col("bits").bitwiseAND(mask) == mask, F.lit(False)))
    return tested.where("maybe").select(*hashes.columns), tested.where("not maybe").select(*hashes.columns)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they match after white-space normalisation; null counts
    as empty. Of equal texts the row with the smallest id stays; a null id comes
    last, and among rows that repeat an id exactly one stays. An empty table
    gives an empty result; other columns are ignored.
    """
    rows = stored(docs.select(F.col(id_col).alias("doc_id"),
                              F.unhex(F.sha2(normalised(F.col(text_col)), 256)).alias("sha"),
                              F.monotonically_increasing_id().alias("row")), "text-hashes")
    maybe, unique = possibly_repeated(rows)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    groups = stored(maybe.groupBy("sha").agg(first.alias("first"), F.count(F.lit(1)).alias("group_size"))
                    .where("group_size > 1"), "copy-groups")
    sha = F.lower(F.hex("sha")).alias("text_sha256")
    alone = (F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    grouped = maybe.join(groups, "sha", "left").select(
        "doc_id",
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"), sha)
    return grouped.unionByName(unique.select("doc_id", *alone, sha))
