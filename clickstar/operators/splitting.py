"""Setting rows apart by a key without moving them.

Whole event rows are wide, and most of them need no other row: their instant and
client, or their content, occurs once. The few that do are found with narrow rows
and noted in a bitmap that every task gets, so only they have to be shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of the bitmap in bits, whatever the number of rows. With more keys noted,
#: more rows are set apart needlessly; results don't change.
SLOTS = 1 << 25


def split_rows(rows: DataFrame, key: Column, noted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two: those whose ``key`` (a 64-bit hash) may be in the one column of
    ``noted``, and those whose key surely isn't. Rows of equal keys stay together."""
    slots = noted.select(F.pmod(F.col(noted.columns[0]), F.lit(SLOTS)).alias("slot"))
    bitmap = F.broadcast(slots.groupBy(F.expr("slot div 64").alias("_word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("_bits")))
    # The key may hash a whole row, so it is computed once, before the join.
    placed = rows.withColumn("_slot", F.pmod(key, F.lit(SLOTS)))
    found = (F.expr("_slot div 64") == F.col("_word")) & (F.getbit(F.col("_bits"), (F.col("_slot") % 64).cast("int")) == 1)
    return placed.join(bitmap, found, "left_semi").drop("_slot"), placed.join(bitmap, found, "left_anti").drop("_slot")


def distinct_rows(rows: DataFrame) -> DataFrame:
    """The distinct rows, as ``DataFrame.distinct`` gives them. Only rows whose hash
    occurs more than once are compared."""
    row_hash = F.xxhash64(*rows.columns)
    repeated = rows.groupBy(row_hash.alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    several, single = split_rows(rows, row_hash, repeated)
    return single.unionByName(several.distinct())


def rows_not_in(rows: DataFrame, others: DataFrame, row_hash: Column) -> DataFrame:
    """``rows`` that equal no row of ``others`` in all columns of ``others``, null equal
    to null. Only rows whose hash occurs on both sides are compared."""
    shared = rows.select(row_hash.alias("_hash")).join(others.select(row_hash.alias("_hash")), "_hash", "left_semi").distinct()
    maybe, new = split_rows(rows, row_hash, shared)
    held = split_rows(others, row_hash, shared)[0].distinct()
    return new.unionByName(maybe.join(held, [maybe[c].eqNullSafe(held[c]) for c in others.columns], "left_anti"))
