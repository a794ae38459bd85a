"""Mixing sources to target weights.

Every document has a fixed place on a hash line. For each source, the mix takes
all documents as many whole times as the target allows, plus those below a
threshold once more. Histograms of words by hash bucket locate the thresholds:
only the bucket in which the budget runs out is divided further, so nothing is
sorted. A smaller budget always takes a subset of what a larger one takes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.llm.storage import local_table, stored

WORD = r"[^\x20\x09-\x0D]+"
HASH_BITS, BUCKET_BITS = 60, 10


def n_words(text: Column) -> Column:
    """Words of a text between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_shares(sizes: Sequence[int], weights: Sequence[float], cap: float) -> list[float]:
    """Share the sum of ``sizes`` by weight, none above ``cap`` times its own
    size; what a capped source can't take is shared again among the rest."""
    targets, open_ = [0.0] * len(sizes), {i for i, s in enumerate(sizes) if s > 0}
    left = float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] >= cap * sizes[i]]
        for i in full or open_:
            targets[i] = cap * sizes[i] if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= set(full)
    return targets


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with the columns the mix works on: ``mix_size`` in words,
    ``mix_source`` (a null source has a value of its own) and ``mix_hash``."""
    place = F.shiftrightunsigned(F.xxhash64(id_col, text_col), 64 - HASH_BITS)
    return docs.withColumns({
        "mix_size": n_words(F.col(text_col)),
        "mix_source": F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")),
        "mix_hash": place})


def mixing_plan(sized: DataFrame, weights: Sequence[float] = (1, 2, 3), share: float = 1.0, cap: float = 3.0) -> DataFrame:
    """How often to take which documents: one row per source with its size,
    target, whole copies and the hash threshold below which one more is taken.

    ``sized`` has the columns of :func:`measured`. Sources in code-point order,
    null last, get the weights in turn. The driver holds one row per source.
    """
    spark = sized.sparkSession
    totals = sorted(sized.groupBy("mix_source").agg(F.sum("mix_size").alias("size")).collect(),
                    key=lambda r: (r["mix_source"] == "", r["mix_source"]))
    names, sizes = [r["mix_source"] for r in totals], [r["size"] for r in totals]
    targets = [t * share for t in capped_shares(sizes, [weights[i % len(weights)] for i in range(len(names))], cap)]
    copies = [min(math.floor(t / s + 1e-12), int(cap)) if s else 0 for t, s in zip(targets, sizes)]
    rest = {n: t - c * s for n, t, c, s in zip(names, targets, copies, sizes)}
    thresholds = _thresholds(sized, {n: r for n, r in rest.items() if r >= 0.5})
    return local_table(spark, {
        "mix_source": names, "source_size": sizes, "target": targets, "copies": copies,
        "threshold": [thresholds.get(n, 0) for n in names],
    }, {"mix_source": pa.string(), "source_size": pa.int64(), "target": pa.float64(), "copies": pa.int64(),
        "threshold": pa.int64()})


def _thresholds(sized: DataFrame, budgets: dict[str, float]) -> dict[str, int]:
    """For each source the hash below which its documents hold nearest to the
    budgeted words. Each round divides every source's boundary bucket into 1024;
    it ends when the boundary is a single hash."""
    found: dict[str, int] = {}
    edge = {n: (0, b) for n, b in budgets.items()}  # start of the boundary bucket, words still to take from it
    width = HASH_BITS
    while edge:
        step = max(0, width - BUCKET_BITS)
        at = local_table(sized.sparkSession, {"mix_source": edge, "start": [s for s, _ in edge.values()],
                                              "budget": [b for _, b in edge.values()]},
                         {"mix_source": pa.string(), "start": pa.int64(), "budget": pa.float64()})
        inside = sized.select("mix_source", "mix_hash", "mix_size").join(at, "mix_source").where(
            (F.col("mix_hash") >= F.col("start")) & (F.col("mix_hash") - F.col("start") < 2**width))
        buckets = inside.groupBy("mix_source", "budget", F.shiftright("mix_hash", step).alias("bucket")).agg(
            F.sum("mix_size").alias("size"), F.min("mix_hash").alias("low"), F.max("mix_hash").alias("high"))
        ordered = Window.partitionBy("mix_source").orderBy("bucket")
        crossing = buckets.withColumn("upto", F.sum("size").over(ordered)).where(
            (F.col("upto") >= F.col("budget")) & (F.col("upto") - F.col("size") < F.col("budget")))
        rows, edge, width = crossing.collect(), {}, step
        for r in rows:
            left = r["budget"] - (r["upto"] - r["size"])
            if r["low"] == r["high"]:
                found[r["mix_source"]] = r["low"] + (2 * left >= r["size"])
            else:
                edge[r["mix_source"]] = (r["bucket"] << step, left)
    return found


def with_copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Measured documents with their source's figures and ``copies``, the number
    of times that the mix takes each."""
    return sized.join(plan, "mix_source").withColumn(
        "copies", F.col("copies") + (F.col("mix_hash") < F.col("threshold")).cast("long"))


def mix_report(docs: DataFrame, **options) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken`` words.

    A null text has no words. Rows that repeat both id and text share one place
    on the hash line and are taken or left together. An empty table gives an
    empty result.
    """
    sized = stored(measured(docs).select("doc_id", "mix_size", "mix_source", "mix_hash"), "mix-sizes")
    return with_copies(sized, mixing_plan(sized, **options)).select(
        "doc_id", F.col("mix_size").alias("size"), "source_size", "target",
        (F.col("mix_size") * F.col("copies")).alias("taken"), "copies")


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the mix takes it."""
    sized = stored(measured(docs).select("mix_size", "mix_source", "mix_hash"), "mix-sizes")
    whole = measured(docs).select(F.struct(*docs.columns).alias("row"), "mix_size", "mix_source", "mix_hash")
    taken = with_copies(whole, mixing_plan(sized, **options)).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
