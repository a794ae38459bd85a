"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it left, and
the folder holding the corpus tables. Its result is written and reread before
the next one starts, so a lost executor never sends the work back to the start;
it is deleted once the next stage's result is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickstar.llm import lines, mixing, near, packing, quality_model
from clickstar.llm.storage import discard, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a classifier trained on ``labels`` rejects."""
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    return quality_model.good_documents(docs, quality_model.fit_quality(docs, labels))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take lines out of texts that repeat an earlier line of the corpus."""
    return lines.deduplicated_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of at most 2048."""
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("quality", keep_good_documents),
    ("lines", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs, used = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet"), []
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"pipeline-{name}")
        discard(*used)
        used = [docs]
    return docs
