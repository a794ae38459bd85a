"""Ready-to-run corpus jobs. Each takes a session and the folder holding the
corpus tables (``documents``, ``labels``, ... as Parquet)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm import (
    alignment,
    exact,
    languages,
    licenses,
    lines,
    mixing,
    near,
    ngram_join,
    packing,
    quality_model,
    quality_rules,
    repeats,
    source_divergence,
)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def run_mix_report(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of sources at weights 1, 2, 3 takes."""
    return mixing.mix_report(documents(spark, root))


def run_packing(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    return packing.pack_documents(documents(spark, root))


def run_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For each document, the copy that stays of all equal texts."""
    return exact.exact_duplicates(documents(spark, root))


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Repetition, symbols and divergence from normal text for each document."""
    return quality_rules.quality_verdicts(documents(spark, root))


def _remainder(divisor: int):
    """Assigns documents to folds by id, the same way in every run."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def run_languages(spark: SparkSession, root: str) -> DataFrame:
    """The main language of each document; a quarter of them teaches nothing."""
    docs = documents(spark, root)
    model = languages.fit_languages(docs.where(_remainder(4) != 2))
    predicted = languages.predict_languages(docs, model)
    return predicted.withColumn("held_out", F.coalesce(_remainder(4) == 2, F.lit(False)))


def run_license_scan(spark: SparkSession, root: str) -> DataFrame:
    """License notices in each document."""
    return licenses.license_scan(documents(spark, root))


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for each document; labels of a third of them teach nothing."""
    docs = documents(spark, root)
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    model = quality_model.fit_quality(docs, labels.where(_remainder(3) != 1))
    return quality_model.quality_scores(docs, model).withColumn("held_out", F.coalesce(_remainder(3) == 1, F.lit(False)))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 75% of their five-word shingles."""
    return near.near_duplicates(documents(spark, root))


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages that occur earlier."""
    return repeats.without_repeats(documents(spark, root))


def run_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text without lines that repeat an earlier one."""
    return lines.without_repeated_lines(documents(spark, root)).select("row.doc_id", "n_removed", "new_text")


def run_ngram_classes(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word n-grams."""
    return ngram_join.ngram_classes(documents(spark, root))


def run_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each apart."""
    return source_divergence.source_divergence(documents(spark, root))


def run_token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document."""
    return alignment.alignment_report(documents(spark, root))
