"""A quality classifier that runs as one Spark expression.

Small trees over text statistics propose rules (each path from a root is a
conjunction of comparisons), a lasso logistic regression keeps few of them, and
the weighted rules are compiled into columns.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.llm.storage import stored
from clickstar.llm.text_stats import (
    character_counts,
    common_word_counts,
    only_common,
    repeated_lines,
    with_words,
    without_letters,
)

STATISTICS = ["log_words", "word_length", "upper", "digit", "punctuation", "symbol", "common", "distinct", "repeated_lines"]

Test = tuple[str, bool, float]  # statistic, whether it must be above, threshold


def with_statistics(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` and the statistics of the text, all 0 for a text
    without words or a null one."""
    parts = with_words(docs, keep, text_col).select(
        *keep, F.size("words").alias("n"), F.size(F.array_distinct("words")).alias("n_distinct"),
        F.array_join("words", "").alias("chars"), only_common(F.col("words")).alias("commons"),
        F.split("body", "\n").alias("lines"))
    parts = parts.withColumn("rest", without_letters(F.col("chars")))
    chars = character_counts(F.col("chars"), F.col("rest"))
    n, length = F.greatest("n", F.lit(1)), F.greatest(F.length("chars"), F.lit(1))
    values = {
        "log_words": F.log1p("n"), "word_length": F.length("chars") / n,
        **{k: chars[f"c_{k}"] / length for k in ("upper", "digit", "punctuation", "symbol")},
        "common": F.greatest(*common_word_counts(F.col("commons")).values()) / n,
        "distinct": F.col("n_distinct") / n,
        "repeated_lines": repeated_lines(F.col("lines")) / F.size("lines"),
    }
    return parts.select(*keep, *[values[s].cast("double").alias(s) for s in STATISTICS])


@dataclass
class RuleModel:
    """A logistic score over rules; without rules, the share of good labels."""

    intercept: float
    rules: list[tuple[list[Test], float]] = field(default_factory=list)

    def score(self) -> Column:
        terms = (F.when(holds(rule), weight).otherwise(0.0) for rule, weight in self.rules)
        return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, terms, F.lit(self.intercept))))


def holds(rule: list[Test]) -> Column:
    tests = [F.col(s) > t if above else F.col(s) <= t for s, above, t in rule]
    return reduce(lambda a, b: a & b, tests)


def tree_rules(node, path: tuple[Test, ...] = ()) -> set[tuple[Test, ...]]:
    """Every path from the root of a fitted tree to one of its nodes. On a path,
    only the tightest of several bounds on one statistic stays."""
    tightest: dict[tuple[str, bool], float] = {}
    for s, above, t in path:
        pick = max if above else min
        tightest[s, above] = pick(t, tightest.get((s, above), t))
    found = {tuple(sorted((s, a, t) for (s, a), t in tightest.items()))} if path else set()
    if node.subtreeDepth():
        statistic, threshold = STATISTICS[node.split().featureIndex()], node.split().threshold()
        found |= tree_rules(node.leftChild(), (*path, (statistic, False, threshold)))
        found |= tree_rules(node.rightChild(), (*path, (statistic, True, threshold)))
    return found


def fit_rules(examples: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.001) -> RuleModel:
    """Fit rules to rows of statistics and a ``label`` of 0 or 1."""
    counts = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    good, bad = counts.get(1, 0), counts.get(0, 0)
    if not good or not bad:
        return RuleModel(math.log((good + 1) / (bad + 1)))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featuresCol="features", labelCol="label")
    vectors = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(examples)
    paths = sorted(set().union(*(tree_rules(t._call_java("rootNode")) for t in forest.fit(vectors).trees)))
    columns = [holds(list(p)).cast("double").alias(f"r{i}") for i, p in enumerate(paths)]
    table = VectorAssembler(inputCols=[f"r{i}" for i in range(len(paths))], outputCol="features").transform(
        examples.select("label", *columns))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, featuresCol="features", labelCol="label")
    model = lasso.fit(table.select("features", "label"))
    weights = model.coefficients.toArray().tolist()
    return RuleModel(model.intercept, [(list(p), w) for p, w in zip(paths, weights) if w])


def fit_quality(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, **options) -> RuleModel:
    """Learn quality from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Documents with a null or contradictory label teach nothing. At most
    ``max_examples`` labelled documents, picked by hash, are used: enough for a
    handful of thresholds, and a size that can be broadcast.
    """
    clear = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(
        F.min("quality").alias("label"), F.max("quality").alias("other")).where("label = other")
    picked = stored(clear.select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples), "labels")
    taught = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    return fit_rules(stored(with_statistics(taught, ["label"]), "quality-examples"), **options)


def quality_scores(docs: DataFrame, model: RuleModel) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (0 to 1, higher is better) and
    ``predicted``. Null and empty texts are scored by their statistics, all 0."""
    scored = with_statistics(docs, ["doc_id"]).select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def good_documents(docs: DataFrame, model: RuleModel) -> DataFrame:
    """The rows of ``docs`` that the model doesn't reject, with all columns."""
    whole = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("doc"), F.col("text"))
    return with_statistics(whole, ["doc"]).where(model.score() >= 0.5).select("doc.*")
