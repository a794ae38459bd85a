"""How differently the sources of a language use words.

For each language, every two sources are compared over the language's frequent
terms. Most terms occur in few sources, so a pair's difference is what it would be
if no term occurred in either, corrected for the terms that do. Terms that occur
in both sources of a pair are counted in a frequent-pattern tree: a term is the
path of its sources, each with the term's share there, and terms that begin alike
share nodes. Each node corrects its pairs with the nodes above it once, for all
terms below it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.llm.storage import stored
from clickstar.llm.tokens import text_slices

MIN_DOCS = 30
TOP_TERMS = 50
SCALE = 1_000_000_000
SMOOTHING = 5
SLICE_BYTES = 8_000_000
#: Terms are runs of ASCII letters, in lower case, and of all non-ASCII characters.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, count, docs`` for documents without nulls; a group
    without terms has one row with a null term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            used, held = defaultdict(Counter), defaultdict(Counter)
            for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
                terms = text.encode().translate(_FOLD).split()
                used[lang, source].update(terms)
                held[lang, source].update(set(terms))
            for (lang, source), counts in used.items():
                own = held[lang, source]
                terms = [*counts, None]
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(terms)), "source": pa.array([source] * len(terms)),
                    "term": pa.array(terms, pa.binary()).cast(pa.string()),
                    "count": pa.array([*counts.values(), 0], pa.int64()), "docs": pa.array([*map(own.__getitem__, counts), 0], pa.int64())})

    found = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, count long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def share(count: str, total: str, n_terms: str) -> Column:
    """A term's smoothed share of all terms in billionths, rounded down, plus 1; 0
    where no terms are kept. Decimals, because the product can exceed 64 bits."""
    part = f"cast({count} + {SMOOTHING} as decimal(20, 0)) * cast({SCALE} as decimal(10, 0))"
    whole = f"cast(nullif({total} + {SMOOTHING} * {n_terms}, 0) as decimal(20, 0))"
    return F.expr(f"coalesce(1 + ({part}) div {whole}, 0)")


def kept_terms(counts: DataFrame, min_docs: int) -> DataFrame:
    """``lang, term, lang_count, held`` for terms in at least ``min_docs`` documents
    of their language; ``held`` lists the sources that use them."""
    return counts.where("term is not null").groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("count").alias("lang_count"),
        F.collect_list(F.struct("source", "count")).alias("held")).where(F.col("docs") >= min_docs).drop("docs")


def source_table(counts: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per language and source: its words among the kept terms (``total``),
    the share of a term it never uses (``none``), the language's number of terms
    and words, and the source's place in the tree (``at``). Small sources come
    first: their few different counts let most terms share a beginning."""
    used = terms.select("lang", F.explode("held").alias("one")).groupBy("lang", "one.source").agg(F.sum("one.count").alias("total"))
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("lang_count").alias("lang_total"))
    zero = {"total": 0, "n_terms": 0, "lang_total": 0}
    found = counts.where("term is null").select("lang", "source").join(used, ["lang", "source"], "left").join(langs, "lang", "left").fillna(zero)
    return found.withColumns({"none": share("0", "total", "n_terms"),
                              "at": F.row_number().over(Window.partitionBy("lang").orderBy("total", "source"))})


def node_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, a, b, value``: for sorted paths (``lang, path, times``), what terms
    that occur in both sources add to the pair's difference. Rows that begin alike
    are one branch of the tree, so each depth handles a shared node once."""
    for batch in batches:
        depth = np.diff(np.asarray(batch["path"].offsets)).max(initial=1)
        step = max(1, 1_000_000 // int(depth))
        for start in range(0, batch.num_rows, step):
            part = batch.slice(start, step)
            lang, times = part["lang"].dictionary_encode(), part["times"].to_numpy()
            code = lang.indices.to_numpy()
            length = part["path"].value_lengths().to_numpy()
            there = np.arange(length.max()) < length[:, None]
            at, share_, none = grids = [np.full(there.shape, -1, np.int64) for _ in range(3)]
            for grid, values in zip(grids, part["path"].flatten().flatten()):
                grid[there] = values.to_numpy()
            alike = np.zeros(there.shape, bool)
            alike[1:] = there[1:] & (at[1:] == at[:-1]) & (share_[1:] == share_[:-1]) & (code[1:] == code[:-1])[:, None]
            alike = np.logical_and.accumulate(alike, axis=1)
            for d in range(1, there.shape[1]):
                first = np.flatnonzero(~alike[:, d])
                below = np.add.reduceat(times, first)
                node = there[first, d]
                row, below = first[node], below[node][:, None]
                p, p0, q, q0 = share_[row, d, None], none[row, d, None], share_[row, :d], none[row, :d]
                value = below * (abs(p - q) - abs(p - q0) - abs(p0 - q) + abs(p0 - q0))
                pairs = pa.table({"lang": np.repeat(code[row], d), "a": at[row, :d].ravel(), "b": np.repeat(at[row, d], d), "value": value.ravel()})
                sums = pairs.group_by(["lang", "a", "b"]).aggregate([("value", "sum")])
                yield from pa.table({"lang": lang.dictionary.take(sums["lang"]), "a": sums["a"], "b": sums["b"],
                                     "value": sums["value_sum"]}).to_batches()


def pair_differences(occurring: DataFrame, sources: DataFrame) -> DataFrame:
    """``lang, a, b, value`` for every two sources of a language, both ways round:
    the sum over all kept terms of how far their shares are apart."""
    one = sources.select("lang", "n_terms", F.col("at").alias("a"), F.col("none").alias("none_a"))
    other = sources.select("lang", F.col("at").alias("b"), F.col("none").alias("none_b"))
    apart = F.abs(F.col("none_a") - F.col("none_b"))
    nowhere = one.join(other, "lang").where("a < b").select("lang", "a", "b", (F.col("n_terms") * apart).alias("value"))
    # Terms that occur in source a, as if b had none of them.
    shares = occurring.groupBy("lang", F.col("at").alias("a"), F.col("none").alias("none_a"), "share").agg(F.count(F.lit(1)).alias("times"))
    in_one = shares.join(other, "lang").where("a != b").groupBy("lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(
        F.sum(F.col("times") * (F.abs(F.col("share") - F.col("none_b")) - apart)).alias("value"))
    path = F.sort_array(F.collect_list(F.struct("at", "share", "none"))).alias("path")
    paths = stored(occurring.groupBy("lang", "term").agg(path).where(F.size("path") > 1).groupBy("lang", "path").agg(
        F.count(F.lit(1)).alias("times")), "term-paths")
    in_both = paths.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path").mapInArrow(
        node_corrections, "lang string, a long, b long, value long")
    half = nowhere.unionByName(in_one).unionByName(in_both).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    return half.unionByName(half.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for each language and source.

    Part ``pair``: each other source of the language, furthest first. Part
    ``term``: the ``top_terms`` terms that the source uses most above the
    language's average. Values are in billionths of all terms; equal ones are
    ordered by name. Only terms in at least ``min_docs`` documents of the language
    count. Null texts, languages and sources are read as empty; repeated rows count
    each; an empty table gives no rows.
    """
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stored(term_counts(named), "term-counts")
    terms = stored(kept_terms(counts, min_docs), "kept-terms")
    sources = stored(source_table(counts, terms), "sources")
    occurring = stored(terms.select("lang", "term", "lang_count", F.inline("held")).join(sources, ["lang", "source"]).select(
        "lang", "source", "at", "none", "term", share("count", "total", "n_terms").alias("share"),
        share("lang_count", "lang_total", "n_terms").alias("usual")), "term-shares")
    pairs = pair_differences(occurring, sources).join(sources.select("lang", "source", F.col("at").alias("a")), ["lang", "a"]).join(
        sources.select("lang", F.col("source").alias("item"), F.col("at").alias("b")), ["lang", "b"]).select("lang", "source", "item", "value")
    above = occurring.where("share > usual").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    order = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    both = pairs.select("*", F.lit("pair").alias("part"), order.alias("rank")).unionByName(
        above.select("*", F.lit("term").alias("part"), order.alias("rank")).where(F.col("rank") <= top_terms))
    return both.select("lang", "source", "part", "item", "value", "rank")
