"""Quality rules: counts of repetition and symbols, and how far a document's
make-up lies from that of normal text in its language.

Two histograms describe a document: its characters by class, and its words by
whose common words they are. The same histograms over all documents of each
language are the references. A document fails when its Jensen-Shannon distance
to the nearest reference is large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from clickstar.llm.storage import stored
from clickstar.llm.text_stats import (
    SYMBOLS,
    character_counts,
    common_word_counts,
    let,
    only_common,
    repeated_lines,
    with_words,
    without_letters,
)

CHAR_BINS = ["c_lower", "c_upper", "c_digit", "c_punctuation", "c_symbol"]
WORD_BINS = ["w_en", "w_fr", "w_de", "w_es", "w_other"]


def _joined(hashes: Column, step: int) -> Column:
    """Hashes of runs twice as long: each with the one ``step`` further on."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))


def runs_of_four(words: Column) -> Column:
    """A hash for the four words from each word on."""
    return let(let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _joined(h, 1)), lambda h: _joined(h, 2))


def words_in_repeats(fours: Column) -> Column:
    """Words that lie in a run of eight words found at least twice, the first
    time included. ``fours`` must be a column, not an expression. A repeated run
    of eight holds five repeated runs of four, which few documents have; only
    those build and sort their longer runs."""
    eights = F.slice(_joined(fours, 4), 1, F.greatest(F.size(fours) - 7, F.lit(0)))

    def repeated_starts(runs: Column) -> Column:
        same = lambda run, i: F.coalesce(run["hash"] == F.get(runs, i)["hash"], F.lit(False))
        twice = F.filter(runs, lambda run, i: same(run, i + 1) | same(run, i - 1))
        return F.sort_array(F.transform(twice, lambda run: run["at"]))

    sorted_runs = F.sort_array(F.transform(eights, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    covered = F.aggregate(
        let(sorted_runs, repeated_starts),
        F.struct(F.lit(0).alias("words"), F.lit(-8).alias("last")),
        lambda acc, at: F.struct((acc["words"] + F.least(F.lit(8), at - acc["last"])).alias("words"), at.alias("last")),
        lambda acc: acc["words"])
    return F.when(F.size(fours) - F.size(F.array_distinct(fours)) < 5, 0).otherwise(covered)


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row of counts per document; a null text counts as empty."""
    worded = with_words(docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), text_col),
                        ["doc_id", "lang"], text_col)
    parts = worded.select(
        "doc_id", "lang", F.size("words").alias("n_words"), F.array_join("words", "").alias("chars"),
        let(F.split("body", "\n"), repeated_lines).alias("n_dup_lines"),
        runs_of_four(F.col("words")).alias("fours"), only_common(F.col("words")).alias("common"))
    parts = parts.withColumn("rest", without_letters(F.col("chars")))
    counted = parts.select(
        "doc_id", "lang", "n_words", F.length("chars").alias("word_chars"),
        (F.length("rest") - F.length(F.regexp_replace("rest", f"{SYMBOLS}+", ""))).alias("n_symbols"), "n_dup_lines",
        words_in_repeats(F.col("fours")).alias("n_repeat_words"),
        *[c.alias(k) for k, c in character_counts(F.col("chars"), F.col("rest")).items()],
        *[c.alias(k) for k, c in common_word_counts(F.col("common")).items()])
    found = F.expr(" + ".join(WORD_BINS[:-1]))
    return counted.withColumn("w_other", F.col("n_words") - found)


def _total(bins: list[str]) -> Column:
    return F.greatest(F.expr(" + ".join(bins)), F.lit(1))


def language_references(counts: DataFrame, min_words: int) -> list[Row]:
    """Mean histograms of every language that has a document of ``min_words``: ten
    numbers a language. Each document counts alike, however long it is."""
    long_enough = counts.where(F.col("lang").isNotNull() & (F.col("n_words") >= min_words))
    means = [F.avg(F.col(b) / _total(bins)).alias(b) for bins in (CHAR_BINS, WORD_BINS) for b in bins]
    return long_enough.groupBy("lang").agg(*means).collect()


def distance(bins: list[str], reference: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of a document's bins to a reference's."""
    shares = F.array(*[F.col(b) / _total(bins) for b in bins])
    term = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    terms = F.zip_with(shares, reference, lambda p, q: term(p, q) + term(q, p))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def nearest_reference(references: list[Row], max_chars: float, max_words: float) -> Column:
    """The smallest distance to any language, as a share of what is allowed."""
    histogram = lambda row, bins: F.array(*[F.lit(float(row[b])) for b in bins])
    known = F.array(*[F.struct(histogram(r, CHAR_BINS).alias("chars"), histogram(r, WORD_BINS).alias("words")) for r in references])
    return F.array_min(F.transform(known, lambda r: F.greatest(
        distance(CHAR_BINS, r["chars"]) / max_chars, distance(WORD_BINS, r["words"]) / max_words)))


def quality_verdicts(docs: DataFrame, min_words: int = 50, max_chars: float = 0.25, max_words: float = 0.45) -> DataFrame:
    """One row per document: ``doc_id``, its counts, ``base_failed``,
    ``divergence`` and ``kept``.

    ``divergence`` is the distance to the nearest reference as a share of what is
    allowed: ``max_chars`` for characters, ``max_words`` for words. It is null,
    and only the base rules count, for documents under ``min_words`` words, whose
    histograms say little, and where no document names a language. Null and empty
    texts have no words and fail; repeated rows are judged each.
    """
    counts = stored(measure(docs), "quality-counts")
    references = language_references(counts, min_words)
    judged = F.when(F.col("n_words") >= min_words, nearest_reference(references, max_chars, max_words)) if references else F.lit(None)
    longs = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    out = counts.select("doc_id", *[F.col(c).cast("long") for c in longs], failed.alias("base_failed"),
                        judged.cast("double").alias("divergence"))
    return out.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("divergence") <= 1, F.lit(True)))
