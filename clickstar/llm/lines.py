"""Removing lines that repeat an earlier line of the corpus.

An exact set-similarity join over lines. A line's tokens are its five-word
shingles in one order for all lines; similar lines must share a few of their
first tokens, the more the longer they are, at positions and with lengths that
still allow the similarity. The order is that of hashes, and that of rarity for
lines with common tokens. Lines with equal tokens are joined once, as one line.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.llm.storage import discard, stored
from clickstar.llm.text_stats import let

SIMILARITY = 75
WIDTH = 5
LEVELS = 1 << 16
#: Similar lines must share one early token more for each so many that they have.
TOKENS_PER_MATCH = 16
#: Lines that share a token are compared pair by pair if no more lines have it.
FEW = 32
#: White space that separates words, other than a plain space and a line's end.
_OTHER_SPACE = r"[\t\x0B\f\r]"


def lines_of(text: Column) -> Column:
    """The lines of a text, in lower case, with words separated by plain spaces."""
    plain = F.when(text.rlike(_OTHER_SPACE), F.regexp_replace(text, _OTHER_SPACE, " ")).otherwise(text)
    return F.split(F.lower(plain), "\n")


def line_shingles(line: Column) -> Column:
    """Distinct hashes of a line's runs of five words; none for shorter lines."""

    def runs(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (WIDTH - 1), F.lit(0)))
        return F.transform(starts, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WIDTH)]))

    words = F.array_remove(F.split(line, " "), "")
    return F.array_distinct(let(F.transform(words, lambda w: F.xxhash64(w)), runs))


def keyed_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, at, same, n, prefix`` for each line: its number from 0, a key that
    lines with equal tokens share, how many tokens it has (0 under five words), and
    the first of them, as many as leave too few others for a similar line."""
    # An outer explode: the plain one tests its array first, which makes it twice.
    lines = docs.select("doc_id", F.posexplode_outer(lines_of(F.col("text"))).alias("at", "line"))
    tokens = lines.select("doc_id", "at", F.sort_array(line_shingles(F.col("line"))).alias("tokens"))
    n = F.size("tokens")
    return tokens.select("doc_id", "at", _key("tokens").alias("same"), n.alias("n"), F.slice("tokens", 1, _prefix_size(n)).alias("prefix"))


def _key(tokens: str) -> Column:
    return F.struct(F.xxhash64(tokens).alias("a"), F.xxhash64(F.lit(1), tokens).alias("b"))


def _matches(n: Column) -> Column:
    """How many tokens a line of ``n`` tokens must share early with a similar one."""
    return F.floor(n / TOKENS_PER_MATCH).cast("int") + 1


def _prefix_size(n: Column) -> Column:
    """Similar lines share ``_matches`` tokens among so many first ones of each."""
    return n - F.ceil(n * SIMILARITY / 100).cast("int") + _matches(n)


def line_tokens(lines: DataFrame, distinct: DataFrame, docs: DataFrame) -> DataFrame:
    """``line, first, tokens``: all tokens of some ``lines``, made again from the
    documents that hold them."""
    wanted = distinct.join(lines, "line", "left_semi").groupBy(F.col("first.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("line", "first", "same")).alias("wanted"))
    # Texts stream past the lists of wanted lines and are not sorted.
    bodies = docs.join(wanted.hint("shuffle_hash"), "doc_id").select("doc_id", "wanted", lines_of(F.col("text")).alias("lines"))
    picked = bodies.select("doc_id", F.explode_outer(F.transform(
        "wanted", lambda w: F.struct(w.alias("of"), F.get("lines", w["first"]["at"]).alias("body")))).alias("one"))
    tokens = picked.select("doc_id", "one.of.*", F.sort_array(line_shingles(F.col("one.body"))).alias("tokens"))
    # Rows that repeat a document's id may hold other lines at the same place.
    return tokens.where(_key("tokens") == F.col("same")).dropDuplicates(["doc_id", "line"]).select("line", "first", "tokens")


def _candidates(met: DataFrame) -> DataFrame:
    """Pairs ``line, other`` that may be similar, from places where both have a
    token: ``line, n, position, other, m, q``.

    Similar lines have close lengths and share at least ``needed`` tokens. The
    first ``k`` of those lie early enough in both lines for all others to follow;
    pairs that share fewer than ``k`` tokens there are out."""
    needed = F.ceil(SIMILARITY * (F.col("n") + F.col("m")) / (100 + SIMILARITY))
    k = _matches(F.least("n", "m"))
    early = F.least(F.col("n") - F.col("position"), F.col("m") - F.col("q")) + k > needed
    close = 100 * F.least("n", "m") >= SIMILARITY * F.greatest("n", "m")
    return met.where(close & early).groupBy("line", "other").agg(F.count(F.lit(1)).alias("shared"), F.min(k).alias("k")).where(
        "shared >= k").select("line", "other")


def _others(lists: DataFrame) -> DataFrame:
    names = {"line": "other", "n": "m", "position": "q", "first": "before"}
    return lists.withColumnsRenamed(names)


def _repeats(pairs: DataFrame, tokens: DataFrame) -> DataFrame:
    """The later ``line`` of each pair (``line``, ``other``) that is truly similar."""
    both = pairs.join(tokens, "line").join(tokens.toDF("other", "before", "others"), "other")
    shared = F.size(F.array_intersect("tokens", "others"))
    similar = both.where(100 * shared >= SIMILARITY * (F.size("tokens") + F.size("others") - shared))
    return similar.select(F.when(F.col("before") < F.col("first"), F.col("line")).otherwise(F.col("other")).alias("line")).distinct()


def token_levels(tokens: DataFrame) -> list[int]:
    """How frequent tokens are, by hash bucket, on a logarithmic scale up to 127.
    Rare tokens share a low level; one in very many lines lifts its bucket."""
    counts = tokens.select(F.explode("tokens").alias("token")).groupBy(F.col("token").bitwiseAND(LEVELS - 1).alias("bucket")).count()
    levels = [0] * LEVELS
    for r in counts.collect():
        levels[r["bucket"]] = min(127, round(3 * math.log2(r["count"] + 1)))
    return levels


def lists_by_rarity(tokens: DataFrame) -> DataFrame:
    """``line, first, n, position, token`` for the rarest tokens of each line, by
    how frequent they are in these lines."""
    table = F.split(F.lit(",".join(map(str, token_levels(tokens)))), ",").cast("array<long>")

    def led_by_level(token: Column) -> Column:
        level = F.get(table, token.bitwiseAND(LEVELS - 1).cast("int"))
        return F.shiftleft(level, 56).bitwiseOR(F.shiftrightunsigned(token, 8))

    n = F.size("tokens")
    rarest = F.slice(F.sort_array(F.transform("tokens", led_by_level)), 1, _prefix_size(n))
    return tokens.select("line", "first", n.alias("n"), F.posexplode_outer(rarest).alias("position", "token"))


def repeats_among(tokens: DataFrame) -> DataFrame:
    """The ``line`` of each row of ``tokens`` that is similar to an earlier one.

    Each line first meets only the earliest line of each of its tokens' lists,
    which settles most copies, however many there are. What is left then meets
    all earlier lines of its lists."""
    lists = stored(lists_by_rarity(tokens), "rare-token-lists")
    heads = lists.groupBy("token").agg(F.min(F.struct("first", "line", "n", "position")).alias("head")).select("token", "head.*")
    met = lists.join(_others(heads), "token").where("line != other")
    settled = stored(_repeats(_candidates(met), tokens), "settled-lines")
    met = lists.join(settled, "line", "left_anti").join(_others(lists), "token").where(F.col("before") < F.col("first"))
    found = stored(settled.union(_repeats(_candidates(met), tokens)), "lines-among-common")
    discard(lists, settled)
    return found


def repeating_lines(distinct: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``line`` of each row of ``distinct`` that is similar to an earlier one.

    Tokens are in the order of their hashes, so no count of all tokens is needed.
    Lines that share a token of few lines are compared directly. Those with a
    common token are compared among themselves, by their rarest tokens: two
    similar lines with a common token in both prefixes are both among them."""
    tokens = distinct.select("line", "n", F.posexplode("prefix").alias("position", "token"))
    shared = stored(tokens.groupBy("token").count().where("count > 1"), "shared-tokens")
    lists = stored(tokens.join(shared.hint("shuffle_hash"), "token"), "token-lists")
    few = lists.where(F.col("count") <= FEW).drop("count")
    pairs = stored(_candidates(few.join(_others(few), "token").where("line < other")), "line-pairs")
    common = stored(lists.where(F.col("count") > FEW).select("line").distinct(), "common-lines")
    discard(shared, lists)
    ends = pairs.select("line").union(pairs.select("other")).union(common).distinct()
    whole = stored(line_tokens(ends, distinct, docs), "line-tokens")
    among = repeats_among(whole.join(common, "line", "left_semi"))
    found = stored(_repeats(pairs, whole).union(among).distinct(), "repeating-lines")
    discard(pairs, common, whole, among)
    return found


def repeated_line_numbers(docs: DataFrame) -> DataFrame:
    """``doc_id, removed``: the numbers of the lines to remove, for each document
    that has any."""
    # Filtered when stored: a filter pushed below would make all tokens twice.
    keyed = stored(keyed_lines(docs), "keyed-lines")
    distinct = stored(keyed.where("n > 0").groupBy("same").agg(
        F.min(F.struct("doc_id", "at")).alias("first"), F.count(F.lit(1)).alias("copies"), F.any_value("n").alias("n"),
        F.any_value("prefix").alias("prefix")).withColumn("line", F.monotonically_increasing_id()), "distinct-lines")
    places = stored(keyed.where("n > 0").select("doc_id", "at", "same"), "line-places")
    discard(keyed)
    gone = repeating_lines(distinct, docs)
    fate = distinct.join(gone.withColumn("gone", F.lit(True)), "line", "left").where("gone or copies > 1").select("same", "first", "gone")
    later = places.join(fate.hint("shuffle_hash"), "same").where(F.col("gone").isNotNull() | (F.struct("doc_id", "at") != F.col("first")))
    removed = stored(later.groupBy("doc_id").agg(F.collect_set("at").alias("removed")), "removed-lines")
    discard(distinct, places, gone)
    return removed


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``row, new_text, n_removed``: each row of ``docs`` as a struct, its text
    without repeated lines, and how many those are. A line repeats an earlier one
    when at least 75% of the five-word shingles of both are shared.

    Lines are earlier by document id, then by place. Lines under five words stay,
    as do all lines of rows without an id. Rows that repeat an id count as one
    document: they don't remove each other's lines at the same place. A null text
    stays null.
    """
    named = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    removed = repeated_line_numbers(named)
    whole = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("id"))
    both = whole.join(removed.select(F.col("doc_id").alias("id"), "removed").hint("shuffle_hash"), "id", "left")
    stay = F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("removed", i))
    return both.select("row", F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(F.array_join(stay, "\n")).alias("new_text"),
                       F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"))


def deduplicated_lines(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with repeated lines taken out of ``text``. Documents
    of which no word is left go; documents that had none before stay."""
    cleaned = without_repeated_lines(docs).where((F.col("n_removed") == 0) | F.col("new_text").rlike(r"[^\x20\x09-\x0D]"))
    new = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast("long")}
    return cleaned.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
