"""Statistics of a text as Spark column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: Common function words by language; no word is in two lists.
COMMON_WORDS = {
    "en": "the of and to that is was for it with as on be by at this have from or are not but which",
    "fr": "le les des et est une dans qui par pour pas sur plus ne ce il elle sont avec au du aux ou",
    "de": "der die und den von zu das mit sich auf für ist im dem nicht ein eine auch bei aus nach wie",
    "es": "el los las y del se por con para su lo como más pero sus al fue esta son entre muy sin",
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often it is used,
    even inside the body's own lambdas."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Words between ASCII white space, in order."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]"), "")


def with_words(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` beside ``body`` (null as empty) and its ``words``."""
    body = docs.select(*keep, F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    return body.withColumn("words", words_of(F.col("body")))


def repeated_lines(lines: Column) -> Column:
    """How many of ``lines`` hold a word and equal an earlier line."""
    worded = F.filter(lines, lambda line: line.rlike(WORD))
    some = F.size(worded) - F.size(F.array_distinct(worded))
    return F.when(F.size(lines) == F.size(F.array_distinct(lines)), 0).otherwise(some)


def without_letters(chars: Column) -> Column:
    return F.regexp_replace(chars, r"[\p{L}\p{M}]+", "")


def _count(chars: Column, others: str) -> Column:
    """Characters of ``chars`` that the class ``others`` doesn't cover."""
    return F.length(F.regexp_replace(chars, others, ""))


def character_counts(chars: Column, rest: Column) -> dict[str, Column]:
    """How many characters are of each class. ``chars`` is a text without white
    space, ``rest`` what :func:`without_letters` leaves of it."""
    digits = _count(rest, r"[^\p{N}]+")
    punctuation = _count(rest, r"[^.,;:!?'\"()-]+")
    upper = _count(chars, r"[^\p{Lu}]+")
    return {"c_upper": upper, "c_digit": digits, "c_punctuation": punctuation,
            "c_symbol": F.length(rest) - digits - punctuation, "c_lower": F.length(chars) - F.length(rest) - upper}


def _forms(language: str) -> list[str]:
    """A language's common words, in lower case and with a capital."""
    return [form for w in COMMON_WORDS[language].split() for form in (w, w.capitalize())]


def _among(words: Column, forms: list[str]) -> Column:
    return F.filter(words, lambda w: w.isin(forms))


def common_word_counts(words: Column) -> dict[str, Column]:
    """How many words are among each language's common ones; for speed, ``words``
    may be what :func:`only_common` leaves."""
    return {f"w_{k}": F.size(_among(words, _forms(k))) for k in COMMON_WORDS}


def only_common(words: Column) -> Column:
    return _among(words, [form for k in COMMON_WORDS for form in _forms(k)])
