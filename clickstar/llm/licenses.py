"""License scans.

Known license notices are templates. A text matches a template when as many words
in a row as the template has contain most of its words. Texts are searched in
blocks: a line and, since notices wrap over line ends, as many words after it as
the rest of a notice may take. As in any exact set-similarity join, words are
ordered by their frequency in the whole corpus: a block that lacks the rarest few
words of a template can't match it and isn't compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.llm.text_stats import let

#: A word is a run of ASCII letters, digits and any characters beyond ASCII.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "mit": "Released under the MIT License",
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
}


def all_words(text: str) -> list[str]:
    """Lower-case words of an ASCII template, in order."""
    return "".join(c.lower() if c.isalnum() else " " for c in text).split()


def words(text: str) -> list[str]:
    """Distinct lower-case words of an ASCII template, in order."""
    return list(dict.fromkeys(all_words(text)))


def _phrase_pattern(phrases: list[str]) -> str:
    """The phrases as whole words with any gaps between, in any ASCII case."""
    inner = "|".join(f"{GAP}+".join(p.split()) for p in phrases)
    return f"(?i)(?<!{WORD[:-1]})(?:{inner})(?!{WORD[:-1]})"


def _is_any(vocabulary: list[str]) -> str:
    return rf"(?i)(?<!{WORD[:-1]})(?:{'|'.join(sorted(vocabulary))})(?!{WORD[:-1]})"


def _n_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def word_frequencies(docs: DataFrame, vocabulary: list[str], text_col: str = "text") -> dict[str, int]:
    """How often each word of ``vocabulary`` occurs in all documents."""
    found = F.regexp_extract_all(F.col(text_col), F.lit(_is_any(vocabulary)), F.lit(0))
    counts = docs.select(F.explode(found).alias("word")).groupBy(F.lower("word").alias("word")).count().collect()
    return {**dict.fromkeys(vocabulary, 0), **{r["word"]: r["count"] for r in counts}}


def containments(text: Column, templates: dict[str, str], frequency: dict[str, int], threshold: float) -> Column:
    """An array with, for each template, the largest share of its words that as
    many words in a row contain as the template has; 0 where that is below the threshold."""
    sets, prefixes = [], set()
    for name in templates:
        own = sorted(words(templates[name]), key=lambda w: (frequency[w], w))
        need = math.ceil(threshold * len(own))
        sets.append((own, need, len(all_words(templates[name]))))
        prefixes |= set(own[:len(own) - need + 1])

    def best(blocks: Column, own: list[str], need: int, length: int) -> Column:
        prefix = F.array(*map(F.lit, own[:len(own) - need + 1]))
        whole = F.array(*map(F.lit, own))
        reached = F.transform(blocks, lambda b: F.slice(b["words"], 1, b["on_line"] + length - 1))
        # Length filter, prefix filter, then the exact overlap from each of the template's words on.
        close = F.filter(reached, lambda b: (F.size(b) >= need) & F.arrays_overlap(b, prefix))
        overlap = lambda b, i: F.size(F.array_intersect(F.slice(b, i + 1, length), whole))
        shared = F.array_max(F.transform(close, lambda b: F.array_max(
            F.transform(b, lambda w, i: F.when(F.array_contains(whole, w), overlap(b, i))))))
        return F.when(shared >= need, shared / len(own)).otherwise(0.0)

    any_prefix = _is_any(sorted(prefixes))
    # Each line that has a word, and what the longest template may reach beyond it.
    longest = max((length - 1 for _, _, length in sets), default=0)
    block = rf"(?dm)^(?=[^\n]*?{WORD})(?=([^\n]*+(?:{GAP}++{WORD}){{0,{longest}}}))"
    some = F.when(text.rlike(any_prefix), text)
    close = F.filter(F.regexp_extract_all(some, F.lit(block), F.lit(1)), lambda b: b.rlike(any_prefix))
    blocks = F.transform(close, lambda b: F.struct(
        F.regexp_count(F.substring_index(b, "\n", 1), F.lit(WORD)).alias("on_line"),
        F.transform(F.regexp_extract_all(b, F.lit(WORD), F.lit(0)), lambda w: F.lower(w)).alias("words")))
    return let(blocks, lambda b: F.array(*[best(b, *each) for each in sets]))


def license_scan(docs: DataFrame, templates: dict[str, str] | None = None, threshold: float = 0.87) -> DataFrame:
    """One row per document with the licenses it names.

    ``n_words``; ``n_base`` places of the fixed phrases, the first and last with
    their word number (``first_word``, ``last_word``, else null) and their
    ``base_labels``; ``labels`` also has those of all templates
    that it contains to at least ``threshold``. ``score`` is the best containment, 1 for a
    phrase and 0 without a label. A null text counts as empty; repeated rows are
    scanned each.
    """
    templates = TEMPLATES if templates is None else templates
    vocabulary = sorted({w for t in templates.values() for w in words(t)})
    frequency = word_frequencies(docs, vocabulary)
    body = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("body"))
    anywhere = _phrase_pattern(list(PHRASES))
    before_first = F.regexp_extract("body", f"(?s)^(.*?){anywhere}", 1)
    before_last = F.regexp_extract("body", f"(?s)^(.*){anywhere}", 1)
    counted = body.select(
        "doc_id", "body", _n_matches(F.col("body"), WORD).alias("n_words"),
        _n_matches(F.col("body"), anywhere).alias("n_base"),
        containments(F.col("body"), templates, frequency, threshold).alias("contained"))
    some = F.col("n_base") > 0
    phrase_labels = F.array(*[F.when(some & F.col("body").rlike(_phrase_pattern([p])), label) for p, label in PHRASES.items()])
    template_labels = F.array(*[F.when(F.col("contained")[i] > 0, name) for i, name in enumerate(templates)])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(F.array_compact(labels))), ",")
    return counted.select(
        "doc_id", "n_words", "n_base",
        F.when(some, _n_matches(before_first, WORD)).alias("first_word"),
        F.when(some, _n_matches(before_last, WORD)).alias("last_word"),
        joined(phrase_labels).alias("base_labels"),
        joined(F.concat(phrase_labels, template_labels)).alias("labels"),
        F.when(some, 1.0).otherwise(F.coalesce(F.array_max("contained"), F.lit(0.0))).alias("score"))
