import re

from clickstar.llm.licenses import TEMPLATES, all_words, license_scan, words

LINES = ["Released under the MIT License.", "Licensed under CC BY-NC 4.0.", "ALL  rights\nreserved, all rights reserved",
         "the mit of it", "cc-by", "acc by", "cc bye", "café cc by é", "GNU General Public License", "license under the MIT, released",
         "Permission is hereby granted, free of charge, to any person obtaining a copy", "ccéby cc by"]
WRAPPED = {
    "mit-text": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal""",
    "bsd": """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:""",
    "mpl-2.0": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at http://mozilla.org/MPL/2.0/. */""",
}
TEXTS = [None, "", *LINES, *WRAPPED.values(), "Some code.\n\n" + "\n\n".join(WRAPPED.values()),
         *("\r\n".join(t.split()) for t in TEMPLATES.values()), "released under\n" + "far " * 3 + "the MIT license", "\n" * 99_999 + "mit", "\n".join(LINES), "word " * 30_000 + "cc by", "cc by cc by cc\x00BY"]
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def brute(text, threshold=0.87):
    fold = lambda t: "".join(c.lower() if c < "\x80" else c for c in t)
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(t))
    found = split(text or "")
    places = sorted((i, label) for p, label in PHRASES.items() for i in range(len(found))
                    if found[i:i + len(p.split())] == p.split())
    base = {label for _, label in places}
    close = {}
    for name, t in TEMPLATES.items():
        own, length = set(words(t)), len(all_words(t))
        near = [i for i, w in enumerate(found) if w in own]
        close[name] = max((len(set(found[i:i + length]) & own) / len(own) for i in near), default=0)
    more = {name: c for name, c in close.items() if c >= threshold}
    return (len(found), len(places), places[0][0] if places else None, places[-1][0] if places else None,
            ",".join(sorted(base)), ",".join(sorted(base | set(more))), 1.0 if places else max(more.values(), default=0.0))


def test_scan_matches_brute_force(docs_of):
    got = {r["doc_id"]: tuple(r)[1:] for r in license_scan(docs_of(list(enumerate(TEXTS)))).collect()}
    assert got == {i: brute(t) for i, t in enumerate(TEXTS)}


def test_scattered_words_are_no_notice(docs_of):
    texts = [(" far" * 400).join(t.split()) for t in TEMPLATES.values()]
    got = license_scan(docs_of(list(enumerate(texts)))).select("labels", "score").distinct().collect()
    assert [tuple(r) for r in got] == [("", 0.0)]


def test_notices_that_wrap_over_line_ends(docs_of):
    got = license_scan(docs_of(list(enumerate(WRAPPED.values())))).collect()
    assert {r["doc_id"]: r["labels"] for r in got} == dict(enumerate(WRAPPED))


def test_empty_table(docs_of):
    assert license_scan(docs_of([])).count() == 0
