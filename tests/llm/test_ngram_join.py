import random

import pytest

from clickstar.llm import ngram_join
from clickstar.llm.ngram_join import ngram_classes
from tests.llm.test_near import corpus, words


def grams(text):
    w = words(text)
    return {tuple(w[i:i + 3]) for i in range(len(w) - 2)} if len(w) >= 3 else {tuple(w)} if w else set()


def brute(rows):
    """Set size and smallest connected id, comparing every two documents."""
    sets = {d: grams(t) for d, t in rows}
    low = {d: d for d in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    while any(low[a] != low[b] for a, b in links):
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return {d: (len(sets[d]), low[d]) for d in sets}


def result(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in df.collect()}


def edited_copies(n, size, edits):
    """``n`` copies of one text that is itself absent, each with its own edits."""
    rng = random.Random(9)
    base = [f"b{i}" for i in range(size)]
    copies = []
    for k in range(n):
        copy = list(base)
        for at in rng.sample(range(size), rng.randrange(1, edits)):
            copy[at] = rng.choice([f"own{k}", "other", "another"])
        copies.append(" ".join(copy))
    return copies


def test_classes_match_brute_force(docs_of):
    rows = corpus()
    copies = edited_copies(80, 100, 5) + [" ".join(f"s{i}" for i in range(n)) for n in range(8, 30)]
    rows += [(1000 + i, t) for i, t in enumerate(copies)]
    want = brute(rows)
    assert result(ngram_classes(docs_of(rows))) == want
    assert len({c for _, c in want.values()}) < len(want) - 50


@pytest.mark.parametrize("block", [7, 1000])
def test_long_lists_lose_nothing(docs_of, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rows = list(enumerate(edited_copies(150, 120, 6)))
    assert result(ngram_classes(docs_of(rows))) == brute(rows)


def test_odd_rows(docs_of):
    got = ngram_classes(docs_of([(None, "a b c"), (4, "A  b\tc"), (2, "a b c"), (2, "a b c"), (7, None), (8, " \n"), (9, "É b"), (10, "é b")])).collect()
    assert sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"]) for r in got) == [
        (0, 1, None), (2, 1, 2), (2, 1, 2), (4, 1, 2), (7, 0, 7), (8, 0, 8), (9, 1, 9), (10, 1, 10)]
    assert ngram_classes(docs_of([])).count() == 0
