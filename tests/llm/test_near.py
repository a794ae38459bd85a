import random
import re

import pyarrow as pa

from clickstar.llm.components import components
from clickstar.llm.near import near_duplicates, one_of_each
from clickstar.llm.shingles import shingle_sets


def words(text):
    fold = "".join(c.lower() if c < "\x80" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", fold)


def shingles(text):
    w = words(text)
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()


def brute(rows):
    sets = {d: shingles(t) for d, t in rows}
    low = {d: d for d in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while any(low[a] != low[b] for a, b in links):
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return {d: (len(sets[d]), low[d], low[d] == d) for d in sets}


def corpus():
    """Groups of edited copies, chains of ever further copies, and a passage that
    many otherwise different texts share."""
    rng = random.Random(5)
    pool = [f"w{i}" for i in range(3000)]
    rows, passage = [], " ".join(rng.choices(pool, k=25))
    for _ in range(25):
        text = rng.choices(pool, k=rng.choice([3, 6, 12, 30, 120, 400]))
        for _ in range(rng.choice([1, 2, 8])):
            rows.append(" ".join(text))
            text = list(text)
            for _ in range(max(1, len(text) // 70)):
                text[rng.randrange(len(text))] = rng.choice(pool)
    rows += [" ".join(rng.choices(pool, k=20)) + " " + passage for _ in range(40)]
    base = rng.choices(pool, k=300)
    for _ in range(60):
        copy = list(base)
        for _ in range(8):
            copy[rng.randrange(300)] = rng.choice(pool)
        rows.append(" ".join(copy))
    rows += ["A b C", "a\tB\n c", "a b", None, "", "É a b c d", "é a b c d", " \n", "z " * 20_000]
    rng.shuffle(rows)
    return list(enumerate(rows))


def test_shingles_tell_texts_apart_like_words_do():
    texts = [t for _, t in corpus()] + ["a b c d e f", "ab c d e f", "a b c d ef", "x" * 30 + " b", "\x00 a", "a"]
    sets = shingle_sets(pa.array(texts))
    assert [len(s) for s in sets] == [len(shingles(t)) for t in texts]
    assert len(set().union(*map(frozenset, (s.tolist() for s in sets)))) == len(set().union(*map(shingles, texts)))


def test_components_match_brute_force(docs_of):
    rows = corpus()
    got = {r["doc_id"]: tuple(r)[1:] for r in near_duplicates(docs_of(rows)).collect()}
    assert got == brute(rows)


def test_many_copies_edited_until_they_fall_apart(docs_of):
    rng = random.Random(8)
    base = [f"w{i}" for i in range(150)]
    rows = [" ".join(base)]
    for i in range(300):
        # Copies of copies, so some are only similar through words new to both;
        # a few lose their end, so some are similar inside the first text alone.
        copy = rng.choice(rows[-20:]).split() if i % 3 == 0 else list(base)
        for _ in range(rng.choice([1, 3, 5, 7])):
            copy[rng.randrange(len(copy))] = f"w{rng.randrange(150, 170)}"
        rows.append(" ".join(copy[:rng.choice([len(copy), len(copy), 115, 108])]))
    rows = list(enumerate(rows))
    got = {r["doc_id"]: tuple(r)[1:] for r in near_duplicates(docs_of(rows)).collect()}
    assert got == brute(rows)
    assert len({low for _, low, _ in got.values()}) > 20


def test_short_texts_that_extend_each_other(docs_of):
    # 48 of 64 shingles in common are just enough, in every pair.
    rng = random.Random(3)
    long = [[f"w{rng.randrange(10**6)}" for _ in range(68)] for _ in range(1000)]
    rows = [(2 * i + k, " ".join(w[:n])) for i, w in enumerate(long) for k, n in enumerate((52, 68))]
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs_of(rows)).collect()}
    assert got == {d: d - d % 2 for d, _ in rows}


def test_one_document_of_each_group_stays(docs_of):
    text = "one two three four five six seven"
    docs = docs_of([(3, text), (2, text.upper()), (5, "else"), (5, "else"), (None, text), (9, None)])
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 2, 5, 5, 9]
    assert near_duplicates(docs_of([])).count() == 0


def test_long_chains_and_hubs(spark):
    links = [(i + 1, i) for i in range(10, 60)] + [(100, i) for i in range(101, 200)] + [(7, 7)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 10 for i in range(10, 61)}, **{i: 100 for i in range(100, 200)}}
