import random

from clickstar.llm.lines import deduplicated_lines, without_repeated_lines


def shingles(line):
    w = line.lower().split()
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)}


def brute(rows):
    """Each document's text without later matches, comparing every two lines."""
    lines = [(d, i, line, shingles(line)) for d, t in sorted(rows) for i, line in enumerate((t or "").split("\n"))]
    out = {d: [] for d, _ in rows}
    for k, (d, _, line, own) in enumerate(lines):
        if not any(own and 100 * len(own & s) >= 75 * len(own | s) for *_, s in lines[:k]):
            out[d].append(line)
    return {d: "\n".join(lines) for d, lines in out.items()}


def corpus():
    rng = random.Random(3)
    pool = [f"w{i}" for i in range(200)]
    lines = [" ".join(rng.choices(pool, k=rng.choice([2, 5, 8, 30, 60]))) for _ in range(60)]
    common = " ".join(rng.choices(pool, k=6))

    def edited(line):
        w = line.split()
        for _ in range(len(w) // 25):
            w[rng.randrange(len(w))] = rng.choice(pool)
        return " ".join(w)

    rows = [(d, "\n".join([edited(rng.choice(lines)) + rng.choice(["", "", " " + common]) for _ in range(rng.randrange(1, 9))])) for d in range(150)]
    return rows + [(200, None), (201, ""), (202, "\n\n"), (203, lines[0].upper()), (204, "long word " * 20_000)]


def test_lines_match_brute_force(docs_of):
    rows = corpus()
    got = without_repeated_lines(docs_of(rows)).collect()
    assert {r["row"]["doc_id"]: r["new_text"] or "" for r in got} == brute(rows)
    assert any(r["n_removed"] for r in got) and all(r["row"]["text"] == dict(rows)[r["row"]["doc_id"]] for r in got)


def test_documents_without_words_left_go(docs_of):
    line = "one two three four five six"
    docs = docs_of([(1, line + "\nown"), (2, line), (3, None), (4, "short\n" + line), (None, line), (1, line + "\nown")])
    out = deduplicated_lines(docs)
    assert out.columns == docs.columns
    rows = sorted((r["doc_id"] or 0, r["text"]) for r in out.collect() if r["text"])
    assert rows == [(0, line), (1, line + "\nown"), (1, line + "\nown"), (4, "short")]
    assert out.where("doc_id = 3").count() == 1
    assert without_repeated_lines(docs_of([])).count() == 0


def test_lines_with_a_common_phrase(docs_of):
    """More lines share a phrase than are compared pair by pair."""
    rng = random.Random(8)
    pool = [f"w{i}" for i in range(300)]
    phrase = " ".join(rng.choices(pool, k=12))
    own = [" ".join(rng.choices(pool, k=rng.choice([2, 4, 20]))) for _ in range(90)]
    rows = [(d, f"{phrase} {rng.choice(own)}" + rng.choice(["", " more"])) for d in range(160)]
    got = without_repeated_lines(docs_of(rows)).collect()
    assert {r["row"]["doc_id"]: r["new_text"] for r in got} == brute(rows)
    assert 0 < sum(r["n_removed"] for r in got) < len(rows)


def test_only_the_list_of_removed_lines_stays_stored(docs_of, new_tables):
    with new_tables() as names:
        assert without_repeated_lines(docs_of([(1, "one two three four five six"), (2, "one two three four five six")])).count() == 2
    assert names == ["removed-lines"]
