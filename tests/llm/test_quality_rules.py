import math
import re

import pytest

from clickstar.llm import quality_rules
from clickstar.llm.quality_rules import quality_verdicts

PROSE = "the cat of the house and a dog that was with it for %d days, as is on the %s of October"
ROWS = [(i, PROSE % (i, "x" * (i % 9)) + f"\nMore of it, and by {i} the rest.\n" + " ".join(f"the no{k} of, ma{k}" for k in range(9)), "en") for i in range(80)]
ROWS += [
    (100, None, "en"), (101, "", None), (102, "one\n\none\n one\none two\none two", "en"),
    (103, "a b c d e f g h a b c d e f g h i", "en"), (104, "z " * 30, "en"), (105, "é# $x\x0b|\n \n<>", "fr"),
    (106, " ".join(f"W{i}" for i in range(100)).replace("W", "LOUD"), "en"),
    (107, " ".join(f"the{i}$$$" for i in range(100)), "en"), (108, "a b c d e f g h i a b c d e f g h x " * 1, None),
    (109, "word%d " * 3000 % tuple(range(3000)), "en"), (None, "no id", "en"), (103, "same id", "en"),
]


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, lines = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    hit = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(8)} if len(runs) < 500 else set()
    failed = len(words) < 20 or 100 * len(hit) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(hit), failed


@pytest.fixture(scope="module")
def verdicts(docs_of):
    return quality_verdicts(docs_of(ROWS)).collect()


def test_counts_match_brute_force(verdicts):
    assert len(verdicts) == len(ROWS)
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted((tuple(r)[:7] for r in verdicts), key=key) == sorted(((d, *brute(t)) for d, t, _ in ROWS), key=key)


def test_only_odd_text_is_rejected(verdicts):
    kept = {r["doc_id"] for r in verdicts if r["kept"]}
    assert set(range(80)) <= kept
    assert not kept & {100, 101, 104, 106, 107}


def test_small_languages_have_a_reference(docs_of):
    finnish = "Talvella järven jää kantaa jo hyvin, ja lapset luistelevat sillä iltaan asti, kun aurinko laskee metsän taakse number%d. "
    rows = [(i, " ".join(PROSE % (i, k * "x") for k in range(4)), "en") for i in range(600)]
    rows += [(1000 + i, " ".join(finnish % (9 * i + k) + "sana%d" % (i * k) for k in range(4)), "fi") for i in range(5)]
    verdicts = {r["doc_id"]: r for r in quality_verdicts(docs_of(rows)).where("doc_id >= 1000").collect()}
    assert all(r["divergence"] < 0.5 for r in verdicts.values()) and len(verdicts) == 5


def js_distance(p, q):
    """Jensen-Shannon distance by its definition."""
    middle = [(a + b) / 2 for a, b in zip(p, q)]
    apart = lambda x: sum(a * math.log2(a / m) for a, m in zip(x, middle) if a)
    return math.sqrt((apart(p) + apart(q)) / 2)


def test_distance_matches_its_definition(spark):
    rows = [((3, 1, 0, 0, 6), (0.2, 0.2, 0.2, 0.2, 0.2)), ((1, 0, 0, 0, 0), (0.0, 1.0, 0.0, 0.0, 0.0)), ((1, 1, 2, 0, 0), (0.25, 0.25, 0.5, 0.0, 0.0))]
    bins = quality_rules.CHAR_BINS
    df = spark.createDataFrame([(*counts, list(reference)) for counts, reference in rows], [*bins, "reference"])
    got = [r[0] for r in df.select(quality_rules.distance(bins, df["reference"])).collect()]
    assert got == pytest.approx([js_distance([c / sum(p) for c in p], q) for p, q in rows], abs=1e-7)


def test_empty_table(docs_of):
    assert quality_verdicts(docs_of([])).count() == 0
