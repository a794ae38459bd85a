import hashlib
import random

import numpy as np
import pytest

from clickstar.llm import repeats
from clickstar.llm.repeats import earlier_matches, without_repeats


def brute(rows):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for i in range(len(raw) - 99):
            if raw[i:i + 100] in seen:
                gone[i:i + 100] = True
            seen.add(raw[i:i + 100])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out[doc] = (len(raw), int(gone.sum()), int((gone[:-1] & ~np.r_[False, gone[:-2]]).sum()) if raw else 0, hashlib.sha256(kept).hexdigest())
    return out


def corpus():
    rng = random.Random(11)
    letters = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    passages = [letters(rng.choice([99, 100, 101, 130, 400])) for _ in range(12)]
    rows = ["".join(rng.choice([letters(rng.randrange(80)), rng.choice(passages)]) for _ in range(rng.randrange(7))) for _ in range(120)]
    rows += [rows[5], rows[6], "x" * 700, "x" * 250, "ab" * 300, passages[0] + letters(3) + passages[0], None, ""]
    return list(enumerate(rows))


@pytest.mark.parametrize("many", [20_000, 1])
def test_removed_bytes_match_brute_force(docs_of, monkeypatch, many):
    monkeypatch.setattr(repeats, "MANY_UNITS", many)
    rows = corpus()
    got = {r["doc_id"]: tuple(r)[1:] for r in without_repeats(docs_of(rows)).collect()}
    want = brute(rows)
    assert sum(w[1] for w in want.values()) > 5000
    assert got == want


def test_earlier_matches():
    data = np.frombuffer(b"x" * 150 + bytes(range(100)) + b"x" * 100 + bytes(range(100)), np.uint8)
    starts = np.array([0, 1, 50, 150, 250, 350])
    assert earlier_matches(data, starts).tolist() == [False, True, True, False, True, True]


def test_repeated_and_missing_ids(docs_of):
    text = "".join(random.Random(1).choices("abcdefghij", k=300))
    out = without_repeats(docs_of([(1, text), (1, text), (1, "other"), (None, text), (2, text[:99])]), with_bytes=True).collect()
    assert sorted((r["doc_id"] or 9, r["n_removed"], len(r["kept"])) for r in out) == [(1, 0, 5), (1, 0, 300), (1, 0, 300), (2, 0, 99), (9, 300, 0)]
    assert without_repeats(docs_of([])).count() == 0
