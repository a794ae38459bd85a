import hashlib
import re

from clickstar.llm.exact import exact_duplicates

ROWS = [(1, "a  b"), (2, "a b"), (3, "a b "), (4, None), (5, ""), (6, "c"), (7, "a\tb"), (7, "a\nb"), (None, "a b"),
        (8, "long " * 50_000), (9, "long " * 50_000), (10, "x"), (None, "y"), (None, "y")]


def brute(rows):
    same = {}
    for doc, text in rows:
        same.setdefault(re.sub(r"[ \t\n\v\f\r]+", " ", text or ""), []).append(doc)
    return {t: (min((d for d in ids if d is not None), default=None), len(ids)) for t, ids in same.items()}


def test_groups_match_brute_force(docs_of):
    got = exact_duplicates(docs_of(ROWS)).collect()
    want = {hashlib.sha256(t.encode()).hexdigest(): v for t, v in brute(ROWS).items()}
    assert len(got) == len(ROWS)
    assert {r["text_sha256"]: (r["keep_id"], r["group_size"]) for r in got} == want
    kept = [r["text_sha256"] for r in got if r["kept"]]
    assert sorted(kept) == sorted(want), "exactly one row of each group stays"
    assert all(r["doc_id"] == r["keep_id"] for r in got if r["kept"])


def test_many_copies_and_many_single_texts(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "if(id % 3 = 0, 'same text', concat('text ', id)) as text")
    out = exact_duplicates(docs)
    assert out.where("kept").count() == 20_000 - 6667 + 1
    assert out.where("group_size > 1").select("keep_id", "group_size").distinct().collect() == [(0, 6667)]


def test_empty_table(docs_of):
    assert exact_duplicates(docs_of([])).count() == 0
