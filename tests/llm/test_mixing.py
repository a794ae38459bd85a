import pytest

from clickstar.llm.mixing import capped_shares, mix_documents, mix_report


def test_capped_shares():
    assert capped_shares([10, 10, 10], [1, 2, 3], 3) == pytest.approx([5, 10, 15])
    # The third source is full at 3 * 2; the rest is shared 1 : 2.
    assert capped_shares([50, 50, 2], [1, 2, 3], 3) == pytest.approx([32, 64, 6])
    assert capped_shares([0, 4], [1, 2], 3) == pytest.approx([0, 4])
    assert capped_shares([], [], 3) == []


def corpus(docs_of, n=3000):
    # Source c holds most documents; one source is null, one empty.
    source = lambda i: ["a", "b", "c", "c", "c", "c", None, ""][i % 8]
    return docs_of([(i, "w " * (i % 17), "en", source(i)) for i in range(n)] + [(n, None, "en", "a")])


def test_sources_meet_their_targets(docs_of):
    rows = mix_report(corpus(docs_of)).collect()
    assert len(rows) == 3001
    by_target = {}
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"] and (r["size"] == 0 or r["taken"] % r["size"] == 0)
        by_target.setdefault((r["source_size"], r["target"]), []).append(r["taken"])
    assert sum(t for _, t in by_target) == pytest.approx(sum(r["size"] for r in rows))
    for (_, target), taken in by_target.items():
        assert abs(sum(taken) - target) <= 9  # half of the longest document
    assert sorted(rows) == sorted(mix_report(corpus(docs_of).repartition(5)).collect())


def test_mixed_corpus_repeats_documents(docs_of):
    docs = corpus(docs_of, 400)
    taken = {r["doc_id"]: r["copies"] for r in mix_report(docs).collect()}
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    counts = {r["doc_id"]: r["n"] for r in mixed.groupBy("doc_id").agg({"*": "count"}).toDF("doc_id", "n").collect()}
    assert counts == {d: n for d, n in taken.items() if n}


def test_empty_table_and_empty_texts(docs_of):
    assert mix_report(docs_of([])).count() == 0
    assert [r["taken"] for r in mix_report(docs_of([(1, None), (None, " ")])).collect()] == [0, 0]
