import random

from clickstar.llm.quality_model import fit_quality, good_documents, quality_scores

GOOD, LOUD = "a quiet line of plain words about the garden and its birds", "BUY NOW!!! $$$ WIN BIG *** CLICK"


def example(i):
    rng = random.Random(i)
    return i, " ".join(rng.choices((GOOD if i % 3 else LOUD).split(), k=30)), "en"


def test_unseen_documents_are_told_apart(docs_of, spark):
    docs = docs_of([example(i) for i in range(600)] + [(1000, None), (1001, ""), (None, "w " * 50_000)])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(7, 0), (None, 1), (8, None), (9, 9)],
                                   "doc_id long, quality int")
    model = fit_quality(docs, labels)
    assert 0 < len(model.rules) < 30
    rows = quality_scores(docs, model).collect()
    assert len(rows) == 603 and all(0 <= r["score"] <= 1 for r in rows)
    assert all(r["predicted"] == int(r["doc_id"] % 3 > 0) for r in rows if r["doc_id"] in range(400, 600))
    kept = good_documents(docs, model)
    assert kept.columns == docs.columns
    assert kept.count() == sum(r["predicted"] for r in rows)


def test_one_kind_of_label_or_none(docs_of, spark):
    docs = docs_of([example(i) for i in range(5)])
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r["score"] for r in quality_scores(docs, fit_quality(docs, none)).collect()} == {0.5}
    assert quality_scores(docs_of([]), fit_quality(docs, none)).count() == 0
