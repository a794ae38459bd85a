import os
import random

from tokenizers import Tokenizer

import corpus_pipeline

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PLAIN = "the garden river light stone bird window morning under slowly paper winter table walked green road letter often house near".split()
LOUD = "BUY NOW!!! $$$ WIN BIG *** CLICK".split()
SHARED = "this very line stands in more than one of the documents of this test"


def line(rng, words, n=25):
    return " ".join(rng.choices(words, k=n))


def test_stages_take_effect_one_after_another(docs_of, spark, tmp_path):
    """Documents are made up: even ids are plain, odd ones loud; some plain ones
    share a line or are copies."""
    rng = random.Random(5)
    texts = {i: "\n".join(line(rng, LOUD if i % 2 else PLAIN) for _ in range(4)) for i in range(400)}
    for i in (20, 40, 60):
        texts[i] += "\n" + SHARED
    rows = [(i, t, "en", "web") for i, t in texts.items()]
    rows += [(1000, texts[2], "en", "web"), (1002, texts[4] + " again", "en", "web")]
    rows += [(None, line(rng, PLAIN, 90), "en", "web"), (1004, None, None, None), (1006, "", "en", "web")]
    docs_of(rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1 - i % 2) for i in range(300)], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet"))

    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "start").collect()
    ids = {}
    for p in pieces:
        ids.setdefault(p["doc_id"], []).extend(p["ids"])
    shared = Tokenizer.from_file(PATH).encode(SHARED, add_special_tokens=False).ids

    assert {d for d in ids if d is not None and d < 1000} == set(range(0, 400, 2))
    assert None in ids and not {1000, 1002} & set(ids)
    assert [d for d, t in ids.items() if t[-len(shared) - 1:-1] == shared] == [20]


def test_empty_tables(docs_of, spark, tmp_path, new_tables):
    docs_of([]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    with new_tables() as names:
        assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert [n for n in names if n.startswith("pipeline-")] == ["pipeline-packing"]
