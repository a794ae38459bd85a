import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from clickstar.llm.packing import best_fit_decreasing, pack_documents
from clickstar.llm.tokens import WordEncoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["Hello, World! It's 1999.", None, "", " \t", "été ΣΣ ́x", "a\x1cb\x85c d", "don't 'S ...,!",
         "<|endoftext|> x<|endoftext|>", "word " * 9000, "\U0001f600 naïve cafÉ", "same same same"]


def test_word_encoder_equals_the_tokenizer():
    tokenizer = Tokenizer.from_file(PATH)
    for limit in (0, 10**6):
        ids, offsets = WordEncoder(PATH, max_words=limit).encode(pa.array(TEXTS))
        got = [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])]
        assert got == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_best_fit_takes_the_tightest_window():
    rng = random.Random(1)
    lengths = [rng.randint(1, 100) for _ in range(500)]
    placed, filled = best_fit_decreasing(lengths, 100)
    rooms = []  # the same packing with a plain search
    for n in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= n]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else 100) - n)
    assert sorted(100 - f for f in filled) == sorted(rooms)
    assert all(o + n <= filled[w] for (w, o), n in zip(placed, lengths))


def test_pieces_rebuild_every_document(docs_of):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (3, "same id")]
    rows += [(100 + i, "word " * (i * 37 % 900)) for i in range(300)]
    pieces = pack_documents(docs_of(rows).coalesce(1), with_ids=True, block_tokens=60_000).collect()
    tokenizer = Tokenizer.from_file(PATH)
    want = sorted(tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for _, t in rows)
    docs, sequences = {}, {}
    for p in pieces:
        assert len(p["ids"]) == p["length"] > 0
        assert p["ids_crc32"] == zlib.crc32(np.array(p["ids"], "<u4").tobytes())
        if p["doc_id"] != 3:
            docs.setdefault(p["doc_id"], []).append(p)
        sequences.setdefault(p["sequence_id"], []).append(p)
    docs = [sum((p["ids"] for p in sorted(ps, key=lambda p: p["start"])), []) for ps in docs.values()]
    docs += [p["ids"] for p in pieces if p["doc_id"] == 3]
    assert sorted(docs) == want
    padding = total = 0
    for ps in sequences.values():
        at = 0
        for p in sorted(ps, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 2048
        total += at
        padding += 0 if at & (at - 1) == 0 else 2048 - at
    assert padding < 0.01 * total


def test_empty_table(docs_of):
    assert pack_documents(docs_of([])).count() == 0
