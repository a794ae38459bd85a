import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clickstar.llm import alignment
from clickstar.llm.alignment import alignment_report, byte_level_alphabet, common_ends

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = ["Hello,  World! It's 1999.", None, "", " \t", " ", "été ΣΣ ́x ", "a\x1cb\x85c d\n\n e", "don't 'S ...,!",
         "<|endoftext|> <s> x</s>", "unbelievable tokenization " * 700, "\U0001f600 naïve cafÉ 東京都", "a▁b c",
         "same same same", "  x  y", "nospace" * 500, "\x00 a"]


def ends(tokens):
    at, out = 0, []
    for t in tokens:
        at += len(t)
        out.append(at)
    return out


def brute(texts):
    """Encodes whole texts and compares every two tokens near each other."""
    a_model = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    alphabet, rows, counts = byte_level_alphabet(), [], Counter()
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        bytes_a = [bytes(alphabet[c] for c in a_model.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:-1], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode()
                   for p in map(b_model.id_to_piece, b)]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            rows.append(([], [], [], []))
            continue
        ends_a, ends_b = ends(bytes_a), ends(bytes_b)
        links, j = [], 0
        for i, end in enumerate(ends_a):
            while ends_b[j] <= end - len(bytes_a[i]):
                j += 1
            k = j
            while k < len(b) and ends_b[k] - len(bytes_b[k]) < end:
                links.append((a[i], b[k]))
                k += 1
        cuts = sorted(set(ends_a) & set(ends_b))
        groups = [([x for x, e in zip(a, ends_a) if low < e <= high], [x for x, e in zip(b, ends_b) if low < e <= high])
                  for low, high in zip([0, *cuts], cuts)]
        rows.append((a, b, groups, links))
        counts.update(links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    out = []
    for a, b, groups, links in rows:
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out.append((len(a), len(b), len(groups), len(links), sum(counts[k] == most[k[1]] for k in links),
                    sum(counts[k] for k in links), hashlib.sha256(text.encode()).hexdigest() if a else ""))
    return out


def test_common_ends():
    rng = np.random.default_rng(2)
    for size in (1, 5, 60, 900):
        a, b = (np.unique(np.append(rng.integers(1, 1000, size), 1000)) for _ in range(2))
        assert common_ends(a, b, np.array([len(a) - 1])).tolist() == np.isin(a, b).tolist()
    assert len(common_ends(*[np.zeros(0, np.int64)] * 3)) == 0


@pytest.mark.parametrize("frequent", [1 / 100_000, 1 / 50, 2])
def test_report_matches_whole_text_encoding(docs_of, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    rows = list(enumerate(TEXTS)) + [(None, "no id"), (12, "same same same")]
    got = alignment_report(docs_of(rows)).collect()
    want = [(d, *r) for (d, _), r in zip(rows, brute([t for _, t in rows]))]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_no_rows(docs_of):
    assert alignment_report(docs_of([])).count() == 0
