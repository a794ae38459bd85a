"""Language proportions of documents.

A text is taken as a mixture of languages, each with its own distribution of
byte n-grams. Expectation maximisation finds the proportions; a language enters
the mixture only if it raises the likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.tokens import text_slices

GRAM, BUCKET_BITS = 4, 16

#: Bytes in lower case; ASCII bytes that aren't letters count as a space.
_FOLD = np.array([b | 32 if chr(b).isalpha() and b < 128 else b if b > 127 else 32 for b in range(256)], np.uint32)


def gram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash bucket for the four bytes up to each byte of all texts, and each
    text's offsets. The first grams of a text see its own bytes only."""
    texts = pa.array(texts.fill_null(""), pa.large_string()) if texts.null_count else texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    folded = _FOLD[raw]
    grams = folded.copy()
    for back in range(1, GRAM):
        grams[back:] |= folded[:-back] << np.uint32(8 * back)
        for k in range(back):  # a text's first bytes follow a space, not the text before
            at = offsets[:-1][np.diff(offsets) > k] + k
            mask = np.uint32(0xFF << 8 * back)
            grams[at] = grams[at] & ~mask | np.uint32(32 << 8 * back)
    return (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS), offsets


@dataclass
class LanguageModel:
    """Languages and the log-likelihood of each n-gram bucket in each."""

    names: list[str]
    log_likelihood: np.ndarray  # bucket x language

    def mixture(self, buckets: np.ndarray, penalty: float) -> np.ndarray:
        """Proportions of the languages in a text. Each bucket is weighed by how
        often it occurs, so a long text needs no more memory with many languages."""
        found, times = np.unique(buckets, return_counts=True)
        logs = self.log_likelihood[found]
        best = int(np.argmax(times @ logs))
        share = np.zeros(len(self.names))
        share[best] = 1.0
        ratio = np.exp(np.minimum(logs - logs[:, best:best + 1], 60))
        chosen, gained = [best], 0.0
        while len(chosen) < len(self.names):
            mixed = ratio @ share
            # Adding a little of a language helps only where this mean exceeds 1.
            slope = times @ (ratio / mixed[:, None]) / len(buckets)
            slope[chosen] = 0
            new = int(np.argmax(slope))
            if slope[new] <= 1:
                break
            trial, gain = _maximise(ratio[:, [*chosen, new]], times)
            if gain - gained < penalty * np.log(len(buckets) + 1):
                break
            chosen, gained = [*chosen, new], gain
            share[chosen] = trial
        return share


def _maximise(ratio: np.ndarray, times: np.ndarray, rounds: int = 40) -> tuple[np.ndarray, float]:
    """Expectation maximisation of mixture shares, from equal ones."""
    share = np.full(ratio.shape[1], 1 / ratio.shape[1])
    for _ in range(rounds):
        joint = ratio * share
        new = times @ (joint / joint.sum(axis=1, keepdims=True)) / times.sum()
        done = np.abs(new - share).max() < 1e-3
        share = new
        if done:
            break
    return share, float(times @ np.log(ratio @ share))


def fit_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Count n-grams over all of ``docs`` that name a language. Every language
    with text is in the model, however little it has; each takes 256 KB."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}

        def out():
            for name, counts in held.items():
                some = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(some), pa.string()), pa.array(some, pa.int32()), pa.array(counts[some])],
                    ["name", "bucket", "n"])

        for batch in text_slices(batches, "text", 4_000_000):
            buckets, offsets = gram_buckets(batch["text"])
            names = np.array(batch["name"].to_pylist(), object)
            by_byte = np.diff(offsets)
            for name in set(names):
                own = buckets[np.repeat(names == name, by_byte)]
                held[name] = held.get(name, 0) + np.bincount(own, minlength=1 << BUCKET_BITS)
            if len(held) > 64:
                yield from out()
                held.clear()
        yield from out()

    named = docs.select(F.col(lang_col).alias("name"), F.col(text_col).alias("text")).where(
        "name is not null and text is not null")
    rows = named.mapInArrow(count, "name string, bucket int, n long").groupBy("name", "bucket").agg(F.sum("n").alias("n"))
    table = rows.toArrow()
    names, column = np.unique(np.array(table["name"].to_pylist(), object).astype(str), return_inverse=True)
    counts = np.zeros((1 << BUCKET_BITS, len(names)))
    counts[table["bucket"].to_numpy(), column] = table["n"].to_numpy()
    counts += 0.5
    return LanguageModel(names.tolist(), np.log(counts / counts.sum(axis=0)).astype(np.float32))


def predict_languages(docs: DataFrame, model: LanguageModel, penalty: float = 4.0) -> DataFrame:
    """One row per document: ``doc_id, lang_pred, score`` and all ``languages``
    of the mixture, the main one first.

    ``score`` is the main language's proportion. A null text, one without a
    letter, and every text if the model knows no language, are ``und`` with
    score 0. Repeated rows are predicted each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in text_slices(batches, "text", 4_000_000):
            buckets, offsets = gram_buckets(batch["text"])
            found, scores, every = [], [], []
            for k, lettered in enumerate(batch["lettered"].to_pylist()):
                share = known.mixture(buckets[offsets[k]:offsets[k + 1]], penalty) if lettered and known.names else []
                order = [i for i in np.argsort(share)[::-1] if share[i] > 0]
                found.append(known.names[order[0]] if order else "und")
                scores.append(min(1.0, float(share[order[0]])) if order else 0.0)
                every.append(",".join(known.names[i] for i in order))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found, pa.string()), pa.array(scores, pa.float64()), pa.array(every, pa.string())],
                ["doc_id", "lang_pred", "score", "languages"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return docs.select("doc_id", "text", lettered).mapInArrow(
        predict, f"doc_id {id_type}, lang_pred string, score double, languages string")
