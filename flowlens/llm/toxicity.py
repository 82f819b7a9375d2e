"""Toxic documents and the sentences that make them so, learned from document labels.

A document is toxic if at least one of its sentences is. Each sentence gets a
probability from its words, and the document's is the noisy-or of them all:
1 - (1 - p1)(1 - p2).. Labels exist for documents only; the training passes each
document's error on to its sentences in proportion to their part in it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.text import slices

#: Labelled documents to learn from at most, and the longest of them, which bounds what the driver gets.
TRAINING_DOCUMENTS, TRAINING_CHARS = 10_000, 20_000
#: A word takes part if it is in so many training documents, and if its share of toxic ones
#: stands out from the average by this chi-square value.
MIN_DOCUMENTS, MIN_CHI_SQUARE = 5, 20.0
LEARNING_STEPS, LEARNING_RATE, SHRINKAGE = 400, 0.1, 1e-3

STEM = 4

_SENTENCE = re.compile(r"[.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class SentenceModel:
    bias: float
    weights: dict[str, float]

    def sentence(self, words: Iterable[str]) -> float:
        """Log-odds that a sentence with these words is toxic."""
        return self.bias + sum(self.weights.get(w, 0.0) for w in words)


def features(text: str) -> set[str]:
    """The words of a text, and their first four letters, so that other endings of a word count too."""
    words = set(_WORD.findall(text.lower()))
    return words | {w[:STEM] + "*" for w in words if len(w) > STEM}


def sentences(text: str) -> Iterator[set[str]]:
    return (found for s in _SENTENCE.split(text) if (found := features(s)))


def _telling_words(texts: list[str], toxic: np.ndarray) -> list[str]:
    """Words whose documents are toxic significantly more or less often than others."""
    seen, bad = Counter(), Counter()
    for text, label in zip(texts, toxic):
        words = features(text)
        seen.update(words)
        if label:
            bad.update(words)
    n, rate = len(toxic), toxic.mean()
    return sorted(w for w, k in seen.items() if k >= MIN_DOCUMENTS and k < n
                  and (bad[w] - k * rate) ** 2 * n / (k * (n - k) * rate * (1 - rate)) >= MIN_CHI_SQUARE)


def learn(texts: list[str], labels: list[int]) -> SentenceModel:
    """Fit the sentence weights by gradient steps on the documents' log-likelihood."""
    toxic = np.array(labels, bool)
    if not len(toxic) or toxic.all() or not toxic.any():
        return SentenceModel(float(np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5))) if len(toxic) else -5.0, {})
    words = _telling_words(texts, toxic)
    index = {w: i for i, w in enumerate(words)}
    # Sentences without a telling word differ only in number.
    found = [(d, [index[w] for w in s if w in index]) for d, text in enumerate(texts) for s in sentences(text)]
    plain = np.bincount([d for d, s in found if not s], minlength=len(toxic)).astype(float)
    telling = [(d, s) for d, s in found if s]
    owner = np.array([d for d, _ in telling], np.int64)
    word = np.array([w for _, s in telling for w in s], np.int64)
    sentence = np.repeat(np.arange(len(telling)), [len(s) for _, s in telling])
    weights = np.zeros(len(words) + 1)
    weights[-1] = -6.0
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, LEARNING_STEPS + 1):
        odds = weights[-1] + np.bincount(sentence, weights[word], len(telling))
        p, p_plain = 1 / (1 + np.exp(-odds)), 1 / (1 + np.exp(-weights[-1]))
        clean = np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-12)), len(toxic)) + plain * np.log1p(-p_plain)
        any_toxic = np.maximum(-np.expm1(clean), 1e-9)
        pull = np.where(toxic, -np.exp(clean) / any_toxic, 1.0)  # on each sentence, times its own p
        slope = p * pull[owner]
        gradient = np.append(np.bincount(word, slope[sentence], len(words)), slope.sum() + (plain * pull).sum() * p_plain)
        gradient = gradient / len(toxic) + SHRINKAGE * np.append(weights[:-1], 0.0) / len(words or [0])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        weights -= LEARNING_RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    return SentenceModel(float(weights[-1]), dict(zip(words, weights[:-1].tolist())))


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame) -> SentenceModel:
    """Learn from labelled documents that aren't held out, TRAINING_DOCUMENTS of them at most."""
    usable = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select(
        "doc_id", F.col("toxic").alias("is_toxic"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    rows = docs.select("doc_id", "text").where(F.length("text") <= TRAINING_CHARS).join(
        F.broadcast(chosen), "doc_id").select("text", "is_toxic").toArrow()
    return learn(rows.column("text").to_pylist(), rows.column("is_toxic").to_pylist())


SCORES = pa.schema({"score": pa.float64(), "sentences": pa.list_(pa.struct({"text": pa.string(), "score": pa.float64()}))})


def score_text(model: SentenceModel, text: str) -> dict:
    """The document's probability, and the sentences that are more likely toxic than not."""
    clean, found = 0.0, []
    for part in _SENTENCE.split(text):
        words = features(part)
        if words:
            p = 1 / (1 + np.exp(-model.sentence(words)))
            clean += np.log1p(-min(p, 1 - 1e-12))
            if p >= 0.5:
                found.append({"text": part.strip(), "score": float(p)})
    return {"score": float(-np.expm1(clean)), "sentences": found}


def score_documents(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """Score each whole text of ``docs`` (doc_id, text); other columns are ignored.

    Returns doc_id, held_out, score, predicted (1 from a score of 0.5), and the
    offending sentences. Texts without words score 0. Null ids aren't held out.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            made = pa.RecordBatch.from_pylist([score_text(model, t or "") for t in part.column("text").to_pylist()], SCORES)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *made.columns], ["doc_id", *SCORES.names])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, score double, sentences array<struct<text:string,score:double>>")
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")
