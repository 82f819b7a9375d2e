"""Recall on reworded benchmark items, and texts and benchmarks that are searched in parts."""

import random

import numpy as np

from flowlens.llm import decontamination
from flowlens.llm.decontamination import find_leaks


def reworded(rng, text, vocabulary):
    """A fifth of the words replaced, dropped or doubled. The last sentence, the answer, stays."""
    *question, answer = text.split(". ")
    words = " . ".join(question).split()
    for i in rng.sample(range(len(words)), len(words) // 5):
        words[i] = rng.choice([rng.choice(vocabulary), "", f"{words[i]} {rng.choice(vocabulary)}"])
    return f"{' '.join(words)}. {answer}"


def test_reworded_items_are_found(spark, monkeypatch):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(6000)]

    def words(n):
        return " ".join(vocabulary[int(rng.paretovariate(0.2)) % 6000] for _ in range(n))

    items = [f"{words(rng.randrange(20, 80))}. so it is {words(2)}." for _ in range(150)]
    texts, planted = [], set()
    for i in range(1500):
        parts = [words(rng.randrange(200)), words(rng.randrange(200))]
        if i % 5 == 0:
            parts.insert(1, reworded(rng, items[i // 5 % 150], vocabulary))
            planted.add((i, i // 5 % 150))
        texts.append(" ".join(parts))
    long = words(30_000).split()
    long[17_000:17_000] = items[3].split()
    texts.append(" ".join(long))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string").coalesce(1)
    whole = {(r.doc_id, r.item_id): r.first_word for r in find_leaks(docs, benchmark).collect()}
    assert len(planted & whole.keys()) >= 0.9 * len(planted)
    assert 16_800 < whole.pop((1500, 3)) <= 17_000
    assert len(whole.keys() - planted) <= 3
    monkeypatch.setattr(decontamination, "MAX_ITEMS", 80)
    parts = {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()}
    assert len(planted & parts) >= 0.9 * len(planted) and len(parts - planted) <= 4


def test_latent_space_is_fitted_to_every_passage(spark):
    rng = random.Random(12)
    texts = [" ".join(f"w{rng.randrange(9000)}" for _ in range(n)) for n in [2400] * 1100 + [5, 24, 25, 48]]
    docs = spark.createDataFrame([(t,) for t in texts + [None, ""]], "text string").selectExpr("cast(text as binary)")
    surveyed = decontamination.survey(docs)
    passages = surveyed.where("terms is not null").selectExpr("sum(length(terms)) / 2").first()[0] / decontamination.PASSAGE
    assert passages == 1100 * 100 + 1 + 1 + 2 + 2
    assert decontamination.document_frequencies(surveyed)[decontamination.TERMS] == len(texts)


def test_term_vectors_are_the_leading_singular_vectors(spark):
    # Passages of one kind of words each, so that the leading directions are known.
    kinds = [[f"kind{k}word{i}".encode() for i in range(decontamination.PASSAGE)] for k in range(20)]
    terms = [decontamination.terms_of(words).astype(np.uint16) for words in kinds]
    rows = [(bytearray(t.tobytes()),) for k, t in enumerate(terms) for _ in range(k + 1)]
    vectors = decontamination.latent_space(spark.createDataFrame(rows, "terms binary"), np.ones(decontamination.TERMS, np.float32))
    sums = np.stack([vectors[t].sum(axis=0) for t in terms])
    sums /= np.linalg.norm(sums, axis=1, keepdims=True)
    assert np.abs(sums @ sums.T - np.eye(20)).max() < 0.1
