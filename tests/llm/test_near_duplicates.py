"""Near-duplicate groups against a comparison of every pair."""

import random
from itertools import combinations

import numpy as np

from flowlens.llm.near_duplicates import RANKS, near_duplicates, signatures

SCHEMA = "doc_id long, text string, kept string, cell long"


def shingles(text):
    words = (text or "").encode().lower().split()
    width = min(5, len(words))
    return set(zip(*(words[k:] for k in range(width)))) if words else set()


def every_pair(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if sets[a] and sets[b] and 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def edited(words, share, rng):
    return [f"x{rng.randrange(10**6)}" if rng.random() < share else w for w in words]


def made_up_rows():
    rng = random.Random(7)
    base = [f"w{rng.randrange(400)}" for _ in range(120)]
    texts = [" ".join(edited(base, rng.choice([0, 0.01, 0.03, 0.05]), rng)) for _ in range(150)]
    texts += [None, "", " \n\t", "one", "ONE", "one two three", "a b c d e", "a b c d e f", "word " * 30_000, "É è", "é è"]
    texts += [" ".join(f"v{rng.randrange(5000)}" for _ in range(rng.randrange(1, 90))) for _ in range(60)]
    return list(enumerate(texts))


def test_groups_equal_those_of_every_pair(spark, monkeypatch):
    rows = made_up_rows()
    df = spark.createDataFrame([(i, t, "extra", 1) for i, t in rows], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(df).collect()}
    assert got == every_pair(rows)


def test_repeated_and_missing_ids(spark):
    text = "a made up text of more than five words"
    rows = [(3, text, None, None), (3, text, None, None), (None, text, None, None), (None, "only here", None, None),
            (None, None, None, None)]
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(0, 0, True), (0, 0, True), (0, 3, False), (3, 3, True), (3, 3, True)]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_equal_ranks_estimate_the_similarity():
    rng = np.random.default_rng(3)
    errors = []
    for _ in range(40):
        pool = rng.integers(0, 2**63, 400).astype(np.uint64)
        a, b = signatures([pool[:300], pool[100:]])
        errors.append((a == b).mean() - 0.5)
    assert abs(np.mean(errors)) < 0.02
    # Spread below that of as many independent minima, sqrt(0.25 / RANKS).
    assert np.std(errors) < 1.1 * (0.25 / RANKS) ** 0.5
