"""Periodic runs against a search that tries every period."""

import random
from hashlib import sha256

import numpy as np

from flowlens.llm.periodic import WaveletTree, find_runs, periodic_runs


def runs_by_trying(words):
    """All runs, found by comparing the words at every distance."""
    found, covered = [], set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period) and not any((start, length, p) in covered for p in range(1, period)):
                found.append((start, length, period))
            if end > start:
                covered.add((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


def random_words(rng):
    out = []
    for _ in range(rng.randrange(1, 6)):
        unit = [rng.choice("abc") for _ in range(rng.randrange(1, 14))]
        out += unit * rng.choice([1, 1, 3, 4, 5, 9]) + unit[:rng.randrange(len(unit) + 1)]
    return out


def test_next_values_in_ranges():
    rng = np.random.default_rng(2)
    for n in (1, 2, 7, 64, 300):
        values = rng.permutation(n)
        low, after = rng.integers(0, n, 200), rng.integers(0, n, 200)
        high = low + rng.integers(0, n - low + 1)
        expected = [min((v for v in values[a:b] if v > x), default=-1) for a, b, x in zip(low, high, after)]
        assert WaveletTree(values).successors(low, high, after).tolist() == expected


def test_runs_equal_those_found_by_trying_every_period():
    rng = random.Random(3)
    for _ in range(1500):
        words = random_words(rng)
        assert [tuple(r) for r in find_runs(np.array([ord(w) for w in words])).tolist()] == runs_by_trying(words)


def test_runs_of_a_table(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "one", "a " * 30_000, "same words here " * 4, "same words here " * 4, "Aa aa " * 9,
             " x  x\t x\n x \x1cx  x  x", *[" ".join(random_words(rng)) for _ in range(400)]]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "x " * 8, None), (5, texts[5], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, period string")
    got = periodic_runs(docs).collect()
    assert len(got) == len(rows) and [r.start for r in got if r.doc_id is None] == [0]
    for r in got:
        words = [w.decode() for w in ("x " * 8 if r.doc_id is None else texts[r.doc_id] or "").encode().split()]
        runs = [(0, 30_000, 1)] if r.doc_id == 4 else runs_by_trying(words)
        best = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=(None, None, None))
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
        assert r.exponent_milli == (1000 * r.length // r.period if runs else None)
        assert r.runs_sha256 == sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        text = "a" if r.doc_id == 4 else collapsed(words, runs)
        assert r.collapsed == text and r.collapsed_sha256 == sha256(text.encode()).hexdigest()
    assert periodic_runs(docs.limit(0)).collect() == []
