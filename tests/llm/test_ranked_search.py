"""The ranking equals one for which every document is scored."""

import math
import random
import re
from collections import Counter

from flowlens.llm import ranked_search
from flowlens.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def scored(docs, items, count):
    """item_id, rank, doc_id, score of the best documents, all of which are scored."""
    bags = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, all_terms = len(bags), sum(b.total() for _, b in bags)
    holding = Counter(t for _, b in bags for t in b)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in holding.items()}
    out = []
    for item_id, text in items:
        best = []
        for i, bag in bags:
            m = 10 + 90 * bag.total() * n_docs // all_terms
            score = sum(weight[t] * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in set(terms(text)) if t in bag)
            if score > 0:
                best.append((-score, i is None, i or 0, i))
        best.sort()
        out += [(item_id, rank + 1, b[3], -b[0]) for rank, b in enumerate(best[:count])]
    return sorted(out, key=str)


def test_ranking_equals_that_of_all_scores(spark, monkeypatch):
    rng = random.Random(7)

    def text(n):
        return " ".join(rng.choice(["W", "w"]) + str(int(rng.paretovariate(0.5)) % 3000) + rng.choice(["", "", ".", "-É"]) for _ in range(n))

    docs = [(i, text(rng.randrange(1, 120))) for i in range(3000)]
    items = [(i, text(rng.randrange(1, 40))) for i in range(60)]
    docs += [(4000 + i, items[i % 7][1]) for i in range(400)]  # large groups of equal scores
    docs += [(5000, None), (5001, ""), (5002, "!?"), (None, docs[5][1]), (None, items[1][1]), (7, docs[7][1]), (5003, text(60_000))]
    items += [(100, None), (101, ""), (102, "absent"), (3, items[3][1]), (None, items[4][1])]
    rng.shuffle(docs)
    table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, score string").repartition(3)
    wanted = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int")
    expected = scored(docs, items, 10)
    assert sorted(map(tuple, rank_documents(table, wanted).collect()), key=str) == expected
    # Several parts of items and many small indexes give the same.
    monkeypatch.setattr(ranked_search, "TOGETHER", 25)
    monkeypatch.setattr(ranked_search, "CELLS", 100_000)
    assert sorted(map(tuple, rank_documents(table, wanted).collect()), key=str) == expected
    assert rank_documents(table.limit(0), wanted).collect() == rank_documents(table, wanted.limit(0)).collect() == []
