"""The documents that match given texts best, by the terms they share.

Each task indexes some documents at a time. Every term's posting list is cut into
blocks of documents that resemble each other, and a block keeps, for each term, the
largest share that one of its documents can add to a score. A text's terms, weighted
against these summaries, bound the scores of a whole block. Only blocks whose bound
is below the scores found already are passed over, so the ranking is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.text import slices
from flowlens.llm.workspace import Workspace

#: Documents that are returned for each text.
BEST = 10
#: Documents in a block of a posting list, on average.
BLOCK = 16
#: Numbers by which documents are compared to form blocks.
SKETCH = 16
#: Cells (terms times documents) of one index.
CELLS = 12_000_000
#: Texts, and characters of them, that are searched for in one pass over the documents.
TOGETHER, TOGETHER_CHARS = 2_000, 4_000_000
#: Letters, digits and all bytes beyond ASCII form terms; A-Z count as a-z.
_TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(_TERM_BYTES).split()


class Wanted:
    """Texts to search for, as numbers of their terms, from 1 on."""

    def __init__(self, items: list[tuple[int, int | None, str]]):
        self.items = [(number, item_id) for number, item_id, _ in items]
        distinct = [sorted(set(terms_of(text.encode()))) for _, _, text in items]
        self.numbers = {term: i + 1 for i, term in enumerate(sorted(set().union(*distinct)))}
        self.terms = [np.array([self.numbers[t] for t in terms], np.int64) for terms in distinct]

    def partners(self) -> list[np.ndarray]:
        """For each term, the terms of all texts that hold it."""
        sets: list[list[np.ndarray]] = [[] for _ in range(len(self.numbers) + 1)]
        for terms in self.terms:
            for term in terms.tolist():
                sets[term].append(terms)
        return [np.unique(np.concatenate(s)) if s else np.empty(0, np.int64) for s in sets]


def count_terms(docs: DataFrame, wanted: Wanted) -> DataFrame:
    """doc_id, n (all terms), and the wanted terms with their counts, of each document that has terms."""
    numbers, width = wanted.numbers, len(wanted.numbers) + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = [terms_of(t or b"") for t in part.column(1).to_pylist()]
            hits = [list(filter(None, map(numbers.get, w))) for w in words]
            cells = np.repeat(np.arange(len(words)), list(map(len, hits))) * width + np.array([h for each in hits for h in each], np.int64)
            cells, counts = np.unique(cells, return_counts=True)
            ends = pa.array(np.searchsorted(cells, np.arange(len(words) + 1) * width), pa.int32())
            batch = pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(list(map(len, words)), pa.int64()), pa.ListArray.from_arrays(ends, pa.array(cells % width, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))], ["doc_id", "n", "terms", "counts"])
            yield batch.filter(pa.array([bool(w) for w in words]))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, n long, terms array<int>, counts array<int>")


@dataclass
class Statistics:
    """What scores depend on besides a document: how many there are, their terms, and the weight of each wanted term."""

    documents: int
    all_terms: int
    weights: np.ndarray

    @classmethod
    def of(cls, counted: DataFrame, width: int) -> Statistics:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            holding = np.zeros(width, np.int64)
            for part in batches:
                holding += np.bincount(part.column(0).flatten().to_numpy(), minlength=width)
            used = np.flatnonzero(holding)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(holding[used])], ["term", "documents"])

        documents, all_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        weights = np.zeros(width, np.int64)
        rows = counted.select("terms").mapInArrow(run, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("df"))
        for row in rows.collect():
            weights[row.term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * row.df + 1)))
        return cls(documents, all_terms, weights)

    def shares(self, n: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What a term that occurs ``counts`` times among ``n`` adds to a score, before its weight."""
        lengths = 10 + 90 * n * self.documents // max(1, self.all_terms)
        return 1_000_000_000 * counts // (1000 * counts + 8 * lengths)


class BlockIndex:
    """Posting lists of some documents in blocks, which are formed when a term is first asked for."""

    def __init__(self, rows: np.ndarray, terms: np.ndarray, shares: np.ndarray, documents: int, weights: np.ndarray,
                 partners: list[np.ndarray]):
        self.partners = partners
        self.shares = np.zeros((len(weights), documents), np.int32)
        self.shares[terms, rows] = shares
        self.most = np.zeros(len(weights), np.int64)
        np.maximum.at(self.most, terms, shares)
        order = np.argsort(terms, kind="stable")
        self.postings, self.ends = rows[order], np.searchsorted(terms[order], np.arange(len(weights) + 1))
        directions = np.random.default_rng(3).standard_normal((len(weights), SKETCH)).astype(np.float32) * weights[:, None]
        sketch = np.zeros((documents, SKETCH), np.float32)
        held, firsts = np.unique(rows, return_index=True)
        if len(held):
            sketch[held] = np.add.reduceat(directions[terms] * shares[:, None].astype(np.float32), firsts)
        self.sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)
        self.made: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The term's documents by block, where blocks begin and end, and their largest shares of each partner term."""
        if term not in self.made:
            docs = self.postings[self.ends[term]:self.ends[term + 1]]
            nearest = np.argmax(self.sketch[docs] @ self.sketch[docs[::BLOCK]].T, axis=1)
            order = np.argsort(nearest, kind="stable")
            docs, nearest = docs[order], nearest[order]
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(nearest)) + 1, [len(docs)]])
            summary = np.maximum.reduceat(self.shares[np.ix_(self.partners[term], docs)], cuts[:-1], axis=1)
            self.made[term] = docs, cuts, summary
        return self.made[term]


class Best:
    """The best documents found so far for one text: higher scores first, then smaller ids, those without an id last."""

    def __init__(self, count: int):
        self.count = count
        self.scores, self.ids, self.no_id = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)

    @property
    def least(self) -> int:
        """The smallest score that can still be among the best."""
        return int(self.scores[-1]) if len(self.scores) == self.count else 1

    def offer(self, scores: np.ndarray, ids: np.ndarray, no_id: np.ndarray) -> None:
        good = scores >= self.least
        scores = np.concatenate([self.scores, scores[good]])
        ids, no_id = np.concatenate([self.ids, ids[good]]), np.concatenate([self.no_id, no_id[good]])
        order = np.lexsort((ids, no_id, -scores))[:self.count]
        self.scores, self.ids, self.no_id = scores[order], ids[order], no_id[order]


def search(index: BlockIndex, terms: np.ndarray, weights: np.ndarray, best: Best, ids: np.ndarray, no_id: np.ndarray) -> None:
    """Offer ``best`` every document of the index that can be among the best for a text of these terms."""
    most = weights[terms] * index.most[terms]
    order = np.argsort(-most, kind="stable")
    terms, most = terms[order], most[order]
    possible = np.cumsum(most[::-1])[::-1]
    done = np.zeros(len(ids), bool)
    for i, term in enumerate(terms.tolist()):
        # Documents without any of the terms before this one can't score more.
        if possible[i] < best.least:
            break
        docs, cuts, summary = index.blocks(term)
        rest = terms[i:]
        bounds = weights[rest] @ summary[np.searchsorted(index.partners[term], rest)]
        left, size = np.argsort(-bounds, kind="stable"), 4
        while len(left := left[bounds[left] >= best.least]):
            now, left, size = left[:size], left[size:], size * 4
            found = np.concatenate([docs[a:b] for a, b in zip(cuts[now].tolist(), cuts[now + 1].tolist())])
            found = found[~done[found]]
            done[found] = True
            best.offer(weights[terms] @ index.shares[np.ix_(terms, found)], ids[found], no_id[found])


FOUND = pa.schema({"item": pa.int64(), "item_id": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()})


def _searcher(wanted: Wanted, facts: Statistics, count: int):
    together = max(1, CELLS // len(facts.weights))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partners, best = wanted.partners(), [Best(count) for _ in wanted.items]
        for part in slices(batches, together):
            ids, n, terms, counts = part.columns
            row = np.repeat(np.arange(len(n)), np.diff(terms.offsets.to_numpy()))
            terms, counts = terms.flatten().to_numpy().astype(np.int64), counts.flatten().to_numpy().astype(np.int64)
            index = BlockIndex(row, terms, facts.shares(n.to_numpy()[row], counts), len(n), facts.weights, partners)
            no_id, ids = ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
            for its_terms, its_best in zip(wanted.terms, best):
                search(index, its_terms, facts.weights, its_best, ids, no_id)
        sizes = [len(b.scores) for b in best]
        owner = np.repeat(np.arange(len(best)), sizes).tolist()
        yield pa.RecordBatch.from_arrays(
            [pa.array([wanted.items[k][0] for k in owner], pa.int64()), pa.array([wanted.items[k][1] for k in owner], pa.int64()),
             pa.array(np.concatenate([np.empty(0, np.int64), *(b.ids for b in best)]), mask=np.concatenate([np.empty(0, bool), *(b.no_id for b in best)])),
             pa.array(np.concatenate([np.empty(0, np.int64), *(b.scores for b in best)]))], schema=FOUND)
    return run


def _in_parts(items: DataFrame) -> Iterator[Wanted]:
    """The texts to search for, in parts that each fit into memory."""
    held, chars = [], 0
    for number, row in enumerate(items.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit(""))).toLocalIterator()):
        held.append((number, *row))
        chars += len(row[1])
        if len(held) == TOGETHER or chars > TOGETHER_CHARS:
            yield Wanted(held)
            held, chars = [], 0
    if held:
        yield Wanted(held)


def rank_documents(docs: DataFrame, items: DataFrame, count: int = BEST) -> DataFrame:
    """The ``count`` best documents (doc_id, text) for each of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score. A document scores by each
    distinct term of the item that it holds: more for rare terms, for more
    occurrences and for shorter documents. Documents that score 0 are left out.
    Of equal scores the smaller doc_id comes first, and null ids last. Null and
    empty texts have no terms; repeated documents and items are ranked each.
    Other columns are ignored. Items are searched for in parts, each in a pass
    over all documents.
    """
    ws = Workspace(docs.sparkSession, "ranked-search")
    found = docs.sparkSession.createDataFrame([], "item long, item_id long, doc_id long, score long")
    for wanted in _in_parts(items):
        counted = ws.save(count_terms(docs, wanted))
        facts = Statistics.of(counted, len(wanted.numbers) + 1)
        found = found.union(ws.save(counted.mapInArrow(_searcher(wanted, facts, count), found.schema)))
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", place).where(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")
