"""Benchmark items that leaked into a corpus, found by latent semantic retrieval.

Texts are cut into passages of words weighted by TF-IDF. A randomised singular
value decomposition of all of them, computed over the cluster, gives a space of
few dimensions in which passages with related wording lie close. Each overlapping
passage is compared with all items there; the close ones are checked for the
longest common subsequence of words and for the item's answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.text import slices, split_words, word_hashes
from flowlens.llm.workspace import Workspace

#: Words are hashed to this many terms.
TERMS = 1 << 15
#: Dimensions of the latent space, and passes over all passages that sharpen it.
RANK, PASSES = 128, 2
#: Words in a passage, and from one passage to the next.
PASSAGE, STRIDE = 24, 8
MIN_COSINE = 0.45
#: Share of an item's words found in order that makes a leak; from the lower one on, if the answer is there too.
SURE_SHARE, LIKELY_SHARE = 0.75, 0.55
#: Items that go to all tasks at a time, and characters of them; larger benchmarks are searched for in parts.
MAX_ITEMS, MAX_CHARS = 20_000, 20_000_000
#: Words of a text that are searched at a time, besides those around them.
SECTION = 8192
TERM_BLOCK = 1024
#: Passages that are multiplied at a time.
MULTIPLIED = 16
_SENTENCES = re.compile(rb"(?<=[.!?])\s+|\n+")


def terms_of(words: list[bytes]) -> np.ndarray:
    return (word_hashes(words) & np.uint64(TERMS - 1)).astype(np.int64)


@dataclass
class Item:
    """A benchmark item with what its checks need."""

    item_id: int
    words: list[bytes]
    answer: list[bytes]
    places: dict[bytes, int]


def make_item(item_id: int, text: str) -> Item | None:
    """The answer is the item's last sentence of three words or more; null without words."""
    words = split_words(text.encode())
    if not words:
        return None
    endings = [s for part in _SENTENCES.split(text.encode()) if len(s := split_words(part)) >= 3]
    places: dict[bytes, int] = {}
    for i, word in enumerate(words):
        places[word] = places.get(word, 0) | 1 << i
    return Item(item_id, words, endings[-1] if endings else words, places)


def common_subsequence(item: Item, region: list[bytes]) -> int:
    """Length of the longest common subsequence, by one big-integer step for each word of ``region``."""
    everything = (1 << len(item.words)) - 1
    gaps = everything
    for word in region:
        places = item.places.get(word)
        if places:
            hit = gaps & places
            gaps = ((gaps + hit) | (gaps - hit)) & everything
    return len(item.words) - gaps.bit_count()


def _holds(region: list[bytes], answer: list[bytes]) -> bool:
    return any(region[i:i + len(answer)] == answer for i, w in enumerate(region) if w == answer[0])


def passage_sums(vectors: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Sums of the terms' vectors over each passage."""
    whole = len(terms) // STRIDE * STRIDE
    steps = sum(vectors[terms[k:whole:STRIDE]] for k in range(STRIDE))
    if whole < len(terms):
        steps = np.concatenate([steps, vectors[terms[whole:]].sum(axis=0, keepdims=True)])
    wide = PASSAGE // STRIDE
    if len(steps) <= wide:
        return steps.sum(axis=0, keepdims=True)
    return sum(steps[k:len(steps) - wide + 1 + k] for k in range(wide))


def passage_starts(length: int) -> list[int]:
    """Where the passages that cover a text of ``length`` words begin. The last one ends with the text."""
    return [*range(0, length - PASSAGE, PASSAGE), max(0, length - PASSAGE)]


def passages_of(terms: np.ndarray) -> np.ndarray:
    """The terms of the passages that cover a text, one after the other. A shorter text is repeated."""
    long = terms if len(terms) >= PASSAGE else np.resize(terms, PASSAGE)
    return long[np.array(passage_starts(len(terms)))[:, None] + np.arange(PASSAGE)].ravel().astype(np.uint16)


def survey(texts: DataFrame) -> DataFrame:
    """For each task, the number of its texts with each term (TERMS: with any), and all passages of them."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(TERMS + 1, np.int64)
        schema = pa.schema({"term": pa.int64(), "texts": pa.int64(), "terms": pa.binary()})
        for part in slices(batches):
            passages = [np.empty(0, np.uint16)]
            for text in part.column(0).to_pylist():
                terms = terms_of(split_words(text))
                if len(terms):
                    counts[TERMS] += 1
                    counts[np.unique(terms)] += 1
                    passages.append(passages_of(terms))
            held = np.concatenate(passages)
            for start in range(0, len(held), SECTION * PASSAGE):
                some = held[start:start + SECTION * PASSAGE].tobytes()
                yield pa.RecordBatch.from_pydict({"term": [None], "texts": [None], "terms": [some]}, schema)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"term": used, "texts": counts[used], "terms": [None] * len(used)}, schema)

    return texts.where("text is not null").mapInArrow(run, "term long, texts long, terms binary")


def document_frequencies(surveyed: DataFrame) -> np.ndarray:
    """For each term, the number of texts that hold it, and at last the number of texts with words."""
    rows = surveyed.where("term is not null").groupBy("term").agg(F.sum("texts").alias("texts")).toArrow()
    out = np.zeros(TERMS + 1, np.int64)
    out[rows.column("term").to_numpy()] = rows.column("texts").to_numpy()
    return out


def _gram_product(texts: DataFrame, weights: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A'(A right), where A has a row for each passage in ``texts`` (terms) and a column for each term.

    There are as many tasks as the cluster runs at once, since each hands on a matrix of TERMS x RANK numbers.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(right.shape, np.float32)
        for part in slices(batches):
            for text in part.column(0).to_pylist():
                terms = np.frombuffer(text, np.uint16)
                for start in range(0, len(terms), MULTIPLIED * PASSAGE):
                    used, column = np.unique(terms[start:start + MULTIPLIED * PASSAGE], return_inverse=True)
                    cells = np.arange(len(column)) // PASSAGE * len(used) + column
                    height = -(-len(column) // PASSAGE)
                    rows = np.bincount(cells, minlength=height * len(used)).reshape(height, -1) * weights[used]
                    rows = _unit(rows.astype(np.float32))
                    total[used] += rows.T @ (rows @ right[used])
        blocks = range(0, TERMS, TERM_BLOCK)
        yield pa.RecordBatch.from_pydict({"block": list(blocks), "part": [total[b:b + TERM_BLOCK].tobytes() for b in blocks]})

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(TERM_BLOCK * RANK)
        for part in table.column("part"):
            total += np.frombuffer(part.as_buffer(), np.float32)
        return pa.table({"block": table.column("block").slice(0, 1), "part": [total.astype(np.float32).tobytes()]})

    kind = "block long, part binary"
    tasks = texts.sparkSession.sparkContext.defaultParallelism
    parts = texts.coalesce(tasks).mapInArrow(run, kind).groupBy("block").applyInArrow(add, kind)
    out = np.zeros(right.shape, np.float32)
    for row in parts.collect():
        out[row.block:row.block + TERM_BLOCK] = np.frombuffer(row.part, np.float32).reshape(-1, right.shape[1])
    return out


def orthonormal(columns: np.ndarray) -> np.ndarray:
    """Make ``columns`` orthonormal in place, keeping their span.

    The columns are turned by the eigenvectors of their small inner-product matrix,
    block by block, so no second matrix of this height is held. The second turn
    removes the rounding errors of the first. Columns of zeros stay so.
    """
    blocks = [columns[b:b + TERM_BLOCK] for b in range(0, len(columns), TERM_BLOCK)]
    for _ in range(2):
        values, turn = np.linalg.eigh(sum(b.T @ b for b in (block.astype(np.float64) for block in blocks)))
        turn /= np.sqrt(np.maximum(values, values.max() * 1e-12 + 1e-30))
        for block in blocks:
            block[:] = block.astype(np.float64) @ turn
    return columns


def latent_space(texts: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Term vectors of the latent space: the leading right singular vectors of the passages, scaled alike.

    Randomised subspace iteration: random directions are multiplied by A'A and
    made orthogonal, a few times over. The last product also yields a factor F
    with A'A close to FF' (Nystrom's method); a small eigenproblem sorts its columns.
    """
    basis = np.random.default_rng(5).standard_normal((TERMS, RANK), np.float32)
    for _ in range(PASSES - 1):
        basis = orthonormal(_gram_product(texts, weights, basis))
    image = _gram_product(texts, weights, basis)
    values, turn = np.linalg.eigh(basis.T @ image)
    factor = image @ (turn / np.sqrt(np.maximum(values, values.max() * 1e-6 + 1e-12))).astype(np.float32)
    values, turn = np.linalg.eigh(factor.T @ factor)
    return factor @ (turn / np.maximum(values, values.max() * 1e-6 + 1e-12)).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


LEAKS = pa.schema({"item_id": pa.int64(), "first_word": pa.int32(), "cosine": pa.float32(), "common_share": pa.float32(),
                   "answer_found": pa.bool_()})


class Searcher:
    """Finds the items that a text holds."""

    def __init__(self, items: list[Item], vectors: np.ndarray):
        self.items, self.vectors = items, vectors
        self.item_terms = [terms_of(list(item.places)) for item in items]
        self.lengths = np.array([len(item.words) for item in items])
        self.margin = 2 * int(self.lengths.max()) + PASSAGE
        pieces = [[i.words[s:s + PASSAGE] for s in passage_starts(len(i.words))] for i in items]
        self.firsts = np.cumsum([0, *map(len, pieces)])
        self.targets = _unit(np.stack([vectors[terms_of(p)].sum(axis=0) for ps in pieces for p in ps]))
        # For each term, the items with words of it, and how many.
        counts = [np.array([item.places[w].bit_count() for w in item.places]) for item in items]
        terms = np.concatenate(self.item_terms)
        order = np.argsort(terms, kind="stable")
        self.holders = np.repeat(np.arange(len(items)), list(map(len, self.item_terms)))[order]
        self.held = np.concatenate(counts)[order]
        self.ends = np.searchsorted(terms[order], np.arange(TERMS + 1))

    def possible(self, terms: np.ndarray) -> np.ndarray:
        """Items of whose words enough are among ``terms`` at all."""
        there = np.zeros(TERMS, bool)
        there[terms] = True
        there = np.flatnonzero(there)
        sizes = self.ends[there + 1] - self.ends[there]
        at = np.repeat(self.ends[there] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.flatnonzero(np.bincount(self.holders[at], self.held[at], len(self.items)) >= LIKELY_SHARE * self.lengths)

    def _candidates(self, terms: np.ndarray, some: np.ndarray, close: np.ndarray) -> Iterator[tuple[int, int]]:
        """Close passages around which enough terms belong to the item at all, with the item's place in ``some``."""
        belongs = np.zeros(TERMS, np.int32)
        for at in np.flatnonzero(close.any(axis=0)).tolist():
            k = some[at]
            belongs[self.item_terms[k]] = 1
            total = np.concatenate([[0], np.cumsum(belongs[terms])])
            belongs[self.item_terms[k]] = 0
            length = self.lengths[k]
            passages = np.flatnonzero(close[:, at])
            ends = np.minimum(passages * STRIDE + PASSAGE + length, len(terms))
            enough = total[ends] - total[np.maximum(passages * STRIDE - length, 0)] >= LIKELY_SHARE * length
            for passage in passages[enough].tolist():
                yield passage, at

    def search(self, text: bytes) -> list[dict]:
        words = split_words(text)
        found: dict[int, dict] = {}
        # The words around a section are as many as a check in it can reach.
        for begin in range(0, max(1, len(words) - self.margin), SECTION) if words else ():
            first = max(0, begin - self.margin)
            self._search(words[first:begin + SECTION + self.margin], first, found)
        return list(found.values())

    def _search(self, words: list[bytes], offset: int, found: dict[int, dict]) -> None:
        terms = terms_of(words)
        some = self.possible(terms)
        if not len(some):
            return
        # An item is as close as the closest of its own passages.
        sizes = self.firsts[some + 1] - self.firsts[some]
        firsts = np.cumsum(sizes) - sizes
        targets = self.targets[np.repeat(self.firsts[some] - firsts, sizes) + np.arange(sizes.sum())]
        close = np.maximum.reduceat(_unit(passage_sums(self.vectors, terms)) @ targets.T, firsts, axis=1)
        for passage, at in self._candidates(terms, some, close >= MIN_COSINE):
            k = int(some[at])
            item = self.items[k]
            start = max(0, passage * STRIDE - len(item.words))
            region = words[start:passage * STRIDE + PASSAGE + len(item.words)]
            there = set(region)
            if sum(p.bit_count() for w, p in item.places.items() if w in there) < LIKELY_SHARE * len(item.words):
                continue
            share = common_subsequence(item, region) / len(item.words)
            if share < LIKELY_SHARE:
                continue
            answered = _holds(region, item.answer)
            if (share >= SURE_SHARE or answered) and share > found.get(k, {"common_share": 0})["common_share"]:
                found[k] = {"item_id": item.item_id, "first_word": offset + start, "cosine": float(close[passage, at]),
                            "common_share": share, "answer_found": answered}


def _in_parts(benchmark: DataFrame) -> Iterator[list[Item]]:
    """The items with words, in parts that each fit into memory."""
    held, chars = [], 0
    for row in benchmark.where(F.length("text") > 0).select("item_id", "text").toLocalIterator():
        item = make_item(row.item_id, row.text)
        if item:
            held.append(item)
            chars += len(row.text)
        if len(held) == MAX_ITEMS or chars > MAX_CHARS:
            yield held
            held, chars = [], 0
    if held:
        yield held


def fit(surveyed: DataFrame, items: list[Item]) -> np.ndarray:
    """Term vectors for searching the ``surveyed`` texts for ``items``, each weighted by how few texts hold the term."""
    counts = document_frequencies(surveyed)
    weights = np.log((counts[TERMS] + 1) / (counts[:TERMS] + 0.5)).clip(0).astype(np.float32)
    own = np.concatenate([passages_of(terms_of(i.words)) for i in items])
    known = surveyed.sparkSession.createDataFrame([(bytearray(own.tobytes()),)], "terms binary")
    return latent_space(surveyed.where("terms is not null").select("terms").union(known), weights) * weights[:, None]


def find_leaks(docs: DataFrame, benchmark: DataFrame, keep: str = "doc_id") -> DataFrame:
    """Items of ``benchmark`` (item_id, text) that texts of ``docs`` hold, also reworded.

    Returns a row for each document and item: doc_id, item_id, first_word (where
    the searched region begins), cosine, common_share (of the item's words, in
    order) and answer_found. Null and empty texts and items match nothing;
    repeated rows are searched each, and of items with one id each may be found.
    Very long texts are searched in sections. Columns other than text and ``keep``
    are ignored.
    """
    ws = Workspace(docs.sparkSession, "leaks")
    kind = docs.schema[keep].dataType.simpleString()
    columns = f"{keep} {kind}, item_id long, first_word int, cosine float, common_share float, answer_found boolean"
    surveyed, found = None, []
    for items in _in_parts(benchmark):
        if surveyed is None:
            surveyed = ws.save(survey(docs.select(F.col("text").cast("binary"))))
        found.append(_search_all(docs, Searcher(items, fit(surveyed, items)), keep, columns))
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], columns)


def _search_all(docs: DataFrame, searcher: Searcher, keep: str, columns: str) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [searcher.search(t or b"") for t in part.column(1).to_pylist()]
            leaks = pa.RecordBatch.from_pylist([leak for f in found for leak in f], LEAKS)
            owners = part.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found])))
            yield pa.RecordBatch.from_arrays([owners, *leaks.columns], [keep, *LEAKS.names])

    return docs.select(keep, F.col("text").cast("binary")).mapInArrow(run, columns)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the texts that hold an item of ``benchmark``, and its columns as they are."""
    key = F.sha1(F.coalesce("text", F.lit("")).cast("binary"))
    leaks = find_leaks(docs.select("text", key.alias("key")), benchmark, keep="key").select("key").distinct()
    return docs.join(leaks, F.sha1(F.coalesce(docs["text"], F.lit("")).cast("binary")) == leaks["key"], "left_anti")
