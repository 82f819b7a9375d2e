"""Periodic runs in texts: stretches in which the same few words come again and again.

The words of many texts are searched together. Prefix doubling names all stretches
of 2, 4, 8, ... words so that equal ones have equal names, and sorts the suffixes
on the way. Blocks of each such length ask for their next occurrence in the window
after them, by a range successor query on a wavelet tree over the suffix array.
Within a run, that distance is the period; comparing names then shows how far the
run reaches to both sides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.text import slices

#: A run covers its period this often, and has this many words, at least.
REPEATS, LEAST_WORDS = 4, 6
#: Words of the shortest blocks (as a power of two) that ask for their next occurrence.
FIRST_LEVEL = 2
#: Texts are searched together until they have this many words.
TOGETHER = 200_000


class WaveletTree:
    """Answers, for many ranges of a permutation at once, which value comes next after a given one."""

    def __init__(self, values: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for bit in reversed(range(max(1, int(len(values)).bit_length()))):
            ones = (values >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(~ones)]), len(values) - int(ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])

    def successors(self, low: np.ndarray, high: np.ndarray, after: np.ndarray) -> np.ndarray:
        """The smallest value above ``after`` at the places [low, high) of the permutation, or -1."""
        wanted = self._not_above(low, high, after)
        found = np.flatnonzero(wanted < high - low)
        out = np.full(len(low), -1)
        out[found] = self._nth(low[found], high[found], wanted[found])
        return out

    def _not_above(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values of each range are at most ``bound``."""
        count = np.zeros(len(low), np.int64)
        for bit, zeros, all_zeros in self.levels:
            z_low, z_high = zeros[low], zeros[high]
            one = (bound >> bit & 1).astype(bool)
            count += np.where(one, z_high - z_low, 0)
            low, high = np.where(one, low - z_low + all_zeros, z_low), np.where(one, high - z_high + all_zeros, z_high)
        return count + high - low

    def _nth(self, low: np.ndarray, high: np.ndarray, nth: np.ndarray) -> np.ndarray:
        """The value of each range that has ``nth`` smaller ones."""
        value = np.zeros(len(low), np.int64)
        for bit, zeros, all_zeros in self.levels:
            z_low, z_high = zeros[low], zeros[high]
            one = nth >= z_high - z_low
            nth = np.where(one, nth - z_high + z_low, nth)
            value |= one.astype(np.int64) << bit
            low, high = np.where(one, low - z_low + all_zeros, z_low), np.where(one, high - z_high + all_zeros, z_high)
        return value


def stretch_names(words: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Names of all stretches of 1, 2, 4, ... words, and the starts of the suffixes in order.

    A name is the place at which the stretches with it begin in the suffix
    array. Only stretches that occur twice are sorted on to the next length.
    """
    order = np.argsort(words, kind="stable")
    names = [np.empty(len(words), np.int64)]
    fresh = np.concatenate([[True], words[order[1:]] != words[order[:-1]]])
    names[0][order] = np.maximum.accumulate(np.where(fresh, np.arange(len(words)), 0))
    places = np.arange(len(words))
    size = 1
    while True:
        # Places in the suffix array whose stretch isn't the only one of its name.
        last = np.concatenate([fresh[1:], [True]])
        places = places[~(fresh & last)]
        if not len(places):
            return names, order
        starts = order[places]
        name = names[-1]
        after = np.where(starts + size < len(words), name[np.minimum(starts + size, len(words) - 1)], -1)
        first = name[starts]
        by = np.lexsort((after, first))
        order[places] = starts = starts[by]
        first, after = first[by], after[by]
        fresh = np.concatenate([[True], (first[1:] != first[:-1]) | (after[1:] != after[:-1])])
        longer = name.copy()
        longer[starts] = np.maximum.accumulate(np.where(fresh, places, 0))
        names.append(longer)
        size *= 2


def _reach(names: list[np.ndarray], left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``left`` on equal those from ``right`` on; with step -1, of those before them."""
    count = np.zeros(len(left), np.int64)
    for level in reversed(range(len(names))):
        size, name = 1 << level, names[level]
        # A stretch that is longer than the names there are is taken in several steps of the last one.
        for _ in range(len(name) if level == len(names) - 1 else 1):
            a, b = (left + count, right + count) if step > 0 else (left - count - size, right - count - size)
            inside = (a >= 0) & (b < len(name))
            same = inside & (name[np.where(inside, a, 0)] == name[np.where(inside, b, 0)])
            if not same.any():
                break
            count += np.where(same, size, 0)
    return count


def find_runs(words: np.ndarray) -> np.ndarray:
    """All runs of a sequence of numbers: rows (start, length, period), by start, then period.

    A run is a stretch whose smallest period fits into it REPEATS times, of
    LEAST_WORDS or more, which no neighbour extends.
    """
    none = np.empty((0, 3), np.int64)
    if len(words) < LEAST_WORDS:
        return none
    names, order = stretch_names(words)
    asking, low, high, width = [], [], [], []
    for level in range(FIRST_LEVEL, len(names)):
        # A run of period p holds, with its next occurrence, a block of p to 2p words that starts at such a place.
        starts = np.arange(0, len(words), 1 << (level - 1))
        name = names[level]
        counts = np.bincount(name, minlength=len(words))
        starts = starts[counts[name[starts]] > 1]
        asking.append(starts)
        low.append(name[starts])
        high.append(name[starts] + counts[name[starts]])
        width.append(np.full(len(starts), 1 << level))
    if not asking or not sum(map(len, asking)):
        return none
    start, low, high, width = map(np.concatenate, (asking, low, high, width))
    # Only suffixes that begin like another one are asked about; the tree holds no others.
    held = np.zeros(len(words) + 1, np.int64)
    repeated = np.bincount(names[FIRST_LEVEL], minlength=len(words)) > 1
    held[1:] = np.cumsum(repeated[names[FIRST_LEVEL][order]])
    positions = order[held[1:] > held[:-1]]
    ranks = np.sort(positions)
    tree = WaveletTree(np.searchsorted(ranks, positions))
    following = tree.successors(held[low], held[high], np.searchsorted(ranks, start))
    period = np.where(following >= 0, ranks[following] - start, 0)
    fits = (period > 0) & (period <= width) & ((period > width >> 1) | (width == 1 << FIRST_LEVEL))
    start, period = start[fits], period[fits]
    back = _reach(names, start, start + period, -1)
    length = back + period + _reach(names, start, start + period, 1)
    long = length >= np.maximum(LEAST_WORDS, REPEATS * period)
    runs = np.stack([start - back, length, period], axis=1)[long]
    return np.unique(runs[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]] if len(runs) else none


RESULT = pa.schema({"n_runs": pa.int64(), "start": pa.int64(), "length": pa.int64(), "period": pa.int64(),
                    "exponent_milli": pa.int64(), "runs_sha256": pa.string(), "collapsed_sha256": pa.string(),
                    "collapsed": pa.string()})


def _described(words: list[bytes], runs: np.ndarray, with_text: bool) -> dict:
    """A text's runs, the longest one, and the text with each run cut to its first period."""
    best = dict.fromkeys(("start", "length", "period", "exponent_milli"))
    if len(runs):
        start, length, period = min(runs.tolist(), key=lambda r: (-r[1], r[0], r[2]))
        best = {"start": start, "length": length, "period": period, "exponent_milli": 1000 * length // period}
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs.tolist())
    text = b" ".join(words)
    return {"n_runs": len(runs), **best, "runs_sha256": sha256(listed.encode()).hexdigest(),
            "collapsed_sha256": sha256(text).hexdigest(), "collapsed": text.decode() if with_text else None}


def _search(texts: list[bytes | None], with_text: bool) -> list[dict]:
    """The runs of each text, searched together. Each text's words are numbers of its own, so none spans two."""
    words = [t.split() if t else [] for t in texts]
    ends = np.cumsum([len(w) for w in words])
    flat = pa.array([w for each in words for w in each], pa.binary()).dictionary_encode()
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    numbers = flat.indices.to_numpy().astype(np.int64) + owner * (len(flat.dictionary) + 1)
    runs = find_runs(numbers)
    firsts = np.searchsorted(runs[:, 0], np.concatenate([[0], ends]))
    return [_described(w, runs[a:b] - [end - len(w), 0, 0], with_text)
            for w, end, a, b in zip(words, ends.tolist(), firsts.tolist(), firsts[1:].tolist())]


def periodic_runs(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """The periodic runs of each row's text, and the text with every run cut to its first period.

    Returns doc_id, n_runs, the longest run (start and length in words, period,
    exponent_milli: a thousand times length / period), runs_sha256 (digest of
    the lines ``start,length,period`` of all runs), collapsed_sha256 and, with
    ``with_text``, collapsed: the words that are left, with one space between them.
    Words are what ASCII white space separates, as they are written. Of equally
    long runs the first counts, then the one with the shorter period. Null and
    empty texts have no runs and nulls for the longest one; repeated rows and
    null ids come out as they are; columns other than doc_id and text are ignored.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts, begin, held = part.column(1).to_pylist(), 0, 0
            for i, text in enumerate(texts):
                held += len(text or b"") // 6
                if held > TOGETHER or i == len(texts) - 1:
                    found = pa.RecordBatch.from_pylist(_search(texts[begin:i + 1], with_text), RESULT)
                    yield pa.RecordBatch.from_arrays([part.column(0).slice(begin, i + 1 - begin), *found.columns],
                                                     ["doc_id", *RESULT.names])
                    begin, held = i + 1, 0

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in RESULT)
    found = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, f"doc_id {kind}, {columns}")
    return found if with_text else found.drop("collapsed")
