"""Near-duplicate documents by SuperMinHash signatures.

A document is its set of five-word shingles; two documents are linked if their
sets have a Jaccard similarity of at least 0.75, and linked documents form a
group. Signatures only propose: bands of SuperMinHash ranks bring documents
together that may be similar, and every link is confirmed on full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.components import connected_components
from flowlens.llm.text import GOLDEN, SHINGLE_WORDS, mix, shingle_hashes, slices, split_words
from flowlens.llm.workspace import Workspace

#: 32 bands of 4 ranks: documents at a similarity of 0.75 miss every band about 5 times in a million.
BANDS, BAND_RANKS = 32, 4
RANKS = BANDS * BAND_RANKS
#: Shingles whose ranks are drawn together, which bounds the permutations held in memory.
DRAWN_TOGETHER = 20_000
#: Shingles of the documents that one task compares with each other.
CELL_SHINGLES = 400_000
_LOW = np.uint64(0xFFFFFFFF)
_32 = np.uint64(32)


def super_minhash(shingles: np.ndarray, owner: np.ndarray, owners: int) -> np.ndarray:
    """SuperMinHash signatures of ``owners`` sets, given flat: shingle i belongs to set ``owner[i]``.

    In step j each shingle draws a rank between j and j + 1 and drops it into
    the next slot of its own random permutation; a slot keeps its lowest rank.
    A set is finished as soon as all its slots hold ranks below j + 1, since
    later ranks are all higher. Large sets need only a few steps.
    """
    signature = np.full((owners, RANKS), np.iinfo(np.uint64).max)
    flat = signature.reshape(-1)
    slots = np.tile(np.arange(RANKS, dtype=np.uint8), (len(shingles), 1))
    row, state = np.arange(len(shingles)), shingles
    for j in range(RANKS):
        state = mix(state + GOLDEN)
        pick = j + (((state & _LOW) * np.uint64(RANKS - j)) >> _32).astype(np.int64)
        slot = slots[row, pick]
        slots[row, pick] = slots[row, j]
        np.minimum.at(flat, owner * RANKS + slot, np.uint64(j << 32) | (state >> _32))
        open_sets = signature.max(axis=1) >= np.uint64((j + 1) << 32)
        going = open_sets[owner]
        if not going.any():
            break
        if not going.all():
            row, state, owner = row[going], state[going], owner[going]
    return signature


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Signatures of many shingle sets; a very large set is signed in parts."""
    out = np.full((len(sets), RANKS), np.iinfo(np.uint64).max)
    pending: list[tuple[int, np.ndarray]] = []
    held = 0

    def sign() -> None:
        if pending:
            owner = np.repeat(np.arange(len(pending)), [len(part) for _, part in pending])
            signed = super_minhash(np.concatenate([part for _, part in pending]), owner, len(pending))
            for (i, _), ranks in zip(pending, signed):
                np.minimum(out[i], ranks, out=out[i])
            pending.clear()

    for i, shingles in enumerate(sets):
        for start in range(0, len(shingles), DRAWN_TOGETHER):
            part = shingles[start:start + DRAWN_TOGETHER]
            if held + len(part) > DRAWN_TOGETHER:
                sign()
                held = 0
            pending.append((i, part))
            held += len(part)
    sign()
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    bands = signature.reshape(len(signature), BANDS, BAND_RANKS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for k in range(BAND_RANKS):
        keys = mix((keys + GOLDEN) ^ bands[:, :, k])
    return keys.astype(np.int64)


SKETCH_SCHEMA = "doc_id long, n_shingles long, set_key binary, bands array<long>"


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        sets = [np.unique(shingle_hashes(split_words(text))) for text in part.column("text").to_pylist()]
        keys = band_keys(signatures(sets))
        # Equal sets get equal keys: two independent sums over all shingles, and their number.
        set_keys = [np.array([len(s), mix(s).sum(), mix(s ^ GOLDEN).sum()], np.uint64).tobytes() if len(s) else None
                    for s in sets]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(set_keys, pa.binary()),
             pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, keys.reshape(-1))],
            ["doc_id", "n_shingles", "set_key", "bands"])


def _similar(shared: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    return 100 * shared >= 75 * (size + sizes - shared)


def links_within(ids: list[int], texts: list[bytes], sides: list[int]) -> dict[int, int]:
    """Confirmed links among some documents, as each linked document's smallest partner in its group.

    With two sides, documents are compared across them only. Comparisons run on
    full shingle sets, one document against all the others at a time.
    """
    codes: dict[tuple[bytes, ...], int] = {}
    coded = []
    for text in texts:
        words = split_words(text)
        width = min(SHINGLE_WORDS, len(words))
        grams = set(zip(*(words[k:] for k in range(width))))
        coded.append(np.fromiter((codes.setdefault(g, len(codes)) for g in grams), np.int64, len(grams)))
    kept = [i for i, c in enumerate(coded) if len(c)]
    others = [i for i in kept if sides[i] == max(sides)]
    root = {i: i for i in kept}

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    if others:
        flat = np.concatenate([coded[i] for i in others])
        sizes = np.array([len(coded[i]) for i in others])
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        here = np.zeros(len(codes), np.int64)
        for i in (i for i in kept if sides[i] == min(sides)):
            here[coded[i]] = 1
            for k in np.flatnonzero(_similar(np.add.reduceat(here[flat], starts), len(coded[i]), sizes)):
                a, b = find(i), find(others[k])
                if a != b:
                    a, b = sorted((a, b), key=lambda x: ids[x])
                    root[b] = a
            here[coded[i]] = 0
    return {ids[i]: ids[find(i)] for i in kept if find(i) != i}


def _confirm(group: pa.Table) -> pa.Table:
    found = links_within(group.column("doc_id").to_pylist(), group.column("text").to_pylist(),
                         group.column("side").to_pylist())
    return pa.table({"a": pa.array(found.values(), pa.int64()), "b": pa.array(found.keys(), pa.int64())})


def _cells(ws: Workspace, families: DataFrame) -> DataFrame:
    """Deal the documents that may be similar into groups that one task can compare.

    ``families``: (doc_id, family, n_shingles). A small family is one cell. In a
    large one, sets of similar size are split into blocks, and a cell takes two
    blocks whose sizes allow a similarity of 0.75. Every such pair of documents
    of a family meets in exactly one cell.
    """
    total = families.groupBy("family").agg(F.sum("n_shingles").alias("total"))
    # Sets at 0.75 differ in size by a factor of 4/3 at most, so by one class at most.
    size_class = F.floor(F.log("n_shingles") / F.lit(float(np.log(1.34))))
    classed = ws.save(families.join(total, "family").withColumn(
        "size_class", F.when(F.col("total") > CELL_SHINGLES, size_class).otherwise(0)))
    parts = classed.groupBy("family", "size_class").agg(
        F.ceil(2 * F.sum("n_shingles") / CELL_SHINGLES).alias("parts"), F.first("total").alias("total"))
    parts = ws.save(parts.withColumn("parts", F.when(F.col("total") > CELL_SHINGLES, F.col("parts")).otherwise(1))
                    .drop("total"))
    blocked = classed.join(parts, ["family", "size_class"]).withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    one = parts.select("family", "size_class", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"))
    two = one.select("family", F.col("size_class").alias("size_class2"), F.col("part").alias("part2"))
    pairs = one.join(two, "family").where(
        "(size_class2 = size_class AND part2 >= part) OR size_class2 = size_class + 1").withColumn(
        "cell", F.xxhash64("family", "size_class", "part", "size_class2", "part2"))
    first = pairs.select("cell", "family", "size_class", "part", F.lit(0).alias("side"))
    second = pairs.where("size_class2 <> size_class OR part2 <> part").select(
        "cell", "family", F.col("size_class2").alias("size_class"), F.col("part2").alias("part"), F.lit(1).alias("side"))
    return blocked.join(first.union(second), ["family", "size_class", "part"]).select("doc_id", "cell", "side")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group near-duplicate documents of ``docs`` (doc_id, text; other columns are ignored).

    Returns per row: doc_id, n_shingles (size of the shingle set), component_id
    (the smallest doc_id of the group) and kept (true for that document).
    Documents without words have no shingles and stay alone. Rows without a
    doc_id are matched only with exact copies of their shingle set; component_id
    is null if none of those has an id. Rows that share a doc_id count as one
    document. Null texts count as empty.
    """
    ws = Workspace(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    sketches = ws.save(texts.mapInArrow(_sketch, SKETCH_SCHEMA))
    sets = ws.save(sketches.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id")))
    firsts = sets.select(F.col("first_id").alias("doc_id"), "set_key")
    posts = ws.save(sketches.join(firsts, ["doc_id", "set_key"], "left_semi")
                    .select("doc_id", F.explode("bands").alias("band")))
    leaders = posts.groupBy("band").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    candidates = ws.save(posts.join(leaders, "band").where("doc_id <> leader")
                         .select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct())
    ws.drop(posts)
    families = connected_components(ws, candidates).select(
        F.col("node").alias("doc_id"), F.col("component").alias("family"))
    sized = ws.save(families.join(sketches.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles")), "doc_id"))
    links = ws.save(texts.join(_cells(ws, sized), "doc_id").groupBy("cell").applyInArrow(_confirm, "a long, b long"))
    groups = connected_components(ws, links).select(
        F.col("node").alias("first_id"), F.col("component").alias("component_id"))
    named = ws.save(sets.join(groups, "first_id", "left")
                    .select("set_key", F.coalesce("component_id", "first_id").alias("component_id")))
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (sketches.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
            .select("doc_id", "n_shingles", own.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, and its columns as they are.

    Rows without an id are all kept, and so are repeated rows of a kept document.
    """
    surplus = near_duplicates(docs).where("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(surplus, docs["doc_id"] == surplus["doc_id"], "left_anti")
