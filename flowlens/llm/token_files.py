"""Token ids in raw binary files, with an index that finds any document's ids at once.

Documents are encoded in the order of their ids and written to shards: files that
hold nothing but ids, each with a file of the places where its records end. The
index is a minimal perfect hash (Limasset et al., "Fast and scalable minimal
perfect hashing for massive key sets", 2017): it gives each document a slot of its
own without storing keys or pointers, and the slot holds a fingerprint of the
document's id, the shard and the record. It is split by hash into small parts.

All files are written under temporary names and renamed when complete. A task that
runs again makes the same files under the same names.
"""

from __future__ import annotations

import io
import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
from pyarrow import fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowlens.llm.text import GOLDEN, mix, slices
from flowlens.llm.warc import open_folder
from flowlens.llm.workspace import Workspace

#: Text that goes to one shard, in UTF-8 bytes.
SHARD_BYTES = 64 << 20
#: Documents whose slots are in one part of the index.
PART_KEYS = 200_000
#: Bits of a level of the hash for each key that has no slot yet.
ROOM = 1.5
#: The seed with which Spark's xxhash64 begins.
SEED = 42
#: How byte-level vocabularies split texts before they merge bytes.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTES = {chr(b): b for b in _PRINTED} | {chr(0x100 + k): b for k, b in enumerate(sorted({*range(256)} - {*_PRINTED}))}
SLOT = np.dtype([("fingerprint", "<u8"), ("shard", "<u4"), ("record", "<u4"), ("copies", "<u4")])


def token_bytes(token: str) -> bytes:
    """A byte-level token's text. Bytes that don't print are written as the characters from U+0100 on."""
    return bytes(_BYTES[c] for c in token)


class TextEncoder:
    """Encodes texts as the ``tokenizers`` library does with the byte-level vocabulary of a JSON file.

    The vocabulary is handed to ``tiktoken``, which gives the same ids in a third of
    the time. It can't split white space of a million characters; such texts go to
    the library itself.
    """

    def __init__(self, spec: str):
        rules = json.loads(spec)
        vocab, merges = rules["model"]["vocab"], rules["model"]["merges"]
        joined = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
        if rules["normalizer"] or rules["pre_tokenizer"].get("type") != "ByteLevel" or joined != sorted(joined):
            raise ValueError("a byte-level tokenizer whose tokens are numbered in merge order is needed")
        special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        ranks = {token_bytes(token): i for token, i in vocab.items() if token not in special}
        self.quick = tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        self.width = np.dtype("<u2" if max(*vocab.values(), *special.values()) < 1 << 16 else "<u4")

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.quick.encode_to_numpy(text, allowed_special="all").astype(self.width)
        except ValueError:
            return np.array(self.library.encode(text, add_special_tokens=False).ids, self.width)


class PerfectHash:
    """Numbers a fixed set of keys from 0 without gaps. A key is a row of two 64-bit hashes."""

    def __init__(self, bits: np.ndarray, sizes: np.ndarray):
        self.bits, self.sizes = bits, sizes
        self.before = np.cumsum(bits) - bits

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        salt = np.uint64(int(GOLDEN) * (level + 1) % (1 << 64))
        turned = mix(keys[:, 0] ^ mix(keys[:, 1] + salt))
        return (turned % np.uint64(size)).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Each level gives a slot to the keys that are alone at their place; the others go on to the next."""
        levels: list[np.ndarray] = []
        while len(keys):
            if len(levels) == 200:
                raise ValueError("two keys are equal")
            places = cls._places(keys, len(levels), int(ROOM * len(keys)) + 1)
            alone = np.bincount(places, minlength=int(ROOM * len(keys)) + 1) == 1
            levels.append(alone)
            keys = keys[~alone[places]]
        return cls(np.concatenate([np.zeros(0, bool), *levels]), np.array([len(x) for x in levels], np.int64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; for a key that isn't in the set, some number or -1."""
        out = np.full(len(keys), -1)
        left, offset = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            places = offset + self._places(keys[left], level, size)
            hit = self.bits[places]
            out[left[hit]] = self.before[places[hit]]
            left, offset = left[~hit], offset + size
        return out


def _put(store: fs.FileSystem, base: str, name: str, content: bytes) -> None:
    temporary = f"{base}/.{uuid.uuid4().hex}.part"
    with store.open_output_stream(temporary) as out:
        out.write(content)
    store.move(temporary, f"{base}/{name}")


def _writer(folder: str, tokenizer: str, end_id: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(SparkFiles.get(tokenizer), encoding="utf-8") as f:
            encoder = TextEncoder(f.read())
        end = np.array([end_id], encoder.width).tobytes()
        store, base = open_folder(folder)
        shard, temporary = TaskContext.get().partitionId(), f"{base}/.{uuid.uuid4().hex}.part"
        sizes: list[np.ndarray] = []
        with store.open_output_stream(temporary) as out:
            for part in slices(batches):
                made = [encoder.encode(t or "") for t in part.column(1).to_pylist()]
                out.write(b"".join([ids.tobytes() + end for ids in made]))
                n_ids = np.array([len(ids) + 1 for ids in made], np.int64)
                done = sum(map(len, sizes))
                sizes.append(n_ids)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.full(len(made), shard)), pa.array(np.arange(done, done + len(made))), pa.array(n_ids)],
                    ["doc_id", "shard", "record", "n_ids"])
        store.move(temporary, f"{base}/ids-{shard:06}.bin")
        _put(store, base, f"ends-{shard:06}.bin", np.cumsum(np.concatenate([np.zeros(0, np.int64), *sizes])).astype("<i8").tobytes())
    return run


def _hashes(doc_id: Column) -> list[Column]:
    """Two hashes of a document's id, which is taken as text."""
    key = doc_id.cast("string")
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.concat(key, F.lit("#"))).alias("h2")]


def _keys(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.stack([table.column(h).to_numpy().view(np.uint64) for h in ("h1", "h2")], axis=1)


def _index_writer(folder: str):
    def build(rows: pa.Table) -> pa.Table:
        keys = _keys(rows)
        hashed = PerfectHash.of(keys)
        slots = np.zeros(len(keys), SLOT)
        at = hashed.slots(keys)
        slots["fingerprint"][at] = keys[:, 1]
        for name in ("shard", "record", "copies"):
            slots[name][at] = rows.column(name).to_numpy()
        content = io.BytesIO()
        np.savez(content, bits=np.packbits(hashed.bits), sizes=hashed.sizes, slots=slots)
        part = rows.column("part")[0].as_py()
        store, base = open_folder(folder)
        _put(store, base, f"index-{part:06}.npz", content.getvalue())
        return pa.table({"part": [part], "documents": [len(keys)]})
    return build


class IndexPart:
    """One part of the index, read from its file."""

    def __init__(self, folder: str, part: int):
        store, base = open_folder(folder)
        with store.open_input_file(f"{base}/index-{part:06}.npz") as f:
            held = np.load(io.BytesIO(f.read()))
            sizes, self.slots = held["sizes"], held["slots"]
            self.hash = PerfectHash(np.unpackbits(held["bits"])[:sizes.sum()].astype(bool), sizes)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are in the index, and the slots of those."""
        at = self.hash.slots(keys)
        there = np.flatnonzero(at >= 0)
        found = self.slots[at[there]]
        right = found["fingerprint"] == keys[there, 1]
        return there[right], found[right]


class Shard:
    """One shard's ids, read from its file where they are asked for."""

    def __init__(self, folder: str, shard: int, width: int):
        store, base = open_folder(folder)
        with store.open_input_file(f"{base}/ends-{shard:06}.bin") as f:
            self.ends = np.concatenate([[0], np.frombuffer(f.read(), "<i8")])
        self.file, self.width = store.open_input_file(f"{base}/ids-{shard:06}.bin"), width

    def read(self, records: np.ndarray) -> Iterator[bytes]:
        """The ids of each record. Those that follow each other are read at once."""
        for run in np.split(records, np.flatnonzero(np.diff(records) != 1) + 1):
            if len(run):
                ends = self.ends[run[0]:run[-1] + 2] * self.width
                held = self.file.read_at(int(ends[-1] - ends[0]), int(ends[0]))
                cuts = (ends - ends[0]).tolist()
                yield from (held[a:b] for a, b in zip(cuts, cuts[1:]))


@dataclass
class TokenFiles:
    """Where token files are, and what it takes to read them."""

    folder: str
    #: A row for each shard: shard, documents, n_ids, and start, the number of ids in the shards before it.
    shards: DataFrame
    shard_count: int
    parts: int
    #: Bytes of one id in the files.
    width: int

    def ids_of(self, doc_id: object) -> list[np.ndarray]:
        """The ids of one document, read without Spark: a list of one, of none, or of several if its id is repeated."""
        key = str(doc_id).encode()
        hashes = [SEED, SEED] if doc_id is None else [xxhash.xxh64_intdigest(k, SEED) for k in (key, key + b"#")]
        signed = int(np.array(hashes[0], np.uint64).view(np.int64))
        _, slots = IndexPart(self.folder, signed % self.parts).find(np.array([hashes], np.uint64))
        return [np.frombuffer(ids, f"<u{self.width}") for s in slots.tolist()
                for ids in Shard(self.folder, s[1], self.width).read(np.arange(s[2], s[2] + s[3]))]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0, shard_bytes: int = SHARD_BYTES,
                      part_keys: int = PART_KEYS) -> TokenFiles:
    """Encode ``docs`` (doc_id, text) and write the ids, in the order of doc_id, to files in ``folder``.

    ``tokenizer`` is the path of a byte-level tokenizer's JSON file. ``end_id``
    follows each document's ids; null and empty texts have just that. Null ids
    come first. Rows that repeat an id are written each, next to each other, in
    the order of their texts. Other columns are ignored.
    """
    spark = docs.sparkSession
    ws = Workspace(spark, "token-files")
    store, base = open_folder(folder)
    store.create_dir(base, recursive=True)
    spark.sparkContext.addFile(tokenizer)
    with open(tokenizer, encoding="utf-8") as f:
        width = TextEncoder(f.read()).width.itemsize
    rows = docs.select("doc_id", "text")
    shards = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // shard_bytes + 1
    kind = docs.schema["doc_id"].dataType.simpleString()
    records = ws.save(rows.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(
        _writer(folder, tokenizer.rpartition("/")[2], end_id), f"doc_id {kind}, shard long, record long, n_ids long"))
    sizes = records.groupBy("shard").agg(F.count("*").alias("documents"), F.sum("n_ids").alias("n_ids"))
    before = F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    sizes = ws.save(sizes.withColumn("start", F.coalesce(before, F.lit(0))))
    parts = records.count() // part_keys + 1
    # Rows of one id are in one shard, so one slot tells where all of them are.
    documents = records.groupBy("doc_id", "shard").agg(F.min("record").alias("record"), F.count("*").alias("copies"))
    keyed = documents.select("shard", "record", "copies", *_hashes(F.col("doc_id")))
    ws.save(keyed.withColumn("part", F.pmod("h1", F.lit(parts))).groupBy("part").applyInArrow(
        _index_writer(folder), "part long, documents long"))
    return TokenFiles(folder, sizes, shards, parts, width)


def _finder(files_folder: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, part = None, None
        for batch in batches:
            owners = batch.column("part").to_numpy()
            for begin, end in _stretches(owners):
                if owners[begin] != number:
                    number = int(owners[begin])
                    part = IndexPart(files_folder, number)
                rows = batch.slice(begin, end - begin)
                there, slots = part.find(_keys(rows))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(there)), *(pa.array(slots[n].astype(np.int64)) for n in SLOT.names[1:])],
                    ["doc_id", *SLOT.names[1:]])
    return run


def _stretches(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Where equal values stand next to each other."""
    cuts = np.flatnonzero(np.diff(values)) + 1
    return zip([0, *cuts.tolist()], [*cuts.tolist(), len(values)]) if len(values) else iter(())


def _reader(folder: str, width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, shard = None, None
        for batch in slices(batches):
            owners = batch.column("shard").to_numpy()
            for begin, end in _stretches(owners):
                if owners[begin] != number:
                    number = int(owners[begin])
                    shard = Shard(folder, number, width)
                rows = batch.slice(begin, end - begin)
                copies = rows.column("copies").to_numpy()
                row = np.repeat(np.arange(len(copies)), copies)
                records = rows.column("record").to_numpy()[row] + np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
                ids = [np.frombuffer(held, f"<u{width}").astype("<u4").tobytes() for held in shard.read(records)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(row)), pa.array(rows.column("start").to_numpy()[row] + shard.ends[records]),
                     pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])
    return run


def read_token_files(files: TokenFiles, keys: DataFrame) -> DataFrame:
    """Look up documents by their ids (``keys``: doc_id) and read what the files hold of them.

    Returns doc_id, start (the number of ids in all documents before it) and ids
    (little-endian 32-bit integers, with the end id). An id that several documents
    have gives a row for each, and an id asked for twice is looked up twice; ids
    that no document has give none.
    """
    kind = keys.schema["doc_id"].dataType.simpleString()
    asked = keys.select("doc_id", *_hashes(F.col("doc_id"))).withColumn("part", F.pmod("h1", F.lit(files.parts)))
    found = asked.repartition("part").sortWithinPartitions("part").mapInArrow(
        _finder(files.folder), f"doc_id {kind}, shard long, record long, copies long")
    placed = found.join(files.shards.select("shard", "start"), "shard")
    # One task for each shard, however short the rows that ask for it are.
    return placed.repartitionById(files.shard_count, F.col("shard").cast("int")).sortWithinPartitions("shard", "record").mapInArrow(
        _reader(files.folder, files.width), f"doc_id {kind}, start long, ids binary")
