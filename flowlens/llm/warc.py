"""Web pages as WARC archives, written in shards whose content depends on the pages alone.

Pages are dealt to shards by ranges of their id and written in order. A shard
rolls over to a new file once enough compressed bytes are written. Each file is
written under a temporary name and renamed when complete; a manifest names the
files that count, so leftovers of failed tasks are never read, and a task that
runs again makes the same files under the same names.
"""

from __future__ import annotations

import base64
import gzip
import re
import uuid
from collections.abc import Iterable, Iterator
from hashlib import sha1

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.text import slices
from flowlens.llm.workspace import Workspace

#: Equal payloads of at least this many bytes are stored once.
REVISIT_BYTES = 1000
SHARD_BYTES = 64 << 20
FILE_BYTES = 16 << 20
CAPTURED_AT = "2024-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = pa.schema({"file": pa.string(), "records": pa.int64(), "bytes": pa.int64()})
RECORDS = pa.schema({"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
                     "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary()})


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: bytes, refers_to: int | None) -> bytes:
    """One record with its headers. A revisit holds the page's HTTP headers but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {CAPTURED_AT}"]
    if url is not None:
        headers.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    headers += [f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}",
                f"WARC-Block-Digest: sha1:{base64.b32encode(sha1(block).digest()).decode()}",
                "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class ShardWriter:
    """Writes one shard's records to as many files as it takes."""

    def __init__(self, folder: str, shard: int, file_bytes: int):
        self.store, self.base = open_folder(folder)
        self.shard, self.file_bytes, self.files = shard, file_bytes, 0
        self.out = None

    def write(self, record: bytes) -> Iterator[dict]:
        if self.out is None:
            self.temporary = f"{self.base}/.{uuid.uuid4().hex}.part"
            self.out, self.records, self.bytes = self.store.open_output_stream(self.temporary), 0, 0
        packed = gzip.compress(record, 6, mtime=0)
        self.out.write(packed)
        self.records += 1
        self.bytes += len(packed)
        if self.bytes >= self.file_bytes:
            yield from self.close()

    def close(self) -> Iterator[dict]:
        if self.out is not None:
            self.out.close()
            name = f"shard-{self.shard:06}-{self.files:04}.warc.gz"
            self.store.move(self.temporary, f"{self.base}/{name}")
            self.out, self.files = None, self.files + 1
            yield {"file": name, "records": self.records, "bytes": self.bytes}


def _writer(folder: str, file_bytes: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, earlier = None, {}
        for part in slices(batches, 64):
            done: list[dict] = []
            for row in part.to_pylist():
                if writer is None or writer.shard != row["shard"]:
                    done += writer.close() if writer else []
                    writer = ShardWriter(folder, row["shard"], file_bytes)
                if row["refers_to"] is not None:  # comes just before the page that it is about
                    earlier = {(row["page_id"], row["digest"]): row["refers_to"]}
                    continue
                payload = row["html"] or b""
                digest = sha1(payload).digest()
                done += writer.write(_record(row["page_id"], row["url"], payload, digest,
                                             earlier.get((row["page_id"], digest))))
            yield pa.RecordBatch.from_pylist(done, MANIFEST)
        yield pa.RecordBatch.from_pylist(list(writer.close()) if writer else [], MANIFEST)
    return run


def _first_ids(ws: Workspace, sizes: DataFrame, shard_bytes: int) -> np.ndarray:
    """The smallest page id of each shard: one number for every ``shard_bytes`` of payloads.

    Ids are ranged over tasks by how many there are, and bytes are counted on from one
    range to the next, so neither gaps between ids nor the ranges' bounds matter.
    """
    ids = sizes.where("page_id is not null").groupBy("page_id").agg(F.sum("bytes").alias("bytes"))
    ranged = ws.save(ids.repartitionByRange("page_id").withColumn("range", F.spark_partition_id()))
    earlier = F.coalesce(F.sum("bytes").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranged.groupBy("range").agg(F.sum("bytes").alias("bytes")).select("range", earlier.alias("earlier"))
    inside = F.coalesce(F.sum("bytes").over(
        Window.partitionBy("range").orderBy("page_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = ranged.withColumn("inside", inside).join(ranges, "range")
    firsts = placed.groupBy(F.floor((F.col("earlier") + F.col("inside")) / shard_bytes)).agg(F.min("page_id").alias("first"))
    return np.sort(np.array([r[0] for r in firsts.select("first").collect()] or [0], np.int64))


def _shard(firsts: np.ndarray):
    """The shard of a page; pages without an id go to the first."""
    @F.pandas_udf("int")
    def place(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(firsts, ids.to_numpy(), side="right") - 1)
    return place(F.coalesce("page_id", F.lit(int(firsts[0]))))


def write_archives(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to WARC files in ``folder``, and return the manifest.

    Of pages with equal payloads of REVISIT_BYTES or more, the one with the
    largest page_id is a response and the others are revisits of it. Null pages
    have an empty payload. Pages without an id are written first, as responses;
    pages that repeat an id are written each. Other columns are ignored.
    """
    ws = Workspace(pages.sparkSession, "archives")
    store, base = open_folder(folder)
    store.create_dir(base, recursive=True)
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("html"))
    sizes = ws.save(rows.select("page_id", F.unhex(F.sha1("html")).alias("digest"), F.octet_length("html").alias("bytes")))
    long = sizes.where(F.col("bytes") >= REVISIT_BYTES)
    kept = ws.save(long.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1"))
    revisits = long.join(kept, "digest").where("page_id < refers_to").select(
        "page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("html"), "digest", "refers_to").distinct()
    firsts = _first_ids(ws, sizes, shard_bytes)
    every = rows.select("*", F.lit(None).cast("binary").alias("digest"), F.lit(None).cast("long").alias("refers_to")).union(revisits)
    ordered = every.withColumn("shard", _shard(firsts)).repartitionById(len(firsts), "shard").sortWithinPartitions(
        "shard", "page_id", F.col("refers_to").isNull(), "url", "html")
    return ws.save(ordered.mapInArrow(_writer(folder, file_bytes), "file string, records long, bytes long"))


def read_records(stream) -> Iterator[dict]:
    """The records of one archive, one at a time."""
    with gzip.GzipFile(fileobj=stream) as archive:
        while archive.readline():
            headers = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(archive.readline, b"\r\n"))
            block = archive.read(int(headers["Content-Length"]))
            archive.read(4)
            http, _, payload = block.partition(b"\r\n\r\n")
            response = headers["WARC-Type"] == "response"
            digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
            if response and sha1(payload).digest() != digest:
                raise ValueError(f"the payload of {headers['WARC-Record-ID']} doesn't match its digest")
            page, earlier = (headers.get(h, "<urn:page:>")[10:-1] for h in ("WARC-Record-ID", "WARC-Refers-To"))
            yield {"page_id": int(page) if page else None, "url": headers.get("WARC-Target-URI"),
                   "record_type": headers["WARC-Type"], "refers_to": int(earlier) if earlier else None,
                   "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "payload_digest": digest.hex(),
                   "payload": payload if response else None}


def _reader(folder: str, columns: list[str]):
    schema = pa.schema([RECORDS.field(c) for c in columns])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_folder(folder)
        for part in batches:
            for name in part.column("file").to_pylist():
                with store.open_input_file(f"{base}/{name}") as stream:
                    held: list[dict] = []
                    for record in read_records(stream):
                        held.append({c: record[c] for c in columns})
                        if len(held) == 256:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held = []
                    yield pa.RecordBatch.from_pylist(held, schema)
    return run


def read_archives(manifest: DataFrame, folder: str, columns: list[str] | None = None) -> DataFrame:
    """The records of the files that ``manifest`` names. Payloads are checked against their digests.

    Columns: page_id, url, record_type, refers_to, payload_bytes, payload_digest
    (SHA-1 in hex), and payload, which is null for revisits.
    """
    columns = columns or RECORDS.names
    types = {"page_id": "long", "refers_to": "long", "payload_bytes": "long", "payload": "binary"}
    return manifest.select("file").repartition(max(1, manifest.count())).mapInArrow(
        _reader(folder, columns), ", ".join(f"{c} {types.get(c, 'string')}" for c in columns))
