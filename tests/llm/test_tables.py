"""Shards and archives on small made-up tables."""

from collections import Counter
from hashlib import sha1

from flowlens.llm.sharding import shuffled_shards
from flowlens.llm.warc import read_archives, write_archives


def test_every_row_has_its_own_slot(spark):
    for n in (0, 1, 2, 5, 1000):
        rows = [(None if i % 7 == 0 else i // 2, None if i % 5 == 0 else "é" * i, "x") for i in range(n)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
        got = shuffled_shards(docs, 3).collect()
        sizes = Counter(r.shard for r in got)
        assert len(got) == n and max(sizes.values(), default=0) - min([sizes[k] for k in range(3)]) <= 1
        assert {(r.shard, r.slot) for r in got} == {(k, s) for k in range(3) for s in range(sizes[k])}
        assert sorted(map(str, shuffled_shards(docs.repartition(5), 3).collect())) == sorted(map(str, got))


def test_archives_hold_each_payload_once(spark, tables):
    long, short = "ä" * 600, "b" * 999
    htmls = [long, short, long, short, None, "", long + "x", *["filler " * 300 + str(i) for i in range(60)]]
    rows = [(i, f"http://a.example/{i} \r\n", h, "x") for i, h in enumerate(htmls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    folder = f"file:{tables}/archives"
    manifest = write_archives(pages, folder, shard_bytes=40_000, file_bytes=2_000)
    assert manifest.count() > 5 and manifest.agg({"records": "sum"}).first()[0] == len(rows)
    got = {r.page_id: r for r in read_archives(manifest, folder).collect()}
    assert len(got) == len(rows)
    for i, html in enumerate(htmls):
        payload = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), sha1(payload).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 2) if i == 0 else ("response", None))
        assert got[i].payload == (None if i == 0 else payload)
    assert read_archives(write_archives(pages.limit(0), f"{folder}-none"), f"{folder}-none").collect() == []
