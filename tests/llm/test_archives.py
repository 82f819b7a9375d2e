"""Shards of web archives: of like size, and unmoved by pages with far-off ids."""

import tempfile

from pyspark.sql import functions as F

from flowlens.llm.warc import read_archives, write_archives


def shards(spark, pages):
    """The page ids in each shard, after writing and reading the archives."""
    folder = tempfile.mkdtemp(prefix="archives-")
    manifest = write_archives(pages, folder, shard_bytes=20_000, file_bytes=1 << 20)
    held = {}
    for file in manifest.collect():
        one = read_archives(manifest.where(F.col("file") == file.file), folder, ["page_id"])
        held[file.file] = sorted((r.page_id for r in one.collect()), key=lambda i: (i is not None, i))
    return [held[name] for name in sorted(held)]


def test_one_far_off_id_moves_no_other_page(spark):
    pages = spark.range(200).select(F.col("id").alias("page_id"), F.lit("u").alias("url"),
                                    F.concat(F.col("id").cast("string"), F.repeat(F.lit("x"), 997)).alias("html"))
    before = shards(spark, pages)
    assert len(before) == 10 and sorted(sum(before, [])) == list(range(200)) and {len(s) for s in before} <= {19, 20, 21}
    after = shards(spark, pages.union(spark.sql("select 9000000000000000000L, 'far', 'y'")))
    assert after[:-1] == before[:-1] and after[-1] == before[-1] + [9 * 10**18]
    with_null = shards(spark, pages.union(spark.sql("select null, 'none', null")))
    assert with_null == [[None, *before[0]], *before[1:]]


def test_no_pages(spark):
    assert shards(spark, spark.createDataFrame([], "page_id long, url string, html string")) == []
