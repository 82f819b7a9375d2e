"""Reproducible shuffling of a table into shards of equal row counts.

Rows get numbers from 0 to N - 1, a Feistel network permutes those numbers, and
the new number tells the shard and the slot within it. The permutation is a
formula: given N and the seed, any row's place can be computed without looking
at the others. All of it is built-in column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.workspace import Workspace

#: Groups in which rows are numbered side by side. Each is one window, so the more rows, the more groups.
NUMBERING_GROUPS = 4096
ROUNDS = 6
#: Steps of cycle walking. A walk leaves 0..N-1 for at most ceil(sqrt(N)) steps, which this covers
#: up to N = 4096; beyond that each step strays with a chance below 1/64.
WALK_STEPS = 64


def feistel(number: Column, rows: int, seed: int) -> Column:
    """Permute ``number`` among 0..rows-1.

    The network works on pairs (a, b) with a < height and b < width, whose
    number a * width + b may exceed the rows by less than height. Cycle walking
    applies the network again until the number is in range.
    """
    height = max(1, math.isqrt(max(rows - 1, 0)) + 1)
    width = max(1, -(-rows // height))

    def network(x: Column) -> Column:
        halves = F.struct((F.floor(x / width)).cast("long").alias("a"), (x % width).cast("long").alias("b"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, lambda s, k: F.struct(
            F.when(k % 2 == 1, (s["a"] + F.pmod(F.xxhash64(s["b"], k, F.lit(seed)), F.lit(height))) % height)
            .otherwise(s["a"]).cast("long").alias("a"),
            F.when(k % 2 == 0, (s["b"] + F.pmod(F.xxhash64(s["a"], k, F.lit(seed)), F.lit(width))) % width)
            .otherwise(s["b"]).cast("long").alias("b")), lambda s: s["a"] * width + s["b"])

    return F.aggregate(F.sequence(F.lit(1), F.lit(WALK_STEPS)), network(number.cast("long")),
                       lambda x, _: F.when(x < rows, x).otherwise(network(x)))


def row_numbers(ws: Workspace, rows: DataFrame, keys: list[str]) -> tuple[DataFrame, int]:
    """Add ``row_number``, from 0 without gaps, and return the number of rows too.

    The numbers depend on the keys' values alone, not on how Spark splits the
    table: rows are grouped by a hash of their keys and numbered in order within
    each group, after all rows of the groups before it.
    """
    grouped = ws.save(rows.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(NUMBERING_GROUPS))))
    sizes = grouped.groupBy("_group").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = ws.save(sizes.select("_group", "_size", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start")))
    total = starts.agg(F.sum("_size")).first()[0] or 0
    numbered = grouped.withColumn("_rank", F.row_number().over(Window.partitionBy("_group").orderBy(*keys)))
    return numbered.join(F.broadcast(starts), "_group").withColumn(
        "row_number", F.col("_start") + F.col("_rank") - 1).drop("_group", "_size", "_start", "_rank"), total


def shuffled_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deal the rows of ``docs`` (doc_id, text) into ``shards`` shards, shuffled.

    Returns doc_id, size (UTF-8 bytes of the text and 8 more), text_crc32, law
    ("rows": the shards' row counts differ by one at most), shard, slot (0, 1, ..
    within the shard), grown_shard (null: under this law another shard count
    moves most rows) and row_number. Null texts count as empty; null and
    repeated ids are rows like others. Other columns are ignored.
    """
    ws = Workspace(docs.sparkSession, "shards")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    numbered, total = row_numbers(ws, rows, ["doc_id", "text_crc32", "size"])
    place = feistel(F.col("row_number"), total, seed)
    return numbered.withColumn("_place", place).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), (F.col("_place") % shards).cast("int").alias("shard"),
        F.floor(F.col("_place") / shards).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
        "row_number")
