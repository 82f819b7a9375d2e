"""Flow records joined into connections: both directions, and the pieces of long flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.timefmt import end_time

#: Seconds without a flow after which a connection counts as over.
IDLE_SECONDS = 300


def connection_records(flows: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """One row per connection: its endpoints a (the smaller) and b, its span, and each side's flows, packets and bytes.

    Flows whose starts lie less than the idle time apart always belong together,
    so those of one conversation and slice of that length are summed up first,
    before any shuffle. Only the slices are then put in order, which keeps a busy
    pair of hosts from becoming one long task.
    """
    idle = idle_seconds * 1_000_000
    keys = ["protocol", "a_ip", "a_port", "b_ip", "b_port"]
    src, dst = (F.struct(F.col(f"{side}_ip").alias("ip"), F.col(f"{side}_port").alias("port")) for side in ("src", "dst"))
    by_a = F.col("by_a")
    ends = flows.select("protocol", F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b"), (src <= dst).alias("by_a"),
                        F.unix_micros("start_ts").alias("start"), F.unix_micros(end_time()).alias("end"), "packets", "bytes")
    named = ends.select("protocol", *[F.col(f"{side}.{part}").alias(f"{side}_{part}") for side in "ab" for part in ("ip", "port")],
                        "by_a", "start", "end", "packets", "bytes")
    sums = {f"{side}_{name}": F.when(by_a == (side == "a"), value).otherwise(0)
            for side in "ab" for name, value in (("flows", F.lit(1)), ("packets", F.col("packets")), ("bytes", F.col("bytes")))}
    slices = named.groupBy(*keys, F.floor(F.col("start") / idle).alias("slice")).agg(
        F.min("start").alias("start"), F.max("end").alias("end"), *[F.sum(c).alias(name) for name, c in sums.items()])
    in_order = Window.partitionBy(*keys).orderBy("slice")
    so_far = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opened = slices.withColumn("opens", F.coalesce(F.col("start") > so_far + idle, F.lit(True)).cast("int"))
    numbered = opened.withColumn("connection", F.sum("opens").over(in_order))
    return numbered.groupBy(*keys, "connection").agg(
        F.timestamp_micros(F.min("start")).alias("started_at"), F.timestamp_micros(F.max("end")).alias("ended_at"),
        *[F.sum(name).alias(name) for name in sums]).drop("connection")
