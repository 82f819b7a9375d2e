"""Monitored hosts that suddenly send far more than they receive or ever sent before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.config import DEFAULTS, FlowDefaults
from flowlens.functions.markers import is_monitored
from flowlens.functions.timefmt import end_time


def exfiltration_candidates(flows: DataFrame, factor: int = 10, cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """(ip, hour, out_bytes, in_bytes, earlier_peak, peers) of hours with unusual outbound traffic.

    A host's outbound bytes must exceed its inbound bytes and its largest earlier
    hour, each ``factor`` times over. Traffic is summed up per host, hour and peer
    first, so that peers are counted without bringing a busy host's flows together.
    """
    src_in, dst_in = (is_monitored(c, cfg.markers, cfg.match) for c in ("src_ip", "dst_ip"))
    crossing = flows.where(src_in != dst_in).select(
        F.when(src_in, F.col("src_ip")).otherwise(F.col("dst_ip")).alias("ip"),
        F.when(src_in, F.col("dst_ip")).otherwise(F.col("src_ip")).alias("peer"),
        F.date_trunc("hour", end_time()).alias("hour"), src_in.alias("out"), "bytes")
    pairs = crossing.groupBy("ip", "hour", "peer").agg(
        F.sum(F.when(F.col("out"), F.col("bytes")).otherwise(0)).alias("out_bytes"),
        F.sum(F.when(F.col("out"), 0).otherwise(F.col("bytes"))).alias("in_bytes"), F.bool_or("out").alias("sent"))
    hours = pairs.groupBy("ip", "hour").agg(F.sum("out_bytes").alias("out_bytes"), F.sum("in_bytes").alias("in_bytes"),
                                            F.count_if("sent").alias("peers"))
    before = Window.partitionBy("ip").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)

    def exceeds(other: str) -> Column:
        return F.col("out_bytes").cast("decimal(20,0)") > F.col(other).cast("decimal(20,0)") * factor

    return (hours.withColumn("earlier_peak", F.max("out_bytes").over(before))
            .where((F.col("earlier_peak") > 0) & exceeds("in_bytes") & exceeds("earlier_peak"))
            .select("ip", "hour", "out_bytes", "in_bytes", "earlier_peak", "peers"))
