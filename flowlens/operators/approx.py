"""Bounded-error summaries for screening at scale.

Distinct counts use HyperLogLog sketches, which stay small for few values, and quantiles Spark's Greenwald-Khanna
summaries; both merge partial states, so the work is one partial and one
final aggregation whatever the group sizes. Heavy hitters are exact: a
keyed sum is already distributed, so no sketch is needed to bound memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.config import DEFAULTS, FlowDefaults
from flowlens.operators.enrich import fan_out, with_end_minute


def _fanned(flows: DataFrame, cfg: FlowDefaults) -> DataFrame:
    keyed = fan_out(with_end_minute(flows.select("start_ts", "duration_ms", "src_ip", "dst_ip", "bytes"), cfg))
    return keyed.select("ip", F.date_trunc("hour", "end_minute").alias("hour"), "bytes",
                        F.when(F.col("is_fwd"), F.col("dst_ip")).otherwise(F.col("src_ip")).alias("peer"))


def distinct_peers_approx(flows: DataFrame, log_buckets: int = 14, cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """Per (ip, hour): exact fan-out row count and estimated distinct peers.

    A sketch has 2 ** ``log_buckets`` buckets at most; 14 gives a standard error of about 0.8%.
    """
    return (_fanned(flows, cfg).groupBy("ip", "hour")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("peer", log_buckets)).cast("double").alias("peers_est")))


def flow_size_quantiles_approx(flows: DataFrame, accuracy: int = 10000, cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """Per (ip, hour): row count and estimated median and 95th percentile of bytes
    (rank error at most n / accuracy)."""
    q = F.percentile_approx("bytes", [0.5, 0.95], accuracy)
    return (_fanned(flows, cfg).groupBy("ip", "hour")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("ip", "hour", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def heavy_hitters(flows: DataFrame, phi: float = 0.01, cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """Sources sending more than ``phi`` of an hour's bytes, with the hour's total.

    The hour's total is the sum over its sources' totals, which are computed once.
    """
    base = with_end_minute(flows.select("start_ts", "duration_ms", "src_ip", "bytes"), cfg) \
        .select(F.date_trunc("hour", "end_ts").alias("hour"), "src_ip", "bytes")
    per_src = base.groupBy("hour", "src_ip").agg(F.sum("bytes").alias("b")).checkpoint()
    totals = per_src.groupBy("hour").agg(F.sum("b").alias("total"))
    return (per_src.join(totals, "hour")
            .where(F.col("b") > F.lit(phi) * F.col("total"))
            .select("hour", "src_ip", F.col("b").cast("double").alias("bytes_est"), "total"))
