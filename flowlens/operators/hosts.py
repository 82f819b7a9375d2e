"""Per-host time series over the pooled profile: sessions and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def host_activity_sessions(pooled_profile: DataFrame, max_gap_minutes: int = 5) -> DataFrame:
    """Split each host's active minutes into sessions: a new session starts when
    a minute follows the previous one by more than ``max_gap_minutes``.

    The window is per host over its minutes (at most one row per minute), so
    a task holds one host's minute index, never its flows.
    """
    x = pooled_profile.select("ip", "end_minute", (F.col("fwd_bytes") + F.col("bwd_bytes")).alias("bytes"))
    w = Window.partitionBy("ip").orderBy("end_minute")
    gap = F.timestamp_diff("MINUTE", F.lag("end_minute").over(w), F.col("end_minute"))
    starts = x.withColumn("_new", F.when(gap.isNull() | (gap > max_gap_minutes), 1).otherwise(0))
    sid = starts.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (sid.groupBy("ip", "_sid")
            .agg(F.min("end_minute").alias("session_start"), F.max("end_minute").alias("session_end"),
                 F.count(F.lit(1)).alias("active_minutes"), F.sum("bytes").alias("bytes"))
            .drop("_sid"))


def host_traffic_anomaly(pooled_profile: DataFrame, lookback_minutes: int = 60, min_prior: int = 5) -> DataFrame:
    """Host-minutes whose bytes depart from the same host's previous hour.

    Baseline: the host's rows with end_minute in [t - lookback, t); the
    z-score uses their population standard deviation. Minutes without
    traffic are absent from the baseline, not zeros.
    """
    x = pooled_profile.select("ip", "end_minute", (F.col("fwd_bytes") + F.col("bwd_bytes")).alias("bytes"),
                              (F.unix_seconds("end_minute") / 60).cast("bigint").alias("_m"))
    w = Window.partitionBy("ip").orderBy("_m").rangeBetween(-lookback_minutes, -1)
    scored = x.select("ip", "end_minute", "bytes",
                      F.count("bytes").over(w).alias("prior_minutes"),
                      F.avg(F.col("bytes").cast("double")).over(w).alias("prior_mean"),
                      F.stddev_pop(F.col("bytes").cast("double")).over(w).alias("prior_std"))
    return (scored.where((F.col("prior_minutes") >= min_prior) & (F.col("prior_std") > 0))
            .withColumn("z", (F.col("bytes") - F.col("prior_mean")) / F.col("prior_std")))
