"""Per-flow enrichment: end minute, endpoint orientation, two-endpoint fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.config import DEFAULTS, FlowDefaults
from flowlens.functions.markers import is_monitored
from flowlens.functions.timefmt import end_minute, end_time, minute_label


def with_end_minute(flows: DataFrame, cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """Add end_ts = start + duration and end_minute, the bucket the flow ends in.

    A flow belongs wholly to the minute it ends in, however long it lasted;
    midnight, leap-day, month and year carries follow the real calendar.
    """
    return (flows.withColumn("end_ts", end_time("start_ts", "duration_ms"))
            .withColumn("end_minute", end_minute("end_ts", cfg.bucket_seconds)))


def end_minute_buckets(flows: DataFrame, cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """(source_file, start_ts, duration_ms, end_ts, end_minute, minute_label)."""
    return (with_end_minute(flows, cfg)
            .select("source_file", "start_ts", "duration_ms", "end_ts", "end_minute",
                    minute_label("end_minute").alias("minute_label")))


def orient_endpoints(flows: DataFrame, cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """Add inner_ip, outer_ip and direction.

    A monitored source is the inner end and the flow is outbound; otherwise
    the destination is taken as inner and the flow is inbound, even when the
    destination holds no marker itself.
    """
    src_in = is_monitored("src_ip", cfg.markers, cfg.match)
    return flows.select(
        "*",
        F.when(src_in, F.col("src_ip")).otherwise(F.col("dst_ip")).alias("inner_ip"),
        F.when(src_in, F.col("dst_ip")).otherwise(F.col("src_ip")).alias("outer_ip"),
        F.when(src_in, F.lit("outbound")).otherwise(F.lit("inbound")).alias("direction"),
    )


def fan_out(flows: DataFrame) -> DataFrame:
    """Emit every flow under both endpoints as ``ip`` with ``is_fwd``.

    ``is_fwd`` is true when ``ip`` is the source (exact text), so a flow from
    a host to itself gives two forward rows. A narrow Generate: no shuffle.
    """
    return (flows.select("*", F.explode(F.array("src_ip", "dst_ip")).alias("ip"))
            .withColumn("is_fwd", F.col("ip") == F.col("src_ip")))
