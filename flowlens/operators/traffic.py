"""Traffic rollups over flows and profiles: by zone, hour, protocol, subnet, pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.config import DEFAULTS, FlowDefaults
from flowlens.functions.markers import is_monitored, zone_of
from flowlens.operators.enrich import fan_out, orient_endpoints, with_end_minute


def zone_minute_totals(pooled_profile: DataFrame, cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """Per (end_minute, zone): hosts and their summed traffic in each direction."""
    return (pooled_profile.withColumn("zone", zone_of("ip", cfg.markers, cfg.match))
            .groupBy("end_minute", "zone")
            .agg(F.count(F.lit(1)).alias("hosts"),
                 F.sum("fwd_flows").alias("out_flows"), F.sum("bwd_flows").alias("in_flows"),
                 F.sum("fwd_bytes").alias("out_bytes"), F.sum("bwd_bytes").alias("in_bytes"),
                 F.sum("fwd_packets").alias("out_packets"), F.sum("bwd_packets").alias("in_packets")))


def host_hour_rollup(pooled_profile: DataFrame) -> DataFrame:
    """Per (ip, hour): active minutes, sums, and the busiest minute (earliest on ties)."""
    total = F.col("fwd_bytes") + F.col("bwd_bytes")
    # max over (bytes, -minute) picks the largest total, then the earliest minute.
    peak = F.max(F.struct(total.alias("b"), (-F.unix_micros("end_minute")).alias("neg_us")))
    return (pooled_profile.groupBy("ip", F.date_trunc("hour", "end_minute").alias("hour"))
            .agg(F.count(F.lit(1)).alias("active_minutes"),
                 F.sum("fwd_flows").alias("fwd_flows"), F.sum("bwd_flows").alias("bwd_flows"),
                 F.sum("fwd_bytes").alias("fwd_bytes"), F.sum("bwd_bytes").alias("bwd_bytes"),
                 F.sum("fwd_packets").alias("fwd_packets"), F.sum("bwd_packets").alias("bwd_packets"),
                 peak.alias("_peak"))
            .select("ip", "hour", "active_minutes", "fwd_flows", "bwd_flows", "fwd_bytes", "bwd_bytes",
                    "fwd_packets", "bwd_packets", F.col("_peak.b").alias("peak_bytes"),
                    F.timestamp_micros(-F.col("_peak.neg_us")).alias("peak_minute")))


def protocol_mix(flows: DataFrame, cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """Per (end_minute, protocol as written): flows, packets, bytes, outbound flows."""
    return (with_end_minute(flows, cfg).groupBy("end_minute", "protocol")
            .agg(F.count(F.lit(1)).alias("flows"), F.sum("packets").alias("packets"),
                 F.sum("bytes").alias("bytes"),
                 F.count_if(is_monitored("src_ip", cfg.markers, cfg.match)).alias("outbound_flows")))


def network_minute_series(flows: DataFrame, span: int = 15, cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """Gap-free per-minute flows and bytes with a trailing ``span``-minute mean.

    The trailing sum is computed without a global window: each minute's
    total is sent to the ``span`` minutes it contributes to and summed
    there, so every step is a keyed, partitioned aggregation. The mean
    divides by the number of series minutes in the window.
    """
    per_min = (with_end_minute(flows.select("start_ts", "duration_ms", "bytes"), cfg)
               .groupBy("end_minute").agg(F.count(F.lit(1)).alias("flows"), F.sum("bytes").alias("bytes"))
               .checkpoint())  # a row for each minute, read by all steps below; the logs are parsed once
    bounds = per_min.agg(F.min("end_minute").alias("lo"), F.max("end_minute").alias("hi"))
    # The grid is built as day chunks, spread over tasks, then the minutes of
    # each chunk, so a long period is neither one array nor one task.
    days = (bounds.select("lo", "hi", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1440 MINUTES"))).alias("day"))
            .repartition("day"))
    day_end = F.least(F.col("hi"), F.timestamp_add("MINUTE", F.lit(1439), F.col("day")))
    series = days.select(F.explode(F.sequence("day", day_end, F.expr("INTERVAL 1 MINUTE"))).alias("minute"), "lo")
    spread = (per_min.select(F.explode(F.sequence(F.lit(0), F.lit(span - 1))).alias("k"), "end_minute", "bytes")
              .select(F.timestamp_add("MINUTE", F.col("k"), F.col("end_minute")).alias("minute"), "bytes")
              .groupBy("minute").agg(F.sum("bytes").alias("sum_span")))
    z = F.lit(0).cast("bigint")
    in_window = F.least(F.lit(span).cast("bigint"),
                        F.timestamp_diff("MINUTE", F.col("lo"), F.col("minute")) + 1)
    return (series.join(per_min.withColumnRenamed("end_minute", "minute"), "minute", "left")
            .join(spread, "minute", "left")
            .select("minute", F.coalesce("flows", z).alias("flows"), F.coalesce("bytes", z).alias("bytes"),
                    (F.coalesce("sum_span", z) / in_window).alias(f"avg{span}_bytes")))


def traffic_kind(cfg: FlowDefaults = DEFAULTS):
    s = is_monitored("src_ip", cfg.markers, cfg.match)
    d = is_monitored("dst_ip", cfg.markers, cfg.match)
    return (F.when(s & d, "internal").when(s, "outbound").when(d, "inbound").otherwise("other"))


def traffic_cube(flows: DataFrame, cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """Flows, packets and bytes for every subset of (hour, protocol, kind)."""
    base = with_end_minute(flows, cfg).select(F.date_trunc("hour", "end_ts").alias("hour"), "protocol",
                                              traffic_kind(cfg).alias("kind"), "packets", "bytes")
    return (base.cube("hour", "protocol", "kind")
            .agg(F.count(F.lit(1)).alias("flows"), F.sum("packets").alias("packets"),
                 F.sum("bytes").alias("bytes")))


def top_talkers(pooled_profile: DataFrame, k: int = 10, cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """The ``k`` monitored hosts with the most bytes per hour (ties by ip).

    The rank filter lets Spark keep a per-task top-k before the shuffle, so
    an hour's ranking never gathers all of its hosts in one task.
    """
    hourly = (pooled_profile.where(is_monitored("ip", cfg.markers, cfg.match))
              .groupBy(F.date_trunc("hour", "end_minute").alias("hour"), "ip")
              .agg(F.sum(F.col("fwd_bytes") + F.col("bwd_bytes")).alias("bytes")))
    w = Window.partitionBy("hour").orderBy(F.col("bytes").desc(), F.col("ip").asc())
    return (hourly.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("hour", F.col("rank").cast("bigint").alias("rank"), "ip", "bytes"))


def host_pair_traffic(flows: DataFrame, cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """Per (inner_ip, outer_ip): flows, packets, bytes, first and last end."""
    return (orient_endpoints(with_end_minute(flows, cfg), cfg).groupBy("inner_ip", "outer_ip")
            .agg(F.count(F.lit(1)).alias("flows"), F.sum("packets").alias("packets"),
                 F.sum("bytes").alias("bytes"), F.min("end_ts").alias("first_end"),
                 F.max("end_ts").alias("last_end")))


def subnet_of(ip) -> "F.Column":
    """Address cut before its last '.', or whole when it has none."""
    return F.regexp_replace(ip, r"\.[^.]*$", "")


def subnet_traffic_matrix(flows: DataFrame) -> DataFrame:
    """Per (src_net, dst_net): flows, packets, bytes and distinct sources."""
    return (flows.select(subnet_of(F.col("src_ip")).alias("src_net"), subnet_of(F.col("dst_ip")).alias("dst_net"),
                         "src_ip", "packets", "bytes")
            .groupBy("src_net", "dst_net")
            .agg(F.count(F.lit(1)).alias("flows"), F.sum("packets").alias("packets"),
                 F.sum("bytes").alias("bytes"), F.count_distinct("src_ip").alias("hosts")))


# Buckets generated per chunk by the spread profile: one day of minutes.
SPREAD_CHUNK = 1440


def spread_minute_profile(flows: DataFrame, cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """Per (source_file, ip, minute): flows active in the minute and their
    packets and bytes shared out pro rata, in both directions.

    The end-minute profile books a 20-minute flow wholly in its last minute;
    here each flow covers the half-open span [start, end) and every minute
    it overlaps gets the fraction of its packets and bytes equal to the
    overlap's share of its duration. A zero-length flow stays whole in its
    start minute. Each flow yields one row per minute spanned (a few, under a
    collector's active timeout) before the usual two-endpoint fan-out, and
    the keyed sum is partially aggregated before its one shuffle.
    """
    width_us = cfg.bucket_seconds * 1_000_000
    start_us = F.unix_micros("start_ts")
    dur_us = F.col("duration_ms") * 1000
    spans = flows.select("source_file", "src_ip", "dst_ip", "packets", "bytes",
                         start_us.alias("s_us"), (start_us + dur_us).alias("e_us"))
    first = F.col("s_us") - F.pmod(F.col("s_us"), F.lit(width_us))
    # Last bucket touched by [s, e): e itself is excluded unless the flow has no length.
    last_point = F.greatest(F.col("e_us") - 1, F.col("s_us"))
    last = last_point - F.pmod(last_point, F.lit(width_us))
    # Two-level generation keeps every generated array small, even for a flow
    # whose stated duration is absurdly long: first chunks of SPREAD_CHUNK buckets,
    # then the buckets inside each chunk.
    chunk_us = width_us * SPREAD_CHUNK
    chunks = (spans.select("*", first.alias("f_us"), last.alias("l_us"))
              .select("*", F.explode(F.sequence(F.col("f_us"), F.col("l_us"), F.lit(chunk_us))).alias("c_us")))
    chunk_end = F.least(F.col("l_us"), F.col("c_us") + (chunk_us - width_us))
    per_min = chunks.select("source_file", "src_ip", "dst_ip", "packets", "bytes", "s_us", "e_us",
                            F.explode(F.sequence(F.col("c_us"), chunk_end, F.lit(width_us))).alias("m_us"))
    overlap = (F.least(F.col("e_us"), F.col("m_us") + width_us) - F.greatest(F.col("s_us"), F.col("m_us")))
    length = F.col("e_us") - F.col("s_us")
    share = F.when(length == 0, F.lit(1.0)).otherwise(overlap.cast("double") / length)
    shared = per_min.select("source_file", "src_ip", "dst_ip", F.timestamp_micros("m_us").alias("minute"),
                            (F.col("packets") * share).alias("p"), (F.col("bytes") * share).alias("b"))
    fwd = F.col("is_fwd")
    return (fan_out(shared).groupBy("source_file", "ip", "minute")
            .agg(F.count_if(fwd).alias("fwd_flows"), F.count_if(~fwd).alias("bwd_flows"),
                 F.sum(F.when(fwd, F.col("p"))).alias("fwd_packets"),
                 F.sum(F.when(fwd, F.col("b"))).alias("fwd_bytes"),
                 F.sum(F.when(~fwd, F.col("p"))).alias("bwd_packets"),
                 F.sum(F.when(~fwd, F.col("b"))).alias("bwd_bytes"))
            .na.fill(0.0, ["fwd_packets", "fwd_bytes", "bwd_packets", "bwd_bytes"]))
