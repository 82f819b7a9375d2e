"""Who talks to whom: distinct peers, scans, first sightings, services, incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.config import DEFAULTS, FlowDefaults
from flowlens.functions.markers import is_monitored
from flowlens.operators.enrich import fan_out, orient_endpoints, with_end_minute
from flowlens.functions.markers import trimmed
from flowlens.plans.joins import checked_broadcast


def distinct_peers(flows: DataFrame, cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """Per (source_file, ip, end_minute): distinct destinations reached and
    distinct sources heard from (as destination only).

    Pairs are de-duplicated first (a partial-aggregating distinct), then
    counted, which avoids an Expand of every flow row.
    """
    keyed = fan_out(with_end_minute(flows.select("source_file", "start_ts", "duration_ms", "src_ip", "dst_ip"), cfg))
    pairs = keyed.select("source_file", "ip", "end_minute", "is_fwd",
                         F.when(F.col("is_fwd"), F.col("dst_ip")).otherwise(F.col("src_ip")).alias("peer")).distinct()
    return (pairs.groupBy("source_file", "ip", "end_minute")
            .agg(F.count_if("is_fwd").alias("out_peers"), F.count_if(~F.col("is_fwd")).alias("in_peers")))


def scan_candidates(flows: DataFrame, min_targets: int = 20, min_ports: int = 20,
                    cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """Outside sources touching many monitored hosts or (host, port) pairs in a minute."""
    inbound = (with_end_minute(flows, cfg)
               .where(~is_monitored("src_ip", cfg.markers, cfg.match) & is_monitored("dst_ip", cfg.markers, cfg.match)))
    per_port = (inbound.groupBy("src_ip", "end_minute", "dst_ip", "dst_port")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("b")))
    return (per_port.groupBy("src_ip", "end_minute")
            .agg(F.count_distinct("dst_ip").alias("targets"), F.count(F.lit(1)).alias("ports"),
                 F.sum("n").alias("flows"), F.sum("b").alias("bytes"))
            .where((F.col("targets") >= min_targets) | (F.col("ports") >= min_ports)))


def first_seen_peers(flows: DataFrame, cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """Per outside host: first and last end time, flows, bytes, inner hosts reached."""
    return (orient_endpoints(with_end_minute(flows, cfg), cfg).groupBy("outer_ip")
            .agg(F.min("end_ts").alias("first_seen"), F.max("end_ts").alias("last_seen"),
                 F.count(F.lit(1)).alias("flows"), F.sum("bytes").alias("bytes"),
                 F.count_distinct("inner_ip").alias("inner_hosts")))


def inner_service_ports(flows: DataFrame, protocols=("TCP", "UDP"), cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """Monitored (dst_ip, protocol, dst_port) receiving flows from outside clients."""
    inbound = flows.where(is_monitored("dst_ip", cfg.markers, cfg.match)
                          & ~is_monitored("src_ip", cfg.markers, cfg.match)
                          & F.col("protocol").isin(*protocols))
    return (inbound.groupBy("dst_ip", "protocol", "dst_port")
            .agg(F.count(F.lit(1)).alias("flows"), F.sum("bytes").alias("bytes"),
                 F.count_distinct("src_ip").alias("clients")))


def incident_traffic(flows: DataFrame, labels: DataFrame, cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """Traffic of each labelled host inside its labelled interval (ends included;
    an open case has no end). Labels without matching flows report zeros."""
    lab = labels.select("label_id", trimmed("ip").alias("ip"), "label", "starts_at", "ends_at")
    # Each flow once per distinct endpoint, so a self-flow is not counted twice.
    ends = (with_end_minute(flows.select("start_ts", "duration_ms", "src_ip", "dst_ip", "dst_port", "bytes"), cfg)
            .select("*", F.explode(F.array_distinct(F.array("src_ip", "dst_ip"))).alias("ip")))
    matched = (ends.join(checked_broadcast(lab.select("label_id", "ip", "starts_at", "ends_at")), "ip")
               .where((F.col("end_ts") >= F.col("starts_at"))
                      & (F.col("ends_at").isNull() | (F.col("end_ts") <= F.col("ends_at")))))
    peer = F.when(F.col("ip") == F.col("src_ip"), F.col("dst_ip")).otherwise(F.col("src_ip"))
    agg = (matched.groupBy("label_id")
           .agg(F.count(F.lit(1)).alias("flows"), F.sum("bytes").alias("bytes"),
                F.count_distinct(peer).alias("peers"),
                F.count_distinct(F.when(F.col("ip") == F.col("src_ip"), F.col("dst_port"))).alias("dst_ports")))
    z = F.lit(0).cast("bigint")
    return (lab.join(agg, "label_id", "left")
            .select("label_id", "ip", "label", F.coalesce("flows", z).alias("flows"),
                    F.coalesce("bytes", z).alias("bytes"), F.coalesce("peers", z).alias("peers"),
                    F.coalesce("dst_ports", z).alias("dst_ports")))


def periodic_contacts(flows: DataFrame, min_starts: int = 6, max_cv: float = 0.25,
                      cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """Per (inner_ip, outer_ip) with at least ``min_starts`` distinct contact
    times: how evenly spaced the contacts are, and whether they look like
    automated check-ins (beacons, heartbeats) rather than human use.

    A contact time is a distinct flow start (millisecond resolution). Over
    the pair's sorted contact times, ``mean_gap_s`` and ``gap_std_s`` are
    the mean and population deviation of the gaps; ``regular`` is true when
    their ratio ``gap_cv`` is at most ``max_cv``.

    No group grows with the data. Starts are de-duplicated per (pair,
    millisecond) with a partial aggregation; the gaps inside each (pair,
    minute) come from a window over at most 60,000 starts; the gaps between
    minutes come from a second window over one summary row per active minute
    of the pair. The squared gaps are summed exactly, as decimals.
    """
    if min_starts < 2:
        raise ValueError("a gap needs at least two contact times")

    def sq(c: str):
        return F.col(c).cast("decimal(38,0)") * F.col(c).cast("decimal(38,0)")

    mon = is_monitored("src_ip", cfg.markers, cfg.match) | is_monitored("dst_ip", cfg.markers, cfg.match)
    pairs = orient_endpoints(flows.where(mon).select("src_ip", "dst_ip", "start_ts"), cfg)
    starts = (pairs.select("inner_ip", "outer_ip", F.unix_millis("start_ts").alias("s"))
              .groupBy("inner_ip", "outer_ip", "s").agg(F.count(F.lit(1)).alias("flows"))
              .withColumn("b", F.floor(F.col("s") / 60000)))
    in_minute = Window.partitionBy("inner_ip", "outer_ip", "b").orderBy("s")
    minutes = (starts.withColumn("gap", F.col("s") - F.lag("s").over(in_minute))
               .groupBy("inner_ip", "outer_ip", "b")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("flows").alias("flows"),
                    F.min("s").alias("first"), F.max("s").alias("last"),
                    F.coalesce(F.sum(sq("gap")), F.lit(0).cast("decimal(38,0)")).alias("sq")))
    across = Window.partitionBy("inner_ip", "outer_ip").orderBy("b")
    joined = minutes.withColumn("bgap", F.col("first") - F.lag("last").over(across))
    k = F.col("starts") - 1
    span = F.col("last_ms") - F.col("first_ms")
    var_num = k.cast("decimal(20,0)") * F.col("sum_sq") - span.cast("decimal(38,0)") * span.cast("decimal(38,0)")
    root = F.sqrt(var_num.cast("double"))
    return (joined.groupBy("inner_ip", "outer_ip")
            .agg(F.sum("n").alias("starts"), F.sum("flows").alias("flows"),
                 F.min("first").alias("first_ms"), F.max("last").alias("last_ms"),
                 (F.sum("sq") + F.coalesce(F.sum(sq("bgap")), F.lit(0).cast("decimal(38,0)"))).alias("sum_sq"))
            .where(F.col("starts") >= min_starts)
            .select("inner_ip", "outer_ip", "flows", F.col("starts").alias("contact_times"),
                    F.timestamp_millis("first_ms").alias("first_start"),
                    F.timestamp_millis("last_ms").alias("last_start"),
                    (span.cast("double") / k / 1000.0).alias("mean_gap_s"),
                    (root / k / 1000.0).alias("gap_std_s"),
                    (root / span.cast("double")).alias("gap_cv"))
            .withColumn("regular", F.col("gap_cv") <= max_cv))


def new_peer_counts(flows: DataFrame, cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """Per (inner_ip, hour of flow end): outside peers contacted, how many of
    them the host had never contacted in an earlier hour (``new_peers``),
    the rest (``returning_peers``), and all peers known so far.

    A burst of new peers against a steady known set is a common sign of a
    compromised or sweeping host. The work is keyed throughout: distinct
    (pair, hour) rows, a window per pair over its active hours to find its
    first hour, a partially aggregated count per host and hour, and a running
    sum per host over its active hours.
    """
    mon = is_monitored("src_ip", cfg.markers, cfg.match) | is_monitored("dst_ip", cfg.markers, cfg.match)
    ended = with_end_minute(flows.where(mon).select("src_ip", "dst_ip", "start_ts", "duration_ms"), cfg)
    active = (orient_endpoints(ended, cfg)
              .select("inner_ip", "outer_ip", F.date_trunc("hour", "end_ts").alias("hour")).distinct())
    first = F.min("hour").over(Window.partitionBy("inner_ip", "outer_ip"))
    per_hour = (active.withColumn("is_new", F.col("hour") == first)
                .groupBy("inner_ip", "hour")
                .agg(F.count(F.lit(1)).alias("peers"), F.count_if("is_new").alias("new_peers")))
    so_far = Window.partitionBy("inner_ip").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_hour.select("inner_ip", "hour", "peers", "new_peers",
                           (F.col("peers") - F.col("new_peers")).alias("returning_peers"),
                           F.sum("new_peers").over(so_far).alias("known_peers"))
