"""How far a labelled attack could have spread from host to host."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.config import DEFAULTS, FlowDefaults
from flowlens.functions.markers import is_monitored, trimmed
from flowlens.functions.timefmt import end_time
from flowlens.plans.joins import checked_broadcast


def incident_reach(flows: DataFrame, labels: DataFrame, cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """(ip, reached_at, direct): monitored hosts that labelled hosts reached, directly or through others.

    A flow from a labelled host, started while it was labelled, reaches its
    destination when it ends. A host reached so passes it on with every flow that
    it starts from then on. Each round follows the flows of hosts whose time of
    arrival was found or became earlier in the round before, until there are none;
    the hosts found so far are checkpointed each time. Hosts go to the flows, as
    long as there are few enough, so a busy host's flows are never brought together.
    """
    contacts = flows.where(is_monitored("dst_ip", cfg.markers, cfg.match)).select(
        "src_ip", F.col("dst_ip").alias("ip"), "start_ts", end_time().alias("ends"))
    cases = labels.select(trimmed("ip").alias("src_ip"), "starts_at", "ends_at").distinct()
    within = (F.col("start_ts") >= F.col("starts_at")) & (F.col("ends_at").isNull() | (F.col("start_ts") <= F.col("ends_at")))
    direct = (contacts.join(checked_broadcast(cases), "src_ip").where(within)
              .groupBy("ip").agg(F.min("ends").alias("reached_at")).checkpoint())
    # Only monitored hosts are ever reached, so only their flows lead on.
    onward = (contacts.where(is_monitored("src_ip", cfg.markers, cfg.match) & (F.col("src_ip") != F.col("ip")))
              .groupBy("src_ip", "ip", "start_ts").agg(F.min("ends").alias("ends")).checkpoint())
    reached = newly = direct
    while not newly.isEmpty():
        senders = checked_broadcast(newly.select(F.col("ip").alias("src_ip"), "reached_at"))
        found = (onward.join(senders, "src_ip").where(F.col("start_ts") >= F.col("reached_at"))
                 .groupBy("ip").agg(F.min("ends").alias("found_at")))
        both = reached.join(found, "ip", "full").select(
            "ip", F.least("reached_at", "found_at").alias("reached_at"),
            F.coalesce(F.col("found_at") < F.col("reached_at"), F.col("found_at").isNotNull()).alias("earlier")).checkpoint()
        reached, newly = both.select("ip", "reached_at"), both.where("earlier").select("ip", "reached_at")
    first = direct.select("ip", F.lit(True).alias("direct"))
    return reached.join(first, "ip", "left").select("ip", "reached_at", F.coalesce("direct", F.lit(False)).alias("direct"))
