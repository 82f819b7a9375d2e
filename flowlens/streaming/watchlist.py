"""Alerts, as capture files arrive, for monitored hosts in contact with labelled hostile ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.config import DEFAULTS, FlowDefaults
from flowlens.functions.markers import is_monitored, trimmed
from flowlens.functions.timefmt import end_time
from flowlens.operators.parse import monitored_lines, parse_flow_lines, valid_flows
from flowlens.plans.joins import checked_broadcast
from flowlens.sinks.replacing import read_or_none
from flowlens.streaming.files import FILES_PER_BATCH, run_file_batches

ALERTS_DDL = "ip string, target string, source_file string, contact_at timestamp, batch_id bigint"


def hostile_contacts(flows: DataFrame, labels: DataFrame, cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """(source_file, ip, target, contact_at): flows between a labelled host and another, monitored one.

    A flow counts if it ends while the host is labelled; ``contact_at`` is its end.
    """
    either = flows.select("source_file", end_time().alias("contact_at"), F.inline(F.array(
        F.struct(F.col("src_ip").alias("ip"), F.col("dst_ip").alias("target")),
        F.struct(F.col("dst_ip").alias("ip"), F.col("src_ip").alias("target")))))
    watched = labels.select(trimmed("ip").alias("ip"), "starts_at", "ends_at").distinct()
    within = (F.col("contact_at") >= F.col("starts_at")) & (F.col("ends_at").isNull() | (F.col("contact_at") <= F.col("ends_at")))
    return (either.where((F.col("ip") != F.col("target")) & is_monitored("target", cfg.markers, cfg.match))
            .join(checked_broadcast(watched), "ip").where(within).select("source_file", "ip", "target", "contact_at"))


def _alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_or_none(lambda: spark.read.schema(ALERTS_DDL).parquet(out_dir))
    return spark.createDataFrame([], ALERTS_DDL) if rows is None else rows


def run_watchlist(spark: SparkSession, log_dir: str, labels: DataFrame, out_dir: str, checkpoint: str,
                  cfg: FlowDefaults = DEFAULTS, max_files_per_trigger: int = FILES_PER_BATCH) -> None:
    """Add an alert to ``out_dir`` for each pair of hosts that new files of ``log_dir`` show in contact for the first time.

    Alerts are complete after each batch of files. A batch that is run again after
    a stop replaces its own alerts and leaves those of earlier ones.
    """
    def handle(files: DataFrame, lines: DataFrame, batch_id: int) -> None:
        flows = valid_flows(parse_flow_lines(monitored_lines(lines, cfg), cfg))
        # The first file of the batch with a contact, and the earliest contact in it.
        first = F.min(F.struct("modified_at", "source_file", "contact_at")).alias("first")
        found = (hostile_contacts(flows, labels, cfg).join(F.broadcast(files.select("source_file", "modified_at")), "source_file")
                 .groupBy("ip", "target").agg(first).select("ip", "target", "first.source_file", "first.contact_at"))
        known = _alerts(spark, out_dir).where(F.col("batch_id") < batch_id).select("ip", "target")
        (found.join(known, ["ip", "target"], "left_anti").withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out_dir))

    run_file_batches(spark, log_dir, checkpoint, handle, cfg, max_files_per_trigger)


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """(ip, target, source_file, contact_at): every alert given so far."""
    return _alerts(spark, out_dir).drop("batch_id")
