"""Subnet traffic as links are billed: the 95th percentile of five-minute rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.config import DEFAULTS, FlowDefaults
from flowlens.functions.markers import is_monitored
from flowlens.operators.capture import WINDOW_MINUTES, capture_files

#: Per cent of the windows whose rates the billed one isn't below.
PERCENTILE = 95


def subnet_billing_rates(files: DataFrame, flows: DataFrame, cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """(subnet, windows, out_p95_bps, in_p95_bps, billed_bps) of every monitored subnet with outside traffic.

    Each capture window is measured once, however many collectors wrote a file for
    it. Windows in which a subnet was silent count as rates of 0; they are never
    stored, but make up the lowest ranks.
    """
    captured = capture_files(files).select("source_file", "window_start")
    windows = captured.agg(F.count_distinct("window_start").alias("windows"))
    src_in, dst_in = (is_monitored(c, cfg.markers, cfg.match) for c in ("src_ip", "dst_ip"))
    crossing = flows.where(src_in != dst_in).select(
        "source_file", F.regexp_replace(F.when(src_in, F.col("src_ip")).otherwise(F.col("dst_ip")), r"\.[^.]*\z", "").alias("subnet"),
        src_in.alias("out"), "bytes")
    per_file = crossing.groupBy("source_file", "subnet", "out").agg(F.sum("bytes").alias("bytes"))
    rates = per_file.join(captured, "source_file").groupBy("subnet", "out", "window_start").agg(F.sum("bytes").alias("bytes"))
    side = Window.partitionBy("subnet", "out")
    ranked = rates.withColumn("silent", windows.scalar() - F.count("*").over(side)).withColumn(
        "rank", F.row_number().over(side.orderBy("bytes")) + F.col("silent"))
    wanted = F.expr(f"({PERCENTILE} * windows + 99) div 100")

    def rate(out: bool):
        at = F.when((F.col("rank") == F.col("wanted")) & (F.col("out") == out), F.col("bytes") * 8 / (60.0 * WINDOW_MINUTES))
        return F.coalesce(F.max(at), F.lit(0.0))

    return (ranked.withColumn("windows", windows.scalar()).withColumn("wanted", wanted)
            .groupBy("subnet", "windows").agg(rate(True).alias("out_p95_bps"), rate(False).alias("in_p95_bps"))
            .withColumn("billed_bps", F.greatest("out_p95_bps", "in_p95_bps")))
