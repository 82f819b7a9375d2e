"""Capture-file bookkeeping: delivery latency, missing windows, collector volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.operators.quality import window_start

# 'nfcapd.' + 12-digit stamp + '.' + collector, optionally '.txt', no other dots.
CAPTURE_NAME = r"^nfcapd\.(\d{12})\.([^.]+)(\.txt)?$"
WINDOW_MINUTES = 5


def capture_files(files: DataFrame) -> DataFrame:
    """Selected files with a regular capture name: adds collector and window start."""
    stamp = F.regexp_extract("source_file", CAPTURE_NAME, 1)
    return (files.where(F.col("source_file").rlike(CAPTURE_NAME))
            .select("*", F.regexp_extract("source_file", CAPTURE_NAME, 2).alias("collector"),
                    F.try_to_timestamp(stamp, F.lit("yyyyMMddHHmm")).alias("window_start"))
            .where(F.col("window_start").isNotNull()))


def delivery_latency(files: DataFrame, window_minutes: int = WINDOW_MINUTES, late_after_s: int = 3600) -> DataFrame:
    """Seconds from the end of each file's capture window to its arrival."""
    start = window_start(F.col("source_file"))
    end = F.timestamp_add("MINUTE", F.lit(window_minutes), start)
    latency = F.expr("(unix_micros(modified_at) - unix_micros(window_end)) div 1000000")
    return (files.select("source_file", end.alias("window_end"), "modified_at")
            .where(F.col("window_end").isNotNull())
            .select("source_file", "window_end", "modified_at", latency.alias("latency_s"))
            .withColumn("late", F.col("latency_s") > late_after_s))


def capture_gaps(files: DataFrame, window_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Runs of five-minute windows a collector never delivered, between its
    first and last delivered window."""
    cap = capture_files(files)
    on_grid = (F.minute("window_start") % window_minutes == 0)
    stamps = cap.where(on_grid).select("collector", "window_start").distinct()
    w = Window.partitionBy("collector").orderBy("window_start")
    step = window_minutes * 60
    prev = F.lag("window_start").over(w)
    gaps = (stamps.select("collector", "window_start", prev.alias("prev"))
            .where(F.col("prev").isNotNull())
            .select("collector",
                    F.timestamp_add("MINUTE", F.lit(window_minutes), F.col("prev")).alias("gap_start"),
                    F.timestamp_add("MINUTE", F.lit(-window_minutes), F.col("window_start")).alias("gap_end"),
                    ((F.unix_seconds("window_start") - F.unix_seconds("prev")) / step - 1).cast("bigint")
                    .alias("missing"))
            .where(F.col("missing") > 0))
    return gaps


def collector_volume(files: DataFrame, lines: DataFrame, flows: DataFrame) -> DataFrame:
    """Per (collector, hour of the window stamp): files, lines, valid flows, bytes."""
    cap = capture_files(files).select("source_file", "collector",
                                      F.date_trunc("hour", "window_start").alias("hour"))
    line_counts = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
    flow_counts = flows.groupBy("source_file").agg(F.count(F.lit(1)).alias("flows"), F.sum("bytes").alias("bytes"))
    z = F.lit(0).cast("bigint")
    return (cap.join(line_counts, "source_file", "left").join(flow_counts, "source_file", "left")
            .groupBy("collector", "hour")
            .agg(F.count(F.lit(1)).alias("files"), F.sum(F.coalesce("lines", z)).alias("lines"),
                 F.sum(F.coalesce("flows", z)).alias("flows"), F.sum(F.coalesce("bytes", z)).alias("bytes")))


def collector_clock_skew(flows: DataFrame, window_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Per (collector, hour of the window stamp): how flow end times sit
    against the capture windows of the collector's files.

    A collector closes a file at the end of its window, so no flow in it
    should end later; flows that do (``late_flows``, ``max_overrun_s``) point
    at a collector clock running ahead. ``mean_last_end_offset_s`` averages,
    over the hour's files, how far the file's last flow end lies from its
    window end; a drift shows as this offset moving from hour to hour.
    ``early_flows`` ended before the window opened.

    Collector and window come from the file name, so flows need no join; the
    per-file step is partially aggregated before its shuffle, and the
    per-collector step works on one row per file.
    """
    stamp = F.regexp_extract("source_file", CAPTURE_NAME, 1)
    ws = F.try_to_timestamp(stamp, F.lit("yyyyMMddHHmm"))
    end_us = F.unix_micros(F.timestamp_add("MILLISECOND", F.col("duration_ms"), F.col("start_ts")))
    per_flow = (flows.where(F.col("source_file").rlike(CAPTURE_NAME))
                .select("source_file", end_us.alias("end_us"), F.unix_micros(ws).alias("ws_us"))
                .where(F.col("ws_us").isNotNull())
                .select("source_file", "ws_us",
                        (F.col("end_us") - F.col("ws_us") - window_minutes * 60_000_000).alias("over_us"),
                        (F.col("end_us") < F.col("ws_us")).alias("early")))
    per_file = per_flow.groupBy("source_file", "ws_us").agg(
        F.count(F.lit(1)).alias("flows"), F.count_if(F.col("over_us") > 0).alias("late"),
        F.count_if("early").alias("early"), F.max("over_us").alias("last_us"))
    return (per_file.select(F.regexp_extract("source_file", CAPTURE_NAME, 2).alias("collector"),
                            F.date_trunc("hour", F.timestamp_micros("ws_us")).alias("hour"),
                            "flows", "late", "early", "last_us")
            .groupBy("collector", "hour")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("flows").alias("flows"),
                 F.sum("late").alias("late_flows"), F.sum("early").alias("early_flows"),
                 (F.max("last_us") / 1e6).alias("max_overrun_s"),
                 (F.avg("last_us") / 1e6).alias("mean_last_end_offset_s")))
