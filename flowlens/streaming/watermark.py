"""Per-host minute traffic merged across files, as a watermarked stream.

Capture files are taken one after the other, oldest first. The watermark trails
the latest flow end seen by ``delay``; a flow whose minute has already closed
under the watermark that the files before its own left is dropped as too late,
and a minute is written out once, when the watermark passes its end. Minutes
still open when the stream stops are kept with it, so the final answer is
complete without emitting anything twice.

Spark moves its own watermark on after a micro-batch, which would have to be a
single file. Here the lines of many files are summed up by file and minute in one
job, and each file's watermark is then worked out from the files' latest flow ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.config import DEFAULTS, FlowDefaults
from flowlens.operators.enrich import fan_out, with_end_minute
from flowlens.operators.parse import monitored_lines, parse_flow_lines, valid_flows
from flowlens.sinks.replacing import read_or_none
from flowlens.streaming.files import FILES_PER_BATCH, run_file_batches

SUMS = ["fwd_flows", "bwd_flows", "fwd_bytes", "bwd_bytes"]
OUT_DDL = "ip string, end_minute timestamp, " + ", ".join(f"{c} bigint" for c in SUMS)
#: Minutes as they stand after a batch: ``latest`` is the last flow end in them.
MINUTES_DDL = OUT_DDL + ", latest timestamp, batch_id bigint, is_open boolean"


def file_minutes(flows: DataFrame, cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """Traffic and latest flow end of each file, host and minute."""
    fwd = F.col("is_fwd")
    return fan_out(with_end_minute(flows, cfg)).groupBy("source_file", "ip", "end_minute").agg(
        F.sum(F.when(fwd, 1).otherwise(0)).alias("fwd_flows"),
        F.sum(F.when(fwd, 0).otherwise(1)).alias("bwd_flows"),
        F.sum(F.when(fwd, F.col("bytes")).otherwise(0)).alias("fwd_bytes"),
        F.sum(F.when(fwd, 0).otherwise(F.col("bytes"))).alias("bwd_bytes"), F.max("end_ts").alias("latest"))


def _minutes(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_or_none(lambda: spark.read.schema(MINUTES_DDL).parquet(out_dir))
    return spark.createDataFrame([], MINUTES_DDL) if rows is None else rows


def _open_after_last(minutes: DataFrame) -> DataFrame:
    """The minutes that the last batch in ``minutes`` left open. One of them holds the latest flow end of all."""
    last = minutes.agg(F.max("batch_id")).first()[0]
    return minutes.where(F.col("is_open") & (F.col("batch_id") == F.lit(last).cast("bigint")))


def _latest(minutes: DataFrame) -> Column:
    """The latest flow end, as a constant."""
    return F.timestamp_micros(F.lit(minutes.agg(F.unix_micros(F.max("latest"))).first()[0]).cast("bigint"))


def run_watermarked_profile(spark: SparkSession, log_dir: str, out_dir: str, checkpoint: str,
                            delay: str = "10 minutes", cfg: FlowDefaults = DEFAULTS,
                            max_files_per_trigger: int = FILES_PER_BATCH) -> None:
    """Process all files not yet seen; closed minutes are added to ``out_dir``.

    How files fall into batches makes no difference to the result. Closed and open
    minutes of a batch are one write, which a batch that is run again replaces.
    """
    def still_open(latest: Column) -> Column:
        closed = F.timestamp_add("SECOND", F.lit(cfg.bucket_seconds), F.col("end_minute")) <= latest - F.expr(f"INTERVAL '{delay}'")
        return ~F.coalesce(closed, F.lit(False))

    def handle(files: DataFrame, lines: DataFrame, batch_id: int) -> None:
        found = file_minutes(valid_flows(parse_flow_lines(monitored_lines(lines, cfg), cfg)), cfg).persist()
        held = _open_after_last(_minutes(spark, out_dir).where(F.col("batch_id") < batch_id))
        # One row per file of the batch.
        before = Window.orderBy("modified_at", "source_file").rowsBetween(Window.unboundedPreceding, -1)
        ends = found.groupBy("source_file").agg(F.max("latest").alias("file_latest")).join(files, "source_file").select(
            "source_file", F.greatest(F.max("file_latest").over(before), _latest(held)).alias("seen"))
        in_time = found.join(F.broadcast(ends), "source_file").where(still_open(F.col("seen")))
        columns = ["ip", "end_minute", *SUMS, "latest"]
        merged = in_time.select(*columns).unionByName(held.select(*columns)).groupBy("ip", "end_minute").agg(
            *[F.sum(c).alias(c) for c in SUMS], F.max("latest").alias("latest"))
        (merged.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .withColumn("is_open", still_open(F.greatest(_latest(found), _latest(held))))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", "is_open").parquet(out_dir))
        found.unpersist()

    run_file_batches(spark, log_dir, checkpoint, handle, cfg, max_files_per_trigger)


def watermarked_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Closed minutes written so far plus the minutes still open."""
    minutes = _minutes(spark, out_dir)
    return minutes.where("not is_open").unionByName(_open_after_last(minutes)).select("ip", "end_minute", *SUMS)
