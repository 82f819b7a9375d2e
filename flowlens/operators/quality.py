"""How the input fared: rejects, repeats, per-file quality, duplicate files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.config import DEFAULTS, FlowDefaults
from flowlens.operators.enrich import with_end_minute
from flowlens.operators.parse import rejected_lines, valid_flows
from flowlens.plans.joins import checked_broadcast

STAMP_PATTERN = r"^nfcapd\.(\d{12})(?!\d)"


def window_start(source_file) -> "F.Column":
    """UTC start of the capture window named in 'nfcapd.<yyyyMMddHHmm>...', else null."""
    stamp = F.regexp_extract(source_file, STAMP_PATTERN, 1)
    return F.when(stamp != "", F.try_to_timestamp(stamp, F.lit("yyyyMMddHHmm")))


def reject_reason_counts(parsed: DataFrame) -> DataFrame:
    """Per (source_file, reject_reason): rejected lines and the smallest example
    (Spark compares strings in UTF-8 byte order)."""
    return (rejected_lines(parsed).groupBy("source_file", "reject_reason")
            .agg(F.count(F.lit(1)).alias("lines"), F.min("value").alias("example")))


def repeated_flow_records(parsed: DataFrame) -> DataFrame:
    """Valid flow lines written more than once into the same file."""
    return (valid_flows(parsed).groupBy("source_file", "value")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def ingest_quality_report(files: DataFrame, lines: DataFrame, parsed: DataFrame,
                          cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """One row per selected file: total, monitored, valid, rejected, repeated lines
    and flows that ended before the file's capture window.

    Parsed lines are grouped once by file and text, which also tells repeats,
    and then rolled up by file; the joins take one row per file.
    """
    totals = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("total_lines"))
    ok = F.col("reject_reason").isNull()
    flows = with_end_minute(parsed.select("source_file", "value", "reject_reason", "start_ts", "duration_ms"), cfg)
    late = ok & (F.col("end_ts") < window_start(F.col("source_file")))
    texts = flows.groupBy("source_file", "value").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(ok).alias("ok"), F.count_if(late).alias("late"))
    per_file = texts.groupBy("source_file").agg(
        F.sum("n").alias("monitored"), F.sum("ok").alias("valid"), F.sum(F.col("n") - F.col("ok")).alias("rejected"),
        F.sum("late").alias("_late"), F.count_if(F.col("ok") > 0).alias("_distinct_valid"))
    z = F.lit(0).cast("bigint")
    return (files.select("source_file")
            .join(totals, "source_file", "left")
            .join(per_file, "source_file", "left")
            .select("source_file",
                    F.coalesce("total_lines", z).alias("total_lines"),
                    F.coalesce("monitored", z).alias("monitored"),
                    F.coalesce("valid", z).alias("valid"),
                    F.coalesce("rejected", z).alias("rejected"),
                    (F.coalesce("valid", z) - F.coalesce("_distinct_valid", z)).alias("repeated"),
                    F.when(window_start(F.col("source_file")).isNotNull(), F.coalesce("_late", z))
                    .alias("late_flows")))


def duplicate_input_files(lines: DataFrame) -> DataFrame:
    """Pairs of files whose lines form the same multiset.

    Each file is first summed up where it is read, as a line count and two sums of
    64-bit hashes. Only the text of files that agree in these is shuffled, to
    compare them line by line, so the result is exact.
    """
    sums = [F.sum(F.xxhash64(F.lit(n), "value").cast("decimal(38,0)")).alias(f"sum{n}") for n in range(2)]
    prints = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"), *sums).checkpoint()
    a, b = (prints.withColumnRenamed("source_file", name) for name in ("file_a", "file_b"))
    candidates = a.join(b, ["lines", "sum0", "sum1"]).where("file_a < file_b").select("file_a", "file_b", "lines").checkpoint()
    names = candidates.select(F.explode(F.array("file_a", "file_b")).alias("source_file")).distinct()
    counts = (lines.join(checked_broadcast(names), "source_file", "left_semi")
              .groupBy("source_file", "value").agg(F.count(F.lit(1)).alias("c")))
    ca, cb = (counts.withColumnRenamed("source_file", name) for name in ("file_a", "file_b"))
    matched = (checked_broadcast(candidates).join(ca, "file_a").join(cb, ["file_b", "value", "c"])
               .groupBy("file_a", "file_b", "lines").agg(F.sum("c").alias("matched")))
    return matched.where("matched = lines").select("file_a", "file_b", "lines")
