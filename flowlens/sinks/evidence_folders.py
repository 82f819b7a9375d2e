"""Evidence on disk: a folder of log lines for each case, and a manifest to check them against.

The manifest holds a SHA-256 digest and a count for every different line, so it
shows which line of which file was changed, removed or added after the export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.evidence import CASE

EVIDENCE_DDL = "ip string, opened_at timestamp, closed_at timestamp, source_file string, line string, case string"


def _case_name():
    return F.concat_ws("_", "ip", F.date_format("opened_at", "yyyyMMdd'T'HHmmss.SSSSSS"))


def _digests(evidence: DataFrame) -> DataFrame:
    return evidence.groupBy(*CASE, "source_file", F.sha2(F.col("line").cast("binary"), 256).alias("sha256")).agg(
        F.count(F.lit(1)).alias("copies"))


def write_evidence(evidence: DataFrame, cases: DataFrame, out_dir: str) -> None:
    """Write ``out_dir/lines/case=<address>_<opening time>`` for each case, also for one without lines, and the manifest.

    ``out_dir`` must be new: evidence is never overwritten. The manifest comes from
    the lines as they were found, not from those written.
    """
    found = evidence.checkpoint()
    # A row without a line makes the folder of a case that has none.
    rows = found.unionByName(cases, allowMissingColumns=True).withColumn("case", _case_name())
    rows.hint("rebalance", "case").write.mode("error").partitionBy("case").parquet(f"{out_dir}/lines")
    _digests(found).write.mode("error").parquet(f"{out_dir}/manifest")


def read_evidence(spark: SparkSession, out_dir: str) -> DataFrame:
    """(ip, opened_at, closed_at, source_file, line) of all cases."""
    return (spark.read.schema(EVIDENCE_DDL).parquet(f"{out_dir}/lines").where("line is not null")
            .select(*CASE, "source_file", "line"))


def tampered_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Where the lines on disk differ from the manifest: case, source_file, sha256, copies listed and copies found."""
    keys = [*CASE, "source_file", "sha256"]
    listed = spark.read.parquet(f"{out_dir}/manifest").select(*keys, F.col("copies").alias("listed"), F.lit(0).alias("found"))
    found = _digests(read_evidence(spark, out_dir)).select(*keys, F.lit(0).alias("listed"), F.col("copies").alias("found"))
    return listed.unionByName(found).groupBy(*keys).agg(F.sum("listed").alias("listed"), F.sum("found").alias("found")).where(
        "listed <> found")
