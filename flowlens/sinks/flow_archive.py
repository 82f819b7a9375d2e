"""A long-term archive of typed flows by day, in which every record is held once.

A record lists the files that hold it, with the number of lines in each. Archiving
files again replaces their part of these lists, so a rerun changes nothing, and a
further copy of a file only adds to them. Only days that the files touch are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.timefmt import end_time
from flowlens.plans.joins import checked_broadcast
from flowlens.sinks.replacing import read_or_none

RECORD = ["start_ts", "duration_ms", "protocol", "src_ip", "src_port", "dst_ip", "dst_port", "packets", "bytes", "flows"]
ARCHIVE_DDL = ("start_ts timestamp, duration_ms bigint, protocol string, src_ip string, src_port string, dst_ip string, "
               "dst_port string, packets bigint, bytes bigint, flows bigint, copies bigint, files bigint, "
               "held_by array<struct<source_file:string,copies:bigint>>, flow_day date")
DAYS_DDL = "flow_day date, source_file string"


def _read(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    rows = read_or_none(lambda: spark.read.schema(ddl).parquet(path))
    return spark.createDataFrame([], ddl) if rows is None else rows


def archive_flows(flows: DataFrame, files: DataFrame, out_dir: str) -> None:
    """Make the archive hold exactly ``flows`` of ``files`` (source_file), besides those of other files."""
    spark = flows.sparkSession
    lines = flows.withColumn("flow_day", F.to_date(end_time())).groupBy("flow_day", *RECORD, "source_file").agg(
        F.count(F.lit(1)).alias("copies")).checkpoint()
    names = checked_broadcast(files.select("source_file").distinct())
    touched = lines.select("flow_day", "source_file").distinct().checkpoint()
    # Days on which the files had flows when they were archived before.
    earlier = _read(spark, f"{out_dir}/days", DAYS_DDL).join(names, "source_file", "left_semi")
    days = touched.select("flow_day").union(earlier.select("flow_day")).distinct().checkpoint()
    kept = (_read(spark, f"{out_dir}/records", ARCHIVE_DDL).join(checked_broadcast(days), "flow_day", "left_semi")
            .select("flow_day", *RECORD, F.inline("held_by")).join(names, "source_file", "left_anti"))
    merged = lines.unionByName(kept).groupBy("flow_day", *RECORD).agg(
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("files"),
        F.sort_array(F.collect_list(F.struct("source_file", "copies"))).alias("held_by"))
    # A row without a record stands for each day, so that one that has lost its last flow is replaced too.
    rows = merged.unionByName(days, allowMissingColumns=True).hint("rebalance", "flow_day")
    touched.write.mode("append").parquet(f"{out_dir}/days")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("flow_day").parquet(f"{out_dir}/records"))


def read_archive(spark: SparkSession, out_dir: str) -> DataFrame:
    """flow_day, the record's ten fields, copies (lines that hold it) and files (that have such lines)."""
    return _read(spark, f"{out_dir}/records", ARCHIVE_DDL).where("start_ts is not null").select("flow_day", *RECORD, "copies", "files")
