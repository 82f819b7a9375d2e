"""The flow-log tables as DataFrames.

A log directory can come as Parquet tables: ``flow_log_lines`` (path,
value) with one row per text line, ``log_listing`` (path, kind, size_bytes,
modified_at), ``ledger_lines`` (entry_no, value) and ``host_labels``.
Reads are lazy, so projections and filters reach the Parquet scans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flowlens.session import bound_methods, bound_scans

TABLE_NAMES = ("flow_log_lines", "log_listing", "ledger_lines", "host_labels")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass
class FlowLogTables:
    spark: SparkSession
    base_dir: str

    @property
    def lines(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "flow_log_lines")

    @property
    def listing(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "log_listing")

    @property
    def ledger(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "ledger_lines")

    @property
    def labels(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "host_labels")


def load_tables(spark: SparkSession, base_dir: str) -> FlowLogTables:
    bound_scans(spark)
    bound_methods(spark)
    return FlowLogTables(spark, base_dir)
