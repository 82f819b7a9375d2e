"""Intermediate tables of one run, on storage that every executor reaches.

A table written here cuts the lineage before it: if an executor is lost, later
stages read the table again instead of repeating the work that made it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.session import run_folder


class Workspace:
    """A new folder under the cluster's checkpoint folder, and the tables in it."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = run_folder(spark, name)
        self._made: dict[int, tuple[DataFrame, str]] = {}
        self._count = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the written table."""
        self._count += 1
        path = f"{self.folder}/t{self._count}"
        df.write.option("compression", "zstd").parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._made[id(table)] = (table, path)
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that ``save`` made, once nothing reads them any more."""
        for table in tables:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self._made.pop(id(table))[1])
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
