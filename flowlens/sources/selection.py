"""Which entries of the log directory the jobs read.

Selected are top-level regular files whose name starts with the collector
prefix (case-sensitive): files in subdirectories, other names, and names
shorter than the prefix are skipped, without error. Empty files, the file
still being written and backup copies are selected like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.config import DEFAULTS, FlowDefaults
from flowlens.plans.joins import checked_broadcast


def name_selected(path: Column, prefix: str) -> Column:
    """The name rule alone: top level (no '/') and the prefix."""
    return path.startswith(prefix) & ~path.contains("/")


def selected_files(listing: DataFrame, cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """(source_file, modified_at, size_bytes) of every selected file."""
    return (listing.where((F.col("kind") == "file") & name_selected(F.col("path"), cfg.prefix))
            .select(F.col("path").alias("source_file"), "modified_at", "size_bytes"))


def selected_lines(lines: DataFrame, listing: DataFrame, cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """(source_file, value) of every line of a selected file, repeats kept.

    The name rule is applied to the lines themselves, so it reaches the
    Parquet scan. Paths that pass it but that the listing doesn't show as
    regular files are found from the path column alone; usually there are none,
    and the lines are read without a join. Log text is never shuffled for this.
    """
    named = lines.where(name_selected(F.col("path"), cfg.prefix))
    files = selected_files(listing, cfg).select("source_file")
    unlisted = named.select(F.col("path").alias("source_file")).distinct().join(files, "source_file", "left_anti")
    pre = named.select(F.col("path").alias("source_file"), "value")
    return pre if unlisted.isEmpty() else pre.join(checked_broadcast(unlisted), "source_file", "left_anti")


def log_file_selection(lines: DataFrame, listing: DataFrame, cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """Selected files with their listing facts and line count (0 when empty)."""
    counts = (lines.where(name_selected(F.col("path"), cfg.prefix))
              .groupBy(F.col("path").alias("source_file")).agg(F.count(F.lit(1)).alias("line_count")))
    return (selected_files(listing, cfg)
            .join(counts, "source_file", "left")
            .select("source_file", "modified_at", "size_bytes",
                    F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count")))
