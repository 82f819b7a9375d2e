"""Session settings the jobs rely on.

Log times carry no zone and are read as UTC, so the session time zone must
be UTC for minute labels and hour truncation to come out right.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}

#: File bytes that one task reads of the log tables.
SCAN_BYTES = "32m"
#: Bytes of the largest method that the JVM compiles; it interprets longer ones.
COMPILED_METHOD_BYTES = 8000


def build_session(app_name: str = "flowlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs need."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (flow times are UTC wall clock)."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def bound_scans(spark: SparkSession) -> None:
    """Let a task read at most SCAN_BYTES of a file, unless the session sets a size of its own.

    Log lines take many times the room of their compressed Parquet columns once they
    are parsed and grouped, so Spark's default of 128 MB gives a task too many groups to hold.
    """
    if spark.conf.get("spark.sql.files.maxPartitionBytes") == "134217728b":
        spark.conf.set("spark.sql.files.maxPartitionBytes", SCAN_BYTES)


def bound_methods(spark: SparkSession) -> None:
    """Let Spark fuse the steps of a stage only while the JVM still compiles the result, unless the session sets a size.

    Profiles have so many columns that their fused code is longer. Separate steps are then
    made of short methods, which run compiled.
    """
    if spark.conf.get("spark.sql.codegen.hugeMethodLimit") == "65535":
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", COMPILED_METHOD_BYTES)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    return spark.conf.get("spark.checkpoint.dir", None)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's outputs, under the cluster's checkpoint folder.

    The checkpoint folder is shared storage every executor can reach, so
    job outputs written there survive a lost executor. Raises if the session
    names none.
    """
    import uuid

    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return f"{base.rstrip('/')}/flowlens-runs/{name}-{uuid.uuid4().hex[:12]}"
