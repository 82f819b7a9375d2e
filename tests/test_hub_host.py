"""One host that talks to all others: its contacts are joined in several tasks."""

from pyspark.sql import functions as F

from flowlens.operators.graph import _large_star
from flowlens.session import run_folder


def test_a_hubs_edges_are_split(spark):
    # Thresholds for data of this size; a cluster's are in megabytes.
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        edges = spark.range(200_000).select(F.lit("hub").alias("u"), F.concat(F.lit("x"), F.sha1(F.col("id").cast("string"))).alias("v"))
        stars = _large_star(edges.checkpoint(), run_folder(spark, "hub"))
        assert len(stars.collect()) == 200_000
        assert "skew=true" in stars._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
