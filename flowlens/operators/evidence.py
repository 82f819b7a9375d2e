"""The log lines that involve a hostile host while a case against it was open."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.markers import trimmed
from flowlens.functions.timefmt import end_time
from flowlens.plans.joins import checked_broadcast

CASE = ["ip", "opened_at", "closed_at"]


def incident_cases(labels: DataFrame) -> DataFrame:
    """(ip, opened_at, closed_at): labels of one address that share an instant, joined into cases.

    A case with a label that has no end stays open: its ``closed_at`` is null.
    Labels that end before they start are left out.
    """
    spans = labels.where("ends_at is null or ends_at >= starts_at").select(
        trimmed("ip").alias("ip"), "starts_at", "ends_at", F.col("ends_at").isNull().cast("int").alias("open")).distinct()
    earlier = Window.partitionBy("ip").orderBy("starts_at", "ends_at").rowsBetween(Window.unboundedPreceding, -1)
    joins = (F.max("open").over(earlier) == 1) | (F.col("starts_at") <= F.max("ends_at").over(earlier))
    numbered = spans.withColumn("opens", (~F.coalesce(joins, F.lit(False))).cast("int")).withColumn(
        "nth", F.sum("opens").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("ip", "nth").agg(
        F.min("starts_at").alias("opened_at"),
        F.when(F.max("open") == 0, F.max("ends_at")).alias("closed_at")).select(*CASE)


def incident_evidence(flows: DataFrame, cases: DataFrame) -> DataFrame:
    """(ip, opened_at, closed_at, source_file, line): the lines of each case's flows, exactly as logged.

    A flow belongs to a case if the case's address is one of its ends and any
    instant of it lies in the case. Repeated lines stay repeated.
    """
    ends = flows.select("source_file", F.col("value").alias("line"), "start_ts", end_time().alias("end_ts"),
                        F.explode(F.array_distinct(F.array("src_ip", "dst_ip"))).alias("ip"))
    meets = (F.col("end_ts") >= F.col("opened_at")) & (F.col("closed_at").isNull() | (F.col("start_ts") <= F.col("closed_at")))
    return ends.join(checked_broadcast(cases), "ip").where(meets).select(*CASE, "source_file", "line")
