"""How many flows are open at the same time, which sizes the state tables of firewalls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.timefmt import end_time
from flowlens.sinks.flow_archive import RECORD

MINUTE, HOUR, MONTH = 60_000_000, 3_600_000_000, 2_592_000_000_000


def _open_before(changes: DataFrame, width: int, *wider: int) -> DataFrame:
    """(slice, carried): flows that were open when each slice of ``width`` microseconds began.

    The changes within a slice are summed up first. Slices are put in order only
    within the next wider one, so that no task orders the whole period.
    """
    nets = changes.groupBy(F.floor(F.col("at") / width).alias("slice")).agg(F.sum("change").alias("change"))
    so_far = F.coalesce(F.sum("change").over(
        (Window.partitionBy("outer") if wider else Window).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    if not wider:
        return nets.select("slice", so_far.alias("carried"))
    outer = F.floor(F.col("slice") * width / wider[0])
    carried = _open_before(changes, *wider).select(F.col("slice").alias("outer"), F.col("carried").alias("earlier"))
    within = nets.withColumn("outer", outer).withColumn("inside", so_far)
    return within.join(carried, "outer").select("slice", (F.col("inside") + F.col("earlier")).alias("carried"))


def open_flow_peaks(flows: DataFrame) -> DataFrame:
    """(hour, started, peak, peak_at) for each hour in which a flow starts.

    ``peak`` is the largest number of flows open at one instant of the hour, and
    ``peak_at`` the first such instant. A flow is open from its start to its end,
    both included. Records that several lines or files repeat count once.
    """
    start = F.unix_micros("start_ts")
    hour = F.unix_micros(F.date_trunc("hour", "start_ts"))
    events = flows.select(*RECORD).distinct().select(F.inline(F.array(
        F.struct(start.alias("at"), F.lit(1).alias("change"), F.lit(1).alias("starts")),
        F.struct((F.unix_micros(end_time()) + 1).alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("starts")),
        # The hour's first instant counts too: flows from before may be open then.
        F.struct(hour.alias("at"), F.lit(0).alias("change"), F.lit(0).alias("starts")))))
    changes = events.groupBy("at").agg(F.sum("change").alias("change"), F.sum("starts").alias("starts")).checkpoint()
    in_minute = Window.partitionBy("slice").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    levels = (changes.withColumn("slice", F.floor(F.col("at") / MINUTE))
              .withColumn("inside", F.sum("change").over(in_minute))
              .join(_open_before(changes, MINUTE, HOUR, MONTH), "slice")
              .select("at", "starts", (F.col("inside") + F.col("carried")).alias("open")))
    highest = F.max(F.struct("open", (-F.col("at")).alias("before")))
    return (levels.groupBy(F.timestamp_micros(F.floor(F.col("at") / HOUR) * HOUR).alias("hour"))
            .agg(F.sum("starts").alias("started"), highest.alias("top")).where("started > 0")
            .select("hour", "started", F.col("top.open").alias("peak"), F.timestamp_micros(-F.col("top.before")).alias("peak_at")))
