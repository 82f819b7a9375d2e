"""Monitored-line filter and the flow-line parser.

``parse_flow_lines`` turns (source_file, value) lines into typed flow rows
and rejected rows with a reason, in one narrow pass that stays inside
whole-stage code generation. Nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.config import DEFAULTS, FlowDefaults
from flowlens.functions.markers import is_monitored
from flowlens.functions import tokens as T
from flowlens.functions.timefmt import has_end

PARSED_COLUMNS = ("source_file", "value", "reject_reason", "start_ts", "duration_ms", "protocol",
                  "src_ip", "src_port", "dst_ip", "dst_port", "packets", "bytes", "flows")


def monitored_lines(lines: DataFrame, cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """Lines that mention a monitored network anywhere in their text.

    Headers, summaries and lines of other traffic drop out; repeated lines
    stay repeated. The predicate reaches the Parquet scan.
    """
    return lines.where(is_monitored("value", cfg.markers, "substring"))


def fence(df: DataFrame) -> DataFrame:
    """Stop Catalyst from copying expensive column definitions into filters
    pushed from above (a one-row generator is opaque to pushdown)."""
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def parse_flow_lines(lines: DataFrame, cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """Parse (source_file, value) lines into flows and rejects.

    Every input row gives one output row with the columns of
    ``PARSED_COLUMNS``. ``reject_reason`` is null for a valid flow; for a
    rejected line it names the first failed check, in the order
    token_count, timestamp, duration, endpoint, quantity, and the typed
    columns stay null. A duration that ends after the year 9999 fails too.
    """
    units = dict(cfg.units)
    split = lines.select("source_file", "value", T.split_tokens(F.col("value")).alias("_split"))
    step0 = split.select("source_file", "value", T.drop_arrow_tokens(F.col("_split")).alias("_raw"))
    step1 = step0.select("source_file", "value", T.glue_units(F.col("_raw"), units).alias("_tok"))
    t = [F.get(F.col("_tok"), i) for i in range(9)]
    # Typed candidates first, the verdict from them next: each field
    # expression is evaluated once per line.
    step2 = step1.select(
        "source_file", "value",
        F.size("_tok").alias("_n"),
        T.timestamp_of(t[0], t[1]).alias("_start_ts"),
        T.duration_ms_of(t[2]).alias("_duration_ms"),
        t[3].alias("_protocol"),
        (T.endpoint_ok(t[4]) & T.endpoint_ok(t[5])).alias("_ep_ok"),
        t[4].alias("_src"), t[5].alias("_dst"),
        T.quantity_of(t[6], units).alias("_packets"),
        T.quantity_of(t[7], units).alias("_bytes"),
        T.whole_number(t[8]).alias("_flows"),
    )
    n = F.col("_n")
    reason = (F.when(~n.isin(8, 9), F.lit("token_count"))
              .when(F.col("_start_ts").isNull(), F.lit("timestamp"))
              .when(F.col("_duration_ms").isNull() | ~has_end(F.col("_start_ts"), F.col("_duration_ms")), F.lit("duration"))
              .when(~F.col("_ep_ok"), F.lit("endpoint"))
              .when(F.col("_packets").isNull() | F.col("_bytes").isNull(), F.lit("quantity")))
    step3 = step2.select("*", reason.alias("reject_reason"))
    ok = F.col("reject_reason").isNull()

    def keep(c):
        return F.when(ok, c)

    parsed = step3.select(
        "source_file", "value", "reject_reason",
        keep(F.col("_start_ts")).alias("start_ts"),
        keep(F.col("_duration_ms")).alias("duration_ms"),
        keep(F.col("_protocol")).alias("protocol"),
        keep(F.substring_index("_src", ":", 1)).alias("src_ip"),
        keep(F.substring_index("_src", ":", -1)).alias("src_port"),
        keep(F.substring_index("_dst", ":", 1)).alias("dst_ip"),
        keep(F.substring_index("_dst", ":", -1)).alias("dst_port"),
        keep(F.col("_packets")).alias("packets"),
        keep(F.col("_bytes")).alias("bytes"),
        keep(F.when(n == 9, F.col("_flows"))).alias("flows"),
    )
    return fence(parsed)


def valid_flows(parsed: DataFrame) -> DataFrame:
    """Typed flows: parsed rows without a reject reason."""
    return parsed.where(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """(source_file, value, reject_reason) of lines that failed to parse."""
    return parsed.where(F.col("reject_reason").isNotNull()).select("source_file", "value", "reject_reason")


class RejectedLineError(ValueError):
    """Raised by strict parsing when a monitored line does not parse."""


def assert_no_rejects(parsed: DataFrame) -> None:
    """Strict mode: fail on the first rejected line (one small Spark job)."""
    first = rejected_lines(parsed).limit(1).collect()
    if first:
        row = first[0]
        raise RejectedLineError(f"{row.source_file}: {row.reject_reason}: {row.value[:200]!r}")
