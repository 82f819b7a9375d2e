"""The host-minute traffic profile: 16 metrics in each direction.

All 32 metrics come out of one ``groupBy().agg()``, which Spark plans as a
partial aggregation before the shuffle and a final one after it, so a busy
host sends about one row per task and key across the network rather than
all of its flows. The deviation is computed in one pass from exact decimal
sums (see ``_std``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.config import DEFAULTS, FlowDefaults
from flowlens.operators.enrich import fan_out, with_end_minute

DIRECTIONS = ("fwd", "bwd")


def size_bin_names(edges=DEFAULTS.size_edges) -> list[str]:
    lows = [0, *edges]
    names = [f"size_{lo}_{hi - 1}" for lo, hi in zip(lows, edges)]
    return names + [f"size_{edges[-1]}_up"]


def metric_names(cfg: FlowDefaults = DEFAULTS) -> list[str]:
    """Per-direction metric names in profile order."""
    return (["packets", "bytes", "min_bytes", "max_bytes", "mean_bytes", "std_bytes",
             "total_duration", "avg_duration", "long_flows", "short_flows"]
            + size_bin_names(cfg.size_edges) + ["bytes_per_sec", "flows"])


def profile_columns(cfg: FlowDefaults = DEFAULTS) -> list[str]:
    return [f"{d}_{m}" for d in DIRECTIONS for m in metric_names(cfg)]


def _total(is_d: Column, value: Column) -> Column:
    """Sum over a direction; a total beyond 64 bits stays at the largest 64-bit number."""
    return F.when(F.count_if(is_d) > 0, F.coalesce(F.try_sum(F.when(is_d, value)), F.lit(2**63 - 1)))


def _aggregates(d: str, is_d: Column, cfg: FlowDefaults) -> list[Column]:
    b = F.col("bytes")
    dur = F.col("duration_ms")
    edges = [0, *cfg.size_edges]
    bins = []
    for i, lo in enumerate(edges):
        cond = is_d & (b >= lo)
        if i + 1 < len(edges):
            cond = cond & (b < edges[i + 1])
        bins.append(F.count_if(cond).alias(f"_{d}_bin{i}"))
    return [
        F.count_if(is_d).alias(f"_{d}_n"),
        _total(is_d, F.col("packets")).alias(f"_{d}_packets"),
        _total(is_d, b).alias(f"_{d}_bytes"),
        F.min(F.when(is_d, b)).alias(f"_{d}_min"),
        F.max(F.when(is_d, b)).alias(f"_{d}_max"),
        _total(is_d, dur).alias(f"_{d}_dur"),
        F.count_if(is_d & (dur > cfg.long_flow_ms)).alias(f"_{d}_long"),
        F.try_sum(F.when(is_d, b.cast("decimal(38,0)") * b.cast("decimal(38,0)"))).alias(f"_{d}_sq"),
        *bins,
    ]


def _std(d: str) -> Column:
    """sqrt(floor(S / n)) with S = sum of (b - m)^2 and m = floor(sum / n).

    S = Q - m (2 T - n m) over exact decimals (Q = sum of squares, T = sum).
    Neither T nor any term of S exceeds Q, so while Q fits 64 bits, all of it is
    plain integer arithmetic. Otherwise the floor is taken as (S - S mod n) / n, an
    exact decimal quotient while it fits; beyond 30 digits, a double holds the result
    as well. If not even Q fits 38 digits, half the range stands in, which no
    deviation exceeds.
    """
    mean, total, n = (f"CAST(_{d}_{c} AS DECIMAL(19,0))" for c in ("mean", "bytes", "n"))
    ss = f"try_subtract(_{d}_sq, try_multiply({mean}, CAST(2 * {total} - {n} * {mean} AS DECIMAL(19,0))))"
    short = f"CAST(_{d}_sq AS BIGINT) - _{d}_mean * (2 * _{d}_bytes - _{d}_n * _{d}_mean)"
    return F.expr(f"""CASE WHEN _{d}_n = 0 THEN 0.0D
        WHEN _{d}_sq < 4e18BD THEN SQRT(CAST(({short}) div _{d}_n AS DOUBLE))
        WHEN {ss} IS NULL THEN (CAST(_{d}_max AS DOUBLE) - _{d}_min) / 2
        WHEN {ss} < 1e30BD THEN SQRT(CAST(({ss} - {ss} % _{d}_n) / _{d}_n AS DOUBLE))
        ELSE SQRT(CAST({ss} AS DOUBLE) / _{d}_n) END""")


def _finish(d: str, cfg: FlowDefaults) -> list[Column]:
    n = F.col(f"_{d}_n")
    has = n > 0
    total = F.col(f"_{d}_dur") / F.lit(1000.0)
    out = [
        F.coalesce(F.col(f"_{d}_packets"), F.lit(0)).cast("bigint").alias(f"{d}_packets"),
        F.coalesce(F.col(f"_{d}_bytes"), F.lit(0)).cast("bigint").alias(f"{d}_bytes"),
        F.coalesce(F.col(f"_{d}_min"), F.lit(0)).cast("bigint").alias(f"{d}_min_bytes"),
        F.coalesce(F.col(f"_{d}_max"), F.lit(0)).cast("bigint").alias(f"{d}_max_bytes"),
        F.col(f"_{d}_mean").alias(f"{d}_mean_bytes"),
        _std(d).alias(f"{d}_std_bytes"),
        F.when(has, total).otherwise(F.lit(0.0)).alias(f"{d}_total_duration"),
        F.when(has, total / n).otherwise(F.lit(0.0)).alias(f"{d}_avg_duration"),
        F.col(f"_{d}_long").alias(f"{d}_long_flows"),
        (n - F.col(f"_{d}_long")).alias(f"{d}_short_flows"),
    ]
    names = size_bin_names(cfg.size_edges)
    out += [F.col(f"_{d}_bin{i}").alias(f"{d}_{name}") for i, name in enumerate(names)]
    out += [
        F.expr(f"coalesce(_{d}_bytes, 0) div {int(cfg.bucket_seconds)}").alias(f"{d}_bytes_per_sec"),
        n.alias(f"{d}_flows"),
    ]
    return out


def profile_keyed(keyed: DataFrame, keys=("source_file", "ip", "end_minute"),
                  cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """Aggregate fanned-out flow rows (ip, is_fwd, packets, bytes, duration_ms)
    into one profile row per key."""
    fwd, bwd = F.col("is_fwd"), ~F.col("is_fwd")
    agg = keyed.groupBy(*keys).agg(*_aggregates("fwd", fwd, cfg), *_aggregates("bwd", bwd, cfg))
    with_mean = agg.select(
        "*", *[F.expr(f"IF(_{d}_n > 0, _{d}_bytes div _{d}_n, 0)").alias(f"_{d}_mean") for d in DIRECTIONS])
    return with_mean.select(*keys, *[c for d in DIRECTIONS for c in _finish(d, cfg)])


def host_minute_profile(flows: DataFrame, cfg: FlowDefaults = DEFAULTS,
                        per_file: bool = True) -> DataFrame:
    """Profile valid flows per (source_file, ip, end_minute).

    With ``per_file=False`` the files are pooled and the key is
    (ip, end_minute); every metric is then computed from the pooled flows.
    """
    keys = ("source_file", "ip", "end_minute") if per_file else ("ip", "end_minute")
    needed = ["start_ts", "duration_ms", "src_ip", "dst_ip", "packets", "bytes"]
    if per_file:
        needed = ["source_file", *needed]
    keyed = fan_out(with_end_minute(flows.select(*needed), cfg))
    return profile_keyed(keyed, keys, cfg)
