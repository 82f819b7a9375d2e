"""Compare a Spark DataFrame with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("flow_log_lines", "log_listing", "ledger_lines", "host_labels")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(x) for x in r) for r in res.fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, con, sql: str) -> int:
    cols, expected = rows_of_duck(con, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = rows_of_spark(spark_df)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        assert len(g) == len(e)
        assert all(_close(a, b) for a, b in zip(g, e)), f"\nspark:  {g}\nduckdb: {e}"
    return len(got)
