"""Time bucketing and the minute label used by the exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_LABEL_FORMAT = "yyyy-MM-dd-HH:mm"


#: 10000-01-01 in milliseconds since 1970: timestamps end before it.
END_OF_TIME_MS = 253_402_300_800_000


def has_end(start_ts: Column, duration_ms: Column) -> Column:
    """Whether a timestamp can hold the end of a flow."""
    return duration_ms < F.lit(END_OF_TIME_MS) - F.unix_millis(start_ts)


def end_time(start_ts: Column | str = "start_ts", duration_ms: Column | str = "duration_ms") -> Column:
    """Start plus duration, on the real calendar."""
    s = F.col(start_ts) if isinstance(start_ts, str) else start_ts
    d = F.col(duration_ms) if isinstance(duration_ms, str) else duration_ms
    return F.timestamp_add("MILLISECOND", d, s)


def end_minute(end_ts: Column | str = "end_ts", bucket_seconds: int = 60) -> Column:
    """The bucket a flow's end falls in: a flow ending exactly on a boundary
    belongs to the new bucket."""
    e = F.col(end_ts) if isinstance(end_ts, str) else end_ts
    if bucket_seconds == 60:
        return F.date_trunc("minute", e)
    micros = F.unix_micros(e)
    width = F.lit(bucket_seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def minute_label(col: Column | str = "end_minute") -> Column:
    """Render a minute as 'yyyy-MM-dd-HH:mm' (UTC session)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, MINUTE_LABEL_FORMAT)
