"""Monitored-network membership of an address or a raw line."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.config import MONITORED_MARKERS


def is_monitored(col: Column | str, markers=MONITORED_MARKERS, match: str = "substring") -> Column:
    """True when ``col`` holds a marker.

    ``match="substring"`` accepts a marker anywhere in the text, so
    ``10.59.67.4`` counts; ``match="prefix"`` only at the start.
    Both forms compile to predicates Parquet scans can use for row-group
    skipping (``StringContains`` / ``StringStartsWith``).
    """
    c = F.col(col) if isinstance(col, str) else col
    if match == "substring":
        tests = [c.contains(m) for m in markers]
    elif match == "prefix":
        tests = [c.startswith(m) for m in markers]
    else:
        raise ValueError(f"unknown match mode: {match!r}")
    return reduce(lambda a, b: a | b, tests)


def zone_of(ip: Column | str, markers=MONITORED_MARKERS, match: str = "substring") -> Column:
    """'inner' for a monitored address, otherwise 'outer'."""
    return F.when(is_monitored(ip, markers, match), F.lit("inner")).otherwise(F.lit("outer"))


def trimmed(name: str) -> Column:
    """A column's text without the white space around it, tabs and line ends included."""
    return F.regexp_replace(name, r"^\s+|\s+$", "")
