"""Expressions that take a flow-log line apart.

A flow line reads
``<yyyy-MM-dd> <HH:mm:ss[.fff]> <seconds> <proto> <ip>:<port> -> <ip>:<port> <packets> <bytes> [<flows>]``.
Tokens are separated by runs of U+0020 only (a tab is part of a token), a
token containing ``->`` is dropped, and a unit token (``M``/``G``) standing
alone multiplies the number before it, exactly as if it were glued to it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(value: Column) -> Column:
    """Space-separated tokens without empty ones and without lone ``->`` tokens.

    Splitting on a single space takes the JVM's non-regex fast path.
    """
    return F.array_remove(F.array_remove(F.split(value, " "), ""), "->")


def drop_arrow_tokens(split: Column) -> Column:
    """Drop tokens with an arrow glued inside; ``split`` must be a column
    reference. The array lambda runs only for lines that need it."""
    glued_arrow = F.array_join(split, " ").contains("->")
    return F.when(glued_arrow, F.filter(split, lambda x: ~x.contains("->"))).otherwise(split)


def glue_units(raw: Column, units: dict[str, int]) -> Column:
    """Attach each lone unit token to the token before it.

    ``raw`` must be a column reference (a materialised array), since the
    lambdas index into it once per element. Lines without a lone unit
    token skip the lambdas.
    """
    unit_names = list(units)
    n = F.size(raw)

    def is_unit(c: Column) -> Column:
        return c.isin(*unit_names)

    has_unit = None
    for u in unit_names:
        test = F.array_contains(raw, u)
        has_unit = test if has_unit is None else (has_unit | test)
    glued = F.transform(raw, lambda x, i: F.concat(
        x, F.when((i + 1 < n) & is_unit(F.get(raw, i + 1)), F.get(raw, i + 1)).otherwise(F.lit(""))))
    slow = F.filter(glued, lambda x, i: ~((i > 0) & is_unit(F.get(raw, i))))
    return F.when(has_unit, slow).otherwise(raw)


def timestamp_of(date_tok: Column, time_tok: Column) -> Column:
    """UTC timestamp of 'yyyy-MM-dd HH:mm:ss[.f{1,3}]', null unless real."""
    text = F.concat_ws(" ", date_tok, time_tok)
    shape_ok = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,3})?\z")
    # The trailing 'Z' reads the wall clock as UTC whatever the session zone;
    # impossible dates and times (30 February, 24:00) give null.
    return F.when(shape_ok, F.concat(text, F.lit("Z")).try_cast("timestamp"))


def duration_ms_of(tok: Column) -> Column:
    """Seconds with at most three decimals as whole milliseconds, else null."""
    shape_ok = tok.rlike(r"^\d+(\.\d{1,3})?\z")
    millis = F.try_multiply(tok.try_cast("decimal(30,3)"), F.lit(1000))
    return F.when(shape_ok, millis.try_cast("bigint"))


def endpoint_ok(tok: Column) -> Column:
    """Exactly one ':' with text on both sides."""
    return tok.rlike(r"^[^:]+:[^:]+\z")


def quantity_of(tok: Column, units: dict[str, int]) -> Column:
    """Whole number, or a decimal followed by a unit; scaled and truncated."""
    last = F.substring(tok, -1, 1)
    factor = F.lit(None).cast("bigint")
    for name, mult in units.items():
        factor = F.when(last == name, F.lit(mult)).otherwise(factor)
    has_unit = factor.isNotNull()
    number = F.when(has_unit, F.substring(tok, 1, F.length(tok) - 1)).otherwise(tok)
    shape_ok = F.when(has_unit, number.rlike(r"^\d+(\.\d+)?\z")).otherwise(number.rlike(r"^\d+\z"))
    plain = number.try_cast("bigint")
    # A unit is a power of two, at most 2^20, so decimals after the 20th never lift the product to the next whole number.
    digits = F.when(number.contains("."), F.substring_index(number, ".", -1)).otherwise("0")
    fraction = F.concat(F.lit("0."), F.substring(digits, 1, 20)).try_cast("decimal(20,20)")
    whole = F.try_multiply(F.substring_index(number, ".", 1).try_cast("bigint"), factor)
    scaled = F.try_add(whole, F.floor(fraction * factor.cast("decimal(8,0)")).cast("bigint"))
    return F.when(shape_ok, F.when(has_unit, scaled).otherwise(plain))


def whole_number(tok: Column) -> Column:
    return F.when(tok.rlike(r"^\d+\z"), tok.try_cast("bigint"))
