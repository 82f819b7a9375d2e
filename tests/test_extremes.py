"""Extreme but well-formed lines stand next to ordinary ones without stopping a run."""

import math

import pytest

from flowlens.operators.parse import RejectedLineError, assert_no_rejects, parse_flow_lines, valid_flows
from flowlens.operators.profile import host_minute_profile
from flowlens.plans import queries as q

# Made-up lines in the routers' format.
LINE = "2024-02-29 10:00:0{s}.000 {duration} TCP 59.67.1.1:80 -> 100.64.0.9:443 1 {size} 1"


def parsed(spark, *lines):
    return parse_flow_lines(spark.createDataFrame([("nfcapd.1", line) for line in lines], "source_file string, value string"))


def test_duration_beyond_all_timestamps_is_a_reject(spark):
    rows = parsed(spark, LINE.format(s=0, duration="100000000000000", size=5), LINE.format(s=0, duration="1.0", size=7))
    assert [r.reject_reason for r in rows.collect()] == ["duration", None]
    profile = host_minute_profile(valid_flows(rows)).where("ip = '59.67.1.1'").first()
    assert (profile.fwd_bytes, profile.fwd_flows) == (7, 1)
    with pytest.raises(RejectedLineError):
        assert_no_rejects(rows)


@pytest.mark.parametrize("sizes, total, deviation", [
    ((30_000_000_000_000_000, 0), 30_000_000_000_000_000, 1.5e16),
    ((9 * 10**18, 9 * 10**18), 2**63 - 1, None), ((3, 8), 11, math.sqrt(6))])
def test_large_sizes(spark, sizes, total, deviation):
    rows = parsed(spark, *[LINE.format(s=i, duration="1.0", size=n) for i, n in enumerate(sizes)])
    profile = host_minute_profile(valid_flows(rows)).where("ip = '59.67.1.1'").first()
    assert profile.fwd_bytes == total
    assert deviation is None or profile.fwd_std_bytes == pytest.approx(deviation, rel=1e-12)


@pytest.mark.parametrize("sizes", [(1_999_999_999, 0, 7), (2_000_000_001, 1, 7), (2**40, 3, 2**39 + 1), (5, 5, 6)])
def test_deviations_are_exact_on_both_sides_of_64_bits(spark, sizes):
    rows = parsed(spark, *[LINE.format(s=i, duration="1.0", size=n) for i, n in enumerate(sizes)])
    mean = sum(sizes) // len(sizes)
    profile = host_minute_profile(valid_flows(rows)).where("ip = '59.67.1.1'").first()
    assert profile.fwd_std_bytes == math.sqrt(sum((n - mean) ** 2 for n in sizes) // len(sizes))


@pytest.mark.parametrize("text, size", [("0.9999999999 M", 1023), ("1.5 M", 1536), ("7\r", None), ("2.0 G", 2_097_152)])
def test_quantities_are_truncated_and_whole(spark, text, size):
    line = LINE.format(s=0, duration="1.0", size=text).removesuffix(" 1")
    row = parsed(spark, line).first()
    assert (row.bytes, row.reject_reason) == (size, None if size else "quantity")


@pytest.mark.parametrize("name", ["traffic_forecast", "network_minute_series", "heavy_hitters_approx", "ingest_quality_report"])
def test_logs_are_parsed_once(spark, sf_dir, name):
    plan = getattr(q, name)(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_remove(split(value") <= 1


def test_scaled_numbers_are_exact_at_any_number_of_decimals(spark):
    from decimal import Decimal, localcontext

    from flowlens.config import UNIT_FACTORS
    from flowlens.functions.tokens import quantity_of

    values = ["0.0000009536744", "0.00000095367431640625", "0.00000095367431640624999", "0.9999999999999999999999999", "1.5", "3", "7.0",
              "8796093022207.99999904632568359375", "8796093022208", "99999999999999999999", "0." + "0" * 40 + "1"]
    rows = spark.createDataFrame([(v + u,) for v in values for u in "MG"], "text string")
    with localcontext() as exact:
        exact.prec = 99
        for r in rows.select("text", quantity_of(rows.text, UNIT_FACTORS).alias("n")).collect():
            product = int(Decimal(r.text[:-1]) * UNIT_FACTORS[r.text[-1]])
            assert r.n == (product if product < 2**63 else None), r.text
