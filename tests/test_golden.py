"""The golden capture files, calendar carries and irregular lines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowlens.operators.enrich import end_minute_buckets
from flowlens.operators.parse import monitored_lines, parse_flow_lines, valid_flows
from flowlens.operators.profile import host_minute_profile
from tests import fixtures as fx


def _profile(spark):
    return host_minute_profile(valid_flows(parse_flow_lines(monitored_lines(fx.golden_lines(spark)))))


def test_golden_profile_laws(spark):
    p = _profile(spark)
    for d in ("fwd", "bwd"):
        bad = p.where((F.col(f"{d}_long_flows") + F.col(f"{d}_short_flows") != F.col(f"{d}_flows"))
                      | (F.col(f"{d}_size_0_99") + F.col(f"{d}_size_100_499") + F.col(f"{d}_size_500_999")
                         + F.col(f"{d}_size_1000_up") != F.col(f"{d}_flows"))
                      | (F.col(f"{d}_min_bytes") > F.col(f"{d}_mean_bytes"))
                      | (F.col(f"{d}_mean_bytes") > F.col(f"{d}_max_bytes")))
        assert bad.count() == 0
    kept = valid_flows(parse_flow_lines(monitored_lines(fx.golden_lines(spark))))
    total = kept.agg(F.sum("bytes")).first()[0]
    both = p.agg(F.sum(F.col("fwd_bytes") + F.col("bwd_bytes"))).first()[0]
    assert both == 2 * total


def test_repartitioning_changes_nothing(spark):
    lines = fx.golden_lines(spark)
    a = host_minute_profile(valid_flows(parse_flow_lines(monitored_lines(lines))))
    b = host_minute_profile(valid_flows(parse_flow_lines(monitored_lines(lines.repartition(5)))))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


CARRIES = [
    ("2014-06-06 12:30:59.500", "0.499", "2014-06-06-12:30"),
    ("2014-06-06 12:30:59.500", "0.500", "2014-06-06-12:31"),
    ("2014-06-06 08:59:59.000", "2", "2014-06-06-09:00"),
    ("2014-06-26 23:59:59.000", "2", "2014-06-27-00:00"),
    ("2014-06-30 23:59:59.000", "2", "2014-07-01-00:00"),
    ("2014-02-28 23:59:59.000", "2", "2014-03-01-00:00"),
    ("2014-12-31 23:59:59.000", "2", "2015-01-01-00:00"),
    ("2014-06-27 23:59:59.000", "2", "2014-06-28-00:00"),
    ("2014-12-27 23:59:59.000", "2", "2014-12-28-00:00"),
    ("2014-02-27 23:59:59.000", "2", "2014-02-28-00:00"),
    ("2016-02-28 23:59:59.000", "2", "2016-02-29-00:00"),
    ("2016-02-29 23:59:59.000", "2", "2016-03-01-00:00"),
]


def test_calendar_carries(spark):
    lines = [f"{start} {secs} TCP 202.113.1.1:1 -> 198.51.100.7:80 1 99 1" for start, secs, _ in CARRIES]
    flows = valid_flows(parse_flow_lines(fx.lines_df(spark, {"nfcapd.x": lines})))
    got = {(r.start_ts, r.duration_ms): r.minute_label for r in end_minute_buckets(flows).collect()}
    for start, secs, label in CARRIES:
        key = (dt.datetime.strptime(start, "%Y-%m-%d %H:%M:%S.%f"), int(round(float(secs) * 1000)))
        assert got[key] == label, (start, secs)


BASE = "2014-06-06 12:30:01.000 0.000 TCP 202.113.1.1:1 -> 198.51.100.7:80 1 99 1"

# Each case changes one thing in BASE; the lines are made up for the test.
IRREGULAR = [
    (BASE.rsplit(" ", 1)[0], None, {"flows": None}),
    (BASE.replace(" -> ", " "), None, {}),
    (BASE.replace(" -> ", " <-> "), None, {}),
    (BASE.replace(" 99 ", " 3000000000 "), None, {"bytes": 3000000000}),
    (BASE.replace(" 99 ", " 1.5M "), None, {"bytes": 1536}),
    (BASE.replace(" 99 ", " 1.5 K "), "token_count", {}),
    (BASE.rsplit(" ", 2)[0], "token_count", {}),
    (BASE.replace(" ", "\t"), "token_count", {}),
    (BASE.replace("2014-06-06", "2014-13-45"), "timestamp", {}),
    (BASE.replace(" 0.000 ", " -1.000 "), "duration", {}),
    (BASE.replace("202.113.1.1:1", "202.113.1.1"), "endpoint", {}),
    (BASE.replace("198.51.100.7:80", "2001:db8::1:80"), "endpoint", {}),
    (BASE.replace(" 99 ", " abc "), "quantity", {}),
    (BASE.replace(" 99 ", " 99.5 "), "quantity", {}),
    (BASE.replace(" 1 99 ", " 1.2 M 3.4 G "), None, {"packets": 1228, "bytes": 3565158}),
    (BASE.replace("12:30:01.000", "24:00:00.000"), "timestamp", {}),
    (BASE.replace("12:30:01.000", "12:30:01.0001"), "timestamp", {}),
    (BASE.replace(" 0.000 ", " 0.5M "), "duration", {}),
]


@pytest.mark.parametrize("line,reason,fields", IRREGULAR)
def test_irregular_lines(spark, line, reason, fields):
    row = parse_flow_lines(fx.lines_df(spark, {"nfcapd.x": [line]})).first()
    assert row.reject_reason == reason
    if reason is None:
        for k, v in fields.items():
            assert getattr(row, k) == v
        assert row.src_ip == "202.113.1.1"
    else:
        assert row.start_ts is None and row.bytes is None


def test_monitored_filter_is_substring(spark):
    lines = ["2014-06-06 12:30:01.000 0.000 TCP 10.159.67.4:1 -> 10.0.0.1:80 1 99 1",
             "2014-06-06 12:30:01.000 0.000 TCP 10.0.0.2:1 -> 10.0.0.1:80 1 99 1",
             "junk 59.67. junk"]
    kept = monitored_lines(fx.lines_df(spark, {"nfcapd.x": lines})).collect()
    assert [r.value for r in kept] == [lines[0], lines[2]]
