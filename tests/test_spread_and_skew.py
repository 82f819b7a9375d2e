"""Minute-spread traffic and collector clock skew on hand-made flows (made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowlens.operators.capture import collector_clock_skew
from flowlens.operators.traffic import spread_minute_profile
from flowlens.plans import queries as q

SCHEMA = "source_file string, start_ts timestamp, duration_ms bigint, src_ip string, dst_ip string, " \
         "packets bigint, bytes bigint"


def _ts(text):
    return dt.datetime.fromisoformat(text)


def _flows(spark, rows):
    return spark.createDataFrame([(f, _ts(s), d, a, b, p, n) for f, s, d, a, b, p, n in rows], SCHEMA)


def test_spread_shares_bytes_by_overlap(spark):
    f = "nfcapd.202402291200.r1"
    flows = _flows(spark, [
        (f, "2024-02-29 12:00:30", 90_000, "10.0.0.1", "10.0.0.2", 9, 900),   # two minutes, 1:2
        (f, "2024-02-29 12:05:00", 60_000, "10.0.0.1", "10.0.0.2", 4, 400),   # ends on the boundary
        (f, "2024-02-29 12:07:59.999", 0, "10.0.0.1", "10.0.0.2", 1, 50),      # no length
        (f, "2024-02-29 23:59:30", 60_000, "10.0.0.3", "10.0.0.3", 2, 100),   # self-flow over midnight
    ])
    got = {(r.ip, r.minute.strftime("%m-%d %H:%M")): (r.fwd_flows, r.bwd_flows, r.fwd_packets, r.fwd_bytes,
                                                       r.bwd_packets, r.bwd_bytes)
           for r in spread_minute_profile(flows).collect()}
    assert got[("10.0.0.1", "02-29 12:00")] == pytest.approx((1, 0, 3.0, 300.0, 0.0, 0.0))
    assert got[("10.0.0.1", "02-29 12:01")] == pytest.approx((1, 0, 6.0, 600.0, 0.0, 0.0))
    assert got[("10.0.0.2", "02-29 12:01")] == pytest.approx((0, 1, 0.0, 0.0, 6.0, 600.0))
    assert got[("10.0.0.1", "02-29 12:05")] == pytest.approx((1, 0, 4.0, 400.0, 0.0, 0.0))
    assert ("10.0.0.1", "02-29 12:06") not in got
    assert got[("10.0.0.1", "02-29 12:07")] == pytest.approx((1, 0, 1.0, 50.0, 0.0, 0.0))
    assert got[("10.0.0.3", "02-29 23:59")] == pytest.approx((2, 0, 2.0, 100.0, 0.0, 0.0))
    assert got[("10.0.0.3", "03-01 00:00")] == pytest.approx((2, 0, 2.0, 100.0, 0.0, 0.0))
    assert len(got) == 10


def test_spread_over_several_days(spark):
    # 3 days and 90 s from 23:59:30 ends on the boundary 00:01:00, so the last
    # minute touched is 00:00: 4,322 minutes, over four one-day chunks.
    minutes = 3 * 1440 + 2
    flows = _flows(spark, [("nfcapd.202402272355.r1", "2024-02-27 23:59:30", (3 * 86400 + 90) * 1000,
                            "10.0.0.1", "10.0.0.2", 4323, 4323 * 600)])
    rows = spread_minute_profile(flows).where("ip = '10.0.0.1'").orderBy("minute").collect()
    assert len(rows) == minutes
    assert len({r.minute for r in rows}) == minutes
    assert rows[0].minute == _ts("2024-02-27 23:59:00") and rows[-1].minute == _ts("2024-03-02 00:00:00")
    assert sum(r.fwd_bytes for r in rows) == pytest.approx(4323 * 600)
    # Each whole minute gets 60 s of the 259,290 s flow.
    whole = 4323 * 600 * 60 / (3 * 86400 + 90)
    assert rows[0].fwd_bytes == pytest.approx(whole / 2)
    assert all(r.fwd_bytes == pytest.approx(whole) for r in rows[1:])


def test_spread_keeps_every_byte(spark, sf_dir):
    spread = (q.spread_minute_profile(spark, sf_dir).groupBy("source_file", "ip")
              .agg(F.sum("fwd_bytes").alias("s_fwd"), F.sum("bwd_bytes").alias("s_bwd"),
                   F.sum("fwd_packets").alias("s_fwd_p")))
    whole = (q.traffic_volume(spark, sf_dir).groupBy("source_file", "ip")
             .agg(F.sum("fwd_bytes").alias("w_fwd"), F.sum("bwd_bytes").alias("w_bwd"),
                  F.sum("fwd_packets").alias("w_fwd_p")))
    both = spread.join(whole, ["source_file", "ip"], "full_outer")
    assert both.where(F.col("s_fwd").isNull() | F.col("w_fwd").isNull()).count() == 0
    off = both.where((F.abs(F.col("s_fwd") - F.col("w_fwd")) > 1e-6 * (F.col("w_fwd") + 1))
                     | (F.abs(F.col("s_bwd") - F.col("w_bwd")) > 1e-6 * (F.col("w_bwd") + 1))
                     | (F.abs(F.col("s_fwd_p") - F.col("w_fwd_p")) > 1e-6 * (F.col("w_fwd_p") + 1)))
    assert off.count() == 0


def test_clock_skew_against_the_window(spark):
    a, b = "nfcapd.202402282100.r00b", "nfcapd.202402282105.r00b.txt"
    flows = _flows(spark, [
        (a, "2024-02-28 21:04:00", 61_000, "h1", "h2", 1, 10),        # one second past the window end
        (a, "2024-02-28 20:58:00", 60_000, "h1", "h2", 1, 10),        # ended before the window opened
        (a, "2024-02-28 21:04:59", 500, "h1", "h2", 1, 10),
        (b, "2024-02-28 21:08:00", 60_000, "h1", "h2", 1, 10),        # a minute before its end
        ("nfcapd.202413012100.r00b", "2024-02-28 21:00:00", 0, "h1", "h2", 1, 10),   # no such month
        ("capture.log", "2024-02-28 21:00:00", 0, "h1", "h2", 1, 10),
    ])
    rows = collector_clock_skew(flows).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.collector, r.hour, r.files, r.flows, r.late_flows, r.early_flows) == \
        ("r00b", _ts("2024-02-28 21:00:00"), 2, 4, 1, 1)
    assert r.max_overrun_s == pytest.approx(1.0)
    assert r.mean_last_end_offset_s == pytest.approx((1.0 - 60.0) / 2)


def test_periodic_contacts_against_brute_force(spark):
    from flowlens.operators.peers import periodic_contacts
    base = dt.datetime(2024, 2, 29, 23, 58, 0)
    f = "nfcapd.202402292355.r1"
    beacon = [base + dt.timedelta(seconds=30 + 60 * i) for i in range(8)]          # every minute, over midnight
    mixed = [base + dt.timedelta(milliseconds=ms) for ms in (0, 250, 900, 59_999, 60_000, 61_500, 200_000)]
    rows = [(f, t.isoformat(" "), 10, "202.113.1.1", "198.51.100.7", 1, 60) for t in beacon]
    rows.append((f, beacon[3].isoformat(" "), 10, "198.51.100.7", "202.113.1.1", 1, 60))   # same start, reply
    rows += [(f, t.isoformat(" "), 0, "59.67.2.2", "203.0.113.9", 1, 40) for t in mixed]
    rows += [(f, t.isoformat(" "), 0, "202.113.1.1", "203.0.113.50", 1, 40) for t in beacon[:5]]  # too few
    rows += [(f, t.isoformat(" "), 0, "10.1.1.1", "10.2.2.2", 1, 40) for t in beacon]     # not monitored
    got = {(r.inner_ip, r.outer_ip): r for r in periodic_contacts(_flows(spark, rows)).collect()}
    assert set(got) == {("202.113.1.1", "198.51.100.7"), ("59.67.2.2", "203.0.113.9")}

    def stats(times):
        ms = sorted({int(t.timestamp() * 1000) for t in times})
        gaps = [b - a for a, b in zip(ms, ms[1:])]
        mean = sum(gaps) / len(gaps)
        std = (sum((g - mean) ** 2 for g in gaps) / len(gaps)) ** 0.5
        return len(ms), mean / 1000, std / 1000

    b = got[("202.113.1.1", "198.51.100.7")]
    assert (b.flows, b.contact_times) == (9, 8)
    assert b.mean_gap_s == pytest.approx(60.0) and b.gap_std_s == pytest.approx(0.0, abs=1e-9) and b.regular
    assert b.first_start == beacon[0] and b.last_start == beacon[-1]
    m = got[("59.67.2.2", "203.0.113.9")]
    n, mean, std = stats(mixed)
    assert m.contact_times == n and m.flows == n
    assert m.mean_gap_s == pytest.approx(mean) and m.gap_std_s == pytest.approx(std)
    assert m.gap_cv == pytest.approx(std / mean) and not m.regular


def test_new_peer_counts_by_hour(spark):
    from flowlens.operators.peers import new_peer_counts
    f = "nfcapd.202402291000.r1"
    flows = _flows(spark, [
        (f, "2024-02-29 10:10:00", 0, "202.113.1.1", "198.51.100.1", 1, 10),
        (f, "2024-02-29 10:20:00", 0, "198.51.100.1", "202.113.1.1", 1, 10),     # same peer, inbound
        (f, "2024-02-29 11:59:59.500", 500, "202.113.1.1", "198.51.100.1", 1, 10),  # ends at 12:00
        (f, "2024-02-29 12:30:00", 0, "202.113.1.1", "198.51.100.2", 1, 10),
        (f, "2024-02-29 14:00:00", 0, "198.51.100.3", "202.113.1.1", 1, 10),
        (f, "2024-02-29 14:05:00", 0, "10.0.0.1", "10.0.0.2", 1, 10),              # no monitored end
    ])
    got = sorted((r.hour.hour, r.peers, r.new_peers, r.returning_peers, r.known_peers)
                 for r in new_peer_counts(flows).collect())
    assert got == [(10, 1, 1, 0, 1), (12, 2, 1, 1, 2), (14, 1, 1, 0, 3)]


def test_added_query_columns(spark, sf_dir):
    assert q.spread_minute_profile(spark, sf_dir).columns == [
        "source_file", "ip", "minute", "fwd_flows", "bwd_flows", "fwd_packets", "fwd_bytes", "bwd_packets",
        "bwd_bytes"]
    assert q.collector_clock_skew(spark, sf_dir).columns == [
        "collector", "hour", "files", "flows", "late_flows", "early_flows", "max_overrun_s", "mean_last_end_offset_s"]
    assert q.periodic_contacts(spark, sf_dir).columns == [
        "inner_ip", "outer_ip", "flows", "contact_times", "first_start", "last_start", "mean_gap_s", "gap_std_s",
        "gap_cv", "regular"]
    assert q.new_peer_counts(spark, sf_dir).columns == [
        "inner_ip", "hour", "peers", "new_peers", "returning_peers", "known_peers"]


def test_periodic_contacts_needs_two_contacts(spark):
    from flowlens.operators.peers import periodic_contacts
    with pytest.raises(ValueError):
        periodic_contacts(_flows(spark, []), min_starts=1)
