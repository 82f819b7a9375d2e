"""Spread of incidents, connections, archives and released flows on small made-up tables."""

import random
import tempfile
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import functions as F

from flowlens.operators import anonymise
from flowlens.operators.anonymise import release_flows
from flowlens.operators.connections import connection_records
from flowlens.operators.reach import incident_reach
from flowlens.sinks.flow_archive import archive_flows, read_archive

T0 = datetime(2024, 2, 29, 23, 0)
FLOWS_DDL = ("source_file string, start_ts timestamp, duration_ms long, protocol string, src_ip string, src_port string, "
             "dst_ip string, dst_port string, packets long, bytes long, flows long")


def flow(second, length_s, src, dst, file="f", flows=1, port="1"):
    return (file, T0 + timedelta(seconds=second), int(length_s * 1000), "TCP", src, port, dst, "2", 1, 10, flows)


def reach_by_trying(flows, labels):
    """Earliest times, found by passing over all flows until nothing changes."""
    inner = [f for f in flows if "59.67." in f[6]]
    ends = {id(f): f[1] + timedelta(milliseconds=f[2]) for f in inner}
    direct = {}
    for f in inner:
        if any(f[4] == ip.strip() and a <= f[1] and (b is None or f[1] <= b) for ip, a, b in labels):
            direct[f[6]] = min(direct.get(f[6], datetime.max), ends[id(f)])
    reached, changed = dict(direct), True
    while changed:
        changed = False
        for f in inner:
            if f[4] in reached and f[1] >= reached[f[4]] and ends[id(f)] < reached.get(f[6], datetime.max):
                reached[f[6]], changed = ends[id(f)], True
    return {(ip, at, ip in direct) for ip, at in reached.items()}


def test_reach_equals_a_search_over_all_flows(spark):
    rng = random.Random(1)
    for n_hosts, n_flows in ((8, 60), (40, 150), (40, 60)):
        hosts = [f"59.67.0.{i}" for i in range(n_hosts)] + ["100.64.0.1", "100.64.0.2", "8.8.8.8"]
        flows = [flow(rng.randrange(900), rng.choice([0, 1, 5, 60]), rng.choice(hosts), rng.choice(hosts)) for _ in range(n_flows)]
        # A chain longer than any round limit, each link starting when the one before ends.
        flows += [flow(1000 + i, 1, f"59.67.1.{i}", f"59.67.1.{i + 1}") for i in range(12)] + [flow(990, 10, "100.64.0.1", "59.67.1.0")]
        labels = [("100.64.0.1 ", T0 + timedelta(seconds=100), None), ("100.64.0.2", T0, T0 + timedelta(seconds=50)),
                  ("59.67.0.3", T0 + timedelta(seconds=300), T0 + timedelta(seconds=300))]
        got = incident_reach(spark.createDataFrame(flows + flows[:5], FLOWS_DDL), spark.createDataFrame(
            labels + labels[:1], "ip string, starts_at timestamp, ends_at timestamp"))
        assert {tuple(r) for r in got.collect()} == reach_by_trying(flows, labels)
    assert incident_reach(spark.createDataFrame(flows, FLOWS_DDL), spark.createDataFrame(
        [], "ip string, starts_at timestamp, ends_at timestamp")).collect() == []


def test_long_flows_hold_a_connection_together(spark):
    a, b = "59.67.0.1", "8.8.8.8"
    flows = [flow(0, 1000, b, a), flow(10, 1, b, a), flow(1300, 0, b, a), flow(1600, 0, b, a), flow(1900.001, 0, b, a),
             flow(0, 0, a, a), flow(0, 0, a, b)]
    got = {(r.a_ip, r.a_port, r.b_ip, r.b_port, (r.started_at - T0).total_seconds(), (r.ended_at - T0).total_seconds(), r.a_flows, r.b_flows)
           for r in connection_records(spark.createDataFrame(flows, FLOWS_DDL)).collect()}
    assert got == {(a, "2", b, "1", 0.0, 1600.0, 0, 4), (a, "2", b, "1", 1900.001, 1900.001, 0, 1),
                   (a, "1", a, "2", 0.0, 0.0, 1, 0), (a, "1", b, "2", 0.0, 0.0, 1, 0)}


def test_pseudonyms_keep_shared_prefixes(spark):
    rng = random.Random(2)
    ips = [f"59.67.{rng.randrange(4)}.{rng.randrange(256)}" for _ in range(300)] + [f"{rng.randrange(256)}.1.2.3" for _ in range(300)]
    odd = ["fe80", "1.2.3", "01.2.3.4", "1.2.3.256", "1.2.3.4\n"]
    flows = spark.createDataFrame([flow(0, 0, s, d) for s, d in zip(ips, ips[::-1])] + [flow(0, 0, o, ips[0]) for o in odd], FLOWS_DDL)
    found = []
    for key in ("one", "two"):
        rows = release_flows(flows, key).withColumn("n", F.monotonically_increasing_id()).orderBy("n").collect()
        names = {}
        for s, d, r in zip(ips, ips[::-1], rows, strict=True):
            assert names.setdefault(s, r.src_anon) == r.src_anon and names.setdefault(d, r.dst_anon) == r.dst_anon
            assert (r.src_inner, r.dst_inner) == ("59.67." in s, "59.67." in d)
        for k in range(1, 5):
            pairs = {(tuple(a.split(".")[:k]), tuple(b.split(".")[:k])) for a, b in names.items()}
            assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
        assert all(0 <= int(x) < 256 and str(int(x)) == x for b in names.values() for x in b.split("."))
        found.append(names)
    assert sum(found[0][ip] == found[1][ip] for ip in found[0]) < 5


def test_an_address_is_encrypted_once_for_many_flows(monkeypatch):
    made = []
    monkeypatch.setattr(anonymise, "pseudonym", lambda address, secret: made.append(address) or address[::-1])
    got = anonymise.pseudonyms("key").func(pa.array(["59.67.0.1", "8.8.4.4"] * 1000))
    assert got.to_pylist() == ["1.0.76.95", "4.4.8.8"] * 1000 and sorted(made) == ["59.67.0.1", "8.8.4.4"]


def test_archiving_again_changes_nothing_and_copies_only_raise_counts(spark):
    out = tempfile.mkdtemp(prefix="archive-")
    one = [flow(i * 600, 60, "59.67.0.1", "8.8.8.8", "a", flows) for i in range(10) for flows in (None, 1, 1)]
    other = [flow(0, 60, "59.67.0.1", "8.8.8.8", "b", None), flow(-90_000, 0, "59.67.0.9", "8.8.8.8", "b")]

    def archive(rows, *files):
        archive_flows(spark.createDataFrame(rows, FLOWS_DDL), spark.createDataFrame([(f,) for f in files], "source_file string"), out)
        return sorted(map(str, read_archive(spark, out).collect())), read_archive(spark, out).agg(F.sum("copies"), F.sum("files")).first()[:]

    first, sums = archive(one, "a")
    assert len(first) == 20 and sums == (30, 20)
    assert archive(one, "a")[0] == first
    both, sums = archive(other, "b")
    assert len(both) == 21 and sums == (32, 22)
    copied, sums = archive([("a.bak", *r[1:]) for r in one], "a.bak")
    assert len(copied) == 21 and sums == (62, 42)
    # File b is replaced by an empty one: its records go, also the last one of a day.
    assert archive([], "b")[1] == (60, 40)
    archive([], "a.bak")
    assert sorted(map(str, read_archive(spark, out).collect())) == first
