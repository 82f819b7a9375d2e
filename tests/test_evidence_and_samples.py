"""Evidence folders, flow samples and open-flow peaks on small made-up tables."""

import random
import tempfile
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from flowlens.operators.concurrency import open_flow_peaks
from flowlens.operators.evidence import incident_cases, incident_evidence
from flowlens.operators.sample import flow_sample
from flowlens.sinks.evidence_folders import read_evidence, tampered_lines, write_evidence

T0 = datetime(2024, 2, 29, 22, 0)
FLOWS_DDL = ("source_file string, value string, start_ts timestamp, duration_ms long, protocol string, src_ip string, src_port string, "
             "dst_ip string, dst_port string, packets long, bytes long, flows long")


def flow(second, length_ms, src="1", dst="2", n_bytes=10, file="f", port="1", flows=1):
    return (file, f"{second} {length_ms} {src} {dst}", T0 + timedelta(seconds=second), length_ms, "TCP", src, port, dst, "2", 1,
            n_bytes, flows)


def test_peaks_equal_a_count_at_every_start(spark):
    rng = random.Random(4)
    rows = [flow(rng.randrange(0, 20_000), rng.choice([0, 1, 999, 60_000, 3_600_000, 9_000_000]), port=str(i)) for i in range(300)]
    rows += [flow(-86_400 * 40, 86_400_000 * 41, port="long"), flow(86_400 * 9, 0, port="later"), flow(3600, 0), flow(3599, 1000)]
    spans = [(r[2], r[2] + timedelta(milliseconds=r[3])) for r in rows]
    want = set()
    for hour in {a.replace(minute=0, second=0) for a, _ in spans}:
        inside = [a for a, _ in spans if hour <= a < hour + timedelta(hours=1)]
        counts = {x: sum(a <= x <= b for a, b in spans) for x in {hour, *inside}}
        top = max(counts.values())
        want.add((hour, len(inside), top, min(x for x, n in counts.items() if n == top)))
    again = [("copy", *r[1:]) for r in rows]
    got = open_flow_peaks(spark.createDataFrame(rows + again + rows[:9], FLOWS_DDL)).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert open_flow_peaks(spark.createDataFrame([], FLOWS_DDL)).collect() == []


def test_sample_estimates_every_group_and_only_grows(spark):
    rng = random.Random(5)
    z, seeds = 1000, [f"seed {i}" for i in range(4)]
    rows = [flow(i, 5, src=str(i % 25), n_bytes=rng.choice([0, 40, 300, 900, 1000, 5000]), flows=rng.choice([None, 1]))
            for i in range(20_000)]
    flows = spark.createDataFrame(rows, FLOWS_DDL).persist()
    copies = flows.union(flows.limit(500).withColumn("source_file", F.lit("copy")))
    truth = Counter()
    for r in rows:
        truth[r[5]] += r[10]
    samples = []
    for seed in seeds:
        kept = flow_sample(copies, seed, z).collect()
        samples.append(set(kept))
        assert len(set(kept)) == len(kept) and all(r.est_bytes == max(r.bytes, z) and r.bytes for r in kept)
        assert sum(r.bytes >= z for r in kept) == sum(r[10] >= z for r in rows)
        estimate = Counter()
        for r in kept:
            estimate[r.src_ip] += r.est_bytes
        assert all(abs(estimate[ip] - total) <= 5 * (z * total) ** 0.5 for ip, total in truth.items())
    assert samples[0] != samples[1]
    part = set(flow_sample(flows.where("start_ts < timestamp'2024-02-29 23:00'"), seeds[0], z).collect())
    assert part and part < samples[0]
    flows.unpersist()


def test_cases_join_labels_that_share_an_instant(spark):
    def at(minute):
        return None if minute is None else T0 + timedelta(minutes=minute)
    labels = [("a ", 0, 10), ("a", 10, 20), ("a", 2, 3), ("a", 21, 30), ("a", 0, 10), ("a", 40, None), ("a", 50, 60), ("a", 90, 80),
              ("b", 5, 5), ("c", 9, 1)]
    got = incident_cases(spark.createDataFrame([(ip, at(s), at(e)) for ip, s, e in labels], "ip string, starts_at timestamp, ends_at timestamp"))
    assert {tuple(r) for r in got.collect()} == {
        ("a", at(0), at(20)), ("a", at(21), at(30)), ("a", at(40), None), ("b", at(5), at(5))}


def test_manifest_shows_what_was_changed(spark):
    cases = spark.createDataFrame([("1", T0, T0 + timedelta(seconds=60)), ("9", T0, None)], "ip string, opened_at timestamp, closed_at timestamp")
    flows = [flow(-10, 9_999), flow(-10, 10_000), flow(60, 1), flow(60, 1), flow(61, 1), flow(5, 1, "2", "1"), flow(6, 1, "1", "1")]
    out = tempfile.mkdtemp(prefix="flowlens-evidence-") + "/case-files"
    write_evidence(incident_evidence(spark.createDataFrame(flows, FLOWS_DDL), cases), cases, out)
    found = read_evidence(spark, out)
    assert sorted(r.line for r in found.collect()) == sorted(f[1] for f in flows[1:4] + flows[5:])
    assert spark.read.parquet(f"{out}/lines").select("case").distinct().count() == 2
    assert tampered_lines(spark, out).isEmpty()
    # A line that was made up is slipped into the first case's folder.
    forged = found.limit(1).withColumn("line", F.lit("forged"))
    name = spark.read.parquet(f"{out}/lines").where("ip = '1'").first()["case"]
    forged.write.mode("append").parquet(f"{out}/lines/case={name}")
    assert [(r.listed, r.found) for r in tampered_lines(spark, out).collect()] == [(0, 1)]
