"""Streams over a log folder: waiting files share a batch, and how they fall into batches changes no result."""

import os
import tempfile

import pytest
from flowlens.streaming.watchlist import read_alerts, run_watchlist
from flowlens.streaming.watermark import run_watermarked_profile, watermarked_result


def line(at, size, host="202.113.1.1"):
    return f"2014-06-06 {at}.000 0.000 TCP {host}:80 -> 10.0.0.1:90 1 {size} 1"


#: Made up for the tests, oldest file first. The third file's first flow comes after its minute has closed.
FILES = [("nfcapd.d", [line("12:00:10", 1)]), ("nfcapd.c", [line("12:20:00", 2), line("12:01:00", 4)]),
         ("nfcapd.b", [line("12:00:20", 8), line("12:15:00", 16), "202.113.1.1 cut off"]), ("nfcapd.a", ["Summary"]),
         ("nfcapd.e", [line("12:40:00", 32, "59.67.0.1"), line("12:20:30", 64)]), ("nfcapd.f", [line("12:20:40", 128)])]


def add_files(logs, files):
    os.makedirs(logs, exist_ok=True)
    for name, lines in files:
        with open(f"{logs}/{name}", "w") as f:
            f.writelines(row + "\n" for row in lines)
        at = 10**9 + [n for n, _ in FILES].index(name)
        os.utime(f"{logs}/{name}", (at, at))


@pytest.fixture
def base():
    return tempfile.mkdtemp(prefix="streams-")


def batches(folder):
    return len([f for f in os.listdir(f"{folder}/checkpoint/commits") if f.isdigit()])


def in_two_runs(base, run, *options):
    """Run the stream over the first four files, then over the rest too."""
    for files in (FILES[:4], FILES[4:]):
        add_files(f"{base}/logs", files)
        run(f"{base}/logs", f"{base}/out", f"{base}/checkpoint", *options)


def test_alerts_of_waiting_files_name_the_first_one(spark, base):
    labels = spark.sql("select '10.0.0.1' as ip, timestamp '2014-06-06 12:00:15' as starts_at, cast(null as timestamp) as ends_at")
    in_two_runs(base, lambda logs, *paths: run_watchlist(spark, logs, labels, *paths))
    assert batches(base) == 2
    got = {(r.target, r.source_file, r.contact_at.strftime("%H:%M")) for r in read_alerts(spark, f"{base}/out").collect()}
    assert got == {("202.113.1.1", "nfcapd.c", "12:01"), ("59.67.0.1", "nfcapd.e", "12:40")}


def test_the_watermark_moves_on_file_by_file_within_a_batch(spark):
    for files_per_batch, expected in ((1, 6), (2, 3), (1000, 2)):
        base = tempfile.mkdtemp(prefix="streams-")
        in_two_runs(base, lambda *paths: run_watermarked_profile(spark, *paths, max_files_per_trigger=files_per_batch))
        assert batches(base) == expected
        got = {(r.end_minute.strftime("%H:%M"), r.fwd_flows, r.fwd_bytes)
               for r in watermarked_result(spark, f"{base}/out").where("ip like '202%'").collect()}
        assert got == {("12:00", 1, 1), ("12:01", 1, 4), ("12:15", 1, 16), ("12:20", 2, 66)}
