"""Named analyses over a folder of flow-log tables.

Every function takes a session and the folder holding ``flow_log_lines``,
``log_listing``, ``ledger_lines`` and ``host_labels`` (Parquet), and returns
a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.config import DEFAULTS
from flowlens.functions.markers import zone_of
from flowlens.operators.enrich import end_minute_buckets, fan_out, orient_endpoints, with_end_minute
from flowlens.operators.parse import monitored_lines as keep_monitored
from flowlens.operators.profile import host_minute_profile as profile_flows
from flowlens.operators.profile import profile_columns, size_bin_names
from flowlens.plans.pipeline import flows_of, lines_of, parsed_of
from flowlens.session import ensure_utc
from flowlens.sources.selection import log_file_selection as select_files
from flowlens.sources.selection import selected_files
from flowlens.sources.tables import load_tables

KEY = ("source_file", "ip", "end_minute")


def _tables(spark: SparkSession, base_dir: str):
    ensure_utc(spark)
    return load_tables(spark, base_dir)


def profile(spark: SparkSession, base_dir: str, per_file: bool = True) -> DataFrame:
    return profile_flows(flows_of(_tables(spark, base_dir)), DEFAULTS, per_file=per_file)


# --- ingestion -------------------------------------------------------------

def log_file_selection(spark, base_dir):
    t = _tables(spark, base_dir)
    return select_files(t.lines, t.listing)


def monitored_lines(spark, base_dir):
    return keep_monitored(lines_of(_tables(spark, base_dir)))


def parse_flow_log(spark, base_dir):
    return parsed_of(_tables(spark, base_dir))


def end_minute_bucket(spark, base_dir):
    return end_minute_buckets(flows_of(_tables(spark, base_dir)))


def endpoint_fanout(spark, base_dir):
    flows = with_end_minute(flows_of(_tables(spark, base_dir)))
    return fan_out(flows).select("source_file", "ip", "end_minute", "src_ip", "dst_ip",
                                 "packets", "bytes", "duration_ms", "is_fwd")


def endpoint_orientation(spark, base_dir):
    return orient_endpoints(flows_of(_tables(spark, base_dir))).select(
        "source_file", "start_ts", "src_ip", "dst_ip", "bytes", "inner_ip", "outer_ip", "direction")


# --- the profile and its slices ---------------------------------------------

def host_minute_profile(spark, base_dir):
    return profile(spark, base_dir)


def cross_file_host_minute_profile(spark, base_dir):
    return profile(spark, base_dir, per_file=False)


def traffic_volume(spark, base_dir):
    return profile(spark, base_dir).select(*KEY, "fwd_packets", "fwd_bytes", "bwd_packets", "bwd_bytes")


def flow_size_stats(spark, base_dir):
    cols = [f"{d}_{m}" for d in ("fwd", "bwd") for m in ("min_bytes", "max_bytes", "mean_bytes", "std_bytes")]
    return profile(spark, base_dir).select(*KEY, *cols)


def duration_stats(spark, base_dir):
    cols = [f"{d}_{m}" for d in ("fwd", "bwd")
            for m in ("total_duration", "avg_duration", "long_flows", "short_flows")]
    return profile(spark, base_dir).select(*KEY, *cols)


def flow_size_histogram(spark, base_dir):
    cols = [f"{d}_{m}" for d in ("fwd", "bwd") for m in size_bin_names()]
    return profile(spark, base_dir).select(*KEY, *cols)


def host_zone(spark, base_dir):
    return (profile(spark, base_dir).groupBy("source_file", "ip")
            .agg(F.count(F.lit(1)).alias("minutes"))
            .select("source_file", "ip", zone_of("ip").alias("zone"), "minutes"))


# --- ledger and restart -----------------------------------------------------


# --- exports ----------------------------------------------------------------


# --- input quality ------------------------------------------------------------

def reject_reason_counts(spark, base_dir):
    from flowlens.operators.quality import reject_reason_counts as op
    return op(parsed_of(_tables(spark, base_dir)))


def repeated_flow_records(spark, base_dir):
    from flowlens.operators.quality import repeated_flow_records as op
    return op(parsed_of(_tables(spark, base_dir)))


def ingest_quality_report(spark, base_dir):
    from flowlens.operators.quality import ingest_quality_report as op
    t = _tables(spark, base_dir)
    return op(selected_files(t.listing), lines_of(t), parsed_of(t))


def duplicate_input_files(spark, base_dir):
    from flowlens.operators.quality import duplicate_input_files as op
    return op(lines_of(_tables(spark, base_dir)))


# --- traffic rollups -----------------------------------------------------------

def zone_minute_totals(spark, base_dir):
    from flowlens.operators.traffic import zone_minute_totals as op
    return op(profile(spark, base_dir, per_file=False))


def host_hour_rollup(spark, base_dir):
    from flowlens.operators.traffic import host_hour_rollup as op
    return op(profile(spark, base_dir, per_file=False))


def protocol_mix(spark, base_dir):
    from flowlens.operators.traffic import protocol_mix as op
    return op(flows_of(_tables(spark, base_dir)))


def network_minute_series(spark, base_dir):
    from flowlens.operators.traffic import network_minute_series as op
    return op(flows_of(_tables(spark, base_dir)))


def traffic_cube(spark, base_dir):
    from flowlens.operators.traffic import traffic_cube as op
    return op(flows_of(_tables(spark, base_dir)))


def top_talkers(spark, base_dir):
    from flowlens.operators.traffic import top_talkers as op
    return op(profile(spark, base_dir, per_file=False))


def host_pair_traffic(spark, base_dir):
    from flowlens.operators.traffic import host_pair_traffic as op
    return op(flows_of(_tables(spark, base_dir)))


def subnet_traffic_matrix(spark, base_dir):
    from flowlens.operators.traffic import subnet_traffic_matrix as op
    return op(flows_of(_tables(spark, base_dir)))


def prefix_match_volume(spark, base_dir):
    """Traffic of flows whose source or destination starts with a marker."""
    from dataclasses import replace

    from flowlens.functions.markers import is_monitored
    cfg = replace(DEFAULTS, match="prefix")
    flows = flows_of(_tables(spark, base_dir))
    kept = flows.where(is_monitored("src_ip", cfg.markers, "prefix") | is_monitored("dst_ip", cfg.markers, "prefix"))
    return profile_flows(kept, cfg).select(*KEY, "fwd_flows", "bwd_flows", "fwd_bytes", "bwd_bytes")


# --- peers and security ----------------------------------------------------------

def distinct_peers(spark, base_dir):
    from flowlens.operators.peers import distinct_peers as op
    return op(flows_of(_tables(spark, base_dir)))


def scan_candidates(spark, base_dir):
    from flowlens.operators.peers import scan_candidates as op
    return op(flows_of(_tables(spark, base_dir)))


def first_seen_peers(spark, base_dir):
    from flowlens.operators.peers import first_seen_peers as op
    return op(flows_of(_tables(spark, base_dir)))


def inner_service_ports(spark, base_dir):
    from flowlens.operators.peers import inner_service_ports as op
    return op(flows_of(_tables(spark, base_dir)))


def incident_traffic(spark, base_dir):
    from flowlens.operators.peers import incident_traffic as op
    t = _tables(spark, base_dir)
    return op(flows_of(t), t.labels)


# --- host time series -----------------------------------------------------------

def host_activity_sessions(spark, base_dir):
    from flowlens.operators.hosts import host_activity_sessions as op
    return op(profile(spark, base_dir, per_file=False))


def host_traffic_anomaly(spark, base_dir):
    from flowlens.operators.hosts import host_traffic_anomaly as op
    return op(profile(spark, base_dir, per_file=False))


# --- capture files ----------------------------------------------------------------

def delivery_latency(spark, base_dir):
    from flowlens.operators.capture import delivery_latency as op
    return op(selected_files(_tables(spark, base_dir).listing))


def capture_gaps(spark, base_dir):
    from flowlens.operators.capture import capture_gaps as op
    return op(selected_files(_tables(spark, base_dir).listing))


def collector_volume(spark, base_dir):
    from flowlens.operators.capture import collector_volume as op
    t = _tables(spark, base_dir)
    return op(selected_files(t.listing), lines_of(t), flows_of(t))


# --- approximate summaries and graph ------------------------------------------------

def distinct_peers_approx(spark, base_dir):
    from flowlens.operators.approx import distinct_peers_approx as op
    return op(flows_of(_tables(spark, base_dir)))


def flow_size_quantiles_approx(spark, base_dir):
    from flowlens.operators.approx import flow_size_quantiles_approx as op
    return op(flows_of(_tables(spark, base_dir)))


def heavy_hitters_approx(spark, base_dir):
    from flowlens.operators.approx import heavy_hitters as op
    return op(flows_of(_tables(spark, base_dir)))


def host_graph_components(spark, base_dir):
    from flowlens.operators.graph import host_graph_components as op
    return op(flows_of(_tables(spark, base_dir)))


# --- whole jobs, run into a fresh folder under the checkpoint folder ---------------


# --- models ---------------------------------------------------------------------------

def kmeans_host_minutes(spark, base_dir):
    from flowlens.operators.learn import kmeans_host_minutes as op
    return op(profile(spark, base_dir, per_file=False))


def attack_classifier(spark, base_dir):
    from flowlens.operators.learn import attack_classifier as train_and_predict
    from flowlens.operators.learn import host_minute_features, label_examples
    t = _tables(spark, base_dir)
    flows = flows_of(t)
    pooled = profile_flows(flows, DEFAULTS, per_file=False)
    return train_and_predict(label_examples(host_minute_features(pooled, flows), t.labels))


def unsupervised_anomaly_scores(spark, base_dir):
    from flowlens.operators.learn import anomaly_scores
    return anomaly_scores(profile(spark, base_dir, per_file=False))


def traffic_forecast(spark, base_dir):
    from flowlens.operators.learn import traffic_forecast as op
    return op(profile(spark, base_dir, per_file=False))


# --- added analyses -----------------------------------------------------------

def spread_minute_profile(spark, base_dir):
    from flowlens.operators.traffic import spread_minute_profile as op
    return op(flows_of(_tables(spark, base_dir)))


def collector_clock_skew(spark, base_dir):
    from flowlens.operators.capture import collector_clock_skew as op
    return op(flows_of(_tables(spark, base_dir)))


def periodic_contacts(spark, base_dir):
    from flowlens.operators.peers import periodic_contacts as op
    return op(flows_of(_tables(spark, base_dir)))


def new_peer_counts(spark, base_dir):
    from flowlens.operators.peers import new_peer_counts as op
    return op(flows_of(_tables(spark, base_dir)))


def connection_records(spark, base_dir):
    from flowlens.operators.connections import connection_records as op
    return op(flows_of(_tables(spark, base_dir)))


def incident_reach(spark, base_dir):
    from flowlens.operators.reach import incident_reach as op
    t = _tables(spark, base_dir)
    return op(flows_of(t), t.labels)


def subnet_billing_rates(spark, base_dir):
    from flowlens.operators.billing import subnet_billing_rates as op
    t = _tables(spark, base_dir)
    return op(selected_files(t.listing), flows_of(t))


def exfiltration_candidates(spark, base_dir):
    from flowlens.operators.exfiltration import exfiltration_candidates as op
    return op(flows_of(_tables(spark, base_dir)))


def anonymised_flow_release(spark, base_dir, key: str | None = None):
    """Without a key, pseudonyms are drawn from a new one that nobody learns."""
    from secrets import token_hex

    from flowlens.operators.anonymise import release_flows
    return release_flows(flows_of(_tables(spark, base_dir)), key or token_hex(32))


def open_flow_peaks(spark, base_dir):
    from flowlens.operators.concurrency import open_flow_peaks as op
    return op(flows_of(_tables(spark, base_dir)))


def flow_sample_archive(spark, base_dir, seed: str = "flowlens"):
    from flowlens.operators.sample import flow_sample
    return flow_sample(flows_of(_tables(spark, base_dir)), seed)


def incident_evidence(spark, base_dir):
    from flowlens.operators.evidence import incident_cases
    from flowlens.operators.evidence import incident_evidence as op
    from flowlens.session import run_folder
    from flowlens.sinks.evidence_folders import read_evidence, write_evidence
    t = _tables(spark, base_dir)
    cases = incident_cases(t.labels).checkpoint()
    out = run_folder(spark, "evidence")
    write_evidence(op(flows_of(t), cases), cases, out)
    return read_evidence(spark, out)
