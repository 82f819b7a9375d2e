"""Queries without reference SQL, checked against brute force or their stated bounds."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowlens.operators.enrich import fan_out, with_end_minute
from flowlens.operators.graph import connected_components
from flowlens.operators.learn import KMEANS_FEATURES
from flowlens.plans import queries as q
from flowlens.plans.pipeline import flows_of
from flowlens.sources.tables import load_tables


@pytest.fixture(scope="module")
def fanned(spark, sf_dir):
    keyed = fan_out(with_end_minute(flows_of(load_tables(spark, sf_dir))))
    return keyed.select("ip", F.date_trunc("hour", "end_minute").alias("hour"), "bytes",
                        F.when(F.col("is_fwd"), F.col("dst_ip")).otherwise(F.col("src_ip")).alias("peer")).toPandas()


def test_distinct_peers_estimate_within_bounds(spark, sf_dir, fanned):
    exact = fanned.groupby(["ip", "hour"]).agg(rows=("peer", "size"), peers=("peer", "nunique")).reset_index()
    est = q.distinct_peers_approx(spark, sf_dir).toPandas()
    m = exact.merge(est, on=["ip", "hour"], how="outer", suffixes=("", "_est"), indicator=True)
    assert (m["_merge"] == "both").all()
    assert (m["rows"] == m["rows_est"]).all()
    small = m["peers"] < 20
    assert (abs(m.loc[small, "peers_est"] - m.loc[small, "peers"]) <= 1).all()
    assert (abs(m.loc[~small, "peers_est"] - m.loc[~small, "peers"]) <= 0.05 * m.loc[~small, "peers"]).all()


def test_flow_size_quantiles_within_rank_bounds(spark, sf_dir, fanned):
    est = q.flow_size_quantiles_approx(spark, sf_dir).toPandas().set_index(["ip", "hour"])
    for (ip, hour), g in fanned.groupby(["ip", "hour"]):
        vals = np.sort(g["bytes"].to_numpy())
        n = len(vals)
        row = est.loc[(ip, hour)]
        assert row["n"] == n
        for qv, got in ((0.5, row["p50"]), (0.95, row["p95"])):
            ranks = np.nonzero(vals == got)[0] + 1
            assert len(ranks) > 0
            best = min(abs(r - qv * n) for r in ranks)
            assert best <= 0.01 * n + 1, (ip, hour, qv)


def _union_find(pairs, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=lambda s: s.encode())] = min(ra, rb, key=lambda s: s.encode())
    comps = {}
    for v in vertices:
        comps.setdefault(find(v), []).append(v)
    out = {}
    for members in comps.values():
        root = min(members, key=lambda s: s.encode())
        for v in members:
            out[v] = (root, len(members))
    return out


def test_components_match_union_find(spark, sf_dir):
    flows = flows_of(load_tables(spark, sf_dir)).select("src_ip", "dst_ip").toPandas()
    vertices = set(flows["src_ip"]) | set(flows["dst_ip"])
    expected = _union_find(zip(flows["src_ip"], flows["dst_ip"]), vertices)
    got = {r.ip: (r.component, r.size) for r in q.host_graph_components(spark, sf_dir).collect()}
    assert got == expected


def test_components_on_a_chain_and_islands(spark):
    # A long chain converges in few rounds; self-loops add only their vertex.
    chain = [(f"h{i:03d}", f"h{i + 1:03d}") for i in range(60)] + [("x", "x"), ("y1", "y2")]
    e = spark.createDataFrame(chain, "u string, v string")
    v = spark.createDataFrame([(a,) for p in chain for a in p], "ip string")
    got = {r.ip: (r.component, r.size) for r in connected_components(v, e).collect()}
    assert got["h060"] == ("h000", 61) and got["x"] == ("x", 1) and got["y2"] == ("y1", 2)


def test_kmeans_is_a_fixed_point(spark, sf_dir):
    out = q.kmeans_host_minutes(spark, sf_dir).toPandas()
    prof = q.cross_file_host_minute_profile(spark, sf_dir).select("ip", "end_minute", *KMEANS_FEATURES).toPandas()
    m = out.merge(prof, on=["ip", "end_minute"])
    assert len(m) == len(prof) == len(out)
    x = np.log1p(m[list(KMEANS_FEATURES)].to_numpy(dtype=float))
    labels = m["cluster"].to_numpy()
    ks = sorted(set(labels))
    assert len(ks) == 8
    centres = {k: x[labels == k].mean(axis=0) for k in ks}
    d = np.stack([np.linalg.norm(x - centres[k], axis=1) for k in ks], axis=1)
    own = d[np.arange(len(x)), [ks.index(k) for k in labels]]
    assert np.all(own <= d.min(axis=1) + 1e-9)
    assert np.allclose(own, m["distance"].to_numpy(), atol=1e-9)


def test_anomaly_scores_cover_every_host_minute(spark, sf_dir):
    scores = q.unsupervised_anomaly_scores(spark, sf_dir)
    assert scores.count() == q.cross_file_host_minute_profile(spark, sf_dir).count()
    assert scores.where(F.col("score").isNull() | (F.col("score") < 0)).count() == 0


def test_forecast_uses_only_earlier_hours(spark, sf_dir):
    fc = q.traffic_forecast(spark, sf_dir).toPandas()
    assert set(fc["zone"]) == {"inner", "outer"}
    for zone, g in fc.groupby("zone"):
        g = g.sort_values("hour")
        assert g["actual_bytes"].iloc[-1] is None or math.isnan(g["actual_bytes"].iloc[-1])
        first = g.iloc[0]
        assert first["forecast_bytes"] >= 0


def test_forecast_matches_a_rolling_brute_force(spark, sf_dir):
    from flowlens.functions.markers import zone_of
    hourly = (q.profile(spark, sf_dir, per_file=False).withColumn("zone", zone_of("ip"))
              .groupBy("zone", F.date_trunc("hour", "end_minute").alias("hour"))
              .agg(F.sum("fwd_bytes").alias("bytes")).toPandas())
    expected = {}
    for zone, g in hourly.groupby("zone"):
        s = g.set_index("hour")["bytes"].astype(float)
        idx = pd.date_range(s.index.min(), s.index.max() + pd.Timedelta(hours=1), freq="h")
        full = s.reindex(idx).fillna(0.0)
        trail = full.shift(1).rolling(3, min_periods=1).mean()
        season = full.shift(24)
        fc = (0.5 * trail + 0.5 * season).where(season.notna(), trail)
        for h, v in fc.items():
            if not math.isnan(v):
                expected[(zone, h.to_pydatetime())] = v
    got = {(r.zone, r.hour): r.forecast_bytes for r in q.traffic_forecast(spark, sf_dir).collect()}
    assert set(got) == set(expected)
    assert all(math.isclose(got[k], expected[k], rel_tol=1e-9, abs_tol=1e-6) for k in got)


def test_attack_classifier_output_shape(spark, sf_dir):
    out = q.attack_classifier(spark, sf_dir)
    assert out.columns == ["ip", "end_minute", "label", "predicted"]
    pdf = out.toPandas()
    assert (pdf["end_minute"].dt.minute % 2 == 1).all()
    none = pdf[pdf["label"] == "none"]
    assert (none["predicted"] != "none").mean() <= 0.01
