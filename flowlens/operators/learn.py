"""Models over host-minute profiles: clusters, attack labels, anomaly scores,
and a short-term traffic forecast.

Training and scoring run on Spark ML or on plain aggregations; what reaches
the driver is bounded by the model (k centres, per-feature moments), never by
the data.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.config import DEFAULTS, FlowDefaults
from flowlens.functions.markers import is_monitored, zone_of
from flowlens.operators.enrich import with_end_minute
from flowlens.plans.joins import checked_broadcast
from flowlens.functions.markers import trimmed

KMEANS_FEATURES = ("fwd_flows", "bwd_flows", "fwd_bytes", "bwd_bytes",
                   "fwd_mean_bytes", "bwd_mean_bytes", "fwd_avg_duration", "bwd_avg_duration")


def log_features(pooled_profile: DataFrame, names=KMEANS_FEATURES) -> DataFrame:
    """(ip, end_minute, f0..fn): ln(1 + v) of each feature."""
    return pooled_profile.select("ip", "end_minute",
                                 *[F.log1p(F.col(n).cast("double")).alias(f"f{i}") for i, n in enumerate(names)])


def _nearest(centres: list[list[float]], dims: int) -> Column:
    """struct(d2, j) of the nearest centre (lowest index on ties)."""
    cands = []
    for j, c in enumerate(centres):
        d2 = sum(((F.col(f"f{i}") - F.lit(float(c[i]))) ** 2 for i in range(dims)), F.lit(0.0))
        cands.append(F.struct(d2.alias("d2"), F.lit(j).alias("j")))
    return F.least(*cands) if len(cands) > 1 else cands[0]


def kmeans_host_minutes(pooled_profile: DataFrame, k: int = 8, seed: int = 7, max_rounds: int = 1000) -> DataFrame:
    """Cluster host-minutes by their log-scaled traffic profile.

    Spark ML's k-means (k-means|| start) gives the first centres; Lloyd
    rounds then continue until no point changes cluster, so the result is an
    exact fixed point: every centre is the mean of its points and every point
    is at its nearest centre. The points are checkpointed once, so the rounds
    do not recompute the profile.
    """
    dims = len(KMEANS_FEATURES)
    pts = log_features(pooled_profile).checkpoint()
    assembled = VectorAssembler(inputCols=[f"f{i}" for i in range(dims)], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.0, featuresCol="features").fit(assembled)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    for _ in range(max_rounds):
        assigned = pts.select("*", _nearest(centres, dims).getField("j").alias("cluster"))
        means = {r["cluster"]: [r[f"m{i}"] for i in range(dims)]
                 for r in assigned.groupBy("cluster").agg(*[F.avg(f"f{i}").alias(f"m{i}") for i in range(dims)])
                 .collect()}
        new = [means.get(j, centres[j]) for j in range(len(centres))]
        empty = [j for j in range(len(centres)) if j not in means]
        if empty:
            # Reseed an empty cluster with the point farthest from its centre.
            far = (assigned.select("*", _nearest(new, dims).getField("d2").alias("d2"))
                   .orderBy(F.col("d2").desc()).limit(len(empty)).collect())
            for j, r in zip(empty, far):
                new[j] = [r[f"f{i}"] for i in range(dims)]
        moved = (pts.select(_nearest(centres, dims).getField("j").alias("a"),
                            _nearest(new, dims).getField("j").alias("b"))
                 .where(F.col("a") != F.col("b")).limit(1).count())
        centres = new
        if moved == 0 and not empty:
            break
    else:
        raise RuntimeError(f"the clusters still change after {max_rounds} rounds; allow more")
    near = _nearest(centres, dims)
    return pts.select("ip", "end_minute", near.getField("j").cast("bigint").alias("cluster"),
                      F.sqrt(near.getField("d2")).alias("distance"))


# --- attack labels -----------------------------------------------------------------

CLASSIFIER_FEATURES = ("fwd_flows", "bwd_flows", "fwd_bytes", "bwd_bytes", "fwd_packets", "bwd_packets",
                       "fwd_mean_bytes", "bwd_mean_bytes", "fwd_max_bytes", "bwd_max_bytes",
                       "fwd_avg_duration", "bwd_avg_duration", "fwd_size_0_99", "bwd_size_0_99",
                       "out_peers", "out_ports", "out_dst_ports", "in_peers", "monitored",
                       "ports_per_peer", "peers_per_port")


def host_minute_features(pooled_profile: DataFrame, flows: DataFrame, cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """Profile metrics plus fan-out counts of each host and minute (all from its flows)."""
    f = with_end_minute(flows.select("start_ts", "duration_ms", "src_ip", "dst_ip", "dst_port"), cfg)
    sent = (f.groupBy(F.col("src_ip").alias("ip"), "end_minute", "dst_ip", "dst_port").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("ip", "end_minute")
            .agg(F.count_distinct("dst_ip").alias("out_peers"), F.count(F.lit(1)).alias("out_ports"),
                 F.count_distinct("dst_port").alias("out_dst_ports")))
    heard = (f.where(F.col("src_ip") != F.col("dst_ip")).select(F.col("dst_ip").alias("ip"), "end_minute", "src_ip")
             .distinct().groupBy("ip", "end_minute").agg(F.count(F.lit(1)).alias("in_peers")))
    z = F.lit(0).cast("bigint")
    return (pooled_profile.join(sent, ["ip", "end_minute"], "left").join(heard, ["ip", "end_minute"], "left")
            .select("*", is_monitored("ip", cfg.markers, cfg.match).cast("int").alias("monitored"))
            .fillna(0, subset=["out_peers", "out_ports", "out_dst_ports", "in_peers"])
            .withColumn("ports_per_peer", F.col("out_dst_ports") / F.greatest(F.col("out_peers"), F.lit(1)))
            .withColumn("peers_per_port", F.col("out_peers") / F.greatest(F.col("out_dst_ports"), F.lit(1))))


def label_examples(features: DataFrame, labels: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Attach the analyst label overlapping each host-minute ('none' if none);
    minutes under two different labels are left out."""
    lab = labels.select(trimmed("ip").alias("ip"), "label", "starts_at", "ends_at")
    keys = features.select("ip", "end_minute")
    minute_end = F.timestamp_add("SECOND", F.lit(bucket_seconds), F.col("end_minute"))
    hits = (keys.join(checked_broadcast(lab), "ip")
            .where((F.col("starts_at") < minute_end) & (F.col("ends_at").isNull() | (F.col("ends_at") >= F.col("end_minute"))))
            .groupBy("ip", "end_minute").agg(F.count_distinct("label").alias("_nl"), F.min("label").alias("_label")))
    return (features.join(hits, ["ip", "end_minute"], "left")
            .where(F.col("_nl").isNull() | (F.col("_nl") == 1))
            .withColumn("label", F.coalesce(F.col("_label"), F.lit("none")))
            .drop("_nl", "_label"))


def attack_classifier(examples: DataFrame, seed: int = 11, num_trees: int = 60, max_depth: int = 12,
                      max_bins: int = 32, feature_subset: str = "all") -> DataFrame:
    """Train on even minutes of the hour, predict odd ones: (ip, end_minute, label, predicted).

    A random forest over the host-minute features; classes are weighted by
    inverse frequency so the rare attack minutes are not drowned out.
    """
    feats = [c for c in CLASSIFIER_FEATURES if c in examples.columns]
    data = examples.select("ip", "end_minute", "label",
                           *[F.log1p(F.col(c).cast("double")).alias(c) for c in feats]).checkpoint()
    train = data.where(F.minute("end_minute") % 2 == 0)
    test = data.where(F.minute("end_minute") % 2 == 1)
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    weight = F.lit(1.0)
    for lab, n in counts.items():
        weight = F.when(F.col("label") == lab, F.lit(total / (len(counts) * n))).otherwise(weight)
    indexer = StringIndexer(inputCol="label", outputCol="y", handleInvalid="keep").fit(train)
    stages = [VectorAssembler(inputCols=feats, outputCol="x"),
              RandomForestClassifier(featuresCol="x", labelCol="y", weightCol="w", numTrees=num_trees,
                                     maxDepth=max_depth, maxBins=max_bins, featureSubsetStrategy=feature_subset,
                                     seed=seed),
              IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)]
    model = Pipeline(stages=stages).fit(indexer.transform(train.withColumn("w", weight)))
    return model.transform(test).select("ip", "end_minute", "label", "predicted")


# --- unsupervised scores ----------------------------------------------------------------

def anomaly_scores(pooled_profile: DataFrame, names=KMEANS_FEATURES) -> DataFrame:
    """Score each host-minute by how far its log-scaled traffic lies from the
    population: root mean square of per-feature z-scores, with the feature
    that deviates most. Higher is more unusual; for triage, not a verdict."""
    x = log_features(pooled_profile, names)
    cols = [f"f{i}" for i in range(len(names))]
    stats = x.agg(*[F.avg(c).alias(f"mu{i}") for i, c in enumerate(cols)],
                  *[F.stddev_pop(c).alias(f"sd{i}") for i, c in enumerate(cols)]).first()
    zs = []
    for i, c in enumerate(cols):
        sd = stats[f"sd{i}"] or 0.0
        zs.append((F.col(c) - F.lit(stats[f"mu{i}"] or 0.0)) / F.lit(sd) if sd > 0 else F.lit(0.0))
    score = F.sqrt(sum((z ** 2 for z in zs), F.lit(0.0)) / len(zs))
    top = F.greatest(*[F.struct(F.abs(z).alias("a"), F.lit(n).alias("name")) for z, n in zip(zs, names)])
    return x.select("ip", "end_minute", score.alias("score"), top.getField("name").alias("top_feature"),
                    top.getField("a").alias("top_abs_z"))


# --- forecast -----------------------------------------------------------------------

def traffic_forecast(pooled_profile: DataFrame, lookback_hours: int = 3, season_hours: int = 24,
                     cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """One-step-ahead hourly forecast of bytes sent by inside and outside hosts.

    For every hour of each zone's series (gap hours count as zero) and for
    the hour after the last, the forecast is the mean of the previous
    ``lookback_hours`` hours of the series, blended half and half with the
    same hour a season earlier when that hour is in the series.

    No step orders a whole zone: each hour's total is sent to the hours it
    is a predecessor of and summed there, the seasonal value is an equi-join
    on the hour a season back, and the hour grid is built in day chunks
    spread over tasks.
    """
    hourly = (pooled_profile.withColumn("zone", zone_of("ip", cfg.markers, cfg.match))
              .groupBy("zone", F.date_trunc("hour", "end_minute").alias("hour"))
              .agg(F.sum("fwd_bytes").alias("bytes"))
              .checkpoint())  # hourly totals, read by all steps below; the logs are parsed once
    bounds = (hourly.groupBy("zone").agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
              .withColumn("top", F.timestamp_add("HOUR", F.lit(1), F.col("hi"))))
    days = (bounds.select("zone", "lo", "hi", "top",
                          F.explode(F.sequence("lo", "top", F.expr("INTERVAL 1440 MINUTES"))).alias("day"))
            .repartition("zone", "day"))
    day_end = F.least(F.col("top"), F.timestamp_add("HOUR", F.lit(23), F.col("day")))
    grid = days.select("zone", "lo", "hi",
                       F.explode(F.sequence("day", day_end, F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    trail_sum = (hourly.select("zone", "hour", "bytes",
                               F.explode(F.sequence(F.lit(1), F.lit(lookback_hours))).alias("k"))
                 .select("zone", F.timestamp_add("HOUR", F.col("k"), F.col("hour")).alias("hour"), "bytes")
                 .groupBy("zone", "hour").agg(F.sum("bytes").alias("trail_sum")))
    season_src = hourly.select("zone", F.timestamp_add("HOUR", F.lit(season_hours), F.col("hour")).alias("hour"),
                               F.col("bytes").alias("season_bytes"))
    prior = F.least(F.lit(lookback_hours).cast("bigint"), F.timestamp_diff("HOUR", F.col("lo"), F.col("hour")))
    trail = F.when(prior > 0, F.coalesce("trail_sum", F.lit(0)) / prior)
    back = F.timestamp_add("HOUR", F.lit(-season_hours), F.col("hour"))
    season = F.when(back >= F.col("lo"), F.coalesce("season_bytes", F.lit(0)))
    forecast = F.when(season.isNotNull(), 0.5 * trail + 0.5 * season).otherwise(trail)
    return (grid.join(hourly, ["zone", "hour"], "left")
            .join(trail_sum, ["zone", "hour"], "left")
            .join(season_src, ["zone", "hour"], "left")
            .select("zone", "hour",
                    F.when(F.col("hour") <= F.col("hi"), F.coalesce("bytes", F.lit(0))).alias("actual_bytes"),
                    forecast.alias("forecast_bytes"))
            .where(F.col("forecast_bytes").isNotNull()))
