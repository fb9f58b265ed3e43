"""Client features, k-means training laws and distance scoring."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from accesslens.operators import anomaly
from accesslens.plans import anomaly_jobs
from accesslens.sources.tables import read_access_logs
from helpers import curated_logs

FEATURE_SCHEMA = (
    "window_start TIMESTAMP, window_end TIMESTAMP, ip STRING, request_count BIGINT, avg_response_time DOUBLE"
)
TRAINING_POINTS = [(2, 1.0), (2, 1.5), (10, 1.0), (10, 1.5), (1, 4.0), (1, 4.5)]


def features(spark, points):
    rows = [(None, None, f"10.0.0.{i}", n, rt) for i, (n, rt) in enumerate(points)]
    return spark.createDataFrame(rows, FEATURE_SCHEMA)


@pytest.mark.parametrize("partitions", [1, 2, 4])
def test_training_finds_the_three_groups(spark, partitions):
    model = anomaly.train(features(spark, TRAINING_POINTS).repartition(partitions))
    got = [(r["cluster_id"], r["request_count"], r["avg_response_time"], r["size"]) for r in model.collect()]
    assert sorted(got) == [(0, 1.0, 4.25, 2), (1, 2.0, 1.25, 2), (2, 10.0, 1.25, 2)]


def test_training_returns_fewer_centres_for_fewer_points(spark):
    model = anomaly.train(features(spark, [(2, 1.05), (1, 10.0)]))
    assert model.count() == 2


def test_empty_training_set_is_an_error(spark):
    with pytest.raises(ValueError):
        anomaly.train(features(spark, [(1, None)]))


CENTRES = [anomaly.Centre(0, 1.0, 4.25), anomaly.Centre(1, 2.0, 1.25), anomaly.Centre(2, 10.0, 1.25)]
# (request_count, avg_response_time) -> (cluster, distance, flagged)
SCORED = {
    (2, 1.05): (1, 0.2, False),  # a normal client
    (1, 10.0): (0, 5.75, True),  # a slow client
    (12, 1.25): (2, 2.0, False),  # on the threshold: not an anomaly
    (50, 1.25): (2, 40.0, True),  # a burst
}


def test_scoring_picks_nearest_centre(spark):
    points = list(SCORED) + [(1, None)]
    scored = anomaly.score(features(spark, points), CENTRES).collect()
    assert len(scored) == len(SCORED)
    for r in scored:
        cluster, distance, _ = SCORED[(r["request_count"], r["avg_response_time"])]
        assert r["cluster_id"] == cluster
        assert r["distance"] == pytest.approx(distance)
    flagged = anomaly.detect(features(spark, points), CENTRES).collect()
    assert sorted((r["request_count"], r["avg_response_time"]) for r in flagged) == sorted(
        p for p, (_, _, f) in SCORED.items() if f
    )


def test_equal_distances_go_to_the_lower_cluster(spark):
    centres = [anomaly.Centre(3, 0.0, 1.0), anomaly.Centre(1, 2.0, 1.0)]
    r = anomaly.score(features(spark, [(1, 1.0)]), centres).first()
    assert r["cluster_id"] == 1 and r["distance"] == 1.0


def test_features_follow_five_minute_windows(spark):
    logs = curated_logs(
        spark,
        [
            ("2023-01-01 00:00:00", "192.168.1.1", "/", 200, 1.0),
            ("2023-01-01 00:01:00", "192.168.1.1", "/", 200, 1.1),
            ("2023-01-01 00:02:00", "192.168.1.2", "/", 200, 10.0),
            ("2023-01-01 00:05:00", "192.168.1.2", "/", 200, None),
        ],
    )
    rows = sorted(
        (r["ip"], str(r["window_start"]), r["request_count"], r["avg_response_time"])
        for r in anomaly.ip_window_features(logs).collect()
    )
    assert rows[0][0] == "192.168.1.1" and rows[0][2] == 2 and rows[0][3] == pytest.approx(1.05)
    assert [(r[0], r[2], r[3]) for r in rows[1:]] == [("192.168.1.2", 1, 10.0), ("192.168.1.2", 1, None)]


def test_trained_centres_meet_the_laws_on_real_logs(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    model = anomaly_jobs.train_anomaly_model_job(spark, folder).collect()
    centres = [anomaly.Centre(r["cluster_id"], r["request_count"], r["avg_response_time"]) for r in model]
    assert [c.cluster_id for c in centres] == list(range(len(centres)))
    assert [(c.request_count, c.avg_response_time) for c in centres] == sorted(
        (c.request_count, c.avg_response_time) for c in centres
    )
    logs = read_access_logs(spark, folder)
    as_of = logs.agg(F.max("timestamp")).first()[0]
    points = [
        (r["request_count"], r["avg_response_time"])
        for r in anomaly.training_features(logs, anomaly_jobs.resolve_as_of(logs, None), 24).collect()
    ]
    assert as_of is not None and points
    members = {c.cluster_id: [] for c in centres}
    for x, y in points:  # brute-force nearest centre, ties to the lower id
        best = min(centres, key=lambda c: (math.hypot(x - c.request_count, y - c.avg_response_time), c.cluster_id))
        members[best.cluster_id].append((x, y))
    for row, c in zip(model, centres):
        pts = members[c.cluster_id]
        assert row["size"] == len(pts) > 0
        assert sum(p[0] for p in pts) / len(pts) == pytest.approx(c.request_count, rel=1e-9)
        assert sum(p[1] for p in pts) / len(pts) == pytest.approx(c.avg_response_time, rel=1e-9)
    assert sum(r["size"] for r in model) == len(points)


def test_detection_with_trained_centres_reports_the_nearest(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    flagged = anomaly_jobs.detect_anomalies_trained_job(spark, folder).collect()
    model = anomaly_jobs.train_anomaly_model_job(spark, folder).collect()
    assert flagged
    for r in flagged:
        x, y = r["request_count"], r["avg_response_time"]
        d = math.hypot(x - r["centre_request_count"], y - r["centre_avg_response_time"])
        assert r["distance"] == pytest.approx(d) and d > 2.0
        others = [math.hypot(x - m["request_count"], y - m["avg_response_time"]) for m in model]
        assert d <= min(others) + 1e-9


def test_scoring_agrees_with_spark_ml_assignment(spark):
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    df = features(spark, TRAINING_POINTS + [(3, 2.0), (7, 0.5), (0, 9.0)])
    vec = VectorAssembler(inputCols=["request_count", "avg_response_time"], outputCol="features").transform(df)
    model = KMeans(k=3, seed=42).fit(vec)
    centres = [anomaly.Centre(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())]
    ours = {r["ip"]: r["cluster_id"] for r in anomaly.score(df, centres).collect()}
    theirs = {r["ip"]: r["prediction"] for r in model.transform(vec).collect()}
    assert ours == theirs


def test_oversized_centre_table_is_refused(spark):
    big = spark.range(5).select(
        F.col("id").cast("int").alias("cluster_id"),
        F.col("id").cast("double").alias("request_count"),
        F.lit(1.0).alias("avg_response_time"),
    )
    with pytest.raises(ValueError):
        anomaly.load_centres(big, max_centres=4)
    assert len(anomaly.load_centres(big, max_centres=5)) == 5


def test_export_writes_one_json_object_per_anomaly_per_run(spark, sf001, tmp_path):
    import json

    out = str(tmp_path / "anomalies")
    first = anomaly_jobs.export_anomalies_json_job(spark, sf001, run_id="run-a", output_dir=out)
    second = anomaly_jobs.export_anomalies_json_job(spark, sf001, run_id="run-b", output_dir=out)
    assert first.count() == second.count() == anomaly_jobs.detect_anomalies_fixed_centres_job(spark, sf001).count()
    for run in ("run-a", "run-b"):
        folder = os.path.join(out, f"run_id={run}")
        names = [n for n in os.listdir(folder) if not n.startswith(".")]
        assert names and all(n.endswith(".json") for n in names)
        lines = [line for n in names for line in open(os.path.join(folder, n), encoding="utf-8") if line.strip()]
        objects = [json.loads(line) for line in lines]
        assert len(objects) == first.count()
        assert all(o["run_id"] == run and o["window"]["start"].endswith("Z") for o in objects)
        assert all(len(o["window"]["start"]) == len("2026-03-02T10:00:00.000000Z") for o in objects)
    with pytest.raises(Exception):
        anomaly_jobs.export_anomalies_json_job(spark, sf001, run_id="run-a", output_dir=out)


def _check_laws(spark, points, k):
    """Every centre is the mean of the rows nearest to it, and sizes count them."""
    features = spark.createDataFrame(points, "request_count long, avg_response_time double")
    model = anomaly.train(features, k=k).collect()
    centres = np.array([(r["request_count"], r["avg_response_time"]) for r in model])
    data = np.array(points, float)
    nearest = ((data[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    for i, row in enumerate(model):
        assert row["size"] == (nearest == i).sum() > 0
        assert np.allclose(data[nearest == i].mean(axis=0), centres[i], rtol=1e-9)
    return len(model)


def test_every_distinct_point_can_be_a_centre(spark):
    points = [(1, 0.1), (1, 0.2), (2, 0.1), (50, 3.0), (51, 0.3)] * 4
    assert _check_laws(spark, points, 5) == 5
    assert _check_laws(spark, points, 8) == 5


def test_training_goes_on_until_centres_settle(spark):
    rng = np.random.default_rng(0)
    points = [(int(a), float(b)) for a, b in zip(rng.integers(0, 100, 20_000), rng.uniform(0, 100, 20_000))]
    assert _check_laws(spark, points, 8) == 8
