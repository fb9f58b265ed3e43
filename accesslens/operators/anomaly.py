"""Anomaly detection: client features, k-means centres, distance scoring.

Features are one row per (five-minute window, client): request count and
mean response time, unscaled. A saved model is a handful of centres, so
scoring turns them into literal expressions: each feature row computes its
distance to every centre and keeps the nearest, inside one projection. No
join, no shuffle and no Python run per row; the same plan scores a batch
table or a stream.

Trained centres are exactly the means of the rows nearest to them; see
``clusters``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.functions.eventtime import utc_date
from accesslens.functions.lookback import in_lookback
from accesslens.functions.windows import WATERMARK_DELAY, WINDOW_WIDTH, flatten_window, time_window
from accesslens.operators import clusters
from accesslens.session import scratch_path

DEFAULT_K = 3
DEFAULT_SEED = 42
DEFAULT_THRESHOLD = 2.0
# Models are small by nature; a larger centre table is a mistake upstream.
MAX_CENTRES = 1024
FEATURE_COLUMNS = ("request_count", "avg_response_time")
# Event times in exported anomaly records: UTC, microseconds.
EXPORT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


@dataclass(frozen=True)
class Centre:
    cluster_id: int
    request_count: float
    avg_response_time: float


def ip_window_features(
    logs: DataFrame, width: str = WINDOW_WIDTH, watermark: str | None = None
) -> DataFrame:
    """Request count and mean response time per (window, client).

    With ``watermark`` (e.g. ``"1 minute"``) the aggregate is bounded for
    streaming input; on batch input Spark ignores it.
    """
    source = logs.withWatermark("timestamp", watermark) if watermark else logs
    grouped = source.groupBy(time_window("timestamp", width).alias("window"), "ip").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.avg("response_time").alias("avg_response_time"),
    )
    return grouped.select(*flatten_window(), "ip", "request_count", "avg_response_time")


def streaming_ip_window_features(logs: DataFrame) -> DataFrame:
    """``ip_window_features`` with the one-minute event-time watermark."""
    return ip_window_features(logs, watermark=WATERMARK_DELAY)


def scorable(features: DataFrame) -> DataFrame:
    """Feature rows that form a point: a NULL mean cannot be placed."""
    return features.where(F.col("avg_response_time").isNotNull())


def centres_from_rows(rows) -> list[Centre]:
    centres = [
        Centre(int(r["cluster_id"]), float(r["request_count"]), float(r["avg_response_time"]))
        for r in rows
    ]
    if not centres:
        raise ValueError("the model has no centres")
    return sorted(centres, key=lambda c: c.cluster_id)


def load_centres(centres: DataFrame, max_centres: int = MAX_CENTRES) -> list[Centre]:
    """Bring a saved centre table to the driver, after checking its size."""
    rows = centres.select("cluster_id", *FEATURE_COLUMNS).limit(max_centres + 1).collect()
    if len(rows) > max_centres:
        raise ValueError(f"a model holds at most {max_centres} centres")
    return centres_from_rows(rows)


def _distance(centre: Centre) -> Column:
    dx = F.col("request_count").cast("double") - F.lit(centre.request_count)
    dy = F.col("avg_response_time") - F.lit(centre.avg_response_time)
    return F.sqrt(dx * dx + dy * dy)


def nearest_centre(centres: list[Centre]) -> Column:
    """``struct(distance, cluster_id)`` of the nearest centre.

    Structs compare field by field, so equal distances go to the lower
    cluster id.
    """
    if not centres:
        raise ValueError("the model has no centres")
    candidates = [
        F.struct(_distance(c).alias("distance"), F.lit(c.cluster_id).alias("cluster_id"))
        for c in centres
    ]
    return F.array_min(F.array(*candidates))


def score(features: DataFrame, centres: list[Centre]) -> DataFrame:
    """Each placeable feature row with its nearest cluster and distance."""
    nearest = nearest_centre(centres)
    return (
        scorable(features)
        .withColumn("_nearest", nearest)
        .select(
            "window_start",
            "window_end",
            "ip",
            "request_count",
            "avg_response_time",
            F.col("_nearest.cluster_id").alias("cluster_id"),
            F.col("_nearest.distance").alias("distance"),
        )
    )


def detect(
    features: DataFrame, centres: list[Centre], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Feature rows strictly farther than ``threshold`` from their centre."""
    scored = score(features, centres)
    return scored.where(F.col("distance") > F.lit(float(threshold))).select(
        "window_start", "window_end", "ip", "request_count", "avg_response_time", "distance"
    )


def detect_with_centre(
    features: DataFrame, centres: list[Centre], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Like ``detect``, also naming the nearest centre and its coordinates."""
    by_id = {c.cluster_id: c for c in centres}
    scored = score(features, centres)
    rc = F.lit(None).cast("double")
    art = F.lit(None).cast("double")
    for cid, c in by_id.items():
        rc = F.when(F.col("cluster_id") == cid, F.lit(c.request_count)).otherwise(rc)
        art = F.when(F.col("cluster_id") == cid, F.lit(c.avg_response_time)).otherwise(art)
    return scored.where(F.col("distance") > F.lit(float(threshold))).select(
        "window_start",
        "window_end",
        "ip",
        "request_count",
        "avg_response_time",
        "cluster_id",
        rc.alias("centre_request_count"),
        art.alias("centre_avg_response_time"),
        "distance",
    )


def evidence(logs: DataFrame, centres: list[Centre], threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Each anomaly with its client's requests in that window and its usual activity.

    ``usual_request_count`` is the mean over the client's other windows, NULL
    if it has none; ``top_endpoint`` the page asked for most, ties going to
    the first in code-point order. A NULL client is a client of its own.
    """
    features = ip_window_features(logs)
    found = detect(features, centres, threshold)
    usual = features.groupBy(F.col("ip").alias("_ip")).agg(F.sum("request_count").alias("_all"), F.count(F.lit(1)).alias("_windows"))

    flagged = found.select(F.col("window_start").alias("_start"), F.col("ip").alias("_ip"))
    start = time_window("timestamp").getField("start")
    rows = logs.select(start.alias("_at"), "ip", "endpoint", "user_agent", "status_code", "response_time")
    behind = rows.join(flagged, (F.col("_at") == F.col("_start")) & F.col("ip").eqNullSafe(F.col("_ip")), "left_semi")
    # One row per page and agent first, so that a busy window is summed before it meets in one task.
    parts = behind.groupBy("_at", "ip", "endpoint", "user_agent").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status_code") >= 400).alias("failed"), F.max("response_time").alias("slowest")
    )
    pages = parts.groupBy("_at", "ip", "endpoint").agg(
        F.sum("n").alias("n"), F.sum("failed").alias("failed"), F.max("slowest").alias("slowest")
    )
    most = F.min(F.when(F.col("endpoint").isNotNull(), F.struct(-F.col("n"), "endpoint"))).getField("endpoint")
    summed = pages.groupBy(F.col("_at").alias("_start"), F.col("ip").alias("_client")).agg(
        F.sum("failed").alias("failed_requests"), F.count("endpoint").alias("distinct_endpoints"),
        most.alias("top_endpoint"), F.max("slowest").alias("max_response_time"),
    )
    agents = parts.select("_at", "ip", "user_agent").distinct().groupBy(F.col("_at").alias("_from"), F.col("ip").alias("_who"))
    agents = agents.agg(F.count("user_agent").alias("distinct_user_agents"))
    others = F.col("_windows") - 1
    return (
        found.join(summed, (F.col("window_start") == F.col("_start")) & F.col("ip").eqNullSafe(F.col("_client")))
        .join(agents, (F.col("window_start") == F.col("_from")) & F.col("ip").eqNullSafe(F.col("_who")))
        .join(usual, F.col("ip").eqNullSafe(F.col("_ip")))
        .select(
            *found.columns,
            "failed_requests",
            "distinct_endpoints",
            "distinct_user_agents",
            "top_endpoint",
            "max_response_time",
            F.try_divide(F.col("_all") - F.col("request_count"), others).cast("double").alias("usual_request_count"),
        )
    )


def training_features(
    logs: DataFrame, as_of: dt.datetime | str, training_hours: int = 24
) -> DataFrame:
    """Placeable features of the rows in the training look-back."""
    recent = logs.where(in_lookback(F.col("timestamp"), as_of, training_hours))
    return scorable(ip_window_features(recent))


def train(
    features: DataFrame,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
    max_iter: int = 300,
) -> DataFrame:
    """Fit k-means centres on (request_count, avg_response_time).

    Returns one row per centre, ``cluster_id`` from 0 in ascending order of
    (request_count, avg_response_time), with ``size``, the number of
    training rows nearest to it. Fewer than ``k`` rows come back only when
    there are fewer distinct points. Training ends when every centre is the
    mean of the rows nearest to it; ``max_iter`` bounds only the first fit
    that this starts from. An empty training set is an error.
    """
    points = clusters.count_points(features, F.lit(0))
    found = clusters.fit_groups(points, k, seed, max_iter)
    if not found:
        raise ValueError("no training rows: the look-back holds no placeable features")
    return features.sparkSession.createDataFrame(
        [(i, *centre) for i, centre in enumerate(found[0])],
        "cluster_id INT, request_count DOUBLE, avg_response_time DOUBLE, size BIGINT",
    )


def backtest(
    features: DataFrame, k: int = DEFAULT_K, seed: int = DEFAULT_SEED, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Every day's windows scored by centres trained on the day before.

    One row for each UTC day and centre, also for centres that no window of
    the day is nearest to. Days without windows the day before are left out.
    ``training_windows`` is the centre's size in training, ``anomalies`` the
    day's windows strictly farther from it than ``threshold``.
    """
    spark = features.sparkSession
    path = scratch_path(spark, "daily-points")
    daily = clusters.count_points(features, utc_date(F.col("window_start")))
    daily.write.parquet(path)
    daily = spark.read.schema(daily.schema).parquet(path)

    one_day = dt.timedelta(days=1)
    days = {row[0] for row in daily.select("group").distinct().collect()}
    training = daily.where(F.col("group").isin([day for day in days if day + one_day in days]))
    models = {day + one_day: centres for day, centres in clusters.fit_groups(training, k, seed).items()}

    scored = clusters.nearest_in_group(daily, {day: [c[:2] for c in centres] for day, centres in models.items()})
    far = F.when(F.col("distance") > F.lit(float(threshold)), F.col("n")).otherwise(0)
    counts = scored.groupBy(F.col("group").alias("day"), "cluster_id").agg(
        F.sum("n").alias("scored_windows"), F.sum(far).alias("anomalies"), F.max("distance").alias("max_distance")
    )
    rows = [(day, i, *centre) for day, centres in models.items() for i, centre in enumerate(centres)]
    centres = spark.createDataFrame(
        rows, "day DATE, cluster_id INT, request_count DOUBLE, avg_response_time DOUBLE, training_windows BIGINT"
    )
    return centres.join(counts, ["day", "cluster_id"], "left").select(
        *centres.columns,
        F.coalesce("scored_windows", F.lit(0)).alias("scored_windows"),
        F.coalesce("anomalies", F.lit(0)).alias("anomalies"),
        "max_distance",
    )
