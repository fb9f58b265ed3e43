"""Anomaly-detection jobs over a folder of log tables.

Scoring jobs read the saved centre table (a few rows, size-checked before
it reaches the driver); training jobs fit centres on the look-back ending
at ``as_of``, which defaults to the newest event time of the request log.
"""

from __future__ import annotations

import datetime as dt
import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.operators import anomaly, ingest
from accesslens.plans.reports import resolve_as_of
from accesslens.session import scratch_path, configure_session
from accesslens.sources.tables import read_access_logs, read_centres, read_log_messages

EXPORT_TIME_FORMAT = anomaly.EXPORT_TIME_FORMAT
EXPORT_SCHEMA = (
    "window STRUCT<start: TIMESTAMP, end: TIMESTAMP>, ip STRING, request_count BIGINT, "
    "avg_response_time DOUBLE, distance DOUBLE, run_id STRING"
)


def ip_window_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-client five-minute features of the whole curated log."""
    configure_session(spark)
    return anomaly.ip_window_features(read_access_logs(spark, tables_dir))


def score_ip_windows_job(spark: SparkSession, tables_dir: str,
    max_centres: int = anomaly.MAX_CENTRES,
) -> DataFrame:
    """Every placeable client window with its nearest saved centre and distance."""
    configure_session(spark)
    centres = anomaly.load_centres(read_centres(spark, tables_dir), max_centres)
    features = anomaly.ip_window_features(read_access_logs(spark, tables_dir))
    return anomaly.score(features, centres)


def detect_anomalies_fixed_centres_job(
    spark: SparkSession, tables_dir: str, threshold: float = anomaly.DEFAULT_THRESHOLD,
    max_centres: int = anomaly.MAX_CENTRES,
) -> DataFrame:
    """Client windows farther than ``threshold`` from their nearest saved centre."""
    configure_session(spark)
    centres = anomaly.load_centres(read_centres(spark, tables_dir), max_centres)
    features = anomaly.ip_window_features(read_access_logs(spark, tables_dir))
    return anomaly.detect(features, centres, threshold)


def anomalies_from_messages_job(
    spark: SparkSession, tables_dir: str, threshold: float = anomaly.DEFAULT_THRESHOLD,
    max_centres: int = anomaly.MAX_CENTRES,
) -> DataFrame:
    """Parse, curate, build features and score the topic messages in batch."""
    configure_session(spark)
    centres = anomaly.load_centres(read_centres(spark, tables_dir), max_centres)
    curated = ingest.curate_messages(read_log_messages(spark, tables_dir))
    return anomaly.detect(anomaly.ip_window_features(curated), centres, threshold)


def new_run_id() -> str:
    """A run identifier: UTC start time plus a short random suffix."""
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%d_%H%M%S}-{uuid.uuid4().hex[:8]}"


def write_anomalies_json(anomalies: DataFrame, output_dir: str, run_id: str) -> str:
    """Write anomalies as JSON Lines under ``output_dir/run_id=<run_id>``.

    Each object holds ``window`` (start and end as ISO-8601 UTC text with
    microseconds), ``ip``, ``request_count``, ``avg_response_time``,
    ``distance`` and ``run_id``. A run never writes into another run's
    folder, and reusing a run id fails instead of mixing two runs.
    """
    path = f"{output_dir.rstrip('/')}/run_id={quote(run_id, safe='')}"
    rows = anomalies.select(
        F.struct(F.col("window_start").alias("start"), F.col("window_end").alias("end")).alias(
            "window"
        ),
        "ip",
        "request_count",
        "avg_response_time",
        "distance",
        F.lit(run_id).alias("run_id"),
    )
    (
        rows.write.mode("errorifexists")
        .option("timestampFormat", EXPORT_TIME_FORMAT)
        .option("timeZone", "UTC")
        .option("ignoreNullFields", "false")
        # The folder holds the anomaly files only, no _SUCCESS marker.
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .json(path)
    )
    return path


def read_anomalies_json(spark: SparkSession, path: str) -> DataFrame:
    """Read one run's exported anomalies, with the window flattened."""
    rows = (
        spark.read.schema(EXPORT_SCHEMA)
        .option("timestampFormat", EXPORT_TIME_FORMAT)
        .option("timeZone", "UTC")
        .json(path)
    )
    return rows.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "ip",
        "request_count",
        "avg_response_time",
        "distance",
        "run_id",
    )


def export_anomalies_json_job(
    spark: SparkSession,
    tables_dir: str,
    threshold: float = anomaly.DEFAULT_THRESHOLD,
    run_id: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Detect anomalies against the saved centres and export them as JSON Lines."""
    anomalies = detect_anomalies_fixed_centres_job(spark, tables_dir, threshold)
    output_dir = output_dir or scratch_path(spark, "anomalies")
    path = write_anomalies_json(anomalies, output_dir, run_id or new_run_id())
    return read_anomalies_json(spark, path)


def train_anomaly_model_job(
    spark: SparkSession,
    tables_dir: str,
    as_of=None,
    training_hours: int = 24,
    k: int = anomaly.DEFAULT_K,
    seed: int = anomaly.DEFAULT_SEED,
) -> DataFrame:
    """K-means centres of the client features of the training look-back."""
    configure_session(spark)
    logs = read_access_logs(spark, tables_dir)
    features = anomaly.training_features(logs, resolve_as_of(logs, as_of), training_hours)
    return anomaly.train(features, k=k, seed=seed)


def detect_anomalies_trained_job(
    spark: SparkSession,
    tables_dir: str,
    as_of=None,
    training_hours: int = 24,
    k: int = anomaly.DEFAULT_K,
    seed: int = anomaly.DEFAULT_SEED,
    threshold: float = anomaly.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Train on the look-back, then flag windows of the whole log far from every centre."""
    configure_session(spark)
    logs = read_access_logs(spark, tables_dir)
    features = anomaly.training_features(logs, resolve_as_of(logs, as_of), training_hours)
    model = anomaly.train(features, k=k, seed=seed)
    centres = anomaly.centres_from_rows(model.collect())
    return anomaly.detect_with_centre(anomaly.ip_window_features(logs), centres, threshold)


def anomaly_evidence_job(
    spark: SparkSession, tables_dir: str, threshold: float = anomaly.DEFAULT_THRESHOLD,
    max_centres: int = anomaly.MAX_CENTRES,
) -> DataFrame:
    """Every anomaly of the saved model with what lies behind it, for an analyst to judge."""
    configure_session(spark)
    centres = anomaly.load_centres(read_centres(spark, tables_dir), max_centres)
    return anomaly.evidence(read_access_logs(spark, tables_dir), centres, threshold)


def backtest_anomaly_detection_job(
    spark: SparkSession,
    tables_dir: str,
    k: int = anomaly.DEFAULT_K,
    seed: int = anomaly.DEFAULT_SEED,
    threshold: float = anomaly.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Each day's anomalies under centres of the day before, to choose ``k`` and the threshold."""
    configure_session(spark)
    return anomaly.backtest(anomaly.ip_window_features(read_access_logs(spark, tables_dir)), k, seed, threshold)
