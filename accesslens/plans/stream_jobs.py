"""Streaming jobs over a folder of log tables, run to completion.

Each job streams a table's files as they stand (the topic's messages, or
the landed raw rows) with an ``availableNow`` trigger, waits until every
row is processed, and returns the sink read back. A table stored as a
folder of files can be replayed a few files per micro-batch
(``max_files_per_trigger``), oldest first, as a broker would deliver it.
Output and checkpoint folders are parameters; by default both are fresh
folders, apart from each other, under the session's checkpoint directory.
Rerunning with the same checkpoint processes only what arrived since, so
restarts neither lose nor repeat rows. For continuous operation start the
queries in ``accesslens.streaming.jobs`` with the trigger you need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions.lookback import ts_literal
from accesslens.functions.windows import time_window
from accesslens.operators import anomaly, drift, ingest
from accesslens.plans.anomaly_jobs import new_run_id, read_anomalies_json
from accesslens.plans.ingest_jobs import read_curated
from accesslens.plans.metrics_jobs import read_window_metrics
from accesslens.plans.reports import resolve_as_of
from accesslens.schemas import (
    CURATED_LOG_SCHEMA,
    ENDPOINT_WINDOW_METRICS_SCHEMA,
    RAW_LOG_SCHEMA,
)
from accesslens.session import configure_session, scratch_path
from accesslens.sources.tables import (
    LOG_MESSAGES,
    is_directory,
    RAW_LOGS,
    read_access_logs,
    read_centres,
    read_log_messages,
    stream_table,
)
from accesslens.streaming import jobs

RUN_TO_END = {"availableNow": True}


def _sink(spark: SparkSession, out: str, read, schema) -> DataFrame:
    """The sink read back; empty when no batch ever ran (an empty topic)."""
    if not is_directory(spark, out):
        return spark.createDataFrame([], schema)
    return read(spark, out)


def _paths(spark: SparkSession, name: str, output_dir, checkpoint_dir) -> tuple[str, str]:
    return (
        output_dir or scratch_path(spark, name),
        checkpoint_dir or scratch_path(spark, f"{name}-checkpoint"),
    )


def _messages(spark: SparkSession, tables_dir: str, max_files_per_trigger=None) -> DataFrame:
    configure_session(spark)
    return stream_table(spark, tables_dir, LOG_MESSAGES, max_files_per_trigger)


def ingest_log_stream_job(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the topic into an append-only raw Parquet folder."""
    out, ckpt = _paths(spark, "raw-logs", output_dir, checkpoint_dir)
    messages = _messages(spark, tables_dir, max_files_per_trigger)
    query = jobs.start_raw_ingest(messages, out, ckpt, RUN_TO_END)
    query.awaitTermination()
    return _sink(spark, out, lambda s_, p: s_.read.schema(RAW_LOG_SCHEMA).parquet(p), RAW_LOG_SCHEMA)


def stream_curated_logs_job(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parse and curate the topic continuously into the date-partitioned table."""
    out, ckpt = _paths(spark, "curated-logs", output_dir, checkpoint_dir)
    messages = _messages(spark, tables_dir, max_files_per_trigger)
    query = jobs.start_curation(messages, out, ckpt, RUN_TO_END)
    query.awaitTermination()
    return _sink(spark, out, read_curated, CURATED_LOG_SCHEMA)


def stream_deduplicated_logs_job(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    within_minutes: int = 1,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Curate the topic continuously, with messages that were sent again landing once."""
    out, ckpt = _paths(spark, "deduplicated-logs", output_dir, checkpoint_dir)
    messages = _messages(spark, tables_dir, max_files_per_trigger)
    jobs.start_deduplicated_curation(messages, out, ckpt, within_minutes, trigger=RUN_TO_END).awaitTermination()
    return _sink(spark, out, read_curated, CURATED_LOG_SCHEMA)


def client_drift_alerts_job(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    min_history: int = drift.DEFAULT_MIN_HISTORY,
    factor: float = drift.DEFAULT_FACTOR,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Client windows of the topic with far more requests than the client's last 24 hours led to expect."""
    out, ckpt = _paths(spark, "drift-alerts", output_dir, checkpoint_dir)
    curated = ingest.curate_messages(_messages(spark, tables_dir, max_files_per_trigger))
    jobs.start_client_drift_alerts(curated, out, ckpt, min_history, factor, RUN_TO_END).awaitTermination()
    return _sink(spark, out, lambda s_, p: s_.read.schema(drift.ALERT_SCHEMA).parquet(p), drift.ALERT_SCHEMA)


def stream_curate_raw_logs_job(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Curate landed raw-log rows continuously into the date-partitioned table."""
    configure_session(spark)
    out, ckpt = _paths(spark, "curated-logs", output_dir, checkpoint_dir)
    raw = stream_table(spark, tables_dir, RAW_LOGS, max_files_per_trigger)
    query = jobs.start_raw_curation(raw, out, ckpt, RUN_TO_END)
    query.awaitTermination()
    return _sink(spark, out, read_curated, CURATED_LOG_SCHEMA)


def stream_endpoint_window_metrics_job(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Five-minute endpoint metrics of the topic, each window once it closes."""
    out, ckpt = _paths(spark, "endpoint-metrics", output_dir, checkpoint_dir)
    curated = ingest.curate_messages(_messages(spark, tables_dir, max_files_per_trigger))
    query = jobs.start_endpoint_metrics(curated, out, ckpt, RUN_TO_END)
    query.awaitTermination()
    return _sink(spark, out, read_window_metrics, ENDPOINT_WINDOW_METRICS_SCHEMA)


ANOMALY_RECORD_SCHEMA = (
    "window_start TIMESTAMP, window_end TIMESTAMP, ip STRING, request_count BIGINT, "
    "avg_response_time DOUBLE, distance DOUBLE, run_id STRING"
)
FEATURE_SCHEMA = (
    "window_start TIMESTAMP, window_end TIMESTAMP, ip STRING, "
    "request_count BIGINT, avg_response_time DOUBLE"
)


def stream_ip_window_features_job(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-client five-minute features of the topic, each window once it closes."""
    out, ckpt = _paths(spark, "ip-features", output_dir, checkpoint_dir)
    curated = ingest.curate_messages(_messages(spark, tables_dir, max_files_per_trigger))
    query = jobs.start_ip_features(curated, out, ckpt, RUN_TO_END)
    query.awaitTermination()
    return _sink(spark, out, lambda s_, p: s_.read.schema(FEATURE_SCHEMA).parquet(p), FEATURE_SCHEMA)


def late_rows_dropped_job(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """How many curated rows the client-feature stream discarded as late.

    Runs the feature stream to the end, then accounts for every curated
    row: it is counted by an emitted window, or it waits in a window still
    open (ending after the final watermark), or it was dropped. Both counts
    are single aggregates; only two numbers reach the driver.
    """
    out, ckpt = _paths(spark, "ip-features", output_dir, checkpoint_dir)
    curated = ingest.curate_messages(_messages(spark, tables_dir, max_files_per_trigger))
    query = jobs.start_ip_features(curated, out, ckpt, RUN_TO_END)
    query.awaitTermination()
    emitted = (
        _sink(spark, out, lambda s_, p: s_.read.schema(FEATURE_SCHEMA).parquet(p), FEATURE_SCHEMA)
        .agg(F.coalesce(F.sum("request_count"), F.lit(0)).alias("n"))
        .first()["n"]
    )
    watermark = jobs.checkpoint_watermark(spark, ckpt)
    rows = ingest.curate_messages(read_log_messages(spark, tables_dir))
    window_end = time_window("timestamp").getField("end")
    if watermark is not None:
        still_open = window_end > ts_literal(watermark)
    else:
        still_open = F.lit(True)
    totals = rows.agg(
        F.count(F.lit(1)).alias("curated"),
        F.count(F.when(still_open, F.lit(1))).alias("still_open"),
    ).first()
    dropped = int(totals["curated"]) - int(emitted) - int(totals["still_open"])
    return spark.createDataFrame([(dropped,)], "dropped_rows BIGINT")


def stream_anomaly_scoring_job(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    run_id: str | None = None,
    threshold: float = anomaly.DEFAULT_THRESHOLD,
    max_files_per_trigger: int | None = None,
    max_centres: int = anomaly.MAX_CENTRES,
) -> DataFrame:
    """Score closing client windows of the topic against the saved centres."""
    out, ckpt = _paths(spark, "anomalies", output_dir, checkpoint_dir)
    centres = anomaly.load_centres(read_centres(spark, tables_dir), max_centres)
    curated = ingest.curate_messages(_messages(spark, tables_dir, max_files_per_trigger))
    query = jobs.start_anomaly_scoring(
        curated, centres, out, ckpt, run_id or new_run_id(), threshold, trigger=RUN_TO_END
    )
    query.awaitTermination()
    return _sink(spark, out, read_anomalies_json, ANOMALY_RECORD_SCHEMA)


def anomaly_detection_service_job(
    spark: SparkSession,
    tables_dir: str,
    as_of=None,
    training_hours: int = 24,
    k: int = anomaly.DEFAULT_K,
    seed: int = anomaly.DEFAULT_SEED,
    threshold: float = anomaly.DEFAULT_THRESHOLD,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    run_id: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Train on the recent curated log, then score the live topic and save anomalies."""
    configure_session(spark)
    logs = read_access_logs(spark, tables_dir)
    out, ckpt = _paths(spark, "anomalies", output_dir, checkpoint_dir)
    query = jobs.start_detection_service(
        logs,
        _messages(spark, tables_dir, max_files_per_trigger),
        out,
        ckpt,
        run_id or new_run_id(),
        resolve_as_of(logs, as_of),
        training_hours,
        k,
        seed,
        threshold,
        trigger=RUN_TO_END,
    )
    query.awaitTermination()
    return _sink(spark, out, read_anomalies_json, ANOMALY_RECORD_SCHEMA)
