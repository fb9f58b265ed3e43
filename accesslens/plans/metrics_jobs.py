"""Endpoint-metric jobs over a folder of log tables.

Window metrics are written partitioned by the UTC ``event_date`` of the
window start and returned read back from storage. Roll-ups default
``as_of`` to the end of the data they read: the newest event time of the
request log, or the latest window end of the stored metrics.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions.lookback import in_lookback
from accesslens.operators import ingest, metrics
from accesslens.plans.reports import resolve_as_of
from accesslens.schemas import ENDPOINT_WINDOW_METRICS_SCHEMA
from accesslens.session import scratch_path, configure_session
from accesslens.sources.tables import (
    read_access_logs,
    read_endpoint_metrics,
    read_log_messages,
    read_raw_logs,
)


def read_window_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read window metrics written by ``metrics.write_window_metrics``."""
    return spark.read.schema(ENDPOINT_WINDOW_METRICS_SCHEMA).parquet(path)


def _write_and_read(spark: SparkSession, window_rows: DataFrame, output_dir: str | None) -> DataFrame:
    output_dir = output_dir or scratch_path(spark, "endpoint-metrics")
    metrics.write_window_metrics(window_rows, output_dir)
    return read_window_metrics(spark, output_dir)


def endpoint_window_metrics_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Five-minute endpoint metrics of the whole curated log, written."""
    configure_session(spark)
    window_rows = metrics.endpoint_window_metrics(read_access_logs(spark, tables_dir))
    return _write_and_read(spark, window_rows, output_dir)


def metrics_from_raw_logs_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Curate the landed raw logs and write their five-minute endpoint metrics."""
    configure_session(spark)
    curated = ingest.curate_raw_logs(read_raw_logs(spark, tables_dir))
    return _write_and_read(spark, metrics.endpoint_window_metrics(curated), output_dir)


def endpoint_window_metrics_from_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute endpoint metrics straight from the topic messages, in batch."""
    configure_session(spark)
    curated = ingest.curate_messages(read_log_messages(spark, tables_dir))
    return metrics.endpoint_window_metrics(curated)


def latest_window_end(stored: DataFrame) -> dt.datetime | None:
    micros = stored.agg(F.unix_micros(F.max("window.end")).alias("m")).first()["m"]
    if micros is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def endpoint_metrics_report_job(
    spark: SparkSession, tables_dir: str, as_of=None, hours: int = 24
) -> DataFrame:
    """Per-endpoint totals of the look-back from the stored window metrics."""
    configure_session(spark)
    stored = read_endpoint_metrics(spark, tables_dir)
    if as_of is None:
        as_of = latest_window_end(stored) or dt.datetime.now(dt.timezone.utc)
    return metrics.rollup_endpoint_metrics(metrics.flatten_stored_metrics(stored), as_of, hours)


def endpoint_metrics_from_logs_job(
    spark: SparkSession, tables_dir: str, as_of=None, hours: int = 24
) -> DataFrame:
    """Window metrics of the curated log rolled up per endpoint, in one job."""
    configure_session(spark)
    logs = read_access_logs(spark, tables_dir)
    as_of = resolve_as_of(logs, as_of)
    # Windows wholly inside the look-back hold only rows inside it, so the rows can go first.
    recent = logs.where(in_lookback(F.col("timestamp"), as_of, hours))
    return metrics.rollup_endpoint_metrics(metrics.endpoint_window_metrics(recent), as_of, hours)


def reconcile_endpoint_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored windows that are missing, counted twice or cut short against the request log."""
    configure_session(spark)
    stored = metrics.flatten_stored_metrics(read_endpoint_metrics(spark, tables_dir))
    return metrics.reconcile_window_metrics(stored, read_access_logs(spark, tables_dir))


def repair_endpoint_metrics_job(spark: SparkSession, tables_dir: str, repairs_dir: str | None = None) -> DataFrame:
    """The stored metrics with every damaged date rebuilt from the request log.

    Only rebuilt dates are written, partitioned by ``event_date``, to a new
    folder ``repairs_dir``; the stored table is left as it is, and the result
    reads each date from where it is right. Where nothing is damaged, nothing
    is written.
    """
    configure_session(spark)
    logs = read_access_logs(spark, tables_dir)
    stored = metrics.flatten_stored_metrics(read_endpoint_metrics(spark, tables_dir))
    dates = metrics.damaged_dates(stored, logs)
    if not dates:
        return stored
    repaired = _write_and_read(spark, metrics.rebuilt_metrics(logs, dates), repairs_dir)
    return metrics.with_repairs(stored, repaired, dates)
