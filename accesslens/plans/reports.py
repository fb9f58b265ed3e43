"""Traffic reports run over a folder of log tables.

Each job takes the session and the folder holding the tables, reads what it
needs with declared schemas and returns a lazy DataFrame. ``as_of``
defaults to the newest event time in the request log, so that a report
without arguments describes the last ``hours`` of recorded traffic and can
be repeated; pass an explicit instant for any other period.

``skip_dates=True`` lets a look-back skip whole ``event_date`` partitions.
Use it for tables this library wrote, where ``event_date`` is the UTC date
of the event time; other tables may disagree and lose rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from accesslens.operators import changepoints, incidents, summaries, traffic, visits
from accesslens.session import configure_session, scratch_path
from accesslens.sources.tables import path_exists, read_access_logs


def resolve_as_of(logs: DataFrame, as_of: dt.datetime | str | None) -> dt.datetime | str:
    """``as_of`` as given, else the newest event time, else the current time."""
    if as_of is not None:
        return as_of
    latest = traffic.latest_event_time(logs)
    return latest if latest is not None else dt.datetime.now(dt.timezone.utc)


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure_session(spark)
    return read_access_logs(spark, tables_dir)


def _lookback(spark: SparkSession, tables_dir: str, as_of, hours: int, skip_dates: bool):
    """The request log to look back over, and the instant the period ends."""
    logs = _logs(spark, tables_dir)
    as_of = resolve_as_of(logs, as_of)
    return (traffic.restrict_to_dates(logs, as_of, hours) if skip_dates else logs), as_of


def lookback_logs_report(
    spark: SparkSession, tables_dir: str, as_of=None, hours: int = 24, skip_dates: bool = False
) -> DataFrame:
    """Request-log rows of the look-back period, all columns unchanged."""
    logs, as_of = _lookback(spark, tables_dir, as_of, hours, skip_dates)
    return traffic.lookback_logs(logs, as_of, hours)


def top_ips_report(
    spark: SparkSession, tables_dir: str, as_of=None, hours: int = 24, limit: int = 10, skip_dates: bool = False
) -> DataFrame:
    """The busiest clients of the look-back, most requests first."""
    logs, as_of = _lookback(spark, tables_dir, as_of, hours, skip_dates)
    return traffic.top_ips(logs, as_of, hours, limit)


def top_ips_per_day_report(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """The busiest clients of every UTC day in the log."""
    return traffic.top_ips_per_day(_logs(spark, tables_dir), limit)


def ip_metrics_report(
    spark: SparkSession, tables_dir: str, ip: str | None = None, as_of=None, hours: int = 24, skip_dates: bool = False
) -> DataFrame:
    """One client's look-back summary; without ``ip``, the busiest client's."""
    logs, as_of = _lookback(spark, tables_dir, as_of, hours, skip_dates)
    if ip is None:
        ip = traffic.busiest_ip(logs, as_of, hours) or ""
    return traffic.ip_metrics(logs, ip, as_of, hours)


def ip_metrics_all_ips_report(
    spark: SparkSession, tables_dir: str, as_of=None, hours: int = 24, skip_dates: bool = False
) -> DataFrame:
    """The look-back summary of every active client."""
    logs, as_of = _lookback(spark, tables_dir, as_of, hours, skip_dates)
    return traffic.ip_metrics_all_ips(logs, as_of, hours)


def response_time_stats_report(
    spark: SparkSession, tables_dir: str, as_of=None, hours: int = 24, skip_dates: bool = False
) -> DataFrame:
    """Response-time min, max, mean and standard deviation of the look-back."""
    logs, as_of = _lookback(spark, tables_dir, as_of, hours, skip_dates)
    return traffic.response_time_stats(logs, as_of, hours)


def response_time_stats_by_endpoint_report(
    spark: SparkSession, tables_dir: str, as_of=None, hours: int = 24, skip_dates: bool = False
) -> DataFrame:
    """Response-time statistics per endpoint over the look-back."""
    logs, as_of = _lookback(spark, tables_dir, as_of, hours, skip_dates)
    return traffic.response_time_stats_by_endpoint(logs, as_of, hours)


def ip_window_activity_report(
    spark: SparkSession, tables_dir: str, ip: str | None = None, as_of=None, hours: int = 24, skip_dates: bool = False
) -> DataFrame:
    """One client's five-minute activity; without ``ip``, the busiest client's."""
    logs, as_of = _lookback(spark, tables_dir, as_of, hours, skip_dates)
    if ip is None:
        ip = traffic.busiest_ip(logs, as_of, hours) or ""
    return traffic.ip_window_activity(logs, ip, as_of, hours)


def failed_signin_bursts_report(
    spark: SparkSession, tables_dir: str, min_failures: int = traffic.DEFAULT_BURST_SIZE
) -> DataFrame:
    """Client windows of the whole log with many refused (401/429) requests."""
    return traffic.failed_signin_bursts(_logs(spark, tables_dir), min_failures)


def status_classes_by_endpoint_report(
    spark: SparkSession, tables_dir: str, as_of=None, hours: int = 24, skip_dates: bool = False
) -> DataFrame:
    """Status-class counts and 5xx rate per endpoint over the look-back."""
    logs, as_of = _lookback(spark, tables_dir, as_of, hours, skip_dates)
    return traffic.status_classes_by_endpoint(logs, as_of, hours)


def bytes_sent_by_endpoint_report(
    spark: SparkSession, tables_dir: str, as_of=None, hours: int = 24, skip_dates: bool = False
) -> DataFrame:
    """Response volume per endpoint over the look-back."""
    logs, as_of = _lookback(spark, tables_dir, as_of, hours, skip_dates)
    return traffic.bytes_sent_by_endpoint(logs, as_of, hours)


def client_sessions_report(
    spark: SparkSession, tables_dir: str, gap_minutes: int = visits.DEFAULT_GAP_MINUTES
) -> DataFrame:
    """Every client's visits, split where it paused for more than ``gap_minutes``."""
    return visits.client_sessions(_logs(spark, tables_dir), gap_minutes)


def common_page_paths_report(
    spark: SparkSession, tables_dir: str, min_support: float = visits.DEFAULT_MIN_SUPPORT, gap_minutes: int = visits.DEFAULT_GAP_MINUTES
) -> DataFrame:
    """Page sequences that at least a share ``min_support`` of all visits follow."""
    return visits.common_page_paths(_logs(spark, tables_dir), min_support, gap_minutes)


def endpoint_incidents_report(
    spark: SparkSession,
    tables_dir: str,
    min_requests: int = incidents.DEFAULT_MIN_REQUESTS,
    failure_share: float = incidents.DEFAULT_FAILURE_SHARE,
) -> DataFrame:
    """Periods in which an endpoint mostly failed, with the clients hit and what else failed then."""
    return incidents.endpoint_incidents(_logs(spark, tables_dir), min_requests, failure_share)


def latency_change_points_report(
    spark: SparkSession, tables_dir: str, min_hours: int = changepoints.DEFAULT_MIN_HOURS, penalty: float = changepoints.DEFAULT_PENALTY
) -> DataFrame:
    """When endpoints became lastingly slower or faster."""
    return changepoints.latency_change_points(_logs(spark, tables_dir), min_hours, penalty)


def traffic_any_period_report(
    spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None, summaries_dir: str | None = None
) -> DataFrame:
    """Traffic per endpoint of any period of whole hours, from stored hourly summaries.

    The summaries are written to ``summaries_dir`` unless an earlier run has
    done so; from then on no period reads the log. The period defaults to the
    24 hours up to the end of the last hour with traffic.
    """
    configure_session(spark)
    summaries_dir = summaries_dir or scratch_path(spark, "hourly-traffic")
    if not path_exists(spark, f"{summaries_dir}/_SUCCESS"):
        found = summaries.hourly_summaries(_logs(spark, tables_dir))
        found.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(summaries_dir)
    stored = spark.read.parquet(summaries_dir)
    last = summaries.whole_hour(end) if end else summaries.latest_hour_end(stored) or dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return summaries.traffic_in_period(stored, start or last - dt.timedelta(hours=24), last)
