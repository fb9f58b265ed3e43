"""Look-back traffic reports over the curated request log.

Each report is one declarative plan: a range filter on event time (pushed
into the Parquet scan), then a hash aggregate. Spark runs the aggregate in
two phases, a partial aggregate per input task and a final one after the
shuffle, so a client or endpoint holding a large share of all rows costs
one pre-aggregated row per task in the shuffle, not all of its rows.

Grouping keys are exact text: case, surrounding spaces and query strings
all matter, and a NULL key is a group of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.lookback import check_non_negative, date_range_filter, in_lookback
from accesslens.functions.windows import flatten_window, time_window

CURATED_COLUMNS = (
    "timestamp",
    "ip",
    "endpoint",
    "user_agent",
    "status_code",
    "response_time",
    "bytes_sent",
    "event_date",
)


def lookback_logs(logs: DataFrame, as_of: dt.datetime | str, hours: int = 24) -> DataFrame:
    """Rows whose event time lies in ``[as_of - hours, as_of]``, unchanged."""
    return logs.where(in_lookback(F.col("timestamp"), as_of, hours)).select(*CURATED_COLUMNS)


def restrict_to_dates(logs: DataFrame, as_of: dt.datetime | str, hours: int = 24) -> DataFrame:
    """Skip ``event_date`` partitions outside the look-back.

    Only for curated tables whose ``event_date`` is the UTC date of the event
    time, as this library writes them; combine with any report, e.g.
    ``top_ips(restrict_to_dates(logs, as_of, h), as_of, h)``.
    """
    return logs.where(date_range_filter(F.col("event_date"), as_of, hours))


def latest_event_time(logs: DataFrame) -> dt.datetime | None:
    """The newest event time in ``logs`` as an aware UTC datetime.

    A single aggregate that returns one value to the driver.
    """
    micros = logs.agg(F.unix_micros(F.max("timestamp")).alias("m")).first()["m"]
    if micros is None:
        return None
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return epoch + dt.timedelta(microseconds=micros)


def _rate(numerator: Column, denominator: Column) -> Column:
    """``100 * numerator / denominator``; NULL when the denominator is 0."""
    return F.try_divide(numerator * F.lit(100.0), denominator)


def _client_measures() -> list[Column]:
    total = F.count(F.lit(1))
    with_status = F.count("status_code")
    http_ok = F.count(F.when(F.col("status_code").between(200, 399), F.lit(1)))
    return [
        total.alias("total_requests"),
        F.avg("response_time").alias("avg_response_time"),
        _rate(with_status, total).alias("success_rate"),
        _rate(http_ok, total).alias("http_success_rate"),
    ]


def ip_metrics(
    logs: DataFrame, ip: str, as_of: dt.datetime | str, hours: int = 24
) -> DataFrame:
    """One row summarising one client's requests over the look-back.

    ``success_rate`` is the share of requests that carry any status code;
    ``http_success_rate`` the share with a 2xx or 3xx status. A client with
    no requests gives a count of 0 and NULL measures.
    """
    if ip is None:
        raise ValueError("ip is required")
    matched = logs.where(in_lookback(F.col("timestamp"), as_of, hours) & (F.col("ip") == F.lit(ip)))
    summary = matched.agg(*_client_measures())
    return summary.select(
        F.lit(ip).alias("ip"),
        "total_requests",
        "avg_response_time",
        "success_rate",
        "http_success_rate",
    )


def ip_metrics_all_ips(logs: DataFrame, as_of: dt.datetime | str, hours: int = 24) -> DataFrame:
    """The per-client summary of ``ip_metrics`` for every active client."""
    in_range = logs.where(in_lookback(F.col("timestamp"), as_of, hours))
    return in_range.groupBy("ip").agg(*_client_measures())


# Parts of a day's clients that are ranked apart before the day is.
_DAY_SLICES = 64


def _busiest_order() -> list[Column]:
    # Most requests first; ties by ip in code-point order, NULL first.
    return [F.col("request_count").desc(), F.col("ip").asc_nulls_first()]


def top_ips(
    logs: DataFrame, as_of: dt.datetime | str, hours: int = 24, limit: int = 10
) -> DataFrame:
    """The ``limit`` busiest clients of the look-back, ranked from 1.

    ``orderBy`` followed by ``limit`` plans as a top-k
    (``TakeOrderedAndProject``): each task keeps its own best ``limit``
    groups, so no full sort of all clients happens.
    """
    check_non_negative("limit", limit)
    in_range = logs.where(in_lookback(F.col("timestamp"), as_of, hours))
    counts = in_range.groupBy("ip").agg(F.count(F.lit(1)).alias("request_count"))
    best = counts.orderBy(*_busiest_order()).limit(limit)
    # At most ``limit`` rows reach this window, so one partition is fine.
    rank = F.row_number().over(Window.orderBy(*_busiest_order())).cast("int")
    return best.select(rank.alias("rank"), "ip", "request_count")


def top_ips_per_day(logs: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` busiest clients of each UTC day, ranked within the day.

    Clients are first ranked within slices of a day, so that no task sees
    all clients of a day and at most ``limit`` of each slice reach the final
    ranking, however large ``limit`` is.
    """
    check_non_negative("limit", limit)
    counts = logs.groupBy("event_date", "ip").agg(F.count(F.lit(1)).alias("request_count"))
    sliced = counts.withColumn("_slice", F.pmod(F.xxhash64("ip"), F.lit(_DAY_SLICES)))
    by_slice = Window.partitionBy("event_date", "_slice").orderBy(*_busiest_order())
    best = sliced.withColumn("_place", F.row_number().over(by_slice)).where(F.col("_place") <= limit)
    by_day = Window.partitionBy("event_date").orderBy(*_busiest_order())
    ranked = best.withColumn("rank", F.row_number().over(by_day).cast("int"))
    return ranked.where(F.col("rank") <= limit).select("event_date", "rank", "ip", "request_count")


def _response_time_measures() -> list[Column]:
    rt = F.col("response_time")
    return [
        F.min(rt).alias("min_response_time"),
        F.max(rt).alias("max_response_time"),
        F.avg(rt).alias("avg_response_time"),
        F.stddev_samp(rt).alias("stddev_response_time"),
    ]


def response_time_stats(logs: DataFrame, as_of: dt.datetime | str, hours: int = 24) -> DataFrame:
    """One row: min, max, mean and sample standard deviation of response time."""
    in_range = logs.where(in_lookback(F.col("timestamp"), as_of, hours))
    return in_range.agg(*_response_time_measures())


def response_time_stats_by_endpoint(
    logs: DataFrame, as_of: dt.datetime | str, hours: int = 24
) -> DataFrame:
    """Response-time statistics and request count per endpoint."""
    in_range = logs.where(in_lookback(F.col("timestamp"), as_of, hours))
    stats = in_range.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"), *_response_time_measures()
    )
    return stats.select(
        "endpoint",
        "requests",
        "min_response_time",
        "max_response_time",
        "avg_response_time",
        "stddev_response_time",
    )


def ip_window_activity(
    logs: DataFrame, ip: str, as_of: dt.datetime | str, hours: int = 24
) -> DataFrame:
    """One client's look-back activity as five-minute windows.

    Windows cut by the range ends count only their rows inside the range.
    """
    if ip is None:
        raise ValueError("ip is required")
    matched = logs.where(in_lookback(F.col("timestamp"), as_of, hours) & (F.col("ip") == F.lit(ip)))
    per_window = matched.groupBy(time_window("timestamp").alias("window")).agg(
        F.count(F.lit(1)).alias("request_count"),
        F.avg("response_time").alias("avg_response_time"),
    )
    return per_window.select(*flatten_window(), "request_count", "avg_response_time")


def busiest_ip(logs: DataFrame, as_of: dt.datetime | str, hours: int = 24) -> str | None:
    """The non-NULL client with the most requests in the look-back, if any."""
    active = logs.where(F.col("ip").isNotNull())
    row = top_ips(active, as_of, hours, limit=1).first()
    return None if row is None else row["ip"]


# Statuses that mark a refused sign-in: unauthorised, and too many requests.
FAILED_SIGNIN_STATUSES = (401, 429)
DEFAULT_BURST_SIZE = 10


def failed_signin_bursts(logs: DataFrame, min_failures: int = DEFAULT_BURST_SIZE) -> DataFrame:
    """Client windows with at least ``min_failures`` refused requests.

    Counts, per (five-minute window, client), the requests answered 401 or
    429 next to all requests, and keeps windows reaching ``min_failures``:
    the signature of password guessing or a misbehaving client.
    """
    check_non_negative("min_failures", min_failures)
    refused = F.col("status_code").isin(*FAILED_SIGNIN_STATUSES)
    per_window = logs.groupBy(time_window("timestamp").alias("window"), "ip").agg(
        F.count(F.when(refused, F.lit(1))).alias("failed_requests"),
        F.count(F.lit(1)).alias("requests"),
    )
    return per_window.where(F.col("failed_requests") >= min_failures).select(
        *flatten_window(), "ip", "failed_requests", "requests"
    )


def status_classes_by_endpoint(
    logs: DataFrame, as_of: dt.datetime | str, hours: int = 24
) -> DataFrame:
    """Requests per status class (2xx to 5xx) and error rate per endpoint.

    ``error_rate`` is the percentage of requests answered 5xx; requests
    without a status count in ``requests`` only.
    """
    in_range = logs.where(in_lookback(F.col("timestamp"), as_of, hours))
    status = F.col("status_code")

    def in_class(lo: int) -> Column:
        return F.count(F.when(status.between(lo, lo + 99), F.lit(1)))

    counts = in_range.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        in_class(200).alias("status_2xx"),
        in_class(300).alias("status_3xx"),
        in_class(400).alias("status_4xx"),
        in_class(500).alias("status_5xx"),
    )
    return counts.withColumn("error_rate", _rate(F.col("status_5xx"), F.col("requests")))


def bytes_sent_by_endpoint(logs: DataFrame, as_of: dt.datetime | str, hours: int = 24) -> DataFrame:
    """Response volume per endpoint over the look-back.

    ``requests`` counts rows; ``bytes_sent``, ``avg_bytes_sent`` and
    ``max_bytes_sent`` cover the rows with a known size.
    """
    in_range = logs.where(in_lookback(F.col("timestamp"), as_of, hours))
    return in_range.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.col("bytes_sent").cast("bigint")).alias("bytes_sent"),
        F.avg("bytes_sent").alias("avg_bytes_sent"),
        F.max("bytes_sent").alias("max_bytes_sent"),
    )
