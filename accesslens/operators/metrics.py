"""Five-minute endpoint metrics and their per-endpoint roll-up.

``endpoint_window_metrics`` is one aggregate on (window, endpoint); it keeps
the sum and count of response times next to the mean, so roll-ups can
weight windows by their traffic. The roll-up reads only the window rows,
which are far fewer than the requests they summarise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions.eventtime import utc_date
from accesslens.functions.lookback import window_inside_lookback
from accesslens.functions.windows import WINDOW_WIDTH, flatten_window, time_window

WINDOW_METRIC_COLUMNS = (
    "window_start",
    "window_end",
    "endpoint",
    "request_count",
    "avg_response_time",
    "total_requests",
    "response_time_sum",
    "response_time_count",
    "event_date",
)


def window_metric_aggregates() -> list:
    """Aggregates of one (window, endpoint) group, in output order."""
    rt = F.col("response_time")
    return [
        F.count(F.lit(1)).alias("request_count"),
        F.sum(rt).alias("response_time_sum"),
        F.count(rt).alias("response_time_count"),
    ]


def finish_window_metrics(grouped: DataFrame) -> DataFrame:
    """Flatten the window and derive the mean, total and ``event_date``."""
    return grouped.select(
        *flatten_window(),
        "endpoint",
        "request_count",
        F.try_divide(F.col("response_time_sum"), F.col("response_time_count")).alias(
            "avg_response_time"
        ),
        F.col("request_count").alias("total_requests"),
        "response_time_sum",
        "response_time_count",
        utc_date(F.col("window.start")).alias("event_date"),
    ).select(*WINDOW_METRIC_COLUMNS)


def endpoint_window_metrics(logs: DataFrame, width: str = WINDOW_WIDTH) -> DataFrame:
    """Request count and response-time totals per (window, endpoint).

    ``request_count`` and ``total_requests`` count rows, repeats included;
    ``response_time_sum`` and ``response_time_count`` cover the non-NULL
    response times (negatives included); the mean is their ratio, NULL when
    the count is 0. A NULL endpoint is a group of its own.
    """
    grouped = logs.groupBy(time_window("timestamp", width).alias("window"), "endpoint").agg(
        *window_metric_aggregates()
    )
    return finish_window_metrics(grouped)


def flatten_stored_metrics(stored: DataFrame) -> DataFrame:
    """Stored metrics (window struct) in the flattened window-metric shape."""
    return stored.select(
        *flatten_window(),
        "endpoint",
        "request_count",
        "avg_response_time",
        "total_requests",
        "response_time_sum",
        "response_time_count",
        "event_date",
    )


def rollup_endpoint_metrics(
    window_rows: DataFrame, as_of: dt.datetime | str, hours: int = 24
) -> DataFrame:
    """Per-endpoint totals over windows lying wholly inside the look-back.

    ``total_requests`` sums ``request_count``; ``avg_response_time`` is the
    unweighted mean of the window means (each window row counts once, as
    published); ``weighted_avg_response_time`` weights by response count.
    Every window row counts, repeated rows included.
    """
    inside = window_rows.where(
        window_inside_lookback(F.col("window_start"), F.col("window_end"), as_of, hours)
    )
    return inside.groupBy("endpoint").agg(
        F.sum("request_count").alias("total_requests"),
        F.avg("avg_response_time").alias("avg_response_time"),
        F.try_divide(F.sum("response_time_sum"), F.sum("response_time_count")).alias(
            "weighted_avg_response_time"
        ),
    )


def write_window_metrics(
    metrics: DataFrame, path: str, mode: str = "errorifexists", max_rows_per_file: int = 5_000_000
) -> None:
    """Write window metrics as Parquet partitioned by ``event_date``.

    Rows are rebalanced by date first, so a date is written by few tasks and
    a busy one is still split; files are cut at ``max_rows_per_file`` rows.
    """
    (
        metrics.hint("rebalance", "event_date")
        .write.mode(mode)
        .option("maxRecordsPerFile", str(max_rows_per_file))
        .partitionBy("event_date")
        .parquet(path)
    )


def reconcile_window_metrics(stored: DataFrame, logs: DataFrame) -> DataFrame:
    """Windows whose stored request count differs from the request log's.

    ``stored`` has the window-metric shape, repeated rows included. Status is
    ``missing`` without stored rows, ``unlogged`` without logged requests,
    else ``different``. Both sides are summed in one grouping, so a NULL
    endpoint needs no special match and nothing is joined.
    """
    keys = ["window_start", "window_end", "endpoint"]
    none = F.lit(0).cast("long")
    kept = stored.select(*keys, F.lit(1).cast("long").alias("stored"), F.col("request_count").alias("counted"), none.alias("logged"))
    seen = endpoint_window_metrics(logs).select(*keys, none.alias("stored"), none.alias("counted"), F.col("request_count").alias("logged"))
    sums = kept.unionByName(seen).groupBy(*keys).agg(
        F.sum("stored").alias("stored_rows"), F.sum("counted").alias("stored_requests"), F.sum("logged").alias("logged_requests")
    )
    status = F.when(F.col("stored_rows") == 0, "missing").when(F.col("logged_requests") == 0, "unlogged").otherwise("different")
    return sums.where("stored_requests != logged_requests").withColumn("status", status)


def damaged_dates(stored: DataFrame, logs: DataFrame) -> list[dt.date]:
    """Dates on which stored metrics and the request log disagree and the log has requests.

    Without logged requests there is nothing to rebuild a date from. The list
    has at most one entry for each day of the log.
    """
    wrong = reconcile_window_metrics(stored, logs).select(utc_date(F.col("window_start")).alias("date")).distinct()
    logged = logs.select(utc_date(F.col("timestamp")).alias("date")).distinct()
    return sorted(row["date"] for row in wrong.join(logged, "date", "left_semi").collect())


def rebuilt_metrics(logs: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Window metrics of some dates, computed anew from the request log."""
    return endpoint_window_metrics(logs.where(utc_date(F.col("timestamp")).isin(dates)))


def with_repairs(stored: DataFrame, repaired: DataFrame, dates: list[dt.date]) -> DataFrame:
    """``stored`` with the rows of ``dates`` replaced by those of ``repaired``.

    A stored row belongs to the date its window starts on; one without a
    window start belongs to none and stays.
    """
    replaced = F.coalesce(utc_date(F.col("window_start")).isin(dates), F.lit(False))
    return stored.where(~replaced).unionByName(repaired.where(F.col("event_date").isin(dates)))
