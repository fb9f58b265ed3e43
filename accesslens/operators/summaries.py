"""Hourly traffic summaries that answer any period without reading the log again.

A summary row holds a request count and two sketches: one of the clients
(HyperLogLog) and one of the response times (KLL quantiles). Sketches of
several hours merge into that of the whole period with the same error bound,
so distinct clients and percentiles stay right however long the period is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions.eventtime import utc_date
from accesslens.functions.lookback import to_utc_instant, ts_literal

#: Sizes of the sketches: distinct counts within 1 % and ranks within 0.5 % in nearly all cases.
CLIENT_SKETCH_BITS = 14
QUANTILE_SKETCH_SIZE = 800
_HOUR = dt.timedelta(hours=1)


def hourly_summaries(logs: DataFrame) -> DataFrame:
    """``hour_start, endpoint, requests, clients, response_times, timed_requests, event_date`` per UTC hour and endpoint.

    A NULL endpoint is an endpoint of its own. NULL addresses and response
    times are counted only in ``requests``.
    """
    hour = F.timestamp_micros(F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000)) * F.lit(3_600_000_000))
    sums = logs.groupBy(hour.alias("hour_start"), "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.hll_sketch_agg("ip", F.lit(CLIENT_SKETCH_BITS)).alias("clients"),
        F.kll_sketch_agg_double("response_time", QUANTILE_SKETCH_SIZE).alias("response_times"),
        F.count("response_time").alias("timed_requests"),
    )
    return sums.withColumn("event_date", utc_date(F.col("hour_start")))


def whole_hour(instant: dt.datetime | str) -> dt.datetime:
    """``instant`` in UTC; ``ValueError`` if it is not at the start of an hour."""
    instant = to_utc_instant(instant)
    if instant.minute or instant.second or instant.microsecond:
        raise ValueError(f"summaries cover whole UTC hours, got {instant}")
    return instant


def latest_hour_end(summaries: DataFrame) -> dt.datetime | None:
    """The end of the last hour that has a summary."""
    micros = summaries.agg(F.unix_micros(F.max("hour_start"))).first()[0]
    return None if micros is None else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros) + _HOUR


def traffic_in_period(summaries: DataFrame, start: dt.datetime | str, end: dt.datetime | str) -> DataFrame:
    """Per endpoint, requests, distinct clients and response-time percentiles of ``start <= time < end``.

    Both ends are whole UTC hours. Requests are exact; distinct clients and
    the ranks of the percentiles are within the error of the sketches.
    Percentiles are response times that occurred, NULL where none was recorded.
    """
    start, end = whole_hour(start), whole_hour(end)
    inside = (F.col("hour_start") >= ts_literal(start)) & (F.col("hour_start") < ts_literal(end))
    dates = F.col("event_date").between(F.lit(start.date()), F.lit(end.date()))
    merged = summaries.where(inside & dates).groupBy("endpoint").agg(
        F.sum("requests").alias("requests"),
        F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("distinct_clients"),
        F.kll_merge_agg_double("response_times", QUANTILE_SKETCH_SIZE).alias("sketch"),
        F.sum("timed_requests").alias("timed"),
    )
    ranks = {"median_response_time": 0.5, "p95_response_time": 0.95, "p99_response_time": 0.99}
    values = [F.when(F.col("timed") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(rank))).alias(name) for name, rank in ranks.items()]
    return merged.select("endpoint", "requests", "distinct_clients", *values)
