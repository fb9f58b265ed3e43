"""Synthetic access-log records for load and pipeline tests.

Paths, clients, statuses and the ranges of sizes and times come from a
request log that the caller supplies (``value_pools``).

Every random draw is a hash of ``(seed, field, row id)``, so a row's values
depend only on its id: the output is the same however Spark partitions the
ids, and any slice can be regenerated on its own. Rows come from
``spark.range`` in batch and from the ``rate`` source when streaming.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions.lookback import to_utc_instant, ts_literal
from accesslens.functions.eventtime import utc_date
from accesslens.operators.ingest import encode_logs

_FREQUENT = ("endpoint", "user_agent", "status_code")


@dataclass(frozen=True)
class ValuePools:
    """What synthetic rows draw from: frequent values, and ranges of sizes and times."""

    endpoint: tuple[str, ...]
    user_agent: tuple[str, ...]
    status_code: tuple[int, ...]
    response_ms: tuple[int, int]
    bytes_sent: tuple[int, int]


def value_pools(logs: DataFrame, most: int = 50) -> ValuePools:
    """The ``most`` frequent values of a request log, and the middle 90 % of its sizes and times."""
    pools = {}
    for name in _FREQUENT:
        counts = logs.where(F.col(name).isNotNull()).groupBy(name).count()
        pools[name] = tuple(r[0] for r in counts.orderBy(F.desc("count"), name).limit(most).collect())
    measured = logs.where("response_time >= 0 and bytes_sent >= 0")
    quantiles = measured.agg(
        F.percentile_approx(F.col("response_time") * 1000, [0.05, 0.95]), F.percentile_approx("bytes_sent", [0.05, 0.95])
    ).first()
    if not all(pools.values()) or None in quantiles:
        raise ValueError("the request log has no values to draw from")
    return ValuePools(**pools, response_ms=tuple(map(int, quantiles[0])), bytes_sent=tuple(map(int, quantiles[1])))


def draw(seed: int, field: str, row_id: Column) -> Column:
    """A uniform 32-bit draw from the md5 of ``seed:field:id``."""
    key = F.concat_ws(":", F.lit(str(seed)), F.lit(field), row_id.cast("string"))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")


def uniform_int(seed: int, field: str, row_id: Column, lo: int, hi: int) -> Column:
    """An integer in ``[lo, hi]`` for each row."""
    return F.lit(lo) + F.pmod(draw(seed, field, row_id), F.lit(hi - lo + 1))


def pick(seed: int, field: str, row_id: Column, values) -> Column:
    """One of ``values``, uniformly, for each row."""
    index = uniform_int(seed, field, row_id, 1, len(values))
    return F.element_at(F.array(*[F.lit(v) for v in values]), index.cast("int"))


def synthetic_ip(seed: int, row_id: Column) -> Column:
    octets = [uniform_int(seed, "ip0", row_id, 1, 255)] + [
        uniform_int(seed, f"ip{i}", row_id, 0, 255) for i in (1, 2, 3)
    ]
    return F.concat_ws(".", *[o.cast("string") for o in octets])


def synthetic_columns(seed: int, row_id: Column, event_time: Column, values: ValuePools) -> list[Column]:
    """The seven log fields of synthetic row ``row_id`` at ``event_time``."""
    return [
        event_time.alias("timestamp"),
        synthetic_ip(seed, row_id).alias("ip"),
        pick(seed, "endpoint", row_id, values.endpoint).alias("endpoint"),
        pick(seed, "user_agent", row_id, values.user_agent).alias("user_agent"),
        pick(seed, "status_code", row_id, values.status_code).cast("int").alias("status_code"),
        (uniform_int(seed, "response_time", row_id, *values.response_ms) / F.lit(1000.0)).alias(
            "response_time"
        ),
        uniform_int(seed, "bytes_sent", row_id, *values.bytes_sent).cast("int").alias("bytes_sent"),
    ]


def synthetic_logs(
    spark: SparkSession,
    n: int,
    values: ValuePools,
    seed: int = 42,
    start: dt.datetime | str = "2024-01-01T00:00:00Z",
    interval_ms: int = 1000,
    num_partitions: int | None = None,
) -> DataFrame:
    """``n`` synthetic curated log rows; row ``i`` happens at ``start + i * interval``."""
    ids = spark.range(0, n, numPartitions=num_partitions)
    base = ts_literal(to_utc_instant(start))
    event_time = F.timestamp_micros(
        F.unix_micros(base) + F.col("id") * F.lit(interval_ms * 1000)
    )
    rows = ids.select(*synthetic_columns(seed, F.col("id"), event_time, values))
    return rows.withColumn("event_date", utc_date(F.col("timestamp")))


def synthetic_log_stream(
    spark: SparkSession, rows_per_second: int, values: ValuePools, seed: int = 42, num_partitions: int | None = None
) -> DataFrame:
    """An endless stream of synthetic rows at ``rows_per_second``, stamped now."""
    reader = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second))
    if num_partitions:
        reader = reader.option("numPartitions", str(num_partitions))
    rate = reader.load()
    return rate.select(*synthetic_columns(seed, F.col("value"), F.col("timestamp"), values))


def synthetic_messages(rows: DataFrame) -> DataFrame:
    """Synthetic rows as keyless JSON messages, as a producer would publish them."""
    return encode_logs(rows)
