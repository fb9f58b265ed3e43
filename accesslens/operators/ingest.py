"""Ingest: topic messages to raw log rows, raw rows to the curated log.

All steps are row-wise projections and filters, so they run in the scan's
tasks with no shuffle, and work unchanged on a streaming DataFrame.

* ``parse_messages``: one row per message, the seven log fields read from
  the JSON payload, malformed payloads kept as text.
* ``quarantine_messages``: only the malformed messages, with the reason.
* ``curate_raw_logs``: typed UTC event time and ``event_date``; rows whose
  time text does not parse are dropped.
* ``encode_logs``: curated rows back to keyless UTF-8 JSON messages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions import payload
from accesslens.functions.eventtime import parse_event_time, utc_date
from accesslens.schemas import LOG_FIELDS


def observed(df: DataFrame, step: str, *metrics) -> DataFrame:
    """Record row counts of a step as named observed metrics.

    The metrics appear in the query's progress (streaming) or through a
    query listener (batch) under ``<step>_<id>``. Spark does not push
    filters below an observation, so a filter applied after it reads the
    columns computed above instead of re-deriving them inside the scan.
    """
    name = f"{step}_{uuid.uuid4().hex[:8]}"
    return df.observe(name, F.count(F.lit(1)).alias("rows"), *metrics)


def parse_messages(messages: DataFrame, keep_position: bool = True) -> DataFrame:
    """Parse each message's payload into the seven log fields.

    With ``keep_position`` the result starts with the message's ``partition``
    and ``offset`` and ends with ``corrupt_record``: the payload text when it
    is malformed, else NULL. Without it, only the seven fields are returned,
    which is the raw-log table's shape.
    """
    if not keep_position:
        return payload.with_log_fields(messages).select(*payload.log_field_columns())
    return check_messages(messages).drop("reason")


def check_messages(messages: DataFrame) -> DataFrame:
    """Position, the seven fields, ``corrupt_record`` and ``reason`` of every message.

    ``reason`` is ``not_json_object`` when the payload is not a JSON object
    and ``bad_field`` when a present, non-null field holds a value its type
    rejects; ``corrupt_record`` is then the payload text. Both are NULL for
    other messages, NULL and empty payloads among them.
    """
    parsed = payload.with_log_fields(messages, reason=True)
    corrupt = F.when(F.col("malformed_reason").isNotNull(), F.col("payload_text"))
    flagged = parsed.select(
        "partition",
        "offset",
        *payload.log_field_columns(),
        corrupt.alias("corrupt_record"),
        F.col("malformed_reason").alias("reason"),
    )
    return observed(flagged, "payload_checks", F.count("reason").alias("malformed"))


def quarantined(checked: DataFrame) -> DataFrame:
    """The malformed ones of ``check_messages``: position, payload text and reason."""
    malformed = checked.where(F.col("reason").isNotNull())
    return malformed.select("partition", "offset", F.col("corrupt_record").alias("value"), "reason")


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Malformed messages only: position, payload text and the reason."""
    return quarantined(check_messages(messages))


def curate_raw_logs(raw: DataFrame) -> DataFrame:
    """Curated log rows from raw rows whose event-time text parses.

    Other columns are copied unchanged, NULLs included; repeated rows stay
    repeated. ``event_date`` is the UTC date of the event time.
    """
    ts = parse_event_time(F.col("timestamp"))
    typed = raw.select(ts.alias("timestamp"), *[F.col(c) for c in LOG_FIELDS[1:]])
    checked = observed(typed, "event_time_checks", F.count("timestamp").alias("with_time"))
    kept = checked.where(F.col("timestamp").isNotNull())
    return kept.withColumn("event_date", utc_date(F.col("timestamp")))


def curate_messages(messages: DataFrame) -> DataFrame:
    """Parse and curate topic messages in one pass.

    Event time comes from the payload, never from the broker timestamp; a
    payload repeated at another offset gives a repeated row.
    """
    return curate_raw_logs(parse_messages(messages, keep_position=False))


def without_retries(messages: DataFrame, within_minutes: int = 1, lag_minutes: int = 10) -> DataFrame:
    """A message stream in which a payload sent again soon after lands once.

    Messages are the same if their values are equal byte for byte, whatever
    their partition. A copy that arrives within ``within_minutes`` of broker
    time after the first is left out; later ones may be. A payload's digest is
    remembered for ``within_minutes + lag_minutes``, and partitions of the
    topic may run up to that far apart without losing a message. Messages
    without a payload are left out.
    """
    if within_minutes < 1 or lag_minutes < 0:
        raise ValueError("within_minutes must be at least 1 and lag_minutes at least 0")
    known = messages.where(F.length("value") > 0).withColumn("_digest", F.sha2("value", 256))
    return known.withWatermark("timestamp", f"{within_minutes + lag_minutes} minutes").dropDuplicatesWithinWatermark(["_digest"]).drop("_digest")


# Text form of event time in published messages: UTC with six fraction digits.
MESSAGE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def encode_logs(logs: DataFrame) -> DataFrame:
    """Curated rows as keyless messages: ``key`` NULL, ``value`` UTF-8 JSON.

    The JSON object holds the seven log fields under their column names;
    ``event_date`` is left out, NULL fields are omitted, and the event time
    is written in UTC with microseconds, so parsing and curating a message
    gives back the row it came from.
    """
    record = F.struct(*[F.col(c) for c in LOG_FIELDS])
    options = {"timestampFormat": MESSAGE_TIME_FORMAT, "timeZone": "UTC"}
    value = F.to_json(record, options).cast("binary")
    return logs.select(F.lit(None).cast("binary").alias("key"), value.alias("value"))


def ingest_delays(messages: DataFrame, late_after_seconds: int = 60) -> DataFrame:
    """Per UTC hour of broker time, how long after the event messages arrived.

    Delays are in seconds, negative where a client's clock runs ahead;
    messages without a usable event time only count as ``undated_messages``.
    The median and 99th percentile come from mergeable sketches whose rank
    is off by at most a ten-thousandth of the hour's messages.
    """
    event = parse_event_time(F.col("field_timestamp"))
    delays = payload.with_log_fields(messages).select(
        F.timestamp_micros(F.floor(F.unix_micros("timestamp") / 3_600_000_000) * 3_600_000_000).alias("hour_start"),
        (F.unix_micros("timestamp") - F.unix_micros(event)).alias("micros"),
    )
    late = F.col("micros") > F.lit(late_after_seconds * 1_000_000)
    hours = delays.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("micros").isNull()).alias("undated_messages"),
        F.count_if(late).alias("late_messages"),
        F.percentile_approx("micros", [0.5, 0.99], 10_000).alias("ranks"),
        F.max("micros").alias("most"),
    )
    seconds = {"median_delay": F.col("ranks")[0], "p99_delay": F.col("ranks")[1], "max_delay": F.col("most")}
    return hours.select(
        "hour_start", "messages", "undated_messages", "late_messages", *((c / 1_000_000).alias(n) for n, c in seconds.items())
    )
