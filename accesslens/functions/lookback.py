"""Look-back ranges: the period of ``hours`` ending at ``as_of``.

``as_of`` is always explicit (a UTC instant) so that a report can be
repeated; bounds are literals, so Catalyst folds them and pushes the
comparison into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def check_non_negative(name: str, value: int) -> int:
    """Reject a negative count argument (hours, limit) with ``ValueError``."""
    if isinstance(value, bool) or not isinstance(value, int):
        raise ValueError(f"{name} must be an integer, got {value!r}")
    if value < 0:
        raise ValueError(f"{name} must be >= 0, got {value}")
    return value


def to_utc_instant(as_of: dt.datetime | str) -> dt.datetime:
    """Normalise ``as_of`` to an aware UTC datetime.

    Naive datetimes and text without a zone are taken as UTC.
    """
    if isinstance(as_of, str):
        text = as_of.strip().replace(" ", "T", 1)
        if text.endswith("Z"):
            text = text[:-1] + "+00:00"
        as_of = dt.datetime.fromisoformat(text)
    if not isinstance(as_of, dt.datetime):
        raise ValueError(f"as_of must be a datetime or ISO-8601 text, got {as_of!r}")
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.astimezone(dt.timezone.utc)


def lookback_bounds(as_of: dt.datetime | str, hours: int) -> tuple[dt.datetime, dt.datetime]:
    """``(as_of - hours, as_of)`` as aware UTC datetimes."""
    check_non_negative("hours", hours)
    end = to_utc_instant(as_of)
    return end - dt.timedelta(hours=hours), end


def ts_literal(instant: dt.datetime) -> Column:
    """A TIMESTAMP literal for an aware datetime, independent of zones."""
    micros = round(instant.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def in_lookback(ts: Column, as_of: dt.datetime | str, hours: int) -> Column:
    """``as_of - hours <= ts <= as_of``, both ends included."""
    start, end = lookback_bounds(as_of, hours)
    return ts.between(ts_literal(start), ts_literal(end))


def window_inside_lookback(
    window_start: Column, window_end: Column, as_of: dt.datetime | str, hours: int
) -> Column:
    """Windows lying wholly inside the look-back; cut windows are excluded."""
    start, end = lookback_bounds(as_of, hours)
    return (window_start >= ts_literal(start)) & (window_end <= ts_literal(end))


def date_range_filter(event_date: Column, as_of: dt.datetime | str, hours: int) -> Column:
    """Partition filter on a UTC ``event_date`` covering the look-back.

    Only valid on tables whose ``event_date`` is derived from the event time
    by this library; it lets Spark skip whole date partitions.
    """
    start, end = lookback_bounds(as_of, hours)
    return event_date.between(F.lit(start.date()), F.lit(end.date()))
