"""Epoch-aligned tumbling windows over event time.

Windows are ``[start, start + width)``, aligned to 1970-01-01 00:00 UTC.
Spark's ``window`` function does the bucketing; it is the same expression in
batch and in Structured Streaming, where it also keys the state store.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_WIDTH = "5 minutes"
WATERMARK_DELAY = "1 minute"


def time_window(ts: Column | str, width: str = WINDOW_WIDTH) -> Column:
    """The tumbling window holding ``ts``, as a ``struct<start, end>``."""
    return F.window(ts, width)


def flatten_window(column: str = "window") -> list[Column]:
    """``window_start`` and ``window_end`` columns from a window struct."""
    return [
        F.col(f"{column}.start").alias("window_start"),
        F.col(f"{column}.end").alias("window_end"),
    ]
