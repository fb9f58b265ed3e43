"""Alerts for clients that suddenly send far more requests than they usually do.

Each client is judged by itself: a five-minute window is compared with the
client's own windows of the last 24 hours. On a stream, these are kept as state
and forgotten a day after the client's last window.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from accesslens.functions.windows import WATERMARK_DELAY, WINDOW_WIDTH, time_window

DEFAULT_MIN_HISTORY = 12
DEFAULT_FACTOR = 3.0
HISTORY_MICROS = 24 * 3_600_000_000
ALERT_SCHEMA = (
    "window_start TIMESTAMP, window_end TIMESTAMP, ip STRING, request_count BIGINT, history_windows BIGINT, usual_request_count DOUBLE"
)


class History:
    """One client's windows of the last 24 hours, oldest first."""

    def __init__(self, starts: Iterable[int] = (), counts: Iterable[int] = ()):
        self.windows = deque(zip(starts, counts))
        self.total = sum(count for _, count in self.windows)

    def judge(self, start: int, count: int, min_history: int, factor: float) -> tuple[int, float] | None:
        """Number and mean of the windows before this one if it stands out; it then joins them."""
        while self.windows and self.windows[0][0] < start - HISTORY_MICROS:
            self.total -= self.windows.popleft()[1]
        known = len(self.windows)
        alert = known and known >= min_history and count * known >= factor * self.total
        usual = self.total / known if known else 0.0
        self.windows.append((start, count))
        self.total += count
        return (known, usual) if alert else None


class _Watch(StatefulProcessor):
    """Keeps each client's history as state, and forgets it a day after the last window."""

    def __init__(self, min_history: int, factor: float):
        self.min_history, self.factor = min_history, factor

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.history = handle.getValueState("history", "starts array<long>, counts array<long>")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        history = History(*self.history.get()) if self.history.exists() else History()
        alerts = []
        for start, end, count in sorted(row for batch in rows for row in zip(batch["start"], batch["end"], batch["request_count"])):
            if found := history.judge(int(start), int(count), self.min_history, self.factor):
                alerts.append((start, end, key[0], count, *found))
        starts, counts = zip(*history.windows)
        self.history.update((list(starts), list(counts)))
        self.handle.registerTimer(max((starts[-1] + HISTORY_MICROS) // 1000, timerValues.getCurrentWatermarkInMs()) + 1)
        yield pd.DataFrame(alerts, columns=["start", "end", "ip", "request_count", "history_windows", "usual_request_count"])

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self.history.exists() and (self.history.get()[0][-1] + HISTORY_MICROS) // 1000 < timerValues.getCurrentWatermarkInMs():
            self.history.clear()
        return iter(())

    def close(self) -> None:
        pass


def client_drift_alerts(curated: DataFrame, min_history: int = DEFAULT_MIN_HISTORY, factor: float = DEFAULT_FACTOR) -> DataFrame:
    """Alerts of a stream of curated rows, each once, after its window has closed.

    A window is reported if the client has at least ``min_history`` windows
    in the 24 hours before it and sent at least ``factor`` times their mean
    number of requests. Windows without requests do not count. A NULL ``ip``
    is one client. The query needs the RocksDB state store.
    """
    counts = (
        curated.withWatermark("timestamp", WATERMARK_DELAY)
        .groupBy(time_window("timestamp", WINDOW_WIDTH).alias("window"), "ip")
        .agg(F.count(F.lit(1)).alias("request_count"))
        .select("ip", F.unix_micros("window.start").alias("start"), F.unix_micros("window.end").alias("end"), "request_count", F.window_time("window").alias("time"))
    )

    found = counts.groupBy("ip").transformWithStateInPandas(
        _Watch(min_history, factor),
        "start long, end long, ip string, request_count long, history_windows long, usual_request_count double",
        "append",
        "eventTime",
    )
    times = [F.timestamp_micros("start").alias("window_start"), F.timestamp_micros("end").alias("window_end")]
    return found.select(*times, "ip", "request_count", "history_windows", "usual_request_count")
