"""Repairing stored metrics, and streams that remember: retries and client histories."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from accesslens.operators import ingest, metrics
from accesslens.operators.drift import History
from accesslens.plans import metrics_jobs, stream_jobs
from accesslens.schemas import MESSAGE_SCHEMA
from accesslens.sources.tables import read_access_logs, read_endpoint_metrics
from helpers import ts


def test_repair_writes_only_damaged_dates_and_leaves_nothing_to_repair(spark, odd_dir, scratch):
    logs = read_access_logs(spark, odd_dir)
    stored = metrics.flatten_stored_metrics(read_endpoint_metrics(spark, odd_dir))
    days = [r[0] for r in logs.select(F.to_date("timestamp")).distinct().collect()]
    right = metrics.endpoint_window_metrics(logs)
    damaged = sorted(days)[3:5]
    # Right metrics but for two days: one lacks its rows, the other has them twice.
    broken = right.where(F.col("event_date") != damaged[0]).unionByName(right.where(F.col("event_date") == damaged[1]))
    assert metrics.damaged_dates(broken, logs) == damaged
    assert set(metrics.damaged_dates(stored, logs)) <= set(days)

    repaired = metrics_jobs.repair_endpoint_metrics_job(spark, odd_dir, f"{scratch}/repairs")
    written = {name.split("=")[1] for name in os.listdir(f"{scratch}/repairs") if "=" in name}
    dates = metrics.damaged_dates(stored, logs)
    assert written == {str(d) for d in dates}
    assert metrics.damaged_dates(repaired, logs) == []
    kept = lambda table: table.where(~F.col("event_date").isin(dates))
    assert kept(stored).exceptAll(kept(repaired)).count() == 0 == kept(repaired).exceptAll(kept(stored)).count()


def message(second, offset, ip="a", partition=0, **fields):
    """A message made up for these tests, sent ``second`` seconds after ten o'clock."""
    at = ts("2026-03-02 10:00:00") + dt.timedelta(seconds=second)
    body = {"timestamp": at.isoformat(), "ip": ip, "endpoint": "/a", "status_code": 200} | fields
    return (None, json.dumps(body).encode(), "web-logs", partition, offset, at, 0)


def deliver(spark, folder, rows):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/log_messages.parquet")


def test_a_retry_lands_once_even_after_a_restart(spark, scratch):
    first, other, odd = message(0, 1), message(0, 2, status_code=500), message(1, 3, ip="b")
    again = lambda row, second, offset: (*row[:3], 1, offset, row[5] + dt.timedelta(seconds=second), 0)
    run = lambda: stream_jobs.stream_deduplicated_logs_job(spark, scratch, f"{scratch}/out", f"{scratch}/state")
    deliver(spark, scratch, [first, other, again(first, 30, 4), (None, None, "web-logs", 0, 5, first[5], 0)])
    assert run().count() == 2
    deliver(spark, scratch, [again(first, 50, 6), odd, again(other, 59, 7)])
    rows = run().collect()
    assert sorted((r.ip, r.status_code) for r in rows) == [("a", 200), ("a", 500), ("b", 200)]
    # A lagging partition loses nothing.
    deliver(spark, scratch, [message(500, 8, ip="late")])
    run()
    deliver(spark, scratch, [message(20, 9, ip="lagging", partition=2)])
    assert {r.ip for r in run().collect()} == {"a", "b", "late", "lagging"}
    with pytest.raises(ValueError):
        ingest.without_retries(spark.createDataFrame([], MESSAGE_SCHEMA), within_minutes=0)


def test_alerts_compare_a_client_with_its_own_day(spark, scratch):
    """A client's requests per window, delivered in three runs of the same query."""
    counts = {0: 2, 1: 2, 2: 2, 3: 6, 4: 5, 300: 40, 301: 1, 302: 1, 303: 1, 304: 121}
    rows = [message(300 * w + i, 1000 * w + i, ip) for ip in ("a", None) for w, n in counts.items() for i in range(n)]
    run = lambda: stream_jobs.client_drift_alerts_job(spark, scratch, f"{scratch}/out", f"{scratch}/state", min_history=3, factor=3.0)
    for begin, end in [(0, 3), (3, 301), (301, 400)]:
        deliver(spark, scratch, [r for r in rows if begin <= (r[5] - ts("2026-03-02 10:00:00")).total_seconds() // 300 < end])
        run()
    deliver(spark, scratch, [message(300 * 306, 1, "end")])
    found = {(r.ip, (r.window_start - dt.datetime(2026, 3, 2, 10)).total_seconds() / 300): (r.request_count, r.history_windows, r.usual_request_count) for r in run().collect()}
    # Window 300 has no window of its last 24 hours but those from 12 on, so it has no history.
    want = {3: (6, 3, 2.0), 304: (121, 4, 10.75)}
    assert found == {(ip, w): v for ip in ("a", None) for w, v in want.items()}
    assert run().count() == len(found)


def test_a_history_forgets_after_24_hours():
    hour, history = 3_600_000_000, History()
    assert history.judge(0, 1, 1, 3.0) is None
    assert history.judge(24 * hour, 3, 1, 3.0) == (1, 1.0)
    assert history.judge(24 * hour + 1, 100, 2, 3.0) is None
