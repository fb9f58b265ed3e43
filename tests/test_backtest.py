"""The daily backtest against a plain recount of every window."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from accesslens.operators import anomaly

SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, ip STRING, request_count BIGINT, avg_response_time DOUBLE"
FIRST = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def windows(spark, by_day):
    rows = [
        (FIRST + dt.timedelta(days=day, minutes=5 * (i % 288)), None, f"10.0.0.{i}", count, mean)
        for day, points in by_day.items()
        for i, (count, mean) in enumerate(points)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def nearest(point, centres):
    return min((math.dist(point, centre), i) for i, centre in enumerate(centres))


@pytest.mark.parametrize("k", [1, 3, 5])
def test_each_day_is_scored_by_the_day_before(spark, k):
    by_day = {
        0: [(1 + i % 4, 0.1 * (i % 7)) for i in range(60)] + [(40, 1.0), (90, 2.0)],
        1: [(2 + i % 3, 0.2 * (i % 5)) for i in range(50)] + [(44, 1.5), (7, None)],
        2: [(3, 0.5)] * 4,
        3: [(3, 0.5), (30, 0.5)],
        5: [(1, 1.0)],
        6: [(1, None)],
    }
    found = defaultdict(list)
    for row in sorted(anomaly.backtest(windows(spark, by_day), k=k).collect(), key=lambda r: (r["day"], r["cluster_id"])):
        found[(row["day"] - FIRST.date()).days].append(row)
    assert sorted(found) == [1, 2, 3]
    for day, rows in found.items():
        before = [p for p in by_day[day - 1] if p[1] is not None]
        own = [p for p in by_day[day] if p[1] is not None]
        centres = [(r["request_count"], r["avg_response_time"]) for r in rows]
        assert [r["cluster_id"] for r in rows] == list(range(min(k, len(set(before))))) and centres == sorted(centres)
        for i, row in enumerate(rows):
            trained = [p for p in before if nearest(p, centres)[1] == i]
            assert row["training_windows"] == len(trained) > 0
            assert centres[i] == pytest.approx([sum(axis) / len(trained) for axis in zip(*trained)])
            distances = [d for d, j in (nearest(p, centres) for p in own) if j == i]
            assert (row["scored_windows"], row["anomalies"]) == (len(distances), sum(d > 2.0 for d in distances))
            assert row["max_distance"] == (pytest.approx(max(distances)) if distances else None)


def test_no_windows_give_no_rows(spark):
    assert anomaly.backtest(windows(spark, {})).collect() == []
    assert anomaly.backtest(windows(spark, {0: [(1, 1.0)], 2: [(1, 1.0)]})).collect() == []
