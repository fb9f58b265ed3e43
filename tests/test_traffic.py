"""Look-back reports on a hand-made log with known answers."""

from __future__ import annotations

import pytest

from accesslens.operators import metrics, traffic
from helpers import curated_logs

AS_OF = "2023-01-01T01:00:00Z"

# (event time, ip, endpoint, status, response time), around a one-hour range.
ROWS = [
    ("2022-12-31 23:59:59.999999", "192.168.1.1", "/", 200, 9.0),  # just outside
    ("2023-01-01 00:00:00", "192.168.1.1", "/", 200, 1.0),  # lower bound
    ("2023-01-01 00:01:00", "192.168.1.1", "/", 500, 2.0),  # an error status
    ("2023-01-01 00:04:59", "192.168.1.2", "/", 404, 3.0),  # end of first window
    ("2023-01-01 00:05:00", "192.168.1.2", "/", 201, 6.0),  # start of the second
    ("2023-01-01 00:30:00", "192.168.1.1", "/about", None, None),  # NULL handling
    ("2023-01-01 00:59:59", "192.168.1.3", "/about", 200, 4.0),  # last whole window
    ("2023-01-01 01:00:00", "192.168.1.3", "/about", 200, 5.0),  # upper bound
]


@pytest.fixture(scope="module")
def logs(spark):
    return curated_logs(spark, ROWS)


def test_lookback_includes_both_ends(logs):
    assert traffic.lookback_logs(logs, AS_OF, 1).count() == 7


def test_endpoint_rollup_counts_whole_windows_only(logs):
    rows = metrics.rollup_endpoint_metrics(metrics.endpoint_window_metrics(logs), AS_OF, 1)
    got = {r["endpoint"]: r for r in rows.collect()}
    assert got["/"]["total_requests"] == 4
    assert got["/"]["avg_response_time"] == pytest.approx(4.0)
    assert got["/"]["weighted_avg_response_time"] == pytest.approx(3.0)
    assert got["/about"]["total_requests"] == 2
    assert got["/about"]["avg_response_time"] == pytest.approx(4.0)
    assert got["/about"]["weighted_avg_response_time"] == pytest.approx(4.0)


def test_ip_metrics_counts_any_status_as_published(logs):
    row = traffic.ip_metrics(logs, "192.168.1.1", AS_OF, 1).collect()
    assert len(row) == 1
    r = row[0]
    assert r["total_requests"] == 3
    assert r["avg_response_time"] == pytest.approx(1.5)
    assert r["success_rate"] == pytest.approx(66.666667)
    assert r["http_success_rate"] == pytest.approx(33.333333)


def test_absent_ip_gives_one_empty_row(logs):
    rows = traffic.ip_metrics(logs, "10.9.9.9", AS_OF, 1).collect()
    assert [tuple(r) for r in rows] == [("10.9.9.9", 0, None, None, None)]


def test_ip_match_is_exact(logs):
    assert traffic.ip_metrics(logs, " 192.168.1.1", AS_OF, 1).first()["total_requests"] == 0


def test_top_ips_breaks_ties_by_ip(logs):
    rows = traffic.top_ips(logs, AS_OF, 1, limit=2).collect()
    assert [(r["rank"], r["ip"], r["request_count"]) for r in rows] == [
        (1, "192.168.1.1", 3),
        (2, "192.168.1.2", 2),
    ]


def test_response_time_stats(logs):
    r = traffic.response_time_stats(logs, AS_OF, 1).first()
    assert r["min_response_time"] == 1.0
    assert r["max_response_time"] == 6.0
    assert r["avg_response_time"] == pytest.approx(3.5)
    assert r["stddev_response_time"] == pytest.approx(1.870829, abs=1e-6)


def test_response_time_stats_on_empty_range_are_null(logs):
    r = traffic.response_time_stats(logs, "1999-01-01T00:00:00Z", 1).first()
    assert tuple(r) == (None, None, None, None)


def test_single_value_has_no_stddev(logs):
    by_endpoint = traffic.response_time_stats_by_endpoint(logs, "2023-01-01T00:00:00Z", 0)
    r = by_endpoint.first()
    assert r["requests"] == 1 and r["stddev_response_time"] is None


def test_ip_window_activity_cuts_windows_at_range_ends(logs):
    rows = traffic.ip_window_activity(logs, "192.168.1.1", AS_OF, 1).orderBy("window_start").collect()
    assert [(r["request_count"], r["avg_response_time"]) for r in rows] == [(2, 1.5), (1, None)]


def test_top_ips_per_day_ranks_within_each_day(logs):
    rows = traffic.top_ips_per_day(logs, limit=1).orderBy("event_date").collect()
    assert [(str(r["event_date"]), r["rank"], r["ip"], r["request_count"]) for r in rows] == [
        ("2022-12-31", 1, "192.168.1.1", 1),
        ("2023-01-01", 1, "192.168.1.1", 3),
    ]


@pytest.mark.parametrize("bad", [-1, -24])
def test_negative_arguments_are_rejected(logs, bad):
    with pytest.raises(ValueError):
        traffic.lookback_logs(logs, AS_OF, bad)
    with pytest.raises(ValueError):
        traffic.top_ips(logs, AS_OF, 1, limit=bad)
    with pytest.raises(ValueError):
        traffic.top_ips_per_day(logs, limit=bad)
    with pytest.raises(ValueError):
        metrics.rollup_endpoint_metrics(metrics.endpoint_window_metrics(logs), AS_OF, bad)


def test_null_ip_is_its_own_group_and_sorts_first(spark):
    logs = curated_logs(
        spark,
        [
            ("2023-01-01 00:10:00", None, "/", 200, 1.0),
            ("2023-01-01 00:11:00", "10.0.0.1", "/", 200, 1.0),
        ],
    )
    rows = traffic.top_ips(logs, AS_OF, 1, limit=5).collect()
    assert [(r["rank"], r["ip"]) for r in rows] == [(1, None), (2, "10.0.0.1")]


def test_failed_signin_bursts_count_refused_requests_per_window(spark):
    rows = [("2023-01-01 00:00:%02d" % i, "10.0.0.9", "/signin", 401 if i % 2 else 429, 0.1) for i in range(12)]
    rows += [("2023-01-01 00:01:00", "10.0.0.9", "/signin", 200, 0.1)]
    rows += [("2023-01-01 00:06:%02d" % i, "10.0.0.9", "/signin", 401, 0.1) for i in range(3)]
    rows += [("2023-01-01 00:00:30", "10.0.0.8", "/signin", 401, 0.1)]
    logs = curated_logs(spark, rows)
    got = [tuple(r)[2:] for r in traffic.failed_signin_bursts(logs, min_failures=10).collect()]
    assert got == [("10.0.0.9", 12, 13)]
    assert traffic.failed_signin_bursts(logs, min_failures=1).count() == 3


def test_status_classes_by_endpoint(logs):
    got = {r["endpoint"]: r for r in traffic.status_classes_by_endpoint(logs, AS_OF, 1).collect()}
    root = got["/"]
    assert (root["requests"], root["status_2xx"], root["status_4xx"], root["status_5xx"]) == (4, 2, 1, 1)
    assert root["error_rate"] == pytest.approx(25.0)
    about = got["/about"]
    assert (about["requests"], about["status_2xx"], about["status_5xx"], about["error_rate"]) == (3, 2, 0, 0.0)


def test_bytes_sent_by_endpoint(spark):
    from accesslens.schemas import CURATED_LOG_SCHEMA
    from helpers import ts

    rows = [
        (ts("2023-01-01 00:10:00"), "a", "/x", None, 200, 0.1, 100, ts("2023-01-01 00:00:00").date()),
        (ts("2023-01-01 00:11:00"), "a", "/x", None, 200, 0.1, 300, ts("2023-01-01 00:00:00").date()),
        (ts("2023-01-01 00:12:00"), "b", "/x", None, 200, 0.1, None, ts("2023-01-01 00:00:00").date()),
        (ts("2023-01-01 00:13:00"), "b", None, None, 200, 0.1, 2**31 - 1, ts("2023-01-01 00:00:00").date()),
        (ts("2023-01-01 00:14:00"), "b", None, None, 200, 0.1, 2**31 - 1, ts("2023-01-01 00:00:00").date()),
    ]
    logs = spark.createDataFrame(rows, CURATED_LOG_SCHEMA)
    got = {r["endpoint"]: tuple(r)[1:] for r in traffic.bytes_sent_by_endpoint(logs, AS_OF, 1).collect()}
    assert got == {"/x": (3, 400, 200.0, 300), None: (2, 2 * (2**31 - 1), float(2**31 - 1), 2**31 - 1)}
