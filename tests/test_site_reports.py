"""Visits, page paths, incidents, lasting changes and period summaries on small hand-made logs."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from accesslens.operators import changepoints, incidents, summaries, visits
from accesslens.plans import reports
from accesslens.sources.tables import read_access_logs
from helpers import curated_logs, ts


def test_sessions_end_after_a_long_pause(spark):
    rows = [
        ("2026-03-02 10:00:00", "a", "/x", 200, 0.1),
        ("2026-03-02 10:30:00", "a", "/y", 500, 0.1),
        ("2026-03-02 10:30:00", "a", "/b", 200, 0.1),
        ("2026-03-02 11:00:00.000001", "a", "/z", 200, 0.1),
        ("2026-03-02 10:59:00", None, None, None, None),
        ("2026-03-02 11:29:00", None, "/n", 404, None),
    ]
    found = {(r.ip, r.session_start): r for r in visits.client_sessions(curated_logs(spark, rows)).collect()}
    first, second, unnamed = (found[k] for k in [("a", ts(rows[0][0]).replace(tzinfo=None)), ("a", ts(rows[3][0]).replace(tzinfo=None)), (None, ts(rows[4][0]).replace(tzinfo=None))])
    assert len(found) == 3
    assert (first.requests, first.failed_requests, first.distinct_endpoints, first.entry_endpoint, first.exit_endpoint) == (3, 1, 3, "/x", "/b")
    assert (second.requests, second.entry_endpoint) == (1, "/z")
    assert (unnamed.requests, unnamed.failed_requests, unnamed.entry_endpoint, unnamed.exit_endpoint) == (2, 1, None, "/n")
    assert visits.client_sessions(curated_logs(spark, rows), gap_minutes=0).count() == 5


def follows(path, visit):
    """Whether a visit, as (time, page) pairs, has the path's pages at rising times."""
    last = -1
    for page in path:
        later = [t for t, p in visit if p == page and t > last]
        if not later:
            return False
        last = min(later)
    return True


def test_page_paths_equal_a_plain_count(spark):
    rng = np.random.default_rng(5)
    pages, held, rows = ["/a", "/b", "/c", None], [], []
    for client in range(60):
        visit = [(int(t), pages[int(rng.choice(4, p=[0.4, 0.3, 0.2, 0.1]))]) for t in rng.integers(0, 9, rng.integers(1, 8))]
        held.append(visit)
        rows += [(f"2026-03-02 10:0{t}:00", f"c{client}", page, 200, 0.1) for t, page in visit]
    found = visits.common_page_paths(curated_logs(spark, [*rows, rows[0]]), min_support=0.1).collect()
    want = {}
    for length in range(1, 9):
        for path in itertools.product(pages[:3], repeat=length):
            count = sum(follows(path, visit) for visit in held)
            if count >= 6:
                want[path] = count
    assert {tuple(r.path): r.visits for r in found} == want and max(map(len, want)) >= 3
    assert all(r.support == r.visits / 60 for r in found)
    assert visits.common_page_paths(curated_logs(spark, rows).limit(0)).collect() == []
    assert visits.common_page_paths(curated_logs(spark, [("2026-03-02 10:00:00", "a", None, 200, 0.1)])).collect() == []
    with pytest.raises(ValueError):
        visits.common_page_paths(curated_logs(spark, rows), min_support=0)


def test_equal_visits_are_searched_for_paths_once(spark, monkeypatch, scratch):
    monkeypatch.setattr(visits, "scratch_path", lambda _, name: f"{scratch}/{name}")
    rows = [(f"2026-03-02 10:0{t}:00", f"c{client}", page, 200, 0.1) for client in range(50) for t, page in enumerate(["/a", "/b"][client % 2 :])]
    found = {tuple(r.path): r.visits for r in visits.common_page_paths(curated_logs(spark, rows)).collect()}
    assert found == {("/a",): 25, ("/b",): 50, ("/a", "/b"): 25}
    assert sorted(r.visits for r in spark.read.parquet(f"{scratch}/visit-sequences").collect()) == [25, 25]


def test_incidents_join_neighbouring_windows_and_see_each_other(spark):
    def burst(minute, endpoint, failed, fine, client="c"):
        statuses = [500] * failed + [200] * fine
        return [(f"2026-03-02 10:{minute:02}:{i:02}", f"{client}{i % 3}", endpoint, status, 0.1) for i, status in enumerate(statuses)]

    rows = [*burst(0, "/a", 0, 3), *burst(5, "/a", 8, 4), *burst(10, "/a", 10, 0, "d"), *burst(20, "/a", 5, 5), *burst(10, None, 10, 1), *burst(15, "/b", 12, 0), *burst(20, "/b", 9, 0)]
    found = {(r.endpoint, r.incident_start.minute): tuple(r)[2:] for r in incidents.endpoint_incidents(curated_logs(spark, rows)).collect()}
    at = lambda minute, second=0: ts(f"2026-03-02 10:{minute:02}:{second:02}").replace(tzinfo=None)
    assert found == {
        ("/a", 5): (at(15), 22, 18, 6, at(0, 2), 1),
        ("/a", 20): (at(25), 10, 5, 3, at(5, 11), 0),
        (None, 10): (at(15), 11, 10, 3, None, 1),
        ("/b", 15): (at(20), 12, 12, 3, None, 0),
    }
    assert incidents.endpoint_incidents(curated_logs(spark, rows[:3])).collect() == []


def cost_of(values, cuts, penalty):
    price = penalty * np.mean(np.diff(values) ** 2) / 2 * math.log(len(values))
    return sum(((p - p.mean()) ** 2).sum() for p in np.split(values, cuts)) + price * len(cuts)


def test_cuts_cost_least_of_all(spark):
    rng = np.random.default_rng(9)
    for _ in range(30):
        values = np.repeat(rng.normal(size=4), rng.integers(1, 5, 4))
        values = values + rng.normal(scale=0.2, size=len(values))
        found = changepoints.best_cuts(values, 2, 1.0)
        options = [c for k in range(5) for c in itertools.combinations(range(2, len(values) - 1), k) if all(b - a >= 2 for a, b in zip((0, *c), (*c, len(values))))]
        assert cost_of(values, found, 1.0) == pytest.approx(min(cost_of(values, list(c), 1.0) for c in options)) if len(values) >= 4 else found == []
    assert changepoints.best_cuts(np.ones(50), 6, 2.0) == []


def test_a_planted_slowdown_is_dated(spark):
    rng = np.random.default_rng(2)
    rows = []
    for hour in range(48):
        level = 0.2 if hour < 30 else 0.5
        rows += [(f"2026-03-{2 + hour // 24:02} {hour % 24:02}:{m:02}:00", "c", "/a", 200, round(level + rng.normal(scale=0.02), 3)) for m in range(5)]
        rows += [(f"2026-03-{2 + hour // 24:02} {hour % 24:02}:30:00", "c", "/steady", 200, round(0.3 + rng.normal(scale=0.02), 3))]
    rows += [("2026-03-02 00:00:00", "c", "/a", 200, -1.0), ("2026-03-02 00:00:00", "c", None, 200, 9.0), ("2026-03-02 00:00:00", "c", "/b", 200, None)]
    found = changepoints.latency_change_points(curated_logs(spark, rows)).where("endpoint = '/a'").collect()
    assert [r.changed_at for r in found] == [ts("2026-03-03 06:00:00").replace(tzinfo=None)]
    assert (found[0].level_before, found[0].level_after) == (pytest.approx(0.2, abs=0.02), pytest.approx(0.5, abs=0.02))


@pytest.mark.parametrize("hours", [24, 200])
def test_summaries_stay_within_their_error(spark, sf001, scratch, hours):
    stored = f"{scratch}/hours"
    end = "2026-03-12T00:00:00Z"
    start = (ts("2026-03-12 00:00:00") - dt.timedelta(hours=hours)).isoformat()
    reports.traffic_any_period_report(spark, sf001, summaries_dir=stored)
    # From here on the log is not needed: the folder named does not exist.
    found = {r.endpoint: r for r in reports.traffic_any_period_report(spark, f"{scratch}/no-log", start, end, stored).collect()}
    period = read_access_logs(spark, sf001).where(f"timestamp >= '{start}' and timestamp < '{end}'").select("endpoint", "ip", "response_time").collect()
    by_endpoint = {}
    for endpoint, ip, took in period:
        by_endpoint.setdefault(endpoint, []).append((ip, took))
    assert set(found) == set(by_endpoint)
    for endpoint, rows in by_endpoint.items():
        row, clients = found[endpoint], len({ip for ip, _ in rows if ip is not None})
        assert row.requests == len(rows)
        assert abs(row.distinct_clients - clients) <= math.ceil(0.05 * clients)
        times = np.sort([t for _, t in rows if t is not None])
        for share, value in [(0.5, row.median_response_time), (0.95, row.p95_response_time), (0.99, row.p99_response_time)]:
            rank = math.ceil(round(share * len(times), 9))
            if not len(times):
                assert value is None
                continue
            low, high = np.searchsorted(times, value) + 1, np.searchsorted(times, value, side="right")
            assert value in times and low - 0.01 * len(times) <= rank <= high + 0.01 * len(times)


def test_periods_are_whole_hours_and_add_up(spark):
    rows = [(f"2026-03-02 1{h}:59:59.999999", f"c{h}", "/a", 200, None) for h in range(4)]
    stored = summaries.hourly_summaries(curated_logs(spark, rows))
    count = lambda a, b: [tuple(r) for r in summaries.traffic_in_period(stored, f"2026-03-02T{a}:00:00Z", f"2026-03-02T{b}:00:00Z").collect()]
    assert count(10, 12) + count(12, 14) == [("/a", 2, 2, None, None, None)] * 2
    assert count(10, 14) == [("/a", 4, 4, None, None, None)] and count(14, 20) == []
    with pytest.raises(ValueError):
        summaries.traffic_in_period(stored, "2026-03-02T10:30:00Z", "2026-03-02T11:00:00Z")
