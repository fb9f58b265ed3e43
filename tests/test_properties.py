"""Laws that hold for any input: conservation of rows, exact round trips."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from accesslens.operators import anomaly, ingest, metrics
from accesslens.schemas import CURATED_LOG_SCHEMA
from accesslens.sources.tables import read_access_logs


def test_window_counts_sum_to_the_row_count(spark, odd_dir):
    logs = read_access_logs(spark, odd_dir)
    n = logs.count()
    assert metrics.endpoint_window_metrics(logs).agg(F.sum("request_count")).first()[0] == n
    assert anomaly.ip_window_features(logs).agg(F.sum("request_count")).first()[0] == n


def test_window_totals_match_row_totals(spark, sf001):
    logs = read_access_logs(spark, sf001)
    want = logs.agg(F.sum("response_time"), F.count("response_time")).first()
    got = metrics.endpoint_window_metrics(logs).agg(
        F.sum("response_time_sum"), F.sum("response_time_count")
    ).first()
    assert abs(got[0] - want[0]) < 1e-6 * max(1.0, abs(want[0]))
    assert got[1] == want[1]


text = st.one_of(st.none(), st.text(max_size=40))
record = st.tuples(
    st.datetimes(
        min_value=dt.datetime(1970, 1, 1), max_value=dt.datetime(2100, 1, 1), timezones=st.just(dt.timezone.utc)
    ),
    text,
    text,
    text,
    st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
    st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64)),
    st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=1, max_size=30))
def test_encoding_round_trips_any_text_and_numbers(spark, rows):
    full = [r + (r[0].date(),) for r in rows]
    logs = spark.createDataFrame(full, CURATED_LOG_SCHEMA)
    back = ingest.curate_messages(ingest.encode_logs(logs))
    assert back.exceptAll(logs).count() == 0
    assert logs.exceptAll(back).count() == 0


def test_stream_scoring_equals_batch_detection_for_closed_windows(spark, sf001, tmp_path):
    from accesslens.plans import stream_jobs
    from accesslens.sources.tables import read_centres

    streamed = stream_jobs.stream_anomaly_scoring_job(
        spark, sf001, output_dir=str(tmp_path / "out"), checkpoint_dir=str(tmp_path / "ckpt"), run_id="r1"
    )
    assert {r[0] for r in streamed.select("run_id").distinct().collect()} <= {"r1"}
    curated = ingest.curate_messages(spark.read.parquet(os.path.join(sf001, "log_messages.parquet")))
    closing = curated.agg(F.max("timestamp")).first()[0] - dt.timedelta(minutes=1)
    batch = anomaly.detect(
        anomaly.ip_window_features(curated), anomaly.load_centres(read_centres(spark, sf001))
    ).where(F.col("window_end") <= F.lit(closing))
    cols = ["window_start", "ip", "request_count"]
    assert streamed.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(streamed.select(*cols)).count() == 0


def _python_event_time(text):
    """Independent reading of the accepted event-time forms, in plain Python."""
    import re

    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?", t, re.ASCII)
    if not m:
        return None
    year, month, day, hour, minute, second = (int(g) for g in m.groups()[:6])
    micros = int((m.group(7) or "0").ljust(6, "0"))
    try:
        local = dt.datetime(year, month, day, hour, minute, second, micros, tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    zone = m.group(8)
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        hours, minutes = int(zone[1:3]), int(zone[4:6])
        if hours > 18 or minutes > 59:
            return None
        local -= sign * dt.timedelta(hours=hours, minutes=minutes)
    return local


time_text = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac, zone, pad: f"{pad}{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{zone}{pad}",
    st.integers(1969, 2101),
    st.integers(0, 13),
    st.integers(0, 32),
    st.sampled_from(["T", " ", "t", "  "]),
    st.integers(0, 24),
    st.integers(0, 60),
    st.integers(0, 60),
    st.one_of(st.just(""), st.from_regex(r"\.\d{1,7}", fullmatch=True)),
    st.sampled_from(["", "Z", "+02:00", "-05:30", "+14:00", "z", "+0200", "-00:00"]),
    st.sampled_from(["", " ", "\t"]),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(time_text, st.text(max_size=30)), min_size=20, max_size=60))
def test_event_time_parsing_matches_an_independent_reading(spark, texts):
    from accesslens.functions.eventtime import parse_event_time

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    got = {r["i"]: r["m"] for r in df.select("i", F.unix_micros(parse_event_time(F.col("t"))).alias("m")).collect()}
    for i, text in enumerate(texts):
        want = _python_event_time(text)
        want_micros = None if want is None else round((want - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
        assert got[i] == want_micros, text


FIELDS = ("timestamp", "ip", "endpoint", "user_agent", "status_code", "response_time", "bytes_sent")


def _python_fields(payload):
    """Independent reading of the payload typing rules: (fields, malformed)."""
    import json

    if payload is None or payload == "":
        return (None,) * 7, False

    def no_duplicates(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(pairs)

    try:
        obj = json.loads(payload, object_pairs_hook=no_duplicates, parse_constant=float.fromhex)
    except ValueError:
        return (None,) * 7, True
    if not isinstance(obj, dict):
        return (None,) * 7, True
    out, bad = [], False
    for name in FIELDS:
        v = obj.get(name)
        if v is None:
            out.append(None)
            continue
        is_int = isinstance(v, int) and not isinstance(v, bool)
        if name in ("timestamp", "ip", "endpoint", "user_agent"):
            ok = isinstance(v, (str, float)) or is_int
            value = v if isinstance(v, str) else str(v)
        elif name in ("status_code", "bytes_sent"):
            ok = is_int and -(2**31) <= v < 2**31
            value = v
        else:
            ok = is_int or isinstance(v, float)
            value = float(v) if ok else None
        out.append(value if ok else None)
        bad = bad or not ok
    return tuple(out), bad


def _object_then_more(payload) -> bool:
    """True for text holding a whole JSON object followed by other text."""
    import json

    if payload is None:
        return False
    text = payload.lstrip(" \t\n\r")
    try:
        obj, end = json.JSONDecoder().raw_decode(text)
    except ValueError:
        return False
    return isinstance(obj, dict) and text[end:].strip(" \t\n\r") != ""


json_value = st.one_of(
    st.none(),
    st.text(max_size=12),
    st.integers(-(2**40), 2**40),
    st.floats(allow_nan=False, allow_infinity=False),
    st.booleans(),
    st.lists(st.integers(), max_size=2),
    st.dictionaries(st.text(max_size=3), st.integers(), max_size=2),
)
payload_object = st.dictionaries(
    st.sampled_from(FIELDS + ("IP", "Status_Code", "referer", "request_id")), json_value, max_size=9
)


def _dump(obj):
    import json

    return json.dumps(obj, ensure_ascii=bool(len(str(obj)) % 2))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.one_of(
            payload_object.map(_dump),
            st.lists(json_value, max_size=3).map(_dump),
            st.text(max_size=20),
            st.none(),
        ),
        min_size=20,
        max_size=60,
    )
)
def test_payload_typing_matches_an_independent_reading(spark, payloads):
    from accesslens.schemas import MESSAGE_SCHEMA

    rows = [
        (None, None if p is None else p.encode("utf-8"), "t", 0, i, dt.datetime(2026, 1, 1), 0)
        for i, p in enumerate(payloads)
    ]
    parsed = ingest.parse_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()
    for r in parsed:
        payload = payloads[r["offset"]]
        if _object_then_more(payload):
            continue  # Spark reads the leading object; a known, documented difference
        want, bad = _python_fields(payload)
        got = tuple(r[n] for n in FIELDS)
        for name, g, w in zip(FIELDS, got, want):
            # Text fields are only compared for strings and integers.
            if name in ("timestamp", "ip", "endpoint", "user_agent") and isinstance(w, str) and g != w:
                assert "." in w or "e" in w.lower(), (payload, name, g, w)
            elif isinstance(w, float):
                assert g is not None and abs(g - w) <= 1e-12 * max(1.0, abs(w)), (payload, name, g, w)
            else:
                assert g == w, (payload, name, g, w)
        assert (r["corrupt_record"] is not None) == bad, payload


def _ip_sort_key(item):
    ip, count = item
    # Most requests first; then NULL, then addresses in code-point order.
    return (-count, ip is not None, ip or "")


client = st.sampled_from([None, "10.0.0.1", "10.0.0.10", "10.0.0.2", " 10.0.0.1", "unknown", "Z", "a", "é", "2001:db8::1"])
log_row = st.tuples(client, st.integers(0, 3), st.integers(0, 86_399))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(log_row, min_size=1, max_size=80), st.integers(0, 6))
def test_top_ips_match_a_brute_force_ranking(spark, rows, limit):
    from collections import Counter

    from accesslens.operators import traffic

    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    full = [
        (base + dt.timedelta(days=day, seconds=sec), ip, "/", None, 200, 0.1, None, (base + dt.timedelta(days=day)).date())
        for ip, day, sec in rows
    ]
    logs = spark.createDataFrame(full, CURATED_LOG_SCHEMA)
    as_of = base + dt.timedelta(days=4)
    got = [(r["rank"], r["ip"], r["request_count"]) for r in traffic.top_ips(logs, as_of, 24 * 4, limit).collect()]
    ranked = sorted(Counter(ip for ip, _, _ in rows).items(), key=_ip_sort_key)[:limit]
    assert got == [(i + 1, ip, n) for i, (ip, n) in enumerate(ranked)]

    per_day = traffic.top_ips_per_day(logs, limit).collect()
    want = []
    for day in sorted({d for _, d, _ in rows}):
        counts = Counter(ip for ip, d, _ in rows if d == day)
        for i, (ip, n) in enumerate(sorted(counts.items(), key=_ip_sort_key)[:limit]):
            want.append(((base + dt.timedelta(days=day)).date(), i + 1, ip, n))
    assert sorted(((r["event_date"], r["rank"], r["ip"], r["request_count"]) for r in per_day), key=str) == sorted(want, key=str)


metric_row = st.tuples(
    st.sampled_from([None, "/", "/a", "/a?q=1", " /a"]),
    st.integers(0, 3 * 3600),
    st.one_of(st.none(), st.floats(-1.0, 10.0, allow_nan=False)),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(metric_row, min_size=1, max_size=60), st.integers(0, 3 * 3600), st.integers(0, 2))
def test_endpoint_rollup_matches_a_brute_force_sum(spark, rows, as_of_second, hours):
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    full = [
        (base + dt.timedelta(seconds=s), "10.0.0.1", ep, None, 200, rt, None, base.date())
        for ep, s, rt in rows
    ]
    logs = spark.createDataFrame(full, CURATED_LOG_SCHEMA)
    windows = metrics.endpoint_window_metrics(logs)
    assert windows.agg(F.sum("request_count")).first()[0] == len(rows)

    as_of = base + dt.timedelta(seconds=as_of_second)
    got = {r["endpoint"]: r for r in metrics.rollup_endpoint_metrics(windows, as_of, hours).collect()}
    lo = as_of_second - hours * 3600
    groups = {}
    for ep, s, rt in rows:
        start = s - s % 300
        groups.setdefault((ep, start), []).append(rt)
    want = {}
    for (ep, start), rts in groups.items():
        if start >= lo and start + 300 <= as_of_second:
            known = [x for x in rts if x is not None]
            want.setdefault(ep, []).append((len(rts), sum(known) if known else None, len(known)))
    assert set(got) == set(want)
    for ep, parts in want.items():
        r = got[ep]
        assert r["total_requests"] == sum(n for n, _, _ in parts)
        means = [s_ / c for _, s_, c in parts if c]
        if means:
            assert r["avg_response_time"] == pytest.approx(sum(means) / len(means))
        else:
            assert r["avg_response_time"] is None
        count = sum(c for _, _, c in parts)
        if count:
            assert r["weighted_avg_response_time"] == pytest.approx(sum(s_ for _, s_, c in parts if c) / count)
        else:
            assert r["weighted_avg_response_time"] is None
