"""Payload parsing, quarantine, event-time curation and message encoding."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from accesslens.functions import payload
from accesslens.functions.eventtime import parse_event_time
from accesslens.operators import ingest
from accesslens.schemas import MESSAGE_SCHEMA, RAW_LOG_SCHEMA
from accesslens.sources.tables import read_access_logs, read_log_messages

GOOD = (
    '{"timestamp": "2026-03-02T10:00:00.123456Z", "ip": "10.0.0.1", "endpoint": "/a", '
    '"user_agent": "ua", "status_code": 200, "response_time": 0.5, "bytes_sent": 100}'
)

# Payloads made up for the test: each probes one parsing rule.
# (payload, expected seven fields, expected reason)
CASES = [
    (GOOD, ("2026-03-02T10:00:00.123456Z", "10.0.0.1", "/a", "ua", 200, 0.5, 100), None),
    ('{"ip": "10.0.0.1", "referer": "x", "request_id": 7}', (None, "10.0.0.1", None, None, None, None, None), None),
    ('{"IP": "10.0.0.1", "ip": null}', (None,) * 7, None),
    ('{"status_code": "200", "ip": "a"}', (None, "a", None, None, None, None, None), "bad_field"),
    ('{"status_code": 200.0}', (None,) * 7, "bad_field"),
    ('{"bytes_sent": 3000000000, "ip": "b"}', (None, "b", None, None, None, None, None), "bad_field"),
    ('{"response_time": "0.5"}', (None,) * 7, "bad_field"),
    ('{"response_time": 2, "status_code": -1}', (None, None, None, None, -1, 2.0, None), None),
    ('{"endpoint": 404, "timestamp": 1772445600000}', ("1772445600000", None, "404", None, None, None, None), None),
    ('{"user_agent": "  Mixed Case \\u00e9 "}', (None, None, None, "  Mixed Case é ", None, None, None), None),
    ("10.0.0.1 - - [02/Mar/2026:10:00:00 +0000] \"GET / HTTP/1.1\" 200 512", (None,) * 7, "not_json_object"),
    ('{"timestamp": "2026-03-02T10:00:00Z", "ip": "10.', (None,) * 7, "not_json_object"),
    ('[{"ip": "10.0.0.1"}]', (None,) * 7, "not_json_object"),
    ('{"x": 1, "x": 2, "ip": "a"}', (None, "a", None, None, None, None, None), None),
    ('{"status_code": 200}{"ip": "z"}', (None,) * 7, "not_json_object"),
    ('{"status_code": 200}, {"ip": "z"}', (None,) * 7, "not_json_object"),
    ('{"status_code": 200} trailing', (None,) * 7, "not_json_object"),
    ('{"status_code": 200}]', (None,) * 7, "not_json_object"),
    (' {"status_code": 200} \n', (None, None, None, None, 200, None, None), None),
    ("{}", (None,) * 7, None),
    ("", (None,) * 7, None),
    (None, (None,) * 7, None),
]


@pytest.fixture(scope="module")
def messages(spark):
    rows = [
        (None, None if p is None else p.encode("utf-8"), "web-logs", 0, i, dt.datetime(2026, 3, 2), 0)
        for i, (p, _, _) in enumerate(CASES)
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_fields_follow_the_typing_rules(messages):
    rows = {r["offset"]: r for r in ingest.parse_messages(messages).collect()}
    for i, (payload, fields, reason) in enumerate(CASES):
        got = tuple(rows[i][c] for c in RAW_LOG_SCHEMA.fieldNames())
        assert got == fields, (payload, got)
        assert rows[i]["corrupt_record"] == (payload if reason else None), payload


def test_quarantine_lists_malformed_messages_with_reason(messages):
    got = {r["offset"]: (r["value"], r["reason"]) for r in ingest.quarantine_messages(messages).collect()}
    want = {i: (p, reason) for i, (p, _, reason) in enumerate(CASES) if reason}
    assert got == want


def test_raw_shape_has_seven_fields_in_order(messages):
    raw = ingest.parse_messages(messages, keep_position=False)
    assert raw.schema == RAW_LOG_SCHEMA
    assert raw.count() == len(CASES)


# Event-time text and the UTC instant it names (None: the row is dropped).
TIMES = [
    ("2026-03-02T10:15:11.382661Z", "2026-03-02 10:15:11.382661"),
    ("2026-03-02T10:15:11.382Z", "2026-03-02 10:15:11.382"),
    ("2026-03-02T10:15:11", "2026-03-02 10:15:11"),
    ("2026-03-02 10:15:11", "2026-03-02 10:15:11"),
    ("2026-03-02T12:15:11+02:00", "2026-03-02 10:15:11"),
    ("2026-03-02T00:15:11.5-01:30", "2026-03-02 01:45:11.5"),
    ("  2026-03-02T10:15:11Z\t", "2026-03-02 10:15:11"),
    ("1970-01-01T00:00:00Z", "1970-01-01 00:00:00"),
    ("1772445600000", None),
    ("junk", None),
    ("N/A", None),
    ("2026-13-45T99:00:00Z", None),
    ("2026-02-30T10:00:00Z", None),
    ("2026-03-02T10:15:11.1234567Z", None),
    ("2026-03-02", None),
    ("2026-03-02T10:15", None),
    ("", None),
    (None, None),
]


def test_event_time_parsing(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [(t, str(i), None, None, None, None, None) for i, (t, _) in enumerate(TIMES)]
        raw = spark.createDataFrame(rows, RAW_LOG_SCHEMA)
        got = {
            r["ip"]: (r["micros"], str(r["event_date"]))
            for r in ingest.curate_raw_logs(raw)
            .select("ip", F.unix_micros("timestamp").alias("micros"), "event_date")
            .collect()
        }
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for i, (text, want) in enumerate(TIMES):
        if want is None:
            assert str(i) not in got, text
            continue
        instant = dt.datetime.fromisoformat(want).replace(tzinfo=dt.timezone.utc)
        assert got[str(i)] == (round(instant.timestamp() * 1_000_000), str(instant.date())), text


def test_curation_keeps_repeats_and_other_columns(spark):
    row = ("2026-03-02T10:00:00Z", " unknown", "/x?q=1", "-", None, -1.0, None)
    raw = spark.createDataFrame([row, row, (None,) * 7], RAW_LOG_SCHEMA)
    out = ingest.curate_raw_logs(raw).collect()
    assert len(out) == 2
    assert tuple(out[0])[1:7] == row[1:]


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_encoding_round_trips_through_parse_and_curate(spark, data_root, table_set):
    logs = read_access_logs(spark, os.path.join(data_root, table_set))
    fields = [c for c in logs.columns if c != "event_date"]
    back = ingest.curate_messages(ingest.encode_logs(logs).withColumn("partition", F.lit(0)))
    assert back.select(*fields).exceptAll(logs.select(*fields)).count() == 0
    assert logs.select(*fields).exceptAll(back.select(*fields)).count() == 0


def test_encoded_time_has_six_fraction_digits_in_utc(spark):
    logs = spark.createDataFrame(
        [(dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc), "a", None, None, None, None, None, None)],
        "timestamp TIMESTAMP, ip STRING, endpoint STRING, user_agent STRING, status_code INT, "
        "response_time DOUBLE, bytes_sent INT, event_date DATE",
    )
    value = ingest.encode_logs(logs).first()["value"].decode("utf-8")
    assert '"timestamp":"2026-03-02T10:00:00.000000Z"' in value
    assert ingest.encode_logs(logs).first()["key"] is None


def test_hourly_delays_match_a_plain_count(spark, sf001):
    """Delays recomputed row by row from the parsed messages."""
    messages = read_log_messages(spark, sf001)
    event = F.unix_micros(parse_event_time(F.col("field_timestamp"))).alias("event")
    rows = payload.with_log_fields(messages).select(F.unix_micros("timestamp").alias("broker"), event).collect()
    hours = {}
    for row in rows:
        hours.setdefault(row.broker // 3_600_000_000, []).append(None if row.event is None else row.broker - row.event)
    report = ingest.ingest_delays(messages).withColumn("hour", F.unix_micros("hour_start") / 3_600_000_000).collect()
    assert len(report) == len(hours)
    for row in report:
        delays = sorted(d for d in hours[int(row["hour"])] if d is not None)
        assert row["messages"] == len(hours[int(row["hour"])]) and row["undated_messages"] == row["messages"] - len(delays)
        assert row["late_messages"] == sum(d > 60_000_000 for d in delays)
        ranks = [delays[-(-len(delays) * p // 100) - 1] / 1e6 for p in (50, 99, 100)] if delays else [None] * 3
        assert [row["median_delay"], row["p99_delay"], row["max_delay"]] == ranks


def test_text_fields_keep_the_characters_of_numbers(spark):
    values = {
        '{"ip": 1.50, "endpoint": 1e20, "user_agent": -0, "timestamp": 0.0}': ("0.0", "1.50", "1e20", "-0"),
        '{"user_agent": "\\"ip\\": 7.0", "x": {"ip": 2.0}, "ip" :\t3.10}': (None, "3.10", None, '"ip": 7.0'),
        '{"ip": 1.0, "ip": 12345678901234567890123456789012345678901234567890}': (None, "1" + "2345678901" * 4 + "234567890", None, None),
        '{"ip": 0, "endpoint": 17}': (None, "0", "17", None),
    }
    table = spark.createDataFrame([(v.encode(),) for v in values], "value binary")
    found = ingest.parse_messages(table, keep_position=False).select("timestamp", "ip", "endpoint", "user_agent").collect()
    assert [tuple(r) for r in found] == list(values.values())
