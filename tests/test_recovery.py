"""Recovered messages against a plain Python reading of the same payloads."""

import datetime as dt
import json

import pytest

from accesslens.operators.recovery import finished_fields
from accesslens.plans.ingest_jobs import curate_log_messages_job, read_curated, recover_dropped_messages_job
from accesslens.schemas import MESSAGE_SCHEMA

UTC = dt.timezone.utc

# Payloads made up for this test: the value, then the form and fields expected.
MADE_UP = [
    ('{"timestamp": 1772543541311, "ip": "a", "status_code": 200}', ("epoch", 1772543541.311, "a", None, 200, None)),
    ('{"timestamp": "7", "bytes_sent": "12"}', ("epoch", 0.007, None, None, None, None)),
    ('{"timestamp": 17725435413110}', None),
    ('{"timestamp": 1.5}', None),
    ('{"timestamp": "2026-03-02T00:00:00Z"}', None),
    ('[{"timestamp": "1970-01-01 00:00:09", "bytes_sent": 5}]', ("array", 9.0, None, None, None, 5)),
    ('[{"timestamp": 5}, {"timestamp": 6}]', None),
    ("[]", None),
    ("[[5]]", None),
    ('{"timestamp": "1970-01-01T00:00:01Z", "more": {"a": [1, 2]}, "ip": "b", "endpoint": "/x', ("cut", 1.0, "b", None, None, None)),
    ('{"timestamp": 4000, "status_code": 20', ("cut", 4.0, None, None, None, None)),
    ('{"timestamp": 4000, "more": {"ip": "c", ', ("cut", 4.0, None, None, None, None)),
    ('{"timestamp": 4000', None),
    ('{"timestamp": 4000, oops', None),
    ('{"timestamp": 4000, "ip": "b"} tail', None),
    ('::1 - - [02/Jan/1970:01:00:00 +0100] "GET /a b?c HTTP/1.1" 200 -', ("line", 86400.0, "::1", "/a b?c", 200, None)),
    ('::1 - - [32/Jan/1970:01:00:00 +0100] "GET / HTTP/1.1" 200 1', None),
    ("nothing", None),
    ("", None),
    (None, None),
]


def _topic(spark, folder, values):
    now = dt.datetime(2026, 3, 2, tzinfo=UTC)
    rows = [(None, None if v is None else v.encode(), "web-logs", 0, i, now, 0) for i, v in enumerate(values)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{folder}/log_messages.parquet")
    return folder


def test_each_form_gives_its_fields_and_a_rerun_adds_nothing(spark, scratch):
    same = '{"timestamp": "1970-01-01T00:00:04Z"}'
    values = [v for v, _ in MADE_UP] + [same, '{"timestamp": 4000}', '{"timestamp": 4000}']
    folder, table = _topic(spark, scratch, values), f"{scratch}/curated"
    before = curate_log_messages_job(spark, folder, table).count()
    found = {r.offset: r for r in recover_dropped_messages_job(spark, folder, table).collect()}
    for i, (value, expected) in enumerate(MADE_UP):
        r = found.get(i)
        got = r and (r.form, r.timestamp.astimezone(UTC).timestamp(), r.ip, r.endpoint, r.status_code, r.bytes_sent)
        assert got == expected, value
    assert read_curated(spark, table).count() == before + len(found)
    recover_dropped_messages_job(spark, folder, table)
    after = read_curated(spark, table)
    assert after.count() == before + len(found)
    # One curated and two recovered messages of that instant say nothing else; two broken-off ones neither.
    assert after.where("timestamp = timestamp'1970-01-01 00:00:04Z'").count() == 5


def test_only_beginnings_of_objects_are_closed():
    whole = '{"a": [1, {"b": "x\\u00e9\\""}], "c": -1.5e3, "d": true, "e": null}'
    for end in range(len(whole)):
        closed = finished_fields(whole[:end])
        fields = json.loads(closed) if closed else {}
        assert fields == dict(list(json.loads(whole).items())[: len(fields)])
        assert len(fields) == sum(end > whole.index(f', "{k}"') for k in "cde")
    for text in (whole, whole + "x", '{"a": 1, 5', '{"a": 1,, ', '{"a" 1, "b', '{"a": 01, "b', '{"a": 1, "b": [}', '["a", ', None, ""):
        assert finished_fields(text) is None


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_recovered_rows_of_the_tables(spark, request, folder):
    folder = request.getfixturevalue(folder)
    found = recover_dropped_messages_job(spark, folder)
    texts = spark.read.parquet(f"{folder}/log_messages.parquet").selectExpr("partition", "offset", "string(value) AS text")
    expected = 0
    for row in texts.dropDuplicates(["partition", "offset"]).where("text != ''").collect():
        try:
            value = json.loads(row.text)
            epoch = isinstance(value, dict) and str(value.get("timestamp")).isdigit()
            expected += epoch or isinstance(value, list)
        except ValueError:
            expected += row.text[0].isdigit() or '", "' in row.text
    assert found.dropDuplicates(["partition", "offset"]).count() == expected > 0
