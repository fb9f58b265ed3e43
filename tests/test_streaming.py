"""Streaming jobs: watermarks, late rows, restarts without loss or repeats."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from accesslens.operators import anomaly, ingest, synthetic
from accesslens.schemas import MESSAGE_SCHEMA
from accesslens.sources import topic
from accesslens.sources.tables import read_access_logs, read_log_messages, stream_table
from accesslens.streaming import jobs

RUN_TO_END = {"availableNow": True}


def _payload(event_time: str, ip: str = "192.168.1.1", rt: float = 1.0) -> bytes:
    return (
        f'{{"timestamp": "{event_time}", "ip": "{ip}", "endpoint": "/", "user_agent": "ua", '
        f'"status_code": 200, "response_time": {rt}, "bytes_sent": 100}}'
    ).encode()


def _land(spark, folder: str, step: int, event_times: list[str]) -> None:
    """Write one message file into the topic folder, as a broker batch would."""
    rows = [
        (None, _payload(t), "web-logs", 0, step * 100 + i, dt.datetime(2023, 1, 1), 0)
        for i, t in enumerate(event_times)
    ]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _emitted(spark, path):
    if not os.path.exists(os.path.join(path, "_spark_metadata")):
        return []
    rows = spark.read.parquet(path).collect()
    return sorted((str(r["window_start"]), r["request_count"]) for r in rows)


def test_watermark_emits_closed_windows_and_drops_late_rows(spark, tmp_path):
    topic_dir, out, ckpt = (str(tmp_path / p) for p in ("topic", "out", "ckpt"))
    steps = [
        (["2023-01-01T00:00:00", "2023-01-01T00:04:59", "2023-01-01T00:05:00"], []),
        (["2023-01-01T00:05:30", "2023-01-01T00:03:00"], []),
        (["2023-01-01T00:06:00"], [("2023-01-01 00:00:00", 3)]),
        (["2023-01-01T00:02:00", "2023-01-01T00:20:00"], [("2023-01-01 00:00:00", 3), ("2023-01-01 00:05:00", 3)]),
    ]
    dropped = 0
    for step, (times, want) in enumerate(steps):
        _land(spark, topic_dir, step, times)
        curated = ingest.curate_messages(topic.read_message_folder_stream(spark, topic_dir))
        query = jobs.start_ip_features(curated, out, ckpt, RUN_TO_END)
        query.awaitTermination()
        dropped += sum(int(op["numRowsDroppedByWatermark"]) for p in query.recentProgress for op in p["stateOperators"])
        assert _emitted(spark, out) == want, step
    assert dropped == 1


def test_restart_neither_loses_nor_repeats(spark, tmp_path):
    topic_dir, out, ckpt = (str(tmp_path / p) for p in ("topic", "out", "ckpt"))
    _land(spark, topic_dir, 0, ["2023-01-01T00:00:00", "2023-01-01T00:00:00"])
    for step in range(3):
        if step == 2:
            _land(spark, topic_dir, 2, ["2023-01-01T00:09:00"])
        messages = topic.read_message_folder_stream(spark, topic_dir)
        jobs.start_raw_ingest(messages, out, ckpt, RUN_TO_END).awaitTermination()
    raw = spark.read.parquet(out)
    assert raw.count() == 3
    assert raw.where(F.col("timestamp") == "2023-01-01T00:00:00").count() == 2


def test_checkpoint_must_be_apart_from_output(spark, tmp_path):
    messages = topic.read_message_folder_stream(spark, str(tmp_path))
    try:
        jobs.start_raw_ingest(messages, str(tmp_path / "out"), str(tmp_path / "out" / "ckpt"))
    except ValueError:
        return
    raise AssertionError("a checkpoint inside the output folder was accepted")


def test_streamed_windows_equal_batch_windows(spark, tmp_path):
    topic_dir, out, ckpt = (str(tmp_path / p) for p in ("topic", "out", "ckpt"))
    times = [f"2023-01-01T00:{m:02d}:{s:02d}" for m in range(0, 30, 3) for s in (0, 30)]
    _land(spark, topic_dir, 0, times)
    curated = ingest.curate_messages(topic.read_message_folder_stream(spark, topic_dir))
    jobs.start_endpoint_metrics(curated, out, ckpt, RUN_TO_END).awaitTermination()
    streamed = spark.read.parquet(out).select("window_start", "request_count", "response_time_sum")
    from accesslens.operators import metrics

    batch = metrics.endpoint_window_metrics(
        ingest.curate_messages(spark.read.schema(MESSAGE_SCHEMA).parquet(topic_dir))
    ).where(F.col("window_end") <= F.lit("2023-01-01 00:26:30").cast("timestamp"))
    assert streamed.exceptAll(batch.select(*streamed.columns)).count() == 0
    assert batch.select(*streamed.columns).exceptAll(streamed).count() == 0


def test_quarantine_stream_and_raw_stream_share_a_source(spark, tmp_path):
    topic_dir = str(tmp_path / "topic")
    rows = [
        (None, _payload("2023-01-01T00:00:00"), "web-logs", 0, 0, dt.datetime(2023, 1, 1), 0),
        (None, b"not json", "web-logs", 0, 1, dt.datetime(2023, 1, 1), 0),  # made up: a junk payload
    ]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(topic_dir)
    raw_q = jobs.start_raw_ingest(
        topic.read_message_folder_stream(spark, topic_dir), str(tmp_path / "raw"), str(tmp_path / "c1"), RUN_TO_END
    )
    bad_q = jobs.start_quarantine(
        topic.read_message_folder_stream(spark, topic_dir), str(tmp_path / "bad"), str(tmp_path / "c2"), RUN_TO_END
    )
    raw_q.awaitTermination()
    bad_q.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "raw")).count() == 2
    bad = spark.read.parquet(str(tmp_path / "bad")).collect()
    assert [(r["offset"], r["reason"]) for r in bad] == [(1, "not_json_object")]


def test_replayed_history_parses_back_to_the_same_rows(spark, sf0001, tmp_path):
    from accesslens.sources.tables import ACCESS_LOGS, read_access_logs, stream_table

    out, ckpt = str(tmp_path / "topic"), str(tmp_path / "ckpt")
    logs_stream = stream_table(spark, sf0001, ACCESS_LOGS)
    jobs.start_publisher(logs_stream, ckpt, output_path=out, trigger=RUN_TO_END).awaitTermination()
    back = ingest.curate_messages(topic.read_message_folder(spark, out))
    logs = read_access_logs(spark, sf0001)
    fields = [c for c in logs.columns if c != "event_date"]
    assert back.select(*fields).exceptAll(logs.select(*fields)).count() == 0
    assert logs.select(*fields).exceptAll(back.select(*fields)).count() == 0


def test_synthetic_publisher_writes_messages(spark, sf0001, tmp_path):
    import time

    values = synthetic.value_pools(read_access_logs(spark, sf0001))

    out, ckpt = str(tmp_path / "topic"), str(tmp_path / "ckpt")
    query = jobs.start_synthetic_publisher(
        spark, 20, values, ckpt, output_path=out, trigger={"processingTime": "1 second"}
    )
    try:
        deadline = time.time() + 60
        while time.time() < deadline and sum(p["numInputRows"] for p in query.recentProgress) == 0:
            time.sleep(0.5)
    finally:
        query.stop()
    rows = ingest.curate_messages(topic.read_message_folder(spark, out)).collect()
    assert rows and all(r["endpoint"] in values.endpoint for r in rows)


def _landed_in_order(spark, tables, steps, first_step=0, seen=None):
    seen = set() if seen is None else seen
    topic_dir = str(tables / "log_messages.parquet")
    for step, times in enumerate(steps, start=first_step):
        _land(spark, topic_dir, step, times)
        landed = set((tables / "log_messages.parquet").glob("part-*")) - seen
        for path in landed:  # files arrive one step apart, oldest first
            os.utime(path, (1_700_000_000 + 60 * step, 1_700_000_000 + 60 * step))
        seen |= landed
    return seen


LATE_STEPS = [
    ["2023-01-01T00:00:00", "2023-01-01T00:04:59", "2023-01-01T00:05:00"],
    ["2023-01-01T00:05:30", "2023-01-01T00:03:00"],
    ["2023-01-01T00:06:00"],
    ["2023-01-01T00:02:00", "2023-01-01T00:20:00"],
]


def test_late_rows_obey_the_accounting_law_in_one_replay(spark, tmp_path):
    from accesslens.plans import stream_jobs

    tables = tmp_path / "tables"
    _landed_in_order(spark, tables, LATE_STEPS)
    out = str(tmp_path / "out")
    dropped = stream_jobs.late_rows_dropped_job(
        spark, str(tables), output_dir=out, checkpoint_dir=str(tmp_path / "ckpt"), max_files_per_trigger=1
    ).first()["dropped_rows"]
    # Only 00:02:00 is not surely on time; it may be counted or dropped.
    assert 0 <= dropped <= 1
    emitted = spark.read.parquet(out).agg(F.sum("request_count")).first()[0]
    still_open = 1  # 00:20:00, in a window ending after the final watermark
    assert dropped + emitted + still_open == sum(len(s) for s in LATE_STEPS)


def test_row_arriving_after_its_window_closed_is_dropped(spark, tmp_path):
    from accesslens.plans import stream_jobs

    tables = tmp_path / "tables"
    paths = dict(output_dir=str(tmp_path / "out"), checkpoint_dir=str(tmp_path / "ckpt"), max_files_per_trigger=1)
    seen = _landed_in_order(spark, tables, LATE_STEPS[:3])
    assert stream_jobs.late_rows_dropped_job(spark, str(tables), **paths).first()["dropped_rows"] == 0
    _landed_in_order(spark, tables, LATE_STEPS[3:], first_step=3, seen=seen)
    assert stream_jobs.late_rows_dropped_job(spark, str(tables), **paths).first()["dropped_rows"] == 1
    # A rerun that finds no new data reports the same count.
    assert stream_jobs.late_rows_dropped_job(spark, str(tables), **paths).first()["dropped_rows"] == 1


def test_windowed_stream_runs_on_rocksdb_state(spark, tmp_path):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    topic_dir, out, ckpt = (str(tmp_path / p) for p in ("topic", "out", "ckpt"))
    _land(spark, topic_dir, 0, ["2023-01-01T00:00:00", "2023-01-01T00:01:00", "2023-01-01T00:09:00"])
    jobs.use_rocksdb_state(spark)
    try:
        curated = ingest.curate_messages(topic.read_message_folder_stream(spark, topic_dir))
        query = jobs.start_ip_features(curated, out, ckpt, RUN_TO_END)
        query.awaitTermination()
    finally:
        spark.conf.set(key, before)
    assert _emitted(spark, out) == [("2023-01-01 00:00:00", 2)]


def test_kafka_reader_carries_its_options(spark):
    import pytest
    from pyspark.errors import AnalysisException

    # No broker is needed: the plan's options are checked, not the data.
    try:
        stream = topic.read_topic_stream(
            spark, "broker-1:9092", "web-logs", max_offsets_per_trigger=1000, min_partitions=64
        )
    except AnalysisException as exc:
        if "kafka" not in str(exc).lower():
            raise
        pytest.skip("the Kafka connector is not on the classpath")
    plan = stream._jdf.queryExecution().logical().toString()
    for text in ("kafka", "broker-1:9092", "web-logs", "earliest", "1000", "64"):
        assert text in plan


def test_run_to_end_jobs_on_an_empty_topic_return_no_rows(spark, tmp_path):
    from accesslens.plans import stream_jobs

    tables = tmp_path / "tables"
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(str(tables / "log_messages.parquet"))
    paths = dict(output_dir=str(tmp_path / "out"), checkpoint_dir=str(tmp_path / "ckpt"))
    assert stream_jobs.ingest_log_stream_job(spark, str(tables), **paths).count() == 0
    paths = dict(output_dir=str(tmp_path / "out2"), checkpoint_dir=str(tmp_path / "ckpt2"))
    assert stream_jobs.late_rows_dropped_job(spark, str(tables), **paths).first()["dropped_rows"] == 0


def test_detection_service_agrees_with_batch_scoring(spark, sf001, tmp_path):
    """One running query trains on a log table and scores a message stream."""
    out, as_of = str(tmp_path / "anomalies"), "2026-03-16T00:00:00Z"
    logs = read_access_logs(spark, sf001)
    messages = stream_table(spark, sf001, "log_messages")
    query = jobs.start_detection_service(
        logs, messages, out, str(tmp_path / "ckpt"), "run", as_of, threshold=0.5, trigger=RUN_TO_END
    )
    query.awaitTermination()
    streamed = {(r["window"]["start"], r["ip"]) for r in spark.read.json(out).collect()}
    centres = anomaly.centres_from_rows(anomaly.train(anomaly.training_features(logs, as_of)).collect())
    features = anomaly.ip_window_features(ingest.curate_messages(read_log_messages(spark, sf001)))
    found = anomaly.detect(features, centres, threshold=0.5)
    start = F.date_format("window_start", anomaly.EXPORT_TIME_FORMAT)
    batch = {tuple(r) for r in found.select(start, "ip").collect()}
    last = max(start for start, _ in batch)
    assert streamed and streamed <= batch
    assert all(start >= last[:13] for start, _ in batch - streamed)
