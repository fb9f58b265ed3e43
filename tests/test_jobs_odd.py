"""Jobs without reference SQL run on the odd tables and keep their invariants.

The odd tables hold NULLs in most columns, repeated rows, repeated keys,
junk event times and malformed payloads.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from accesslens.operators import ingest
from accesslens.plans import anomaly_jobs, file_jobs, ingest_jobs, stream_jobs
from accesslens.sources.tables import read_access_logs, read_landed_files, read_log_messages


def test_training_and_trained_detection(spark, odd_dir):
    model = anomaly_jobs.train_anomaly_model_job(spark, odd_dir).collect()
    assert 1 <= len(model) <= 3 and all(r["size"] > 0 for r in model)
    flagged = anomaly_jobs.detect_anomalies_trained_job(spark, odd_dir).collect()
    for r in flagged:
        d = math.hypot(r["request_count"] - r["centre_request_count"], r["avg_response_time"] - r["centre_avg_response_time"])
        assert d > 2.0 and r["distance"] == pytest.approx(d)


def test_export_matches_detection(spark, odd_dir, tmp_path):
    exported = anomaly_jobs.export_anomalies_json_job(spark, odd_dir, run_id="odd", output_dir=str(tmp_path))
    detected = anomaly_jobs.detect_anomalies_fixed_centres_job(spark, odd_dir)
    cols = ["window_start", "window_end", "ip", "request_count"]
    assert exported.select(*cols).exceptAll(detected.select(*cols)).count() == 0
    assert detected.select(*cols).exceptAll(exported.select(*cols)).count() == 0


def test_file_jobs_agree_with_each_other(spark, odd_dir):
    audit = file_jobs.audit_part_files_job(spark, odd_dir).collect()
    listed = file_jobs.list_part_files_job(spark, odd_dir).count()
    assert len(audit) == listed
    readable_rows = sum(r["n_rows"] for r in audit if r["status"] in ("ok", "empty"))
    assert file_jobs.union_part_files_job(spark, odd_dir).count() == readable_rows
    previews = file_jobs.preview_part_files_job(spark, odd_dir).collect()
    assert all(r["row_index"] < 5 for r in previews)
    assert file_jobs.preview_combined_files_job(spark, odd_dir).count() == min(5, readable_rows)
    assert read_landed_files(spark, odd_dir).count() >= listed


def test_publish_round_trips_the_seven_fields(spark, odd_dir, tmp_path):
    published = ingest_jobs.publish_logs_to_topic_job(spark, odd_dir, output_dir=str(tmp_path / "topic"))
    logs = read_access_logs(spark, odd_dir)
    assert published.count() == logs.count()
    assert published.where(F.col("key").isNotNull()).count() == 0
    fields = [c for c in logs.columns if c != "event_date"]
    back = ingest.curate_messages(published)
    assert back.select(*fields).exceptAll(logs.select(*fields)).count() == 0


def test_streaming_scoring_and_service_run_to_the_end(spark, odd_dir, tmp_path):
    scored = stream_jobs.stream_anomaly_scoring_job(
        spark, odd_dir, output_dir=str(tmp_path / "a"), checkpoint_dir=str(tmp_path / "ca"), run_id="s"
    )
    assert scored.where(F.col("distance") <= 2.0).count() == 0
    service = stream_jobs.anomaly_detection_service_job(
        spark, odd_dir, output_dir=str(tmp_path / "b"), checkpoint_dir=str(tmp_path / "cb"), run_id="t"
    )
    assert service.where(F.col("distance") <= 2.0).count() == 0


def test_late_rows_and_quarantine(spark, odd_dir, tmp_path):
    dropped = stream_jobs.late_rows_dropped_job(
        spark, odd_dir, output_dir=str(tmp_path / "f"), checkpoint_dir=str(tmp_path / "cf")
    ).first()["dropped_rows"]
    assert dropped == 0  # one micro-batch: every row is counted or still open
    quarantined = ingest_jobs.quarantine_malformed_messages_job(
        spark, odd_dir, quarantine_dir=str(tmp_path / "q"), raw_dir=str(tmp_path / "r")
    )
    parsed = ingest_jobs.parse_log_messages_job(spark, odd_dir)
    assert quarantined.count() == parsed.where(F.col("corrupt_record").isNotNull()).count()
    assert spark.read.parquet(str(tmp_path / "r")).count() == read_log_messages(spark, odd_dir).count()
