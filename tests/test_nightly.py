"""The nightly batch fills each table as the single jobs do, once."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from accesslens.plans import anomaly_jobs, ingest_jobs, metrics_jobs, nightly


def files_below(folder):
    return sorted(os.path.join(at, name) for at, _, names in os.walk(folder) for name in names)


def report(spark, tables, out):
    return {r["table_name"]: r[1:] for r in nightly.nightly_log_batch_job(spark, tables, output_dir=out).collect()}


def test_tables_hold_what_the_single_jobs_return(spark, odd_dir, scratch):
    got = report(spark, odd_dir, scratch)
    single = {
        "raw": (ingest_jobs.parse_log_messages_job(spark, odd_dir), None),
        "quarantine": (ingest_jobs.quarantine_malformed_messages_job(spark, odd_dir), None),
        "curated": (ingest_jobs.curate_log_messages_job(spark, odd_dir), "timestamp"),
        "endpoint_metrics": (metrics_jobs.endpoint_window_metrics_from_messages_job(spark, odd_dir), "window_start"),
        "anomalies": (anomaly_jobs.anomalies_from_messages_job(spark, odd_dir), "window_start"),
    }
    assert set(got) == set(single)
    for name, (table, time) in single.items():
        ends = table.agg(F.min(time), F.max(time)).first() if time else (None, None)
        assert got[name] == (table.count(), *ends)
    (batch,) = os.listdir(scratch)
    stored = spark.read.parquet(f"{scratch}/{batch}/curated/1").select(*single["curated"][0].columns)
    assert stored.exceptAll(single["curated"][0]).isEmpty()


def test_a_rerun_writes_nothing_and_a_failed_table_is_written_anew(spark, sf0001, scratch):
    first = report(spark, sf0001, scratch)
    files = files_below(scratch)
    assert report(spark, sf0001, scratch) == first and files_below(scratch) == files
    (batch,) = os.listdir(scratch)
    # As a run leaves it that fails while it writes this table.
    os.remove(f"{scratch}/{batch}/anomalies/1/_SUCCESS")
    assert report(spark, sf0001, scratch) == first
    assert sorted(os.listdir(f"{scratch}/{batch}/anomalies")) == ["1", "2"]


def test_an_empty_topic_gives_five_empty_tables(spark, sf0001, scratch):
    tables = f"{scratch}/tables"
    spark.read.parquet(f"{sf0001}/log_messages.parquet").limit(0).write.parquet(f"{tables}/log_messages.parquet")
    shutil.copy(f"{sf0001}/kmeans_centres.parquet", f"{tables}/kmeans_centres.parquet")
    assert set(report(spark, tables, f"{scratch}/out").values()) == {(0, None, None)}
