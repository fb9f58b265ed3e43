"""Physical plans: pushdown, pruning, top-k, partial limits, no Python per row."""

from __future__ import annotations

import os

import pytest

from accesslens.operators import anomaly, traffic
from accesslens.plans import anomaly_jobs, ingest_jobs, metrics_jobs, reports
from accesslens.sources.tables import read_access_logs, read_centres


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookback_filter_reaches_the_scan_and_prunes_columns(spark, sf001):
    plan = _plan(reports.top_ips_report(spark, sf001, as_of="2026-03-16T00:00:00Z"))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan
    assert "ReadSchema: struct<timestamp:timestamp,ip:string>" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("limit", [10, 5000])
def test_daily_ranking_cuts_slices_of_a_day_first(spark, sf001, limit):
    report = reports.top_ips_per_day_report(spark, sf001, limit=limit)
    plan = _plan(report)
    final, sliced = plan.index("hashpartitioning(event_date"), plan.index("_slice")
    assert f"(_place#" in plan and f"<= {limit})" in plan[plan.index("hashpartitioning(event_date") :]
    assert plan.count("Window [row_number") == 2 and final and sliced


def test_endpoint_roll_up_reads_only_the_look_back(spark, sf001):
    plan = _plan(metrics_jobs.endpoint_metrics_from_logs_job(spark, sf001, as_of="2026-03-16T00:00:00Z"))
    pushed = plan[plan.index("PushedFilters") :]
    assert "GreaterThanOrEqual(timestamp" in pushed and "LessThanOrEqual(times" in pushed


def test_reports_can_skip_dates_of_curated_tables(spark, sf001, tmp_path):
    ingest_jobs.curate_raw_logs_job(spark, sf001, output_dir=str(tmp_path / "access_logs.parquet"))
    period = {"as_of": "2026-03-10T12:00:00Z", "hours": 24}
    skipping = reports.ip_metrics_all_ips_report(spark, str(tmp_path), **period, skip_dates=True)
    assert "PartitionFilters: [isnotnull(event_date" in _plan(skipping)
    assert skipping.exceptAll(reports.ip_metrics_all_ips_report(spark, str(tmp_path), **period)).count() == 0


@pytest.mark.parametrize(
    "job",
    [
        ingest_jobs.curate_log_messages_job,
        ingest_jobs.curate_raw_logs_job,
        metrics_jobs.endpoint_window_metrics_job,
        metrics_jobs.metrics_from_raw_logs_job,
    ],
)
def test_each_date_is_written_by_few_tasks(spark, sf001, tmp_path, job):
    job(spark, sf001, output_dir=str(tmp_path / "out"))
    dates = [d for d in (tmp_path / "out").iterdir() if d.is_dir()]
    written = sum(len(list(d.glob("*.parquet"))) for d in dates)
    assert len(dates) <= written <= 2 * len(dates)


def test_scoring_runs_no_python_and_no_join(spark, sf001):
    centres = anomaly.load_centres(read_centres(spark, sf001))
    plan = _plan(anomaly.score(anomaly.ip_window_features(read_access_logs(spark, sf001)), centres))
    for node in ("BatchEvalPython", "ArrowEvalPython", "Join", "CartesianProduct"):
        assert node not in plan


def test_parsing_runs_no_python(spark, sf001):
    plan = _plan(ingest_jobs.parse_log_messages_job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_aggregates_combine_before_the_shuffle(spark, sf001):
    plan = _plan(traffic.ip_metrics_all_ips(read_access_logs(spark, sf001), "2026-03-16T00:00:00Z", 24))
    assert "partial_count" in plan and "partial_avg" in plan


def test_curated_tables_are_partitioned_by_date(spark, sf001, tmp_path):
    out = str(tmp_path / "curated")
    ingest_jobs.curate_raw_logs_job(spark, sf001, output_dir=out)
    assert any(name.startswith("event_date=") for name in os.listdir(out))
    anomaly_jobs.ip_window_features_job(spark, sf001)


def test_curated_look_back_can_skip_date_partitions(spark, sf001, tmp_path):
    out = str(tmp_path / "curated")
    curated = ingest_jobs.curate_raw_logs_job(spark, sf001, output_dir=out)
    as_of = "2026-03-10T12:00:00Z"
    pruned = traffic.top_ips(traffic.restrict_to_dates(curated, as_of, 24), as_of, 24)
    plan = _plan(pruned)
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert "GreaterThanOrEqual(timestamp" in plan
    unpruned = traffic.top_ips(curated, as_of, 24)
    assert sorted(map(tuple, pruned.collect())) == sorted(map(tuple, unpruned.collect()))


def test_command_line_lists_and_runs_jobs(spark, sf0001, capsys):
    from accesslens.__main__ import JOBS, main

    assert main(["list"]) == 0
    assert "top_ips" in capsys.readouterr().out
    assert main(["top_ips", "--tables", sf0001, "--limit", "3", "--hours", "48"]) == 0
    assert "request_count" in capsys.readouterr().out
    assert "ip_metrics" in JOBS


def test_command_line_saves_results(spark, sf0001, tmp_path):
    from accesslens.__main__ import main

    out = str(tmp_path / "top")
    assert main(["top_ips", "--tables", sf0001, "--save", out]) == 0
    assert spark.read.parquet(out).columns == ["rank", "ip", "request_count"]


def test_written_files_are_cut_at_the_row_cap(spark, sf001, tmp_path):
    import pyarrow.parquet as pq

    from accesslens.operators import ingest
    from accesslens.sources.tables import read_raw_logs

    out = tmp_path / "curated"
    curated = ingest.curate_raw_logs(read_raw_logs(spark, sf001)).coalesce(1)
    ingest_jobs.write_curated(curated, str(out), max_rows_per_file=100)
    per_file = [pq.read_metadata(p).num_rows for p in out.glob("event_date=*/*.parquet")]
    assert per_file and max(per_file) <= 100
    assert sum(per_file) == curated.count()
