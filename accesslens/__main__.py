"""Run one job over a folder of log tables and print or save its result.

    python -m accesslens top_ips --tables /data/weblogs --as-of 2026-03-16T00:00:00Z --hours 24
    python -m accesslens curate_log_messages --tables /data/weblogs --output /data/curated
    python -m accesslens list

Job options are passed as ``--name value`` and converted to int or float
when they look like numbers; ``--save PATH`` writes the result as Parquet
instead of printing it.
"""

from __future__ import annotations

import argparse
import sys

from accesslens.plans import anomaly_jobs, file_jobs, ingest_jobs, metrics_jobs, nightly, reports, stream_jobs

JOBS = {
    "lookback_logs": reports.lookback_logs_report,
    "top_ips": reports.top_ips_report,
    "top_ips_per_day": reports.top_ips_per_day_report,
    "ip_metrics": reports.ip_metrics_report,
    "ip_metrics_all_ips": reports.ip_metrics_all_ips_report,
    "response_time_stats": reports.response_time_stats_report,
    "response_time_stats_by_endpoint": reports.response_time_stats_by_endpoint_report,
    "ip_window_activity": reports.ip_window_activity_report,
    "failed_signin_bursts": reports.failed_signin_bursts_report,
    "client_sessions": reports.client_sessions_report,
    "common_page_paths": reports.common_page_paths_report,
    "endpoint_incidents": reports.endpoint_incidents_report,
    "latency_change_points": reports.latency_change_points_report,
    "traffic_any_period": reports.traffic_any_period_report,
    "repair_endpoint_metrics": metrics_jobs.repair_endpoint_metrics_job,
    "stream_deduplicated_logs": stream_jobs.stream_deduplicated_logs_job,
    "client_drift_alerts": stream_jobs.client_drift_alerts_job,
    "reconcile_endpoint_metrics": metrics_jobs.reconcile_endpoint_metrics_job,
    "anomaly_evidence": anomaly_jobs.anomaly_evidence_job,
    "ingest_delay_report": ingest_jobs.ingest_delay_report_job,
    "status_classes_by_endpoint": reports.status_classes_by_endpoint_report,
    "bytes_sent_by_endpoint": reports.bytes_sent_by_endpoint_report,
    "parse_log_messages": ingest_jobs.parse_log_messages_job,
    "quarantine_malformed_messages": ingest_jobs.quarantine_malformed_messages_job,
    "curate_raw_logs": ingest_jobs.curate_raw_logs_job,
    "curate_log_messages": ingest_jobs.curate_log_messages_job,
    "recover_dropped_messages": ingest_jobs.recover_dropped_messages_job,
    "publish_logs_to_topic": ingest_jobs.publish_logs_to_topic_job,
    "endpoint_window_metrics": metrics_jobs.endpoint_window_metrics_job,
    "metrics_from_raw_logs": metrics_jobs.metrics_from_raw_logs_job,
    "endpoint_window_metrics_from_messages": metrics_jobs.endpoint_window_metrics_from_messages_job,
    "endpoint_metrics_report": metrics_jobs.endpoint_metrics_report_job,
    "endpoint_metrics_from_logs": metrics_jobs.endpoint_metrics_from_logs_job,
    "ip_window_features": anomaly_jobs.ip_window_features_job,
    "score_ip_windows": anomaly_jobs.score_ip_windows_job,
    "detect_anomalies_fixed_centres": anomaly_jobs.detect_anomalies_fixed_centres_job,
    "anomalies_from_messages": anomaly_jobs.anomalies_from_messages_job,
    "export_anomalies_json": anomaly_jobs.export_anomalies_json_job,
    "train_anomaly_model": anomaly_jobs.train_anomaly_model_job,
    "detect_anomalies_trained": anomaly_jobs.detect_anomalies_trained_job,
    "backtest_anomaly_detection": anomaly_jobs.backtest_anomaly_detection_job,
    "nightly_log_batch": nightly.nightly_log_batch_job,
    "list_part_files": file_jobs.list_part_files_job,
    "audit_part_files": file_jobs.audit_part_files_job,
    "union_part_files": file_jobs.union_part_files_job,
    "preview_part_files": file_jobs.preview_part_files_job,
    "preview_combined_files": file_jobs.preview_combined_files_job,
    "ingest_log_stream": stream_jobs.ingest_log_stream_job,
    "stream_curated_logs": stream_jobs.stream_curated_logs_job,
    "stream_curate_raw_logs": stream_jobs.stream_curate_raw_logs_job,
    "stream_endpoint_window_metrics": stream_jobs.stream_endpoint_window_metrics_job,
    "stream_ip_window_features": stream_jobs.stream_ip_window_features_job,
    "late_rows_dropped": stream_jobs.late_rows_dropped_job,
    "stream_anomaly_scoring": stream_jobs.stream_anomaly_scoring_job,
    "anomaly_detection_service": stream_jobs.anomaly_detection_service_job,
}


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def _options(pairs: list[str]) -> dict:
    options = {}
    it = iter(pairs)
    for key in it:
        if not key.startswith("--"):
            raise SystemExit(f"expected --name value, got {key!r}")
        name = key[2:].replace("-", "_")
        try:
            options[name] = _value(next(it))
        except StopIteration:
            raise SystemExit(f"{key} needs a value") from None
    return options


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m accesslens", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("--tables", help="folder holding the log tables as <name>.parquet")
    parser.add_argument("--save", help="write the result as Parquet to this path")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    args, rest = parser.parse_known_args(argv)
    if args.job == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.tables:
        parser.error("give a known job and --tables")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"accesslens-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables, **_options(rest))
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
