"""The nightly batch: one run over the whole topic fills every table that follows from it."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.operators import anomaly, ingest, metrics
from accesslens.plans.ingest_jobs import write_curated
from accesslens.schemas import LOG_FIELDS
from accesslens.session import configure_session, scratch_path
from accesslens.sources.tables import path_exists, read_centres, read_log_messages


def _batch_name(messages: DataFrame, *parameters) -> str:
    """A name that only the same message positions and parameters give again."""
    place = F.xxhash64("partition", "offset").cast("decimal(38,0)")
    extent = messages.agg(F.count(F.lit(1)), F.sum(place)).first()
    return hashlib.sha256(repr((*extent, *parameters)).encode()).hexdigest()[:16]


def _write_parquet(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path)


def _stored(rows: DataFrame, folder: str, write: Callable[[DataFrame, str], None] = _write_parquet) -> DataFrame:
    """``rows`` as stored under ``folder``, written only if no earlier run finished them.

    Attempts are numbered. One that a failed run left unfinished is passed
    over and stays as it is.
    """
    spark = rows.sparkSession
    for attempt in count(1):
        path = f"{folder}/{attempt}"
        if not path_exists(spark, path):
            write(rows, path)
        if path_exists(spark, f"{path}/_SUCCESS"):
            return spark.read.schema(rows.schema).parquet(path)


def _summary(name: str, table: DataFrame, time: str | None = None) -> DataFrame:
    first, last = (F.min(time), F.max(time)) if time else (F.lit(None).cast("timestamp"),) * 2
    totals = table.agg(F.count(F.lit(1)).alias("row_count"), first.alias("first_event"), last.alias("last_event"))
    return totals.select(F.lit(name).alias("table_name"), "*")


def nightly_log_batch_job(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    threshold: float = anomaly.DEFAULT_THRESHOLD,
    max_centres: int = anomaly.MAX_CENTRES,
) -> DataFrame:
    """Fill the raw, quarantine, curated, metrics and anomaly tables, and report what each holds.

    The tables lie in ``<output_dir>/<batch>/<table>/<attempt>``, where the
    batch is named by the topic's contents and the parameters. A rerun over
    the same topic therefore finds the finished tables and writes none twice,
    and a run that failed goes on with the first table that is not finished.
    Every message is parsed once. Malformed ones go to the quarantine table
    and, as far as they can be read, to the raw table.
    """
    configure_session(spark)
    messages = read_log_messages(spark, tables_dir)
    centres = anomaly.load_centres(read_centres(spark, tables_dir), max_centres)
    root = (output_dir or scratch_path(spark, "nightly")).rstrip("/")
    batch = f"{root}/{_batch_name(messages, float(threshold), centres)}"

    checked = _stored(ingest.check_messages(messages), f"{batch}/checked_messages")
    raw = _stored(checked.select(*LOG_FIELDS), f"{batch}/raw")
    quarantine = _stored(ingest.quarantined(checked), f"{batch}/quarantine")
    curated = _stored(ingest.curate_raw_logs(raw), f"{batch}/curated", write_curated)
    windows = _stored(metrics.endpoint_window_metrics(curated), f"{batch}/endpoint_metrics", metrics.write_window_metrics)
    found = anomaly.detect(anomaly.ip_window_features(curated), centres, threshold)
    anomalies = _stored(found, f"{batch}/anomalies")

    summaries = [
        _summary("raw", raw),
        _summary("quarantine", quarantine),
        _summary("curated", curated, "timestamp"),
        _summary("endpoint_metrics", windows, "window_start"),
        _summary("anomalies", anomalies, "window_start"),
    ]
    return reduce(DataFrame.unionByName, summaries)
