"""Structured Streaming jobs: ingest, curation, windowed metrics, scoring.

Every job takes a streaming DataFrame (from ``sources.topic``), applies the
same column functions as the batch jobs and starts one checkpointed query
with a file sink. File sinks commit each micro-batch atomically through
their ``_spark_metadata`` log, so a query restarted from its checkpoint
after a failure neither loses nor repeats rows. The checkpoint must be a
folder of its own, apart from the output.

Windowed jobs use a one-minute event-time watermark and append mode: a
window is written once, when the watermark passes its end; rows that
arrive after their window closed are dropped by Spark (and counted in the
query's ``numRowsDroppedByWatermark`` metric).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accesslens.functions.windows import WATERMARK_DELAY
from accesslens.operators import anomaly, drift, ingest, metrics, synthetic

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, off the JVM heap.

    Worth it when one window holds many distinct clients. Set it before a
    query's first run; the checkpoint records the provider.
    """
    spark.conf.set(_STATE_STORE, ROCKSDB_PROVIDER)


def _check_apart(output_path: str, checkpoint_path: str) -> None:
    out = output_path.rstrip("/") + "/"
    ckpt = checkpoint_path.rstrip("/") + "/"
    if ckpt.startswith(out) or out.startswith(ckpt):
        raise ValueError("the checkpoint must not lie inside the output folder, nor the reverse")


def _start(writer, trigger: dict | None, query_name: str | None) -> StreamingQuery:
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def _file_sink(
    stream: DataFrame,
    output_path: str,
    checkpoint_path: str,
    fmt: str = "parquet",
    partition_by: str | None = None,
    options: dict | None = None,
):
    _check_apart(output_path, checkpoint_path)
    writer = (
        stream.writeStream.format(fmt)
        .outputMode("append")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
    )
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return writer


def start_raw_ingest(
    messages: DataFrame,
    output_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Topic messages to an append-only raw Parquet folder, one row per message."""
    raw = ingest.parse_messages(messages, keep_position=False)
    return _start(_file_sink(raw, output_path, checkpoint_path), trigger, query_name)


def start_quarantine(
    messages: DataFrame,
    output_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Malformed messages, with the reason, to their own Parquet folder.

    Run it beside ``start_raw_ingest`` on the same source, each query with
    its own checkpoint: valid messages keep flowing to the raw folder.
    """
    flagged = ingest.quarantine_messages(messages)
    return _start(_file_sink(flagged, output_path, checkpoint_path), trigger, query_name)


def start_curation(
    messages: DataFrame,
    output_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Topic messages parsed and curated into a date-partitioned table."""
    curated = ingest.curate_messages(messages)
    sink = _file_sink(curated, output_path, checkpoint_path, partition_by="event_date")
    return _start(sink, trigger, query_name)


def start_deduplicated_curation(
    messages: DataFrame,
    output_path: str,
    checkpoint_path: str,
    within_minutes: int = 1,
    lag_minutes: int = 10,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Curated rows of the topic, in which a message its producer sent again lands once.

    The digests of recent payloads are kept in the checkpoint, so a retry
    that arrives after a restart is left out, too.
    """
    return start_curation(ingest.without_retries(messages, within_minutes, lag_minutes), output_path, checkpoint_path, trigger, query_name)


def start_client_drift_alerts(
    curated: DataFrame,
    output_path: str,
    checkpoint_path: str,
    min_history: int = drift.DEFAULT_MIN_HISTORY,
    factor: float = drift.DEFAULT_FACTOR,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Alerts for clients that send far more requests than in their last 24 hours, as windows close.

    The state needs RocksDB; other queries of the session keep their state store.
    """
    spark = curated.sparkSession
    usual = spark.conf.get(_STATE_STORE)
    use_rocksdb_state(spark)
    try:
        alerts = drift.client_drift_alerts(curated, min_history, factor)
        return _start(_file_sink(alerts, output_path, checkpoint_path), trigger, query_name)
    finally:
        spark.conf.set(_STATE_STORE, usual)


def start_raw_curation(
    raw_rows: DataFrame,
    output_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Landed raw-log rows curated into a date-partitioned table as they land."""
    curated = ingest.curate_raw_logs(raw_rows)
    sink = _file_sink(curated, output_path, checkpoint_path, partition_by="event_date")
    return _start(sink, trigger, query_name)


def watermarked(curated: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    return curated.withWatermark("timestamp", delay)


def start_endpoint_metrics(
    curated: DataFrame,
    output_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Five-minute endpoint metrics, each window written once it closes."""
    window_rows = metrics.endpoint_window_metrics(watermarked(curated))
    sink = _file_sink(window_rows, output_path, checkpoint_path, partition_by="event_date")
    return _start(sink, trigger, query_name)


def start_ip_features(
    curated: DataFrame,
    output_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Per-client five-minute features, each window written once it closes."""
    features = anomaly.streaming_ip_window_features(curated)
    return _start(_file_sink(features, output_path, checkpoint_path), trigger, query_name)


def anomaly_records(anomalies: DataFrame, run_id: str) -> DataFrame:
    """Anomalies in their exported shape: window object plus ``run_id``."""
    window = F.struct(F.col("window_start").alias("start"), F.col("window_end").alias("end"))
    return anomalies.select(
        window.alias("window"),
        "ip",
        "request_count",
        "avg_response_time",
        "distance",
        F.lit(run_id).alias("run_id"),
    )


def start_anomaly_scoring(
    curated: DataFrame,
    centres: list[anomaly.Centre],
    output_path: str,
    checkpoint_path: str,
    run_id: str,
    threshold: float = anomaly.DEFAULT_THRESHOLD,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Score closing client windows against ``centres``; append anomalies as JSON Lines."""
    features = anomaly.streaming_ip_window_features(curated)
    records = anomaly_records(anomaly.detect(features, centres, threshold), run_id)
    options = {"timestampFormat": anomaly.EXPORT_TIME_FORMAT, "timeZone": "UTC", "ignoreNullFields": "false"}
    sink = _file_sink(records, output_path, checkpoint_path, fmt="json", options=options)
    return _start(sink, trigger, query_name)


def start_detection_service(
    logs: DataFrame,
    messages: DataFrame,
    output_path: str,
    checkpoint_path: str,
    run_id: str,
    as_of,
    training_hours: int = 24,
    k: int = anomaly.DEFAULT_K,
    seed: int = anomaly.DEFAULT_SEED,
    threshold: float = anomaly.DEFAULT_THRESHOLD,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Train on the recent request log, then score a live message stream.

    ``logs`` is a curated log table, of which the ``training_hours`` before
    ``as_of`` are learned from; ``messages`` is any message stream, such as
    ``topic.read_topic_stream`` gives. Returns the running query, which
    appends anomalies as JSON Lines while windows close.
    """
    features = anomaly.training_features(logs, as_of, training_hours)
    centres = anomaly.centres_from_rows(anomaly.train(features, k=k, seed=seed).collect())
    curated = ingest.curate_messages(messages)
    return start_anomaly_scoring(
        curated, centres, output_path, checkpoint_path, run_id, threshold, trigger, query_name
    )


def final_watermark(query: StreamingQuery):
    """The query's event-time watermark after its last batch, as ISO text."""
    progress = query.lastProgress or {}
    return (progress.get("eventTime") or {}).get("watermark")


def checkpoint_watermark(spark: SparkSession, checkpoint_path: str):
    """The latest event-time watermark recorded in a query's checkpoint.

    Each entry of the checkpoint's offset log records the watermark its
    batch ran with; the newest is the query's watermark, also after a run
    that found no new data. Returns an aware UTC datetime, or None before
    the first batch.
    """
    import datetime as dt

    offsets = f"{checkpoint_path.rstrip('/')}/offsets"
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(offsets)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    entries = spark.read.text(offsets)
    millis = entries.agg(
        F.max(F.get_json_object("value", "$.batchWatermarkMs").cast("long")).alias("w")
    ).first()["w"]
    if millis is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=millis)


def _message_sink(
    messages: DataFrame,
    checkpoint_path: str,
    output_path: str | None,
    bootstrap_servers: str | None,
    topic: str,
):
    if bootstrap_servers:
        return (
            messages.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint_path)
        )
    if not output_path:
        raise ValueError("give bootstrap_servers or output_path")
    return _file_sink(messages, output_path, checkpoint_path)


def start_publisher(
    logs: DataFrame,
    checkpoint_path: str,
    output_path: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str = "web-logs",
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Replay curated log rows into the topic (or a message folder) as they come.

    Each row becomes one keyless JSON message, so downstream ingest and
    detection streams can be fed from stored history.
    """
    sink = _message_sink(ingest.encode_logs(logs), checkpoint_path, output_path, bootstrap_servers, topic)
    return _start(sink, trigger, query_name)


def start_synthetic_publisher(
    spark: SparkSession,
    rows_per_second: int,
    values: synthetic.ValuePools,
    checkpoint_path: str,
    output_path: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str = "web-logs",
    seed: int = 42,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Publish synthetic log messages at a steady rate, as live traffic.

    Messages go to a Kafka topic when ``bootstrap_servers`` is given, else
    to the message folder ``output_path``.
    """
    rows = synthetic.synthetic_log_stream(spark, rows_per_second, values, seed)
    messages = synthetic.synthetic_messages(rows)
    sink = _message_sink(messages, checkpoint_path, output_path, bootstrap_servers, topic)
    return _start(sink, trigger, query_name)
