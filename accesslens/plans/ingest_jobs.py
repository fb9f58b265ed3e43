"""Batch ingest jobs over a folder of log tables.

Jobs that produce a table write it, partitioned by ``event_date`` where the
table is a curated log, and return it read back from storage, so callers
get the stored result and no lineage back to the messages. Output folders
default to fresh folders under the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions import payload
from accesslens.functions.eventtime import parse_event_time
from accesslens.operators import ingest, recovery
from accesslens.schemas import CURATED_LOG_SCHEMA, LOG_FIELDS
from accesslens.session import scratch_path, configure_session
from accesslens.sources import topic
from accesslens.sources.tables import read_access_logs, read_log_messages, read_raw_logs


# Rows per written file: a task holding a busy day writes several files of
# bounded size instead of one very large one.
MAX_ROWS_PER_FILE = 5_000_000


def write_curated(
    curated: DataFrame, path: str, mode: str = "errorifexists", max_rows_per_file: int = MAX_ROWS_PER_FILE
) -> None:
    """Write curated log rows as Parquet partitioned by UTC ``event_date``.

    Rows are rebalanced by date first, so a date is written by few tasks and
    a busy one is still split over several.
    """
    (
        curated.hint("rebalance", "event_date")
        .write.mode(mode)
        .option("maxRecordsPerFile", str(max_rows_per_file))
        .partitionBy("event_date")
        .parquet(path)
    )


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """Read a curated log table written by ``write_curated``."""
    return spark.read.schema(CURATED_LOG_SCHEMA).parquet(path)


def parse_log_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message parsed into the seven log fields, keyed by position."""
    configure_session(spark)
    return ingest.parse_messages(read_log_messages(spark, tables_dir))


def quarantine_malformed_messages_job(
    spark: SparkSession,
    tables_dir: str,
    quarantine_dir: str | None = None,
    raw_dir: str | None = None,
) -> DataFrame:
    """Split malformed messages into a quarantine folder; parse all to raw.

    The raw folder receives every message as parsed (malformed payloads as
    all-NULL or partly NULL rows), the quarantine folder the malformed ones
    with their reason. Returns the quarantine table read back.
    """
    configure_session(spark)
    quarantine_dir = quarantine_dir or scratch_path(spark, "quarantine")
    raw_dir = raw_dir or scratch_path(spark, "raw-logs")
    # Stored once, so that the two outputs do not parse the topic twice.
    checked_dir = scratch_path(spark, "checked-messages")
    checked = ingest.check_messages(read_log_messages(spark, tables_dir))
    checked.write.parquet(checked_dir)
    checked = spark.read.schema(checked.schema).parquet(checked_dir)
    checked.select(*LOG_FIELDS).write.parquet(raw_dir)
    ingest.quarantined(checked).write.parquet(quarantine_dir)
    return spark.read.schema(
        "partition INT, offset BIGINT, value STRING, reason STRING"
    ).parquet(quarantine_dir)


def curate_raw_logs_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Curate the landed raw logs into a date-partitioned curated table."""
    configure_session(spark)
    output_dir = output_dir or scratch_path(spark, "curated-logs")
    write_curated(ingest.curate_raw_logs(read_raw_logs(spark, tables_dir)), output_dir)
    return read_curated(spark, output_dir)


def curate_log_messages_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and curate all topic messages into a date-partitioned table."""
    configure_session(spark)
    output_dir = output_dir or scratch_path(spark, "curated-logs")
    write_curated(ingest.curate_messages(read_log_messages(spark, tables_dir)), output_dir)
    return read_curated(spark, output_dir)


def publish_logs_to_topic_job(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    bootstrap_servers: str | None = None,
    topic_name: str = topic.DEFAULT_TOPIC,
) -> DataFrame:
    """Replay the curated log as JSON messages into a topic or folder.

    With ``bootstrap_servers`` the messages go to that Kafka topic and the
    encoded messages are returned; otherwise they are written to a message
    folder and returned read back from it.
    """
    configure_session(spark)
    messages = ingest.encode_logs(read_access_logs(spark, tables_dir))
    if bootstrap_servers:
        topic.write_topic(messages, bootstrap_servers, topic_name)
        return messages
    output_dir = output_dir or scratch_path(spark, "messages")
    topic.write_message_folder(messages, output_dir)
    return topic.read_message_folder(spark, output_dir).select("key", "value")


def ingest_delay_report_job(spark: SparkSession, tables_dir: str, late_after_seconds: int = 60) -> DataFrame:
    """How late requests reach the topic, hour by hour, to choose the streams' watermark."""
    configure_session(spark)
    return ingest.ingest_delays(read_log_messages(spark, tables_dir), late_after_seconds)


def recover_dropped_messages_job(spark: SparkSession, tables_dir: str, curated_dir: str | None = None) -> DataFrame:
    """Add requests that curation dropped, but whose payload tells their time, to the curated table.

    ``curated_dir`` is a table written by ``curate_log_messages_job`` from
    the same topic; without one, it is written here first. A rerun adds no
    row twice. Returns every recovered row with its message's position.
    """
    configure_session(spark)
    checked_dir, recovered_dir = scratch_path(spark, "checked-messages"), scratch_path(spark, "recovered-messages")
    parsed = payload.with_log_fields(read_log_messages(spark, tables_dir).select("partition", "offset", "value"), reason=True)
    whole = F.coalesce(F.col("malformed_reason") != payload.REASON_NOT_OBJECT, F.lit(True))
    raw = parsed.select("partition", "offset", *payload.log_field_columns(), "payload_text", whole.alias("is_object"))
    # Stored once, so that curated and dropped messages are parsed together.
    timed = ingest.observed(raw, "payload_checks").withColumn("timed", parse_event_time(F.col("timestamp")).isNotNull())
    timed = timed.withColumn("payload_text", F.when(~F.col("timed"), F.col("payload_text")))
    timed.write.partitionBy("timed").parquet(checked_dir)
    checked = spark.read.schema(timed.schema).parquet(checked_dir)

    curated = ingest.curate_raw_logs(checked.where("timed"))
    recovery.recover_messages(checked.where("not timed and payload_text != ''")).write.parquet(recovered_dir)
    recovered = spark.read.parquet(recovered_dir)
    if curated_dir is None:
        curated_dir = scratch_path(spark, "curated-logs")
        write_curated(curated, curated_dir)
    missing = recovery.rows_to_add(recovered, curated, read_curated(spark, curated_dir))
    write_curated(missing, curated_dir, mode="append")
    return recovered
