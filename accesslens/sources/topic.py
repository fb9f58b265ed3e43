"""The web-logs topic: Kafka when brokers are given, else a message folder.

A message folder holds Parquet files of Kafka-shaped rows (at least
``key`` and ``value``); it lets every job run, and be tested, without a
broker, and it is also what a topic archive looks like. Kafka access needs
the ``spark-sql-kafka-0-10`` package matching the Spark build on the
classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from accesslens.schemas import MESSAGE_SCHEMA

DEFAULT_TOPIC = "web-logs"

# Columns a message folder needs; the broker columns are optional.
FOLDER_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)


def read_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Stream a Kafka topic; rows carry key, value, topic, partition, offset, ...

    ``max_offsets_per_trigger`` bounds a micro-batch; ``min_partitions``
    splits busy topic partitions over more tasks, since parsing payloads
    costs far more than fetching them.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def read_message_folder_stream(
    spark: SparkSession,
    path: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet message files that land in folder ``path``.

    Files already present are read first (the folder's earliest offsets),
    then new files as they arrive. ``file_glob`` restricts the file names
    read, e.g. to one table's file in a folder holding several.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_message_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a message folder written by ``write_message_folder``."""
    return spark.read.schema(FOLDER_MESSAGE_SCHEMA).parquet(path)


def write_message_folder(messages: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Append-style write of ``key``/``value`` messages to a folder."""
    messages.select("key", "value").write.mode(mode).parquet(path)


def write_topic(messages: DataFrame, bootstrap_servers: str, topic: str = DEFAULT_TOPIC) -> None:
    """Publish ``key``/``value`` messages to a Kafka topic in one batch."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
