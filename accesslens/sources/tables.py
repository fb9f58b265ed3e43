"""Readers for the log tables, each with its declared schema.

A table is addressed by a folder and a name: ``{folder}/{name}.parquet``,
which may be a single Parquet file or a (partitioned) directory of them.
Reading with an explicit schema skips inference and footer merging, so the
scan plans the same way at any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens import schemas

ACCESS_LOGS = "access_logs"
LOG_MESSAGES = "log_messages"
RAW_LOGS = "raw_logs"
ENDPOINT_METRICS = "endpoint_metrics"
LANDED_FILES = "landed_files"
KMEANS_CENTRES = "kmeans_centres"

_SCHEMAS = {
    ACCESS_LOGS: schemas.CURATED_LOG_SCHEMA,
    LOG_MESSAGES: schemas.MESSAGE_SCHEMA,
    RAW_LOGS: schemas.RAW_LOG_SCHEMA,
    ENDPOINT_METRICS: schemas.ENDPOINT_METRICS_SCHEMA,
    LANDED_FILES: schemas.LANDED_FILE_SCHEMA,
    KMEANS_CENTRES: schemas.CENTRES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named log table from ``folder`` with its declared schema."""
    schema = _SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a file or directory on its (Hadoop) file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a directory on its (Hadoop) file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream one named table's Parquet files, existing ones first.

    A table stored as a directory is streamed as a folder of files; a table
    stored as one file is streamed from ``folder`` with a file-name filter.
    """
    reader = spark.readStream.schema(_SCHEMAS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(folder, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def read_access_logs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ACCESS_LOGS)


def read_log_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LOG_MESSAGES)


def read_raw_logs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RAW_LOGS)


def read_endpoint_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ENDPOINT_METRICS)


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LANDED_FILES)


def read_centres(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, KMEANS_CENTRES)
