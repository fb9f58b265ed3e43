"""Landed-folder jobs over the stored folder listing (``landed_files``).

For a live folder, read it with ``files.read_landed_folder`` and call the
operators in ``accesslens.operators.files`` directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.operators import files
from accesslens.session import configure_session
from accesslens.sources.tables import read_landed_files


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure_session(spark)
    return read_landed_files(spark, tables_dir)


def list_part_files_job(
    spark: SparkSession, tables_dir: str, directory: str = files.DEFAULT_DIRECTORY
) -> DataFrame:
    """Part files directly inside ``directory``, with sizes."""
    return files.list_part_files(_landed(spark, tables_dir), directory)


def audit_part_files_job(
    spark: SparkSession, tables_dir: str, directory: str = files.DEFAULT_DIRECTORY
) -> DataFrame:
    """Readability status and row count of every listed part file."""
    return files.audit_part_files(_landed(spark, tables_dir), directory)


def union_part_files_job(
    spark: SparkSession, tables_dir: str, directory: str = files.DEFAULT_DIRECTORY
) -> DataFrame:
    """Rows of all readable part files, aligned by column name."""
    return files.union_part_files(_landed(spark, tables_dir), directory)


def preview_part_files_job(
    spark: SparkSession,
    tables_dir: str,
    directory: str = files.DEFAULT_DIRECTORY,
    n: int = files.DEFAULT_PREVIEW_ROWS,
) -> DataFrame:
    """First rows of each readable, non-empty part file."""
    return files.preview_part_files(_landed(spark, tables_dir), directory, n)


def preview_combined_files_job(
    spark: SparkSession,
    tables_dir: str,
    directory: str = files.DEFAULT_DIRECTORY,
    n: int = files.DEFAULT_PREVIEW_ROWS,
) -> DataFrame:
    """First rows of the combined part files, by path then position."""
    return files.preview_combined_files(_landed(spark, tables_dir), directory, n)
