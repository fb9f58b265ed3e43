"""Intermediate tables in the session's shared checkpoint folder.

A staged table cuts lineage and survives lost executors: every executor can
read it again. The folders are unique to a run and are left to the retention
rule of the checkpoint folder, because lazy results still read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from accesslens.session import scratch_path


def stage(df: DataFrame, name: str, file_rows: int = 0) -> DataFrame:
    """Write ``df`` once and return it as read back from shared storage.

    Parquet files are written and read many rows at a time. Where single rows
    take megabytes, ``file_rows`` bounds the rows of a file, and with them the
    memory of every task that writes or reads one.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("maxRecordsPerFile", file_rows).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
