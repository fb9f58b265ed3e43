"""Session helpers: UTC handling and shared scratch locations.

Jobs that must write intermediate or output tables place them under the
session's reliable checkpoint directory, which on a cluster is a shared
file system every executor can reach. A machine-local fallback is only
created for local-mode sessions (tests, notebooks).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def configure_session(spark: SparkSession) -> None:
    """Session settings every job relies on.

    * UTC session time zone, the zone every log time is in.
    * Parquet timestamps written as ``TIMESTAMP_MICROS`` rather than the
      legacy INT96, so later range filters on event time are pushed into
      the scan and skip row groups by their statistics.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, creating one only locally.

    The setting is read from the running context. When it is unset and the
    master is local, a private temporary folder is used; on a cluster an
    unset checkpoint directory is an error, because a machine-local folder
    would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(_CHECKPOINT_KEY, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set; point it at a shared folder "
            "(HDFS, S3, ...) before running jobs that write scratch tables"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="accesslens-checkpoints-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/accesslens/{name}-{uuid.uuid4().hex}"
