"""Builders for small hand-made test tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from accesslens.schemas import CURATED_LOG_SCHEMA

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """An aware UTC datetime from ``YYYY-MM-DD HH:MM:SS[.ffffff]``."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def curated_logs(spark: SparkSession, rows) -> DataFrame:
    """Curated log rows from (time text, ip, endpoint, status, response time)."""
    full = [
        (ts(t), ip, ep, None, status, rt, None, ts(t).date())
        for t, ip, ep, status, rt in rows
    ]
    return spark.createDataFrame(full, CURATED_LOG_SCHEMA)
