"""Synthetic logs: value ranges, partition independence, round trip."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from accesslens.operators import ingest, synthetic
from accesslens.sources.tables import read_access_logs


@pytest.fixture(scope="module")
def values(spark, data_root):
    return synthetic.value_pools(read_access_logs(spark, os.path.join(data_root, "sf0.001")))


def test_values_come_from_the_supplied_log(spark, data_root, values):
    rows = synthetic.synthetic_logs(spark, 2000, values, seed=7)
    logs = read_access_logs(spark, os.path.join(data_root, "sf0.001"))
    for name in ("endpoint", "user_agent", "status_code"):
        assert rows.select(name).distinct().exceptAll(logs.select(name).distinct()).count() == 0
    for name in ("response_time", "bytes_sent"):
        low, high = rows.agg(F.min(name), F.max(name)).first()
        least, most = logs.where(f"{name} >= 0").agg(F.min(name), F.max(name)).first()
        assert least - 0.001 <= low <= high <= most
    octets = F.split("ip", r"\.")
    bad = rows.where(
        (F.size(octets) != 4)
        | ~octets[0].cast("int").between(1, 255)
        | ~octets[1].cast("int").between(0, 255)
        | ~octets[2].cast("int").between(0, 255)
        | ~octets[3].cast("int").between(0, 255)
    )
    assert bad.count() == 0


def test_rows_do_not_depend_on_partitioning(spark, values):
    one = synthetic.synthetic_logs(spark, 500, values, num_partitions=1)
    many = synthetic.synthetic_logs(spark, 500, values, num_partitions=9)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_seed_changes_the_draws(spark, values):
    a = synthetic.synthetic_logs(spark, 200, values, seed=1).select("ip")
    b = synthetic.synthetic_logs(spark, 200, values, seed=2).select("ip")
    assert a.exceptAll(b).count() > 0


def test_messages_round_trip(spark, values):
    rows = synthetic.synthetic_logs(spark, 300, values)
    back = ingest.curate_messages(synthetic.synthetic_messages(rows))
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
