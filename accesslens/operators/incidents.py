"""Periods in which an endpoint mostly failed, and what happened around them.

Everything follows from one row per five-minute window and endpoint. What came
before a period, and what else failed during it, are running totals over these
rows, so that no request is compared with another and no period with another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.windows import WINDOW_WIDTH, flatten_window, time_window

DEFAULT_MIN_REQUESTS = 10
DEFAULT_FAILURE_SHARE = 0.5


def _overlaps(incidents: DataFrame) -> DataFrame:
    """Add how many incidents of other endpoints share time with each.

    An incident shares time with those that began before its end and did not
    end by its start. One row per instant holds how many have begun and ended.
    """
    marks = incidents.select(F.explode(F.array(
        F.struct(F.col("incident_start").alias("at"), F.lit(1).alias("begun"), F.lit(0).alias("ended")),
        F.struct(F.col("incident_end").alias("at"), F.lit(0).alias("begun"), F.lit(1).alias("ended")),
    )).alias("m")).select("m.*")
    instants = marks.groupBy("at").agg(F.sum("begun").alias("begun"), F.sum("ended").alias("ended"))
    # At most one row for every five minutes, so a single task can add them up.
    so_far = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = instants.select(
        "at", F.sum("ended").over(so_far).alias("ended"), (F.sum("begun").over(so_far) - F.col("begun")).alias("begun_before")
    )
    at_start = totals.select(F.col("at").alias("incident_start"), F.col("ended").alias("_ended"))
    at_end = totals.select(F.col("at").alias("incident_end"), F.col("begun_before").alias("_begun"))
    others = (F.col("_begun") - F.col("_ended") - 1).alias("overlapping_incidents")
    return incidents.join(at_start, "incident_start").join(at_end, "incident_end").select(*incidents.columns, others)


def endpoint_incidents(
    logs: DataFrame, min_requests: int = DEFAULT_MIN_REQUESTS, failure_share: float = DEFAULT_FAILURE_SHARE
) -> DataFrame:
    """One row per incident: a longest run of neighbouring windows in which an endpoint mostly failed.

    A window counts when it has at least ``min_requests`` requests to the
    endpoint and at least ``failure_share`` of them were answered with 400 or
    above. A NULL endpoint is an endpoint of its own; a NULL status is
    neither failure nor success. ``last_success`` is the endpoint's latest
    success before the incident; ``failing_clients`` are the distinct
    addresses among the failed requests.
    """
    failed = F.col("status_code") >= 400
    by_window = logs.groupBy(time_window("timestamp", WINDOW_WIDTH).alias("window"), "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(failed).alias("failed_requests"),
        F.max(F.when(F.col("status_code") < 400, F.col("timestamp"))).alias("success"),
    )
    history = Window.partitionBy("endpoint").orderBy("window_start")
    before = history.rowsBetween(Window.unboundedPreceding, -1)
    bad = by_window.select(*flatten_window(), "endpoint", "requests", "failed_requests", "success").withColumn("last_success", F.max("success").over(before))
    bad = bad.where((F.col("requests") >= min_requests) & (F.col("failed_requests") >= failure_share * F.col("requests")))
    begins = F.when(~F.lag("window_end").over(history).eqNullSafe(F.col("window_start")), F.col("window_start"))
    placed = bad.withColumn("_begins", begins).withColumn("incident_start", F.last("_begins", ignorenulls=True).over(history))

    incidents = placed.groupBy("endpoint", "incident_start").agg(
        F.max("window_end").alias("incident_end"),
        F.sum("requests").alias("requests"),
        F.sum("failed_requests").alias("failed_requests"),
        F.min_by("last_success", "window_start").alias("last_success"),
    )
    windows = placed.select(F.col("endpoint").alias("_endpoint"), F.col("window_start").alias("_window"), "incident_start")
    failures = logs.where(failed & F.col("ip").isNotNull()).select("endpoint", time_window("timestamp", WINDOW_WIDTH)["start"].alias("_start"), "ip").distinct()
    same = F.col("endpoint").eqNullSafe(F.col("_endpoint")) & (F.col("_start") == F.col("_window"))
    clients = failures.join(windows, same).select("endpoint", "incident_start", "ip").distinct().groupBy("endpoint", "incident_start").count()
    clients = clients.select(F.col("endpoint").alias("_endpoint"), F.col("incident_start").alias("_incident"), F.col("count").alias("clients"))
    whole = F.col("endpoint").eqNullSafe(F.col("_endpoint")) & (F.col("incident_start") == F.col("_incident"))
    found = incidents.join(clients, whole, "left").select(
        "endpoint",
        "incident_start",
        "incident_end",
        "requests",
        "failed_requests",
        F.coalesce("clients", F.lit(0)).alias("failing_clients"),
        "last_success",
    )
    return _overlaps(found)
