"""Lasting changes of an endpoint's response time.

Each endpoint's hourly medians are cut into periods of steady level so that the
squared deviations from the levels, plus a penalty for every cut, are smallest.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MIN_HOURS = 6
DEFAULT_PENALTY = 2.0


def best_cuts(values: np.ndarray, min_length: int, penalty: float) -> list[int]:
    """Places that start a new period, by the least total cost; of equal costs, the fewest cuts.

    ``penalty`` is in units of the noise, which the differences between
    neighbours show, times the logarithm of the number of values.
    """
    n = len(values)
    if n < 2 * min_length:
        return []
    centred = values - values.mean()
    sums, squares = np.concatenate([[0], np.cumsum(centred)]), np.concatenate([[0], np.cumsum(centred**2)])
    price = penalty * np.mean(np.diff(values) ** 2) / 2 * math.log(n)
    slack = 1e-12 * (squares[-1] + price)
    cost, cuts, before = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    cost[0] = -price
    for end in range(min_length, n + 1):
        start = np.arange(end - min_length + 1)
        deviations = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = cost[start] + np.maximum(deviations, 0) + price
        near = np.flatnonzero(total <= total.min() + slack)
        best = near[np.argmin(cuts[near] + (near > 0))]
        cost[end], cuts[end], before[end] = total[best], cuts[best] + (best > 0), best
    places = []
    while n := int(before[n]):
        places.append(n)
    return places[::-1]


def latency_change_points(logs: DataFrame, min_hours: int = DEFAULT_MIN_HOURS, penalty: float = DEFAULT_PENALTY) -> DataFrame:
    """``endpoint, changed_at, level_before, level_after`` of every lasting change.

    A level is the mean of hourly medians of the response time; hours without
    a measured time (0 or more) are skipped, as are requests without an
    endpoint. Periods last at least ``min_hours`` such hours, so endpoints
    with fewer than twice as many have no change. One task holds the hourly
    medians of one endpoint, never its requests.
    """
    if min_hours < 1 or penalty < 0:
        raise ValueError("min_hours must be at least 1 and penalty at least 0")
    measured = logs.where(F.col("endpoint").isNotNull() & (F.col("response_time") >= 0))
    hour = F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000)).alias("hour")
    medians = measured.groupBy("endpoint", hour).agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY response_time)").alias("median"))

    def find(hours: pd.DataFrame) -> pd.DataFrame:
        hours = hours.sort_values("hour")
        values = hours["median"].to_numpy()
        cuts = best_cuts(values, min_hours, penalty)
        levels = [float(period.mean()) for period in np.split(values, cuts)]
        found = {"endpoint": hours["endpoint"].iloc[0], "hour": hours["hour"].to_numpy()[cuts], "level_before": levels[:-1], "level_after": levels[1:]}
        return pd.DataFrame(found, columns=["endpoint", "hour", "level_before", "level_after"])

    found = medians.groupBy("endpoint").applyInPandas(find, "endpoint string, hour long, level_before double, level_after double")
    changed_at = F.timestamp_micros(F.col("hour") * F.lit(3_600_000_000))
    return found.select("endpoint", changed_at.alias("changed_at"), "level_before", "level_after")
