"""K-means centres of client features, for one or many groups of points at once.

Spark ML's distributed k-means finds common starting centres. Every group then
moves its own: assign each point to the nearest centre, move the centres to
the means, until nothing moves. One aggregate serves a step of all groups, so
thirty days take as many jobs as one. Equal points are counted, not repeated.
Only centres reach the driver: ``k`` for each group.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

AXES = ("request_count", "avg_response_time")
#: Relative difference up to which two positions are one; sums of floats differ by less.
_NOISE = 1e-12
_PLACE = StructType().add("x", "double").add("y", "double")


def count_points(features: DataFrame, group: Column) -> DataFrame:
    """``group``, both axes and ``n``, the number of feature rows at that point; a NULL mean is no point."""
    placed = features.where(F.col("avg_response_time").isNotNull())
    axes = (F.col(axis).cast("double").alias(axis) for axis in AXES)
    return placed.select(group.alias("group"), *axes).groupBy("group", *AXES).agg(F.count(F.lit(1)).alias("n"))


def nearest_in_group(points: DataFrame, centres: dict[object, list[tuple[float, float]]]) -> DataFrame:
    """Add ``cluster_id`` and ``distance`` of the nearest centre of each point's group.

    Ids are places in the group's list, and ties go to the lower. Points of
    groups without centres are left out. The centre table has a row for each
    group, which always fits a broadcast.
    """
    kinds = StructType([points.schema["group"]]).add("centres", ArrayType(_PLACE))
    rows = [{"group": group, "centres": [{"x": x, "y": y} for x, y in own]} for group, own in centres.items()]
    table = points.sparkSession.createDataFrame(pa.Table.from_pylist(rows, to_arrow_schema(kinds)))

    def option(centre: Column, place: Column) -> Column:
        dx, dy = F.col(AXES[0]) - centre["x"], F.col(AXES[1]) - centre["y"]
        return F.struct(F.sqrt(dx * dx + dy * dy).alias("distance"), place.alias("cluster_id"))

    joined = points.join(F.broadcast(table), "group")
    found = joined.withColumn("nearest", F.array_min(F.transform("centres", option)))
    return found.select(*points.columns, "nearest.cluster_id", "nearest.distance")


def _step(points: DataFrame, centres: dict) -> dict[object, list]:
    """For each group its clusters in order of id: mean position, size and farthest point."""
    weighted = (F.try_divide(F.sum(F.col(axis) * F.col("n")), F.sum("n")).alias(axis) for axis in AXES)
    rows = nearest_in_group(points, centres).groupBy("group", "cluster_id")
    rows = rows.agg(*weighted, F.sum("n").alias("size"), F.max(F.struct("distance", *AXES)).alias("far")).collect()
    found = defaultdict(list)
    for row in sorted(rows, key=lambda r: r["cluster_id"]):
        found[row["group"]].append(row)
    return found


def _apart(a: float, b: float, noise: float = _NOISE) -> bool:
    return abs(a - b) > noise * max(1.0, abs(a), abs(b))


def _moved(before: list[tuple[float, float]], after: list[tuple[float, float]]) -> bool:
    return len(before) != len(after) or any(_apart(a, b) for p, q in zip(before, after) for a, b in zip(p, q))


def _settle(points: DataFrame, centres: dict, k: int) -> dict[object, list[tuple[float, float, int]]]:
    settled = {}
    while centres:
        for group, clusters in _step(points, centres).items():
            after = sorted({(c[AXES[0]], c[AXES[1]]) for c in clusters})
            far = max(c["far"] for c in clusters)
            # A group short of centres gets its farthest point, unless all points have their own.
            if len(clusters) < k and far["distance"] > 1000 * _NOISE * max(1.0, *map(abs, far[1:])):
                after = sorted({*after, tuple(far[1:])})
            elif not _moved(centres[group], after):
                settled[group] = [(c[AXES[0]], c[AXES[1]], c["size"]) for c in clusters]
                del centres[group]
                continue
            centres[group] = after
    return settled


def fit_groups(points: DataFrame, k: int, seed: int, max_iter: int = 300) -> dict[object, list[tuple[float, float, int]]]:
    """For every group of ``count_points`` its centres in ascending order, each with its size.

    Each centre is the mean of the points nearest to it. A group has fewer
    than ``k`` only if it has fewer distinct points; without points there are
    no groups. ``max_iter`` bounds only the common first fit.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    if k < 1:
        raise ValueError("k must be at least 1")
    vectors = VectorAssembler(inputCols=list(AXES), outputCol="features").transform(points)
    # Executors lost on the way recompute their partitions from the features.
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        groups = [row[0] for row in vectors.select("group").distinct().collect()]
        if not groups:
            return {}
        # Spark ML asks for two centres at least.
        model = KMeans(k=max(k, 2), seed=seed, maxIter=max_iter, tol=1e-10, weightCol="n").fit(vectors)
        start = sorted({(float(x), float(y)) for x, y in model.clusterCenters()})[:k]
        return _settle(vectors.drop("features"), dict.fromkeys(groups, start), k)
    finally:
        vectors.unpersist()
