"""Hard negatives for contrastive training, found in an STR-packed R-tree.

Vectors are cut into slabs along one coordinate and, within a slab, sorted and
tiled along others until each leaf holds a few close vectors. A leaf's bounding
box gives an interval for every term of an inner product, and so limits on the
scores inside it. The most promising boxes are opened first; boxes are passed
over when their limits lie outside the wanted scores or strictly below the
worst score still kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.llm.staging import stage

_LEAF = 64


def _tiled(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """An order of the rows in which every ``_LEAF`` neighbours make a compact box."""

    def tile(rows: np.ndarray, first: bool) -> Iterator[np.ndarray]:
        leaves = math.ceil(len(rows) / _LEAF)
        if leaves <= 1:
            yield rows
            return
        values = vectors[rows]
        axis = int(np.argmax(values.max(axis=0) - values.min(axis=0)))
        rows = rows[np.argsort(labels[rows] if first else values[:, axis], kind="stable")]
        slab = _LEAF * math.ceil(leaves / math.ceil(math.sqrt(leaves)))
        for at in range(0, len(rows), slab):
            yield from tile(rows[at : at + slab], False)

    return np.concatenate(list(tile(np.arange(len(vectors)), True)))


class RTree:
    """Bounding boxes over the rows of a tile, ``_LEAF`` neighbours in each."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = _tiled(vectors, labels)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        starts = np.arange(0, len(ids), _LEAF)
        self.low, self.high = np.minimum.reduceat(self.vectors, starts), np.maximum.reduceat(self.vectors, starts)
        self.first, self.last = np.minimum.reduceat(self.labels, starts), np.maximum.reduceat(self.labels, starts)

    def limits(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest inner product that each box allows with each query."""
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T


class _Search:
    """One query's search of a tree; the scores of opened boxes serve all its score windows."""

    def __init__(self, tree: RTree, query: np.ndarray, own_id: int, label: int, least: np.ndarray, most: np.ndarray):
        self.tree, self.query, self.own_id, self.label = tree, query, own_id, label
        self.least, self.most = least, most
        self.scores = np.full(len(tree.ids), np.nan)

    def _open(self, boxes: np.ndarray) -> np.ndarray:
        """Rows of some boxes, scored."""
        rows = (boxes[:, None] * _LEAF + np.arange(_LEAF)).ravel()
        rows = rows[rows < len(self.scores)]
        new = rows[np.isnan(self.scores[rows])]
        self.scores[new] = self.tree.vectors[new] @ self.query
        return rows

    def best(self, same: bool, limit: int, least: float = -math.inf, most: float = math.inf) -> list[tuple[float, int]]:
        """``-score, id`` of the ``limit`` best rows of the query's label, or of others, with scores in ``[least, most]``.

        Equal scores are in order of id. The query's own row is left out. The
        most promising boxes are opened first, twice as many each time.
        """
        tree, label = self.tree, self.label
        fits = (tree.first <= label) & (label <= tree.last) if same else (tree.first != label) | (tree.last != label)
        queue = np.flatnonzero(fits & (self.most >= least) & (self.least <= most))
        reach = np.minimum(self.most[queue], most)
        order = np.argsort(-reach, kind="stable")
        queue, reach = queue[order], reach[order]
        found: list[tuple[float, int]] = []
        at, many = 0, 4
        while at < len(queue) and (len(found) < limit or reach[at] >= -found[-1][0]):
            rows = self._open(queue[at : at + many])
            scores = self.scores[rows]
            floor = max(least, -found[-1][0]) if len(found) == limit else least
            rows = rows[(scores >= floor) & (scores <= most) & ((tree.labels[rows] == label) == same) & (tree.ids[rows] != self.own_id)]
            if len(rows) > limit:
                scores = self.scores[rows]
                rows = rows[scores >= np.partition(scores, -limit)[-limit]]
            found = sorted([*found, *zip((-self.scores[rows]).tolist(), tree.ids[rows].tolist())])[:limit]
            at, many = at + many, 2 * many
        return found


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _packs(rows: DataFrame, size: int, order: list[str]) -> DataFrame:
    """Rows in packs of about ``size`` neighbours along ``order``; a pack holds vectors of one length."""
    parts = max(1, math.ceil(rows.count() / size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array(batch.column("length"))
            for length in np.unique(lengths):
                for at in range(0, int((lengths == length).sum()), size):
                    part = batch.take(pa.array(np.flatnonzero(lengths == length)[at : at + size]))
                    columns = [pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column(name)) for name in names]
                    yield pa.RecordBatch.from_arrays([pa.array([int(length)], pa.int32()), *columns], ["length", *names])

    names = [field.name for field in rows.schema if field.name != "length"]
    kinds = ", ".join(f"{field.name} array<{field.dataType.simpleString()}>" for field in rows.schema if field.name != "length")
    dealt = rows.repartitionByRange(parts, *order).mapInArrow(run, f"length int, {kinds}")
    return stage(dealt.withColumn("pack", F.monotonically_increasing_id()), "vector-packs")


def _searched(tiles: DataFrame, asked: DataFrame, search, schema: str) -> DataFrame:
    """Run ``search(tree, row)`` for every pack of ``asked`` against every tile of the same vector length."""
    pairs = asked.select("length", F.col("pack").alias("asked")).join(tiles.select("length", "pack"), "length")
    pairs = stage(pairs, "pack-pairs")
    left = tiles.select("pack", "ids", "labels", "vectors").join(pairs.select("pack", "asked"), "pack")
    right = asked.drop("length").select(F.struct(*(c for c in asked.columns if c not in ("length", "pack"))).alias("queries"), F.col("pack").alias("asked"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in schema.split(", ")]
        for batch in batches:
            for at in range(batch.num_rows):
                ids, labels, vectors, queries = (batch.column(name)[at] for name in ("ids", "labels", "vectors", "queries"))
                tree = RTree(ids.values.to_numpy(), labels.values.to_numpy(), _matrix(vectors.values))
                found = [np.array(column, np.int64) for column in zip(*search(tree, queries))] or [np.array([], np.int64)] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in found], names)

    return left.join(right, "asked").select("ids", "labels", "vectors", "queries").mapInArrow(run, schema)


def _ranked(found: DataFrame, keys: tuple[str, ...], limit: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)


def mine(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: int = 256,
    tile_rows: int = 8192,
    anchor_rows: int = 2048,
) -> DataFrame:
    """Return ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``anchors`` is a condition on ``vectors`` that tells for which rows to
    mine. Components count as ``floor(scale * x)``, and scores are inner
    products of those integers. An anchor's positives are the ``positives``
    highest-scoring other rows of its label. For each, the ``negatives``
    highest-scoring rows of other labels are returned whose score is between
    ``least_percent`` and ``most_percent`` of the positive's. Equal scores are
    in order of id.

    Rows with a NULL id, label or vector, an empty vector, or a NULL or
    non-finite component take no part. Of rows that share an id, the one with
    the smallest label and vector counts. Vectors are compared only with
    others of the same length. Scores are exact below 2**53.
    """
    values = F.transform(vector_col, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("double"))
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector_col) > 0) & sound)
    row = F.struct(F.col(label_col).cast("long").alias("labels"), values.alias("vectors"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    rows = rows.select(F.col(id_col).alias("ids"), row.alias("row"))
    rows = rows.groupBy("ids").agg(F.min("row").alias("row")).select("ids", "row.*", F.size("row.vectors").alias("length"))
    rows = stage(rows, "vectors")

    tiles = _packs(rows.select("ids", "labels", "vectors", "length"), tile_rows, ["length", F.col("vectors")[0], "ids"])
    asked = _packs(rows.where("anchor").select("ids", "labels", "vectors", "length"), anchor_rows, ["length", "labels", "ids"])

    def searches(tree: RTree, queries: pa.StructScalar) -> Iterator[_Search]:
        ids, labels, vectors = queries["ids"].values.to_pylist(), queries["labels"].values.to_pylist(), _matrix(queries["vectors"].values)
        for query in zip(vectors, ids, labels, *tree.limits(vectors)):
            yield _Search(tree, *query)

    def near(tree: RTree, queries: pa.StructScalar) -> Iterator[tuple]:
        for search in searches(tree, queries):
            for score, found in search.best(True, positives):
                yield search.own_id, found, -score

    found = _searched(tiles, asked, near, "anchor long, id long, score long")
    best = _ranked(found, ("anchor",), positives).groupBy(F.col("anchor").alias("ids")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    asked = _packs(rows.join(best, "ids").select("ids", "labels", "vectors", "positives", "length"), anchor_rows, ["length", "labels", "ids"])

    def hard(tree: RTree, queries: pa.StructScalar) -> Iterator[tuple]:
        for search, own in zip(searches(tree, queries), queries["positives"].values.to_pylist()):
            for positive in own:
                least, most = -(-least_percent * positive["score"] // 100), most_percent * positive["score"] // 100
                for score, found in search.best(False, negatives, least, most):
                    yield search.own_id, positive["id"], positive["score"], found, -score

    found = _searched(tiles, asked, hard, "anchor long, positive long, positive_score long, id long, score long")
    return _ranked(found, ("anchor", "positive"), negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
