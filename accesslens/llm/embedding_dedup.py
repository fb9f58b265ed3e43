"""Near-duplicate embeddings through a pruned neighbour graph.

Vectors of one label are spread over overlapping shards by their nearest
centres. A shard compares each vector with those around the same pivots, not
with all, and links it to few neighbours that lie in different
directions (robust pruning); the lists of all shards are united. Searching
the graph greedily from the shard's medoid, and from the vector's own node,
then widening over everything in range, finds its links, which are verified
by their exact cosine. A sample of vectors is compared with all others. Labels
where too few of their links are found are searched again: their shards are
compared pair by pair and overlap more, and in the end all vectors of such a
label are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.components import connected_components
from accesslens.llm.staging import stage

_BLOCK = 256
_MOST_SHARDS = 16
_LINKS = "label long, node long, links long, partners long, other long"


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors in double precision from a column of equally long lists."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    matrix = flat.reshape(len(values), -1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _robust_prune(vectors: np.ndarray, degree: int, least: float, alpha: float = 1.2, pool: int = 64) -> np.ndarray:
    """Up to ``degree`` near neighbours for each vector and half as many farther ones, -1 for none.

    From the nearest outwards, a candidate is dropped if a chosen neighbour
    is ``alpha`` times closer to it than the vector itself is. A tight group
    can fill all ``pool`` candidates, so vectors in range beyond them have
    places of their own, drawn at random, which join such groups.
    """
    size = len(vectors)
    pool = min(pool, size - 1)
    chosen = np.full((size, degree + degree // 2), -1)
    draw = np.random.default_rng(0)
    for at in range(0, size if pool > 0 else 0, _BLOCK):
        rows = np.arange(at, min(at + _BLOCK, size))
        near = vectors[rows] @ vectors.T
        near[np.arange(len(rows)), rows] = -np.inf
        candidates = np.argpartition(-near, pool - 1, axis=1)[:, :pool]
        own = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(near, candidates, axis=1), 0))
        points = vectors[candidates]
        between = np.sqrt(np.maximum(2 - 2 * points @ points.transpose(0, 2, 1), 0))
        alive = own.copy()
        for k in range(min(degree, pool)):
            best = alive.argmin(axis=1)
            found = np.isfinite(alive[np.arange(len(rows)), best])
            chosen[rows[found], k] = candidates[np.arange(len(rows)), best][found]
            covered = alpha * between[np.arange(len(rows)), best] <= own
            alive[covered] = np.inf
            alive[np.arange(len(rows)), best] = np.inf
        in_range = near >= least
        for i in np.flatnonzero(in_range.sum(axis=1) > pool):
            in_range[i, candidates[i]] = False
            beyond = np.flatnonzero(in_range[i])
            picked = draw.choice(beyond, min(degree // 2, len(beyond)), replace=False)
            chosen[rows[i], degree : degree + len(picked)] = picked
    return chosen


def _neighbours(vectors: np.ndarray, degree: int, least: float, pivot_rows: int = 64, homes: int = 3) -> np.ndarray:
    """Pruned neighbours of each vector among those that share one of its ``homes`` nearest pivots, -1 for none."""
    pivots = vectors[::pivot_rows]
    if len(pivots) <= 2 * homes:
        return _robust_prune(vectors, degree, least)
    nearest = np.argpartition(-(vectors @ pivots.T), homes - 1, axis=1)[:, :homes]
    lists = np.full((len(vectors), homes, degree // 2 + degree // 4), -1)
    for pivot in range(len(pivots)):
        rows, home = np.nonzero(nearest == pivot)
        found = _robust_prune(vectors[rows], degree // 2, least, pool=32)
        if len(rows):
            lists[rows, home] = np.where(found >= 0, rows[found], -1)
    return lists.reshape(len(vectors), -1)


def _build(table: pa.Table, degree: int, least: float) -> pa.Table:
    nodes = table.column("node").to_numpy()
    neighbours = _neighbours(_matrix(table.column("embedding")), degree, least)
    lists = [np.unique(nodes[row[row >= 0]]) for row in neighbours]
    return pa.table({"node": nodes, "neighbours": pa.array(lists, pa.list_(pa.int64()))})


class _Graph:
    """The part of the united graph that lies in one shard, links made mutual."""

    def __init__(self, nodes: np.ndarray, vectors: np.ndarray, lists: pa.Array):
        self.vectors = vectors
        order = np.argsort(nodes)
        origin = np.repeat(np.arange(len(nodes)), np.diff(lists.offsets.to_numpy()))
        target = lists.flatten().to_numpy()
        spot = np.minimum(np.searchsorted(nodes[order], target), len(nodes) - 1)
        here = nodes[order][spot] == target
        a, b = origin[here], order[spot[here]]
        pairs = np.unique(np.concatenate([np.stack([a, b], 1), np.stack([b, a], 1)]), axis=0)
        self.ends = np.searchsorted(pairs[:, 0], np.arange(len(nodes) + 1))
        self.targets = pairs[:, 1]
        self.medoid = int(np.argmax(vectors @ vectors.mean(axis=0)))

    def beside(self, places: np.ndarray) -> np.ndarray:
        parts = [self.targets[self.ends[p] : self.ends[p + 1]] for p in places]
        return np.unique(np.concatenate(parts)) if parts else np.array([], np.int64)

    def descend(self, query: np.ndarray) -> int:
        """Greedy walk from the medoid to a vector that no neighbour beats."""
        at = self.medoid
        while True:
            near = self.beside([at])
            if not len(near):
                return at
            cosines = self.vectors[near] @ query
            if cosines.max() <= self.vectors[at] @ query:
                return at
            at = int(near[cosines.argmax()])

    def within(self, place: int, least: float, slack: float = 0.1) -> np.ndarray:
        """Places in range of a member's vector, widening over all that is nearly in range."""
        query = self.vectors[place]
        seen = np.zeros(len(self.vectors), bool)
        frontier = np.array([place, self.descend(query)])
        seen[frontier] = True
        found = [frontier[1:][self.vectors[frontier[1:]] @ query >= least]]
        while len(frontier):
            near = self.beside(frontier)
            near = near[~seen[near]]
            seen[near] = True
            cosines = self.vectors[near] @ query
            found.append(near[cosines >= least])
            frontier = near[cosines >= least - slack]
        places = np.concatenate(found)
        return places[places != place]


def _compared(vectors: np.ndarray, least: float) -> Iterator[np.ndarray]:
    """For each vector in turn, the places of all others in range."""
    for at in range(0, len(vectors), _BLOCK):
        near = vectors[at : at + _BLOCK] @ vectors.T >= least
        near[np.arange(len(near)), np.arange(at, at + len(near))] = False
        yield from map(np.flatnonzero, near)


def _search(table: pa.Table, least: float) -> pa.Table:
    """Verified links of a shard's vectors: how many vectors and copies each links to, and its local group.

    Without ``neighbours`` to follow, all pairs are compared.
    """
    nodes, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
    shard = table.column("shard")[0].as_py()
    homes = table.column("shards").combine_chunks()
    vectors = _matrix(table.column("embedding"))
    if "neighbours" in table.column_names:
        graph = _Graph(nodes, vectors, table.column("neighbours").combine_chunks())
        in_range = (graph.within(place, least) for place in range(len(nodes)))
    else:
        in_range = _compared(vectors, least)
    width = max(len(x) for x in homes)
    shards = np.array([x.as_py() + [-1] * (width - len(x)) for x in homes])
    group = np.arange(len(nodes))
    linked, partners = np.zeros(len(nodes), np.int64), np.zeros(len(nodes), np.int64)
    for place, found in enumerate(in_range):
        if not len(found):
            continue
        # A pair that meets in several shards counts in the first of them.
        earlier = shards[place][(shards[place] >= 0) & (shards[place] < shard)]
        new = found[~np.isin(shards[found], earlier).any(axis=1)] if len(earlier) else found
        linked[place], partners[place] = copies[new].sum(), len(new)
        joined = np.unique(group[np.append(found, place)])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    label = table.column("label").cast(pa.int64())
    return pa.table({"label": label, "node": nodes, "links": linked, "partners": partners, "other": nodes[group]})


def _centres(vectors: DataFrame, shard_rows: int) -> dict[int, np.ndarray]:
    """For each label a share of its vectors, one at least, picked by hash."""
    spot = F.pmod(F.xxhash64("node"), F.lit(1_000_000_007))
    always = vectors.groupBy("label").agg(F.min_by("embedding", spot).alias("embedding"))
    picked = vectors.where(spot < 1_000_000_007 / shard_rows).select("label", "embedding")
    by_label: dict[int, list] = {}
    for label, embedding in always.unionByName(picked).distinct().orderBy("label", "embedding").toLocalIterator():
        by_label.setdefault(label, []).append(embedding)
    return {label: _matrix(pa.array(rows)) for label, rows in by_label.items()}


def _assign(vectors: DataFrame, centres: dict[int, np.ndarray], overlap: int) -> DataFrame:
    """Add ``shards``, the numbers of the nearest ``overlap`` centres of the vector's label."""
    offsets = dict(zip(centres, np.cumsum([0, *(len(c) for c in centres.values())]).tolist()))
    shipped = vectors.sparkSession.sparkContext.broadcast((centres, offsets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, offsets = shipped.value
        for batch in batches:
            labels = np.array(batch.column("label"))
            shards: list = [None] * len(labels)
            for label in np.unique(labels):
                rows = np.flatnonzero(labels == label)
                near = _matrix(batch.column("embedding").take(pa.array(rows))) @ centres[int(label)].T
                best = np.argsort(-near, axis=1, kind="stable")[:, :overlap] + offsets[int(label)]
                for row, own in zip(rows, best):
                    shards[row] = own
            yield batch.append_column("shards", pa.array(shards, pa.list_(pa.int64())))

    schema = "node long, label long, embedding array<double>, copies long, shards array<long>"
    return vectors.mapInArrow(run, schema)


def _assign_pairs(vectors: DataFrame, shard_rows: int) -> DataFrame:
    """Add ``shards`` such that any two vectors of a label meet: one for each pair of its blocks."""
    blocks = vectors.groupBy("label").agg(F.ceil(2 * F.count("*") / shard_rows).alias("blocks"))
    own = F.pmod(F.xxhash64("node", F.lit(5)), "blocks")
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: F.least(b, "own") * F.col("blocks") + F.greatest(b, "own"))
    return vectors.join(blocks, "label").withColumn("own", own).select("node", "label", "embedding", "copies", pairs.alias("shards"))


def _linked(placed: DataFrame, least: float, degree: int | None) -> DataFrame:
    """Links within shards, by a graph of ``degree`` neighbours or, without one, by comparing all pairs."""
    placed = stage(placed, "embedding-shards")
    members = placed.withColumn("shard", F.explode("shards"))
    if degree:
        built = members.select("shard", "node", "embedding").groupBy("shard")
        lists = built.applyInArrow(lambda shard: _build(shard, degree, least), "node long, neighbours array<long>")
        graph = lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))
        members = members.join(graph, "node")
    found = members.groupBy("label", "shard").applyInArrow(lambda shard: _search(shard, least), _LINKS)
    return stage(found, "embedding-links")


def _true_links(vectors: DataFrame, least: float, share: float) -> DataFrame:
    """``node, label, expected``: how many distinct vectors each of a share of them links to, by comparing with all."""
    picked = F.pmod(F.xxhash64("node", F.lit(3)), F.lit(1_000_000)) < F.lit(share * 1_000_000)
    sample = vectors.where(picked).select("node", "label", "embedding").toArrow()
    labels = sample["label"].to_numpy()
    queries = {}
    for label in np.unique(labels):
        own = sample.take(np.flatnonzero(labels == label))
        queries[label] = own["node"].to_numpy(), _matrix(own["embedding"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, ids = np.array(batch.column("label")), np.array(batch.column("node"))
            for label in np.unique(owners):
                if label not in queries:
                    continue
                here = np.flatnonzero(owners == label)
                others = _matrix(batch.column("embedding").take(pa.array(here)))
                nodes, points = queries[label]
                for at in range(0, len(nodes), _BLOCK):
                    own = nodes[at : at + _BLOCK]
                    hit = (points[at : at + _BLOCK] @ others.T >= least) & (own[:, None] != ids[here][None, :])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own), pa.array(np.full(len(own), label)), pa.array(hit.sum(axis=1))], ["node", "label", "expected"]
                    )

    found = vectors.mapInArrow(run, "node long, label long, expected long")
    return found.groupBy("node", "label").agg(F.sum("expected").alias("expected"))


def _audit(vectors: DataFrame, least: float, queries: int, enough: int) -> tuple[DataFrame, bool]:
    """True links of sampled vectors, and whether they suffice to judge a search.

    The sample grows up to 16-fold until it has ``enough`` links. One that
    holds every vector always suffices.
    """
    total, most = max(vectors.count(), 1), 16 * queries
    while True:
        true = stage(_true_links(vectors, least, min(1.0, queries / total)), "embedding-audit")
        judged = queries >= total or (true.agg(F.sum("expected")).first()[0] or 0) >= enough
        if judged or queries >= most:
            return true, judged
        queries = min(4 * queries, most)


def _labels_short(counts: DataFrame, true: DataFrame, min_recall: float) -> list[int]:
    """Labels to search again: none if enough true links are found over all, else those with too few.

    Recall is the share of links found, over all or as the mean of the
    vectors, whichever is less.
    """
    both = true.where("expected > 0").join(counts, "node")
    recall = F.least(F.sum("partners") / F.sum("expected"), F.avg(F.col("partners") / F.col("expected")))
    over_all = both.agg(recall).first()[0]
    if over_all is None or over_all >= min_recall:
        return []
    return [row.label for row in both.groupBy("label").agg(recall.alias("recall")).where(F.col("recall") < min_recall).collect()]


def near_duplicates(
    vectors: DataFrame,
    least: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    shard_rows: int = 4_000,
    overlap: int = 2,
    degree: int = 24,
    min_recall: float = 0.97,
    audit_queries: int = 500,
    audit_links: int = 200,
) -> DataFrame:
    """Return ``id, n_links, component`` for every row.

    Rows link if their labels are equal and not NULL and their cosine is at
    least ``least``; ``n_links`` counts the rows linked directly and
    ``component`` is the smallest id reachable. A vector that is NULL, empty,
    zero, or has a NULL or non-finite component links with nothing. Equal
    vectors are searched as one and counted as many. Links below ``least``
    are never reported; of the true ones, at least ``min_recall`` of those of
    the audited vectors are, each link between distinct vectors counted once.
    Where links are so rare that the audit meets fewer than ``audit_links``,
    every vector is compared with all others in its 16 nearest shards, and the
    links that the audit did meet are still held against the result.
    Shards hold about ``shard_rows`` distinct vectors, or the square root of
    their number if that is more.
    Vectors of different lengths do not link.
    """
    values = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(values, lambda x: x != 0) & F.col(label_col).isNotNull(), F.lit(False))
    # The label and the vector's length in one number.
    group = F.col(label_col).cast("int").cast("long") * F.lit(1 << 32) + F.size(values)
    rows = vectors.select(F.col(id_col).alias("id"), F.when(usable, group).alias("label"), F.when(usable, values).alias("embedding"))
    distinct = rows.where("label is not null and id is not null").groupBy("label", "embedding")
    distinct = stage(distinct.agg(F.min("id").alias("node"), F.count("*").alias("copies")), "embeddings").select("node", "label", "embedding", "copies")

    # Centres and shard sizes both grow with the square root of the vectors, so each fits one process.
    shard_rows = max(shard_rows, math.isqrt(distinct.count()))
    centres = _centres(distinct, shard_rows)
    true, judged = _audit(distinct, least, audit_queries, audit_links)
    if not judged:
        overlap, degree = max(overlap, _MOST_SHARDS), None
    placed = _assign(distinct, centres, overlap)
    linked = _linked(placed, least, degree)
    while True:
        counts = linked.groupBy("node").agg(F.sum("links").alias("links"), F.sum("partners").alias("partners"))
        short = _labels_short(counts, true, min_recall) if overlap <= _MOST_SHARDS else []
        if not short:
            break
        overlap, degree = 2 * overlap, None
        again = distinct.where(F.col("label").isin(short))
        placed = _assign(again, centres, overlap) if overlap <= _MOST_SHARDS else _assign_pairs(again, shard_rows)
        linked = linked.where(~F.col("label").isin(short)).unionByName(_linked(placed, least, degree))

    groups = connected_components(linked, "node", "other")
    known = distinct.join(counts, "node").join(groups.withColumnRenamed("component", "root"), "node", "left")
    known = known.select("label", "embedding", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("component"))
    return rows.join(known, ["label", "embedding"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
