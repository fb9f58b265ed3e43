"""Near-duplicate documents by 64-bit SimHash and vantage-point trees.

Fingerprints are partitioned by their Hamming distance from vantage points.
A fingerprint just outside a boundary also visits the inside, as the
triangle inequality allows a near one there; so any two near fingerprints
meet in some shard, and comparing within shards finds every pair.

Random 64-bit codes all lie about 32 bits from a vantage point, where a
search radius of 3 prunes little. Two codes within 3 bits differ by at most
1 bit in one of their halves, so there is one tree for each 32-bit half with
a radius of 1, which prunes well. Full distances decide in the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.components import connected_components
from accesslens.llm.staging import stage

SEED = 42
_HASHES_AT_ONCE = 50_000
_LEAF = 1024


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of the word shingles, as a signed 64-bit integer; 0 without words."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(words, len(tokens))
    spans = list(zip(starts[: len(tokens) - width + 1].tolist(), ends[width - 1 :].tolist()))
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(spans), _HASHES_AT_ONCE):
        part = spans[at : at + _HASHES_AT_ONCE]
        hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in part), np.uint64, len(part))
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    majority = np.packbits(2 * counts > len(spans), bitorder="little")
    return int(majority.view("<i8")[0])


def fingerprints(text: Column, words: int = 3) -> Column:
    """SimHash fingerprint of a text column, computed one Arrow batch at a time."""

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), words) for t in texts), pa.int64())

    return run(text)


@dataclass(frozen=True)
class Node:
    """Codes within ``cut`` bits of ``vantage`` are inside; a leaf has neither branch."""

    vantage: int
    cut: int
    inner: Node | None
    outer: Node | None


def _distance(codes: np.ndarray, code: int) -> np.ndarray:
    return np.bitwise_count(codes ^ codes.dtype.type(code))


def build_tree(codes: np.ndarray, leaf: int) -> Node | None:
    """A tree over ``codes`` whose leaves hold about ``leaf`` of them; None is a leaf."""
    if len(codes) <= leaf:
        return None
    picks = codes[:: max(1, len(codes) // 8)][:8]
    vantage = max(picks.tolist(), key=lambda v: float(np.std(_distance(codes, v))))
    distance = _distance(codes, vantage)
    cut = int(np.median(distance))
    inside = distance <= cut
    if inside.all():
        cut -= 1
        inside = distance <= cut
    if not inside.any() or inside.all():
        return None
    return Node(vantage, cut, build_tree(codes[inside], leaf), build_tree(codes[~inside], leaf))


def route(codes: np.ndarray, tree: Node | None, radius: int) -> Iterator[np.ndarray]:
    """For each leaf, in a fixed order, the places of the codes that live in it or visit it."""

    def walk(node: Node | None, places: np.ndarray) -> Iterator[np.ndarray]:
        if node is None:
            yield places
            return
        distance = _distance(codes[places], node.vantage)
        yield from walk(node.inner, places[distance <= node.cut + radius])
        yield from walk(node.outer, places[distance > node.cut])

    yield from walk(tree, np.arange(len(codes)))


def _link(codes: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect every group of codes within ``bits``: one code and newly reached ones."""
    rows = max(1, 2_000_000 // max(1, len(codes)))
    near = np.zeros(len(codes), bool)
    for at in range(0, len(codes), rows):
        block = np.bitwise_count(codes[at : at + rows, None] ^ codes[None, :]) <= bits
        near[at : at + rows] = block.sum(axis=1) > 1
    rest = np.flatnonzero(near)
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            code = reached.pop()
            hit = np.bitwise_count(codes[rest] ^ codes[code]) <= bits
            if hit.any():
                yield code, rest[hit]
                reached.extend(rest[hit])
                rest = rest[~hit]


def _half(codes: np.ndarray, half: int) -> np.ndarray:
    return (codes.view(np.uint64) >> np.uint64(32 * half)).astype(np.uint32)


def _links_within(codes: np.ndarray, half: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Connecting links of one shard, found through a tree over its own codes."""
    part = _half(codes, half)
    left, right = [np.array([], np.int64)], [np.array([], np.int64)]
    for places in route(part, build_tree(part, _LEAF), bits // 2):
        for a, found in _link(codes[places].view(np.uint64), bits):
            left.append(np.full(len(found), places[a]))
            right.append(places[found])
    return np.concatenate(left), np.concatenate(right)


def near_links(codes: DataFrame, bits: int = 3, shard_rows: int = 20_000, sample_rows: int = 20_000) -> DataFrame:
    """Links ``a, b`` between ``node`` values whose ``code`` differ by at most ``bits``.

    ``codes`` has distinct codes. The links connect exactly the codes that
    chains of near pairs connect, without listing every pair of a dense
    group. The shard trees are built from a sample of about ``sample_rows``
    codes, which shapes the shards but not the result.
    """
    total = codes.count()
    share = F.lit(min(1.0, sample_rows / max(total, 1)))
    picked = F.pmod(F.xxhash64("code", F.lit(7)), F.lit(1_000_000)) < share * 1_000_000
    sample = np.sort(np.array([r[0] for r in codes.where(picked).select("code").collect()], np.int64))
    leaf = max(1, int(len(sample) * shard_rows / max(total, 1)))
    trees = [build_tree(_half(sample, half), leaf) for half in (0, 1)]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("code").to_numpy(zero_copy_only=False)
            for half, tree in enumerate(trees):
                for shard, places in enumerate(route(_half(values, half), tree, bits // 2)):
                    if len(places):
                        rows = batch.take(pa.array(places))
                        spot = pa.array(np.full(len(places), 2 * shard + half, np.int32))
                        yield pa.RecordBatch.from_arrays([spot, *rows.columns], ["shard", "node", "code"])

    def compare(table: pa.Table) -> pa.Table:
        values = table.column("code").to_numpy()
        nodes = table.column("node").to_numpy()
        a, b = _links_within(values, table.column("shard")[0].as_py() % 2, bits)
        return pa.table({"a": nodes[a], "b": nodes[b]})

    placed = codes.select("node", "code").mapInArrow(assign, "shard int, node long, code long")
    return placed.groupBy("shard").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, bits: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id, code, component`` for every row.

    ``code`` is the fingerprint as a signed 64-bit integer and ``component``
    the smallest id reachable over fingerprints at most ``bits`` apart, the
    row's own included. Texts without words, NULL among them, have
    fingerprint 0 and are linked like any other. Rows with a NULL id take
    the component of their fingerprint, NULL if no row with an id shares it.
    """
    if not 0 <= bits <= 7:
        raise ValueError("bits must be from 0 to 7")
    rows = stage(docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), words).alias("code")), "fingerprints")
    codes = stage(rows.groupBy("code").agg(F.min("id").alias("node")), "codes")
    groups = connected_components(near_links(codes.where("node is not null"), bits))
    labelled = codes.join(groups, "node", "left").select("code", F.coalesce("component", "node").alias("component"))
    return rows.join(labelled, "code").select(F.col("id").alias(id_col), "code", "component")
