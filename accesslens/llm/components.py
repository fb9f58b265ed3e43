"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.staging import stage


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("hi").agg(F.min("lo").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    joined = both.join(_lowest(both), "hi").where("lo > hi")
    return joined.select(F.col("lo").alias("hi"), F.least("hi", "lowest").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_lowest(edges), "hi")
    ends = F.explode(F.array("hi", "lo")).alias("hi")
    return joined.select(ends, F.col("lowest").alias("lo")).where("hi != lo").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Return ``node, component`` for every linked node.

    ``component`` is the smallest node reachable. Links with a NULL end and
    links of a node to itself are ignored; nodes without links do not appear.
    All state stays in tables: each round groups and joins the links, and the
    number of rounds grows with the logarithm of the longest chain.
    """
    edges = links.select(F.greatest(left, right).alias("hi"), F.least(left, right).alias("lo"))
    edges = edges.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("hi") != F.col("lo")))
    edges = stage(edges.distinct(), "links")
    before = _fingerprint(edges)
    while before[0]:
        edges = stage(_small_star(_large_star(edges)), "links")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)
