"""Client sessions, and the paths that many of them take through the site.

A session is a run of one client's requests with no long pause between them. A
client may send a large part of all requests, so no step orders its raw rows.
Requests are first summed up in stretches of time as long as the pause that
ends a session. Within such a stretch no pause can be too long, so a session is
a run of whole stretches, of which a client has few.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.session import scratch_path

DEFAULT_GAP_MINUTES = 30
DEFAULT_MIN_SUPPORT = 0.005


def _stretch(gap_minutes: int) -> Column:
    return F.floor(F.unix_micros("timestamp") / F.lit(max(gap_minutes * 60_000_000, 1))).alias("_stretch")


def _session_starts(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """``_ip, _s, session_start``: the session of each client's stretch, from its ``first`` and ``last`` request."""
    in_life = Window.partitionBy("ip").orderBy("_stretch")
    previous = F.lag("last").over(in_life)
    pause = F.unix_micros("first") - F.unix_micros(previous)
    starts = F.when(previous.isNull() | (pause > F.lit(gap_minutes * 60_000_000)), F.col("first"))
    return spans.withColumn("_start", starts).select(
        F.col("ip").alias("_ip"), F.col("_stretch").alias("_s"), F.last("_start", ignorenulls=True).over(in_life).alias("session_start")
    )


def _with_session(rows: DataFrame, starts: DataFrame) -> DataFrame:
    same = F.col("ip").eqNullSafe(F.col("_ip")) & (F.col("_stretch") == F.col("_s"))
    return rows.join(starts, same).drop("_ip", "_s")


def client_sessions(logs: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """One row per session, with its size, failures, and first and last page.

    A request starts a session when it is the client's first or comes more
    than ``gap_minutes`` after the one before. A NULL ``ip`` is a client of
    its own. Of several pages at the first or last instant, the first in
    code-point order counts.
    """
    pages = logs.groupBy("ip", _stretch(gap_minutes), "endpoint").agg(
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code") >= 400).alias("failed"),
        F.sum("bytes_sent").alias("bytes"),
    )
    spans = pages.groupBy("ip", "_stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    by_page = _with_session(pages, _session_starts(spans, gap_minutes)).groupBy("ip", "session_start", "endpoint").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("requests").alias("requests"),
        F.sum("failed").alias("failed"),
        F.sum("bytes").alias("bytes"),
    )
    # Ordered by latest instant, then pages before NULL, then code points.
    leaving = F.struct(-F.unix_micros("last"), F.col("endpoint").isNull(), "endpoint")
    return by_page.groupBy("ip", "session_start").agg(
        F.max("last").alias("session_end"),
        F.sum("requests").alias("requests"),
        F.sum("failed").alias("failed_requests"),
        F.count("endpoint").alias("distinct_endpoints"),
        F.sum("bytes").alias("bytes_sent"),
        F.min(F.when(F.col("first") == F.col("session_start"), F.col("endpoint"))).alias("entry_endpoint"),
        F.min(leaving).getField("endpoint").alias("exit_endpoint"),
    )


def _tree(paths: list[tuple[str, ...]]) -> dict | int:
    """Paths of one length as nested dictionaries by page, with each path's number at its end."""
    if paths == [()]:
        return 0
    root: dict = {}
    for number, path in enumerate(paths):
        node = root
        for page in path[:-1]:
            node = node.setdefault(page, {})
        node[path[-1]] = number
    return root


def _longer_paths(sequences: DataFrame, paths: list[tuple[str, ...]]) -> DataFrame:
    """``path, page, visits``: how many visits follow a numbered path and then a further page."""
    tree = sequences.sparkSession.sparkContext.broadcast(_tree(paths))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for row in batch.to_pylist():
                places = defaultdict(list)
                for at, pages in enumerate(row["sequence"]):
                    for page in pages:
                        places[page].append(at)
                # Each path is followed at the earliest instants, which leaves the most for further pages.
                open_nodes = [(tree.value, -1)]
                while open_nodes:
                    node, last = open_nodes.pop()
                    if isinstance(node, int):
                        for page, own in places.items():
                            if own[-1] > last:
                                found[node, page] += row["visits"]
                        continue
                    for page in node.keys() & places.keys():
                        own = places[page]
                        if own[-1] > last:
                            open_nodes.append((node[page], own[bisect_right(own, last)]))
        columns = [[n for n, _ in found], [page for _, page in found], list(found.values())]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.string(), pa.int64()))], ["path", "page", "visits"])

    counted = sequences.mapInArrow(run, "path long, page string, visits long")
    return counted.groupBy("path", "page").agg(F.sum("visits").alias("visits"))


def common_page_paths(
    logs: DataFrame, min_support: float = DEFAULT_MIN_SUPPORT, gap_minutes: int = DEFAULT_GAP_MINUTES
) -> DataFrame:
    """``path, visits, support`` of every page sequence that enough visits follow.

    A visit is a session of ``client_sessions``. It follows a path when it
    requested the path's pages in that order, each later than the one before;
    other requests may lie between, and a page may recur. Paths of any length
    are listed that at least ``min_support`` of all visits follow. Requests
    without an endpoint are on no path, but their visits count.

    Pages that too few visits saw cannot be on a listed path and are left out
    before visits are put in order. What remains of one visit is one record,
    and visits with equal records are counted together. Paths grow by a page at
    a time; those listed pass the driver.
    """
    if not 0 < min_support <= 1:
        raise ValueError("min_support must be above 0 and at most 1")
    spans = logs.groupBy("ip", _stretch(gap_minutes)).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    starts = _session_starts(spans, gap_minutes)
    visits = starts.select("_ip", "session_start").distinct().count()
    needed = max(1, math.ceil(Fraction(str(min_support)) * visits))

    requests = logs.where("endpoint is not null").select("ip", _stretch(gap_minutes), "timestamp", "endpoint").distinct()
    seen = _with_session(requests, starts).drop("_stretch")
    pages = seen.select("ip", "session_start", "endpoint").distinct().groupBy("endpoint").count()
    kept = seen.join(pages.where(F.col("count") >= needed).select("endpoint"), "endpoint", "left_semi")
    instants = kept.groupBy("ip", "session_start", "timestamp").agg(F.sort_array(F.collect_set("endpoint")).alias("pages"))
    in_order = F.sort_array(F.collect_list(F.struct("timestamp", "pages")))
    sequences = instants.groupBy("ip", "session_start").agg(in_order["pages"].alias("sequence"))
    spark, stored = logs.sparkSession, scratch_path(logs.sparkSession, "visit-sequences")
    sequences.groupBy("sequence").agg(F.count(F.lit(1)).alias("visits")).write.parquet(stored)
    sequences = spark.read.parquet(stored)

    listed: list[tuple] = []
    paths: list[tuple[str, ...]] = [()]
    while paths:
        longer = _longer_paths(sequences, paths).where(F.col("visits") >= needed).collect()
        found = [((*paths[row["path"]], row["page"]), row["visits"]) for row in longer]
        listed += [(list(path), followed, followed / visits) for path, followed in found]
        paths = [path for path, _ in found]
    return spark.createDataFrame(listed, "path array<string>, visits long, support double")
