"""Contiguous training shards of near-equal byte size.

Rows are put in one global order (a hash bucket of id and text, then the
id), so that every shard is a contiguous stretch of it and holds a fair mix
of sources, and an id that many rows share is spread over the buckets. A running size within each bucket plus the total of all earlier
buckets gives each row its place in the whole corpus, without a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.llm.staging import stage


def balanced_shards(
    docs: DataFrame,
    shards: int = 40,
    id_col: str = "doc_id",
    text_col: str = "text",
    row_overhead: int = 16,
    buckets: int = 4096,
) -> DataFrame:
    """Return ``id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 length plus ``row_overhead``. The corpus is
    cut at equal byte targets, so two shards differ by less than the largest
    row on either side of a cut. ``slot`` numbers a shard's rows from 0
    without gaps. A NULL text counts as empty; rows with a NULL or repeated
    id are placed like any other; an empty table gives no rows. ``buckets``
    bounds the table of totals that is broadcast.
    """
    if shards < 1 or buckets < 1:
        raise ValueError("shards and buckets must be at least 1")
    text = F.coalesce(F.col(text_col), F.lit(""))
    text_crc32 = F.crc32(text.cast("binary"))
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + F.lit(row_overhead).cast("long")).alias("size"),
        text_crc32.alias("text_crc32"),
        F.pmod(F.xxhash64(F.col(id_col), text_crc32), F.lit(buckets)).alias("bucket"),
    )
    order = Window.partitionBy("bucket").orderBy("id", "text_crc32", "size")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = stage(
        rows.withColumns({"row": F.row_number().over(order).cast("long"), "through": F.sum("size").over(running)}),
        "shard-rows",
    )

    totals = placed.groupBy("bucket").agg(F.max("row").alias("rows"), F.max("through").alias("bytes"))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        "bucket",
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.sum("bytes").over(everything).alias("bytes_total"),
    )
    middle = F.col("bytes_before") + F.col("through") - F.floor(F.col("size") / 2)
    shard = F.floor(middle.cast("decimal(30,0)") * F.lit(shards) / F.col("bytes_total"))
    global_rows = placed.join(F.broadcast(offsets), "bucket").select(
        "id",
        "size",
        "text_crc32",
        F.least(shard, F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.col("row")).alias("global_row"),
    )
    first = global_rows.groupBy("shard").agg(F.min("global_row").alias("first_row"))
    return global_rows.join(F.broadcast(first), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("global_row") - F.col("first_row")).alias("slot")
    )
