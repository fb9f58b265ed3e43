"""Token counts from a cache of content digests.

A text's count depends only on its content and the tokenizer. Counts are kept
in a table of both digests; each run encodes only the distinct texts that the
table lacks and appends them to it.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.staging import stage
from accesslens.session import scratch_path
from accesslens.sources.tables import is_directory

CACHE_SCHEMA = "tokenizer string, digest string, n_tokens long"


def _byte_level_ranks(spec: dict) -> dict[bytes, int] | None:
    """Merge ranks of a plain byte-level BPE whose ids follow its merge order, else None."""
    model, split = spec["model"], spec["pre_tokenizer"] or {}
    plain = model["type"] == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
    plain = plain and not (spec["normalizer"] or split.get("add_prefix_space") or model.get("dropout") or model.get("ignore_merges"))
    added = [t for t in spec["added_tokens"] if t["lstrip"] or t["rstrip"] or t["single_word"] or not t["special"]]
    if not plain or added:
        return None
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(b): b for b in printable}
    shown |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(printable))}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    ids = [model["vocab"][a + b] for a, b in merges]
    if ids != sorted(set(ids)):
        return None
    special = {t["content"] for t in spec["added_tokens"]}
    return {bytes(shown[c] for c in token): i for token, i in model["vocab"].items() if token not in special}


def token_counter(tokenizer: str) -> Callable[[list[str]], list[int]]:
    """A function counting tokens as the ``tokenizers`` library does with this JSON.

    Plain byte-level BPE runs on the faster ``tiktoken`` with the same
    vocabulary, which gives the same tokens; everything else, texts over a
    million characters and ones that hold a special token go to ``tokenizers``.
    """
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    exact = Tokenizer.from_str(tokenizer)
    exact.no_truncation()
    exact.no_padding()

    def count_exactly(text: str) -> int:
        return len(exact.encode_batch_fast([text], add_special_tokens=False)[0])

    spec = json.loads(tokenizer)
    ranks = _byte_level_ranks(spec)
    if ranks is None:
        return lambda texts: [count_exactly(t) for t in texts]

    import tiktoken

    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    fast = tiktoken.Encoding("counts", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)

    def count(text: str) -> int:
        if len(text) > 1_000_000 or any(s in text for s in special):
            return count_exactly(text)
        return len(fast.encode_ordinary(text))

    return lambda texts: [count(t) for t in texts]


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The cache table at ``path``; empty if nothing is there yet."""
    if is_directory(spark, path):
        return spark.read.schema(CACHE_SCHEMA).parquet(path)
    return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    cache_path: str | None = None,
    text_col: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns with ``n_bytes`` and ``n_tokens`` for every row.

    NULL counts as an empty text. Counts exclude begin, end and other added
    tokens; a special token's own text inside a document counts as that one
    token. ``cache_path`` names the cache table to use and extend; without
    it a run starts from an empty one in the checkpoint folder.
    ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in the folder named
    by ``TOKENIZER_DIR``. Two runs that add the same text at once leave equal
    rows, which are read as one.
    """
    spark = docs.sparkSession
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer = file.read()
    version = hashlib.sha256(tokenizer.encode()).hexdigest()
    cache_path = cache_path or scratch_path(spark, "token-counts")

    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.sha2(text, 256)
    known = read_cache(spark, cache_path).where(F.col("tokenizer") == version).select("digest")
    texts = docs.select(digest.alias("digest"), text.alias("text"))
    misses = texts.dropDuplicates(["digest"]).join(known, "digest", "left_anti")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(tokenizer)
        for batch in batches:
            counts = count(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    counted = misses.mapInArrow(run, "digest string, n_tokens long")
    counted.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache_path)

    counts = read_cache(spark, cache_path).where(F.col("tokenizer") == version)
    # Stored first: a join of two plain shuffles may split a text that very many rows share.
    counts = stage(counts.groupBy("digest").agg(F.first("n_tokens").alias("n_tokens")), "text-counts")
    rows = docs.select(F.struct(*keep).alias("row"), F.octet_length(text).cast("long").alias("n_bytes"), digest.alias("digest"))
    return rows.join(counts, "digest").select("row.*", "n_bytes", "n_tokens")
