"""Ranked lexical search through bit-sliced Bloom signatures.

Documents are indexed in blocks. A block holds one bitmap of its documents
for every slot of a Bloom filter, so the bitmaps of a term's slots, taken
together, show at least every document that has the term. Signatures are kept
for one, two, four and more occurrences. The sums of these bitmaps, weighted by
what a term can add at each count, are upper bounds of all scores at once. Only
documents whose bound reaches the best scores found are scored exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.llm.decontaminate import words_of
from accesslens.llm.sentence_pieces import slices
from accesslens.llm.staging import stage

#: Bloom filter slots of a document, and how many of them a term sets.
SLOTS, HASHES = 4096, 2
#: Occurrences from which a term has a signature of its own.
LEVELS = (1, 2, 4, 8, 16)
_BLOCK_ROWS = 2048
_BLOCK_BYTES = 4_000_000
#: Blocks in one file of the index: each takes megabytes, and readers decode a file's rows together.
_FILE_BLOCKS = 8
_QUERY_TERMS = 8192
_SLAB_TERMS = 4096


def _slots(hashes: np.ndarray, level: int) -> np.ndarray:
    """The slots of each hashed term at a level of ``LEVELS``."""
    mixed = hashes * np.uint64(2 * level + 1)
    steps = [(mixed >> np.uint64(16 * i + 20)) % np.uint64(SLOTS) for i in range(HASHES)]
    return np.stack(steps, axis=1).astype(np.int64)


def _hashed(terms: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, terms), np.uint64, len(terms))


def _index_block(ids: pa.Array, texts: list[str | None]) -> list:
    """One index row: signatures, and each document's terms and counts in order of term."""
    words = [words_of(t) for t in texts]
    counted = [Counter(w) for w in words]
    sizes = np.array([len(c) for c in counted], np.int64)
    place: dict[bytes, int] = {}
    terms = np.fromiter((place.setdefault(t, len(place)) for c in counted for t in c), np.int64, int(sizes.sum()))
    counts = np.fromiter((n for c in counted for n in c.values()), np.int64, len(terms))
    owners = np.repeat(np.arange(len(texts)), sizes)
    order = np.argsort(owners * len(place) + terms)
    hashes = _hashed(list(place))
    signatures = []
    for level, least in enumerate(LEVELS):
        often = counts >= least
        marks = np.zeros((SLOTS, len(texts)), bool)
        for slot in _slots(hashes[terms[often]], level).T:
            marks[slot, owners[often]] = True
        signatures.append(zstandard.compress(np.packbits(marks, axis=1).tobytes()))
    lengths = [len(w) for w in words]
    packed = [zstandard.compress(values[order].astype(np.int32).tobytes()) for values in (terms, counts)]
    frequencies = np.bincount(terms, minlength=len(place)).tolist()
    return [ids.to_pylist(), lengths, sizes.tolist(), sum(map(bool, lengths)), sum(lengths), list(place), frequencies, *packed, signatures]


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index every document of ``docs``, in blocks that one process holds, and store the result."""
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = (
        f"ids array<{kind}>, lengths array<int>, sizes array<int>, filled long, total long, terms array<binary>, "
        "frequencies array<int>, term_places binary, term_counts binary, signatures array<binary>"
    )
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = None
        for batch in batches:
            kinds = kinds or [
                pa.list_(batch.schema.field(0).type), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int64(), pa.int64(),
                pa.list_(pa.binary()), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.list_(pa.binary()),
            ]
            for part in slices(batch, batch.column(1), _BLOCK_BYTES):
                for at in range(0, part.num_rows, _BLOCK_ROWS):
                    block = part.slice(at, _BLOCK_ROWS)
                    row = _index_block(block.column(0), block.column(1).to_pylist())
                    yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

    return stage(rows.mapInArrow(run, schema), "signatures", _FILE_BLOCKS)


@dataclass
class _Queries:
    """A bounded group of queries, with the least score that each still asks for."""

    numbers: list[int]
    terms: list[list[bytes]]
    weights: list[np.ndarray]
    floors: np.ndarray

    def prepare(self) -> None:
        place: dict[bytes, int] = {}
        self.places = [np.array([place.setdefault(t, len(place)) for t in terms]) for terms in self.terms]
        self.vocabulary = list(place)
        hashes = _hashed(self.vocabulary)
        self.slots = [_slots(hashes, level) for level in range(len(LEVELS))]
        self.matrix = np.zeros((len(self.numbers), len(place)), np.float32)
        for row, (own, weights) in enumerate(zip(self.places, self.weights)):
            self.matrix[row, own] = weights


def _bounds(queries: _Queries, signatures: list[bytes], lengths: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What each document can score at most for each query."""
    bounds = np.zeros((len(queries.numbers), len(lengths)), np.float32)
    below = np.zeros(len(lengths))
    for level, packed in enumerate(signatures):
        most = np.minimum(lengths, LEVELS[level + 1] - 1) if level + 1 < len(LEVELS) else lengths
        reached = 1e9 * most / (1000 * most + 20 * damping)
        bitmaps = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(SLOTS, -1)
        present = np.bitwise_and.reduce(bitmaps[queries.slots[level]], axis=1)
        held = np.flatnonzero(present.any(axis=1))
        for part in np.split(held, range(_SLAB_TERMS, len(held), _SLAB_TERMS)):
            marks = np.unpackbits(present[part], axis=1, count=len(lengths)).astype(np.float32)
            bounds += (queries.matrix[:, part] @ marks) * (reached - below)
        below = reached
    return bounds * 1.0001 + 1  # Covers the rounding of 32-bit sums.


def _search_block(row: dict, queries: _Queries, best: list[np.ndarray], filled: int, total: int, limit: int) -> Iterator[tuple]:
    """Query, places and scores of a block's documents that may belong to the best ``limit``; ``best`` keeps the scores."""
    lengths = row["lengths"].values.to_numpy().astype(np.int64)
    damping = 50 + 50 * lengths * filled // total
    bounds = _bounds(queries, row["signatures"].as_py(), lengths, damping)
    vocabulary = row["terms"].values
    known = pc.index_in(pa.array(queries.vocabulary, pa.binary()), value_set=vocabulary).fill_null(-1).to_numpy()
    terms = np.frombuffer(zstandard.decompress(row["term_places"].as_py()), np.int32).astype(np.int64)
    counts = np.frombuffer(zstandard.decompress(row["term_counts"].as_py()), np.int32).astype(np.int64)
    keys = np.repeat(np.arange(len(lengths)), row["sizes"].values.to_numpy()) * len(vocabulary) + terms

    def exact(query: int, documents: np.ndarray) -> np.ndarray:
        own = known[queries.places[query]]
        wanted = documents[:, None] * len(vocabulary) + own[own >= 0]
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        often = np.where(keys[at] == wanted, counts[at], 0)
        shares = 10**9 * often // (1000 * often + 20 * damping[documents, None])
        return shares @ queries.weights[query][own >= 0]

    for query, number in enumerate(queries.numbers):
        if not len(keys) or not (known[queries.places[query]] >= 0).any():
            continue
        # The most promising documents first: their scores exclude most of the others.
        order = np.argsort(-bounds[query], kind="stable")
        for documents in (order[:limit], order[limit:]):
            least = max(queries.floors[query], best[query][0] if len(best[query]) == limit else 1)
            documents = documents[bounds[query][documents] >= least]
            scores = exact(query, documents)
            best[query] = np.sort(np.concatenate([best[query], scores]))[-limit:]
            kept = scores >= least
            yield number, documents[kept], scores[kept]


def _search(index: DataFrame, queries: _Queries, filled: int, total: int, limit: int) -> DataFrame:
    """The best documents of an index for a group of queries, as ``query, id, score, rank``."""
    shipped = index.sparkSession.sparkContext.broadcast(queries)
    element = index.schema["ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shipped.value
        queries.prepare()
        best = [np.array([], np.int64) for _ in queries.numbers]
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at] for name in batch.schema.names}
                for query, places, scores in _search_block(row, queries, best, filled, total, limit):
                    columns = [pa.array(np.full(len(places), query)), row["ids"].values.take(pa.array(places)), pa.array(scores)]
                    yield pa.RecordBatch.from_arrays(columns, ["query", "id", "score"])

    needed = index.select("ids", "lengths", "sizes", "terms", "term_places", "term_counts", "signatures")
    found = needed.mapInArrow(run, f"query long, id {element}, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)


def _groups(weighted: DataFrame) -> Iterator[_Queries]:
    """Queries in groups of about ``_QUERY_TERMS`` terms, whatever their number."""
    numbers, terms, weights = [], [], []
    for row in weighted.toLocalIterator():
        numbers.append(row["query"])
        terms.append([bytes(t["term"]) for t in row["terms"]])
        weights.append(np.array([t["weight"] for t in row["terms"]], np.int64))
        if sum(map(len, terms)) >= _QUERY_TERMS:
            yield _Queries(numbers, terms, weights, np.ones(len(numbers), np.int64))
            numbers, terms, weights = [], [], []
    if numbers:
        yield _Queries(numbers, terms, weights, np.ones(len(numbers), np.int64))


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    limit: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """Return ``query id, rank, id, score`` of the ``limit`` best documents for every query.

    Terms are runs of ASCII letters and digits and all non-ASCII characters,
    with A-Z lower-cased. Rare terms weigh more, repeats of a term count for
    less and less, and long documents need more of them; all scores are
    integers. Equal scores are ranked by id. Documents that share no term with
    a query are not listed, so NULL and empty texts never are, and queries
    without terms have no rows. Every row of ``docs`` and of ``queries`` counts
    on its own, repeated ones and ones without an id included.

    Queries are searched in groups of bounded size. A few blocks of the index
    are searched first: their scores tell which documents of the others need
    no exact score.
    """
    index = build_index(docs, id_col, text_col)
    filled, total, blocks = index.agg(F.sum("filled"), F.sum("total"), F.count("*")).first()
    total = total or 1

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [sorted(set(words_of(t))) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("query"), pa.array(terms, pa.list_(pa.binary()))], ["query", "terms"])

    asked = queries.select(F.monotonically_increasing_id().alias("query"), F.col(query_id_col).alias("item"), F.col(query_text_col).alias("text"))
    asked = stage(asked, "queries")
    wanted = asked.select("query", "text").mapInArrow(split, "query long, terms array<binary>").select("query", F.explode("terms").alias("term"))
    seen = index.select(F.explode(F.arrays_zip("terms", "frequencies")).alias("t")).select("t.terms", "t.frequencies")
    seen = seen.join(wanted.select(F.col("term").alias("terms")).distinct(), "terms", "left_semi")
    frequencies = seen.groupBy(F.col("terms").alias("term")).agg(F.sum("frequencies").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * (filled or 0) + 2) / (2 * F.col("df") + 1)))
    weighted = wanted.join(frequencies, "term").groupBy("query").agg(F.sort_array(F.collect_list(F.struct("term", weight.alias("weight")))).alias("terms"))

    few = F.pmod(F.xxhash64("terms"), F.lit(1_000_000)) < F.lit(1_000_000 / math.sqrt(blocks or 1))
    found = None
    for group in _groups(stage(weighted, "query-terms")):
        at_least = _search(index.where(few), group, filled, total, limit).where(F.col("rank") == limit)
        place = {number: i for i, number in enumerate(group.numbers)}
        for number, score in at_least.select("query", "score").collect():
            group.floors[place[number]] = max(score, 1)
        part = stage(_search(index, group, filled, total, limit), "ranked")
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = index.select(F.lit(0).cast("long").alias("query"), F.explode("ids").alias("id"), F.lit(0).cast("long").alias("score"), F.lit(0).alias("rank")).limit(0)
    return found.join(asked.select("query", "item"), "query").select(F.col("item").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")
