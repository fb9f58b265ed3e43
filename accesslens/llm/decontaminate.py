"""Find benchmark passages in training texts with an FM-index per shard of text.

Every stretch of documents that a task holds is indexed: suffixes of its word
sequence are sorted, the words before them form a wavelet matrix, and each
benchmark phrase is searched backwards through its ranks. Every eighth
suffix position is kept, from which the place of any occurrence follows.

A phrase holds only benchmark words, so runs of those words are all that has
to be indexed; a word that no benchmark has ends a run.

Tasks turn the benchmark into blocks of phrases and store them. Blocks are
broadcast up to a fixed number of bytes; a larger benchmark is searched in
several passes over the texts, each with as many blocks as fit.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from accesslens.llm.sentence_pieces import slices
from accesslens.llm.staging import stage

_LETTERS = bytes(b for b in range(256) if 48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123 or b > 127)
#: Lower-cases A-Z and turns every byte that is in no word into a space.
_FOLD = bytes(ord(chr(b).lower()) if b < 128 and b in _LETTERS else b if b in _LETTERS else 32 for b in range(256))
_WORD = re.compile(rb"[^ ]+")
_SHARD_BYTES = 8_000_000
_KEPT_EVERY = 8
_PIECE_WINDOWS = 50_000


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and all non-ASCII characters."""
    return (text or "").encode().translate(_FOLD).split()


class WaveletMatrix:
    """Counts of a symbol before a position, one bit of the symbol at a time."""

    def __init__(self, symbols: np.ndarray, top: int):
        self.levels = []
        for bit in reversed(range(max(1, int(top).bit_length()))):
            ones = (symbols >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones)])
            zeros = len(symbols) - int(before[-1])
            self.levels.append((bit, before, zeros))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the matching end."""
        low, high = np.zeros_like(ends), ends
        for bit, before, zeros in self.levels:
            one = (symbols >> bit) & 1 == 1
            low = np.where(one, zeros + before[low], low - before[low])
            high = np.where(one, zeros + before[high], high - before[high])
        return high - low


class FMIndex:
    """Full-text index of a sequence of symbols from 1; 0 ends a run and matches nothing."""

    def __init__(self, sequence: np.ndarray):
        order = self._sorted_suffixes(sequence)
        self.last = sequence[order - 1]
        top = int(sequence.max(initial=1))
        self.before = np.concatenate([[0], np.cumsum(np.bincount(sequence, minlength=top + 1))])
        self.ranks = WaveletMatrix(self.last, top)
        first_of_run = np.concatenate([[True], sequence[:-1] == 0])
        kept = (order % _KEPT_EVERY == 0) | first_of_run[order]
        self.kept = np.where(kept, order, -1)

    @staticmethod
    def _sorted_suffixes(sequence: np.ndarray) -> np.ndarray:
        """Suffix order by doubling; each run end is a symbol of its own, so runs bound the rounds."""
        ends = sequence == 0
        rank = np.where(ends, np.cumsum(ends) - 1, sequence + int(ends.sum())).astype(np.int64)
        step = 1
        while True:
            following = np.full(len(rank), -1, np.int64)
            following[:-step] = rank[step:]
            key = rank * (int(rank.max()) + 2) + following + 1
            order = np.argsort(key, kind="stable")
            grown = np.empty(len(rank), np.int64)
            grown[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            rank, step = grown, 2 * step
            if rank[order[-1]] == len(rank) - 1 or step >= len(rank):
                return order

    def _back(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.before[symbols] + self.ranks.rank(symbols, rows)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix rows ``[low, high)`` that start with each phrase, all of one length."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        live = np.arange(len(phrases))
        for column in reversed(range(phrases.shape[1])):
            symbols = phrases[live, column]
            known = symbols < len(self.before) - 1
            low[live[~known]] = high[live[~known]] = 0
            live, symbols = live[known], symbols[known]
            low[live], high[live] = self._back(symbols, low[live]), self._back(symbols, high[live])
            live = live[high[live] > low[live]]
        return low, np.maximum(high, low)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Sequence positions of suffix rows, walking back to the next kept one."""
        at, walked = rows.copy(), np.zeros(len(rows), np.int64)
        lost = np.flatnonzero(self.kept[at] < 0)
        while len(lost):
            at[lost] = self._back(self.last[at[lost]], at[lost])
            walked[lost] += 1
            lost = lost[self.kept[at[lost]] < 0]
        return self.kept[at] + walked


class Phrases:
    """Distinct word windows of a group of benchmark items, with the items that hold each."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.names = [name for name, _ in items]
        self.vocabulary: dict[bytes, int] = {}
        cut: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for i, (_, words) in enumerate(items):
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words], np.int32)
            width = min(window, len(ids))
            windows = np.lib.stride_tricks.sliding_window_view(ids, width)
            cut.setdefault(width, []).append((windows, np.full(len(windows), i)))
        self.by_width = {}
        for width, parts in sorted(cut.items()):
            phrases, which = np.unique(np.concatenate([w for w, _ in parts]), axis=0, return_inverse=True)
            held = np.unique(np.stack([which.ravel(), np.concatenate([o for _, o in parts])], 1), axis=0)
            self.by_width[width] = phrases, np.searchsorted(held[:, 0], np.arange(len(phrases) + 1)), held[:, 1]

    def occurrences(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Word positions, width and owning items of each phrase that occurs in ``ids`` (0: other words)."""
        if not self.by_width:
            return
        edges = np.flatnonzero(np.diff(np.concatenate([[0], ids > 0, [0]])))
        starts, ends = edges[::2], edges[1::2]
        long_enough = ends - starts >= min(self.by_width)
        starts, ends = starts[long_enough], ends[long_enough]
        if not len(starts):
            return
        sizes = ends - starts + 1
        offsets = np.cumsum(sizes) - sizes
        places = np.arange(int(sizes.sum())) + np.repeat(starts - offsets, sizes)
        index = FMIndex(np.append(ids, 0)[places])
        for width, (phrases, edges, owners) in self.by_width.items():
            low, high = index.search(phrases)
            for phrase in np.flatnonzero(high > low):
                yield places[index.locate(np.arange(low[phrase], high[phrase]))], width, owners[edges[phrase] : edges[phrase + 1]]


def _phrase_blocks(benchmark: DataFrame, id_col: str, text_col: str, window: int, block_bytes: int) -> DataFrame:
    """``block, phrases``: the benchmark's pickled ``Phrases``, each of about ``block_bytes`` of text.

    Long items are cut into pieces that overlap by ``window - 1`` words, which
    keeps every window; repeated rows count once.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = words_of(text)
                starts = range(0, max(len(words) - window + 1, min(1, len(words))), _PIECE_WINDOWS)
                cut = [b" ".join(words[at : at + _PIECE_WINDOWS + window - 1]) for at in starts]
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(cut), pa.string()), pa.array(cut, pa.binary())], ["name", "words"])

    def build(block: pa.Table) -> pa.Table:
        items = [(name, words.split()) for name, words in zip(block["name"].to_pylist(), block["words"].to_pylist())]
        return pa.table({"block": block["block"][:1], "phrases": pa.array([pickle.dumps(Phrases(items, window))], pa.binary())})

    named = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("null")), text_col)
    items = stage(named.mapInArrow(pieces, "name string, words binary").distinct(), "benchmark-words")
    total = items.agg(F.sum(F.length("words"))).first()[0] or 0
    block = F.pmod(F.xxhash64("name", "words"), F.lit(total // block_bytes + 1))
    return stage(items.withColumn("block", block).groupBy("block").applyInArrow(build, "block long, phrases binary"), "benchmark-phrases")


def _passes(blocks: DataFrame, most_bytes: int) -> list[tuple[int, int]]:
    """First and last block of each pass, so that a pass holds at most ``most_bytes`` or a single block."""
    found, held = [], 0
    for block, size in blocks.select("block", F.length("phrases")).orderBy("block").toLocalIterator():
        if found and held + size <= most_bytes:
            found[-1] = (found[-1][0], block)
            held += size
        else:
            found.append((block, block))
            held = size
    return found


def _ship(blocks: DataFrame, first: int, last: int) -> list[Broadcast]:
    context = blocks.sparkSession.sparkContext
    chosen = blocks.where(F.col("block").between(first, last)).select("phrases")
    return [context.broadcast(pickle.loads(row.phrases)) for row in chosen.toLocalIterator()]


def _scan(rows: DataFrame, shipped: list[Broadcast], with_clean: bool) -> DataFrame:
    """Search the last column of ``rows``, a text, and add to what the column before it says was found earlier."""

    def search(earlier: list[dict | None], texts: list[str | None]) -> Iterator[tuple]:
        folded = [(t or "").encode().translate(_FOLD) for t in texts]
        words = [f.split() for f in folded]
        bounds = np.cumsum([0, *(len(w) + 1 for w in words)])
        change = np.zeros(int(bounds[-1]) + 1, np.int64)
        found: list[set[str]] = [set() for _ in texts]
        for i, known in enumerate(earlier):
            if known:
                starts = np.array([m.start() for m in _WORD.finditer(folded[i])])
                np.add.at(change, bounds[i] + np.searchsorted(starts, known["starts"]), 1)
                np.add.at(change, bounds[i] + np.searchsorted(starts, known["ends"]), -1)
                found[i].update(known["items"])
        for block in shipped:
            phrases = block.value
            look = phrases.vocabulary.get
            ids = np.fromiter((i for w in words for i in (*(look(x, 0) for x in w), 0)), np.int64, int(bounds[-1]))
            for places, width, owners in phrases.occurrences(ids):
                np.add.at(change, places, 1)
                np.add.at(change, places + width, -1)
                for doc in np.unique(np.searchsorted(bounds, places, side="right") - 1):
                    found[doc].update(phrases.names[o] for o in owners)
        hit = np.cumsum(change) > 0
        for i, text in enumerate(texts):
            own = hit[bounds[i] : bounds[i + 1] - 1]
            starts, ends = [], []
            if found[i]:
                spans = [m.span() for m in _WORD.finditer(folded[i])]
                edges = np.flatnonzero(np.diff(np.concatenate([[0], own, [0]])))
                starts, ends = [spans[a][0] for a in edges[::2]], [spans[b - 1][1] for b in edges[1::2]]
            clean = text
            if starts and with_clean:
                raw = text.encode()
                clean = b"".join(raw[a:b] for a, b in zip([0, *ends], [*starts, len(raw)])).decode()
            yield len(own), int(own.sum()), starts, ends, sorted(found[i]), clean

    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.string()), pa.string()]
    added = "n_words long, n_hit long, starts array<int>, ends array<int>, items array<string>"
    added = StructType.fromDDL(added + (", clean string" if with_clean else ""))
    schema = StructType([*rows.schema.fields[:-2], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch.column(batch.num_columns - 1), _SHARD_BYTES):
                *kept, earlier, texts = part.columns
                columns = list(zip(*search(earlier.to_pylist(), texts.to_pylist())))[: len(added)]
                yield pa.RecordBatch.from_arrays([*kept, *(pa.array(c, k) for c, k in zip(columns, kinds))], schema.names)

    return rows.mapInArrow(run, schema)


_EARLIER = "struct<starts: array<int>, ends: array<int>, items: array<string>>"


def _found_before(texts: DataFrame, blocks: DataFrame, passes: list[tuple[int, int]]) -> DataFrame:
    """``__digest, __earlier``: what the passes find, once for each distinct text with a hit."""
    rows = texts.select(F.sha2("__text", 256).alias("__digest"), F.lit(None).cast(_EARLIER).alias("__earlier"), "__text")
    found = None
    for first, last in passes:
        shipped = _ship(blocks, first, last)
        hits = _scan(rows, shipped, False).where("n_hit > 0").dropDuplicates(["__digest"])
        hits = stage(hits.select("__digest", "starts", "ends", "items"), "benchmark-hits")
        for block in shipped:
            block.unpersist()
        found = hits if found is None else found.unionByName(hits)
    lists = [F.flatten(F.collect_list(c)).alias(c) for c in ("starts", "ends", "items")]
    merged = found.groupBy("__digest").agg(*lists)
    return stage(merged.select("__digest", F.struct("starts", "ends", "items").alias("__earlier")), "benchmark-hits")


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_col: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
    item_id_col: str = "item_id",
    block_bytes: int = 4_000_000,
    with_clean: bool = False,
    broadcast_bytes: int = 256_000_000,
) -> DataFrame:
    """Return the ``keep`` columns with what each text shares with the benchmark.

    * ``n_words``: words of the text; ``n_hit``: those inside an occurrence
      of any ``window`` consecutive words of an item (of a whole item, if it
      has fewer words);
    * ``starts, ends``: merged byte spans to remove;
    * ``items``: ids of the items found, as strings in ascending order, each
      once; an item without an id counts as ``null``;
    * ``clean``, if asked for: the text without those spans.

    NULL and empty texts and items have no words. The benchmark's phrases
    are stored in blocks of about ``block_bytes`` of text, and broadcast up
    to ``broadcast_bytes`` at a time. A larger benchmark takes one more pass
    over the texts for each such share, and a join by text digest that brings
    the finds of all passes together.
    """
    blocks = _phrase_blocks(benchmark, item_id_col, text_col, window, block_bytes)
    passes = _passes(blocks, broadcast_bytes)
    rows = docs.select(*keep, docs[text_col].alias("__text"))
    if len(passes) > 1:
        before = _found_before(rows, blocks, passes[:-1])
        rows = rows.join(before, F.sha2("__text", 256) == before["__digest"], "left").select(*keep, "__earlier", "__text")
    else:
        rows = rows.select(*keep, F.lit(None).cast(_EARLIER).alias("__earlier"), "__text")
    return _scan(rows, _ship(blocks, *passes[-1]) if passes else [], with_clean)
