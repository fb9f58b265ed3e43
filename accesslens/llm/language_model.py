"""Katz backoff language model over words, kept in partitioned n-gram tables.

The table of word pairs is partitioned by the first word, so that all that is
needed after a word lies together: the counts of its followers, their
Good-Turing discounts, and the backoff weight that gives the rest of the
probability to words not seen there. Texts are scored where the table is: every
task that reads texts sorts their word pairs by partition, and a word pair
counts once for all texts of a task, with a list of these texts.

A pair that was never seen costs the backoff weight of its first word and the
probability of the second on its own. In a text's pairs every word is the first
of one, so a partition also knows each word's own count. The counts of the most
frequent words travel to every task. Those of all others are fetched from their
partitions: once for the followers of every word, when the model is trained,
and with the sums of every text, when it is scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.sentence_pieces import slices
from accesslens.llm.staging import stage

#: Counts up to this are discounted.
DISCOUNTED = 5
_LOWER = bytes(ord(chr(b).lower()) if b < 128 else b for b in range(256))
#: Stand-ins for the place before a text's first word and after its last.
_START, _END = 1 << 24, 2 << 24
_CHUNK_BYTES = 8_000_000
_CHUNK_ROWS = 65_536
_PART_BYTES = 24_000_000
_MEMORY = 200_000


class _Hashes(dict):
    """64-bit hashes of words, remembered while they fit."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _MEMORY:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def _pairs(texts: list[str | None], hashes: _Hashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, second word (first 40 bits of its hash) and text of all neighbouring words."""
    parts = []
    for text in texts:
        words = (text or "").encode().translate(_LOWER).split()
        parts.append(np.fromiter((_START, *map(hashes.__getitem__, words), _END), np.uint64, len(words) + 2))
    owners = np.repeat(np.arange(len(parts)), [len(p) - 1 for p in parts])
    first, second = np.concatenate([p[:-1] for p in parts]), np.concatenate([p[1:] for p in parts])
    return first, _short(second), owners


def _short(words: np.ndarray) -> np.ndarray:
    return words >> np.uint64(24)


def _squeeze(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of each number, compressed."""
    raw = values.astype(np.uint64).view(np.uint8).reshape(-1, 8)[:, :width]
    return zstandard.compress(np.ascontiguousarray(raw.T if width < 5 else raw).tobytes())


def _widen(packed: bytes, width: int) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(packed), np.uint8)
    values = np.zeros((len(raw) // width, 8), np.uint8)
    values[:, :width] = raw.reshape(width, -1).T if width < 5 else raw.reshape(-1, width)
    return values.view(np.uint64).ravel()


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of the sorted ``keys`` begins."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def _cuts(words: np.ndarray, parts: int) -> np.ndarray:
    """Where each of ``parts`` equal ranges of 40-bit hashes begins among sorted ones."""
    edges = np.array([(part << 40) // parts for part in range(parts)], np.uint64)
    return np.append(np.searchsorted(words, edges), len(words))


def _pack_pairs(first: np.ndarray, second: np.ndarray, counts: np.ndarray) -> dict[str, bytes]:
    """Sorted pairs: each first word once, with how many pairs it begins."""
    starts = _runs(first)
    lengths = np.diff(np.append(starts, len(first)))
    return {"firsts": _squeeze(first[starts], 8), "lengths": _squeeze(lengths, 4), "seconds": _squeeze(second, 5), "counts": _squeeze(counts, 4)}


def _unpack_pairs(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    first = np.repeat(_widen(row["firsts"], 8), _widen(row["lengths"], 4).astype(np.int64))
    return first, _widen(row["seconds"], 5), _widen(row["counts"], 4).astype(np.int64)


def _merged(first: np.ndarray, second: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    starts = _runs(first, second)
    return first[starts], second[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts


def _beginning(first: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each word that begins some of the sorted pairs, in 40 bits."""
    # The end of a text is as frequent as its start and stands in its place.
    return _short(np.where(first[starts] == _START, np.uint64(_END), first[starts]))


def _look_up(words: np.ndarray, listed: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Counts of ``words`` by a sorted list, 0 for those that are not in it."""
    if not len(listed):
        return np.zeros(len(words), np.int64)
    at = np.minimum(np.searchsorted(listed, words), len(listed) - 1)
    return np.where(listed[at] == words, counts[at], 0)


_PAIRS = "firsts binary, lengths binary, seconds binary, counts binary"


def _frequencies(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, ... up to one more than those discounted."""
    return np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1 : DISCOUNTED + 2].tolist()


def good_turing(frequencies: list[int]) -> np.ndarray:
    """Factors for counts 0 to ``DISCOUNTED`` and, last, for all higher ones.

    Where the frequencies of counts are too irregular for Good-Turing, half a
    count is taken off instead.
    """
    n = np.array([0, *frequencies], float)
    factors = np.array([0.0, *((r - 0.5) / r for r in range(1, DISCOUNTED + 1)), 1.0])
    if (n[1:] > 0).all():
        top = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
        for r in range(1, DISCOUNTED + 1):
            found = ((r + 1) * n[r + 1] / (r * n[r]) - top) / (1 - top) if top < 1 else 0
            if 0 < found < 1:
                factors[r] = found
    return factors


@dataclass
class KatzModel:
    """Stored pair counts, and what all partitions share.

    ``followers`` holds, for each partition of ``table``, the own counts of
    those second words that are not among the ``known`` ones.
    """

    table: DataFrame | None
    followers: DataFrame | None
    parts: int
    tokens: int
    words: int
    texts: int
    pair_factors: np.ndarray
    word_factors: np.ndarray
    known: np.ndarray
    known_counts: np.ndarray
    unseen: float

    def single(self, counts: np.ndarray) -> np.ndarray:
        """Probabilities of words that occur so often, without regard to the word before."""
        return np.where(counts > 0, self.word_factors[np.minimum(counts, DISCOUNTED + 1)] * counts / (self.tokens + 1), self.unseen)


def train(docs: DataFrame, text_col: str = "text", single_words: int = 262_144) -> KatzModel:
    """Count the word pairs of every text of ``docs`` and store them, partitioned by first word.

    Words are runs of characters other than white space, with A-Z
    lower-cased; the end of a text counts as a word. NULL and empty texts
    consist of that end alone. Every word seen has a probability of its own
    where no pair is known. ``single_words`` bounds how many counts travel to
    every task; the others are fetched where they are needed, so that scores do
    not depend on it. Predicted words are told apart by 40 bits of their hash.
    """
    texts = docs.select(docs[text_col].alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = math.ceil((size + 1) / _PART_BYTES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        for batch in batches:
            for chunk in slices(batch, batch.column(0), _CHUNK_BYTES):
                first, second, _ = _pairs(chunk.column(0).to_pylist(), hashes)
                first, second, counts = _merged(first, second, np.ones(len(first), np.int64))
                cuts = _cuts(_short(first), parts)
                rows = [{"part": p, **_pack_pairs(first[a:b], second[a:b], counts[a:b])} for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("part", pa.int32()), *((c.split()[0], pa.binary()) for c in _PAIRS.split(", "))]))

    totals = "tokens long, words long, texts long, pair_frequencies array<long>, word_frequencies array<long>"

    def merge(table: pa.Table) -> pa.Table:
        first, second, counts = _merged(*(np.concatenate(c) for c in zip(*map(_unpack_pairs, table.to_pylist()))))
        starts = _runs(first)
        words = np.add.reduceat(counts, starts)
        return pa.Table.from_pylist([{
            "part": table["part"][0].as_py(), **_pack_pairs(first, second, counts), "tokens": int(counts.sum()), "words": len(words),
            "texts": int(words[first[starts] == _START].sum()), "pair_frequencies": _frequencies(counts), "word_frequencies": _frequencies(words),
        }], schema)

    binary, numbers = pa.binary(), pa.list_(pa.int64())
    schema = pa.schema([
        ("part", pa.int32()), ("firsts", binary), ("lengths", binary), ("seconds", binary), ("counts", binary), ("tokens", pa.int64()),
        ("words", pa.int64()), ("texts", pa.int64()), ("pair_frequencies", numbers), ("word_frequencies", numbers),
    ])
    counted = texts.mapInArrow(count, f"part int, {_PAIRS}").groupBy("part")
    table = stage(counted.applyInArrow(merge, f"part int, {_PAIRS}, {totals}"), "word-pairs")

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                first, _, counts = _unpack_pairs(row)
                starts = _runs(first)
                words, counts = _beginning(first, starts), np.add.reduceat(counts, starts)
                top = np.argsort(-counts, kind="stable")[:single_words]
                yield pa.RecordBatch.from_arrays([pa.array(words[top].astype(np.int64)), pa.array(counts[top])], ["word", "n"])

    sums = [F.sum(c) for c in ("tokens", "words", "texts")]
    sums += [F.sum(F.col(c)[i]) for c in ("pair_frequencies", "word_frequencies") for i in range(DISCOUNTED + 1)]
    tokens, words, ends, *frequencies = (n or 0 for n in table.agg(*sums).first())
    pairs = table.select("part", *(c.split()[0] for c in _PAIRS.split(", ")))
    ranked = pairs.mapInArrow(frequent, "word long, n long")
    top = ranked.groupBy("word").agg(F.max("n").alias("n")).orderBy(F.desc("n"), "word").limit(single_words).toArrow().sort_by("word")
    known, known_counts = top["word"].to_numpy().astype(np.uint64), top["n"].to_numpy()

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The other second words of each partition, by the partition that has their counts."""
        for batch in batches:
            for row in batch.to_pylist():
                second = np.unique(_widen(row["seconds"], 5))
                second = second[_look_up(second, known, known_counts) == 0]
                cuts = _cuts(second, parts)
                rows = [{"part": row["part"], "keeper": p, "seconds": _squeeze(second[a:b], 5)} for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("part", pa.int32()), ("keeper", pa.int32()), ("seconds", binary)]))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The own counts of each partition's first words that do not travel to every task."""
        for batch in batches:
            for row in batch.to_pylist():
                first, _, counts = _unpack_pairs(row)
                starts = _runs(first)
                words, counts = _beginning(first, starts), np.add.reduceat(counts, starts)
                rare = _look_up(words, known, known_counts) == 0
                kept = {"keeper": row["part"], "words": _squeeze(words[rare], 5), "counts": _squeeze(counts[rare], 4)}
                yield pa.RecordBatch.from_pylist([kept], pa.schema([("keeper", pa.int32()), ("words", binary), ("counts", binary)]))

    def answer(asked: pa.Table, kept: pa.Table) -> pa.Table:
        words, counts = _widen(kept["words"][0].as_py(), 5), _widen(kept["counts"][0].as_py(), 4).astype(np.int64)
        found = [_squeeze(_look_up(_widen(seconds.as_py(), 5), words, counts), 4) for seconds in asked["seconds"]]
        return pa.table([asked["part"], asked["seconds"], pa.array(found, binary)], ["part", "seconds", "counts"])

    asked = pairs.select("part", "seconds").mapInArrow(ask, "part int, keeper int, seconds binary").groupBy("keeper")
    kept = pairs.mapInArrow(keep, "keeper int, words binary, counts binary").groupBy("keeper")
    followers = stage(asked.cogroup(kept).applyInArrow(answer, "part int, seconds binary, counts binary"), "rare-followers")
    word_factors = good_turing(frequencies[DISCOUNTED + 1 :])
    # What discounts take from the words seen, and one more count, is left to those never seen.
    taken = sum((1 - word_factors[r]) * r * n for r, n in enumerate(frequencies[DISCOUNTED + 1 : -1], 1))
    unseen = float(1 + taken) / (tokens + 1)
    return KatzModel(table, followers, parts, tokens, words, ends, good_turing(frequencies[: DISCOUNTED + 1]), word_factors, known, known_counts, unseen)


class _Partition:
    """The followers of some words, with their probabilities and the backoff weights."""

    def __init__(self, model: KatzModel, rows: list[dict]):
        pairs = next((row for row in rows if row["firsts"] is not None), None) or _pack_pairs(*np.zeros((3, 0), np.uint64))
        rare = [(_widen(row["seconds"], 5), _widen(row["counts"], 4).astype(np.int64)) for row in rows if row["firsts"] is None]
        words, own = (np.concatenate(c) for c in zip((model.known, model.known_counts), *rare))
        order = np.argsort(words)
        words, own = words[order], own[order]
        # A partition has millions of pairs: few arrays of that length are held at a time.
        self.firsts, lengths = _widen(pairs["firsts"], 8), _widen(pairs["lengths"], 4).astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        add = lambda values: np.add.reduceat(values, starts) if len(starts) else values
        self.keys = _widen(pairs["seconds"], 5)
        singles = np.empty(len(self.keys))
        for at in range(0, len(singles), _CHUNK_ROWS):
            singles[at : at + _CHUNK_ROWS] = model.single(_look_up(self.keys[at : at + _CHUNK_ROWS], words, own))
        alone = add(singles)
        del singles
        self.keys |= np.repeat(np.arange(len(starts), dtype=np.uint64) << np.uint64(40), lengths)
        counts = _widen(pairs["counts"], 4).astype(np.int64)
        self.totals = add(counts)
        self.shares = model.pair_factors[np.minimum(counts, DISCOUNTED + 1)]
        self.shares *= counts
        del counts
        # Where no follower is discounted, one more unseen word is counted to leave it some probability.
        held = add(self.shares)
        among = np.where(self.totals - held < 1e-9, self.totals + 1, self.totals)
        self.shares /= np.repeat(among, lengths)
        self.weights = (1 - held / among) / np.maximum(1 - alone, 1e-12)

    def score(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of each pair if it was seen, else its backoff weight; whether it was seen; and the first word's own count."""
        if not len(self.firsts):
            return np.ones(len(first)), np.zeros(len(first), bool), np.zeros(len(first), np.int64)
        place = np.minimum(np.searchsorted(self.firsts, first), len(self.firsts) - 1)
        heard = self.firsts[place] == first
        keys = (place.astype(np.uint64) << np.uint64(40)) | second
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        seen = heard & (self.keys[at] == keys)
        return np.where(seen, self.shares[at], np.where(heard, self.weights[place], 1)), seen, np.where(heard, self.totals[place], 0)


def score(docs: DataFrame, model: KatzModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id, n_tokens, n_known, base_score, score`` for every row of ``docs``.

    ``n_tokens`` counts words and the end of the text, ``n_known`` those seen
    in training. ``score`` is the model's log10 probability of the text and
    ``base_score`` that of a smoothed count of single words. Repeated rows
    and rows without an id each get a row.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    parts = model.parts
    sizes = {row["part"]: row["tokens"] for row in model.table.select("part", "tokens").toLocalIterator()}
    # Partitions of very frequent words are searched by several tasks, each for some of the texts.
    usual = max(sum(sizes.values()) / parts, 1)
    splits = [math.ceil(sizes.get(part, 0) / (2 * usual)) or 1 for part in range(parts)]
    fields = ("firsts", "lengths", "seconds", "counts", "texts", "repeats")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, number = _Hashes(), TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = pa.list_(batch.schema.field(0).type)
            schema = pa.schema([("part", pa.int32()), ("split", pa.int32()), ("chunk", pa.int64()), *((c, pa.binary()) for c in fields), ("ids", ids)])
            for part in slices(batch, batch.column(1), _CHUNK_BYTES):
                for start in range(0, part.num_rows, _CHUNK_ROWS):
                    chunk = part.slice(start, _CHUNK_ROWS)
                    number += 1
                    first, second, owners = _pairs(chunk.column(1).to_pylist(), hashes)
                    order = np.lexsort((owners, second, first))
                    first, second, owners = first[order], second[order], owners[order]
                    starts = _runs(first, second, owners)
                    repeats = np.diff(np.append(starts, len(first)))
                    first, second, owners = first[starts], second[starts], owners[starts]
                    cuts = _cuts(_short(first), parts)
                    for p, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        if a == b:
                            continue
                        own = _runs(first[a:b], second[a:b])
                        pairs = _pack_pairs(first[a:b][own], second[a:b][own], np.diff(np.append(own, b - a)))
                        row = {"part": p, "split": number % splits[p], "chunk": number, **pairs, "texts": _squeeze(owners[a:b], 2), "repeats": _squeeze(repeats[a:b], 4)}
                        yield pa.RecordBatch.from_pylist([row], schema)
                    yield pa.RecordBatch.from_pylist([{"part": parts + number % parts, "split": 0, "chunk": number, "ids": chunk.column(0).to_pylist()}], schema)

    total = model.tokens + 0.5 * (model.words + 1)

    sums = ("n_tokens", "n_known", "base_score", "score")
    # Second words of unseen pairs that still lack their own probability, and own counts that may give it.
    rest = {"wanted": 5, "wanted_texts": 2, "wanted_repeats": 4, "words": 5, "counts": 4}

    def score_pairs(dealt: pa.Table, table: pa.Table) -> pa.Table:
        """For each chunk, sums over its word pairs in one partition, listed by text."""
        partition = _Partition(shared_model, table.to_pylist())
        lists = [("texts", pa.list_(pa.int32())), *((c, pa.list_(pa.float64())) for c in sums)]
        schema = pa.schema([("chunk", pa.int64()), ("ids", dealt["ids"].type), *lists, *((c, pa.binary()) for c in rest)])
        found = []
        for at in range(dealt.num_rows):
            row = {name: dealt[name][at].as_py() for name in dealt.column_names}
            if row["ids"] is not None:
                found.append({"chunk": row["chunk"], "ids": row["ids"], **dict.fromkeys(("texts", *sums), [])})
                continue
            first, second, sharing = _unpack_pairs(row)
            chance, seen, own = partition.score(first, second)
            frequent = _look_up(second, shared_model.known, shared_model.known_counts)
            chance = np.where(seen | (frequent == 0), chance, chance * shared_model.single(frequent))
            texts, repeats = _widen(row["texts"], 2).astype(np.int64), _widen(row["repeats"], 4).astype(np.int64)
            word = first != _START
            logs = [np.where(word, np.log10((own + 0.5) / total), 0), np.log10(chance)]
            held = np.unique(texts)
            added = {name: np.bincount(texts, np.repeat(v, sharing) * repeats)[held] for name, v in zip(sums, [word, word & (own > 0), *logs])}
            wanted = np.repeat(~seen & (frequent == 0), sharing)
            starts = _runs(first)
            words, counts = _beginning(first, starts), own[starts]
            rare = (counts > 0) & (_look_up(words, shared_model.known, shared_model.known_counts) == 0)
            left = (np.repeat(second, sharing)[wanted], texts[wanted], repeats[wanted], words[rare], counts[rare])
            found.append({"chunk": row["chunk"], "texts": held, **added, **{c: _squeeze(v, width) for (c, width), v in zip(rest.items(), left)}})
        return pa.Table.from_pylist(found, schema)

    def add_up(chunk: pa.Table) -> pa.Table:
        """One row for each text of a chunk, with the ends of texts, which begin no pair, added."""
        ids = next(row for row in chunk["ids"] if row.is_valid).values
        texts = chunk["texts"].combine_chunks().flatten().to_numpy()
        ends = (1, int(shared_model.texts > 0), math.log10((shared_model.texts + 0.5) / total), 0)
        added = [np.bincount(texts, chunk[name].combine_chunks().flatten().to_numpy(), len(ids)) + end for name, end in zip(sums, ends)]
        parted = chunk.filter(chunk["ids"].is_null())
        wanted, owners, repeats, words, counts = (np.concatenate([_widen(v.as_py(), width) for v in parted[c]]) for c, width in rest.items())
        order = np.argsort(words)
        singles = shared_model.single(_look_up(wanted, words[order], counts[order].astype(np.int64)))
        added[3] += np.bincount(owners.astype(np.int64), np.log10(singles) * repeats, len(ids))
        return pa.table([ids, *(pa.array(np.rint(c).astype(np.int64)) for c in added[:2]), *map(pa.array, added[2:])], [id_col, *sums])

    shared_model = replace(model, table=None, followers=None)
    packed = ", ".join(f"{c} binary" for c in fields)
    dealt = rows.mapInArrow(deal, f"part int, split int, chunk long, {packed}, ids array<{kind}>")
    split = F.explode(F.sequence(F.lit(0), F.element_at(F.lit(splits), F.col("part") + 1) - 1)).alias("split")
    names = [c.split()[0] for c in _PAIRS.split(", ")]
    table = model.table.select("part", *names).unionByName(model.followers, allowMissingColumns=True).select("part", split, *names)
    by_text, others = ", ".join(f"{c} array<double>" for c in sums), ", ".join(f"{c} binary" for c in rest)
    scored = dealt.groupBy("part", "split").cogroup(table.groupBy("part", "split")).applyInArrow(score_pairs, f"chunk long, ids array<{kind}>, texts array<int>, {by_text}, {others}")
    return scored.groupBy("chunk").applyInArrow(add_up, f"`{id_col}` {kind}, n_tokens long, n_known long, base_score double, score double")
