"""Language identification by prediction by partial matching.

For every language a variable-order context model over bytes says how many
bits each byte costs after the bytes before it. Where a context has not seen
the byte, an escape probability leads to the next shorter context. The
language with the shortest code for a text is its prediction.

Statistics are frozen after training, so the cost of a byte depends only on
it and its context: the costs of all sequences seen in training are worked
out once, and a text's code lengths are table look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of context; sequences of one byte more are counted.
ORDER = 4
#: Digits, punctuation and other ASCII signs say nothing of the language and read as one space.
_FOLD = bytes(b if 97 <= b < 123 or b > 127 else 32 for b in range(256))
_GAP = bytes(ORDER)
_SLICE_BYTES = 1_000_000


def _codes(data: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` bytes at every position as one number; shorter at the start."""
    code = data.astype(np.uint64)
    for back in range(1, length):
        code[back:] |= data[:-back].astype(np.uint64) << np.uint64(8 * back)
    return code


def _prepare(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all texts as one byte array, and where each begins.

    A text starts with a gap of NUL bytes, which no text holds, so that no
    context reaches into the text before it, and then a space.
    """
    folded = [_GAP + b" " + b" ".join((t or "").lower().encode().translate(_FOLD).split()) for t in texts]
    starts = np.cumsum([0, *map(len, folded)])
    return np.frombuffer(b"".join(folded), np.uint8), starts


def _counts(texts: DataFrame, group: str) -> DataFrame:
    """``group, length, code, n``: how often each group has each byte sequence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = np.array(batch.column(0).to_pylist(), object)
            rows = batch.column(1).to_pylist()
            for name in set(groups):
                data, _ = _prepare([rows[i] for i in np.flatnonzero(groups == name)])
                for length in range(1, ORDER + 2):
                    codes = _codes(data, length)
                    whole = (data > 0) & (codes >> np.uint64(8 * (length - 1)) > 0)
                    code, n = np.unique(codes[whole], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(n), pa.string()), pa.array(np.full(len(n), length, np.int32)), pa.array(code.astype(np.int64)), pa.array(n)],
                        [group, "length", "code", "n"],
                    )

    parts = texts.mapInArrow(run, f"{group} string, length int, code long, n long")
    return parts.groupBy(group, "length", "code").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class LanguageModel:
    """Per sequence length: known codes in order, their cost in bits, and the escape cost after them, by language."""

    languages: tuple[str, ...]
    codes: tuple[np.ndarray, ...]
    costs: tuple[np.ndarray, ...]
    escapes: tuple[np.ndarray, ...]

    def cost(self, data: np.ndarray, length: int = ORDER + 1) -> np.ndarray:
        """Bits of each position's byte after the ``length - 1`` bytes before it, one column a language."""
        bits = self._cost(_codes(data, ORDER + 1), length)
        bits[data == 0] = 0
        return bits

    def _cost(self, codes: np.ndarray, length: int) -> np.ndarray:
        if length == 0:
            return np.full((len(codes), len(self.languages)), 8.0, np.float32)
        own = codes & np.uint64(256**length - 1)
        table = self.codes[length - 1]
        at = np.minimum(np.searchsorted(table, own), max(len(table) - 1, 0))
        known = table[at] == own if len(table) else np.zeros(len(own), bool)
        bits = self.costs[length - 1][at] if len(table) else np.empty((len(own), len(self.languages)), np.float32)
        if not known.all():
            rest = np.flatnonzero(~known)
            bits[rest] = self._escape(own[rest] >> np.uint64(8), length - 1) + self._cost(codes[rest], length - 1)
        return bits

    def _escape(self, contexts: np.ndarray, length: int) -> np.ndarray:
        """Bits of leaving each context of ``length`` bytes; none where a language never saw it."""
        if length == 0:
            return np.broadcast_to(self.escapes[0][0], (len(contexts), len(self.languages)))
        table = self.codes[length - 1]
        at = np.minimum(np.searchsorted(table, contexts), max(len(table) - 1, 0))
        known = table[at] == contexts if len(table) else np.zeros(len(contexts), bool)
        return np.where(known[:, None], self.escapes[length][at] if len(table) else 0, 0).astype(np.float32)

    def code_lengths(self, texts: list[str | None]) -> np.ndarray:
        """Bits needed for each text, one column a language."""
        total = np.zeros((len(texts), len(self.languages)))
        at = 0
        while at < len(texts):
            size, end = 0, at
            while end < len(texts) and (end == at or size + len(texts[end] or "") <= _SLICE_BYTES):
                size += len(texts[end] or "")
                end += 1
            data, starts = _prepare(texts[at:end])
            total[at:end] = np.add.reduceat(self.cost(data), starts[:-1], axis=0, dtype=np.float64)
            at = end
        return total


def _build(languages: tuple[str, ...], counts: list[dict[str, tuple[np.ndarray, np.ndarray]]]) -> LanguageModel:
    """``counts[length - 1][language]`` has codes in order and how often each was seen."""
    codes = [np.unique(np.concatenate([by[lang][0] for lang in languages])) for by in counts]
    escapes = [np.zeros((max(1, len(c)), len(languages)), np.float32) for c in [np.zeros(1), *codes]]
    costs = [np.zeros((len(c), len(languages)), np.float32) for c in codes]
    model = LanguageModel(languages, tuple(codes), tuple(costs), tuple(escapes))
    for length, by in enumerate(counts, 1):
        table = codes[length - 1]
        contexts = table >> np.uint64(8)
        for column, lang in enumerate(languages):
            seen = np.zeros(len(table))
            seen[np.searchsorted(table, by[lang][0])] = by[lang][1]
            above = codes[length - 2] if length > 1 else np.zeros(1, np.uint64)
            parent = np.searchsorted(above, contexts)
            total = np.bincount(parent, seen, len(above))
            kinds = np.bincount(parent, seen > 0, len(above))
            with np.errstate(divide="ignore", invalid="ignore"):
                escapes[length - 1][: len(above), column] = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0)
                direct = -np.log2(seen / (total + kinds)[parent])
            shorter = model._cost(table, length - 1)[:, column]
            costs[length - 1][:, column] = np.where(seen > 0, direct, escapes[length - 1][parent, column] + shorter)
    return model


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", rows_per_language: int = 1500) -> LanguageModel:
    """Learn a model from rows with a language and a text.

    Each language learns from about ``rows_per_language`` of its rows, or
    all if it has fewer, picked by a hash of the id; this bounds the model
    and what reaches the driver.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(lang_col).count().collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), (), (), ())
    share = F.element_at(F.create_map(*(F.lit(x) for lang in languages for x in (lang, rows_per_language / sizes[lang]))), F.col(lang_col))
    spot = F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) / 1_000_000
    counted = _counts(rows.where(spot < share).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")), "lang").toArrow()
    lang, length = np.array(counted["lang"].to_pylist(), object), counted["length"].to_numpy()
    code, n = counted["code"].to_numpy().astype(np.uint64), counted["n"].to_numpy()
    counts = []
    for size in range(1, ORDER + 2):
        by = {}
        for name in languages:
            own = np.flatnonzero((lang == name) & (length == size))
            own = own[np.argsort(code[own])]
            by[name] = (code[own], n[own])
        counts.append(by)
    return _build(languages, counts)


def predict(text: Column, model: LanguageModel, spark) -> Column:
    """``lang, score`` of a text column.

    ``score`` is the probability of the language by code length, if all are
    equally frequent. A NULL text, one without any letter, or a model without
    languages gives ``und`` with score 0. Ties go to the first language by name.
    """
    shipped = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def run(texts: pa.Array) -> pa.Array:
        model = shipped.value
        bits = model.code_lengths(texts.to_pylist())
        best = bits.argmin(axis=1)
        score = 1 / np.exp2(np.minimum(bits.min(axis=1)[:, None] - bits, 0)).sum(axis=1)
        return pa.StructArray.from_arrays([pa.array([model.languages[i] for i in best], pa.string()), pa.array(score)], ["lang", "score"])

    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    return F.when(F.coalesce(F.rlike(text, F.lit(r"\p{L}")), F.lit(False)), run(text)).otherwise(unknown)
