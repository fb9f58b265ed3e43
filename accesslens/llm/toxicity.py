"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over every term of the examples: words, and word
beginnings, which catch inflected and compounded forms. A term's weight also
grows with how strongly it goes with a label, so that long neutral passages
do not hide a few telling words.

An inverted index over the examples holds a posting list for each term; the
most frequent terms, whose lists would name nearly every example, are dense
columns instead. For each block of examples the largest weight of each of
these columns is kept. It bounds the cosine that a block can reach, so blocks
that cannot beat the neighbours found so far are skipped, and the result is
that of comparing with every example.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.staging import stage

_WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that count as terms of their own, written with a trailing ``*``.
PREFIXES = (4, 6)
_BLOCK = 128
_DENSE_TERMS = 1536
_REMEMBERED_WORDS = 500_000


def word_terms(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) > n)]


def count_terms(text: str | None) -> dict[str, int]:
    counts: dict[str, int] = defaultdict(int)
    for word, n in Counter(_WORD.findall((text or "").lower())).items():
        for term in word_terms(word):
            counts[term] += n
    return counts


def term_weights(n: np.ndarray, toxic: np.ndarray, total: int, total_toxic: float) -> np.ndarray:
    """Inverse document frequency, raised by the log-likelihood ratio of term and label."""
    gain = np.zeros(len(n))
    for seen, rows in ((toxic, total_toxic), (n - toxic, total - total_toxic)):
        for cell, expected in ((seen, n * rows / total), (rows - seen, (total - n) * rows / total)):
            gain += np.where(cell > 1e-9, cell * np.log(np.maximum(cell, 1e-9) / np.maximum(expected, 1e-9)), 0)
    return np.log(1 + total / n) * (1 + 2 * np.maximum(gain, 0))


@dataclass
class ExampleIndex:
    """Posting lists of unit-length example vectors, the labels' votes, and the calibration."""

    prior: float
    neighbours: int = 15
    vocabulary: dict[str, int] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    examples: list = field(default_factory=list)
    share: np.ndarray = field(default_factory=lambda: np.zeros(0))
    slope: float = 0.0
    offset: float = 0.0
    remembered: dict[str, list[int]] = field(default_factory=dict)

    @classmethod
    def build(cls, examples: list[tuple[object, float, dict[str, int]]], prior: float, neighbours: int) -> ExampleIndex:
        """Index ``(id, share of label 1, term counts)`` of distinct texts."""
        examples = [e for e in examples if e[2]]
        total_toxic = sum(share for _, share, _ in examples)
        if not 0 < total_toxic < len(examples):
            return cls(prior)
        seen, toxic = Counter(), defaultdict(float)
        for _, share, counts in examples:
            seen.update(counts.keys())
            if share:
                for term in counts:
                    toxic[term] += share
        terms = sorted(seen, key=lambda t: (-seen[t], t))
        n, bad = np.array([seen[t] for t in terms], float), np.array([toxic.get(t, 0.0) for t in terms])
        index = cls(prior, neighbours, {t: i for i, t in enumerate(terms)}, term_weights(n, bad, len(examples), total_toxic))
        vectors = [index._weigh([index.vocabulary[t] for t in c], list(c.values())) for _, _, c in examples]
        # Examples with the same leading term lie together, the most telling terms first.
        leading = [ids[np.argmax(w)] for ids, w in vectors]
        order = sorted(range(len(examples)), key=lambda i: (-index.weights[leading[i]], leading[i], str(examples[i][0])))
        index.examples = [examples[i][0] for i in order]
        index.share = np.array([examples[i][1] for i in order])
        index._post([vectors[i] for i in order])
        index._calibrate([vectors[i] for i in order])
        return index

    def _post(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        rows = np.repeat(np.arange(len(vectors)), [len(ids) for ids, _ in vectors])
        ids, weights = (np.concatenate(part) for part in zip(*vectors))
        padded = -(-len(vectors) // _BLOCK) * _BLOCK
        dense = ids < _DENSE_TERMS
        self.dense = np.zeros((padded, _DENSE_TERMS), np.float32)
        self.dense[rows[dense], ids[dense]] = weights[dense]
        self.block_max = self.dense.reshape(-1, _BLOCK, _DENSE_TERMS).max(axis=1)
        rows, ids, weights = rows[~dense], ids[~dense], weights[~dense]
        order = np.argsort(ids, kind="stable")
        self.posted, self.posted_weight = rows[order].astype(np.int32), weights[order].astype(np.float32)
        self.lists = np.searchsorted(ids[order], np.arange(len(self.vocabulary) + 1))

    def _weigh(self, ids: list[int], counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Distinct term ids and their unit-length weights with damped counts."""
        known, place = np.unique(np.array(ids, np.int64), return_inverse=True)
        raw = (1 + np.log(np.bincount(place, counts, len(known)))) * self.weights[known]
        return known, raw / max(np.linalg.norm(raw), 1e-12)

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], []
        for word, n in Counter(_WORD.findall((text or "").lower())).items():
            found = self.remembered.get(word)
            if found is None:
                if len(self.remembered) >= _REMEMBERED_WORDS:
                    self.remembered.clear()
                found = [i for t in word_terms(word) if (i := self.vocabulary.get(t)) is not None]
                self.remembered[word] = found
            ids += found
            counts += [n] * len(found)
        return self._weigh(ids, counts)

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of each vector's ``wanted`` nearest examples; ties go to the earlier row."""
        padded, texts = len(self.dense), len(vectors)
        owner = np.repeat(np.arange(texts), [len(ids) for ids, _ in vectors])
        ids, weights = (np.concatenate(part) for part in zip(*vectors))
        dense = ids < _DENSE_TERMS
        asked = np.zeros((texts, _DENSE_TERMS), np.float32)
        asked[owner[dense], ids[dense]] = weights[dense]
        owner, ids, weights = owner[~dense], ids[~dense], weights[~dense]
        sizes = self.lists[ids + 1] - self.lists[ids]
        at = np.arange(int(sizes.sum())) + np.repeat(self.lists[ids] - np.cumsum(sizes) + sizes, sizes)
        cells = np.repeat(owner * padded, sizes) + self.posted[at]
        sums = np.bincount(cells, np.repeat(weights, sizes) * self.posted_weight[at], texts * padded).reshape(texts, -1, _BLOCK)
        bounds = asked @ self.block_max.T + sums.max(axis=2) + 1e-5
        rows, cosines = np.zeros((texts, wanted), np.int64), np.zeros((texts, wanted))
        for block in range(bounds.shape[1]):
            live = np.flatnonzero(bounds[:, block] > cosines[:, -1])
            if not len(live):
                continue
            start = block * _BLOCK
            found = np.round(sums[live, block] + asked[live] @ self.dense[start : start + _BLOCK].T, 6)
            found = np.hstack([cosines[live], found])
            places = np.hstack([rows[live], np.broadcast_to(np.arange(start, start + _BLOCK), (len(live), _BLOCK))])
            best = np.argsort(-found, axis=1, kind="stable")[:, :wanted]
            rows[live], cosines[live] = np.take_along_axis(places, best, 1), np.take_along_axis(found, best, 1)
        return rows, cosines

    def _votes(self, rows: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Share of label 1 among neighbours, each weighted by its squared cosine."""
        weight = cosines**2
        return (weight * self.share[rows]).sum(axis=1) / np.maximum(weight.sum(axis=1), 1e-12)

    def _calibrate(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Fit a logistic curve from votes to labels, each example judged by the others."""
        votes = []
        for start in range(0, len(vectors), _BLOCK):
            part = vectors[start : start + _BLOCK]
            rows, cosines = self.nearest(part, self.neighbours + 1)
            own = rows == np.arange(start, start + len(part))[:, None]
            votes.append(self._votes(rows, np.where(own, 0, cosines)))
        x = np.column_stack([np.concatenate(votes), np.ones(len(vectors))])
        fit = np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-x @ fit))
            # A small penalty keeps the curve finite where votes part the labels perfectly.
            slope = x.T @ (self.share - p) - 0.01 * fit
            fit += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
        self.slope, self.offset = map(float, fit)

    def score(self, texts: list[str | None]) -> list[tuple[float, list]]:
        """Calibrated probability of label 1, and the neighbours' ids, nearest first."""
        found: list[tuple[float, list]] = [(self.prior, [])] * len(texts)
        for start in range(0, len(texts), _BLOCK):
            vectors = [(i, self.vector(texts[i])) for i in range(start, min(start + _BLOCK, len(texts)))]
            vectors = [(i, v) for i, v in vectors if len(v[0])]
            if not vectors:
                continue
            rows, cosines = self.nearest([v for _, v in vectors], self.neighbours)
            scores = 1 / (1 + np.exp(-self.slope * self._votes(rows, cosines) - self.offset))
            for (i, _), p, near, cosine in zip(vectors, scores.tolist(), rows, cosines):
                found[i] = (p, [self.examples[r] for r in near[cosine > 0]])
        return found


def train(
    docs: DataFrame,
    labels: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    id_col: str = "doc_id",
    max_examples: int = 3_000,
    neighbours: int = 15,
) -> ExampleIndex:
    """Index the texts of ``docs`` that ``labels`` gives a label of 0 or 1.

    The index holds about ``max_examples`` examples, picked by a hash of the
    id, which bounds what reaches the driver and every task; all their terms
    count. Equal texts are one example with the mean of their labels. Labels
    without a document, and other label values, are ignored. Without examples
    of both labels every text scores the share of label 1.
    """
    labels = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    picked = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.lit(1_000_000.0 * max_examples / max(labels.count(), 1))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # About max_examples rows whatever the input, so this side always fits a broadcast.
    rows = stage(texts.join(F.broadcast(labels.where(picked)), "id"), "examples")
    total, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    distinct = rows.groupBy("text").agg(F.min("id").alias("id"), F.avg("label").alias("share"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [count_terms(t) for t in batch.column("text").to_pylist()]
            columns = [pa.array([list(c) for c in counts], pa.list_(pa.string())), pa.array([list(c.values()) for c in counts], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("share"), *columns], ["id", "share", "terms", "counts"])

    id_type = distinct.schema["id"].dataType.simpleString()
    read_rows = distinct.mapInArrow(read, f"id {id_type}, share double, terms array<string>, counts array<long>").toArrow()
    examples = [(r["id"], r["share"], dict(zip(r["terms"], r["counts"]))) for batch in read_rows.to_batches(100) for r in batch.to_pylist()]
    return ExampleIndex.build(examples, toxic / max(total, 1), neighbours)


def score(text: Column, index: ExampleIndex, spark: SparkSession) -> Column:
    """``score, evidence`` of a text column.

    ``score`` is the probability of label 1, read from the votes of the
    nearest examples by a curve fitted to the examples themselves. Texts that
    share no term with any example, NULL and empty ones among them, get the
    share of label 1. ``evidence`` lists the neighbours' ids as text, nearest first.
    """
    shipped = spark.sparkContext.broadcast(index)

    @F.arrow_udf("score double, evidence array<string>")
    def run(texts: pa.Array) -> pa.Array:
        found = [f for start in range(0, len(texts), _BLOCK) for f in shipped.value.score(texts[start : start + _BLOCK].to_pylist())]
        evidence = [[str(e) for e in near] for _, near in found]
        return pa.StructArray.from_arrays([pa.array([s for s, _ in found], pa.float64()), pa.array(evidence, pa.list_(pa.string()))], ["score", "evidence"])

    return run(text)
