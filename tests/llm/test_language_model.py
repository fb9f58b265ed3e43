"""Katz probabilities against their definition, on counts of strings."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from accesslens.llm import language_model


def tokens_by_hand(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), "<end>"]


class ByHand:
    """The same model from plain dictionaries."""

    def __init__(self, texts):
        lists = [tokens_by_hand(t) for t in texts]
        self.single = Counter(w for words in lists for w in words)
        self.pairs = Counter(p for words in lists for p in zip(["<start>", *words], words))
        self.total = sum(self.single.values())
        self.single_factors, self.pair_factors = (
            language_model.good_turing([sum(n == r for n in c.values()) for r in range(1, 7)]) for c in (self.single, self.pairs)
        )
        shares = {w: self.single_factors[min(n, 6)] * n / (self.total + 1) for w, n in self.single.items()}
        self.shares, self.unknown = shares, 1 - sum(shares.values())

    def chance(self, first, second):
        followers = {w: n for (v, w), n in self.pairs.items() if v == first}
        alone = lambda w: self.shares.get(w, self.unknown)
        if not followers:
            return alone(second)
        kept = {w: self.pair_factors[min(n, 6)] * n for w, n in followers.items()}
        total = sum(followers.values())
        total += abs(total - sum(kept.values())) < 1e-9
        if second in followers:
            return kept[second] / total
        return (1 - sum(kept.values()) / total) / (1 - sum(map(alone, followers))) * alone(second)


def prose(rng, count, words=60):
    """Made-up texts in which some words follow others more often."""
    texts = []
    for _ in range(count):
        at, text = 0, []
        for _ in range(rng.integers(1, 40)):
            at = int(rng.zipf(1.5)) % words if rng.random() < 0.5 else (3 * at + 1) % words
            text.append(f"W{at}" if rng.random() < 0.1 else f"w{at}")
        texts.append(" ".join(text))
    return texts


@pytest.mark.parametrize("part_bytes", [24_000_000, 700])
def test_scores_follow_from_counts(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(language_model, "_PART_BYTES", part_bytes)
    rng = np.random.default_rng(8)
    learned = [*prose(rng, 150), None, "", "w1 w1\tw1\n"]
    asked = [*prose(rng, 40), None, "", "never heard", "w3 never W4 É", "w1 " * 3000, learned[0], learned[0]]
    table = lambda texts: spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double").repartition(3)
    model, want = language_model.train(table(learned)), ByHand(learned)
    found = {r.doc_id: r for r in language_model.score(table(asked), model).collect()}
    assert (model.tokens, model.words) == (want.total, len(want.single)) and len(found) == len(asked)
    for i, text in enumerate(asked):
        words = tokens_by_hand(text)
        assert (found[i].n_tokens, found[i].n_known) == (len(words), sum(want.single[w] > 0 for w in words))
        spread = want.total + 0.5 * (len(want.single) + 1)
        assert found[i].base_score == pytest.approx(sum(math.log10((want.single[w] + 0.5) / spread) for w in words))
        assert found[i].score == pytest.approx(sum(math.log10(want.chance(v, w)) for v, w in zip(["<start>", *words], words)))
    for first in ["<start>", "w1", "w2", "unheard"]:
        assert sum(want.chance(first, w) for w in [*want.single, "unheard"]) == pytest.approx(1)


def test_pairs_tell_more_than_single_words(spark):
    rng = np.random.default_rng(2)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(prose(rng, 400))], "doc_id long, text string")
    model = language_model.train(docs.where("doc_id < 300"), single_words=20)
    total = language_model.score(docs.where("doc_id >= 300"), model).groupBy().sum("score", "base_score").first()
    assert 0.9 * total[1] < total[0] < 0 or total[0] > total[1]


def test_models_of_nothing_and_tables_without_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, None)], "doc_id long, text string")
    empty = language_model.train(docs.limit(0))
    assert {(r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 9), round(r.score, 9)) for r in language_model.score(docs, empty).collect()} == {(None, 3, 0, 0.0, 0.0), (1, 1, 0, 0.0, 0.0)}
    assert language_model.score(docs.limit(0), language_model.train(docs)).collect() == []


@pytest.mark.parametrize("single_words", [0, 9])
@pytest.mark.parametrize("part_bytes", [24_000_000, 700])
def test_rare_words_keep_probabilities_of_their_own(spark, monkeypatch, part_bytes, single_words):
    monkeypatch.setattr(language_model, "_PART_BYTES", part_bytes)
    rng = np.random.default_rng(5)
    learned, asked = prose(rng, 120), [*prose(rng, 30), None, "w7 never w2", "w41 w3 w41 w3"]
    table = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    model, want = language_model.train(table(learned), single_words=single_words), ByHand(learned)
    found = {r.doc_id: r.score for r in language_model.score(table(asked), model).collect()}
    for i, text in enumerate(asked):
        words = tokens_by_hand(text)
        assert found[i] == pytest.approx(sum(math.log10(want.chance(v, w)) for v, w in zip(["<start>", *words], words)))
