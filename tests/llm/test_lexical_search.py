"""Ranked search against scoring every document by hand."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from pyspark.sql import functions as F

from accesslens.llm import lexical_search


def terms_by_hand(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def ranked_by_hand(docs, queries, limit):
    held = [(i, Counter(terms_by_hand(t))) for i, t in docs]
    filled, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(term for _, c in held for term in c)
    result = set()
    for item, text in queries:
        scored = []
        for i, c in held:
            m = 50 + 50 * sum(c.values()) * filled // max(total, 1)
            weigh = lambda t: math.floor(1000 * math.log((2 * filled + 2) / (2 * df[t] + 1)))
            score = sum(weigh(t) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms_by_hand(text)) if c[t])
            scored.append((-score, i))
        best = [(s, i) for s, i in sorted(scored) if s < 0][:limit]
        result |= {(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    return result


@pytest.mark.parametrize("group", [8192, 3])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, group):
    rng = np.random.default_rng(7)
    words = [f"w{i}" for i in range(300)] + ["Çà", "42"]
    texts = [" ".join(words[int(k) % len(words)] for k in rng.zipf(1.3, rng.integers(1, 120))) for _ in range(400)]
    texts += [texts[3]] * 30 + [None, "", "?!", "w7 " * 5000, "W7-w8"]
    docs = [(i, t) for i, t in enumerate(texts)]
    queries = [(i, " ".join(rng.choice(words, 9))) for i in range(12)] + [(50, texts[3]), (51, None), (52, "unheard"), (53, "w7 W7")]
    monkeypatch.setattr(lexical_search, "_QUERY_TERMS", group)
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, rank int").repartition(7)
    asked = spark.createDataFrame([(*q, 0) for q in queries], "item_id long, text string, score int")
    found = lexical_search.rank_documents(table, asked, limit=10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in found.collect()} == ranked_by_hand(docs, queries, 10)


def test_bounds_are_never_below_the_scores(spark):
    """Documents whose bound is too low for the best ten are left out only if their score is, too."""
    rng = np.random.default_rng(1)
    docs = [(i, " ".join(f"w{k}" for k in rng.integers(0, 3000, 1500))) for i in range(120)]
    queries = [(i, " ".join(f"w{k}" for k in rng.integers(0, 3000, 60))) for i in range(5)]
    table, asked = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(queries, "item_id long, text string")
    assert {tuple(r) for r in lexical_search.rank_documents(table, asked, limit=10).collect()} == ranked_by_hand(docs, queries, 10)


def test_without_documents_or_queries_nothing_is_ranked(spark):
    docs = spark.createDataFrame([("a", "one two"), (None, "one")], "doc_id string, text string")
    asked = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert {tuple(r)[:3] for r in lexical_search.rank_documents(docs, asked).collect()} == {(1, 1, None), (1, 2, "a")}
    for some_docs, some_queries in [(docs.limit(0), asked), (docs, asked.limit(0))]:
        assert lexical_search.rank_documents(some_docs, some_queries).collect() == []


def test_no_task_decodes_many_blocks_of_the_index_at_once(spark, monkeypatch):
    """Blocks take megabytes each, and a file's rows are decoded together."""
    monkeypatch.setattr(lexical_search, "_BLOCK_ROWS", 1)
    docs = spark.createDataFrame([(i, f"w{i}") for i in range(20)], "doc_id long, text string").coalesce(1)
    index = lexical_search.build_index(docs)
    held = index.groupBy(F.input_file_name()).agg(F.count("*").alias("blocks")).collect()
    assert sum(r.blocks for r in held) == 20 and max(r.blocks for r in held) <= 8
    assert sum(map(len, index.first()["signatures"])) < 10_000
