"""Duplicate groups, shards, URL verdicts and trained models against brute force or held-out rows."""

import itertools

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from accesslens.llm import components, embedding_dedup, language, sharding, simhash, toxicity, url_rules

WORDS = ["stone", "river", "cloud", "ember", "field", "harbor", "lantern", "meadow", "north", "orchard", "pillar", "quarry"]


def roots(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (139, 5), (None, 3)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert {r.node: r.component for r in found} == roots({n for pair in real for n in pair}, real)
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def simhash_by_hand(text, words):
    tokens = (text or "").lower().split()
    width = min(words, len(tokens))
    shingles = [" ".join(tokens[i : i + width]) for i in range(len(tokens) - width + 1)] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = [" ".join(rng.choice(WORDS, 300)) for _ in range(8)]
    texts = [None, "", "one", *base, *base[:2]]
    for text in base[:5]:
        for _ in range(12):
            words = text.split()
            words[rng.integers(len(words))] = "changed"
            texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, code int")
    found = {r.doc_id: (r.code % 2**64, r.component) for r in simhash.near_duplicates(docs, words=3, bits=3).collect()}
    codes = [simhash_by_hand(t, 3) for t in texts]
    near = [(i, j) for i in range(len(texts)) for j in range(i) if (codes[i] ^ codes[j]).bit_count() <= 3]
    want = roots(range(len(texts)), near)
    assert found == {i: (codes[i], want[i]) for i in range(len(texts))}
    assert len(set(want.values())) < len(set(codes))


def test_vantage_point_shards_lose_no_near_pair(spark):
    rng = np.random.default_rng(11)
    codes = rng.integers(-(2**63), 2**63, 3000, dtype=np.int64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(63, 3, replace=False)) for _ in range(500)], np.int64)
    codes = np.unique(np.concatenate([codes, codes[:500] ^ flips]))
    table = spark.createDataFrame([(int(i), int(c)) for i, c in enumerate(codes)], "node long, code long")
    links = simhash.near_links(table, bits=3, shard_rows=100, sample_rows=1000).collect()
    unsigned = codes.view(np.uint64)
    near = np.argwhere(np.bitwise_count(unsigned[:, None] ^ unsigned[None, :]) <= 3)
    assert roots(range(len(codes)), [(r.a, r.b) for r in links]) == roots(range(len(codes)), near[near[:, 0] < near[:, 1]].tolist())
    assert all((int(unsigned[r.a]) ^ int(unsigned[r.b])).bit_count() <= 3 for r in links)


def test_embedding_links_reach_most_true_ones_and_no_false_ones(spark):
    rng = np.random.default_rng(2)
    seeds = rng.normal(size=(150, 16))
    vectors = [(s + rng.normal(scale=0.08, size=16)).tolist() for s in seeds for _ in range(4)]
    vectors += [vectors[0], vectors[0], None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, vectors[1]]
    labels = [i // 4 % 3 for i in range(600)] + [0, 0, 0, 0, 0, 0, 0, None]
    rows = [(i, v, k, 1) for i, (v, k) in enumerate(zip(vectors, labels))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, node int")
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(table, shard_rows=60).collect()}
    assert len(found) == len(rows)
    sound = {i: np.array(vectors[i]) / np.linalg.norm(vectors[i]) for i in range(602)}
    links = {i: [j for j in sound if j != i and labels[i] == labels[j] and sound[i] @ sound[j] >= 0.93] for i in sound}
    assert all(found[i].n_links <= len(links[i]) for i in sound)
    assert sum(found[i].n_links for i in sound) >= 0.9 * sum(map(len, links.values())) > 0
    assert all((found[i].n_links, found[i].component) == (0, i) for i in range(602, len(rows)))


def embedding_links(vectors):
    sound = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    return [(int(a), int(b)) for a, b in np.argwhere(sound @ sound.T >= 0.93) if a != b]


def test_tight_groups_of_embeddings_in_range_of_each_other_are_joined(spark):
    rng = np.random.default_rng(4)
    unit = lambda v: v / np.linalg.norm(v)
    families = [unit(rng.normal(size=64)) for _ in range(2)]
    groups = [unit(f + 0.2 * unit(rng.normal(size=64))) for f in families for _ in range(5)]
    vectors = [(g + 0.03 * unit(rng.normal(size=64))).tolist() for g in groups for _ in range(100)]
    links = embedding_links(vectors)
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = embedding_dedup.near_duplicates(table).collect()
    assert sum(r.n_links for r in found) >= 0.97 * len(links)
    assert {r.vec_id: r.component for r in found} == roots(range(1000), links)
    graph = embedding_dedup.near_duplicates(table, min_recall=0.0).collect()
    assert sum(r.n_links for r in graph) >= 0.97 * len(links)


def test_rare_embedding_links_are_found_though_few_are_audited(spark):
    rng = np.random.default_rng(5)
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    vectors = unit(rng.normal(size=(3000, 64)))
    vectors = np.concatenate([vectors, unit(vectors[:200] + 0.37 * unit(rng.normal(size=(200, 64))))]).tolist()
    links = embedding_links(vectors)
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = embedding_dedup.near_duplicates(table, shard_rows=30, audit_queries=4).collect()
    assert len(links) >= 300
    assert 0.97 * len(links) <= sum(r.n_links for r in found) <= len(links)


def test_only_labels_with_missed_links_are_searched_again(spark):
    true = spark.createDataFrame([(1, 5, 4), (2, 5, 2), (3, 6, 3), (4, 7, 0)], "node long, label long, expected long")
    counts = lambda *found: spark.createDataFrame(list(zip((1, 2, 3, 4), found)), "node long, partners long")
    assert embedding_dedup._labels_short(counts(4, 2, 3, 0), true, 0.97) == []
    assert embedding_dedup._labels_short(counts(4, 2, 1, 0), true, 0.97) == [6]


def test_embeddings_of_different_lengths_do_not_link(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [1.0, 0.01], 0), (3, [1.0, 0.0, 0.0], 0), (4, [1.0, 0.0, 0.01], 0), (5, [1.0], -1), (6, [2.0], -1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component) for r in embedding_dedup.near_duplicates(table).collect()}
    assert found == {1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), 5: (1, 5), 6: (1, 5)}
    assert embedding_dedup.near_duplicates(table.limit(0)).collect() == []


def test_every_pair_of_a_label_meets_where_shards_are_pairs_of_blocks(spark):
    rng = np.random.default_rng(6)
    vectors = (rng.normal(size=(40, 8)).repeat(5, axis=0) + rng.normal(scale=0.1, size=(200, 8))).tolist()
    rows = [(i, i % 2, v, 1) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "node long, label int, embedding array<double>, copies long")
    found = embedding_dedup._linked(embedding_dedup._assign_pairs(table, 30), 0.93, None).groupBy("node").agg(F.sum("links").alias("n")).collect()
    links = [(a, b) for a, b in embedding_links(vectors) if a % 2 == b % 2]
    assert {r.node: r.n for r in found} == {i: sum(a == i for a, _ in links) for i in range(200)}


def test_shards_are_contiguous_balanced_and_gapless(spark):
    rng = np.random.default_rng(1)
    texts = ["é" * int(n) for n in rng.integers(0, 200, 2000)] + [None, "", "x" * 3000]
    rows = [(i if i else None, t, 5) for i, t in enumerate(texts)] + [(7, "again", 5)]
    placed = sharding.balanced_shards(spark.createDataFrame(rows, "doc_id long, text string, size int"), shards=9, buckets=50).collect()
    assert len(placed) == len(rows)
    sizes = {}
    for row in placed:
        sizes.setdefault(row.shard, []).append(row)
    assert sorted(sizes) == list(range(9))
    totals = [sum(r["size"] for r in shard) for shard in sizes.values()]
    assert sum(totals) == sum(len((t or "").encode()) + 16 for _, t, _ in rows)
    assert max(totals) - min(totals) <= 2 * 3016
    assert all(sorted(r.slot for r in shard) == list(range(len(shard))) for shard in sizes.values())
    with pytest.raises(ValueError):
        sharding.balanced_shards(spark.createDataFrame(rows, "doc_id long, text string, size int"), shards=0)


def test_listed_urls_follow_the_longest_rule_and_others_the_mined_ones(spark):
    listed = {
        "https://A.Example.ORG/en/2": ("a.example.org", "/en/2", "org/", "allow"),
        "http://example.org/en/17?x=/": ("example.org", "/en/17", "example.org/en/1", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://x.com/de/1#y": ("x.com", "/de/1", "com/de/", "block"),
        "http://a.org": ("a.org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
    }
    many = [f"http://s{i}.example.org/es/{i}" for i in range(40)] + [f"http://s{i}.com/fr/{i}" for i in range(40)]
    urls = [*listed, *many, "http://new.net/es/9", "http://new.net/fr/9"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {urls[r.page_id]: r for r in url_rules.judge_urls(pages).collect()}
    assert len(found) == len(urls)
    for url, want in listed.items():
        assert (found[url].host, found[url].path, found[url].rule, found[url].verdict) == want
    assert (found["http://new.net/es/9"].verdict, found["http://new.net/fr/9"].verdict) == ("block", "allow")
    assert all(r.mined_tokens for u, r in found.items() if r.host and not r.rule)
    assert url_rules.judge_urls(pages.limit(0)).collect() == []


def test_mined_url_rules_equal_a_plain_count(spark):
    rng = np.random.default_rng(9)
    deep = "/".join("abcdefghijklmnopqrst")
    urls = [f"http://{rng.choice(list('xyz'))}.{rng.choice(['com', 'net'])}/{rng.choice(['de', 'fr', 'es'])}/{deep}/{i}" for i in range(300)]
    rows = [(u, "block" if "/de/" in u or ("x." in u and i % 3) else "allow") for i, u in enumerate(urls)]
    labelled = spark.createDataFrame(rows, "url string, verdict string")
    labelled = labelled.select(url_rules.url_tokens(url_rules.url_host(F.col("url")), url_rules.url_path(F.col("url"))).alias("tokens"), "verdict").cache()
    baskets = [(set(r.tokens), r.verdict) for r in labelled.collect()]
    assert max(len(t) for t, _ in baskets) <= 11

    counted = {}
    for size in range(1, 11):
        for tokens in {c for t, _ in baskets for c in itertools.combinations(sorted(t - {"any"}), size)}:
            seen = [v for t, v in baskets if t.issuperset(tokens)]
            for verdict in ("allow", "block"):
                if seen.count(verdict) >= 0.05 * len(baskets) and 2 * seen.count(verdict) >= len(seen):
                    counted[tokens, verdict] = (seen.count(verdict) / len(seen), seen.count(verdict) / len(baskets))
    for verdict in ("allow", "block"):
        share = sum(v == verdict for _, v in baskets) / len(baskets)
        if share >= 0.5:
            counted[("any",), verdict] = (share, share)
    surest = {}
    for (tokens, _), (confidence, _) in counted.items():
        surest[tokens] = max(confidence, surest.get(tokens, 0))
    fewer = lambda t: [("any",)] if len(t) == 1 else [t[:i] + t[i + 1 :] for i in range(len(t))]
    want = {k: v for k, v in counted.items() if k[0] == ("any",) or all(surest.get(f, 0) < v[0] for f in fewer(k[0]))}
    found = {(tuple(r.tokens), r.verdict): (r.confidence, r.support) for r in url_rules.mine_rules(labelled, 0.05).collect()}
    assert found.keys() == want.keys() and len(want) > 3
    assert all(found[k] == pytest.approx(want[k]) for k in want)


def test_language_model_predicts_unseen_texts(spark):
    rng = np.random.default_rng(4)
    sounds = {"aa": ["lo", "mi", "ra", "ti"], "bb": ["sch", "ung", "ei", "krö"], None: ["zz"]}
    text = lambda lang: " ".join("".join(rng.choice(sounds[lang], 3)) for _ in range(30))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb", None] * 30)]
    labelled = spark.createDataFrame([*rows, (90, None, "aa"), (91, "", "bb")], "doc_id long, text string, lang string")
    model = language.train(labelled)
    asked = [(text("aa"), "aa"), (text("bb").upper(), "bb"), (None, "und"), ("", "und"), ("42 !?", "und"), (text("bb") * 5000, "bb")]
    docs = spark.createDataFrame(asked, "text string, want string")
    found = docs.select("want", language.predict(F.col("text"), model, spark).alias("p")).collect()
    assert all(r.p.lang == r.want and 0 <= r.p.score <= 1 for r in found)
    empty = language.train(labelled.limit(0))
    assert docs.select(language.predict(F.col("text"), empty, spark)["lang"]).distinct().collect()[0][0] == "und"


def test_code_lengths_follow_escapes(spark):
    """After training on ``ab ab ac``, an unseen byte costs the escapes of each shorter context."""
    model = language.train(spark.createDataFrame([(1, "ab ab ac", "x")], "doc_id long, text string, lang string"))
    seen, unseen = model.code_lengths(["ab", "aq"])[:, 0]
    # Contexts " a", " " and "" have seen 3, 3 and 9 bytes of 2, 1 and 4 kinds.
    last = -np.log2(2 / 5) - np.log2(2 / 5) - np.log2(4 / 13) + 8
    assert unseen - seen == pytest.approx(last + np.log2(2 / 5), abs=1e-4)


def test_toxicity_finds_planted_words_in_unseen_texts(spark):
    """The insult is a made-up word, planted for this test."""
    rng = np.random.default_rng(6)
    texts = [" ".join(rng.choice(WORDS, 40)) + (" grumblewort" if i % 4 == 0 else "") for i in range(400)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(999, 1), (5, None)], "doc_id long, toxic int")
    index = toxicity.train(docs, labels)
    scored = docs.where("doc_id >= 300").select("doc_id", toxicity.score(F.col("text"), index, spark).alias("p")).collect()
    assert all((r.p.score >= 0.7) == (r.doc_id % 4 == 0) for r in scored)
    odd = spark.createDataFrame([(None,), ("",), ("grumblewort " * 50_000,)], "text string")
    assert [r[0] >= 0.7 for r in odd.select(toxicity.score(F.col("text"), index, spark)["score"]).collect()] == [False, False, True]
    assert toxicity.train(docs, labels.limit(0)).score(["anything"]) == [(0.0, [])]
    named = docs.withColumn("doc_id", F.concat(F.lit("d"), "doc_id")), labels.withColumn("doc_id", F.concat(F.lit("d"), "doc_id"))
    (score, evidence), = toxicity.train(*named).score(["grumblewort"])
    assert score >= 0.7 and all(int(e[1:]) % 4 == 0 for e in evidence)


def test_neighbours_and_cosines_equal_a_comparison_with_every_example():
    rng = np.random.default_rng(8)
    words = ["".join(rng.choice(list("abcdefgh"), 7)) for _ in range(4000)]
    frequency = 1 / np.arange(1, 4001)
    text = lambda: " ".join(rng.choice(words, rng.integers(1, 200), p=frequency / frequency.sum()))
    texts = [text() for _ in range(700)]
    counts = [toxicity.count_terms(t) for t in texts]
    index = toxicity.ExampleIndex.build([(i, float(words[3] in t), c) for i, (t, c) in enumerate(zip(texts, counts))], 0.1, 10)
    assert len(index.vocabulary) == len({t for c in counts for t in c}) > index.dense.shape[1]

    def weigh(counts):
        known = {t: (1 + np.log(n)) * index.weights[index.vocabulary[t]] for t, n in counts.items() if t in index.vocabulary}
        return known, np.sqrt(sum(w * w for w in known.values()))

    examples = [weigh(counts[i]) for i in index.examples]
    asked = [text() for _ in range(30)] + texts[:3]
    rows, cosines = index.nearest([index.vector(t) for t in asked], 10)
    for own, near, found in zip(map(weigh, map(toxicity.count_terms, asked)), rows, cosines):
        want = np.array([sum(w * own[0].get(t, 0) for t, w in e.items()) / size / own[1] for e, size in examples])
        assert np.allclose(found, np.sort(want)[::-1][:10], atol=1e-4)
        assert np.allclose(want[near], found, atol=1e-4)
