"""The cleaning stages one after another, each on what the one before kept."""

import corpus_pipeline
import numpy as np
from accesslens.llm import decontaminate

WORDS = ["amber", "birch", "cedar", "delta", "eagle", "fjord", "grove", "heath", "inlet", "juniper"]


def test_every_decision_takes_effect(spark, scratch):
    """Insults, passages and credentials are made up for this test."""
    rng = np.random.default_rng(9)
    write = lambda n: " ".join(rng.choice(WORDS, n))
    passage = " ".join(f"{w}{i}" for i, w in enumerate(WORDS * 2))
    texts = [write(80) + (" grumblewort" if i % 4 == 0 else "") for i in range(200)]
    texts += [texts[1], write(50) + " " + passage + " " + write(5), passage, write(60) + " password=abcdefghijkl0123", None, ""]
    docs = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, seen = kept.columns, {}
    for name, step in corpus_pipeline.STAGES[:-1]:
        kept = step(spark, kept, scratch)
        assert kept.columns == columns
        seen[name] = {r.doc_id: r for r in kept.collect()}
    toxic = {i for i in range(200) if i % 4 == 0}
    assert set(seen["toxicity"]) == set(range(206)) - toxic
    assert set(seen["simhash_near_duplicates"]) == set(range(206)) - toxic - {200, 205}
    cleaned = seen["benchmark_decontamination"]
    assert set(seen["simhash_near_duplicates"]) - set(cleaned) == {202}
    assert len(decontaminate.words_of(cleaned[201].text)) == 55
    final = seen["secret_scan"]
    assert final[203].text.endswith("[redacted]") and final[203].n_chars == len(final[203].text)
    assert final[1].text == texts[1]
    assert corpus_pipeline.run(spark, scratch).count() == len(final)


def test_one_row_of_each_group_stays_whatever_the_ids(spark, scratch):
    rng = np.random.default_rng(3)
    write = lambda: " ".join(rng.choice(WORDS, 80))
    twice, unnamed, copied, alone = write(), write(), write(), write()
    rows = [(1, twice), (1, twice), (2, twice), (None, unnamed), (None, unnamed), (3, copied), (4, copied), (4, alone), (None, copied)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, twice), (None, unnamed), (3, copied), (4, alone)], key=str)
