"""Jobs over a folder of corpus tables, one for each operator of this package.

Every job takes ``(spark, tables_folder)`` and covers its whole table:
``documents`` (``doc_id, text, lang, source, n_chars``), ``labels``,
``benchmark``, ``embeddings`` or ``pages``. Texts and spans are reduced to
digests where comparing two runs is all that a report needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm import (
    decontaminate,
    embedding_dedup,
    language,
    language_model,
    lexical_search,
    secrets,
    sentence_pieces,
    sharding,
    simhash,
    token_counts,
    toxicity,
    url_rules,
)
from accesslens.sources.tables import table_path

TOXIC_FROM = 0.7
CONTEXT_TOKENS = 1024


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, by a checksum of the id, that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def sentence_piece_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document: token count and digests of ids, decoded text and byte spans."""
    encoded = sentence_pieces.encode(corpus_table(spark, folder, "documents"))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.xxhash64("starts", "ends").alias("spans_xxh64"),
    )


def benchmark_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    found = decontaminate.find_passages(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model that has not seen the held-out third."""
    docs = corpus_table(spark, folder, "documents")
    model = language.train(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language.predict(F.col("text"), model, spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity with labels outside the held-out third."""
    docs = corpus_table(spark, folder, "documents")
    index = toxicity.train(docs, corpus_table(spark, folder, "labels").where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), toxicity.score(F.col("text"), index, spark).alias("found"))
    score = F.col("found.score")
    return found.select("doc_id", "held_out", score.alias("score"), (score >= TOXIC_FROM).cast("int").alias("predicted"), "found.evidence")


def token_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count every document's tokens and flag those longer than the context window."""
    counts = token_counts.count_tokens(corpus_table(spark, folder, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def embedding_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-equal embeddings; one vector of each group is kept."""
    groups = embedding_dedup.near_duplicates(corpus_table(spark, folder, "embeddings"))
    return groups.select("vec_id", "n_links", F.col("component").alias("component_id"), (F.col("vec_id") == F.col("component")).alias("kept"))


def secret_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets, with counts of the three basic kinds."""
    found = secrets.find_secrets(corpus_table(spark, folder, "documents").select("doc_id", "text"))
    basic = F.filter("secrets", lambda s: s["rank"] < 3)
    counts = (F.size(F.filter("secrets", lambda s, r=rank: s["rank"] == r)).cast("long").alias(f"n_{secrets.DEFAULT_RULES[rank].kind}") for rank in range(3))
    return found.select("doc_id", *counts, F.sha2(secrets.listed(basic), 256).alias("base_sha256"), secrets.listed(F.col("secrets")).alias("spans"))


def sharding_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cut the corpus into 40 contiguous shards of near-equal bytes."""
    placed = sharding.balanced_shards(corpus_table(spark, folder, "documents"), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def simhash_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(corpus_table(spark, folder, "documents"), words=3, bits=3)
    code = F.lower(F.lpad(F.hex("code"), 16, "0"))
    return groups.select("doc_id", code.alias("fingerprint"), F.col("component").alias("component_id"))


def url_verdict_job(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's address, with the rule that decided."""
    judged = url_rules.judge_urls(corpus_table(spark, folder, "pages"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "mined_tokens", "confidence")


def search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that answer each benchmark item best, by their shared terms."""
    return lexical_search.rank_documents(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))


def language_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model that has not seen a fifth of them."""
    docs = corpus_table(spark, folder, "documents")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    model = language_model.train(docs.where(~unseen))
    scored = language_model.score(docs, model)
    return scored.select("doc_id", unseen.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
