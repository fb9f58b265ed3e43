"""Clean a corpus and turn it into token ids, stage by stage.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)``,
works on every document that the step before it kept, and returns documents
of the same columns; the last returns their token ids. ``run`` applies them
to the ``documents`` table, storing each step's result in shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm import decontaminate, secrets, sentence_pieces, simhash, toxicity
from accesslens.llm.queries import TOXIC_FROM, corpus_table, held_out
from accesslens.llm.staging import stage


def _with_text(docs: DataFrame, text) -> DataFrame:
    """Replace the text and, where the table has it, the character count."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled examples are toxic."""
    index = toxicity.train(docs, corpus_table(spark, sf_dir, "labels").where(~held_out()))
    return docs.where(toxicity.score(F.col("text"), index, spark)["score"] < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each SimHash group, that with the smallest id; ids may repeat or be NULL."""
    # Row numbers hold only once stored: computed again, they could fall on other rows.
    rows = stage(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.near_duplicates(rows, words=3, bits=3, id_col="__row").join(rows.select("__row", "doc_id"), "__row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))
    kept = groups.groupBy("component").agg(first.alias("first")).select("first.__row")
    return rows.join(kept, "__row", "left_semi").select(docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of texts; drop documents that were nothing else."""
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("doc")
    found = decontaminate.find_passages(
        docs.select(others, "text"), corpus_table(spark, sf_dir, "benchmark"), keep=("doc",), with_clean=True
    )
    cleaned = found.where("n_hit = 0 or n_hit < n_words").select("doc.*", F.col("clean").alias("text"))
    return _with_text(cleaned, F.col("text")).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in a text by a mark."""
    found = secrets.find_secrets(docs, output="__secrets")
    return _with_text(found, secrets.redacted(F.col("text"), F.col("__secrets"))).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id`` and the ``ids`` of every document's text."""
    return sentence_pieces.encode(docs).select("doc_id", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name)
    return docs
