"""Every column of the corpus jobs against plain Python, on a small folder of tables."""

import hashlib
import os
import re
import zlib

import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from accesslens.llm import queries

TOKENIZERS = os.environ["TOKENIZER_DIR"]
PASSAGE = "One two three four five six seven eight nine ten eleven twelve"
TEXTS = [None, "", "  ", "a", "same text here", "same text here", f"Before, {PASSAGE.upper()}! after", "short item", "Größe 漢字 😀\n" * 40, "word " * 2000]
ITEMS = [("b2", PASSAGE), ("b10", "Short ITEM"), ("b3", None), ("b4", "nothing of this kind is found in any text of the table")]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, t, "en", "web") for i, t in enumerate(TEXTS)], "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def empty_folder(spark, folder, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{path}/{name}.parquet")
    return path


def by_id(found):
    rows = {r.doc_id: r for r in found.collect()}
    assert sorted(rows) == list(range(len(TEXTS)))
    return [rows[i] for i in range(len(TEXTS))]


def test_sentence_pieces(spark, folder):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    spans = []
    for row, text in zip(by_id(queries.sentence_piece_job(spark, folder)), TEXTS):
        ids = library.encode(text or "")
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids)))
        pieces = library.encode(text or "", return_type="proto").pieces
        # The library gives a character that falls back to bytes as one span, the job gives each byte its own.
        if not any(library.is_byte(p.id) for p in pieces):
            spans.append(([p.begin for p in pieces], [p.end for p in pieces], row.spans_xxh64))
    assert len(spans) == len(TEXTS) - 1
    table = spark.createDataFrame(spans, "starts array<int>, ends array<int>, found long")
    assert table.where(F.xxhash64("starts", "ends") != F.col("found")).count() == 0


def test_benchmark_overlap(spark, folder):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for row, text in zip(by_id(queries.benchmark_overlap_job(spark, folder)), TEXTS):
        own, hit, items = words(text), set(), set()
        for name, item in ITEMS:
            asked = words(item)
            width = min(10, len(asked))
            windows = [asked[i : i + width] for i in range(len(asked) - width + 1)] if width else []
            for at in range(len(own)):
                if width and own[at : at + width] in windows:
                    hit.update(range(at, at + width))
                    items.add(name)
        want = (len(own), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == want


def test_token_counts(spark, folder):
    library = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    for row, text in zip(by_id(queries.token_count_job(spark, folder)), TEXTS):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((text or "").encode()), n, n > 1024)


def test_shards(spark, folder):
    rows = by_id(queries.sharding_job(spark, folder))
    for row, text in zip(rows, TEXTS):
        raw = (text or "").encode()
        assert (row.size, row.law, row.grown_shard) == (len(raw) + 16, "bytes", None)
        assert 0 <= row.shard < 40 and (text is None or row.text_crc32 == zlib.crc32(raw))
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_fingerprints(spark, folder):
    rows = by_id(queries.simhash_duplicates_job(spark, folder))
    codes = []
    for text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        codes.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    assert [r.fingerprint for r in rows] == [f"{c:016x}" for c in codes]
    # No chain of links here is longer than one.
    assert [r.component_id for r in rows] == [min(j for j, d in enumerate(codes) if (c ^ d).bit_count() <= 3) for c in codes]


@pytest.mark.parametrize("job", ["sentence_piece_job", "benchmark_overlap_job", "token_count_job", "sharding_job", "simhash_duplicates_job"])
def test_empty_tables_give_no_rows(spark, empty_folder, job):
    assert getattr(queries, job)(spark, empty_folder).collect() == []
