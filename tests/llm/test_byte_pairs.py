"""Chunked BPE encoding against encoding each text at once.  All texts are made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from parcela.llm import byte_pairs, queries

SCHEMA = "doc_id long, text string, token_ids string, row int, Chunk string"
PARTS = [
    "word", " two", "  ", "\n\n", "'s", "don't ", "x'll", "12345", " 9", "...", "é", "日本語", "。", " \t", "\U000107bb", "<|endoftext|>", "a" * 57, " " * 40, "''s ", "\r\n", "\x1c",
]


@pytest.fixture(scope="module")
def ranks():
    return queries.tokenizer_path("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    drawn = [(i % 190, "".join(rng.choices(PARTS, k=rng.randrange(200)))) for i in range(200)]
    return drawn + [(None, None), (None, "a b"), (1, ""), (1, "a"), (1, "a"), (2, " " * 1_200_000 + "x"), (3, "ab" * 60_000)]


def test_ids_equal_those_of_whole_texts(spark, ranks, texts):
    docs = spark.createDataFrame([(i, text, "x", 1, "y") for i, text in texts], SCHEMA)
    plain = byte_pairs.BytePairs(ranks)
    want = Counter((i, tuple(plain.encode(text or "").tolist()), (text or "").encode()) for i, text in texts)
    rows = byte_pairs.decode(byte_pairs.encode(docs, ranks, chunk=50, overlap=20), ranks).collect()
    assert Counter((r["doc_id"], tuple(r["token_ids"]), bytes(r["text_bytes"])) for r in rows) == want


def test_encoder_equals_the_library(ranks, texts):
    import tiktoken

    plain = byte_pairs.BytePairs(ranks)
    library = tiktoken.Encoding("plain", pat_str=byte_pairs.PATTERN, mergeable_ranks={token: rank for rank, token in plain._tokens.items()}, special_tokens={})
    for _, text in texts:
        # The library itself fails on endless white space.
        if len(text or "") < 1_000_000:
            assert plain.encode(text or "").tolist() == library.encode_ordinary(text or "")


def test_pieces_join_to_the_text_and_are_short(spark):
    text = "Some words, and more words. " * 400
    rows = byte_pairs.pieces(spark.createDataFrame([(5, text)], "row long, text string"), chunk=1000, overlap=100).orderBy("chunk").collect()
    assert "".join(r["piece"] for r in rows) == text
    assert len(rows) == 12 and max(len(r["piece"]) for r in rows) <= 1100


def test_ids_that_are_no_whole_characters_decode_to_their_bytes(spark, ranks):
    plain = byte_pairs.BytePairs(ranks)
    ids = plain.encode("日").tolist()
    rows = spark.createDataFrame([(ids[:1],), (None,), ([],)], "token_ids array<int>")
    found = [r["text_bytes"] for r in byte_pairs.decode(rows, ranks).collect()]
    assert found == [plain.decode(plain.encode("日")[:1]), None, b""]


def test_an_empty_table_has_no_ids(spark, ranks):
    docs = spark.createDataFrame([], SCHEMA)
    assert byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).count() == 0


def test_digests_of_documents(spark, data_dir):
    rows = queries.encoded_documents(spark, os.path.join(data_dir, "sf0.001")).collect()
    texts = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).selectExpr("doc_id", "sha2(coalesce(text, ''), 256) AS digest").collect()
    assert {(r["doc_id"], r["decoded_sha256"]) for r in rows} == {tuple(r) for r in texts}
