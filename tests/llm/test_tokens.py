"""Token counts, token files and byte-level BPE against their libraries."""

from __future__ import annotations

import hashlib
import os
import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagemill.llm import byte_bpe, token_counts, token_files, word_tokens
from pagemill.llm.tables import SCHEMAS

TOKENIZERS = os.environ["TOKENIZER_DIR"]
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made-up texts: null, empty, special strings, odd white space, long runs, repeated rows.
TEXTS = [
    None, "", " ", "a", "a  b   c \n d ", "it's we'll 12th 3.5", "x <|endoftext|> y<|endoftext|>", "　a b  c",
    "über straße 漢字 👍🏽 é", "\x1c \x1fa \x85 b", "a" * 3_000, " " * 900 + "x", "-=" * 700, "ab aab aaab " * 50, "a", "a",
    "The quick brown fox. " * 2_000,
]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "a", 0) for i, t in enumerate(TEXTS)], SCHEMAS["documents"]).repartition(3)


@pytest.fixture(scope="module")
def definition() -> str:
    with open(os.path.join(TOKENIZERS, token_counts.TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def library_ids(definition: str) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(definition)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_counts_match_the_library(docs, definition):
    found = dict(docs.select("doc_id", token_counts.token_count(F.col("text"), definition)).collect())
    assert found == {i: len(ids) for i, ids in enumerate(library_ids(definition))}


def test_words_are_forgotten_beyond_the_limit(definition, monkeypatch):
    monkeypatch.setattr(word_tokens, "MEMO_CHARS", 150)
    known = word_tokens.Memo(definition, token_counts._lengths, {"a": 1})
    for text in ("some words", "other words", "more words still"):
        known.learn([known.words(text)])
        assert known.held < 150 + 3 * (word_tokens.WORD_CHARS + 6)
        assert set(known) == {"a", *known.words(text)}


def test_groups_are_bounded_in_texts_and_characters():
    texts = ["x" * 7, None, "", "x" * 5, "x" * 30, "x", "x", "x", "x"]
    assert [*word_tokens.groups(texts, 3, 10)] == [(0, 3), (3, 4), (4, 5), (5, 8), (8, 9)]
    assert [*word_tokens.groups([], 3, 10)] == []


def test_few_very_long_texts_give_several_segments(spark, definition, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_CHARS", 50_000)
    docs = spark.createDataFrame([(i, "long text " * 4_000, "en", "a", 0) for i in range(5)], SCHEMAS["documents"])
    path = f"{scratch}/long-token-files-test-{os.getpid()}"
    token_files.write_token_files(docs, definition, path)
    segments = token_files.read_token_files(spark, path)
    assert sorted(r.doc_ids for r in segments.collect()) == [[i] for i in range(5)]
    assert len({(r.n_tokens, r.ids_crc32) for r in token_files.decoded_documents(segments).collect()}) == 1


def test_packed_ids_come_back():
    rng = np.random.default_rng(2)
    for ids in ([], [7], rng.integers(0, 2**32, 1_003), np.minimum(rng.zipf(1.2, 200_000), 2**31)):
        ids = np.array(ids, "<u4")
        assert (token_files.unpack(*token_files.pack(ids), len(ids)) == ids).all()


def test_token_files_round_trip(spark, docs, definition, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_DOCUMENTS", 5)
    monkeypatch.setattr(token_files, "SEGMENT_DOCUMENTS", 2)
    path = f"{scratch}/token-files-test-{os.getpid()}"
    token_files.write_token_files(docs, definition, path)
    found = {r.doc_id: r for r in token_files.decoded_documents(token_files.read_token_files(spark, path)).collect()}
    start = 0
    for i, ids in enumerate(library_ids(definition)):
        raw = np.array([*ids, token_files.END_ID], "<u4").tobytes()
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids) + 1, zlib.crc32(raw))
        start += len(ids) + 1


@pytest.mark.parametrize("ahead", [False, True])
def test_byte_bpe_matches_the_library(spark, docs, ahead):
    ranks = byte_bpe.read_ranks(os.path.join(TOKENIZERS, byte_bpe.RANK_FILE))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    vocabulary = byte_bpe.Vocabulary(spark, ranks)
    if ahead:
        vocabulary.fold_ahead(docs)
    encoded = docs.select("text", byte_bpe.encode(F.col("text"), vocabulary).alias("ids"))
    for row in encoded.withColumn("raw", byte_bpe.decode(F.col("ids"), vocabulary)).collect():
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.raw) == (row.text or "").encode()


@pytest.mark.parametrize("ahead", [False, True])
def test_token_ids_of_a_table_match_the_library(spark, docs, ahead):
    ranks = byte_bpe.read_ranks(os.path.join(TOKENIZERS, byte_bpe.RANK_FILE))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    vocabulary = byte_bpe.Vocabulary(spark, ranks)
    if ahead:
        vocabulary.fold_ahead(docs.where("doc_id % 2 = 0"))
    rows = byte_bpe.with_token_ids(docs, vocabulary).withColumn("raw", byte_bpe.decode(F.col("token_ids"), vocabulary)).collect()
    vocabulary.close()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert bytes(row.raw) == (row.text or "").encode()


def test_words_not_folded_ahead_are_merged_once(monkeypatch):
    ranks = byte_bpe.read_ranks(os.path.join(TOKENIZERS, byte_bpe.RANK_FILE))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    merged, merge_word = [], byte_bpe.merge_word
    monkeypatch.setattr(byte_bpe, "merge_word", lambda word, ranks: merged.append(word) or merge_word(word, ranks))
    # Made-up words; null stands for a word whose ids are known.
    rows = [[" quorvel", None, " zintharp", " quorvel"], [], [None], [" zintharp", " größlich"]]
    found = byte_bpe.merge_words(pa.array([["before"], *rows], pa.list_(pa.string()))[1:], ranks).to_pylist()
    assert found == [[w and library.encode_ordinary(w) for w in row] for row in rows]
    assert len(merged) == len(set(merged))


def test_very_long_words_take_seconds(spark):
    ranks = byte_bpe.read_ranks(os.path.join(TOKENIZERS, byte_bpe.RANK_FILE))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(6)
    # Made-up blobs without a space, as encoded files leave them in pages.
    blobs = ["".join(rng.choices(letters, k=100_000)) for letters in ("abcdefghijklmnopqrstuvwxyz", "ab", "é漢x")]
    texts = [*blobs, f"before {blobs[0][:300]} {blobs[0][:300]} after", "x" * 64]
    vocabulary = byte_bpe.Vocabulary(spark, ranks)
    encoded = spark.createDataFrame([(t,) for t in texts], "text string").select("text", byte_bpe.encode(F.col("text"), vocabulary).alias("ids"))
    vocabulary.close()
    began = time.monotonic()
    rows = encoded.collect()
    assert time.monotonic() - began < 60
    assert all(row.ids == library.encode_ordinary(row.text) for row in rows)


def test_byte_bpe_digests(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for row in byte_bpe.document_tokens(spark, folder).collect():
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()
