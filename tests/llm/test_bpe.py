"""Tests that token IDs match tiktoken on the unchunked text and decode to the original bytes."""

import os
import random
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken

from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, collect_sorted
from tillhouse.llm import queries
from tillhouse.llm.bpe import (
    SPLIT_PATTERN,
    Tokenizer,
    read_ranks,
    split_at_safe_boundaries,
)

TEXT_FRAGMENTS = [
    "a",
    "it",
    "'s",
    "'ll",
    "'",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\u00a0",
    "7",
    ".",
    "、",
    "語",
    "🎁",
]


@pytest.fixture(scope="module")
def rank_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE)


@pytest.fixture(scope="module")
def encode(rank_file):
    ranks = read_ranks(rank_file)
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_chunking_preserves_token_ids(encode):
    rng = random.Random(1)
    for _ in range(2_000):
        text = "".join(rng.choices(TEXT_FRAGMENTS, k=30))
        chunks = list(split_at_safe_boundaries(text, 1))
        assert "".join(chunks) == text
        assert [token_id for chunk in chunks for token_id in encode(chunk)] == encode(
            text
        )


def test_edge_case_texts_round_trip(spark, rank_file, encode):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", "ab1" * 100_000]
    tokenizer = Tokenizer(spark, rank_file, chunk_chars=50)
    decoded_df = tokenizer.decode(
        tokenizer.encode(make_documents_df(spark, texts, "token_ids", "decoded"))
    )
    for row, text in zip(collect_sorted(decoded_df), texts, strict=True):
        assert row.token_ids == encode(text or "")
        assert row.decoded == (text or "").encode()
    assert tokenizer.encode(make_documents_df(spark, [])).collect() == []


def test_long_whitespace_run_round_trips(spark, rank_file):
    tokenizer = Tokenizer(spark, rank_file)
    text = " " * 1_100_000 + "x"
    decoded_df = tokenizer.decode(tokenizer.encode(make_documents_df(spark, [text])))
    assert decoded_df.select("decoded").collect() == [(text.encode(),)]


def test_partial_utf8_character_decodes_to_raw_bytes(spark, rank_file):
    lead_byte_id = read_ranks(rank_file)[b"\xf0"]
    tokens_df = spark.sql(f"VALUES (array({lead_byte_id})), (NULL)").toDF("token_ids")
    decoded_df = Tokenizer(spark, rank_file).decode(tokens_df)
    assert [row.decoded for row in decoded_df.collect()] == [b"\xf0", b""]


def test_sample_corpus_digests_match_reference(spark, corpus_dir, corpus, encode):
    actual = {
        row.doc_id: row[1:]
        for row in queries.token_round_trip(spark, corpus_dir).collect()
    }
    for doc_id, text in zip(corpus.doc_id, corpus.text, strict=True):
        token_ids = encode(text)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, token_ids)), text)
        )
        assert actual[doc_id] == (len(token_ids), *digests)
