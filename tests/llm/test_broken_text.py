"""Tests for text containing invalid UTF-8, which Parquet and Spark store without validation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stageloom.llm import corpus
from stageloom.llm.bpe import encode_texts
from stageloom.llm.fingerprints import fingerprint_documents
from stageloom.llm.html_text import extract_main_text
from stageloom.llm.repeated_spans import find_repeated_spans
from stageloom.llm.repetition import evaluate_repetition
from stageloom.llm.token_store import write_token_store
from stageloom.llm.toxicity import fit_toxicity, score_toxicity
from stageloom.sources.small import create_literal_df

# Deliberately malformed: a Latin-1 character, an invalid byte and a truncated multibyte sequence.
INVALID_UTF8 = b"caf\xe9 au lait \xff costs 3 \xe2\x82"
REPAIRED_TEXT = INVALID_UTF8.decode(errors="replace")


@pytest.fixture
def docs(spark):
    """Return a DataFrame with the invalid UTF-8 text and its repaired equivalent."""
    df = create_literal_df(
        spark,
        [(1, INVALID_UTF8), (2, REPAIRED_TEXT.encode())],
        "doc_id bigint, text binary",
    )
    return df.coalesce(1).withColumn("text", F.col("text").cast("string"))


def values(df, column: str) -> list:
    return [row[column] for row in sorted(df.select("doc_id", column).collect())]


def test_extraction_repetition_and_fingerprints_handle_invalid_utf8(docs):
    assert values(extract_main_text(docs, "text"), "text") == [REPAIRED_TEXT] * 2
    assert (
        values(evaluate_repetition(docs), "word_chars")
        == [len("".join(REPAIRED_TEXT.split()))] * 2
    )
    invalid_fingerprint, repaired_fingerprint = values(
        fingerprint_documents(docs), "fingerprint"
    )
    assert invalid_fingerprint == repaired_fingerprint != []


def test_toxicity_scoring_handles_invalid_utf8(docs):
    model = fit_toxicity(docs, docs.select("doc_id", F.lit(0).alias("toxic")))
    invalid_score, repaired_score = values(score_toxicity(docs, model), "score")
    assert invalid_score == repaired_score < 0.5


def test_bpe_handles_invalid_utf8(docs):
    encoded_df = encode_texts(docs, corpus.load_byte_vocabulary(), decode=True)
    assert values(encoded_df, "decoded") == [REPAIRED_TEXT.encode()] * 2


def test_token_store_handles_invalid_utf8(docs, tmp_path):
    tokenization = corpus.word_tokenization()
    store = write_token_store(docs, tokenization, str(tmp_path / "store"))
    ids = (
        Tokenizer.from_file(tokenization.path)
        .encode(REPAIRED_TEXT, add_special_tokens=False)
        .ids
    )
    assert store.get(1).tolist() == store.get(2).tolist() == [*ids, tokenization.end_id]


def test_repeated_spans_preserve_original_bytes(docs):
    assert values(find_repeated_spans(docs, min_bytes=20), "kept") == [
        INVALID_UTF8,
        REPAIRED_TEXT.encode(),
    ]
