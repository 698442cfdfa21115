"""Tests for token stores, checked against tokenizer output for the full texts."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stageloom.llm import corpus, perfect_hash, queries
from stageloom.llm.token_store import TokenStore, write_token_store
from stageloom.llm.tokenization import TextEncoder, Tokenization
from stageloom.llm.tokens import ID_LIST_TYPE, WordEncodingCache, vocabulary_path
from stageloom.sources.small import create_literal_df
from tests.llm.samples import (
    corpus_dir,
    read_corpus_texts,
    create_documents_df,
    edge_case_texts,
)


def encode_texts(texts, tokenization):
    tokenizer = Tokenizer.from_file(tokenization.path)
    return [
        (
            doc_id,
            (
                *tokenizer.encode(text or "", add_special_tokens=False).ids,
                tokenization.end_id,
            ),
        )
        for doc_id, text in texts
    ]


@pytest.mark.parametrize("n_keys", [1, 2, 3, 10, 50_000])
def test_hash_function_is_minimal_and_perfect(n_keys):
    keys = np.random.default_rng(n_keys).integers(0, 2**64, (n_keys, 2), np.uint64)
    seeds = perfect_hash.find_seeds(keys)[perfect_hash.compute_buckets(keys, n_keys)]
    assert sorted(perfect_hash.compute_slots(keys, seeds, n_keys)) == list(
        range(n_keys)
    )


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError):
        perfect_hash.find_seeds(np.ones((2, 2), np.uint64))


def test_full_cache_returns_correct_ids():
    def encode(words):
        return pa.array([[int(word)] for word in words.to_pylist()], ID_LIST_TYPE)

    cache = WordEncodingCache(max_bytes=200)
    for numbers in np.random.default_rng(1).integers(0, 60, (20, 30)).tolist():
        assert cache.ids(pa.array(map(str, numbers)), encode).to_pylist() == [
            [n] for n in numbers
        ]


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(1)
    tokenization = corpus.word_tokenization()
    fragments = [
        *"  abstSİßΣ漢1'.,!<\n\x00\x85\xa0\u0301\u0338\u0958",
        "re",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)]
    encode = TextEncoder(
        Path(tokenization.path).read_text(encoding="utf-8"), by_word=True
    )
    expected = [
        list(ids[:-1]) for _, ids in encode_texts(enumerate(texts), tokenization)
    ]
    assert encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("kind", ["by word", "whole texts with wide ids"])
def test_edge_case_rows_round_trip_by_key_and_in_order(spark, tmp_path, kind):
    tokenization = corpus.word_tokenization()
    if kind != "by word":
        tokenization = Tokenization(vocabulary_path("byte_bpe_50k.json"), end_id=70_000)
    texts = edge_case_texts() + [
        (doc_id, f"text {n}") for doc_id in (None, 6) for n in range(25)
    ]
    store_dir = tmp_path / "token store"
    write_token_store(
        create_documents_df(spark, texts),
        tokenization,
        str(store_dir),
        docs_per_shard=5,
    )
    # The store must ignore orphaned files from failed task attempts.
    (store_dir / "shards" / "00000000-lost.ids").write_bytes(b"\x07" * 10)
    store = TokenStore.open(str(store_dir))

    rows = store.read(store.keys(spark)).sort("start").collect()
    actual = [
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in rows
    ]
    assert Counter(actual) == Counter(encode_texts(texts, tokenization))
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is not None, doc_id))

    payload = np.hstack(
        [np.fromfile(store_dir / name, store.id_type) for name in store.shard_files]
    )
    assert len(store.shard_files) > 5 and len(payload) == sum(
        row.n_tokens for row in rows
    )
    for row, (_, token_ids) in zip(rows, actual):
        assert tuple(payload[row.start : row.start + row.n_tokens]) == token_ids
        assert tuple(store.get(row.doc_id, row["copy"])) == token_ids

    assert store.get(1, copy=1) is None and all(
        store.get(n) is None for n in range(20, 200)
    )
    matched_rows = store.read(
        create_literal_df(spark, [(5,), (5,), (999,)], "doc_id bigint")
    ).collect()
    assert [row.doc_id for row in matched_rows] == [5, 5]


def test_empty_table_and_existing_directory(spark, tmp_path):
    tokenization = replace(corpus.word_tokenization(), by_word=False)
    store = write_token_store(
        create_documents_df(spark, []), tokenization, str(tmp_path / "store")
    )
    assert store.get(1) is None and store.read(store.keys(spark)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_store(
            create_documents_df(spark, []), tokenization, str(tmp_path / "store")
        )


def test_query_matches_tokenizer(spark):
    expected, offset = [], 0
    for doc_id, ids in encode_texts(
        sorted(read_corpus_texts()), corpus.word_tokenization()
    ):
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        offset += len(ids)
    assert sorted(queries.stored_token_ids(spark, corpus_dir()).collect()) == expected
