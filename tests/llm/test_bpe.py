"""Tests that byte-level BPE matches tiktoken and decodes losslessly."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from stageloom.llm import corpus, queries
from stageloom.llm.bpe import SPLIT_PATTERN, Codec, Vocabulary, decode_ids, encode_texts
from stageloom.llm.tokens import to_ids_and_offsets
from stageloom.sources.small import create_literal_df
from tests.llm.samples import (
    corpus_dir,
    read_corpus_texts,
    create_documents_df,
    preserves_other_columns,
    edge_case_texts,
)


def build_reference_encoder(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return corpus.load_byte_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return build_reference_encoder(vocabulary)


@pytest.fixture(scope="module")
def codec(vocabulary):
    with Codec(*vocabulary.tables()) as bpe_codec:
        yield bpe_codec


_EDGE_CASE_CHARACTERS = " \n\t\x1c\x85\xa0 　'stlrevaé漢1²!.😀́"
_EDGE_CASE_TEXT = st.text(_EDGE_CASE_CHARACTERS) | st.text(
    st.characters(max_codepoint=0x7FF)
)


@settings(deadline=None, max_examples=60)
@given(st.lists(_EDGE_CASE_TEXT, max_size=30))
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    token_ids = codec.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == list(map(expected_ids, texts))
    assert codec.decode(*to_ids_and_offsets(token_ids)) == [
        text.encode() for text in texts
    ]


def test_encodes_very_long_words(codec, expected_ids):
    rng = random.Random(1)
    words = [
        "a" * 50_001,
        "x" + "=" * 9000,
        " " * 5003 + "x",
        "-" * 3001,
        "z" + "hah" * 999,
    ]
    for alphabet in ("ab", "etaoinshr", "0123456789", "漢字"):
        words.append("".join(rng.choices(alphabet, k=20_000)))
    words += ["e" * n for n in range(90, 170, 7)]
    assert codec.encode(pa.array(words)).to_pylist() == list(map(expected_ids, words))


@pytest.mark.parametrize("seed", range(3))
def test_matches_tiktoken_with_shuffled_merge_ranks(seed):
    rng = random.Random(seed)
    tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(60)}
    )
    tokens = [bytes([value]) for value in range(256)] + rng.sample(tokens, len(tokens))
    vocabulary = Vocabulary({token: rank for rank, token in enumerate(tokens)})
    words = [
        "".join(rng.choices("ab", k=rng.choice([2, 5, 6, 30, 300]))) for _ in range(60)
    ]
    with Codec(*vocabulary.tables()) as codec:
        actual = codec.encode(pa.array(words)).to_pylist()
    assert actual == list(map(build_reference_encoder(vocabulary), words))


@pytest.mark.parametrize("pack", [False, True])
def test_edge_case_documents_round_trip(spark, vocabulary, expected_ids, pack):
    encoded_df = encode_texts(
        create_documents_df(spark, edge_case_texts()), vocabulary, pack=pack
    )
    rows = decode_ids(encoded_df, vocabulary).collect()
    assert len(rows) == len(edge_case_texts()) and preserves_other_columns(rows)
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist() if pack else row.ids
        assert ids == expected_ids(row.text or "") and row.n_tokens == len(ids)
        assert row.decoded == (row.text or "").encode()


def test_decode_skips_nulls_and_rejects_unknown_ids(spark, vocabulary, codec):
    ids_df = create_literal_df(
        spark, [(None,), ([None, vocabulary.ranks[b"a"]],)], "ids array<int>"
    )
    assert [row.decoded for row in decode_ids(ids_df, vocabulary).collect()] == [
        b"",
        b"a",
    ]
    with pytest.raises(ValueError):
        codec.decode(np.array([60_000], np.uint32), np.array([0, 1]))


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        encode_texts(create_documents_df(spark, []), vocabulary, decode=True).collect()
        == []
    )


def test_byte_pair_digests_match_tiktoken(spark, expected_ids):
    actual = {
        row[0]: row[1:]
        for row in queries.byte_pair_digests(spark, corpus_dir()).collect()
    }
    for doc_id, text in read_corpus_texts():
        ids = np.array(expected_ids(text), "<u4")
        digests = (sha256(data).hexdigest() for data in (ids, text.encode()))
        assert actual[doc_id] == (len(ids), *digests)
