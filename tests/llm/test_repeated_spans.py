"""Tests for suffix arrays and repeated spans, checked against naive sorting and window counts."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256
from itertools import compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stageloom.llm import queries
from stageloom.llm.repeated_spans import find_repeated_spans, remove_repeated_spans
from stageloom.llm.suffix_array import build_suffix_array
from tests.llm.samples import (
    corpus_dir,
    read_corpus_texts,
    create_documents_df,
    preserves_other_columns,
    edge_case_texts,
    generate_prose,
    split_words,
)


def reference_spans(texts, length):
    """Return the repeated spans and remaining bytes for each distinct text."""

    def hash_windows(data):
        return (hash(data[i : i + length]) for i in range(len(data) - length + 1))

    counts = Counter(
        window_hash
        for _, text in texts
        for window_hash in hash_windows((text or "").encode())
    )
    results = {}
    for text in {text for _, text in texts}:
        data = (text or "").encode()
        keep_mask = bytearray(b"\1" * len(data))
        for start, window_hash in enumerate(hash_windows(data)):
            if counts[window_hash] > 1:
                keep_mask[start : start + length] = bytes(length)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        results[text] = spans, bytes(compress(data, keep_mask))
    return results


def reference_passages(texts, n_words):
    """Return the byte spans of repeated ``n_words``-word sequences for each distinct text."""

    def hash_windows(data):
        matches = list(re.finditer(rb"[^\x20\x09-\x0D]+", data))
        words = tuple(match[0] for match in matches)
        for i in range(len(words) - n_words + 1):
            yield hash(words[i : i + n_words]), matches[i].start(), matches[
                i + n_words - 1
            ].end()

    counts = Counter(
        window_hash
        for _, text in texts
        for window_hash, _, _ in hash_windows((text or "").encode())
    )
    results = {}
    for text in {text for _, text in texts}:
        data = (text or "").encode()
        keep_mask = bytearray(b"\1" * len(data))
        for window_hash, start, stop in hash_windows(data):
            if counts[window_hash] > 1:
                keep_mask[start:stop] = bytes(stop - start)
        results[text] = [match.span() for match in re.finditer(b"\0+", keep_mask)]
    return results


def reference_remaining_texts(texts, length, n_words):
    """Map each distinct text to its content after removing repeated spans and passages."""
    spans = reference_spans(texts, length)
    results = {}
    for text, passages in reference_passages(texts, n_words).items():
        data = (text or "").encode()
        keep_mask = bytearray(b"\1" * len(data))
        for start, stop in spans[text][0] + passages:
            keep_mask[start:stop] = bytes(stop - start)
        results[text] = bytes(compress(data, keep_mask)).decode(errors="ignore")
    return results


def generate_phrase_texts(seed):
    """Generate texts with repeated phrases, widely varying word lengths and irregular spacing."""
    rng = random.Random(seed)
    words = ["a", "b", "ab", "é", "a\xa0b", "\0", "long" * 9]
    phrases = [rng.choices(words, k=rng.randint(1, 12)) for _ in range(12)] + [
        ["a"] * 30
    ]
    texts = []
    for n in range(200):
        sampled = rng.choices(
            phrases + [[str(rng.random())] for _ in range(9)], k=n % 12
        )
        separators = [" "] if n % 2 else [" ", "  ", "\n", "\t\r\x0b\x0c"]
        texts.append(
            "".join(
                rng.choice(separators) + word for phrase in sampled for word in phrase
            )
        )
    return list(enumerate(texts))


def assert_matches_reference(spark, texts, length, **options):
    expected = reference_spans(texts, length)
    rows = find_repeated_spans(
        create_documents_df(spark, texts), length, **options
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(texts)
    assert preserves_other_columns(rows)
    for row in rows:
        assert (row.removed, row.kept) == expected[row.text]
        assert (
            row.n_bytes
            == len((row.text or "").encode())
            == row.n_removed + len(row.kept)
        )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\xff", b"a", b"ab" * 9, b"\0" * 20]), max_size=80
    )
)
def test_suffixes_are_sorted(chunks):
    data = b"".join(chunks)
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8))
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([bytes(4), b"\1\0\0\0", b"\0\0\0\1", b"abab" * 5]), max_size=80
    )
)
def test_suffixes_of_multibyte_symbols_are_sorted(chunks):
    data = b"".join(chunks)
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8), 4)
    assert suffix_array.tolist() == sorted(
        range(0, len(data), 4), key=lambda start: data[start:]
    )


def test_edge_case_rows(spark):
    exact, short, split = (
        generate_prose(n, 200).encode("ascii", "ignore").decode() for n in "abc"
    )
    long_text = dict(edge_case_texts())[10]
    texts = [
        *(f"{marker}{exact[:400]}{marker}" for marker in "12"),
        *(f"{marker}{short[:399]}{marker}" for marker in "12"),
        split[:250],
        split[250:500],
        split[:500],
        "x" * 400,
        "y" * 401,
        "z" * 100_000,
        (generate_prose("twice", 100) + "#") * 2,
        long_text[55_000:70_000],
    ]
    assert_matches_reference(spark, edge_case_texts() + list(enumerate(texts)), 400)


@pytest.mark.parametrize("length, bucket_bytes", [(16, 2**20), (40, 2**20), (40, 150)])
def test_highly_repetitive_texts(spark, length, bucket_bytes):
    rng = random.Random(length)
    phrases = ["".join(rng.choices("abé", k=rng.randint(1, 25))) for _ in range(12)] + [
        "a" * 30
    ]
    texts = [
        "".join(rng.choices(phrases + list("0123456789"), k=n % 30)) for n in range(200)
    ]
    assert_matches_reference(
        spark, list(enumerate(texts)), length, bucket_bytes=bucket_bytes
    )


@pytest.mark.parametrize("n_words, bucket_bytes", [(50, 2**20), (16, 150)])
def test_passages_match_reference(spark, n_words, bucket_bytes):
    unique_words = [f"w{n}" for n in range(70_000)]
    edge_cases = [
        unique_words,
        unique_words[65_500:65_650],
        ["x"] * n_words,
        ["y"] * (n_words + 1),
        ["z" * 500],
    ]
    texts = (
        edge_case_texts()
        + generate_phrase_texts(n_words)
        + list(enumerate(map(" ".join, edge_cases)))
    )
    spans = reference_spans(texts, 400)
    passages = reference_passages(texts, n_words)
    docs = create_documents_df(spark, texts)
    rows = find_repeated_spans(
        docs, bucket_bytes=bucket_bytes, min_words=n_words
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(texts)
    assert preserves_other_columns(rows)
    for row in rows:
        assert row.passages == passages[row.text]
        assert row.n_passage_bytes == sum(
            stop - start for start, stop in passages[row.text]
        )
        assert (row.removed, row.kept) == spans[row.text]


def test_removal_leaves_valid_text_and_drops_emptied_documents(spark):
    passage = generate_prose("passage", 100)
    # The surrounding characters differ between documents but share the UTF-8 byte adjacent to the passage.
    texts = [
        (1, f"one é{passage}漢 end"),
        (2, f"two ©{passage}漣 stop"),
        (3, f"{passage}\n"),
    ]
    docs = create_documents_df(spark, [*texts, (4, None), (5, ""), (6, "clean")])
    cleaned_df = remove_repeated_spans(docs)
    assert cleaned_df.dtypes == docs.dtypes
    actual = {row.doc_id: row.text for row in cleaned_df.collect()}
    assert actual == {1: "one  end", 2: "two  stop", 4: None, 5: "", 6: "clean"}


@pytest.mark.parametrize("length, n_words", [(60, 1), (60, 8), (100, 20)])
def test_removes_repeated_byte_and_word_sequences(spark, length, n_words):
    texts = generate_phrase_texts(n_words)
    remaining_by_text = reference_remaining_texts(texts, length, n_words)
    rows = remove_repeated_spans(
        create_documents_df(spark, texts), length, min_words=n_words
    ).collect()
    assert preserves_other_columns(rows)
    assert sorted((row.doc_id, row.text) for row in rows) == [
        (doc_id, remaining_by_text[text])
        for doc_id, text in texts
        if not text or split_words(remaining_by_text[text])
    ]


def test_preserves_session_shuffle_cleanup_config(spark):
    remove_repeated_spans(create_documents_df(spark, [(1, "one")]))
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )


def test_empty_table(spark):
    assert find_repeated_spans(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference(spark):
    expected = reference_spans(read_corpus_texts(), 400)
    passages = reference_passages(read_corpus_texts(), 50)
    actual = {
        row[0]: row[1:]
        for row in queries.repeated_span_report(spark, corpus_dir()).collect()
    }
    for doc_id, text in read_corpus_texts():
        (spans, remaining), n_bytes = expected[text], len(text.encode())
        span_metrics = (
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        )
        passage_metrics = (
            sum(stop - start for start, stop in passages[text]),
            len(passages[text]),
        )
        assert actual[doc_id] == span_metrics + passage_metrics


def test_query_reports_repeated_passage_of_short_words(spark, tmp_path):
    passage = " ".join(f"p{n}" for n in range(51))
    texts = [
        (1, f"one {passage} end"),
        (2, f"two {passage} stop"),
        (3, generate_prose("clean", 200)),
    ]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.repeated_span_report(spark, str(tmp_path)).collect()
    actual = {
        row.doc_id: (row.n_removed, row.n_passage_bytes, row.n_passages) for row in rows
    }
    assert actual == {1: (0, len(passage), 1), 2: (0, len(passage), 1), 3: (0, 0, 0)}
