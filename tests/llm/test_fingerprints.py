"""Tests for fingerprint sketches, checked against exact Jaccard similarity and containment."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stageloom.llm.fingerprints import Sketcher, fingerprint_documents, sketch_to_hex
from stageloom.sources.small import create_literal_df
from tests.llm.samples import (
    create_documents_df,
    preserves_other_columns,
    edge_case_texts,
    generate_prose,
    uses_python_workers,
    split_words,
)


def shingles(text):
    words = split_words((text or "").lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def fingerprint_pairs(spark, pairs, sketcher=Sketcher()):
    pairs_df = create_literal_df(spark, pairs, "text string, other string")
    return fingerprint_documents(
        pairs_df, "text", {"other": "other"}, sketcher
    ).collect()


def test_scale_one_gives_exact_jaccard_and_containment(spark):
    a, b, c = (generate_prose(seed, 100) for seed in "abc")
    pairs = [
        (f"{a} {b}", f"{b} {c}"),
        (a, a.upper()),
        (a, b),
        ("one", "one two"),
        (a, None),
    ]
    for row in fingerprint_pairs(spark, pairs, Sketcher(scale=1)):
        left = shingles(row.text)
        right = shingles(row.other)
        assert row.near_other == pytest.approx(len(left & right) / len(left | right))
        assert row.within_other == pytest.approx(len(left & right) / len(left))


def test_detects_containment_in_much_longer_text(spark):
    passage = generate_prose("passage", 1500)
    unrelated = generate_prose("unrelated", 1500)
    book = f"{generate_prose(1, 40_000)} {passage} {generate_prose(2, 40_000)}"
    texts = passage, passage + unrelated, unrelated
    full_match, half_match, no_match = fingerprint_pairs(
        spark, [(text, book) for text in texts]
    )
    assert full_match.within_other == 1 and full_match.near_other < 0.03
    assert half_match.within_other == pytest.approx(0.5, abs=0.08)
    assert no_match.within_other < 0.01
    assert len(full_match.other_fingerprint) == pytest.approx(
        len(shingles(book)) / 8, rel=0.05
    )


def test_merged_partial_sketches_equal_full_sketch(spark):
    word_lists = [split_words(generate_prose(n, n)) for n in (6, 7, 8, 9, 12, 20, 500)]
    parts = [
        map(" ".join, (w, w[: len(w) // 2 + 2], w[len(w) // 2 - 2 :]))
        for w in word_lists
    ]
    sketcher = Sketcher()
    full, head, tail = (sketcher.sketch(F.col(name)) for name in "abc")
    merged = sketcher.merge(head, tail, F.lit(None).cast("array<bigint>"))
    rows = (
        create_literal_df(spark, parts, "a string, b string, c string")
        .select(full, merged)
        .collect()
    )
    assert all(row[0] and row[0] == row[1] for row in rows)


def test_similarity_of_blank_and_short_texts(spark):
    rows = fingerprint_pairs(
        spark, [(None, " "), ("yes", "no"), ("yes", "YES"), ("", "yes")]
    )
    assert [(row.near_other, row.within_other) for row in rows] == [
        (1, 1),
        (0, 0),
        (1, 1),
        (0, 1),
    ]


def test_edge_case_rows(spark):
    sketched_df = fingerprint_documents(create_documents_df(spark, edge_case_texts()))
    rows = sketched_df.withColumn("hex", sketch_to_hex(F.col("fingerprint"))).collect()
    assert len(rows) == len(edge_case_texts()) and preserves_other_columns(rows)
    assert len({(row.text, row.hex) for row in rows}) == len({row.text for row in rows})
    for row in rows:
        assert bool(row.fingerprint) == bool(split_words(row.text))
        assert row.hex == "".join(
            f"{value:016x}" for value in sorted(set(row.fingerprint))
        )
    assert not uses_python_workers(sketched_df)


def test_empty_table(spark):
    assert fingerprint_documents(create_documents_df(spark, [])).collect() == []
