"""Tests for repetition metrics, checked against a pure-Python reference implementation."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from stageloom.llm import queries
from stageloom.llm.repetition import RepetitionRules, evaluate_repetition
from tests.llm.samples import (
    corpus_dir,
    read_corpus_table,
    read_corpus_texts,
    create_documents_df,
    preserves_other_columns,
    edge_case_texts,
    generate_prose,
    split_words,
)

RULES = RepetitionRules()


def reference_counts(text):
    words = split_words(text)
    lines = (text or "").split("\n")
    word_chars = sum(map(len, words))

    def find_repeated_positions(n):
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        counts = Counter(ngrams)
        return {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(n)
        }

    duplicate_lines = [
        split_words(line) for line in (Counter(lines) - Counter(set(lines))).elements()
    ]
    ngram_coverage = {
        n: sum(len(words[i]) for i in find_repeated_positions(n)) / max(word_chars, 1)
        for n in RULES.lengths
    }
    line_coverage = sum(len(word) for line in duplicate_lines for word in line) / max(
        word_chars, 1
    )
    n_repeat_words = len(find_repeated_positions(8))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    ngram_failed = any(
        ngram_coverage[n] > limit for n, limit in RULES.max_ngram_coverage.items()
    )
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": sum(map(bool, duplicate_lines)),
        "n_repeat_words": n_repeat_words,
        "line_coverage": line_coverage,
        **{f"ngram_coverage_{n}": coverage for n, coverage in ngram_coverage.items()},
        "base_failed": base_failed,
        "kept": not (
            base_failed or ngram_failed or line_coverage > RULES.max_line_coverage
        ),
    }


def assert_repetition_metrics(row, text):
    expected = reference_counts(text)
    assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_edge_case_and_repetitive_rows(spark):
    rng = random.Random(1)
    repetitive = [
        "".join(rng.choices(["a ", "é# ", "\n", " "], k=n)) for n in range(0, 300, 7)
    ]
    texts = edge_case_texts() + list(
        enumerate(repetitive + ["a b c d", "a b c d", "x\n \n \nx\r\nx"])
    )
    rows = evaluate_repetition(create_documents_df(spark, texts)).collect()
    assert len(rows) == len(texts) and preserves_other_columns(rows)
    for row in rows:
        assert_repetition_metrics(row, row.text)
        assert row.kept == (not row.failed_rules)


def test_rejects_short_repeats_that_pass_base_rules(spark):
    menu = "".join(f"item{n}\nback to the top\n" for n in range(20))
    rows = sorted(
        evaluate_repetition(
            create_documents_df(spark, [(1, menu), (2, generate_prose(2, 400))])
        ).collect()
    )
    assert [(row.base_failed, row.kept) for row in rows] == [
        (False, False),
        (False, True),
    ]
    assert {"line_coverage", "ngram_coverage_4"} <= set(rows[0].failed_rules)


def test_empty_table(spark):
    assert evaluate_repetition(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_and_keeps_high_quality_documents(spark):
    rows = {
        row.doc_id: row
        for row in queries.repetition_verdicts(spark, corpus_dir()).collect()
    }
    for doc_id, text in read_corpus_texts():
        assert_repetition_metrics(rows[doc_id], text)
    high_quality_rows = [
        rows[label["doc_id"]]
        for label in read_corpus_table("labels")
        if label["quality"]
    ]
    kept_flags = [row.kept for row in high_quality_rows if not row.base_failed]
    assert sum(kept_flags) >= 0.98 * len(kept_flags)
