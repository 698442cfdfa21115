"""Tests for source mixing, checked against hand-computed budgets and sequential selection."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import pytest

from stageloom.llm import corpus, mixing, queries
from stageloom.llm.mixing import ANY, Mixture, allocate_budgets, mix_sources
from stageloom.sources.small import create_literal_df
from tests.llm.samples import (
    corpus_dir,
    read_corpus_texts,
    create_documents_df,
    preserves_other_columns,
    edge_case_texts,
    generate_prose,
    uses_python_workers,
    split_words,
)


def compute_budgets(spark, token_counts, mixture):
    leaves_df = create_literal_df(
        spark, token_counts.items(), "path array<string>, tokens bigint"
    )
    return {
        tuple(row.path): row.budget
        for row in allocate_budgets(leaves_df, mixture).collect()
    }


def test_shortfall_is_redistributed_to_siblings_first(spark):
    paths = [("a", "en", "1"), ("a", "en", "2"), ("a", "de", "3"), ("b", "en", "4")]

    def get_leaf_budgets(total, token_counts):
        budgets = compute_budgets(
            spark,
            dict(zip(paths, token_counts)),
            Mixture(max_epochs=1, total_tokens=total),
        )
        return [budgets[path] for path in paths]

    assert get_leaf_budgets(800, [10, 1000, 1000, 5000]) == [10, 190, 200, 400]
    assert get_leaf_budgets(800, [10, 50, 1000, 5000]) == [10, 50, 340, 400]
    assert get_leaf_budgets(6000, [10, 1000, 1000, 5000]) == [10, 1000, 1000, 3990]


def test_budget_over_capacity_exhausts_sources_with_nonzero_weight(spark):
    token_counts = {
        ("a", "en", "1"): 10,
        ("a", None, "2"): 7,
        ("a", "de", "3"): 99,
        ("b", "de", "4"): 5,
    }
    mixture = Mixture({(ANY, "de"): 0}, max_epochs=3, total_tokens=10**15)
    assert compute_budgets(spark, token_counts, mixture) == dict(
        zip(token_counts, [30, 21, 0, 0])
    )


def test_budgets_match_iterative_redistribution(spark):
    rng = random.Random(1)
    paths = [
        (d, lang, s) for d in "abcd" for lang in ("en", "de", None) for s in "12345"
    ]
    token_counts = {
        path: rng.choice([0, 10, 1000, 10**6, 10**12]) + rng.randrange(2)
        for path in paths
    }
    weights = {
        path[:n]: rng.choice([0.5, 1, 7])
        for path in paths
        for n in (1, 2, 3)
        if path[1]
    }
    total, expected = sum(token_counts.values()), {}

    def get_capacity(node):
        return 2 * sum(
            n for path, n in token_counts.items() if path[: len(node)] == node
        )

    def allocate(node, budget):
        if len(node) == 3:
            expected[node] = budget
            return
        children = {
            path[: len(node) + 1] for path in paths if path[: len(node)] == node
        }
        child_weights = {child: Fraction(weights.get(child, 1)) for child in children}
        while capped := [
            c
            for c in child_weights
            if get_capacity(c) < budget * child_weights[c] / sum(child_weights.values())
        ]:
            for child in capped:
                allocate(child, get_capacity(child))
                budget -= get_capacity(child)
                del child_weights[child]
        for child in child_weights:
            allocate(child, budget * child_weights[child] / sum(child_weights.values()))

    allocate((), total)
    actual = compute_budgets(spark, token_counts, Mixture(weights))
    assert sum(actual.values()) == total
    assert all(abs(actual[path] - expected[path]) < 3 for path in paths)


@pytest.mark.parametrize("max_broadcast", [100, 0])
def test_selects_prefix_of_each_leaf_in_epoch_order(
    spark, monkeypatch, hot_keys, max_broadcast
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_ROWS", max_broadcast)
    monkeypatch.setattr(mixing, "_CELL_BITS", 2)
    texts = (
        edge_case_texts()
        + [(100 + n, generate_prose(n, n % 50)) for n in range(600)]
        + [(7, "a b")] * 36
    )
    docs = create_documents_df(spark, texts)
    mixture = Mixture(
        {("en",): 3}, ("lang", "source"), total_tokens=25_000, max_epochs=3, seed=5
    )

    streams = defaultdict(Counter)
    token_counts = Counter()
    all_rows = mix_sources(docs, replace(mixture, total_tokens=10**9)).collect()
    for row in all_rows:
        streams[row.lang, row.source][row.epoch, row.order_key] += len(
            split_words(row.text)
        )
    for row in docs.collect():
        token_counts[row.lang, row.source] += len(split_words(row.text))
    assert {leaf: stream.total() for leaf, stream in streams.items()} == {
        leaf: 3 * n for leaf, n in token_counts.items()
    }

    selected_keys = set()
    for leaf, remaining_budget in compute_budgets(spark, token_counts, mixture).items():
        for sort_key, n_tokens in sorted(streams[leaf].items()):
            if remaining_budget > 0:
                selected_keys.add((*leaf, *sort_key))
                remaining_budget -= n_tokens
    mixed_df = mix_sources(docs.repartition(5), mixture)
    rows = mixed_df.collect()
    assert Counter(rows) == Counter(
        row
        for row in all_rows
        if (row.lang, row.source, row.epoch, row.order_key) in selected_keys
    )
    assert {row.epoch for row in rows} == {0, 1, 2} and len(rows) < len(all_rows)
    assert preserves_other_columns(rows) and not uses_python_workers(mixed_df)


@pytest.mark.parametrize("texts", [[], [(1, None), (2, "")]])
def test_input_without_tokens_returns_no_rows(spark, texts):
    assert mix_sources(
        create_documents_df(spark, texts), Mixture(levels=("source",))
    ).isEmpty()


@pytest.mark.parametrize(
    "bad", [{"weights": {("a",): -1}}, {"weights": {(): 1}}, {"levels": ()}]
)
def test_rejects_invalid_mixtures(bad):
    with pytest.raises(ValueError):
        Mixture(**bad)


def test_query_matches_target_domain_weights(spark):
    token_counts = Counter()
    for row in queries.mixed_documents(spark, corpus_dir()).collect():
        token_counts[row.domain] += len(split_words(row.text))
    assert token_counts.total() >= 0.9 * sum(
        len(split_words(text)) for _, text in read_corpus_texts()
    )
    for domain, n in token_counts.items():
        assert 100 * n / token_counts.total() == pytest.approx(
            corpus.MIXTURE.weights[domain,], abs=2.5
        )
