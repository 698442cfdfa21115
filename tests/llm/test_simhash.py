"""Tests for SimHash near-duplicate groups, checked against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from stageloom.llm import queries
from stageloom.llm.components import connected_components
from stageloom.llm.pivots import link_fingerprints, find_pivot_links
from stageloom.llm.simhash import NearDuplicates
from stageloom.sources.small import create_literal_df
from tests.helpers import get_final_plan
from tests.llm.samples import (
    corpus_dir,
    read_corpus_texts,
    create_documents_df,
    preserves_other_columns,
    edge_case_texts,
    generate_prose,
    split_words,
)


def reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_component_roots(fingerprints, radius):
    """Return the lowest index in each fingerprint's connected component at the given Hamming radius."""
    fingerprints, roots = np.array(fingerprints, np.uint64), np.full(
        len(fingerprints), -1
    )
    for start in range(len(fingerprints)):
        frontier = [start] if roots[start] < 0 else []
        while frontier:
            is_new = (
                np.bitwise_count(fingerprints ^ fingerprints[frontier.pop()]) <= radius
            ) & (roots < 0)
            roots[is_new] = start
            frontier += np.flatnonzero(is_new).tolist()
    return roots.tolist()


def reference_duplicate_groups(texts):
    fingerprints = [reference_simhash(text) for _, text in texts]
    roots = reference_component_roots(fingerprints, 2)
    min_id_by_root = {}
    for (doc_id, _), root in zip(texts, roots):
        if doc_id is not None:
            min_id_by_root[root] = min(doc_id, min_id_by_root.get(root, doc_id))
    return [
        (row[0], value, min_id_by_root.get(root))
        for row, value, root in zip(texts, fingerprints, roots)
    ]


def generate_clustered_fingerprints(radius):
    """Generate random walks that flip up to ``radius + 1`` bits per step, plus one dense cluster."""
    rng, fingerprints = random.Random(radius), set()
    for _ in range(700):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 8)):
            fingerprints.add(value)
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
            )
    fingerprints |= {0xDEADBEEF12345678 ^ rng.getrandbits(18) for _ in range(1200)}
    return np.array(sorted(fingerprints), np.uint64)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 6])
def test_pivot_pruning_preserves_components(radius):
    fingerprints = generate_clustered_fingerprints(radius)
    assert link_fingerprints(
        fingerprints, radius
    ).tolist() == reference_component_roots(fingerprints, radius)


@pytest.mark.parametrize("radius", [2, 3])
def test_cell_and_block_partitioning_preserves_components(spark, radius):
    fingerprints = np.sort(generate_clustered_fingerprints(radius).view(np.int64))
    fingerprints_df = create_literal_df(
        spark, zip(fingerprints.tolist()), "fingerprint bigint"
    )
    actual = dict(
        connected_components(
            find_pivot_links(fingerprints_df, radius, cell_size=100)
        ).collect()
    )
    expected = fingerprints[
        reference_component_roots(fingerprints.view(np.uint64), radius)
    ]
    assert [
        actual.get(value, value) for value in fingerprints.tolist()
    ] == expected.tolist()


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = (
        list(zip(chain, chain[1:])) + [(5000, n) for n in range(1000, 3000)] + [(7, 7)]
    )
    actual = connected_components(
        create_literal_df(spark, edges, "node bigint, parent bigint")
    ).collect()
    star = [*range(1000, 3000), 5000]
    assert sorted(actual) == [(n, 0) for n in range(100)] + [(n, 1000) for n in star]


def test_edge_case_rows(spark, hot_keys):
    base = generate_prose("base", 3000)
    texts = edge_case_texts() + [(100 + n, f"{base} edit{n}") for n in range(30)]
    texts += [(200 + n, "a copy") for n in range(50)] + [(None, "A copy")]
    docs = create_documents_df(spark, texts)
    near_duplicates = NearDuplicates(docs)
    expected = reference_duplicate_groups(texts)
    groups = near_duplicates.groups().collect()
    assert Counter(
        (d, value % 2**64, min_id) for d, value, min_id in groups
    ) == Counter(expected)

    deduplicated_df = near_duplicates.deduplicated()
    assert deduplicated_df.columns == docs.columns and preserves_other_columns(
        deduplicated_df.collect()
    )
    assert Counter(
        (row.doc_id, reference_simhash(row.text)) for row in deduplicated_df.collect()
    ) == Counter(
        {(doc_id, value) for doc_id, value, min_id in expected if doc_id == min_id}
    )


def test_deduplication_shuffles_texts_once(spark, settings):
    near_duplicates = NearDuplicates(
        spark.read.parquet(f"{corpus_dir('sf0.001')}/documents.parquet")
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Expect one exchange for the texts and one for the retained keys.
    assert get_final_plan(near_duplicates.deduplicated()).count("Exchange") == 2


def test_empty_table(spark):
    near_duplicates = NearDuplicates(create_documents_df(spark, []))
    assert (
        near_duplicates.groups().isEmpty() and near_duplicates.deduplicated().isEmpty()
    )


def test_query_matches_pairwise_reference(spark):
    expected = [
        (d, f"{value:016x}", min_id)
        for d, value, min_id in reference_duplicate_groups(read_corpus_texts())
    ]
    assert sorted(queries.simhash_groups(spark, corpus_dir()).collect()) == sorted(
        expected
    )
