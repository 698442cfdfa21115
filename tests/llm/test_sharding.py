"""Tests for shard lookup table balance and stability, and for sharded document writes."""

from __future__ import annotations

from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from stageloom.llm import queries
from stageloom.llm.sharding import ShardTable, assign_shards, write_shards
from tests.llm.samples import (
    corpus_dir,
    read_corpus_texts,
    create_documents_df,
    edge_case_texts,
    uses_python_workers,
)

SHARD_NAMES = [f"{number:03d}" for number in range(20)]


def owners(table):
    return [table.shards[shard_index] for shard_index in table.owners]


def test_slot_counts_differ_by_at_most_one():
    slot_counts = Counter(owners(ShardTable(SHARD_NAMES)))
    assert (
        set(slot_counts) == set(SHARD_NAMES)
        and max(slot_counts.values()) - min(slot_counts.values()) == 1
    )


def test_assignment_is_independent_of_shard_name_order():
    assert owners(ShardTable(SHARD_NAMES, 251)) == owners(
        ShardTable(SHARD_NAMES[::-1] * 2, 251)
    )


def test_removing_shard_reassigns_few_other_slots():
    before = owners(ShardTable(SHARD_NAMES))
    after = owners(ShardTable(SHARD_NAMES[:7] + SHARD_NAMES[8:]))
    n_reassigned = sum(
        old != new for old, new in zip(before, after) if old != SHARD_NAMES[7]
    )
    assert n_reassigned / len(before) < 0.01


@pytest.mark.parametrize(
    "names, n_slots",
    [([], 7), ([""], 7), (SHARD_NAMES, 7), (SHARD_NAMES, 91), (SHARD_NAMES, 2**31 - 1)],
)
def test_rejects_invalid_shard_tables(names, n_slots):
    with pytest.raises(ValueError):
        ShardTable(names, n_slots)


def test_writes_all_edge_case_rows_to_assigned_shards(spark, tmp_path):
    table = ShardTable(SHARD_NAMES, 251)
    docs = create_documents_df(spark, edge_case_texts())
    stale_df = docs.withColumns({"Shard": docs.lang, "slot": docs.lang})
    written_rows = write_shards(stale_df, table, str(tmp_path / "out [1]")).collect()
    assert Counter(
        tuple(row[name] for name in docs.columns) for row in written_rows
    ) == Counter(map(tuple, docs.collect()))
    for row in written_rows:
        key = (row.text or "") if row.doc_id is None else str(row.doc_id)
        signed_hash = (xxh64_intdigest(key.encode(), 42) + 2**63) % 2**64 - 2**63
        assert (row.slot, row.shard) == (
            signed_hash % 251,
            owners(table)[signed_hash % 251],
        )
    assert not uses_python_workers(assign_shards(docs, table))


def test_empty_table(spark, tmp_path):
    assert write_shards(
        create_documents_df(spark, []), ShardTable(SHARD_NAMES, 23), f"{tmp_path}/out"
    ).isEmpty()


def test_query_returns_each_document_once(spark):
    rows = queries.sharded_documents(spark, corpus_dir()).collect()
    assert sorted((row.doc_id, row.n_bytes) for row in rows) == [
        (doc_id, len(text.encode())) for doc_id, text in sorted(read_corpus_texts())
    ]
    assert max(Counter(row.shard for row in rows).values()) < 2.5 * len(rows) / 64
