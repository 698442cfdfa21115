"""Tests for the classic load: edge cases and random histories checked against a reference model."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from stageloom.columns import FILE
from stageloom.operators import skew
from stageloom.operators.history.joins import as_of_join
from stageloom.operators.history.maintenance import repair
from stageloom.operators.history.timeline import get_versions_as_of
from stageloom.operators.skew import MAX_ROWS_PER_ARRAY
from stageloom.plans.merge import merge_classic
from tests.brute_force import classic_load
from tests.helpers import (
    VERSION_SCHEMA,
    assert_same_rows,
    day,
    create_df,
    collect_dicts,
    collect_sorted_tuples,
    version,
)


def expire_row(row: dict, expiry_day: int) -> dict:
    return row | {"is_current": "N", "deactivated_date": day(expiry_day)}


def generate_random_rows(rng: random.Random, key: str, source: str) -> list[dict]:
    """Generate zero or more mostly identical rows, so a single row can decide the merge outcome."""
    base_values = {"a": rng.choice([None, 1, 1, 1, 2]), "b": rng.choice([None, "m"])}
    rows = [
        version(key, source, **base_values)
        for _ in range(rng.choice([0, 0, 0, 1, 1, 1, 2, 25]))
    ]
    for row in rng.sample(rows, min(len(rows), rng.choice([0, 1, 1, 2]))):
        row |= rng.choice([{"a": 0}, {"a": 3}, {"a": None}, {"b": "a"}, {"b": "z"}])
    for row in rows:
        if rng.random() < 0.02:
            edge_cases = [
                {"is_current": "N"},
                {"is_current": None},
                {"deactivated_date": day(2)},
            ]
            row |= rng.choice([*edge_cases, {"created_by": "f3"}])
    return rows


@pytest.mark.parametrize("kind", ["few keys", "many keys", "crowded keys"])
def test_version_partitioning_does_not_affect_later_loads(
    spark, workspace, settings, monkeypatch, kind
):
    if kind == "many keys":
        monkeypatch.setattr(skew, "_MAX_BROADCAST_KEYS", 5)
    if kind == "crowded keys":
        settings({MAX_ROWS_PER_ARRAY: "20"})
    rng = random.Random(11)
    keys = [f"k{index}" for index in range(200)]
    target = workspace.table("history").replace(create_df(spark, []))
    expected = []
    for batch_number, source in enumerate(("f1", "f2", "f3", "f4", "f1", "f5"), 1):
        batch = [
            row
            for key in [*keys, None]
            for row in generate_random_rows(rng, key, source)
        ]
        staged_df = create_df(spark, batch).withColumn(FILE, F.lit("file"))
        merge_classic(
            target, staged_df, "k", {"file": day(10 + batch_number)}, batch=FILE
        )
        expected = classic_load(expected, batch, "k", day(10 + batch_number))
        assert_same_rows(collect_dicts(target.read()), expected)
    assert target.partitions == ["live", "settled", "tied", "unsettled"]


@pytest.mark.parametrize("n_stored", [2000, 2100])
def test_later_files_in_run_take_precedence_regardless_of_rows_per_key(
    spark, workspace, n_stored
):
    stored_rows = [
        expire_row(version(key, f"e{n:04d}", n), 1)
        for key in "xyz"
        for n in range(n_stored)
    ]
    stored_rows += [version(key, "f0", 0) for key in "xyz"]
    rows_with_ids = [row | {"row_id": row_id} for row_id, row in enumerate(stored_rows)]
    target = workspace.table("history")
    target.replace(create_df(spark, rows_with_ids, f"row_id bigint, {VERSION_SCHEMA}"))
    batches_df = create_df(
        spark, [version(key, f"f{n}", n) for key in "xyz" for n in range(1, 7)]
    )
    history_df = merge_classic(
        target, batches_df, "k", {f"f{n}": day(2) for n in range(1, 7)}
    ).read()

    facts_df = create_df(
        spark, [version(key, "fact", index) for index, key in enumerate("xyz")]
    )
    as_of_df = as_of_join(
        facts_df, history_df, "k", "etl_datetime", "a", ["created_by"]
    )
    for latest_df in (
        get_versions_as_of(history_df, "k", day(3)),
        repair(history_df, "k").filter("is_current = 'Y'"),
        as_of_df.select("version.*"),
    ):
        assert collect_sorted_tuples(latest_df, "created_by") == [("f6",)] * 3
    assert history_df.select("row_id").distinct().count() == len(stored_rows) + 18
