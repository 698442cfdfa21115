"""Tests that incremental load cost scales with the affected rows rather than the table size."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stageloom.operators import skew
from stageloom.operators.history.rebuild import backfill
from stageloom.plans.merge import merge_classic, merge_guarded
from stageloom.sources.small import create_literal_df
from stageloom.streaming.history import current_rows_sink, out_of_order_sink
from stageloom.streaming.increments import MicroBatch
from tests.helpers import assert_same_rows, counting_records, day, collect_dicts

N_KEYS, N_VERSIONS = 1000, 6
SMALL_ROW_COUNT = 40


@pytest.fixture(autouse=True)
def nothing_is_small(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def no_keys_are_few(monkeypatch):
    monkeypatch.setattr(skew, "_MAX_BROADCAST_KEYS", 0)


def staged(spark, n_keys: int, sources: range):
    """Return one staged row per key and source, with a different value for each source."""
    return spark.range(n_keys * sources.start, n_keys * sources.stop).selectExpr(
        "id AS row_id",
        f"id % {n_keys} AS k",
        f"id div {n_keys} AS a",
        "'Y' AS is_current",
        "timestamp_seconds(a) AS etl_datetime",
        "format_string('f%02d', a) AS created_by",
        "timestamp(NULL) AS deactivated_date",
    )


def classic(target, rows, sources):
    merge_classic(target, rows, "k", {f"f{n:02d}": day(n + 1) for n in sources})


def guarded(target, rows, sources):
    merge_guarded(target, rows, "k")


@pytest.mark.parametrize(("merge", "old"), [(classic, "settled"), (guarded, "closed")])
def test_merge_does_not_shuffle_unaffected_keys_or_rewrite_old_versions(
    spark, workspace, merge, old
):
    target = workspace.target("t").replace(staged(spark, 1, range(0)))
    for n_keys, sources in ((N_KEYS, range(N_VERSIONS)), (1, range(10, 11))):
        merge(target, staged(spark, n_keys, sources), sources)
    workspace.register("t")
    folders_before = set(target.folders([old]))

    with counting_records(spark) as metrics:
        merge(target, staged(spark, 1, range(11, 12)), range(11, 12))
    assert (
        metrics["shuffled"] < SMALL_ROW_COUNT
        and metrics["written"] < 2 * N_KEYS + SMALL_ROW_COUNT
    )
    assert folders_before and folders_before < set(target.folders([old]))
    assert target.read().select("row_id").distinct().count() == N_KEYS * N_VERSIONS + 2
    assert_same_rows(
        collect_dicts(spark.table(f"{workspace.namespace}.t")),
        collect_dicts(target.read()),
    )


@pytest.mark.parametrize("kind", ["current rows", "out of order"])
def test_sink_shuffles_and_writes_only_affected_keys(spark, workspace, kind):
    table = workspace.target("t")
    sink = current_rows_sink(table, "k", "etl_datetime")
    n_rows = N_KEYS
    if kind == "out of order":
        sink = out_of_order_sink(table, workspace.table("records"), "k")
        n_rows = N_KEYS * N_VERSIONS + 3
    sink(MicroBatch(staged(spark, N_KEYS, range(N_VERSIONS)), 0, "stream"))
    sink(MicroBatch(staged(spark, 2, range(10, 11)), 1, "stream"))
    workspace.register("t")

    with counting_records(spark) as metrics:
        sink(MicroBatch(staged(spark, 1, range(11, 12)), 2, "stream"))
    assert (
        metrics["shuffled"] < SMALL_ROW_COUNT and metrics["written"] < SMALL_ROW_COUNT
    )
    assert tuple(table.read().agg(F.count("*"), F.max("a")).first()) == (n_rows, 11)
    assert_same_rows(
        collect_dicts(spark.table(f"{workspace.namespace}.t")),
        collect_dicts(table.read()),
    )


def test_rebuild_of_many_keys_samples_records_once(spark, workspace, no_keys_are_few):
    sink = out_of_order_sink(workspace.table("t"), workspace.table("records"), "k")
    n_stored = N_KEYS * N_VERSIONS
    with counting_records(spark) as initial_metrics:
        sink(MicroBatch(staged(spark, N_KEYS, range(N_VERSIONS)), 0, "stream"))
    with counting_records(spark) as incremental_metrics:
        sink(MicroBatch(staged(spark, 2, range(10, 11)), 1, "stream"))
    assert incremental_metrics["read"] < 2 * n_stored + SMALL_ROW_COUNT
    assert initial_metrics["read"] <= 3 * n_stored


def test_rebuild_of_many_keys_matches_backfill_on_edge_cases(
    spark, workspace, no_keys_are_few, hot_keys
):
    schema = "row_id bigint, k string, a bigint, created_by string"
    batches = [
        [(n, "hot", n % 4, f"f{n % 7}") for n in range(30)] + [(30, None, 1, "f1")],
        [
            (31, "a", None, "f3"),
            (31, "a", None, "f3"),
            (32, "b", 1, None),
            (33, "hot", 9, "f2"),
        ],
        [],
        [
            (34, "a", 1, "f1"),
            (35, None, 1, "f4"),
            (36, "", 1, "f4"),
            (37, "b", 1, "f4"),
        ],
    ]
    table, received_rows = workspace.table("t"), []
    sink = out_of_order_sink(table, workspace.table("records"), "k")
    for batch_id, rows in enumerate(batches):
        sink(MicroBatch(create_literal_df(spark, rows, schema), batch_id, "stream"))
        received_rows += rows
        expected_df = backfill(create_literal_df(spark, received_rows, schema), "k")
        assert_same_rows(collect_dicts(table.read()), collect_dicts(expected_df))


def test_large_patch_is_compacted_into_base_table(spark, workspace):
    table = workspace.table("t")
    sink = current_rows_sink(table, "k", "etl_datetime")
    for batch_id, n_keys in enumerate((10, 100_000, 1)):
        sink(
            MicroBatch(
                staged(spark, n_keys, range(batch_id, batch_id + 1)), batch_id, "stream"
            )
        )
        assert bool(table.patch_key) == (batch_id == 1)
    assert tuple(table.read().agg(F.count("*"), F.sum("n_records")).first()) == (
        100_000,
        100_011,
    )


def test_row_ids_stay_unique_after_external_append(spark, workspace):
    target = workspace.target("t").replace(staged(spark, 1, range(0)))
    guarded(target, staged(spark, 3, range(1)), None)
    target.append(
        staged(spark, 20, range(1, 2)).withColumn("row_id", F.col("row_id") - 16)
    )
    guarded(target, staged(spark, 20, range(2, 3)), None)
    assert (
        target.read().count() == target.read().select("row_id").distinct().count() == 43
    )
