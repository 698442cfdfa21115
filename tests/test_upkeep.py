"""Tests that maintenance keeps a target usable and its view in sync. All people are synthetic."""

from __future__ import annotations

from itertools import groupby

import pyarrow.parquet as pq
import pytest
from stageloom.operators.history import maintenance
from stageloom.operators.history.policies import ColumnPolicies
from stageloom.plans.mart import BrokenReferenceError, check_referential_integrity
from stageloom.plans.merge import merge_guarded, merge_with_policies
from stageloom.queries.loads import CUSTOMER_POLICIES
from stageloom.queries.shop import KEY, TABLE_TYPES, ShopDataset
from stageloom.sources.small import create_literal_df
from stageloom.streaming.history import run_landing_stream
from tests.brute_force import guarded_load
from tests.helpers import (
    assert_same_rows,
    write_landing_file,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.test_jobs import ANA, ANA_UPDATED, BO, GUARDED_JOB


def test_history_can_be_compacted_twice_and_then_merged(spark, shop_dir):
    shop = ShopDataset(spark, shop_dir)
    batches_df = shop.read("customer_batches")
    history_df = shop.read("customer_history")
    for _ in range(2):
        report_df = shop.rewrite_target(
            maintenance.compact(history_df, KEY), "n_merged"
        )
        target = shop.workspace.target("customer")
        history_df = target.read()
    assert target.types == TABLE_TYPES["customer_history"]
    assert report_df.filter("n_merged > 1").isEmpty()

    expected = collect_dicts(history_df.sort("row_id").drop("row_id"))
    pending_rows = collect_dicts(batches_df.sort("created_by", "row_id").drop("row_id"))
    for _, batch in groupby(pending_rows, key=lambda row: row["created_by"]):
        expected = guarded_load(expected, list(batch), KEY)
    assert_same_rows(
        collect_dicts(merge_guarded(target, batches_df, KEY).read().drop("row_id")),
        expected,
    )


def test_view_reflects_streaming_writes_and_maintenance(spark, workspace):
    def read_view():
        return collect_sorted_tuples(
            spark.table(f"{workspace.namespace}.person"), "id", "created_by"
        )

    write_landing_file(workspace, "in/f1.txt", ANA, BO)
    write_landing_file(workspace, "in/f2.txt", ANA_UPDATED)
    run_landing_stream(GUARDED_JOB, workspace)
    assert read_view() == [("a", "f1"), ("a", "f2"), ("b", "f1")]
    target = workspace.target("person")
    target.replace(
        maintenance.purge_absent(target.read(), spark.sql("SELECT 'a' AS id"), "id")
    )
    assert read_view() == [("a", "f1"), ("a", "f2")]
    target.replace(maintenance.roll_back(target.read(), "id", "f1"))
    target.replace(maintenance.repair(target.read(), "id"))
    assert target.reclaim() == [] and read_view() == [("a", "f1")]


def test_merge_with_policies_is_idempotent(spark, awkward_dir):
    shop = ShopDataset(spark, awkward_dir)
    policies = ColumnPolicies.from_mapping(CUSTOMER_POLICIES)
    target = shop.target()
    batches_df = shop.read("customer_batches")
    first_run_rows = collect_dicts(
        merge_with_policies(target, batches_df, KEY, policies).read()
    )
    assert_same_rows(
        collect_dicts(merge_with_policies(target, batches_df, KEY, policies).read()),
        first_run_rows,
    )


@pytest.mark.parametrize("members", [[1], [1, 2, 2]], ids=["missing", "twice"])
def test_detects_referential_integrity_violations(spark, members):
    facts_df, dimension_df = (
        create_literal_df(spark, zip(keys), "key bigint") for keys in ([1, 2], members)
    )
    with pytest.raises(BrokenReferenceError):
        check_referential_integrity(facts_df, dimension_df, "key")
