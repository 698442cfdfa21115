"""Tests that interrupted batch jobs and streams restart without losing or duplicating data."""

from __future__ import annotations

import pytest
from stageloom.plans.merge import merge_guarded
from stageloom.queries import streams
from stageloom.queries.shop import KEY, ShopDataset
from stageloom.streaming import history
from tests.helpers import assert_same_rows, collect_dicts


@pytest.fixture
def shop(spark, awkward_dir) -> ShopDataset:
    return ShopDataset(spark, awkward_dir)


def test_guarded_merge_is_idempotent_and_does_not_rewrite_closed_versions(shop):
    target = merge_guarded(shop.target(), shop.read("customer_batches"), KEY)
    first_run_rows = collect_dicts(target.read())
    closed_folders = target.folders(["closed"])
    assert len({row["row_id"] for row in first_run_rows} - {None}) == len(
        first_run_rows
    )
    merge_guarded(target, shop.read("customer_batches"), KEY)
    assert_same_rows(collect_dicts(target.read()), first_run_rows)
    assert target.folders(["closed"]) == closed_folders
