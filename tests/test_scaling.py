"""Tests that skew handling preserves results and that query plans remain scalable."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stageloom.columns import COPIES
from stageloom.operators.history.joins import overlap_join
from stageloom.operators.history.rebuild import backfill
from stageloom.operators.latest import latest_per
from stageloom.operators.skew import (
    SAMPLE_STRIDE,
    SkewAwareWindow,
    salted_join,
    repeat_rows,
)
from stageloom.queries import analysis
from stageloom.sources import small
from tests.helpers import QUERIES, get_final_plan

N_ROWS = 60_000


@pytest.fixture
def skewed(spark, settings):
    """Return a DataFrame with key 0 in half its rows; disable auto-broadcast and AQE coalescing."""
    settings(
        {
            SAMPLE_STRIDE: "100",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    return spark.range(N_ROWS).selectExpr(
        "id AS row_id", "IF(id % 2 = 0, 0, id % 5000) AS k"
    )


def get_max_partition_size(df) -> int:
    sizes_df = df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    return max(row["count"] for row in sizes_df.collect())


def assert_dataframes_equal(actual, expected) -> None:
    assert sorted(actual.select(expected.columns).collect()) == sorted(
        expected.collect()
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_key(spark, skewed, how):
    lookup_df = spark.range(0, 5000, 3).selectExpr("int(id) AS k", "id * 2 AS value")
    joined_df = salted_join(skewed, lookup_df, ["k"], how)
    assert_dataframes_equal(joined_df, skewed.join(lookup_df, "k", how))
    assert get_max_partition_size(joined_df) < N_ROWS / 4


def test_skew_aware_scan_distributes_hot_key_and_matches_native_window(skewed):
    sparse_col = F.when(F.col("row_id") % 7001 == 0, F.col("row_id"))
    scanned_df = SkewAwareWindow(skewed, ["k"], ["row_id"]).scan(
        skewed,
        previous={"before": sparse_col},
        following={"after": sparse_col},
        running={"total": sparse_col},
    )
    asc_window, desc_window = (
        Window.partitionBy("k").orderBy(order("row_id")) for order in (F.asc, F.desc)
    )
    expected_columns = {
        "before": F.max(sparse_col).over(
            asc_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "after": F.min(sparse_col).over(
            desc_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "total": F.sum(sparse_col).over(asc_window),
    }
    assert_dataframes_equal(scanned_df, skewed.withColumns(expected_columns))
    assert (
        get_max_partition_size(
            scanned_df.filter("coalesce(before, after, total, 0) >= 0")
        )
        < N_ROWS / 4
    )


def test_overlap_join_distributes_skewed_join_key(spark, skewed):
    left_df = skewed.selectExpr(
        "row_id", "row_id AS id", "k", "timestamp_seconds(5) AS etl_datetime"
    )
    right_df = spark.range(5000).selectExpr(
        "id AS row_id", "int(id) AS place", "timestamp_seconds(1) AS etl_datetime"
    )
    joined_df = overlap_join(left_df, "id", "k", right_df, "place")
    assert (
        joined_df.filter("left.k = right.place").count() == joined_df.count() == N_ROWS
    )
    assert get_max_partition_size(joined_df) < N_ROWS / 4


def test_repeat_rows_distributes_copies_across_partitions(spark):
    repeated_df = repeat_rows(
        spark.range(2).withColumn(COPIES, F.col("id") * 2_000_001)
    )
    assert repeated_df.count() == 2_000_001
    assert get_max_partition_size(repeated_df) < 1_000_000


def test_latest_per_applies_group_limit_before_shuffle(skewed):
    _, pre_shuffle_plan = get_final_plan(latest_per(skewed, ["k"], ["row_id"])).split(
        "Exchange"
    )
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_backfill_shuffles_once_and_reduces_hot_key_before_shuffle(skewed):
    df = skewed.selectExpr("*", "string(row_id % 3) AS created_by", "row_id % 7 AS a")
    assert get_final_plan(backfill(df.filter("k > 0"), "k")).count("Exchange") == 1
    assert "WindowGroupLimit" in get_final_plan(backfill(df, "k")).split("Exchange")[-1]


@pytest.mark.parametrize(
    ("n_rows", "join"), [(10, "BroadcastHashJoin"), (11, "SortMergeJoin")]
)
def test_table_is_broadcast_only_within_row_limit(
    spark, skewed, monkeypatch, n_rows, join
):
    monkeypatch.setattr(small, "MAX_BROADCAST_ROWS", 10)
    joined_df = skewed.join(
        small.broadcast_if_small(spark.range(n_rows).toDF("row_id")), "row_id"
    )
    assert join in get_final_plan(joined_df)
    assert joined_df.count() == n_rows


@pytest.mark.parametrize(
    "query", [analysis.current_customers, analysis.customers_as_of]
)
def test_history_queries_shuffle_once(spark, shop_dir, query):
    assert get_final_plan(query(spark, shop_dir)).count("Exchange") == 1


@pytest.mark.parametrize(
    "name",
    [
        "customer_address_timeline",
        "discover_pending_files",
        "missed_null_changes",
        "orders_point_in_time",
        "preview_batch_actions",
    ],
)
def test_queries_use_equi_joins_and_no_python_udfs(spark, awkward_dir, hot_keys, name):
    plan = get_final_plan(QUERIES[name](spark, awkward_dir))
    assert not [
        node for node in ("Cartesian", "NestedLoop", "EvalPython") if node in plan
    ]
