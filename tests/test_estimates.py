"""Tests for approximate queries against exact counts, and for models on held-out rows."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from stageloom.operators import sketches
from stageloom.operators.unusual_changes import fit_change_model, score_changes
from stageloom.queries import models, quality
from stageloom.queries.shop import KEY
from tests.awkward_data import write_tables
from tests.brute_force import domain
from tests.helpers import (
    VERSION_SCHEMA,
    assert_same_rows,
    data_dir,
    day,
    create_df,
    read_table,
    collect_dicts,
    collect_sorted_tuples,
    version,
)

CUTOFF = datetime(2024, 5, 1, tzinfo=UTC)


@pytest.fixture(params=["shop_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_estimates_are_within_five_percent(spark, folder):
    exports = read_table(folder, "customer_exports")
    estimates = collect_dicts(quality.approx_distinct_profile(spark, folder))
    assert len(estimates) == 4 * len({record["file_stem"] for record in exports})
    for row in estimates:
        column, stem = row["column_name"], row["file_stem"]
        file_values = {
            record[column] for record in exports if record["file_stem"] == stem
        }
        cumulative_values = {
            record[column] for record in exports if record["file_stem"] <= stem
        }
        assert row["distinct_in_file"] == pytest.approx(
            len(file_values - {None}), rel=0.05, abs=2
        )
        assert row["distinct_so_far"] == pytest.approx(
            len(cumulative_values - {None}), rel=0.05, abs=2
        )


def test_distinct_counts_update_incrementally_from_stored_hll_sketches(
    spark, workspace
):
    def create_file_df(name: str, start: int, end: int):
        return spark.range(start, end).withColumn("file", F.lit(name))

    sketch_table = workspace.table("summaries")
    for file_df in (
        create_file_df("a", 0, 30),
        create_file_df("b", 20, 50),
        create_file_df("b", 20, 50),
    ):
        sketches.store_hll_sketches(sketch_table, file_df, "file", ["id"])
    estimates_df = sketches.estimate_distinct_counts(sketch_table.read(), "file")
    assert collect_sorted_tuples(estimates_df) == [
        ("a", "id", 30, 30),
        ("b", "id", 30, 50),
    ]


def test_quantile_estimates_are_observed_values_within_rank_tolerance(spark, folder):
    groups = defaultdict(list)
    for record in read_table(folder, "customer_exports"):
        if record["c_acctbal"] is not None and math.isfinite(record["c_acctbal"]):
            groups[record["file_stem"], record["c_mktsegment"]].append(
                record["c_acctbal"]
            )
    estimates = collect_dicts(quality.approx_balance_quantiles(spark, folder))
    assert len(estimates) == len(groups)
    for row in estimates:
        values = sorted(groups[row["file_stem"], row["c_mktsegment"]])
        assert row["n_values"] == len(values)
        tolerance = 0.005 * len(values) + 1
        for percentile in (1, 25, 50, 75, 99):
            estimate = row[f"p{percentile:02d}"]
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= percentile / 100 * len(values)
                <= max_rank + tolerance
            )


def test_reports_all_hot_keys_and_no_rare_keys(spark, folder):
    exports = read_table(folder, "customer_exports")
    counts = Counter()
    for record in exports:
        record["c_email_domain"] = domain(record["c_email_address"])
        for column in (KEY, "c_current_addr_sk", "c_email_domain"):
            if record[column] not in (None, ""):
                counts[column, str(record[column])] += 1
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(quality.approx_hot_keys(spark, folder))
    }
    assert {value for value, n in counts.items() if n >= 0.005 * len(exports)} <= set(
        estimates
    )
    for value, estimate in estimates.items():
        assert counts[value] >= 0.0025 * len(exports)
        assert abs(estimate - counts[value]) <= 0.0025 * len(exports)


def test_bloom_filter_has_no_false_negatives(spark, folder):
    known_keys = {row[KEY] for row in read_table(folder, "customer_history")}
    pending_counts = Counter(row[KEY] for row in read_table(folder, "customer_batches"))
    del pending_counts[None]
    results = collect_sorted_tuples(quality.approx_new_key_screen(spark, folder))
    assert {key: n_rows for key, n_rows, _ in results} == pending_counts
    assert all(maybe_known for key, _, maybe_known in results if key in known_keys)
    false_positive_flags = [
        maybe_known for key, _, maybe_known in results if key not in known_keys
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 3


def test_bloom_filter_has_low_false_positive_rate(spark, workspace):
    bloom_filter = sketches.store_bloom_filter(
        workspace.table("known"), spark.range(100_000), "id"
    )
    probed_df = sketches.probe_bloom_filter(
        spark.range(100_000, 200_000), "id", bloom_filter
    )
    assert probed_df.filter("maybe_known").count() < 1000


def test_change_predictions_meet_minimum_auc(spark, shop_dir):
    history = read_table(shop_dir, "customer_history")
    horizon_end = CUTOFF + timedelta(days=61)
    changed_keys = {
        row[KEY] for row in history if CUTOFF <= row["etl_datetime"] < horizon_end
    }
    probabilities = dict(
        collect_sorted_tuples(
            models.predict_customer_change(spark, shop_dir), KEY, "change_probability"
        )
    )
    positives = [score for key, score in probabilities.items() if key in changed_keys]
    negatives = sorted(
        score for key, score in probabilities.items() if key not in changed_keys
    )
    assert min(len(positives), len(negatives)) >= 200
    u_statistic = (
        sum(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    assert u_statistic / (len(positives) * len(negatives)) >= 0.65


def test_predictions_ignore_post_cutoff_rows_and_flags(spark, folder, tmp_path):
    pre_cutoff_rows = [
        row | {"is_current": "Y", "deactivated_date": None}
        for row in read_table(folder, "customer_history")
        if row["etl_datetime"] < CUTOFF and row[KEY] is not None
    ]
    write_tables(tmp_path, {"customer_history": pre_cutoff_rows})
    predictions = collect_dicts(models.predict_customer_change(spark, folder))
    assert_same_rows(
        predictions, collect_dicts(models.predict_customer_change(spark, str(tmp_path)))
    )
    assert {row[KEY]: row["n_versions"] for row in predictions} == Counter(
        row[KEY] for row in pre_cutoff_rows
    )
    assert all(0 <= row["change_probability"] <= 1 for row in predictions)


def test_every_pending_row_gets_one_finite_score(spark, folder):
    scores = collect_sorted_tuples(
        models.score_unusual_changes(spark, folder), "row_id", "score"
    )
    pending_ids = sorted(
        row["row_id"] for row in read_table(folder, "customer_batches")
    )
    assert [row_id for row_id, _ in scores] == pending_ids
    assert all(0 <= score < math.inf for _, score in scores)


def test_flags_unit_errors_in_held_out_changes(spark):
    def build_rows(source: int, amounts: dict[int, int | None]) -> list[dict]:
        return [
            version(f"k{key}", f"f{source}", amount, "same")
            | {"row_id": 1000 * source + key, "etl_datetime": day(source)}
            for key, amount in amounts.items()
        ]

    schema = f"row_id bigint, {VERSION_SCHEMA}"
    history_rows = [
        row
        for n in (1, 2, 3)
        for row in build_rows(n, {key: 500 + key + n for key in range(200)})
    ]
    pending_rows = build_rows(
        4, {key: 520 + key for key in range(201)} | {7: 52_700, 9: None}
    )
    history_df = create_df(spark, history_rows, schema)
    batches_df = create_df(spark, pending_rows, schema)
    scored_df = score_changes(
        batches_df, history_df, "k", fit_change_model(history_df, "k")
    )
    anomalies = collect_sorted_tuples(
        scored_df.filter("is_unusual"), "k", "column_name", "change_kind"
    )
    assert anomalies == [("k7", "a", "times 1e2"), ("k9", "a", "cleared")]


def test_flags_every_unusual_row_with_one_alarm_per_key(spark):
    def build_rows(source: int, amounts: list[tuple[int, int]]) -> list[dict]:
        return [
            version(f"k{key}", f"f{source}", amount, "same")
            | {"row_id": 1000 * source + index, "etl_datetime": day(source)}
            for index, (key, amount) in enumerate(amounts)
        ]

    schema = f"row_id bigint, {VERSION_SCHEMA}"
    history_rows = [
        row
        for n in (1, 2, 3)
        for row in build_rows(n, [(key, 500 + n) for key in range(200)])
    ]
    same_key_amounts = [(0, 50_300)] * 3 + [(0, 502)]
    pending_rows = build_rows(
        4,
        same_key_amounts
        + [(key, amount) for key in range(1, 21) for amount in (50_300, 502)],
    )
    history_df = create_df(spark, history_rows, schema)
    batches_df = create_df(spark, pending_rows, schema)
    scored_rows = collect_dicts(
        score_changes(batches_df, history_df, "k", fit_change_model(history_df, "k"))
    )
    excess_by_id = {
        row["row_id"]: row["batch_excess"] for row in scored_rows if row["is_unusual"]
    }
    alarm_ids = {row["row_id"] for row in scored_rows if row["is_alarm"]}
    assert len(scored_rows) == len(pending_rows) and alarm_ids == {
        4002,
        *range(4004, 4044, 2),
    }
    # The batch has 21 keys, and the history gives an unseen change a probability of 1/402.
    expected_excess = (3 / 4 + 20 / 2) / (21 / 402)
    assert excess_by_id == pytest.approx(
        dict.fromkeys({4000, 4001, *alarm_ids}, expected_excess)
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_flags_balances_in_cents_with_few_false_positives(spark, scale):
    folder = data_dir(scale)
    history = read_table(folder, "customer_history")
    history.sort(key=lambda row: (row["etl_datetime"], row["row_id"]))
    latest_balances = {
        row[KEY]: row["c_acctbal"] for row in history if row[KEY] is not None
    }
    unit_error_ids = {
        row["row_id"]
        for row in read_table(folder, "customer_batches")
        if latest_balances.get(row[KEY])
        and abs((row["c_acctbal"] or 0) - 100 * latest_balances[row[KEY]]) <= 50
    }
    rows = collect_dicts(models.score_unusual_changes(spark, folder))
    flagged = {row["row_id"]: row for row in rows if row["is_unusual"]}
    assert len(unit_error_ids & flagged.keys()) >= 0.8 * len(unit_error_ids) > 0
    assert len(flagged.keys() - unit_error_ids) <= 0.01 * len(rows)
