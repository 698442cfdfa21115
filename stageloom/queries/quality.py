"""Exact and approximate data quality metrics for exports and pending batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageloom.columns import ROW_ID
from stageloom.functions.text import email_domain, is_email, is_missing, is_too_long
from stageloom.operators import gate, profiling, sketches
from stageloom.operators.checks import (
    CHECK_DUPLICATE,
    CHECK_NULL,
    Check,
    Expectation,
    run_checks,
    run_expectations,
)
from stageloom.operators.staging import stage_by_arrival
from stageloom.operators.transformations import REMOVE_DUPLICATES, Step, apply_steps
from stageloom.queries.shop import (
    ANONYMIZE,
    EXPORTED_TYPES,
    KEY,
    PERSONAL_COLUMNS,
    ShopDataset,
)
from stageloom.sources.quarantine import Destination, append_with_quarantine

_EXPECTATIONS = (
    Expectation("id_filled", KEY, lambda value: ~is_missing(value), checks_nulls=True),
    Expectation("id_form", KEY, lambda value: value.rlike(r"\AC[0-9]{12}\z")),
    Expectation(
        "email_form",
        "c_email_address",
        lambda value: is_email(value) & ~value.contains(" "),
    ),
    Expectation(
        "birth_year_range", "c_birth_year", lambda value: value.between(1900, 2024)
    ),
    Expectation(
        "flag_values", "c_preferred_cust_flag", lambda value: value.isin("Y", "N")
    ),
    Expectation("comment_length", "c_comment", lambda value: ~is_too_long(value)),
)


def stage_customer_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the exports with target types and audit columns, partitioned by source file."""
    shop = ShopDataset(spark, data_dir)
    records = apply_steps(shop.read("customer_exports"), ANONYMIZE, scope=["file_stem"])
    return shop.write(
        "staged", stage_by_arrival(records, "file_stem", "received_at"), by="created_by"
    )


def rounding_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rounding error per export from storing balances as integers in the target."""
    exports = ShopDataset(spark, data_dir).read("customer_exports")
    return profiling.compute_rounding_loss(exports, "file_stem", "c_acctbal")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run null-key and duplicate checks on each export, before and after transformation."""
    raw = (
        ShopDataset(spark, data_dir)
        .read("customer_exports")
        .select("file_stem", *EXPORTED_TYPES)
    )
    transformed = apply_steps(
        raw, (*ANONYMIZE, Step(REMOVE_DUPLICATES)), scope=["file_stem"]
    )
    checks = (Check(CHECK_NULL, KEY), Check(CHECK_DUPLICATE))
    before = run_checks(raw, checks, "file_stem").withColumn("stage", F.lit("raw"))
    after = run_checks(transformed, checks, "file_stem", distinct=True)
    results = before.union(after.withColumn("stage", F.lit("transformed")))
    return results.select(
        "file_stem", "stage", "check_name", "n_rows", "n_bad", "passed"
    )


def expectation_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each export for completeness, uniqueness, format, range, allowed values and length."""
    exports = ShopDataset(spark, data_dir).read("customer_exports")
    return run_expectations(
        exports, _EXPECTATIONS, "file_stem", unique=("id_unique", KEY)
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid export records, quarantine the rest and return each record's verdict."""
    shop = ShopDataset(spark, data_dir)
    non_pii_columns = [name for name in EXPORTED_TYPES if name not in PERSONAL_COLUMNS]
    target_row = F.struct(
        *non_pii_columns, email_domain("c_email_address").alias("c_email_domain")
    )
    records = gate.validate_records(
        shop.read("customer_exports"),
        KEY,
        "file_stem",
        list(EXPORTED_TYPES),
        target_row,
    )
    accepted = shop.workspace.table("accepted")
    quarantine = shop.workspace.quarantine("exports")
    append_with_quarantine(
        records,
        F.col("verdict") != gate.ACCEPTED,
        good=Destination(accepted, records.columns),
        bad=Destination(quarantine, records.columns),
    )
    return (
        accepted.read()
        .union(quarantine.read())
        .select(ROW_ID, "file_stem", KEY, "verdict")
    )


def conflicting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within a batch, which can leave a customer with no current version."""
    shop = ShopDataset(spark, data_dir)
    return gate.find_duplicate_keys(
        shop.read("customer_batches"), shop.read("customer_history"), KEY
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, empty and distinct counts and min/max for each column of each export."""
    exports = ShopDataset(spark, data_dir).read("customer_exports")
    return profiling.profile_columns(exports, "file_stem", list(EXPORTED_TYPES))


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution drift of each categorical column between consecutive exports."""
    columns = (
        "c_salutation",
        "c_preferred_cust_flag",
        "c_birth_country",
        "c_mktsegment",
    )
    exports = ShopDataset(spark, data_dir).read("customer_exports")
    drift = profiling.compute_distribution_drift(exports, "file_stem", columns)
    return drift.withColumnRenamed("previous_file", "previous_stem")


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-export and cumulative distinct keys and addresses from stored HLL sketches."""
    shop = ShopDataset(spark, data_dir)
    columns = (KEY, "c_customer_sk", "c_current_addr_sk", "c_email_address")
    sketch_table = shop.workspace.table("distinct_sketches")
    sketches.store_hll_sketches(
        sketch_table, shop.read("customer_exports"), "file_stem", columns
    )
    return sketches.estimate_distinct_counts(sketch_table.read(), "file_stem")


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate balance quantiles per export and segment, for range checks and drift detection."""
    exports = ShopDataset(spark, data_dir).read("customer_exports")
    return sketches.estimate_quantiles(
        exports, ["file_stem", "c_mktsegment"], "c_acctbal", (1, 25, 50, 75, 99)
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find the heavy hitters among IDs, addresses and email domains across all export records."""
    columns = {
        KEY: F.col(KEY),
        "c_current_addr_sk": F.col("c_current_addr_sk"),
        "c_email_domain": email_domain("c_email_address"),
    }
    return sketches.find_frequent_values(
        ShopDataset(spark, data_dir).read("customer_exports"), columns, share
    )


def approx_new_key_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pending keys that are definitely new, using a stored Bloom filter of history keys."""
    shop = ShopDataset(spark, data_dir)
    history = shop.read("customer_history")
    batches = shop.read("customer_batches")
    bloom_filter = sketches.store_bloom_filter(
        shop.workspace.table("known_ids"), history, KEY
    )
    pending_keys = (
        batches.dropna(subset=KEY).groupBy(KEY).agg(F.count("*").alias("n_rows"))
    )
    return sketches.probe_bloom_filter(pending_keys, KEY, bloom_filter)
