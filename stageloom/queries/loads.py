"""Queries that merge pending batches into the customer history or rebuild it from exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageloom.columns import ROW_ID
from stageloom.functions.text import natural_order
from stageloom.operators.history import comparison, rebuild, snapshots
from stageloom.operators.history.classic import close_superseded
from stageloom.operators.history.maintenance import reconcile
from stageloom.operators.history.policies import ColumnPolicies
from stageloom.operators.history.timeline import get_current_versions
from stageloom.plans.merge import (
    merge_classic,
    merge_guarded,
    merge_with_policies,
    get_staging_times,
)
from stageloom.plans.recovery import LoadLedger, resume_load
from stageloom.queries.shop import (
    CUSTOMER_COLUMNS,
    CUSTOMER_JOB,
    EXPORTED_TYPES,
    HISTORY_COLUMNS,
    KEY,
    RUN_TIME,
    ShopDataset,
)
from stageloom.sources.small import collect_distinct_values

CUSTOMER_POLICIES = {
    "c_acctbal": "volatile",
    "c_comment": "volatile",
    "c_birth_year": "corrected",
    "c_birth_country": "corrected",
}


def scd2_load_one_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily incremental load: merge the latest batch into the history in classic mode."""
    shop = ShopDataset(spark, data_dir)
    batches = shop.read("customer_batches")
    load_times = dict.fromkeys(
        collect_distinct_values(batches, "created_by")[-1:], RUN_TIME
    )
    return (
        merge_classic(shop.target(), batches, KEY, load_times)
        .read()
        .select(*HISTORY_COLUMNS)
    )


def scd2_fold_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all pending batches into the history in classic mode, ordered by batch name."""
    shop = ShopDataset(spark, data_dir)
    batches = shop.read("customer_batches")
    history = merge_classic(shop.target(), batches, KEY, get_staging_times(batches))
    return history.read().select(*HISTORY_COLUMNS)


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back an interrupted load, load each unfinished batch and return the history."""
    shop = ShopDataset(spark, data_dir)
    history = shop.target()
    ledger = LoadLedger(shop.stored("load_ledger"), CUSTOMER_JOB.target)
    resume_load(history, ledger, shop.read("customer_batches"), KEY, RUN_TIME)
    return history.read().select(*HISTORY_COLUMNS)


def close_superseded_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close superseded versions to complete a classic load interrupted after its inserts."""
    shop = ShopDataset(spark, data_dir)
    closed = close_superseded(shop.read("customer_history"), KEY, RUN_TIME)
    columns = (ROW_ID, KEY, "created_by", "is_current", "deactivated_date", "was_hit")
    return shop.rewrite_target(closed, "was_hit").select(*columns)


def scd2_merge_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all pending batches in guarded mode, quarantining rows with null keys."""
    shop = ShopDataset(spark, data_dir)
    batches = shop.read("customer_batches")
    shop.workspace.quarantine("batches").replace(batches.filter(F.col(KEY).isNull()))
    return merge_guarded(shop.target(), batches, KEY).read().select(*HISTORY_COLUMNS)


def scd2_merge_natural_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the guarded merge with batch names in natural sort order (``_10`` after ``_9``)."""
    shop = ShopDataset(spark, data_dir)
    history = merge_guarded(
        shop.target(), shop.read("customer_batches"), KEY, order=natural_order
    )
    return history.read().select(*HISTORY_COLUMNS)


def merge_with_column_policies(
    spark: SparkSession, data_dir: str, policies: Mapping[str, str] = CUSTOMER_POLICIES
) -> DataFrame:
    """Merge all pending batches, creating a new version only when a tracked column changes.

    Volatile columns are updated in the latest version, and corrected columns in all versions.
    """
    shop = ShopDataset(spark, data_dir)
    batches = shop.read("customer_batches")
    column_policies = ColumnPolicies.from_mapping(policies)
    return (
        merge_with_policies(shop.target(), batches, KEY, column_policies)
        .read()
        .select(*HISTORY_COLUMNS)
    )


def compare_load_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose current version differs between the classic and guarded merges.

    This shows the impact of migrating from classic to guarded mode. ``outcome`` is
    'only_guarded' if the classic merge leaves the customer without a current version,
    'only_classic' for the reverse, and 'differs' if the values in ``differing_columns`` differ.
    """
    shop = ShopDataset(spark, data_dir)
    batches = shop.read("customer_batches")
    classic = merge_classic(shop.target(), batches, KEY, get_staging_times(batches))
    guarded = merge_guarded(shop.stored("customer_history"), batches, KEY)
    classic_df, guarded_df = (
        get_current_versions(table.read(), KEY).select(*CUSTOMER_COLUMNS)
        for table in (classic, guarded)
    )
    return reconcile(classic_df, guarded_df, KEY, sides=("classic", "guarded")).filter(
        F.col("outcome") != "equal"
    )


def preview_batch_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge, classifying each pending row as new, changed, unchanged or stale."""
    shop = ShopDataset(spark, data_dir)
    actions = comparison.preview_actions(
        shop.read("customer_batches"), shop.read("customer_history"), KEY
    )
    return actions.select(ROW_ID, "created_by", KEY, "action", "n_differing")


def missed_null_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes to or from null that a classic load would not detect."""
    shop = ShopDataset(spark, data_dir)
    missed_changes = comparison.find_missed_null_changes(
        shop.read("customer_batches"), shop.read("customer_history"), KEY
    )
    return missed_changes.select(
        "batch_row_id", "history_row_id", "column_name", KEY, "direction", "known_value"
    )


def scd2_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full SCD2 history from all exports at once rather than incrementally."""
    shop = ShopDataset(spark, data_dir)
    versions = rebuild.backfill(shop.staged_exports().drop("received_at"), KEY)
    columns = (*CUSTOMER_COLUMNS, "version_no", "created_by", "closed_by", "is_current")
    return shop.write("history", versions.select(*columns))


def scd2_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD2 history from full exports, treating missing keys as deletes.

    A delete closes the current version. If the key reappears, it gets a new version.
    """
    shop = ShopDataset(spark, data_dir)
    versions = rebuild.backfill_with_deletes(
        shop.staged_exports().drop("received_at"), KEY
    )
    columns = (*CUSTOMER_COLUMNS, "created_by", "closed_by", "end_reason", "is_current")
    return shop.write("history", versions.select(*columns))


def scd2_splice_late_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history, applying late and corrected batches in order rather than dropping them."""
    shop = ShopDataset(spark, data_dir)
    versions = rebuild.merge_late_batches(
        shop.read("customer_history"), shop.read("customer_batches"), KEY
    )
    columns = (
        *CUSTOMER_COLUMNS,
        "version_no",
        "etl_datetime",
        "created_by",
        "closed_by",
        "is_current",
    )
    return shop.write("history", versions.select(*columns))


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write inserts, updates and deletes between successive full exports, partitioned by export."""
    shop = ShopDataset(spark, data_dir)
    attributes = [name for name in EXPORTED_TYPES if name != KEY]
    feed = rebuild.build_change_feed(
        shop.read("customer_exports"), KEY, "file_stem", attributes
    )
    columns = (
        "file_stem",
        KEY,
        "change_type",
        "changed_columns",
        "before_row_id",
        "after_row_id",
    )
    return shop.write("changes", feed.select(*columns), by="file_stem")


def upsert_current_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending batches into the current versions, keeping one row per customer (SCD1)."""
    shop = ShopDataset(spark, data_dir)
    columns = (*CUSTOMER_COLUMNS, "etl_datetime", "created_by")
    current = shop.workspace.table("current")
    current.replace(
        get_current_versions(shop.read("customer_history"), KEY).select(*columns)
    )
    batches = shop.read("customer_batches").select(ROW_ID, *columns)
    return current.replace(snapshots.upsert(current.read(), batches, KEY)).read()


def write_dimension_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a full customer dimension snapshot per batch, overwriting that batch's partition."""
    shop = ShopDataset(spark, data_dir)
    columns = (ROW_ID, *CUSTOMER_COLUMNS, "created_by")
    history = shop.read("customer_history").select(*columns)
    batches = shop.read("customer_batches").select(*columns)
    batch_snapshots = snapshots.build_batch_snapshots(history, batches, KEY).select(
        "snapshot_name", *columns[1:]
    )
    table = shop.workspace.table("snapshots")
    return table.replace_partitions(batch_snapshots, F.col("snapshot_name")).read()
