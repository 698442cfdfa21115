"""Data quality checks and maintenance queries for the customer history table."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageloom.columns import ROW_ID
from stageloom.operators.history import maintenance, timeline
from stageloom.operators.latest import latest_per
from stageloom.plans.recovery import archive_versions
from stageloom.queries.shop import KEY, ShopDataset
from stageloom.sources.small import collect_distinct_values

_ARCHIVE_CUTOFF = datetime(2024, 5, 1, tzinfo=UTC)


def audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of the SCD Type 2 invariants for each customer."""
    return maintenance.audit(ShopDataset(spark, data_dir).read("customer_history"), KEY)


def load_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what each past load added to the history."""
    return timeline.compute_load_statistics(
        ShopDataset(spark, data_dir).read("customer_history"), KEY
    )


def orphan_address_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer versions that reference an address unknown at the time they were staged."""
    shop = ShopDataset(spark, data_dir)
    foreign_key = "c_current_addr_sk"
    orphans_df = maintenance.find_dangling_references(
        shop.read("customer_history"),
        foreign_key,
        shop.read("address_history"),
        "ca_address_sk",
    )
    return orphans_df.select(
        ROW_ID,
        KEY,
        foreign_key,
        "created_by",
        F.col("known_at").alias("address_known_at"),
        "problem",
    )


def reconcile_history_with_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the current versions and the latest full export."""
    shop = ShopDataset(spark, data_dir)
    exports_df = shop.staged_exports().drop("received_at")
    latest_df = exports_df.filter(
        F.col("created_by").isin(collect_distinct_values(exports_df, "created_by")[-1:])
    )
    current_df = timeline.get_current_versions(shop.read("customer_history"), KEY)
    snapshot_df = latest_per(timeline.drop_null_keys(latest_df, KEY), [KEY], [ROW_ID])
    return maintenance.reconcile(current_df, snapshot_df, KEY)


def repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the history: one version per source, one current version and gapless end dates."""
    history = ShopDataset(spark, data_dir).target()
    return history.replace(maintenance.repair(history.read(), KEY)).read()


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history by merging consecutive unchanged versions."""
    shop = ShopDataset(spark, data_dir)
    return shop.rewrite_target(
        maintenance.compact(shop.read("customer_history"), KEY), "n_merged"
    )


def rollback_loads(
    spark: SparkSession, data_dir: str, last_source: str = "customer_20240526"
) -> DataFrame:
    """Roll back all loads after ``last_source`` and reopen the versions they superseded."""
    history = ShopDataset(spark, data_dir).target()
    return history.replace(
        maintenance.roll_back(history.read(), KEY, last_source)
    ).read()


def archive_closed_versions(
    spark: SparkSession, data_dir: str, cutoff: datetime = _ARCHIVE_CUTOFF
) -> DataFrame:
    """Archive versions superseded before ``cutoff`` and return all versions with their location."""
    shop = ShopDataset(spark, data_dir)
    live = shop.target()
    archive = shop.workspace.table("archive")
    archive_versions(live, archive, KEY, cutoff)
    live_df = live.read().withColumn("stored_in", F.lit("live"))
    return live_df.unionByName(archive.read().withColumn("stored_in", F.lit("archive")))
