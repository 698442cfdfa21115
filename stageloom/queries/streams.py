"""Streaming jobs that run on the shop dataset.

Input is delivered in several increments. The stream stops after each one and restarts from its
checkpoint, simulating periodic runs by a scheduler.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stageloom.columns import FILE
from stageloom.functions.text import email_domain, is_missing, is_too_long
from stageloom.plans.schema import prepare_target
from stageloom.queries.shop import (
    CUSTOMER_COLUMNS,
    CUSTOMER_JOB,
    GUARDED_CUSTOMER_JOB,
    HISTORY_COLUMNS,
    KEY,
    RUN_TIME,
    WIDENED_TYPES,
    ShopDataset,
)
from stageloom.sources.landing import is_pending
from stageloom.sources.replay import StreamReplay
from stageloom.sources.small import collect_distinct_values
from stageloom.streaming import history, records
from stageloom.streaming.increments import Sink, process_available_input

N_INCREMENTS = 3


def stream_landing_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge customer landing files into the history in guarded mode as they arrive."""
    shop = ShopDataset(spark, data_dir)
    job = GUARDED_CUSTOMER_JOB
    workspace = shop.workspace
    replay = shop.hold_landing(job)
    shop.target(job.target)
    prepare_target(job, workspace)
    for paths in _split_into_increments(replay.paths):
        replay.deliver(paths)
        history.run_landing_stream(job, workspace, clock=lambda: RUN_TIME)
    return workspace.target(job.target).read().select(*WIDENED_TYPES)


def stream_load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged batches into the history in classic mode as they arrive."""
    shop = ShopDataset(spark, data_dir)
    batches = shop.read("customer_batches")
    target = shop.target()
    boundaries = [
        names[0]
        for names in _split_into_increments(
            collect_distinct_values(batches, "created_by")
        )
    ]
    increment = sum(
        (F.col("created_by") >= name).cast("int") for name in boundaries
    ) + F.lit(0)
    _replay_to_sink(shop, batches, increment, history.classic_load_sink(target, KEY))
    return target.read().select(*HISTORY_COLUMNS)


def stream_history_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a history from streamed exports; late-arriving records correct earlier versions."""
    shop = ShopDataset(spark, data_dir)
    exports = shop.staged_exports()
    versions = shop.workspace.table("history")
    sink = history.out_of_order_sink(versions, shop.workspace.table("records"), KEY)
    _replay_to_sink(
        shop, exports, _arrival_bucket(exports), sink, unused=["received_at"]
    )
    return versions.read().select(
        *CUSTOMER_COLUMNS, "created_by", "closed_by", "is_current"
    )


def stream_current_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each customer's latest export record; late arrivals do not overwrite newer data."""
    shop = ShopDataset(spark, data_dir)
    exports = shop.staged_exports()
    current = shop.workspace.table("current")
    sink = history.current_rows_sink(current, KEY, "received_at")
    _replay_to_sink(shop, exports, _arrival_bucket(exports), sink)
    return current.read().select(
        *CUSTOMER_COLUMNS, "created_by", "n_records", "first_seen_at", "last_seen_at"
    )


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage customer lines as they arrive, removing PII and deduplicating across micro-batches."""
    shop = ShopDataset(spark, data_dir)
    staged = shop.workspace.table("staged")
    lines = shop.lines().filter(is_pending(F.col(FILE), F.lit(CUSTOMER_JOB.source)))
    sink = records.staging_sink(
        CUSTOMER_JOB, staged, shop.workspace.quarantine(CUSTOMER_JOB.name)
    )
    _replay_to_sink(shop, lines, F.pmod(F.hash("line_id"), N_INCREMENTS), sink)
    return staged.read().select(
        "file_path", *CUSTOMER_COLUMNS, "c_loyalty_tier", "created_by"
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update data quality counts per export and hour as records arrive."""
    shop = ShopDataset(spark, data_dir)
    exports = shop.read("customer_exports").select(
        "file_stem", "received_at", KEY, "c_email_address", "c_comment"
    )
    conditions = {
        "n_null_ids": is_missing(KEY),
        "n_no_domain": is_missing(email_domain("c_email_address")),
        "n_too_long": is_too_long("c_comment"),
    }
    counts = shop.workspace.table("hourly_quality")
    sink = records.hourly_counts_sink(counts, "file_stem", "received_at", conditions)
    _replay_to_sink(shop, exports, _arrival_bucket(exports), sink)
    return counts.read()


def stream_enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed orders and enrich them with the customer version valid at order time."""
    shop = ShopDataset(spark, data_dir)
    orders = shop.read("web_orders")
    enriched = shop.workspace.table("orders")
    columns = ("c_mktsegment", "c_email_domain", "created_by")
    sink = records.enrichment_sink(
        enriched, shop.read("customer_history"), KEY, "ordered_at", "order_id", columns
    )
    _replay_to_sink(shop, orders, _arrival_bucket(orders), sink, unused=["received_at"])
    return enriched.read()


def _replay_to_sink(
    shop: ShopDataset,
    df: DataFrame,
    increment: Column,
    sink: Sink,
    unused: Sequence[str] = (),
) -> None:
    for stream in StreamReplay(df, increment).arrivals():
        process_available_input(
            stream.drop(*unused), sink, shop.workspace.checkpoint("stream")
        )


def _arrival_bucket(df: DataFrame) -> Column:
    """Return a column that bins ``received_at`` into ``N_INCREMENTS`` equal-width buckets."""
    arrival = F.unix_seconds("received_at")
    start, end = df.agg(F.min(arrival), F.max(arrival)).collect()[0]
    return F.width_bucket(
        arrival, F.lit(start or 0), F.lit((end or 0) + 1), F.lit(N_INCREMENTS)
    )


def _split_into_increments(names: list[str]) -> list[list[str]]:
    chunk_size = -(-len(names) // N_INCREMENTS)
    return [
        names[start : start + chunk_size]
        for start in range(0, len(names), chunk_size or 1)
    ]
