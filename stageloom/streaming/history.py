"""Streaming sinks that maintain history and current-state tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import functions as F

from stageloom.columns import FILE, ROW_ID
from stageloom.operators.history.rebuild import backfill
from stageloom.operators.history.timeline import drop_null_keys
from stageloom.operators.latest import latest_per, latest_with_aggregates
from stageloom.operators.skew import build_key_set
from stageloom.plans.guarded import load_files, merge_lines
from stageloom.plans.job import Job
from stageloom.plans.merge import (
    get_loaded_sources,
    merge_classic,
    replace_keys,
    get_staging_times,
)
from stageloom.plans.runner import now
from stageloom.plans.schema import prepare_target
from stageloom.plans.workspace import Workspace
from stageloom.sources.landing import with_position
from stageloom.sources.table import Table
from stageloom.streaming.increments import MicroBatch, Sink, process_available_input


def run_landing_stream(
    job: Job, workspace: Workspace, clock: Callable[[], datetime] = now
) -> None:
    """Run a guarded job as a stream over all files landed since its last run, then stop."""
    landing = workspace.landing(job)
    sink = guarded_job_sink(job, workspace, clock)
    process_available_input(landing.stream(), sink, workspace.checkpoint(job.name))
    # Files ignored by the file source never trigger a micro-batch, so load them separately.
    ignored_files = landing.pending_unseen(
        get_loaded_sources(workspace.target(job.target))
    )
    load_files(job, workspace, ignored_files, clock())


def guarded_job_sink(
    job: Job, workspace: Workspace, clock: Callable[[], datetime] = now
) -> Sink:
    """Return a sink that runs a guarded job on its landing stream. Files must land atomically.

    Progress markers are shared with the batch job, so either can resume where the other stopped.
    Spark's file source skips names that start with ``_``. These files are included in the next
    micro-batch, and unreadable ones are reported by ``run_landing_stream``.
    """
    prepare_target(job, workspace)
    workspace.register(job.target)
    landing = workspace.landing(job)

    def merge_batch(batch: MicroBatch) -> None:
        lines_df = with_position(batch.rows)
        ignored_files = landing.pending_unseen(
            get_loaded_sources(workspace.target(job.target))
        )
        if paths := list(filter(landing.is_readable, ignored_files)):
            lines_df = lines_df.filter(~F.col(FILE).isin(paths)).union(
                landing.read(paths)
            )
        merge_lines(job, workspace, lines_df, clock())

    return merge_batch


def classic_load_sink(target: Table, key: str) -> Sink:
    """Return a sink that loads staged batches in name order using the classic merge rules.

    A staged batch must not be split across micro-batches.
    """

    def merge_batch(batch: MicroBatch) -> None:
        if not batch.is_in(target) and (staging_times := get_staging_times(batch.rows)):
            merge_classic(target, batch.rows, key, staging_times, notes=batch.notes)

    return merge_batch


def out_of_order_sink(history: Table, records: Table, key: str) -> Sink:
    """Return a sink that maintains a correct history when staged rows arrive out of order.

    A late row can split or invalidate a version, which cannot be determined from the history
    alone. The latest row per key and source is therefore stored in ``records`` and used to rebuild
    the keys affected by each micro-batch. Versions of other keys are not shuffled or rewritten.
    """

    def merge_batch(batch: MicroBatch) -> None:
        is_initial_load = not (records.exists or history.exists)
        if not batch.is_in(records):
            latest_df = latest_per(
                drop_null_keys(batch.rows, key), [key, "created_by"], [ROW_ID]
            )
            records.append(latest_df, notes=batch.notes)
            records.tidy()
        if is_initial_load:
            # All records come from this micro-batch, so there is no need to filter by key.
            history.replace(backfill(records.read(), key), notes=batch.notes)
        elif not batch.is_in(history):
            # No key has more versions than records, so one skew sample covers both tables.
            records_df = records.read()
            affected_keys = build_key_set(key, batch.rows).sampled_on(
                records_df, [ROW_ID]
            )
            versions_df = backfill(
                affected_keys.within(records_df), key, hot=affected_keys.hot
            )
            replace_keys(history, affected_keys, versions_df, batch.notes)

    return merge_batch


def current_rows_sink(target: Table, key: str, arrival_column: str) -> Sink:
    """Return a sink that upserts the latest staged row for each key.

    Each row also tracks ``n_records``, ``first_seen_at`` and ``last_seen_at``. Rows are ordered by
    ``created_by``, then ``row_id``, so a late row never overwrites a newer one. Each micro-batch
    is merged only with the stored rows for its own keys.
    """
    metrics = {"n_records": F.sum, "first_seen_at": F.min, "last_seen_at": F.max}

    def upsert_batch(batch: MicroBatch) -> None:
        if batch.is_in(target):
            return
        initial_values = (
            F.lit(1).cast("bigint"),
            F.col(arrival_column),
            F.col(arrival_column),
        )
        df = (
            drop_null_keys(batch.rows, key)
            .withColumns(dict(zip(metrics, initial_values)))
            .drop(arrival_column)
        )
        affected_keys = build_key_set(key, batch.rows)
        if target.exists:
            df = df.unionByName(target.read(narrow=affected_keys.within))
        agg_exprs = (
            agg_func(name).alias(f"__{name}") for name, agg_func in metrics.items()
        )
        latest_df = latest_with_aggregates(
            df, key, ["created_by", ROW_ID], *agg_exprs
        ).drop(*metrics)
        rename_map = {f"__{name}": name for name in metrics}
        replace_keys(
            target, affected_keys, latest_df.withColumnsRenamed(rename_map), batch.notes
        )

    return upsert_batch
