"""Merge batches into a table. Each merge writes its data and notes in a single commit.

A merge shuffles only the affected keys. A small key set, typical of an incremental load, is
broadcast to filter the table scan; a backlog with many keys is joined instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageloom.columns import LOAD_NO, POSITION, ROW_ID
from stageloom.operators.history.classic import load_batches
from stageloom.operators.history.classic_pass import LIVE, SETTLED, STANDING, TIED
from stageloom.operators.history.guarded import apply_versions, is_current, new_versions
from stageloom.operators.history.policies import (
    ColumnPolicies,
    apply_changes,
    compute_policy_changes,
)
from stageloom.operators.skew import KeySet, build_key_set
from stageloom.session import ScratchSpace
from stageloom.sources.register import Registry
from stageloom.sources.small import collect_small, collect_distinct_values
from stageloom.sources.storage import Storage, literal_path
from stageloom.sources.table import PARTITION, PATCH, Notes, Table, added_fields

# Commit note keys for a target's loaded files or batches and its next available row id.
_LOADED, _ROW_IDS = "loaded", "row_ids"

# History table partitions used by guarded merges.
CURRENT, CLOSED = "current", "closed"

# A table is rewritten once its patch exceeds both this size and this fraction of the table size.
_SMALL_PATCH_BYTES, _MAX_PATCH_SHARE = 2**18, 0.2

# Filtering by over a thousand keys is only worthwhile if the table has this many bytes per key.
_ALWAYS_PICKED_KEYS = 1000
_BYTES_PER_PICKED_KEY = 1024

_IS_CONTEXT = "__is_context"
_EPOCH = datetime.fromtimestamp(0, UTC)


def _get_load_registry(target: Table) -> Registry:
    return Registry(
        Storage(target.spark), f"{target.path}/_loaded", target.notes.get(_LOADED)
    )


def get_loaded_sources(target: Table) -> dict[str, Any]:
    """Return the files or batches loaded into the target, mapped to their load metadata."""
    return _get_load_registry(target).entries()


def build_loaded_note(
    target: Table, names: Sequence[str], metadata: Any = None
) -> dict[str, Any]:
    """Build the commit note that adds ``names`` to the target's loaded sources."""
    return {_LOADED: _get_load_registry(target).updated(dict.fromkeys(names, metadata))}


def get_staging_times(batches: DataFrame) -> dict[str, datetime]:
    """Return the latest ``etl_datetime`` of each batch, sorted bytewise by ``created_by``."""
    times = batches.groupBy("created_by").agg(F.unix_micros(F.max("etl_datetime")))
    return {
        name: _EPOCH + timedelta(microseconds=us)
        for name, us in sorted(collect_small(times))
    }


def merge_classic(
    target: Table,
    batches: DataFrame,
    key: str,
    load_times: dict[str, datetime],
    *,
    batch: str = "created_by",
    history: DataFrame | None = None,
    notes: Notes | None = None,
) -> Table:
    """Merge the batches in ``load_times`` using the classic rules, in order and at the given times.

    ``batch`` is the batch name column. ``history``, if given, replaces the stored rows as the
    initial state.

    The rules apply to every key on every load, so versions are partitioned by status. A load
    processes the keys in its batches and those left unsettled by the previous load; the rest pass
    through without a shuffle. Settled versions, the bulk of a long history, only ever get a new
    deactivation date. It is stored once in the commit, so those versions are not rewritten.
    """
    names = list(load_times)
    times = list(load_times.values())
    load_no = F.array_position(F.lit(names).cast("array<string>"), F.col(batch)).cast(
        "int"
    )
    pending = (
        batches.filter(F.col(batch).isin(names))
        .withColumn(LOAD_NO, load_no)
        .drop(ROW_ID)
    )
    added_fields(target.schema, pending.schema)
    unaffected_dfs, retained_partitions = [], []
    if history is None and times and {LIVE, TIED, SETTLED} & set(target.partitions):
        sources = (
            names
            if batch == "created_by"
            else collect_distinct_values(pending, "created_by")
        )
        (history, unaffected_dfs), retained_partitions = _split_affected_versions(
            target, pending, key, sources
        ), [SETTLED]
    elif history is None:
        history = target.read()

    deactivation_override = {}
    if times:
        micros = (times[-1].astimezone(UTC) - _EPOCH) // timedelta(microseconds=1)
        deactivation_override = {"deactivated_date": f"timestamp_micros({micros})"}
    with ScratchSpace() as scratch:
        merged = load_batches(history, pending, key, times, scratch)
        if retained_partitions:
            merged = merged.filter(F.col(_IS_CONTEXT).isNull()).drop(_IS_CONTEXT)
        for df in unaffected_dfs:
            merged = merged.unionByName(df, allowMissingColumns=True)
        written_partitions = {}
        if ROW_ID in target.types:
            # Only the new versions are written a second time, with their ids.
            positioned = _assign_positions(merged)
            written_partitions = target.store(
                positioned, F.when(F.col(ROW_ID).isNotNull(), F.col(STANDING))
            )
            temp_paths = written_partitions.pop("", [])
            for path in temp_paths:
                scratch.callback(Storage(target.spark).remove_own, path)
            new_rows = target.spark.read.schema(positioned.schema).parquet(
                *map(literal_path, temp_paths)
            )
            merged, notes = _assign_row_ids(target, new_rows, notes, F.col(LOAD_NO))
        merged = merged.drop(LOAD_NO).withColumnRenamed(STANDING, PARTITION)
        constants = {SETTLED: deactivation_override, TIED: deactivation_override}
        target.replace(
            merged,
            F.col(PARTITION),
            notes,
            retained_partitions,
            constants,
            written_partitions,
        )
    target.tidy(SETTLED)
    return target


def _split_affected_versions(
    target: Table, pending: DataFrame, key: str, sources: Sequence[str]
) -> tuple[DataFrame, list[DataFrame]]:
    """Split versions into those needed to load ``sources`` and those that pass through."""
    unsettled = target.read(set(target.partitions) - {LIVE, TIED, SETTLED})
    keys = build_key_set(key, pending, unsettled)
    live_or_tied = target.read([LIVE, TIED])
    # A settled version is only relevant if its source is reloaded, and stays settled even then.
    context = target.read([SETTLED]).filter(F.col("created_by").isin(list(sources)))
    candidates = live_or_tied.unionByName(
        context.withColumn(_IS_CONTEXT, F.lit(True)), True
    )
    if not _should_filter_by_keys(keys, target):
        return candidates.unionByName(unsettled, True), []
    unaffected_dfs = [
        keys.outside(target.read([status])).withColumn(STANDING, F.lit(status))
        for status in (LIVE, TIED)
        if status in target.partitions
    ]
    return keys.within(candidates).unionByName(unsettled, True), unaffected_dfs


def _should_filter_by_keys(keys: KeySet, target: Table) -> bool:
    """Return whether the key set is small enough to broadcast and selective enough to filter by."""
    if not keys.are_few or keys.n_seen <= _ALWAYS_PICKED_KEYS:
        return keys.are_few
    return keys.n_seen * _BYTES_PER_PICKED_KEY <= target.size()


def merge_guarded(
    target: Table,
    batches: DataFrame,
    key: str,
    notes: Notes | None = None,
    **options: Any,
) -> Table:
    """Merge batches using the guarded rules. ``options`` are passed to ``new_versions``.

    Closed versions are stored in a separate partition that later merges only append to. A merge
    therefore writes only the current versions and its own changes, regardless of history size.
    """
    added_fields(target.schema, batches.schema)
    keys = build_key_set(key, batches)
    history = target.read()
    mutable_versions = target.read(set(target.partitions) - {CLOSED})
    unaffected = mutable_versions.limit(0)
    if _should_filter_by_keys(keys, target):
        unaffected = keys.outside(mutable_versions)
        history = keys.within(history)
        mutable_versions = keys.within(mutable_versions)
    with ScratchSpace() as scratch:
        versions = new_versions(history, batches, key, **options)
        versions, notes = with_row_ids(target, versions, scratch, notes)
        merged = apply_versions(mutable_versions, versions, key).unionByName(
            unaffected, True
        )
        target.replace(merged, current_or_closed_partition(), notes, keep=[CLOSED])
    target.tidy(CLOSED)
    return target


def merge_with_policies(
    target: Table, batches: DataFrame, key: str, policies: ColumnPolicies
) -> Table:
    """Merge batches, versioning only changes to tracked columns. The target must have row ids.

    A correction applies to every version of its key, so the entire history is rewritten.
    """
    added_fields(target.schema, batches.schema)
    history = target.read().unionByName(batches.limit(0), allowMissingColumns=True)
    keys = build_key_set(key, batches)
    affected = keys.within(history) if keys.are_few else history
    unaffected = keys.outside(history) if keys.are_few else history.limit(0)
    with ScratchSpace() as scratch:
        changes = compute_policy_changes(affected, batches, key, policies)
        changes, notes = with_row_ids(target, changes, scratch)
        merged = apply_changes(affected, changes, key, policies).unionByName(unaffected)
        return target.replace(merged, current_or_closed_partition(), notes)


def replace_keys(
    table: Table, keys: KeySet, df: DataFrame, notes: Notes | None = None
) -> None:
    """Replace all rows for ``keys`` with ``df``, which must contain at least one row per key.

    Only recently replaced keys are written, as a patch, until the patch exceeds its size limit.
    """
    if not table.exists:
        table.replace(df, notes=notes)
    elif table.size([PATCH]) <= max(
        _SMALL_PATCH_BYTES, _MAX_PATCH_SHARE * table.size()
    ):
        table.patch(
            df.unionByName(table.read([PATCH], keys.outside), True), keys.name, notes
        )
    else:
        table.replace(
            df.unionByName(table.read(narrow=keys.outside), True), notes=notes
        )


def current_or_closed_partition() -> Column:
    return F.when(is_current(), CURRENT).otherwise(CLOSED)


def with_row_ids(
    target: Table, df: DataFrame, scratch: ScratchSpace, notes: Notes | None = None
) -> tuple[DataFrame, Notes]:
    """Materialize the new rows in ``df`` and assign row ids if the target uses them.

    Also returns the notes that must be included in the target's next commit.
    """
    if ROW_ID not in target.types:
        return scratch.materialize(df), notes or {}
    positioned = _assign_positions(df.withColumn(ROW_ID, F.lit(None).cast("bigint")))
    return _assign_row_ids(target, scratch.materialize(positioned), notes, F.lit(0))


def _assign_positions(df: DataFrame) -> DataFrame:
    """Assign a position to each row without an id. Positions are stable only once materialized."""
    position = F.when(F.col(ROW_ID).isNull(), F.monotonically_increasing_id())
    return df.withColumn(POSITION, position)


def _assign_row_ids(
    target: Table, positioned: DataFrame, notes: Notes | None, load_no: Column
) -> tuple[DataFrame, Notes]:
    """Convert positions to ids above the target's maximum, ordered by load and then position."""
    # Spark stores the row number in the low 33 bits of a position and the partition id above them.
    position = F.col(POSITION)
    components = [load_no.cast("bigint"), F.shiftright(position, 33), position % 2**33]
    components_df = positioned.select(*components, ROW_ID).toDF(
        "load", "task", "row", ROW_ID
    )

    # List and scan the table only if another writer may have added its own ids.
    id_state = target.notes.get(_ROW_IDS, {})
    if id_state.get("version") != target.rows_version:
        components_df = components_df.unionByName(
            target.read().select(ROW_ID), allowMissingColumns=True
        )
    *max_values, max_id = (
        n or 0
        for n in components_df.agg(*map(F.max, components_df.columns)).collect()[0]
    )

    first_id = max(max_id + 1, id_state.get("next", 1))
    offset = F.lit(0)
    n_ids = 1
    for component, max_value in zip(components, max_values):
        offset = offset * (max_value + 1) + component
        n_ids = n_ids * (max_value + 1)
    numbered = positioned.withColumn(ROW_ID, offset + first_id).drop(POSITION)
    next_id_state = {"version": target.version + 1, "next": first_id + n_ids}
    return numbered, {**(notes or {}), _ROW_IDS: next_id_state}
