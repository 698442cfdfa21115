"""Alternatives to SCD Type 2: full snapshots and current-state tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stageloom.columns import ROW_ID
from stageloom.operators.history.timeline import TIME_ORDER, drop_null_keys
from stageloom.operators.latest import latest_per, latest_per_period
from stageloom.sources.small import collect_distinct_values

# Within a source, batch rows take precedence over stored rows, and later rows over earlier ones.
_PRECEDENCE = ("__is_batch", ROW_ID)


def build_monthly_snapshots(history: DataFrame, key: str) -> DataFrame:
    """Return each key's latest version at the end of every ``snapshot_month`` that has a load."""
    history = history.withColumn("__month", F.trunc(F.to_date("etl_datetime"), "month"))
    months = F.lit(collect_distinct_values(history, "__month")).cast("array<date>")
    versions = latest_per_period(
        drop_null_keys(history, key), key, "__month", TIME_ORDER
    )
    return _carry_forward(versions, key, "__month", months, "snapshot_month").drop(
        "__month"
    )


def build_batch_snapshots(
    history: DataFrame,
    batches: DataFrame,
    key: str,
    batch_names: Sequence[str] | None = None,
) -> DataFrame:
    """Snapshot the dimension as of each batch in ``batch_names`` (default: all), by ``snapshot_name``."""
    batch_names = (
        collect_distinct_values(batches, "created_by")
        if batch_names is None
        else list(batch_names)
    )
    versions = latest_per_period(
        _union_with_batches(history, batches, key), key, "created_by", _PRECEDENCE
    )
    snapshot_ids = F.lit(batch_names).cast("array<string>")
    snapshots = _carry_forward(
        versions, key, "created_by", snapshot_ids, "snapshot_name"
    )
    return snapshots.drop("__is_batch")


def upsert(current: DataFrame, batches: DataFrame, key: str) -> DataFrame:
    """Upsert each key's latest batch row into ``current``, unless the stored row is newer."""
    combined = _union_with_batches(current, batches, key)
    return latest_per(combined, [key], ["created_by", *_PRECEDENCE]).select(
        *current.columns
    )


def _union_with_batches(stored: DataFrame, batches: DataFrame, key: str) -> DataFrame:
    stored = stored.withColumn("__is_batch", F.lit(False))
    batches = batches.withColumn("__is_batch", F.lit(True))
    return drop_null_keys(stored.unionByName(batches, allowMissingColumns=True), key)


def _carry_forward(
    versions: DataFrame,
    key: str,
    start_column: str,
    snapshot_ids: Column,
    output_column: str,
) -> DataFrame:
    """Explode each version into one row per snapshot, from its start until the next version's."""
    until = F.col("__until")
    ids_in_range = F.filter(
        snapshot_ids,
        lambda s: (s >= F.col(start_column)) & (until.isNull() | (s < until)),
    )
    return (
        versions.withColumn(
            "__until",
            F.lead(start_column).over(Window.partitionBy(key).orderBy(start_column)),
        )
        .withColumn(output_column, F.explode(ids_in_range))
        .drop("__until")
    )
