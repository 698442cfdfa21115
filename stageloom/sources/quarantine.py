"""Write valid rows to a target table and invalid rows to a quarantine table in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from stageloom.sources.storage import Storage
from stageloom.sources.table import Notes, Table

_IS_BAD = "__is_bad"


class Destination(NamedTuple):
    """An output table, the columns it exposes, and the metadata to commit with its rows."""

    table: Table
    columns: Sequence[str]
    notes: Notes | None = None


def append_with_quarantine(
    df: DataFrame, is_invalid: Column, good: Destination, bad: Destination
) -> None:
    """Append valid rows to ``good`` and invalid rows to ``bad``, computing and writing them once.

    Invalid rows are committed first, so a load never appears complete without its rejected rows.
    """
    with Storage(df.sparkSession).draft_folder(good.table.path) as temp_dir:
        df.withColumn(_IS_BAD, is_invalid.eqNullSafe(True)).write.partitionBy(
            _IS_BAD
        ).parquet(temp_dir)
        for (table, columns, metadata), partition_value in (
            (bad, "true"),
            (good, "false"),
        ):
            schema = StructType([df.schema[name] for name in columns])
            table.take_over(f"{temp_dir}/{_IS_BAD}={partition_value}", schema, metadata)
