"""Rebuild history tables and change feeds from the full set of source files.

Each rebuild first deduplicates by key and file. Subsequent windows reuse that shuffle and process
at most one row per key and file, regardless of how many duplicates the input contains.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stageloom.columns import ROW_ID, attribute_columns
from stageloom.functions.compare import concat_differing_names, to_struct
from stageloom.functions.text import is_missing
from stageloom.operators.history.timeline import drop_null_keys
from stageloom.operators.latest import latest_per_period
from stageloom.operators.skew import HotKeys
from stageloom.sources.small import (
    broadcast_if_small,
    collect_distinct_values,
    create_literal_df,
)

NEXT_FILE = "__next_file"


def latest_per_source(
    df: DataFrame,
    key: str,
    order_by: Sequence[str] = (ROW_ID,),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the latest row per non-null key and ``created_by``."""
    return latest_per_period(drop_null_keys(df, key), key, "created_by", order_by, hot)


def file_sequence(df: DataFrame, file_column: str) -> DataFrame:
    """Pair each file name with the next in bytewise order, or with null for the last file."""
    names = collect_distinct_values(df, file_column)
    schema = f"{file_column} string, {NEXT_FILE} string"
    return broadcast_if_small(
        create_literal_df(df.sparkSession, zip_longest(names, names[1:]), schema)
    )


def backfill(
    df: DataFrame,
    key: str,
    order_by: Sequence[str] = (ROW_ID,),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Build versions from each key's first row and every row that differs from the previous one.

    Sources are ordered bytewise by ``created_by``, regardless of arrival time. A key missing from
    a source is left unchanged. Adds ``version_no``, ``closed_by`` and ``is_current``.
    Pass ``hot`` to skip the scan that detects hot keys.
    """
    values = to_struct(
        [name for name in attribute_columns(df, key) if name not in order_by]
    )
    window = Window.partitionBy(key).orderBy("created_by")
    return (
        latest_per_source(df, key, order_by, hot)
        .withColumn("__changed", ~values.eqNullSafe(F.lag(values).over(window)))
        .filter("__changed")
        .withColumns(
            {
                "version_no": F.row_number().over(window).cast("bigint"),
                "closed_by": F.lead("created_by").over(window),
            }
        )
        .withColumn(
            "is_current", F.when(F.col("closed_by").isNull(), "Y").otherwise("N")
        )
        .drop("__changed", *order_by)
    )


def merge_late_batches(history: DataFrame, batches: DataFrame, key: str) -> DataFrame:
    """Rebuild the history with late batches, which override stored rows of the same key and source."""
    stored = history.withColumn("__is_batch", F.lit(False))
    combined = stored.unionByName(batches.withColumn("__is_batch", F.lit(True)))
    return backfill(
        combined.drop("is_current", "deactivated_date"), key, ["__is_batch", ROW_ID]
    )


def backfill_with_deletes(df: DataFrame, key: str) -> DataFrame:
    """Build a history from full exports, treating missing keys as deletes.

    A key that reappears starts a new version. Adds ``closed_by`` (the first file without the
    version), ``end_reason`` and ``is_current``.
    """
    values = to_struct(attribute_columns(df, key))
    window = Window.partitionBy(key).orderBy("created_by")
    in_next_file = F.lead("created_by").over(window) == F.col(NEXT_FILE)
    version_end = F.struct(
        F.col(NEXT_FILE).alias("closed_by"),
        F.when(in_next_file, "changed")
        .when(F.col(NEXT_FILE).isNotNull(), "deleted")
        .alias("end_reason"),
    )
    same_in_next_file = (
        in_next_file & (F.lead(values).over(window) == values)
    ).eqNullSafe(True)
    is_version_start = F.lag(F.col("__end").isNotNull(), default=True).over(window)
    return (
        latest_per_source(df, key)
        .join(file_sequence(df, "created_by"), "created_by")
        .withColumn("__end", F.when(~same_in_next_file, version_end))
        .withColumns(
            {
                "__starts": is_version_start,
                "__next": F.expr("lead(__end) IGNORE NULLS").over(window),
            }
        )
        .filter("__starts")
        .withColumn("__end", F.coalesce("__end", "__next"))
        .select(
            *(name for name in df.columns if name not in (ROW_ID, "is_current")),
            "__end.*",
        )
        .withColumn(
            "is_current", F.when(F.col("closed_by").isNull(), "Y").otherwise("N")
        )
    )


def build_change_feed(
    exports: DataFrame, key: str, file_column: str, attributes: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive full exports."""
    window = Window.partitionBy(key).orderBy(file_column)
    record = F.struct(ROW_ID, to_struct(attributes).alias("values"))
    after = F.col("__record")
    before = F.col("__before")
    in_previous_file = F.lag(NEXT_FILE).over(window) == F.col(file_column)
    is_retained = F.lead(file_column).over(window).eqNullSafe(F.col(NEXT_FILE))
    upsert = F.struct(
        F.col(file_column),
        F.when(before.isNull(), "insert").otherwise("update").alias("change_type"),
        F.when(
            before.isNotNull(),
            concat_differing_names(before["values"], after["values"], attributes),
        ).alias("changed_columns"),
        before[ROW_ID].alias("before_row_id"),
        after[ROW_ID].alias("after_row_id"),
    )
    delete = F.struct(
        F.col(NEXT_FILE).alias(file_column),
        F.lit("delete").alias("change_type"),
        F.lit(None).cast("string").alias("changed_columns"),
        after[ROW_ID].alias("before_row_id"),
        F.lit(None).cast("bigint").alias("after_row_id"),
    )
    is_changed = ~before["values"].eqNullSafe(after["values"])
    return (
        latest_per_period(exports.filter(~is_missing(key)), key, file_column, [ROW_ID])
        .select(key, file_column, record.alias("__record"))
        .join(file_sequence(exports, file_column), file_column)
        .withColumns(
            {
                "__before": F.when(in_previous_file, F.lag(after).over(window)),
                "__stays": is_retained,
            }
        )
        .select(
            key,
            F.inline(
                F.array(F.when(is_changed, upsert), F.when(~F.col("__stays"), delete))
            ),
        )
        .filter(F.col("change_type").isNotNull())
    )
