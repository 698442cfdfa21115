"""Temporal queries over SCD Type 2 tables.

A version is valid from its ``etl_datetime`` until the key's next version starts, with ties broken
by ``row_id``. Stored closing dates are ignored because classic loads overwrite them.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stageloom.columns import ROW_ID, attribute_columns
from stageloom.functions.compare import to_struct
from stageloom.operators.latest import latest_per_period, latest_with_aggregates
from stageloom.operators.skew import SkewAwareWindow, salted_join

TIME_ORDER = ("etl_datetime", ROW_ID)


def drop_null_keys(history: DataFrame, key: str) -> DataFrame:
    return history.filter(F.col(key).isNotNull())


def version_order(versions: DataFrame, key: str) -> SkewAwareWindow:
    return SkewAwareWindow(versions, [key], TIME_ORDER)


def with_valid_to(history: DataFrame, key: str) -> DataFrame:
    """Drop rows with null keys and add ``valid_to``, which is null for each key's latest version."""
    versions = drop_null_keys(history, key)
    lead_columns = {"valid_to": F.col("etl_datetime")}
    return version_order(versions, key).scan(versions, following=lead_columns)


def get_current_versions(history: DataFrame, key: str) -> DataFrame:
    """Return each key's latest version flagged as current, with ``n_current`` and ``n_versions``."""
    is_current = F.col("is_current").eqNullSafe("Y")
    return (
        latest_with_aggregates(
            drop_null_keys(history, key).withColumn("__flagged", is_current),
            key,
            ["__flagged", "created_by", ROW_ID],
            F.count_if("__flagged").alias("n_current"),
            F.count("*").alias("n_versions"),
        )
        .filter("__flagged")
        .drop("__flagged")
    )


def get_versions_as_of(history: DataFrame, key: str, as_of: datetime) -> DataFrame:
    """Return each key's version valid at ``as_of``, with ``valid_from`` and ``valid_to``."""
    staged_at = F.col("etl_datetime")
    return (
        latest_with_aggregates(
            drop_null_keys(history, key).withColumn("__begun", staged_at <= as_of),
            key,
            ["__begun", *TIME_ORDER],
            F.min(F.when(staged_at > as_of, staged_at)).alias("valid_to"),
        )
        .filter("__begun")
        .drop("__begun")
        .withColumnRenamed("etl_datetime", "valid_from")
    )


def find_attribute_changes(history: DataFrame, key: str) -> DataFrame:
    """Return one row per version and attribute that differs from the previous version.

    ``is_revert`` flags a change that undoes the attribute's previous change.
    """
    attributes = attribute_columns(history, key)
    versions = drop_null_keys(history, key).select(
        key, *TIME_ORDER, to_struct(attributes).alias("__new")
    )
    window = version_order(versions, key)
    old, new = F.col("__old"), F.col("__new")
    is_changed = [
        old.isNotNull() & ~old[name].eqNullSafe(new[name]) for name in attributes
    ]
    replaced_values = {
        f"__replaced_{i}": F.when(is_changed[i], F.struct(old[name].alias("value")))
        for i, name in enumerate(attributes)
    }

    def build_change_struct(i: int, name: str) -> Column:
        last_replaced = F.col(f"__replaced_{i}")
        return F.when(
            is_changed[i],
            F.struct(
                F.lit(name).alias("column_name"),
                old[name].cast("string").alias("old_value"),
                new[name].cast("string").alias("new_value"),
                (
                    last_replaced.isNotNull()
                    & last_replaced.value.eqNullSafe(new[name])
                ).alias("is_revert"),
            ),
        )

    changes = window.scan(versions, previous={"__old": new}).filter(old != new)
    return (
        window.scan(changes, previous=replaced_values)
        .select(
            ROW_ID,
            key,
            F.col("etl_datetime").alias("changed_at"),
            F.inline(
                F.array(
                    *(build_change_struct(i, name) for i, name in enumerate(attributes))
                )
            ),
        )
        .filter(F.col("column_name").isNotNull())
    )


def compute_value_transitions(history: DataFrame, key: str, value: Column) -> DataFrame:
    """Count transitions between the non-null values of an expression across each key's versions.

    Returns one row per ``from_value`` and ``to_value``, with the transition count (``n_moves``),
    distinct key count (``n_keys``) and ``share`` of all transitions out of ``from_value``.
    """
    to_value = F.col("to_value")
    versions = drop_null_keys(history, key).select(
        key, *TIME_ORDER, value.alias("to_value")
    )
    versions = versions.filter(to_value.isNotNull())
    transitions = (
        version_order(versions, key)
        .scan(versions, previous={"from_value": to_value})
        .filter(F.col("from_value") != to_value)
        .groupBy("from_value", "to_value")
        .agg(F.count("*").alias("n_moves"), F.count_distinct(key).alias("n_keys"))
    )
    # Join to avoid skew: a window would send all transitions out of a common value to one task.
    totals = transitions.groupBy("from_value").agg(F.sum("n_moves").alias("n_out"))
    share = F.col("n_moves") / F.col("n_out")
    joined = salted_join(
        transitions,
        totals,
        ["from_value"],
        "inner",
        spread_by=["from_value", "to_value"],
    )
    return joined.select(*transitions.columns, share.alias("share"))


def compute_daily_totals(
    history: DataFrame,
    key: str,
    group_column: str,
    amount_column: str,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Return the end-of-day ``n_keys`` and ``total`` amount per ``report_date`` and group.

    To avoid exploding versions into days, each version emits a positive delta on its start day and
    a negative delta on its end day. A running sum of the aggregated deltas gives the daily totals.
    """
    day = F.col("__day")
    next_day = F.col("__next_day")
    versions = (
        drop_null_keys(history, key)
        .select(key, *TIME_ORDER, group_column, amount_column)
        .withColumn("__day", F.greatest(F.to_date("etl_datetime"), F.lit(first_day)))
        .filter(day <= last_day)
    )
    amount = F.coalesce(F.col(amount_column), F.lit(0)).cast("decimal(38,0)")
    deltas = F.array(
        F.struct(day.alias("day"), F.lit(1).alias("sign")),
        F.struct(next_day.alias("day"), F.lit(-1).alias("sign")),
    )
    signed_amount = F.when(F.col("sign") > 0, F.col("value")).otherwise(-F.col("value"))
    window = Window.partitionBy(group_column).orderBy("day")
    interval_end = F.coalesce(
        F.date_sub(F.lead("day").over(window), 1), F.lit(last_day)
    )
    return (
        latest_per_period(versions, key, "__day", TIME_ORDER)
        .withColumn(
            "__next_day", F.lead(day).over(Window.partitionBy(key).orderBy(day))
        )
        .select(group_column, amount.alias("value"), F.inline(deltas))
        .filter(F.col("day").isNotNull())
        .groupBy(group_column, "day")
        .agg(F.sum("sign").alias("n_keys"), F.sum(signed_amount).alias("total"))
        .select(
            group_column,
            F.sequence("day", interval_end).alias("days"),
            F.sum("n_keys").over(window).alias("n_keys"),
            F.sum("total").over(window).alias("total"),
        )
        .filter(F.col("n_keys") > 0)
        .select(F.explode("days").alias("report_date"), group_column, "n_keys", "total")
    )


def compute_load_statistics(history: DataFrame, key: str) -> DataFrame:
    """Return row counts and the number of new and changed keys for each source."""
    has_key = F.col(key).isNotNull()
    is_first = F.col("created_by") == F.min("created_by").over(Window.partitionBy(key))
    return (
        history.groupBy(key, "created_by")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("is_current") == "Y").alias("n_current"),
        )
        .withColumn("is_first", is_first)
        .groupBy("created_by")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.when(has_key, 0).otherwise(F.col("n"))).alias("n_null_ids"),
            F.sum("n_current").alias("n_still_current"),
            F.count_if(has_key & F.col("is_first")).alias("n_new_ids"),
            F.count_if(has_key & ~F.col("is_first")).alias("n_changed_ids"),
        )
        # An unpartitioned window is safe here: only one row per source file remains.
        .withColumn("ids_so_far", F.sum("n_new_ids").over(Window.orderBy("created_by")))
    )
