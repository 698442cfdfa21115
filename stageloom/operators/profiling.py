"""Exact per-file data profiling, used to choose column types and data quality rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageloom.functions.numbers import fits_bigint, is_finite
from stageloom.sources.small import collect_small, create_literal_df


def unpivot_columns(
    df: DataFrame, id_columns: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """Unpivot ``values`` into ``column_name`` and ``value``, one row per input row and entry."""
    wide_df = df.select(
        *id_columns, *(value.alias(name) for name, value in values.items())
    )
    return wide_df.unpivot(list(id_columns), list(values), "column_name", "value")


def profile_columns(
    df: DataFrame, file_column: str, columns: Sequence[str]
) -> DataFrame:
    """Compute row, null, empty and distinct counts, min/max and max length per file and column."""
    dtypes = dict(df.dtypes)

    def to_typed_struct(name: str) -> Column:
        """Store the value in the struct field for its type, so 0.0 and -0.0 group together."""
        field_name = {"string": "text", "double": "fraction"}.get(dtypes[name], "whole")
        field_types = {"text": "string", "fraction": "double", "whole": "bigint"}
        return F.struct(
            *(
                (F.col(name) if field == field_name else F.lit(None))
                .cast(dtype)
                .alias(field)
                for field, dtype in field_types.items()
            )
        )

    text, frequency = F.col("text"), F.col("n")
    is_null = (
        F.col("text").isNull() & F.col("fraction").isNull() & F.col("whole").isNull()
    )
    is_number = F.col("column_name").isin(
        [c for c in columns if dtypes[c] != "boolean"]
    )
    number = F.coalesce(F.col("fraction"), F.col("whole").cast("double"))
    finite_number = F.when(is_number & is_finite(number), number)
    return (
        unpivot_columns(
            df, [file_column], {name: to_typed_struct(name) for name in columns}
        )
        .groupBy(
            file_column, "column_name", "value.text", "value.fraction", "value.whole"
        )
        .agg(F.count("*").alias("n"))
        .groupBy(file_column, "column_name")
        .agg(
            F.sum(frequency).alias("n_rows"),
            F.sum(F.when(is_null, frequency).otherwise(0)).alias("n_null"),
            F.sum(F.when(text == "", frequency).otherwise(0)).alias("n_empty"),
            F.count_if(~is_null).alias("n_distinct"),
            F.min(finite_number).alias("min_number"),
            F.max(finite_number).alias("max_number"),
            F.max(F.length(text)).cast("bigint").alias("max_length"),
        )
    )


def compute_distribution_drift(
    df: DataFrame, file_column: str, columns: Sequence[str]
) -> DataFrame:
    """Compute each string column's total variation ``distance`` from the previous file by name."""
    file_counts = sorted(map(tuple, collect_small(df.groupBy(file_column).count())))
    # Each file is compared twice: with the previous file and with the next one.
    weights = [
        (name, curr_file, prev_file, sign / n_rows)
        for (prev_file, prev_count), (curr_file, curr_count) in zip(
            file_counts, file_counts[1:]
        )
        for name, sign, n_rows in (
            (curr_file, 1, curr_count),
            (prev_file, -1, prev_count),
        )
    ]
    schema = f"source string, {file_column} string, previous_file string, weight double"
    signed_freq = F.col("count") * F.col("weight")
    curr_freq = F.col("now")
    prev_freq = F.col("before")
    return (
        unpivot_columns(df, [file_column], {name: F.col(name) for name in columns})
        .groupBy(F.col(file_column).alias("source"), "column_name", "value")
        .count()
        .join(create_literal_df(df.sparkSession, weights, schema), "source")
        .groupBy(file_column, "previous_file", "column_name", "value")
        .agg(
            F.sum(F.greatest(signed_freq, F.lit(0.0))).alias("now"),
            F.sum(F.greatest(-signed_freq, F.lit(0.0))).alias("before"),
        )
        .groupBy(file_column, "column_name", "previous_file")
        .agg(
            F.least(F.sum(F.abs(curr_freq - prev_freq)) / 2, F.lit(1.0)).alias(
                "distance"
            ),
            F.count_if(prev_freq == 0).alias("n_new_values"),
            F.count_if(curr_freq == 0).alias("n_lost_values"),
        )
    )


def compute_rounding_loss(
    df: DataFrame, file_column: str, column_name: str
) -> DataFrame:
    """Summarize the error from rounding a column to integers, per file."""
    value = F.col(column_name)
    rounding_error = F.when(fits_bigint(value), F.rint(value) - value)
    return df.groupBy(file_column).agg(
        F.count(value).alias("n_values"),
        F.count_if(~fits_bigint(value)).alias("n_unfit"),
        F.count_if(rounding_error > 0).alias("n_up"),
        F.count_if(rounding_error < 0).alias("n_down"),
        F.count_if(rounding_error == 0).alias("n_exact"),
        F.count_if(F.abs(rounding_error) == 0.5).alias("n_halves"),
        F.coalesce(F.sum(F.abs(rounding_error)), F.lit(0.0)).alias("total_loss"),
    )
