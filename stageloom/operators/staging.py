"""Cast records to target types and add audit columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    TimestampType,
)

from stageloom.columns import AUDIT_TYPES, FILE, data_columns, quoted
from stageloom.functions.json import UNTYPED
from stageloom.functions.numbers import round_to_bigint
from stageloom.sources.small import broadcast_if_small


def target_type(dtype: DataType, keep_fractions: bool = False) -> str:
    """Map a source type to a numeric, boolean, timestamp or binary type, defaulting to string."""
    if isinstance(dtype, (IntegralType, FractionalType)):
        return (
            "double"
            if keep_fractions and isinstance(dtype, FractionalType)
            else "bigint"
        )
    is_supported = isinstance(dtype, (BinaryType, BooleanType, TimestampType))
    return dtype.simpleString() if is_supported else "string"


def to_target_types(df: DataFrame, keep_fractions: bool = False) -> DataFrame:
    """Cast data columns to their target types and lowercase their names.

    Nested values are serialized as JSON and empty strings become null. Unless ``keep_fractions``
    is set, numbers are rounded half to even and become null if they do not fit in a bigint.
    """
    data_names = set(data_columns(df))

    def build_cast_sql(name: str, dtype: DataType) -> str:
        return f"{_target_value_sql(quoted(name), dtype, keep_fractions)} AS {quoted(name.lower())}"

    return df.selectExpr(
        *(
            build_cast_sql(f.name, f.dataType) if f.name in data_names else f.name
            for f in df.schema
        )
    )


def _target_value_sql(value_sql: str, dtype: DataType, keep_fractions: bool) -> str:
    if keep_fractions and isinstance(dtype, FractionalType):
        return f"double({value_sql})"
    if isinstance(dtype, DecimalType):
        return f"try_cast(bround({value_sql}) AS bigint)"
    if isinstance(dtype, FractionalType):
        return round_to_bigint(value_sql)
    if target_type(dtype) != "string":
        return f"cast({value_sql} AS {target_type(dtype)})"
    if dtype.simpleString() == UNTYPED:
        return f"nullif(coalesce({value_sql}.text, {value_sql}.cell), '')"
    if dtype.typeName() in ("array", "map", "struct"):
        return f"to_json({value_sql})"
    return f"nullif(string({value_sql}), '')"


def with_audit_columns(
    df: DataFrame, created_by: Column, staged_at: Column
) -> DataFrame:
    """Add audit columns to rows that are about to be loaded."""
    audit_values = (
        F.lit("Y"),
        F.date_trunc("second", staged_at),
        created_by,
        F.lit(None).cast("timestamp"),
    )
    return df.withColumns(dict(zip(AUDIT_TYPES, audit_values)))


def stage_by_arrival(df: DataFrame, file_column: str, arrival_column: str) -> DataFrame:
    """Stage decoded records, using each file's latest arrival time as its staging time."""
    df = df.withColumnRenamed(file_column, FILE)
    arrivals_df = df.groupBy(FILE).agg(F.max(arrival_column).alias(arrival_column))
    typed_df = to_target_types(df.drop(arrival_column)).join(
        broadcast_if_small(arrivals_df), FILE
    )
    return with_audit_columns(typed_df, F.col(FILE), F.col(arrival_column)).drop(
        FILE, arrival_column
    )
