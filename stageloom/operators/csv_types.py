"""Type inference, schema drift detection and value validation for staged CSV files."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stageloom.columns import AUDIT_TYPES, FILE, PROBLEM, column, data_columns
from stageloom.functions.csv import (
    SQL_TYPES,
    is_valid_for_type,
    is_boolean,
    is_numeric,
    split_record,
)
from stageloom.sources.small import broadcast_if_small

_TIMESTAMP_COLUMNS = [
    name for name, data_type in AUDIT_TYPES.items() if data_type == "timestamp"
]


def split_cells(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Explode captured CSV records into one row per field, with ``column_name`` and ``field_text``.

    ``listing`` maps each ``file_name`` to its ``header_text``. A malformed record (broken quoting
    or the wrong number of fields) produces a single row with both output columns null.
    """
    names, fields = F.col("names"), F.col("fields")
    cells = F.when(F.size(fields) == F.size(names), F.arrays_zip(names, fields))
    headers = listing.select("file_name", _header_names().alias("names"))
    return (
        records.join(broadcast_if_small(headers), "file_name")
        .withColumn("fields", split_record(F.col("record_text")))
        .select(
            "file_name",
            "line_id",
            F.inline_outer(cells).alias("column_name", "field_text"),
        )
    )


def infer_types(cells: DataFrame, *group_columns: str) -> DataFrame:
    """Infer a ``data_type`` per group and ``column_name`` from all non-empty ``field_text`` values.

    Numeric columns are inferred as bigint even if they have fractional values, as are empty columns.
    """
    text = F.col("field_text")

    def all_match(condition: Column) -> Column:
        return F.count_if((text != "") & ~condition) == 0

    data_type = (
        F.when(F.col("column_name").isin(_TIMESTAMP_COLUMNS), "timestamp")
        .when(all_match(is_numeric(text)), "bigint")
        .when(all_match(is_boolean(text)), "boolean")
        .otherwise("string")
    )
    return cells.groupBy(*group_columns, "column_name").agg(
        data_type.alias("data_type")
    )


def sql_type(data_type: Column) -> Column:
    return F.create_map(*map(F.lit, chain.from_iterable(SQL_TYPES.items())))[data_type]


def detect_schema_drift(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Compare each file's column types with the target's previous file and report the ``drift``."""
    header_cells = listing.select(
        "file_name", F.explode(_header_names()).alias("column_name")
    )
    cells = split_cells(listing, records).dropna(subset="column_name")
    file_schemas = (
        infer_types(
            cells.unionByName(header_cells, allowMissingColumns=True), "file_name"
        )
        .groupBy("file_name")
        .agg(
            F.collect_list(F.struct("column_name", sql_type(F.col("data_type")))).alias(
                "types"
            )
        )
    )
    new_type = F.col("sql_type")
    old_type = F.col("previous_type")
    drift = (
        F.when(F.col("before").isNull(), "first")
        .when(old_type.isNull(), "added")
        .when(new_type.isNull(), "missing")
        .when(new_type != old_type, "retyped")
        .otherwise("same")
    )
    column_names = F.array_union(
        F.map_keys("now"), F.coalesce(F.map_keys("before"), F.array())
    )
    return (
        listing.join(file_schemas, "file_name")
        .withColumn("now", F.map_from_entries("types"))
        .withColumn(
            "before",
            F.lag("now").over(Window.partitionBy("target_name").orderBy("file_name")),
        )
        .withColumn("column_name", F.explode(column_names))
        .withColumn("sql_type", F.col("now")[F.col("column_name")])
        .withColumn("previous_type", F.col("before")[F.col("column_name")])
        .select(
            "file_name",
            "column_name",
            "target_name",
            new_type,
            old_type,
            drift.alias("drift"),
        )
    )


def find_invalid_cells(cells: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Return the cells that a bulk load would reject, with the reason in ``problem``.

    Columns not in ``types`` are validated as strings.
    """
    name = F.col("column_name")
    text = F.col("field_text")
    problem = F.when(name.isNull(), "ragged").when(text == "", None)
    for data_type in sorted(set(types.values()) - {"string"}):
        columns = [
            column_name for column_name in types if types[column_name] == data_type
        ]
        problem = problem.when(
            name.isin(columns), F.when(~is_valid_for_type(text, data_type), "type")
        )
    problem = problem.when(~is_valid_for_type(text, "string"), "length")
    return cells.withColumn("problem", problem).dropna(subset="problem")


def cast_records(records: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the columns of scanned CSV records to ``types``. Unlisted columns remain strings.

    For a record with invalid values, ``PROBLEM`` names the first invalid column.
    """
    column_types = {name: types.get(name, "string") for name in data_columns(records)}
    type_errors = (
        F.when(
            ~is_valid_for_type(column(name), data_type),
            f"{name} is no {SQL_TYPES[data_type]}",
        )
        for name, data_type in column_types.items()
    )
    casts = {
        name: column(name).try_cast(data_type)
        for name, data_type in column_types.items()
        if data_type != "string"
    }
    return records.withColumns({PROBLEM: F.coalesce(PROBLEM, *type_errors), **casts})


def unpivot_scanned_records(records: DataFrame, names: list[str]) -> DataFrame:
    """Unpivot the given columns of well-formed scanned CSV records into one row per field."""
    cells = (
        F.struct(F.lit(n).alias("column_name"), column(n).alias("field_text"))
        for n in names
    )
    return records.filter(F.col(PROBLEM).isNull()).select(
        FILE, F.inline(F.array(*cells))
    )


def _header_names() -> Column:
    return F.split(F.lower("header_text"), ",")
