"""Parse JSON Lines into records using a declared schema or fields inferred from the files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, StructType

from stageloom.columns import FILE, LINE, PROBLEM, quoted
from stageloom.functions import json
from stageloom.functions.csv import SQL_TYPES
from stageloom.functions.text import is_blank
from stageloom.sources.landing import SPLIT, line_spans
from stageloom.sources.small import collect_small

MALFORMED = "malformed"
MISTYPED = "mistyped"

_VALUE_KINDS = ("null", "text", "integer", "fraction", "boolean", "nested")

_MEMBERS = "__members"


def parse_records(
    lines_df: DataFrame, fields: StructType | Iterable[str], *, lenient: bool = False
) -> DataFrame:
    """Parse non-blank lines, adding one column per field and flagging invalid lines in ``PROBLEM``.

    A line is 'malformed' unless it is exactly one JSON object, and 'mistyped' if a value does not
    match its declared type; all fields of an invalid line are null. Nested fields and fields given
    only by name become ``UNTYPED``. Undeclared fields are ignored. If ``lenient`` is set, values
    with a type mismatch become null and the line remains valid.
    """
    field_types: Mapping[str, DataType | None] = (
        {field.name: field.dataType for field in fields}
        if isinstance(fields, StructType)
        else dict.fromkeys(fields)
    )
    tokens = {name: f"{_MEMBERS}._{i}" for i, name in enumerate(field_types)}
    untyped_fields = [
        name for name in field_types if not isinstance(field_types[name], AtomicType)
    ]
    value_exprs = {name: f"__loose[{i}]" for i, name in enumerate(untyped_fields)}
    value_exprs |= {
        name: json.token_to_scalar(tokens[name], data_type.simpleString())
        for name, data_type in field_types.items()
        if name not in untyped_fields
    }
    type_checks = {
        name: json.has_type(tokens[name], t)
        for name, t in field_types.items()
        if t is not None
    }
    required_checks = [] if lenient else list(type_checks.values())
    if lenient:
        value_exprs |= {
            name: f"IF({type_checks[name]}, {value_exprs[name]}, NULL)"
            for name in type_checks
        }
    problem_expr = f"""
        CASE WHEN {_MEMBERS} IS NULL THEN '{MALFORMED}'
             WHEN NOT ({" AND ".join(required_checks) or "true"}) THEN '{MISTYPED}' END"""

    non_blank_df = lines_df.filter(~is_blank(F.col(LINE)))
    parsed_df = _with_members(non_blank_df, json.parse_members(LINE, list(field_types)))
    parsed_df = _with_column_computed_once(parsed_df, PROBLEM, problem_expr)
    if untyped_fields:
        untyped_tokens = f"array({', '.join(tokens[name] for name in untyped_fields)})"
        untyped_expr = (
            f"transform({untyped_tokens}, token -> {json.token_to_untyped('token')})"
        )
        parsed_df = _with_column_computed_once(parsed_df, "__loose", untyped_expr)

    # Target column names are case-insensitive, so coalesce fields that differ only in case.
    case_variants: dict[str, list[str]] = {}
    for name in field_types:
        case_variants.setdefault(name.lower(), []).append(name)
    columns = (
        f"IF({PROBLEM} IS NULL, coalesce({', '.join(map(value_exprs.get, variants))}), NULL) "
        f"AS {quoted(variants[0])}"
        for variants in case_variants.values()
    )
    return parsed_df.selectExpr(*lines_df.columns, PROBLEM, *columns)


def field_names(lines_df: DataFrame, *, by_split: bool = False) -> DataFrame:
    """Return the sorted, distinct field ``names`` for each ``FILE`` that contains records.

    With ``by_split``, return one row per split, with its ``line_spans`` computed in the same pass.
    """
    names = F.map_keys(_MEMBERS).alias("names")
    if by_split:
        names_df = line_spans(
            _with_members(lines_df, json.parse_all_members(LINE)), names
        )
        group_keys = [FILE, SPLIT]
        bounds = [F.min("first").alias("first"), F.max("last").alias("last")]
    else:
        names_df = _parse_json_objects(lines_df).select(FILE, names).distinct()
        group_keys = [FILE]
        bounds = []
    return (
        names_df.withColumn("name", F.explode_outer("names"))
        .groupBy(*group_keys)
        .agg(
            F.sort_array(F.collect_set(F.expr(json.token_to_text("name")))).alias(
                "names"
            ),
            *bounds,
        )
    )


def collect_field_names(names_df: DataFrame) -> dict[str, list[str]]:
    """Collect the output of ``field_names`` into a mapping from file path to sorted field names."""
    names_by_file: dict[str, set[str]] = {}
    for path, names in collect_small(names_df.select(FILE, "names")):
        names_by_file.setdefault(path, set()).update(names)
    return {path: sorted(names_by_file[path]) for path in sorted(names_by_file)}


def text_values(lines_df: DataFrame) -> DataFrame:
    """Return one row per string field of each record: ``FILE``, ``field_name`` and ``text``."""
    members = F.arrays_zip("names", F.map_values(_MEMBERS).alias("tokens"))
    return (
        _parse_json_objects(lines_df)
        .withColumn("names", F.map_keys(_MEMBERS))
        .select(
            FILE,
            F.inline(F.filter(members, _is_last_occurrence)).alias("name", "token"),
        )
        .filter(f"{json.infer_token_type('token')} = 'text'")
        .selectExpr(
            FILE,
            f"{json.token_to_text('name')} AS field_name",
            f"{json.token_to_text('token')} text",
        )
    )


def _is_last_occurrence(member: Column, index: Column) -> Column:
    return ~F.array_contains(F.slice("names", index + 2, F.size("names")), member.names)


def infer_fields(lines_df: DataFrame) -> DataFrame:
    """Count records by value type and infer a SQL type for each ``FILE`` and ``field_name``.

    Records with the same field names and value types are pre-aggregated before being exploded.
    """
    n = F.col("n")
    value_types = F.expr(
        f"transform(map_values({_MEMBERS}), token -> {json.infer_token_type('token')})"
    )

    # Append a null sentinel member to every record; its count is the total record count.
    members = F.filter(F.arrays_zip("names", "kinds"), _is_last_occurrence)
    members = F.inline(F.array_append(members, F.lit(None))).alias("name", "kind")
    n_records = F.max("n_present").over(Window.partitionBy(FILE))

    counts = {
        f"n_{kind}": F.sum(F.when(F.col("kind") == kind, n).otherwise(0))
        for kind in _VALUE_KINDS
    }
    n_non_null = F.col("n_present") - F.col("n_null")
    data_type = (
        F.when(
            F.col("n_integer") + F.col("n_fraction") == n_non_null, SQL_TYPES["bigint"]
        )
        .when(F.col("n_boolean") == n_non_null, SQL_TYPES["boolean"])
        .otherwise(SQL_TYPES["string"])
    )
    return (
        _parse_json_objects(lines_df)
        .select(FILE, F.map_keys(_MEMBERS).alias("names"), value_types.alias("kinds"))
        .groupBy(FILE, "names", "kinds")
        .agg(F.count("*").alias("n"))
        .select(FILE, n, members)
        .groupBy(FILE, F.expr(json.token_to_text("name")).alias("field_name"))
        .agg(
            F.sum(n).alias("n_present"),
            *(count.alias(name) for name, count in counts.items()),
        )
        .withColumn("n_absent", n_records - F.col("n_present"))
        .dropna(subset="field_name")
        .select(FILE, "field_name", "n_absent", *counts, data_type.alias("sql_type"))
    )


def _parse_json_objects(lines_df: DataFrame) -> DataFrame:
    """Parse each line into a map of its members, dropping lines that are not JSON objects."""
    return _with_members(lines_df, json.parse_all_members(LINE)).dropna(subset=_MEMBERS)


def _with_members(lines_df: DataFrame, parse_expr: str) -> DataFrame:
    parsed_df = _with_column_computed_once(lines_df, "__parsed", parse_expr)
    return _with_column_computed_once(
        parsed_df, _MEMBERS, json.extract_object("__parsed")
    )


def _with_column_computed_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column via ``explode`` so that downstream filters do not re-evaluate it."""
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")
