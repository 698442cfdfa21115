"""Column names and helpers shared by all stages."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Audit columns appended, in this order, to every staged row and every row version.
AUDIT_TYPES = {
    "is_current": "string",
    "etl_datetime": "timestamp",
    "created_by": "string",
    "deactivated_date": "timestamp",
}

# Identifies a stored version and breaks ties between versions. Positional, not business data.
ROW_ID = "row_id"

# Internal metadata columns passed between steps alongside the data.
FILE = "__file"
LINE = "__line"
POSITION = "__position"
PROBLEM = "__problem"
COPIES = "__copies"
LOAD_NO = "__load_no"
_WORKING_COLUMNS = {FILE, LINE, POSITION, PROBLEM, COPIES, LOAD_NO}


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [quoted(name) for name in names]


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains a dot."""
    return F.col(quoted(name))


def data_columns(df: DataFrame) -> list[str]:
    """Return all column names except the internal metadata columns."""
    return [name for name in df.columns if name not in _WORKING_COLUMNS]


def attribute_columns(df: DataFrame, key_column: str) -> list[str]:
    """Return the tracked attributes: non-key data columns whose changes create a new version."""
    excluded_columns = {key_column, ROW_ID, *AUDIT_TYPES}
    return [name for name in data_columns(df) if name not in excluded_columns]
