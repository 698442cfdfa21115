"""Expressions for parsing, validating and formatting staged CSV records and fields.

Fields are comma-delimited. A field containing a comma, quote or line break is quoted, with embedded
quotes doubled. Empty fields are null. Backslashes and spaces are treated literally.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stageloom.functions.text import MAX_TEXT_LENGTH

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Maps the four supported target column types to their warehouse SQL types.
SQL_TYPES = {
    "bigint": "bigint",
    "boolean": "boolean",
    "string": f"varchar({MAX_TEXT_LENGTH})",
    "timestamp": "timestamptz",
}

_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",\n]*+)'
_CLOSED_FIELD = r'(?:"(?:[^"\n]++|"")*+"[^",\n]*+|(?!")[^,\n]*+)'
_INTEGER = r"\A-?[0-9]++\z"
_NUMERAL = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_TIMESTAMP = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def has_valid_quoting(record: Column) -> Column:
    return record.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def is_single_line_record(record: Column) -> Column:
    """Check that a record is one line with no unclosed quotes. Quoting may still be malformed."""
    return record.rlike(rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z")


def quote_field(text: Column) -> Column:
    return F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))


def split_record(record: Column) -> Column:
    """Split a record into unquoted fields, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        inner = F.substr(field, F.lit(2), F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.regexp_replace(inner, '""', '"')
        ).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    is_unquoted_line = ~record.contains('"') & ~record.contains("\n")
    return F.when(is_unquoted_line, F.split(record, ",")).when(
        has_valid_quoting(record), F.transform(fields, unquote)
    )


def is_numeric(field: Column) -> Column:
    return field.rlike(_NUMERAL)


def is_boolean(field: Column) -> Column:
    return field.isin("True", "False")


def is_valid_for_type(field: Column, data_type: str) -> Column:
    """Check whether a field can be bulk loaded as ``data_type``. Return null for a null field."""
    if data_type == "string":
        return F.length(field) <= MAX_TEXT_LENGTH
    if data_type == "boolean":
        return is_boolean(field)
    pattern = {"bigint": _INTEGER, "timestamp": _TIMESTAMP}[data_type]
    return F.when(field.rlike(pattern), field.try_cast(data_type).isNotNull()).when(
        field.isNotNull(), False
    )


def to_csv_field(value: Column, data_type: str) -> Column:
    """Format a value as a staged CSV field."""
    if data_type == "boolean":
        return F.initcap(value.cast("string"))
    if data_type == "timestamp":
        return F.date_format(value, TIMESTAMP_FORMAT)
    return value.cast("string")
