"""Strict JSON record parsing in a single pass of Spark's JSON parser.

``from_json`` accepts trailing garbage and does not distinguish the number 7 from the string "7",
so it cannot reliably detect corrupt files. Two preprocessing steps fix this.

First, a space is inserted before every quote. Outside a string it is whitespace; inside, it becomes
the string's last character. When every member is read as a string, the resulting *token* ends in a
space if and only if it was a JSON string. Second, a sentinel object is appended to the line. The
parser finds it at the expected position only if the line contains exactly one value. The sentinel's
key has no trailing space, so it cannot collide with input keys.

These functions take and return SQL strings because they apply to every field of a wide record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import ArrayType, DataType, StructType

from stageloom.columns import quoted, sql_string_literal
from stageloom.functions.numbers import BIGINT_LIMIT

# Schema for a value of any JSON type. Strings populate ``text``. Other values populate ``cell``,
# the staged representation, and ``canonical``, which matches if and only if the values are equal.
UNTYPED = "struct<text:string,canonical:string,cell:string>"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_INTEGER = "'^-?[0-9]+$'"


def parse_members(line: str, names: Sequence[str]) -> str:
    """Parse a line so that ``extract_object`` returns the tokens for ``names`` as _0, _1, ...

    Positional field names avoid collisions between keys that differ only in case.
    """
    named_fields = "".join(f"{quoted(name + ' ')}: string, " for name in names)
    positional_fields = "".join(f"_{i}: string, " for i in range(len(names)))
    parsed = _parse(line, f"struct<{named_fields}end: string>")
    return (
        f"cast({parsed} AS {_parsed_type(f'struct<{positional_fields}end: string>')})"
    )


def parse_all_members(line: str) -> str:
    """Parse a line so that ``extract_object`` returns a map from every key to its token.

    Keys have a trailing space, like string tokens. Duplicate keys produce multiple entries.
    """
    return _parse(line, "map<string, string>")


def extract_object(parsed: str) -> str:
    """Return the members of a parsed line, or null unless the line is exactly one JSON object."""
    return f"""
        IF({parsed}._corrupt_record IS NULL AND size({parsed}.values) = 2
               AND get({parsed}.values, 1).end IS NOT NULL,
           get({parsed}.values, 0), NULL)"""


def _parse(line: str, object_type: str) -> str:
    # Use Unicode escapes for escaped backslashes and quotes, so remaining quotes delimit strings.
    escaped = line
    for character in ("\\", '"'):
        short_escape = f"\\{character}"
        unicode_escape = f"\\u{ord(character):04x}"
        escaped = f"replace({escaped}, {sql_string_literal(short_escape)}, {sql_string_literal(unicode_escape)})"
    wrapped = f"""concat('{{"values":[', replace({escaped}, '"', ' "'), ',{{"end":"."}}]}}')"""
    return f"from_json({wrapped}, {sql_string_literal(_parsed_type(object_type))}, {_STRICT_JSON_OPTIONS})"


def _parsed_type(object_type: str) -> str:
    return f"struct<values: array<{object_type}>, _corrupt_record: string>"


def token_to_text(token: str) -> str:
    """Strip the trailing space added to a key or string token during parsing."""
    return f"left({token}, length({token}) - 1)"


def infer_token_type(token: str) -> str:
    return f"""
        CASE WHEN {token} IS NULL THEN 'null'
             WHEN endswith({token}, ' ') THEN 'text'
             WHEN {token} IN ('true', 'false') THEN 'boolean'
             WHEN startswith({token}, '{{') OR startswith({token}, '[') THEN 'nested'
             WHEN {token} RLIKE {_INTEGER} THEN 'integer'
             ELSE 'fraction' END"""


def token_to_scalar(token: str, data_type: str) -> str:
    """Convert a token that passed ``has_type`` to a string, boolean, bigint or double."""
    return (
        token_to_text(token)
        if data_type == "string"
        else f"try_cast({token} AS {data_type})"
    )


def _is_scalar(token: str, data_type: str) -> str:
    """Check a token's type: bigint accepts 64-bit integers, double any number in that range."""
    is_string = f"endswith({token}, ' ')"
    value = token_to_scalar(token, data_type)
    conditions = {
        "string": is_string,
        "boolean": f"{token} IN ('true', 'false')",
        "bigint": f"NOT {is_string} AND {value} IS NOT NULL",
        "double": f"NOT {is_string} AND {value} >= -{BIGINT_LIMIT}D AND {value} < {BIGINT_LIMIT}D",
    }
    if data_type not in conditions:
        raise ValueError(f"a JSON field cannot be declared as {data_type}")
    return f"({conditions[data_type]}) <=> true"


def has_type(token: str, data_type: DataType) -> str:
    """Check whether a token is null or matches ``data_type``, recursing into nested values."""
    if isinstance(data_type, ArrayType):
        element_check = has_type("element", data_type.elementType)
        array_check = (
            f"forall(from_json({token}, 'array<string>'), element -> {element_check})"
        )
        predicate = (
            f"startswith({token}, '[') AND endswith({token}, ']') AND {array_check}"
        )
    elif isinstance(data_type, StructType):
        field_checks = [
            has_type(
                f"from_json({token}, {sql_string_literal(f'{name} string')}).{name}",
                field.dataType,
            )
            for field in data_type
            for name in [quoted(field.name + " ")]
        ]
        predicate = " AND ".join(
            [f"startswith({token}, '{{') AND endswith({token}, '}}')", *field_checks]
        )
    else:
        predicate = _is_scalar(token, data_type.simpleString())
    return f"({token} IS NULL OR {predicate})"


def token_to_untyped(token: str) -> str:
    """Convert a token to an ``UNTYPED`` struct.

    ``canonical`` normalizes whitespace, escapes, key order and number formatting.
    In ``cell``, numbers are rounded half to even and nested values are compact JSON.
    """
    number = f"try_cast({token} AS double)"
    rounded = f"string(try_cast(rint({number}) AS bigint))"
    compact = f"""replace({token}, ' "', '"')"""
    # Spark's JSON writer escapes characters above U+FFFF as surrogate pairs.
    surrogate_pairs = rf"regexp_extract_all({token}, r'\\uD[89AB][0-9A-F]{{2}}\\uD[C-F][0-9A-F]{{2}}', 0)"
    character = r"decode(unhex(replace(pair, r'\u')), 'UTF-16BE')"
    exprs_by_type = {
        "boolean": (token, f"initcap({token})"),
        "integer": (token, token),
        "fraction": (
            f"IF({number} = rint({number}), coalesce({rounded}, {token}), {token})",
            f"coalesce({rounded}, format_string('%.0f', {number}))",
        ),
        "nested": (
            f"to_json(try_parse_json({token}))",
            f"aggregate({surrogate_pairs}, {compact}, (done, pair) -> replace(done, pair, {character}))",
        ),
    }
    when_clauses = " ".join(
        f"WHEN '{token_type}' THEN cast(struct(NULL, {canonical}, {cell}) AS {UNTYPED})"
        for token_type, (canonical, cell) in exprs_by_type.items()
    )
    return f"""
        transform(array({infer_token_type(token)}), kind -> CASE kind
            WHEN 'text' THEN cast(struct({token_to_text(token)}, NULL, NULL) AS {UNTYPED})
            {when_clauses} END)[0]"""
