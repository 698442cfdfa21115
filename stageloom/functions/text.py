"""Expressions for strings, email addresses and file names."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum string length for a target column, in code points.
MAX_TEXT_LENGTH = 1000

# Matches an email address in free text and captures its domain. Anchoring to the end of the last
# match or the start of a word keeps the search linear on long text without addresses.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@([A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)"

_NUMBER_WIDTH = 20


def email_domain(address: Column | str) -> Column:
    """Return the second ``@``-delimited part (``b`` for ``a@b@c``), or null without an ``@``."""
    return F.get(F.split(address, "@", 3), 1)


def is_email(address: Column) -> Column:
    """Check for exactly one ``@`` with text on both sides."""
    return address.rlike(r"\A[^@]++@[^@]++\z")


def empty_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def is_missing(text: Column | str) -> Column:
    """Check whether the text is null or empty. The result is never null."""
    return empty_to_null(text).isNull()


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.ltrim(line) == ""


def is_too_long(text: Column | str) -> Column:
    return F.length(text) > MAX_TEXT_LENGTH


def trim_and_lower_ascii(text: Column | str) -> Column:
    """Trim surrounding spaces and lowercase only ASCII letters, regardless of locale."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def redact_addresses(text: Column | str) -> Column:
    """Mask the local part of each email address with ``***``."""
    return F.regexp_replace(text, _EMAIL_PATTERN, "***@$1")


def contains_email(text: Column) -> Column:
    return text.contains("@") & text.rlike(_EMAIL_PATTERN)


def count_emails(text: Column | str) -> Column:
    return F.regexp_count(text, F.lit(_EMAIL_PATTERN)).cast("bigint")


def file_name(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def parent_dir(path: Column | str) -> Column:
    """Return the path up to and including its last slash."""
    return F.regexp_replace(path, r"[^/]*\z", "")


def file_stem(path: Column | str) -> Column:
    """The name without folder and last suffix: ``/in/a.json.txt`` gives ``a.json``."""
    return F.regexp_replace(file_name(path), r"(?s)(?<=.)\.[^.]*\z", "")


def natural_order(name: Column) -> Column:
    """Return a natural sort key that orders numbers by value, so ``_10`` sorts after ``_9``."""
    zero_padded = F.regexp_replace(name, "[0-9]+", "0" * _NUMBER_WIDTH + "$0")
    excess_zeros = f"(?<![0-9])0{{1,{_NUMBER_WIDTH}}}(?=[0-9]{{{_NUMBER_WIDTH}}})"
    return F.struct(
        F.regexp_replace(zero_padded, excess_zeros, "").alias("padded"),
        name.alias("name"),
    )
