"""Expressions for floating-point values, which target tables store as integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BIGINT_LIMIT = float(2**63)


def is_finite(number: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above all other numbers."""
    return F.abs(number) < float("inf")


def fits_bigint(number: Column) -> Column:
    return (number >= -BIGINT_LIMIT) & (number < BIGINT_LIMIT)


def round_to_bigint(number: str) -> str:
    """Build SQL that rounds half to even and casts to bigint, returning null if out of range."""
    in_range = f"{number} >= -{BIGINT_LIMIT}D AND {number} < {BIGINT_LIMIT}D"
    return f"IF({in_range}, bigint(rint({number})), NULL)"
