"""Expressions that compare two versions of a row, each given as a struct."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from stageloom.columns import quote_identifiers


def to_struct(names: Sequence[str]) -> Column:
    """Combine the named columns into a struct. Struct equality is null-safe for each field."""
    return F.expr(f"struct({', '.join(quote_identifiers(names)) or '0 AS __none'})")


def sort_prefix_hash(names: Sequence[str]) -> Column:
    """Return a hash to use as the leading key of a sort that only needs to group equal keys.

    Spark sorts on an eight-byte prefix of the first key and compares full rows only on ties. Ids
    and paths often share a prefix, so without the hash nearly every comparison would be a tie.
    """
    return F.xxhash64(*quote_identifiers(names))


def any_of(conditions: Sequence[Column]) -> Column:
    return reduce(or_, conditions) if conditions else F.lit(False)


def non_null_values_differ(old: str, new: str, names: Sequence[str]) -> str:
    """Build a SQL predicate that is true if any field differs and is non-null on both sides."""
    predicates = (f"{old}.{name} <> {new}.{name}" for name in quote_identifiers(names))
    return f"({' OR '.join(predicates) or 'false'})"


def concat_matching_names(
    names: Sequence[str], predicate: Callable[[str], Column]
) -> Column:
    """Return the names that satisfy ``predicate`` as a sorted, comma-separated string."""
    return F.concat_ws(",", *(F.when(predicate(name), name) for name in sorted(names)))


def concat_differing_names(old: Column, new: Column, names: Sequence[str]) -> Column:
    """Return the sorted, comma-separated names of fields that differ under null-safe equality."""
    return concat_matching_names(names, lambda name: ~old[name].eqNullSafe(new[name]))
