"""Transformation steps that a job applies, in order, to each of its files."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageloom.columns import COPIES, POSITION, column, data_columns, quote_identifiers
from stageloom.functions.json import UNTYPED
from stageloom.functions.text import (
    email_domain,
    trim_and_lower_ascii,
    redact_addresses,
)
from stageloom.operators import privacy

EXTRACT_DOMAIN = "extract_domain_from_email"
TOKENIZE = "tokenize"
ENCRYPT = "encrypt"
REDACT = "redact_email_addresses"
DROP_COLUMN = "drop_column"
REMOVE_DUPLICATES = "remove_duplicates"


class DerivationSpec(NamedTuple):
    """A column expression builder and the names of its required and optional options."""

    expression: Callable[..., Column]
    required: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()


def _derive_token(text: Column, salt: str, normalize: bool = False) -> Column:
    return privacy.pseudonymize(trim_and_lower_ascii(text) if normalize else text, salt)


def _derive_ciphertext(text: Column, key: str) -> Column:
    return privacy.encrypt(text, bytes.fromhex(key))


# Registry of steps that derive a column from a string column. Add an entry for a custom step.
DERIVATIONS: dict[str, DerivationSpec] = {
    EXTRACT_DOMAIN: DerivationSpec(email_domain),
    REDACT: DerivationSpec(redact_addresses),
    TOKENIZE: DerivationSpec(_derive_token, ("salt",), ("normalize",)),
    ENCRYPT: DerivationSpec(_derive_ciphertext, ("key",)),
}


class MissingColumnError(KeyError):
    """Raised when a transformation references a column that is missing from its input."""


@dataclass(frozen=True)
class Step:
    """A single transformation. Unknown steps are no-ops and are reported by validation.

    ``options`` may contain secrets, so it is excluded from ``repr``.
    """

    kind: str | None
    input_column: str | None = None
    output_column: str | None = None
    drop_columns: tuple[str, ...] = ()
    options: Mapping[str, Any] = field(default_factory=dict, repr=False)

    @property
    def derives(self) -> bool:
        spec = DERIVATIONS.get(self.kind)
        return spec is not None and set(spec.required) <= set(self.options)

    @property
    def is_known(self) -> bool:
        return self.derives or self.kind in (DROP_COLUMN, REMOVE_DUPLICATES)

    @property
    def needs(self) -> tuple[str | None, ...]:
        return (self.input_column,) if self.derives else self.removes

    @property
    def adds(self) -> tuple[str, ...]:
        return (self.output_column,) if self.derives and self.output_column else ()

    @property
    def removes(self) -> tuple[str, ...]:
        return self.drop_columns if self.kind == DROP_COLUMN else ()

    def renamed(self, rename_map: Mapping[str, str]) -> Step:
        return replace(
            self,
            input_column=rename_map.get(self.input_column, self.input_column),
            output_column=rename_map.get(self.output_column, self.output_column),
            drop_columns=tuple(
                rename_map.get(name, name) for name in self.drop_columns
            ),
        )


def trace_columns(
    input_columns: Iterable[str], steps: Sequence[Step]
) -> tuple[list[str], list[str | None]]:
    """Return the output columns of the steps, and any columns missing when a step needs them."""
    available, missing = list(input_columns), []
    for step in steps:
        missing += [name for name in step.needs if name not in available]
        available = [
            name
            for name in dict.fromkeys([*available, *step.adds])
            if name not in step.removes
        ]
    return available, missing


def ends_with_deduplication(steps: Sequence[Step]) -> bool:
    """Return whether the last known step deduplicates, making a duplicate check unnecessary."""
    kinds = [step.kind for step in steps if step.is_known]
    return kinds[-1:] == [REMOVE_DUPLICATES]


def apply_steps(
    df: DataFrame, steps: Sequence[Step], scope: Sequence[str], *, strict: bool = True
) -> DataFrame:
    """Apply the steps in order. ``scope`` names the columns that identify a file.

    Column names must match exactly. Spark silently ignores a misspelled column in a drop, which
    could leak PII, so missing columns raise an error. With ``strict=False`` they count as null.
    """
    _, missing = trace_columns(df.columns, steps)
    if missing and strict:
        raise MissingColumnError(f"the input lacks {missing}")
    for step in steps:
        if step.adds:
            derive = DERIVATIONS[step.kind].expression
            text = get_text_column(df, step.input_column)
            df = df.withColumn(step.output_column, derive(text, **step.options))
        elif step.removes:
            df = df.select(
                *quote_identifiers(
                    name for name in df.columns if name not in step.removes
                )
            )
        elif step.kind == REMOVE_DUPLICATES:
            df = remove_duplicates(df, scope)
    return df


def remove_duplicates(df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Deduplicate records within ``scope``, keeping the first and treating nulls as equal.

    Keeps the minimum position and sums the copy counts, if those columns are present.
    """
    key_columns = list(dict.fromkeys([*scope, *data_columns(df)]))
    untyped = [name for name in key_columns if _is_untyped(df, name)]
    agg_exprs = [F.min(POSITION).alias(POSITION)] if POSITION in df.columns else []
    agg_exprs += [F.sum(COPIES).alias(COPIES)] if COPIES in df.columns else []
    if untyped:
        cells = F.array(*(column(name).cell for name in untyped))
        first_cells = (
            F.min_by(cells, POSITION) if POSITION in df.columns else F.min(cells)
        )
        agg_exprs.append(first_cells.alias("__cells"))
    if not agg_exprs:
        return df.select(*quote_identifiers(key_columns)).distinct()
    key_exprs = comparable_columns(df, key_columns)
    # Aggregating the cells requires a sort, which is much faster with a hash as the leading key.
    hash_prefix = [F.xxhash64(*key_exprs).alias("__prefix")] if untyped else []
    deduplicated_df = df.groupBy(*hash_prefix, *key_exprs).agg(*agg_exprs)
    restored_columns = {
        name: column(name).withField("cell", F.col("__cells")[i])
        for i, name in enumerate(untyped)
    }
    return deduplicated_df.withColumns(restored_columns).drop("__prefix", "__cells")


def comparable_columns(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return expressions that compare the given columns by their decoded values."""
    return [
        (
            column(name).dropFields("cell").alias(name)
            if _is_untyped(df, name)
            else column(name)
        )
        for name in columns
    ]


def get_text_column(df: DataFrame, name: str | None) -> Column:
    """Return a column's string values, or null for non-string values or a missing column."""
    if name in df.columns and _is_untyped(df, name):
        return column(name).text
    if name in df.columns and df.schema[name].dataType.simpleString() == "string":
        return column(name)
    return F.lit(None).cast("string")


def get_value_column(df: DataFrame, name: str | None) -> Column:
    """Return a column's values (as strings if it is untyped), or null if it is missing."""
    if name not in df.columns:
        return F.lit(None).cast("string")
    value = column(name)
    return F.coalesce(value.text, value.canonical) if _is_untyped(df, name) else value


def _is_untyped(df: DataFrame, name: str) -> bool:
    return df.schema[name].dataType.simpleString() == UNTYPED
