"""Data quality checks that report failure counts. The caller decides how to handle failures."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageloom.columns import column, data_columns
from stageloom.operators.transformations import (
    DerivationSpec,
    comparable_columns,
    get_value_column,
)

CHECK_NULL = "check_column_null"
CHECK_DUPLICATE = "check_duplicate"

_RESULT_TYPE = "struct<check_no:bigint,check_name:string,n_rows:bigint,n_bad:bigint>"


def _in_range(value: Column, between: Sequence[float | None]) -> Column:
    (low, high), number = between, value.try_cast("double")
    return (F.lit(low is None) | (number >= low)) & (
        F.lit(high is None) | (number <= high)
    )


def _within_max_length(value: Column, max_length: int) -> Column:
    return F.length(value.cast("string")) <= max_length


def _matches_pattern(value: Column, pattern: str) -> Column:
    return value.cast("string").rlike(rf"\A(?:{pattern})\z")


def _in_allowed_values(value: Column, values: Sequence[Any]) -> Column:
    return value.cast("string").isin(
        [F.lit(allowed).cast("string") for allowed in values]
    )


# Registry of checks applied to each non-null value of a column. Add an entry for a custom check.
VALUE_CHECKS: dict[str, DerivationSpec] = {
    "check_range": DerivationSpec(_in_range, ("between",)),
    "check_length": DerivationSpec(_within_max_length, ("max_length",)),
    "check_pattern": DerivationSpec(_matches_pattern, ("pattern",)),
    "check_values": DerivationSpec(_in_allowed_values, ("values",)),
}


@dataclass(frozen=True)
class Check:
    """A data quality check configured for a job. Unrecognized checks are skipped.

    In a guarded job, setting ``quarantine`` also quarantines the records that fail the check.
    """

    kind: str | None
    input_column: str | None = None
    options: Mapping[str, Any] = field(default_factory=dict)
    quarantine: bool = False

    @property
    def is_known(self) -> bool:
        if spec := VALUE_CHECKS.get(self.kind):
            return set(spec.required) <= set(self.options)
        return self.kind in (CHECK_NULL, CHECK_DUPLICATE)

    @property
    def needs(self) -> tuple[str | None, ...]:
        return (
            (self.input_column,)
            if self.is_known and self.kind != CHECK_DUPLICATE
            else ()
        )

    def fails(self, records: DataFrame) -> Column:
        """Return whether a record fails this column check. A missing column is treated as null."""
        if self.kind == CHECK_NULL:
            is_present = self.input_column in records.columns
            return column(self.input_column).isNull() if is_present else F.lit(True)
        value = get_value_column(records, self.input_column)
        is_valid = VALUE_CHECKS[self.kind].expression(value, **self.options)
        return value.isNotNull() & ~is_valid.eqNullSafe(True)


def run_checks(
    records: DataFrame,
    checks: Sequence[Check],
    file_column: str,
    *,
    distinct: bool = False,
) -> DataFrame:
    """Return ``check_no``, ``check_name``, counts and ``passed`` per file and recognized check.

    All checks run in a single pass. A missing column is treated as null. Set ``distinct`` if the
    records are known to be unique, to skip the shuffle for duplicate detection.
    """
    column_names = [name for name in data_columns(records) if name != file_column]
    if distinct or all(check.kind != CHECK_DUPLICATE for check in checks):
        record_counts = records.withColumn("__n", F.lit(1))
    else:
        grouped = records.groupBy(
            file_column, *comparable_columns(records, column_names)
        )
        record_counts = grouped.agg(F.count("*").alias("__n"))

    def build_result(check_no: int, check: Check) -> Column:
        if check.kind == CHECK_DUPLICATE:
            n_bad = F.sum(F.col("__n") - 1)
        else:
            n_bad = F.sum(F.when(check.fails(records), F.col("__n")).otherwise(0))
        return F.struct(F.lit(check_no), F.lit(check.kind), F.sum("__n"), n_bad).cast(
            _RESULT_TYPE
        )

    results = [
        build_result(i, check) for i, check in enumerate(checks, 1) if check.is_known
    ]
    return (
        record_counts.groupBy(file_column)
        .agg(F.array(*results).cast(f"array<{_RESULT_TYPE}>").alias("results"))
        .select(file_column, F.inline("results"))
        .withColumn("passed", F.col("n_bad") == 0)
    )


@dataclass(frozen=True)
class Expectation:
    """A condition that a column's values should meet. Nulls are skipped unless ``checks_nulls``."""

    name: str
    column: str
    holds: Callable[[Column], Column]
    checks_nulls: bool = False


def run_expectations(
    records: DataFrame,
    expectations: Sequence[Expectation],
    file_column: str,
    unique: tuple[str, str],
    max_failure_percent: int = 1,
) -> DataFrame:
    """Return ``n_checked``, ``n_failed`` and ``passed`` per file and ``rule_name``.

    ``unique`` is the (rule name, column) of an additional per-file uniqueness rule. The other
    rules are pre-aggregated by that column, so all rules share one shuffle.
    """
    unique_rule_name, unique_column = unique

    def build_counts(rule: Expectation) -> tuple[Column, Column]:
        value = F.col(rule.column)
        is_checked = F.lit(True) if rule.checks_nulls else value.isNotNull()
        return F.count_if(is_checked), F.count_if(is_checked & ~rule.holds(value))

    value_count = F.count(unique_column)
    rule_counts = {rule.name: build_counts(rule) for rule in expectations}
    rule_counts[unique_rule_name] = (
        value_count,
        F.when(value_count > 1, value_count).otherwise(0),
    )

    def pack_counts(n_checked: Column, n_failed: Column, name: str) -> Column:
        return F.struct(n_checked.alias("n_checked"), n_failed.alias("n_failed")).alias(
            name
        )

    return (
        records.groupBy(file_column, unique_column)
        .agg(*(pack_counts(*counts, name) for name, counts in rule_counts.items()))
        .groupBy(file_column)
        .agg(
            *(
                pack_counts(F.sum(f"{n}.n_checked"), F.sum(f"{n}.n_failed"), n)
                for n in rule_counts
            )
        )
        .unpivot(file_column, list(rule_counts), "rule_name", "counts")
        .select(file_column, "rule_name", "counts.*")
        .withColumn(
            "passed",
            100 * F.col("n_failed") <= max_failure_percent * F.col("n_checked"),
        )
    )
