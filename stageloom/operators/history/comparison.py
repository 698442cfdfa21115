"""Change detection between incoming rows and their key's open versions, using the classic rule.

A row is compared with every *eligible* version: one that has no ``deactivated_date`` and whose
``created_by`` is less than or equal to the row's. They *differ* if any attribute is non-null on both
sides and the values are unequal.

Most keys have one open version, which a direct join finds. For keys with many, pairwise comparison
would be quadratic. However, a row and a version that do not differ match on every attribute that is
non-null in both. Each side is therefore projected onto the non-null attributes of each null pattern
on the other side, and an equi-join on that projection returns exactly the matching pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageloom.columns import (
    ROW_ID,
    attribute_columns,
    column,
    quoted,
    quote_identifiers,
)
from stageloom.functions.compare import non_null_values_differ, to_struct
from stageloom.operators.skew import OversizedKeys, salted_join

N_DIFFERING = "__n_differing"

_MAX_DIRECT_VERSIONS = 64

_VALUES, _VERSION = "__values", "__version"
_ROW_PATTERN = "__row_pattern"
_VERSION_PATTERN = "__version_pattern"
_SHARED = "__shared"

_Comparison = Callable[[DataFrame, DataFrame], DataFrame]


def is_open() -> Column:
    return F.col("deactivated_date").isNull()


def count_differing(
    rows: DataFrame, history: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Add ``N_DIFFERING``, the number of eligible versions from which each row differs.

    ``rows`` must be distinct.
    """

    def is_eligible(version: Column) -> Column:
        return version.created_by <= F.col("created_by")

    def compare_directly(rows: DataFrame, versions: DataFrame) -> DataFrame:
        differs_sql = non_null_values_differ("old.values", _VALUES, attributes)
        differing = F.expr(
            f"filter(__open, old -> old.created_by <= created_by AND {differs_sql})"
        )
        versions_by_key = versions.groupBy(quoted(key)).agg(
            F.collect_list(_VERSION).alias("__open")
        )
        n_differing = F.coalesce(F.array_size(differing), F.lit(0))
        with_counts = salted_join(rows, versions_by_key, [key]).withColumn(
            N_DIFFERING, n_differing.cast("bigint")
        )
        return with_counts.drop("__open")

    def compare_by_pattern(rows: DataFrame, versions: DataFrame) -> DataFrame:
        def count_by_source(
            versions: DataFrame, group_columns: list[str], alias: str
        ) -> DataFrame:
            return (
                versions.groupBy(
                    *quote_identifiers(group_columns), f"{_VERSION}.created_by"
                )
                .agg(F.count("*").alias("__n"))
                .groupBy(*quote_identifiers(group_columns))
                .agg(F.collect_list(F.struct("created_by", "__n")).alias(alias))
            )

        def count_eligible(counts_column: str) -> Column:
            counts = F.filter(counts_column, is_eligible)["__n"]
            total = F.aggregate(counts, F.lit(0).cast("bigint"), lambda acc, n: acc + n)
            return F.coalesce(total, F.lit(0))

        projected_rows, projected_versions, join_keys = _project_by_null_pattern(
            rows, versions, key, attributes
        )
        with_patterns = versions.withColumn(
            _VERSION_PATTERN, _null_pattern(_version_values(), attributes)
        )
        total_counts = count_by_source(with_patterns, [key, _VERSION_PATTERN], "__all")
        match_counts = count_by_source(projected_versions, join_keys, "__agreeing")
        with_counts = salted_join(
            salted_join(projected_rows, total_counts, [key, _VERSION_PATTERN]),
            match_counts,
            join_keys,
        )
        n_differing = F.sum(count_eligible("__all") - count_eligible("__agreeing"))
        return with_counts.groupBy(*quote_identifiers(rows.columns)).agg(
            n_differing.alias(N_DIFFERING)
        )

    rows = rows.withColumn(_VALUES, to_struct(attributes))
    versions = _get_open_versions(history, key, attributes)
    return _compare(rows, versions, key, compare_directly, compare_by_pattern).drop(
        _VALUES
    )


def preview_actions(batches: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Add the ``action`` a load would take for each incoming row if it were loaded on its own."""
    existing_keys = history.groupBy(key).agg(
        F.min(F.when(is_open(), F.col("created_by"))).alias("__oldest_open"),
        F.lit(True).alias("__known"),
    )
    joined = salted_join(batches, existing_keys, [key])
    with_counts = count_differing(joined, history, key, attribute_columns(batches, key))
    action = (
        F.when(F.col(key).isNull(), "null_id")
        .when(F.col("__known").isNull(), "new")
        .when(F.col("__oldest_open").isNull(), "no_open_version")
        .when(F.col("__oldest_open") > F.col("created_by"), "stale")
        .when(F.col(N_DIFFERING) > 0, "changed")
        .otherwise("unchanged")
    )
    return with_counts.select(
        *batches.columns,
        action.alias("action"),
        F.col(N_DIFFERING).alias("n_differing"),
    )


def find_missed_null_changes(
    batches: DataFrame, history: DataFrame, key: str
) -> DataFrame:
    """Return attribute changes to or from null where the classic rule detects no change."""
    attributes = attribute_columns(batches, key)
    versions = _get_open_versions(history, key, attributes, ROW_ID)
    rows = batches.select(
        key, ROW_ID, "created_by", to_struct(attributes).alias(_VALUES)
    )
    old, new = _version_values(), F.col(_VALUES)

    def compare_directly(rows: DataFrame, versions: DataFrame) -> DataFrame:
        differs = F.expr(
            non_null_values_differ(f"{_VERSION}.values", _VALUES, attributes)
        )
        return salted_join(rows, versions, [key], "inner").filter(
            ~differs.eqNullSafe(True)
        )

    def compare_by_pattern(rows: DataFrame, versions: DataFrame) -> DataFrame:
        projected_rows, projected_versions, join_keys = _project_by_null_pattern(
            rows, versions, key, attributes
        )
        pattern_mismatches = projected_rows.filter(
            F.col(_ROW_PATTERN) != F.col(_VERSION_PATTERN)
        )
        matches = salted_join(
            pattern_mismatches, projected_versions, join_keys, "inner"
        )
        return matches.select(*rows.columns, _VERSION)

    def describe_null_change(name: str) -> Column:
        return F.when(
            old[name].isNull() != new[name].isNull(),
            F.struct(
                F.lit(name).alias("column_name"),
                F.when(old[name].isNull(), "filled")
                .otherwise("cleared")
                .alias("direction"),
                F.coalesce(old[name], new[name]).cast("string").alias("known_value"),
            ),
        )

    return (
        _compare(rows, versions, key, compare_directly, compare_by_pattern)
        .filter(F.col(_VERSION).created_by <= F.col("created_by"))
        .select(
            F.col(ROW_ID).alias("batch_row_id"),
            F.col(_VERSION)[ROW_ID].alias("history_row_id"),
            key,
            F.inline(F.array(*map(describe_null_change, attributes))),
        )
        .filter(F.col("column_name").isNotNull())
    )


def _get_open_versions(
    history: DataFrame, key: str, attributes: Sequence[str], *extra_columns: str
) -> DataFrame:
    version = F.struct(
        "created_by", to_struct(attributes).alias("values"), *extra_columns
    )
    versions = history.filter(column(key).isNotNull() & is_open())
    return versions.select(quoted(key), version.alias(_VERSION))


def _version_values() -> Column:
    return F.col(_VERSION)["values"]


def _compare(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    direct_fn: _Comparison,
    pattern_fn: _Comparison,
) -> DataFrame:
    """Compare keys with few open versions directly, and skewed keys by null pattern."""
    skewed_keys = OversizedKeys(versions, key, _MAX_DIRECT_VERSIONS)
    if not skewed_keys.exist:
        return direct_fn(rows, versions)
    regular, skewed = zip(skewed_keys.split(rows), skewed_keys.split(versions))
    return direct_fn(*regular).unionByName(pattern_fn(*skewed))


def _null_pattern(values: Column, attributes: Sequence[str]) -> Column:
    return F.array(*(values[name].isNotNull() for name in attributes))


def _project_by_null_pattern(
    rows: DataFrame, versions: DataFrame, key: str, attributes: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Project each side once per null pattern of the other, and return both with the join keys."""
    rows = rows.withColumn(_ROW_PATTERN, _null_pattern(F.col(_VALUES), attributes))
    versions = versions.withColumn(
        _VERSION_PATTERN, _null_pattern(_version_values(), attributes)
    )

    def project(
        df: DataFrame, values: Column, other: DataFrame, pattern: str
    ) -> DataFrame:
        shared = (
            F.when(F.col(pattern)[i], values[name]).alias(name)
            for i, name in enumerate(attributes)
        )
        patterns = other.select(quoted(key), pattern).distinct()
        return salted_join(df, patterns, [key], "inner").withColumn(
            _SHARED, F.struct(*shared)
        )

    return (
        project(rows, F.col(_VALUES), versions, _VERSION_PATTERN),
        project(versions, _version_values(), rows, _ROW_PATTERN),
        [key, _ROW_PATTERN, _VERSION_PATTERN, _SHARED],
    )
