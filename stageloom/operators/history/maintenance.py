"""Audit and maintenance operations for SCD Type 2 tables. All repairs are idempotent."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stageloom.columns import ROW_ID, attribute_columns
from stageloom.functions.compare import concat_differing_names, to_struct
from stageloom.operators.history.rebuild import latest_per_source
from stageloom.operators.history.timeline import (
    TIME_ORDER,
    drop_null_keys,
    version_order,
    with_valid_to,
)
from stageloom.operators.skew import salted_join


def audit(
    history: DataFrame, key: str, grace_period: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return one row per key and violated invariant (``problem``), with ``n_versions`` affected.

    A version may be closed up to ``grace_period`` after its successor was staged.
    """
    current_flag = F.col("is_current")
    closed_at = F.col("deactivated_date")
    is_consistent = ((current_flag == "Y") & closed_at.isNull()) | (
        (current_flag == "N") & closed_at.isNotNull()
    )
    version_checks = {
        "flag_mismatch": ~is_consistent.eqNullSafe(True),
        "closed_early": closed_at < F.col("etl_datetime"),
        "closed_late": closed_at > F.col("valid_to") + grace_period,
    }
    n_versions = F.col("n")
    n_current = F.col("n_current")
    violation_counts = {
        "no_current": F.when(F.sum(n_current) == 0, F.sum(n_versions)),
        "many_current": F.when(F.sum(n_current) > 1, F.sum(n_current)),
        "same_source": F.sum(F.when(n_versions > 1, n_versions)),
        **{problem: F.sum(problem) for problem in version_checks},
    }
    violations = (
        with_valid_to(history, key)
        .groupBy(key, "created_by")
        .agg(
            F.count("*").alias("n"),
            F.count_if(current_flag == "Y").alias("n_current"),
            *(
                F.count_if(condition).alias(problem)
                for problem, condition in version_checks.items()
            ),
        )
        .groupBy(key)
        .agg(*(count.alias(problem) for problem, count in violation_counts.items()))
        .unpivot(key, list(violation_counts), "problem", "n_versions")
    )
    null_key_violations = (
        history.filter(F.col(key).isNull())
        .groupBy(key)
        .agg(F.lit("null_id").alias("problem"), F.count("*").alias("n_versions"))
    )
    return violations.filter(F.col("n_versions") > 0).unionByName(null_key_violations)


def repair(history: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key and source, and close each version exactly when the next one starts."""
    next_start = F.lead("etl_datetime").over(
        Window.partitionBy(key).orderBy(*TIME_ORDER)
    )
    return (
        latest_per_source(history, key)
        .withColumn("deactivated_date", next_start)
        .withColumn(
            "is_current", F.when(F.col("deactivated_date").isNull(), "Y").otherwise("N")
        )
    )


def compact(history: DataFrame, key: str) -> DataFrame:
    """Merge each run of consecutive identical versions into its first version.

    The merged version takes ``is_current`` and ``deactivated_date`` from the last version in the
    run, and ``n_merged`` holds the run length. Drop ``n_merged`` before writing, or store it as the
    table's remark; as a regular column it would be treated as an attribute.
    """
    values = to_struct(attribute_columns(history, key))
    versions = drop_null_keys(history, key)
    window = version_order(versions, key)
    is_run_start = ~values.eqNullSafe(F.col("__before"))
    is_run_end = ~values.eqNullSafe(F.col("__after"))
    run_boundaries = (
        window.scan(
            versions,
            previous={"__before": values},
            following={"__after": values},
            running={"__place": F.lit(1)},
        )
        .select(
            *history.columns,
            "__place",
            is_run_start.alias("__starts"),
            F.when(
                is_run_end, F.struct("is_current", "deactivated_date", "__place")
            ).alias("__end"),
        )
        .filter(F.col("__starts") | F.col("__end").isNotNull())
    )
    run_end = F.coalesce("__end", "__later_end")
    compacted = (
        window.scan(run_boundaries, following={"__later_end": F.col("__end")})
        .filter("__starts")
        .withColumns(
            {
                "is_current": run_end.is_current,
                "deactivated_date": run_end.deactivated_date,
            }
        )
        .select(
            *history.columns,
            (run_end["__place"] - F.col("__place") + 1).alias("n_merged"),
        )
    )
    null_key_rows = history.filter(F.col(key).isNull()).withColumn(
        "n_merged", F.lit(1).cast("bigint")
    )
    return compacted.unionByName(null_key_rows)


def roll_back(history: DataFrame, key: str, last_source: str) -> DataFrame:
    """Remove versions from sources after ``last_source`` and reopen the ones they superseded."""
    is_retained = F.col("created_by") <= last_source
    versions_to_reopen = (
        drop_null_keys(history, key)
        .groupBy(key)
        .agg(
            F.max(F.when(is_retained, F.struct("created_by", ROW_ID)))[ROW_ID].alias(
                ROW_ID
            ),
            F.any_value(F.when(~is_retained, True), ignoreNulls=True).alias("__reopen"),
        )
        .filter(F.col("__reopen") & F.col(ROW_ID).isNotNull())
        .drop(key)
    )
    should_reopen = F.col("__reopen").isNotNull()
    return (
        history.filter(is_retained)
        .join(versions_to_reopen, ROW_ID, "left")
        .withColumns(
            {
                "is_current": F.when(should_reopen, "Y").otherwise(F.col("is_current")),
                "deactivated_date": F.when(~should_reopen, F.col("deactivated_date")),
            }
        )
        .select(*history.columns)
    )


def find_superseded_before(history: DataFrame, key: str, cutoff: datetime) -> DataFrame:
    """Return the closed versions whose successor was staged before ``cutoff``."""
    is_superseded = (F.col("is_current") == "N") & (F.col("valid_to") < cutoff)
    return with_valid_to(history, key).filter(is_superseded).select(*history.columns)


def purge_absent(history: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Delete all versions of keys that are missing from ``source``. Rows with null keys are kept."""
    matched = salted_join(
        drop_null_keys(history, key), source.select(key).distinct(), [key], "left_semi"
    )
    return history.filter(F.col(key).isNull()).unionByName(matched)


def reconcile(
    target: DataFrame,
    source: DataFrame,
    key: str,
    sides: tuple[str, str] = ("target", "source"),
) -> DataFrame:
    """Compare two tables with unique keys, returning ``outcome`` and ``differing_columns`` per key."""
    attributes = attribute_columns(source, key)
    target_values = F.col("stored")
    source_values = F.col("exported")
    outcome = (
        F.when(target_values.isNull(), f"only_{sides[1]}")
        .when(source_values.isNull(), f"only_{sides[0]}")
        .when(target_values != source_values, "differs")
        .otherwise("equal")
    )
    diff = F.when(
        target_values != source_values,
        concat_differing_names(target_values, source_values, attributes),
    )
    return (
        target.select(key, to_struct(attributes).alias("stored"))
        .join(source.select(key, to_struct(attributes).alias("exported")), key, "full")
        .select(key, outcome.alias("outcome"), diff.alias("differing_columns"))
    )


def find_dangling_references(
    history: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return versions whose ``foreign_key`` is 'missing' from ``parent`` or arrived there 'late'."""
    first_seen = parent.groupBy(F.col(parent_key).alias(foreign_key)).agg(
        F.min("etl_datetime").alias("known_at")
    )
    known_at = F.col("known_at")
    problem = F.when(known_at.isNull(), "missing").when(
        known_at > F.col("etl_datetime"), "late"
    )
    return (
        salted_join(drop_null_keys(history, foreign_key), first_seen, [foreign_key])
        .withColumn("problem", problem)
        .filter(F.col("problem").isNotNull())
    )
