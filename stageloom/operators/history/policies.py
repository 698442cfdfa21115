"""Guarded load with per-column change policies, so only tracked changes create new versions.

The last row per batch and key is applied, unless the key already has a version whose source sorts
at or after the batch. The row creates a version only if a *tracked* column differs. Its *volatile*
values overwrite the latest version at that point, and its *corrected* values overwrite all versions
of the key. Loading a batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stageloom.columns import ROW_ID, attribute_columns, column, quote_identifiers
from stageloom.operators.history.guarded import KEY, contenders, is_current
from stageloom.operators.skew import salted_join

TRACKED = "tracked"
VOLATILE = "volatile"
CORRECTED = "corrected"


@dataclass(frozen=True)
class ColumnPolicies:
    """Names of the volatile and corrected columns. All other attributes are tracked."""

    volatile: tuple[str, ...] = ()
    corrected: tuple[str, ...] = ()

    @classmethod
    def from_mapping(cls, policies: Mapping[str, str]) -> ColumnPolicies:
        """Parse a mapping of column names to 'tracked', 'volatile' or 'corrected'."""
        if unknown := set(policies.values()) - {TRACKED, VOLATILE, CORRECTED}:
            raise ValueError(f"unknown column policies {sorted(unknown)}")

        def get_columns(policy: str) -> tuple[str, ...]:
            return tuple(name.lower() for name in policies if policies[name] == policy)

        return cls(get_columns(VOLATILE), get_columns(CORRECTED))


def compute_policy_changes(
    history: DataFrame, batches: DataFrame, key: str, policies: ColumnPolicies
) -> DataFrame:
    """Compute the latest-version update and new versions for each key with an applicable batch row.

    Each version represents a run of consecutive rows with identical tracked columns. ``volatile``
    comes from the last row in the run, and ``corrected`` from the last row for the key.
    """
    untracked = [*policies.volatile, *policies.corrected]
    if unknown := set(untracked) - set(attribute_columns(history, key)):
        raise ValueError(
            f"there are policies for {sorted(unknown)}, which are no attributes"
        )
    window = Window.partitionBy(KEY).orderBy("load_order")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_stored = F.col("load_order").isNull()
    values = F.col("values")
    is_stale = F.col("rank") <= F.first(F.when(is_stored, F.col("rank"))).over(window)
    is_run_end = F.lead("starts_run", default=True).over(window)
    next_run_end = F.expr("lead(run_end) IGNORE NULLS").over(window)
    return (
        contenders(history, batches, key, uncompared=untracked)
        .withColumn("counts", is_stored | ~is_stale.eqNullSafe(True))
        .filter("counts")
        .withColumn(
            "starts_run", is_stored | ~values.eqNullSafe(F.lag(values).over(window))
        )
        .withColumn("run_end", F.when(is_run_end, F.struct("carried")))
        .withColumn("volatile", F.coalesce("run_end", next_run_end)["carried"])
        .withColumn("corrected", F.last("carried").over(unbounded_window))
        .filter(F.col("starts_run") & F.col("corrected").isNotNull())
        .select(
            KEY,
            F.when(is_stored, F.col("tie_break")).alias("stored_id"),
            "values",
            "volatile",
            "corrected",
            "etl_datetime",
            "created_by",
            F.lead(F.struct("etl_datetime")).over(window).alias("successor"),
        )
    )


def apply_changes(
    history: DataFrame, changes: DataFrame, key: str, policies: ColumnPolicies
) -> DataFrame:
    """Apply ``compute_policy_changes`` output to ``history``. New versions must have a row ID."""
    is_new = F.col("stored_id").isNull()
    inserts = changes.filter(is_new).select(
        ROW_ID,
        F.col(KEY).alias(key),
        "values.*",
        *(F.col("volatile")[name].alias(name) for name in policies.volatile),
        *(F.col("corrected")[name].alias(name) for name in policies.corrected),
        F.when(F.col("successor").isNull(), "Y").otherwise("N").alias("is_current"),
        "etl_datetime",
        "created_by",
        F.col("successor.etl_datetime").alias("deactivated_date"),
    )

    update = F.col("__update")
    update_struct = F.struct("stored_id", "volatile", "corrected", "successor").alias(
        "__update"
    )
    updates = changes.filter(~is_new).select(F.col(KEY).alias(key), update_struct)
    should_overwrite = (F.col(ROW_ID) == update["stored_id"]) & update[
        "volatile"
    ].isNotNull()
    should_close = is_current() & update["successor"].isNotNull()
    update_rules = {
        **{
            name: (should_overwrite, update["volatile"][name])
            for name in policies.volatile
        },
        **{
            name: (update.isNotNull(), update["corrected"][name])
            for name in policies.corrected
        },
        "is_current": (should_close, "N"),
        "deactivated_date": (should_close, update["successor"]["etl_datetime"]),
    }
    updated = salted_join(history, updates, [key]).withColumns(
        {
            name: F.when(*rule).otherwise(column(name))
            for name, rule in update_rules.items()
        }
    )
    columns = quote_identifiers(history.columns)
    return updated.select(*columns).union(inserts.select(*columns))
