"""Statistical models fitted to the loaded history: value profiles and change rates.

Spark aggregates the history into a few parameters, which are embedded in plain column expressions.
Applying a model therefore only requires a scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageloom.operators.history.timeline import drop_null_keys
from stageloom.operators.profiling import unpivot_columns
from stageloom.operators.skew import SkewAwareWindow
from stageloom.sources.small import collect_small

_SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class ValueProfile:
    """A column's expected range or set of values, with its coverage of the training data."""

    column: str
    n_values: int
    n_usual: int
    bounds: tuple[int, int] | None = None
    values: tuple[str, ...] = ()

    def is_usual(self) -> Column:
        value = F.col(self.column)
        return (
            value.between(*self.bounds)
            if self.bounds
            else value.isin(list(self.values))
        )


def _count_values(
    history: DataFrame, columns: Sequence[str]
) -> tuple[dict[str, int], Column]:
    """Return non-null counts per column, as a dict and as a lookup expression on ``column_name``."""
    totals = (
        history.agg(*(F.count(name).alias(name) for name in columns))
        .collect()[0]
        .asDict()
    )
    totals_map = F.create_map(
        *(F.lit(item) for pair in totals.items() for item in pair)
    )
    return totals, totals_map[F.col("column_name")].cast("bigint")


def learn_ranges(
    history: DataFrame, columns: Sequence[str], tail_percent: int = 1
) -> list[ValueProfile]:
    """Compute the exact range of each integer column, excluding ``tail_percent`` at either end."""
    totals, n_values = _count_values(history, columns)
    n_below = F.col("upto") - F.col("count")
    n_cumulative = F.col("upto")

    def contains_percentile(percentile: int) -> Column:
        return (100 * n_below < percentile * n_values) & (
            percentile * n_values <= 100 * n_cumulative
        )

    unpivoted = unpivot_columns(
        history, [], {name: F.col(name) for name in columns}
    ).dropna()
    counts = unpivoted.groupBy("column_name", "value").count()
    percentile_rows = collect_small(
        SkewAwareWindow(counts, ["column_name"], ["value"])
        .scan(counts, running={"upto": F.col("count")})
        .filter(
            contains_percentile(tail_percent) | contains_percentile(100 - tail_percent)
        )
        .select("column_name", "value", n_below.alias("below"), n_cumulative)
    )
    profiles = []
    for name in columns:
        endpoints = sorted(row for row in percentile_rows if row.column_name == name)
        n_usual = endpoints[-1].upto - endpoints[0].below if endpoints else 0
        bounds = (endpoints[0].value, endpoints[-1].value) if endpoints else None
        profiles.append(ValueProfile(name, totals[name], n_usual, bounds))
    return profiles


def learn_categories(
    history: DataFrame, columns: Sequence[str], min_percent: int = 1
) -> list[ValueProfile]:
    """Find the values that make up at least ``min_percent`` of each string column's non-null rows."""
    totals, n_values = _count_values(history, columns)
    unpivoted = unpivot_columns(
        history, [], {name: F.col(name) for name in columns}
    ).dropna()
    counts = unpivoted.groupBy("column_name", "value").count()
    frequent_values = collect_small(
        counts.filter(100 * F.col("count") >= min_percent * n_values)
    )

    def build_profile(name: str) -> ValueProfile:
        value_counts = {
            row.value: row["count"]
            for row in frequent_values
            if row.column_name == name
        }
        return ValueProfile(
            name, totals[name], sum(value_counts.values()), values=tuple(value_counts)
        )

    return [build_profile(name) for name in columns]


def count_unusual_values(
    df: DataFrame, group_column: str, profiles: Sequence[ValueProfile]
) -> DataFrame:
    """Count outliers per group and profile, setting ``alarm`` above twice the expected rate."""

    def build_metrics(profile: ValueProfile) -> Column:
        n_values = F.count(profile.column)
        n_unusual = n_values - F.count_if(profile.is_usual())
        n_baseline = max(profile.n_values, 1)
        n_baseline_unusual = profile.n_values - profile.n_usual
        # Cross-multiply instead of dividing to keep the comparison exact.
        threshold = n_values.cast("decimal(19,0)") * (2 * n_baseline_unusual)
        alarm = n_unusual.cast("decimal(19,0)") * n_baseline > threshold
        return F.struct(
            F.lit(profile.column).alias("column_name"),
            n_values.alias("n_values"),
            n_unusual.alias("n_unusual"),
            F.lit(n_baseline_unusual / n_baseline).alias("expected_rate"),
            alarm.alias("alarm"),
        )

    results = df.groupBy(group_column).agg(
        F.array(*map(build_metrics, profiles)).alias("results")
    )
    return results.select(group_column, F.inline("results"))


def estimate_change_probabilities(
    history: DataFrame, key: str, cutoff: datetime, horizon_days: int
) -> DataFrame:
    """Estimate each key's ``change_probability`` of a new version within ``horizon_days`` of ``cutoff``.

    Assumes each key changes at its own constant rate and that the rates are gamma distributed (the
    negative binomial model of Ehrenberg, 1959). The prior is fitted by the method of moments. The
    longer a key is observed, the further its estimate moves from the global mean to its own rate.
    Only versions staged before ``cutoff`` are read.
    """
    observed_days = (
        F.lit(cutoff).cast("double") - F.min("etl_datetime").cast("double")
    ) / _SECONDS_PER_DAY
    key_stats = (
        drop_null_keys(history, key)
        .filter(F.col("etl_datetime") < cutoff)
        .groupBy(key)
        .agg(
            F.count("*").alias("n_versions"),
            (F.count_distinct("etl_datetime") - 1).alias("n_changes"),
            F.ceil(observed_days).alias("n_days"),
        )
    )
    n_changes = F.col("n_changes")
    n_days = F.col("n_days")
    moments = (n_changes, n_days, n_changes * (n_changes - 1), n_days * n_days)
    sums = key_stats.agg(
        *(F.sum(moment.cast("decimal(38,0)")) for moment in moments)
    ).collect()[0]
    shape, prior_days = _fit_gamma(*(int(total or 0) for total in sums))
    p_no_change = F.pow(
        (prior_days + n_days) / (prior_days + n_days + horizon_days), shape + n_changes
    )
    return key_stats.select(
        key, "n_versions", (1 - p_no_change).alias("change_probability")
    )


def _fit_gamma(
    changes: int, days: int, change_pairs: int, days_squared: int
) -> tuple[float, float]:
    """Fit the shape and inverse scale of daily rates. Floors handle sparse or underdispersed data."""
    mean = max(changes, 0.5) / max(days, 1)
    variance = max(change_pairs / max(days_squared, 1) - mean**2, mean**2 / 100)
    return mean**2 / variance, mean / variance
