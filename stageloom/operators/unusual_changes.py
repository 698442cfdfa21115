"""Detect anomalies by scoring the changes in pending rows against historical changes.

Each attribute change is classified into a *kind*, and the model stores the frequency of each kind.
A row is anomalous if it has a kind that is rare for the attribute, or one that is far more frequent
in its batch than in the history, for example when an export uses the wrong unit.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageloom.columns import ROW_ID, attribute_columns, quoted, sql_string_literal
from stageloom.functions.compare import to_struct
from stageloom.operators.history.timeline import (
    TIME_ORDER,
    drop_null_keys,
    version_order,
)
from stageloom.operators.latest import latest_per
from stageloom.operators.profiling import unpivot_columns
from stageloom.operators.skew import salted_join
from stageloom.sources.small import collect_small, create_literal_df

_SAME = "same"
_WEIGHT = "__weight"
_MAX_ORDERS_OF_MAGNITUDE = 4
_MIN_RESCALED = 3

# An attribute's rarest kinds are anomalous, up to this cumulative fraction of its past changes.
_RARE_SHARE = 0.001

# A kind is overrepresented at this multiple of its expected count, if statistically significant.
_EXCESS_FACTOR = 4
_EXCESS_NATS = 8


@dataclass(frozen=True)
class ChangeModel:
    """Counts of each change kind per attribute, and the expected range of numeric attributes."""

    counts: Mapping[str, Counter[str]]
    ranges: Mapping[str, tuple[float, float]]

    def share(self, name: str, kind: str | None) -> float:
        return (self.counts[name][kind] + 1) / (self.counts[name].total() + 2)

    def is_rare(self, name: str, kind: str | None) -> bool:
        counts = self.counts[name]
        tail_count = sum(n for n in counts.values() if n <= counts[kind])
        return kind != _SAME and tail_count < _RARE_SHARE * counts.total()

    def excess(
        self, name: str, kind: str, observed: float, n_rows: float
    ) -> float | None:
        """Return a kind's observed-to-expected ratio in a batch, or None unless overrepresented."""
        expected = self.share(name, kind) * n_rows
        # Chernoff bound on the tail of a Poisson distribution.
        nats = observed * math.log(observed / expected) - observed + expected
        is_excess = (
            kind != _SAME
            and observed >= _EXCESS_FACTOR * expected
            and nats >= _EXCESS_NATS
        )
        return observed / expected if is_excess else None

    def kinds(self) -> Column:
        """Return a struct classifying each attribute's change from ``old`` to ``new``."""
        return F.expr(f"struct({', '.join(map(self._kind, self.counts))})")

    def _kind(self, name: str) -> str:
        old = f"old.{quoted(name)}"
        new = f"new.{quoted(name)}"
        changed_sql = "'changed'"
        if name in self.ranges:
            old_num = f"double({old})"
            new_num = f"double({new})"
            max_exp = _MAX_ORDERS_OF_MAGNITUDE
            ratio = f"(abs({new_num}) + 1) / (abs({old_num}) + 1)"
            exp = f"greatest(-{max_exp}, least({max_exp}, int(round(log10({ratio})))))"
            # Detect a unit change: the same amount, allowing for rounding in the coarser unit.
            is_rescaled = f"""
                {exp} != 0 AND least(abs({old_num}), abs({new_num})) >= {_MIN_RESCALED}
                AND abs({new_num} - {old_num} * pow(10, {exp})) <= greatest(pow(10, {exp}), 1) / 2"""
            low, high = self.ranges[name]
            changed_sql = f"""
                CASE WHEN {is_rescaled} THEN 'exactly times 1e' || {exp}
                     WHEN {exp} = 0 AND {new_num} NOT BETWEEN {low}D AND {high}D THEN 'out of range'
                     ELSE 'times 1e' || {exp} END"""
        return f"""
            CASE WHEN {old} <=> {new} THEN '{_SAME}' WHEN {old} IS NULL THEN 'filled'
                 WHEN {new} IS NULL THEN 'cleared' ELSE {changed_sql} END AS {quoted(name)}"""


def fit_change_model(history_df: DataFrame, key: str) -> ChangeModel:
    """Fit per-attribute change frequencies from consecutive versions that differ."""
    attributes = attribute_columns(history_df, key)
    dtypes = dict(history_df.dtypes)
    numeric_columns = [
        name for name in attributes if dtypes[name] in ("bigint", "double")
    ]
    min_max_exprs = (
        f"array(min({name}), max({name}))" for name in map(quoted, numeric_columns)
    )
    min_max = history_df.selectExpr("count(*)", *min_max_exprs).collect()[0][1:]
    # Pad the historical range by half its width on each side before flagging values as outliers.
    bounds = [
        (low or 0, high or 0, ((high or 0) - (low or 0)) / 2) for low, high in min_max
    ]
    ranges = {
        name: (low - pad, high + pad)
        for name, (low, high, pad) in zip(numeric_columns, bounds)
    }
    model = ChangeModel({name: Counter() for name in attributes}, ranges)

    versions_df = drop_null_keys(history_df, key).select(
        key, *TIME_ORDER, to_struct(attributes).alias("new")
    )
    pairs_df = version_order(versions_df, key).scan(
        versions_df, previous={"old": F.col("new")}
    )
    for name, kind, n in _count_change_kinds(pairs_df, model, F.lit(1)):
        model.counts[name][kind] = n
    return model


def _count_change_kinds(
    pairs_df: DataFrame, model: ChangeModel, weight: Column, *group_columns: str
) -> list[tuple]:
    changes_df = pairs_df.filter("old != new")
    changes_df = changes_df.select(
        *group_columns, weight.alias(_WEIGHT), model.kinds().alias("kinds")
    )
    kinds = {name: F.col("kinds")[name] for name in model.counts}
    long_df = unpivot_columns(changes_df, [*group_columns, _WEIGHT], kinds)
    return collect_small(
        long_df.groupBy(*group_columns, "column_name", "value").agg(F.sum(_WEIGHT))
    )


def score_changes(
    batches_df: DataFrame, history_df: DataFrame, key: str, model: ChangeModel
) -> DataFrame:
    """Score each pending row against the latest version of its key and flag anomalies.

    ``score`` is the surprisal in bits. ``column_name`` and ``change_kind`` identify the most
    anomalous change, and ``batch_excess`` is its observed-to-expected ratio if it is
    overrepresented in the batch. For that ratio, each of a key's n rows is weighted 1/n, so a
    shared account counts no more than any other key. ``is_unusual`` flags every anomalous row,
    and ``is_alarm`` flags the last one per key and batch. Rows whose key has no history score 0.
    """
    attributes = list(model.counts)
    versions_df = drop_null_keys(history_df, key).select(
        key, *TIME_ORDER, to_struct(attributes).alias("old")
    )
    latest_df = latest_per(versions_df, [key], TIME_ORDER).select(key, "old")
    pending_df = batches_df.select(
        ROW_ID, "created_by", key, to_struct(attributes).alias("new")
    )
    group_columns = [key, "created_by"]
    sizes_df = (
        drop_null_keys(pending_df, key)
        .groupBy(*map(quoted, group_columns))
        .agg(F.count("*").alias("__n_rows"))
    )
    pairs_df = salted_join(
        drop_null_keys(pending_df, key),
        sizes_df.join(latest_df, key),
        group_columns,
        "inner",
    )

    # Use decimals so that the sum does not depend on aggregation order.
    weight = (1 / F.col("__n_rows")).cast("decimal(25,24)")
    kind_counts = _count_change_kinds(pairs_df, model, weight, "created_by")
    n_changes: dict[tuple[str, str], Decimal] = defaultdict(Decimal)
    for batch, name, _, n in kind_counts:
        n_changes[batch, name] += n
    excess_ratios: dict[str, dict[str, float]] = {}
    for batch, name, kind, n in kind_counts:
        if ratio := model.excess(name, kind, float(n), float(n_changes[batch, name])):
            excess_ratios.setdefault(batch, {})[f"{name}: {kind}"] = ratio
    schema = "created_by string, excesses map<string,double>"

    has_history = F.col("old").isNotNull()
    total_bits = F.aggregate("changes.bits", F.lit(0.0), lambda acc, bits: acc + bits)
    actual_changes = F.filter("changes", lambda change: change["kind"] != _SAME)
    scored_df = (
        salted_join(pending_df, latest_df, [key])
        .join(
            create_literal_df(batches_df.sparkSession, excess_ratios.items(), schema),
            "created_by",
            "left",
        )
        .withColumn("kinds", model.kinds())
        .withColumn(
            "changes",
            F.when(
                has_history,
                F.array(*(_score_attribute_change(model, name) for name in attributes)),
            ),
        )
        .withColumn("strongest", F.array_max(actual_changes))
        .select(
            ROW_ID,
            "created_by",
            key,
            F.coalesce(total_bits, F.lit(0.0)).alias("score"),
            F.col("strongest.stands_out").eqNullSafe(True).alias("is_unusual"),
            F.col("strongest.name").alias("column_name"),
            F.col("strongest.kind").alias("change_kind"),
            F.col("strongest.excess").alias("batch_excess"),
        )
    )
    alarms_df = latest_per(scored_df.filter("is_unusual"), group_columns, [ROW_ID])
    alarm_flags_df = alarms_df.select(ROW_ID, F.lit(True).alias("is_alarm"))
    return scored_df.join(alarm_flags_df, ROW_ID, "left").fillna(False, "is_alarm")


def _score_attribute_change(model: ChangeModel, name: str) -> Column:
    """Score one attribute's change as a struct that sorts from least to most anomalous."""
    kind = f"kinds.{quoted(name)}"
    seen_kinds = {_SAME, *model.counts[name]}
    bits_cases = " ".join(
        f"WHEN '{k}' THEN {-math.log2(model.share(name, k))}D"
        for k in sorted(seen_kinds)
    )
    rare_cases = " ".join(
        f"WHEN '{k}' THEN {model.is_rare(name, k)}" for k in sorted(seen_kinds)
    )
    excess = f"try_element_at(excesses, {sql_string_literal(name)} || ': ' || {kind})"
    return F.expr(f"""struct(
        CASE {kind} {rare_cases} ELSE {model.is_rare(name, None)} END OR {excess} IS NOT NULL stands_out,
        CASE {kind} {bits_cases} ELSE {-math.log2(model.share(name, None))}D END AS bits,
        {sql_string_literal(name)} AS name, {kind} AS kind, {excess} AS excess)""")
