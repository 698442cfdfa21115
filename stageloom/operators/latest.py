"""Deduplication operators that select the latest row per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stageloom.columns import quoted, quote_identifiers
from stageloom.functions.compare import to_struct, sort_prefix_hash
from stageloom.operators.skew import HotKeys


def latest_per(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row in each group, ordered by ``order_by``.

    Spark applies the rank limit both before and after the shuffle. Each task therefore shuffles at
    most one row per group, so a skewed group costs no more than many small ones.
    """
    window = Window.partitionBy(sort_prefix_hash(keys), *quote_identifiers(keys))
    rank = F.row_number().over(
        window.orderBy(*map(F.desc, quote_identifiers(order_by)))
    )
    return df.withColumn("__rank", rank).filter("__rank = 1").drop("__rank")


def latest_per_period(
    df: DataFrame,
    key: str,
    period: str,
    order_by: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the latest row per key and period (e.g. file or month), ordered by ``order_by``.

    The result is partitioned by key and sorted by period, so windows over a key's periods need no
    further shuffle. Hot keys are reduced to one row per period before the shuffle by key. They are
    detected by sampling unless passed as ``hot``. The last ``order_by`` column must be a unique
    tiebreaker.
    """
    hot = HotKeys(df, [key], spread_by=order_by[-1:], known=hot)
    if hot.exist:
        latest_hot_rows = latest_per(df.filter(hot.is_hot), [key, period], order_by)
        df = df.filter(~hot.is_hot).union(latest_hot_rows)
    window = Window.partitionBy(quoted(key)).orderBy(
        *quote_identifiers([period, *order_by])
    )
    is_last = ~to_struct([period]).eqNullSafe(F.lead(to_struct([period])).over(window))
    return df.withColumn("__is_last", is_last).filter("__is_last").drop("__is_last")


def latest_with_aggregates(
    df: DataFrame, key: str, order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's latest row by ``order_by`` and aggregates over all its rows, in one shuffle."""
    latest_row = F.max_by(to_struct(df.columns), to_struct(order_by)).alias("__winner")
    grouped = df.groupBy(sort_prefix_hash([key]), quoted(key)).agg(
        latest_row, *aggregates
    )
    return grouped.select("__winner.*", *quote_identifiers(grouped.columns[3:]))
