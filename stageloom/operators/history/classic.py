"""Classic SCD Type 2 load, equivalent to the warehouse pattern of two inserts and an update.

Batches are applied sequentially:

1. Rows whose key is null or has no existing version are appended.
2. Every row is appended once per eligible version it differs from, including those from step 1.
3. Versions are ranked by ``created_by`` descending within each key and ``is_current`` value.
   All versions that share a key and ``created_by`` with one ranked below the first are closed at
   the load time, even if they were already closed or their key is not in the batch.

These rules have known flaws, preserved for compatibility with existing tables: changes to and from
null are not detected, a key with two changed rows in a batch permanently loses its current version,
and end dates are overwritten. The rules in ``guarded`` avoid these flaws.

Keys are independent, so instead of rewriting the history for each batch, it is shuffled once and
all batches are applied to each key in a single pass. For skewed keys too large for this, the pass
uses a few representative rows that determine the outcome.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stageloom.columns import (
    COPIES,
    LOAD_NO,
    POSITION,
    attribute_columns,
    column,
    data_columns,
    quoted,
    quote_identifiers,
)
from stageloom.functions.compare import to_struct
from stageloom.operators.history.classic_pass import (
    FIRST_HIT,
    FIRST_LOAD,
    LAST_HIT,
    LIVE,
    STANDING,
    UNSETTLED,
    follow_loads,
)
from stageloom.operators.history.comparison import N_DIFFERING, count_differing, is_open
from stageloom.operators.skew import OversizedKeys, salted_join, repeat_rows
from stageloom.session import ScratchSpace

_MAX_ROWS_IN_ONE_PASS = 2048


def load_batches(
    history: DataFrame,
    batches: DataFrame,
    key: str,
    load_times: Sequence[datetime],
    scratch: ScratchSpace,
) -> DataFrame:
    """Apply all batches to the history. Columns missing from either side are filled with null.

    The ``LOAD_NO`` column of ``batches`` is each row's 1-based load number, and ``load_times``
    gives the timestamp of each load. The result keeps ``LOAD_NO`` (0 for versions already in
    ``history``) and includes each version's status in ``STANDING``.
    """
    rows = history.withColumn(LOAD_NO, F.lit(0)).unionByName(
        batches, allowMissingColumns=True
    )
    columns = quote_identifiers(data_columns(rows))
    n_loads = len(load_times)
    rows = rows.selectExpr(*columns, LOAD_NO)
    if not n_loads:
        return rows.withColumn(STANDING, F.lit(UNSETTLED))
    null_key_rows = rows.filter(column(key).isNull()).withColumn(STANDING, F.lit(LIVE))
    keyed_rows = rows.filter(column(key).isNotNull())

    def close_versions(versions: DataFrame) -> DataFrame:
        close_time = F.get(F.lit(list(load_times)), F.col(LAST_HIT) - 1)
        return _close_at(versions, close_time).selectExpr(*columns, LOAD_NO, STANDING)

    skewed_keys = OversizedKeys(keyed_rows, key, _MAX_ROWS_IN_ONE_PASS)
    if not skewed_keys.exist:
        return null_key_rows.union(
            close_versions(_load_regular_keys(keyed_rows, key, n_loads))
        )
    regular, skewed = skewed_keys.split(keyed_rows)
    regular_history = close_versions(_load_regular_keys(regular, key, n_loads))
    return null_key_rows.union(regular_history).union(
        close_versions(_load_skewed_keys(skewed, key, n_loads, scratch))
    )


def close_superseded(history: DataFrame, key: str, close_time: datetime) -> DataFrame:
    """Close superseded versions (step 3 only) and flag the affected rows with ``was_hit``.

    Versions with the same key, ``created_by`` and ``is_current`` are treated identically, so the
    ranking runs on aggregated counts.
    """
    latest_source = F.max("created_by").over(
        Window.partitionBy(quoted(key), "is_current")
    )
    superseded = (
        history.filter(column(key).isNotNull())
        .groupBy(quoted(key), "is_current", "created_by")
        .agg(F.count("*").alias(COPIES))
        .withColumn(
            "was_hit", (F.col(COPIES) > 1) | (F.col("created_by") < latest_source)
        )
        .filter("was_hit")
        .select(quoted(key), "created_by", "was_hit")
        .distinct()
    )
    flagged = salted_join(history, superseded, [key, "created_by"]).fillna(
        {"was_hit": False}
    )
    updated = _close_at(flagged, F.when(F.col("was_hit"), close_time))
    return updated.select(*quote_identifiers(history.columns), "was_hit")


def _close_at(versions: DataFrame, close_time: Column) -> DataFrame:
    """Close the versions for which ``close_time`` is not null."""
    return versions.withColumns(
        {
            "is_current": F.when(close_time.isNotNull(), "N").otherwise(
                F.col("is_current")
            ),
            "deactivated_date": F.coalesce(close_time, "deactivated_date"),
        }
    )


def _load_regular_keys(rows: DataFrame, key: str, n_loads: int) -> DataFrame:
    exploded_copies = F.explode(F.array_repeat(F.lit(True), F.col(COPIES)))
    return follow_loads(rows, key, n_loads).withColumn("__copy", exploded_copies)


def _load_skewed_keys(
    rows: DataFrame, key: str, n_loads: int, scratch: ScratchSpace
) -> DataFrame:
    """Load arbitrarily large keys in a fixed number of passes, regardless of the number of loads.

    Representative rows determine when each source is closed and which appended rows stay open. The
    outcome is joined back to all rows, which are then compared with the versions open at their load.
    """
    rows = scratch.materialize(
        rows.withColumn(POSITION, F.monotonically_increasing_id())
    )
    outcomes = scratch.materialize(
        follow_loads(_select_representative_rows(rows, key, scratch), key, n_loads)
    )
    load_no = F.col(LOAD_NO)
    is_first_load = F.col(LOAD_NO) == F.col(FIRST_LOAD)

    source_key = to_struct([key, LOAD_NO, "created_by"]).alias("__source")
    source_states = outcomes.select(
        source_key, FIRST_LOAD, FIRST_HIT, LAST_HIT, STANDING
    ).distinct()
    annotated = salted_join(
        rows.select("*", source_key), source_states, ["__source"], spread_by=[POSITION]
    )
    annotated = scratch.materialize(annotated.drop("__source"))

    def explode_open_loads(versions: DataFrame, start: Column) -> DataFrame:
        """Return one row per version and load in which it is open, from load ``start`` onward."""
        end = F.coalesce(FIRST_HIT, F.lit(n_loads))
        versions = versions.filter(
            is_open() & F.col("created_by").isNotNull() & (start <= end)
        )
        loads = F.explode(F.sequence(start, end)).alias(LOAD_NO)
        return versions.select(*quote_identifiers(data_columns(rows)), loads)

    versions = explode_open_loads(
        annotated.filter(is_first_load), F.greatest(load_no, F.lit(1))
    ).union(
        explode_open_loads(
            outcomes.filter(~is_first_load & (F.col(COPIES) > 0)), load_no + 1
        )
    )
    join_key = to_struct([key, LOAD_NO]).alias("__turn")
    incoming, versions = annotated.filter(load_no > 0).select(
        "*", join_key
    ), versions.select("*", join_key)
    with_counts = count_differing(
        incoming, versions, "__turn", attribute_columns(rows, key)
    )
    n_copies = (is_first_load.cast("int") + F.col(N_DIFFERING)).alias(COPIES)
    appended = repeat_rows(
        with_counts.select(*quote_identifiers(annotated.columns), n_copies)
    )
    return annotated.filter(load_no == 0).union(appended)


def _select_representative_rows(
    rows: DataFrame, key: str, scratch: ScratchSpace
) -> DataFrame:
    """Select a few rows per source that give a key the same load outcome as all of its rows.

    Step 3 only depends on whether a source has zero, one or multiple versions. A row that differs
    from a version is smaller or larger in some attribute. The two smallest and two largest rows per
    attribute therefore include two differing rows if at least two exist, or the only one if one does.
    """
    is_compared = f"deactivated_date IS NULL OR {LOAD_NO} > 0"
    attributes = quote_identifiers(attribute_columns(rows, key))
    sort_exprs = [
        POSITION,
        *(f"IF({is_compared}, {name}, NULL)" for name in attributes),
    ]
    extrema_sql = ", ".join(
        f"min_by({POSITION}, {expr}), max_by({POSITION}, {expr})" for expr in sort_exprs
    )

    def find_extrema(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(quoted(key), LOAD_NO, "created_by", "is_current", is_open())
            .agg(F.expr(f"array_distinct(array({extrema_sql}))").alias("__ends"))
            .select(F.explode("__ends").alias(POSITION))
        )

    extrema = scratch.materialize(find_extrema(rows))
    second_extrema = find_extrema(rows.join(extrema, POSITION, "left_anti"))
    return rows.join(extrema.union(second_extrema), POSITION, "left_semi")
