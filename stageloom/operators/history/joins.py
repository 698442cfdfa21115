"""Temporal joins: an as-of join of facts to a history, and an overlap join of two histories.

Both avoid joining on the key and then filtering by time. Instead, they sort each key's events by
time and compute the result in a single scan, which ``SkewAwareWindow`` splits up for hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageloom.columns import ROW_ID
from stageloom.operators.history.timeline import drop_null_keys, version_order
from stageloom.operators.skew import HotKeys, SkewAwareWindow

_EVENT_ORDER = ("time", "kind", "tie_break")

# Sort order for events with the same timestamp: a version that starts at time T applies to facts
# at T and periods that start at T, but not to periods that end at T.
_ENDS, _VERSION_BEGINS, _BEGINS = range(3)

_MAX_TIMESTAMP_MICROS = 2**63 - 1


def _event_columns(
    key: str, event_time: Column, kind: int, tie_break: str
) -> list[Column]:
    return [
        F.col(key).alias("key"),
        F.coalesce(F.unix_micros(event_time), F.lit(_MAX_TIMESTAMP_MICROS)).alias(
            "time"
        ),
        F.lit(kind).alias("kind"),
        F.col(tie_break).alias("tie_break"),
    ]


def as_of_join(
    facts: DataFrame,
    history: DataFrame,
    key: str,
    time: str,
    fact_id: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add a ``version`` struct with ``columns`` from the version valid at each fact's timestamp.

    ``match_status`` is 'matched', 'incomplete' (null key or timestamp), 'unknown' (key not in the
    history) or 'too_early' (before the key's first version). ``fact_id`` must be unique.
    """
    is_complete = F.col(key).isNotNull() & F.col(time).isNotNull()
    version_events = drop_null_keys(history, key).select(
        *_event_columns(key, F.col("etl_datetime"), _VERSION_BEGINS, ROW_ID),
        F.struct(*columns).alias("version"),
    )
    fact_events = facts.filter(is_complete).select(
        *_event_columns(key, F.col(time), _BEGINS, fact_id),
        F.struct(*facts.columns).alias("fact"),
    )
    events = version_events.unionByName(fact_events, allowMissingColumns=True)
    status = (
        F.when(F.col("version").isNotNull(), "matched")
        .when(F.col("has_later"), "too_early")
        .otherwise("unknown")
    )
    joined = (
        SkewAwareWindow(events, ["key"], _EVENT_ORDER)
        .scan(
            events,
            previous={"version": F.col("version")},
            following={"has_later": F.when(F.col("kind") == _VERSION_BEGINS, True)},
        )
        .filter(F.col("kind") == _BEGINS)
        .select("fact.*", "version", status.alias("match_status"))
    )
    incomplete = facts.filter(~is_complete).withColumn(
        "match_status", F.lit("incomplete")
    )
    return joined.unionByName(incomplete, allowMissingColumns=True)


def overlap_join(
    left: DataFrame,
    left_key: str,
    foreign_key: str,
    right: DataFrame,
    right_key: str,
) -> DataFrame:
    """Join each left version on ``foreign_key`` to the right versions that overlap it in time.

    Returns the structs ``left`` and ``right``, and their overlap as ``valid_from`` and
    ``valid_to``. The periods of a right key are contiguous, so those that overlap a left period
    form a consecutive range. Only that range is looked up.
    """
    start = F.col("etl_datetime")
    end = F.col("valid_to")
    has_duration = end.isNull() | (end > start)

    def to_period(versions: DataFrame) -> Column:
        return F.struct(*versions.columns, "valid_to")

    # Join keys need a common type for equal values to produce the same hash.
    key_type = (
        left.select(foreign_key).union(right.select(right_key)).schema[0].dataType
    )
    left = drop_null_keys(left, left_key)
    right = drop_null_keys(right, right_key)
    right_window = version_order(right, right_key)
    right_periods = right_window.scan(right, following={"valid_to": start}).filter(
        has_duration
    )
    numbered = right_window.scan(right_periods, running={"period_no": F.lit(1)}).select(
        F.col(right_key).cast(key_type).alias("key"),
        "period_no",
        to_period(right).alias("right"),
    )
    left_periods = (
        version_order(left, left_key)
        .scan(left, following={"valid_to": start})
        .filter(has_duration & F.col(foreign_key).isNotNull())
    )

    bounds = F.array(
        F.struct(*_event_columns(foreign_key, start, _BEGINS, ROW_ID)),
        F.struct(*_event_columns(foreign_key, end, _ENDS, ROW_ID)),
    )
    events = left_periods.select(
        F.inline(bounds), to_period(left).alias("left")
    ).unionByName(
        right_periods.select(
            *_event_columns(right_key, start, _VERSION_BEGINS, ROW_ID)
        ),
        allowMissingColumns=True,
    )
    # Detect hot keys from the input rows, which show the same skew and are cheaper to sample.
    input_events = drop_null_keys(left, foreign_key).select(
        *_event_columns(foreign_key, start, _BEGINS, ROW_ID)
    )
    input_events = input_events.union(
        right.select(*_event_columns(right_key, start, _VERSION_BEGINS, ROW_ID))
    )
    min_period = F.greatest(F.min("n_begun"), F.lit(1))
    max_period = F.max("n_begun")
    ranges = (
        SkewAwareWindow(input_events, ["key"], _EVENT_ORDER)
        .scan(
            events, running={"n_begun": (F.col("kind") == _VERSION_BEGINS).cast("int")}
        )
        .filter(F.col("kind") != _VERSION_BEGINS)
        .groupBy("tie_break")
        .agg(
            F.first("left").alias("left"),
            F.when(min_period <= max_period, F.sequence(min_period, max_period)).alias(
                "range"
            ),
        )
    )
    join_key = F.col("left")[foreign_key].cast(key_type).alias("key")
    lookups = ranges.select(
        join_key, F.explode("range").alias("period_no"), "tie_break", "left"
    )
    # A hot key is salted across all of its periods, so sampling the input rows is sufficient.
    hot_keys = HotKeys(input_events, ["key"], ["tie_break"])
    return (
        lookups.withColumn("salt", hot_keys.salt())
        .join(
            numbered.withColumn("salt", F.explode(hot_keys.all_salts())),
            ["key", "period_no", "salt"],
        )
        .select(
            "left",
            "right",
            F.greatest("left.etl_datetime", "right.etl_datetime").alias("valid_from"),
            F.least("left.valid_to", "right.valid_to").alias("valid_to"),
        )
    )
