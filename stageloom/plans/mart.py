"""Publish a history table and its facts as a star schema."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageloom.columns import ROW_ID, attribute_columns, quote_identifiers
from stageloom.operators.history.joins import as_of_join
from stageloom.operators.history.timeline import drop_null_keys, version_order
from stageloom.operators.skew import salted_join
from stageloom.session import ScratchSpace
from stageloom.sources.table import Table


class BrokenReferenceError(ValueError):
    """A fact does not reference exactly one dimension member."""


@dataclass(frozen=True)
class StarSchema:
    """The columns of a star schema: business key, surrogate key and fact columns."""

    key: str
    surrogate: str
    fact_id: str
    fact_time: str
    measures: Sequence[str]


def publish_star_schema(
    star: StarSchema,
    history: DataFrame,
    facts: DataFrame,
    dimension: Table,
    fact_table: Table,
) -> None:
    """Write a dimension with one member per version, and facts that each reference one member.

    A fact references the version valid at its timestamp. Early-arriving facts reference a
    placeholder for their key, and facts with a null key or timestamp reference the single unknown
    member. Both have ``version_no`` 0 and no attributes. Duplicates of a fact must be identical
    and are deduplicated. Surrogate keys are regenerated on every publish, so always read both
    tables from the same run.
    """
    key = F.col(star.key)
    status = F.col("match_status")
    versions = drop_null_keys(history, star.key)
    attributes = quote_identifiers(attribute_columns(history, star.key))
    facts = facts.select(
        star.fact_id, star.key, star.fact_time, *star.measures
    ).distinct()
    matched = as_of_join(
        facts, history, star.key, star.fact_time, star.fact_id, [ROW_ID]
    )
    reference_columns = {
        star.key: F.when(status != "incomplete", key),
        ROW_ID: F.col("version")[ROW_ID],
    }
    member_key = F.struct(star.key, ROW_ID).alias("__member")

    with ScratchSpace() as scratch:
        matched = scratch.materialize(
            matched.withColumns(reference_columns).drop("version", "match_status")
        )
        placeholders = (
            drop_null_keys(matched, star.key)
            .filter(F.col(ROW_ID).isNull())
            .select(key)
            .distinct()
        )
        # A placeholder has a null timestamp, so it sorts before the versions of its key.
        members = version_order(versions, star.key).scan(
            versions.unionByName(placeholders, allowMissingColumns=True),
            following={"valid_to": F.col("etl_datetime")},
            running={"version_no": F.col(ROW_ID).isNotNull().cast("int")},
        )
        unknown_member = history.sparkSession.range(1).toDF("version_no")
        members = members.unionByName(unknown_member, allowMissingColumns=True).select(
            F.monotonically_increasing_id().alias(star.surrogate),
            key,
            "version_no",
            F.col("etl_datetime").alias("valid_from"),
            "valid_to",
            ROW_ID,
            *attributes,
        )
        surrogate_keys = (
            dimension.replace(members).read().select(member_key, star.surrogate)
        )
        facts = matched.select(member_key, star.fact_id, star.fact_time, *star.measures)
        joined = salted_join(
            facts, surrogate_keys, ["__member"], spread_by=[star.fact_id]
        )
        fact_table.replace(joined.drop("__member"))
    check_referential_integrity(fact_table.read(), dimension.read(), star.surrogate)


def check_referential_integrity(
    facts: DataFrame, dimension: DataFrame, surrogate_key: str
) -> None:
    """Raise ``BrokenReferenceError`` unless every fact references exactly one dimension member."""
    keys = facts.select(surrogate_key, F.lit(False).alias("is_member"))
    keys = keys.union(dimension.select(surrogate_key, F.col(surrogate_key).isNotNull()))
    counts = keys.groupBy(surrogate_key).agg(F.count_if("is_member").alias("n_members"))
    if violation := counts.filter("n_members != 1").head():
        raise BrokenReferenceError(
            f"{violation.n_members} members have the {surrogate_key} {violation[0]}"
        )
