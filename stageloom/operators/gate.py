"""Pre-load validation to detect records that would fail a load or corrupt the history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageloom.columns import ROW_ID, attribute_columns
from stageloom.functions.compare import any_of, concat_matching_names, sort_prefix_hash
from stageloom.functions.numbers import fits_bigint
from stageloom.functions.text import is_missing, is_too_long
from stageloom.operators.skew import salted_join

ACCEPTED = "accepted"


def validate_records(
    records: DataFrame,
    key: str,
    file_column: str,
    columns: Sequence[str],
    payload: Column,
) -> DataFrame:
    """Add the validation result as ``verdict``, accepting at most one record per key and file.

    Row-level checks give 'no_id' for a missing key, and 'too_long' or 'bad_number' for an invalid
    value in ``columns``. Remaining records that share a key and file are all marked 'conflict' if
    they differ in ``payload``, the struct of values to load into the target. Otherwise, the first
    is marked 'accepted' and its duplicates 'repeat'.
    """
    types = dict(records.dtypes)
    rejection_reason = (
        F.when(is_missing(key), "no_id")
        .when(
            any_of([is_too_long(n) for n in columns if types[n] == "string"]),
            "too_long",
        )
        .when(
            any_of([~fits_bigint(F.col(n)) for n in columns if types[n] == "double"]),
            "bad_number",
        )
    )
    duplicate_keys = (
        records.filter(rejection_reason.isNull())
        .groupBy(
            sort_prefix_hash([file_column, key]).alias("__prefix"), file_column, key
        )
        .agg(
            (F.min(payload) != F.max(payload)).alias("__conflict"),
            F.min(ROW_ID).alias("__first"),
            F.count("*").alias("__n"),
        )
        .filter(F.col("__n") > 1)
        .drop("__prefix", "__n")
    )
    verdict = F.coalesce(
        rejection_reason,
        F.when(F.col("__conflict"), "conflict").when(
            F.col(ROW_ID) > F.col("__first"), "repeat"
        ),
        F.lit(ACCEPTED),
    )
    joined = salted_join(records, duplicate_keys, [file_column, key])
    return joined.select(*records.columns, verdict.alias("verdict"))


def find_duplicate_keys(batches: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Return the keys duplicated within a batch and the attributes on which their rows differ."""
    attributes = attribute_columns(batches, key)

    def has_multiple_values(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    existing_keys = history.select(key).distinct().withColumn("in_history", F.lit(True))
    return (
        batches.filter(F.col(key).isNotNull())
        .groupBy("created_by", key, *attributes)
        .agg(F.count("*").alias("n_rows"))
        .groupBy("created_by", key)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_variants"),
            concat_matching_names(attributes, has_multiple_values).alias(
                "differing_columns"
            ),
        )
        .filter(F.col("n_rows") > 1)
        .join(existing_keys, key, "left")
        .fillna({"in_history": False})
        .select(
            "created_by", key, "n_rows", "n_variants", "differing_columns", "in_history"
        )
    )
