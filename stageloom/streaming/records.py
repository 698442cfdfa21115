"""Sinks that stage, count or enrich records as they arrive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageloom.columns import FILE, LINE, PROBLEM, data_columns
from stageloom.functions.compare import to_struct
from stageloom.functions.text import file_stem
from stageloom.operators.history.joins import as_of_join
from stageloom.operators.skew import salted_join
from stageloom.operators.staging import to_target_types
from stageloom.operators.transformations import (
    apply_steps,
    ends_with_deduplication,
    remove_duplicates,
)
from stageloom.plans.job import Job
from stageloom.session import materialized
from stageloom.sources.json_lines import parse_records
from stageloom.sources.small import collect_distinct_values
from stageloom.sources.table import Table
from stageloom.streaming.increments import MicroBatch, Sink

_DIGEST = "record_digest"


def staging_sink(job: Job, target: Table, quarantine: Table) -> Sink:
    """Return a sink that stages records, deduplicating per file across micro-batches.

    Staging rounds values, so stored rows cannot distinguish duplicates from near-duplicates. Each
    row therefore includes a digest of the record before rounding. A micro-batch is compared only
    with stored digests from the same files.
    """

    def append_batch(batch: MicroBatch) -> None:
        if batch.is_in(target):
            return
        is_invalid = F.col(PROBLEM).isNotNull()
        parsed_df = parse_records(batch.rows.select(FILE, LINE), job.schema)
        with materialized(
            parsed_df.withColumn(LINE, F.when(is_invalid, F.col(LINE)))
        ) as parsed_df:
            if not batch.is_in(quarantine):
                invalid_df = parsed_df.filter(is_invalid).select(FILE, PROBLEM, LINE)
                invalid_df = invalid_df.toDF("file_path", "reason", "line_text")
                quarantine.append(invalid_df, notes=batch.notes)
            staged_df = _stage_with_digest(
                job, parsed_df.filter(~is_invalid).drop(LINE, PROBLEM)
            )
            if target.exists:
                in_batch_files = F.col("file_path").isin(
                    collect_distinct_values(parsed_df, FILE)
                )
                existing_digests_df = (
                    target.read().filter(in_batch_files).select(_DIGEST)
                )
                staged_df = staged_df.join(existing_digests_df, _DIGEST, "left_anti")
            target.append(staged_df, notes=batch.notes)

    return append_batch


def _stage_with_digest(job: Job, parsed_df: DataFrame) -> DataFrame:
    records_df = apply_steps(
        parsed_df, job.spelt_for(job.fields).transformations, [FILE]
    )
    if not ends_with_deduplication(job.transformations):
        records_df = remove_duplicates(records_df, [FILE])
    digest = F.sha2(F.to_json(to_struct([FILE, *data_columns(records_df)])), 256)
    staged_df = to_target_types(records_df.withColumn(_DIGEST, digest))
    return staged_df.withColumn("created_by", file_stem(FILE)).withColumnRenamed(
        FILE, "file_path"
    )


def hourly_counts_sink(
    target: Table,
    file_column: str,
    arrival_column: str,
    conditions: Mapping[str, Column],
) -> Sink:
    """Return a sink that counts records per file and hour, in total and for each condition."""
    group_columns = (file_column, "window_start")

    def update_counts(batch: MicroBatch) -> None:
        if batch.is_in(target):
            return
        flags = {"n_records": F.lit(True), **conditions}
        counts_df = batch.rows.select(
            file_column,
            F.date_trunc("hour", arrival_column).alias("window_start"),
            *(
                flag.eqNullSafe(True).cast("bigint").alias(name)
                for name, flag in flags.items()
            ),
        )
        if target.exists:
            counts_df = counts_df.unionByName(target.read())
        totals_df = counts_df.groupBy(*group_columns).agg(
            *(F.sum(name).alias(name) for name in flags)
        )
        target.replace(totals_df, notes=batch.notes)

    return update_counts


def enrichment_sink(
    target: Table,
    history_df: DataFrame,
    key: str,
    time_column: str,
    id_column: str,
    columns: Sequence[str],
) -> Sink:
    """Return a sink that appends deduplicated facts, enriched with ``columns`` by an as-of join.

    Facts with the same ``id_column`` value must be identical in all columns. The duplicate check
    covers only the micro-batch's ID range, so if IDs increase over time it skips most of the table.
    """

    def append_batch(batch: MicroBatch) -> None:
        if batch.is_in(target):
            return
        facts_df = batch.rows.distinct()
        if target.exists:
            bounds = batch.rows.agg(F.min(id_column), F.max(id_column)).first()
            existing_ids_df = (
                target.read()
                .select(id_column)
                .filter(F.col(id_column).between(*bounds))
            )
            facts_df = facts_df.join(existing_ids_df, id_column, "left_anti")
        with materialized(facts_df) as facts_df:
            versions_df = salted_join(
                history_df, facts_df.select(key).distinct(), [key], "left_semi"
            )
            joined_df = as_of_join(
                facts_df, versions_df, key, time_column, id_column, columns
            )
            target.append(
                joined_df.select(*facts_df.columns, "version.*"), notes=batch.notes
            )

    return append_batch
