"""Dry-run job configurations against captured lines, without staging or loading any data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageloom.columns import FILE, LINE, PROBLEM
from stageloom.functions.compare import any_of
from stageloom.operators.checks import run_checks
from stageloom.operators.transformations import (
    apply_steps,
    ends_with_deduplication,
    trace_columns,
)
from stageloom.plans.job import RAW_TO_STAGING, Job
from stageloom.sources.json_lines import field_names, parse_records
from stageloom.sources.landing import is_pending
from stageloom.sources.small import collect_small, create_literal_df

_FINDING_SCHEMA = "job_name string, problem string, detail string, file_path string"

_RESULT_SCHEMA = (
    "job_name string, file_path string, check_no bigint, check_name string, "
    "n_rows bigint, n_bad bigint, passed boolean"
)


def validate_jobs(jobs: Sequence[Job], lines_df: DataFrame) -> DataFrame:
    """Return one row per ``problem``: a job config error or a mismatch with a pending file."""
    spark = lines_df.sparkSession
    findings = [
        (job.name, *problem, None)
        for job in jobs
        for problem in _find_config_problems(job)
    ]
    supported_jobs = [job for job in jobs if job.is_supported]

    def build_missing_columns_expr(job: Job) -> Column:
        """List required columns that are absent from the file or dropped by an earlier step."""
        required = [
            name for step in (*job.transformations, *job.checks) for name in step.needs
        ]
        source_columns = _find_missing_columns(job, [])
        dropped = _find_missing_columns(
            job, [name for name in [*required, job.key_column] if name]
        )
        absent_from_file = F.array_except(
            _string_array_literal(source_columns), "names"
        )
        missing = F.array_union(absent_from_file, _string_array_literal(dropped))
        return F.when(_is_pending_for_job(job), F.struct(F.lit(job.name), missing))

    missing_per_job = F.array(*map(build_missing_columns_expr, supported_jobs)).cast(
        "array<struct<job_name:string,missing:array<string>>>"
    )
    missing_df = (
        _pending_field_names(supported_jobs, lines_df)
        .select(FILE, F.inline(missing_per_job))
        .select("job_name", F.lit("missing_column"), F.explode("missing"), FILE)
    )
    return create_literal_df(spark, findings, _FINDING_SCHEMA).union(missing_df)


def check_pending_files(jobs: Sequence[Job], lines_df: DataFrame) -> DataFrame:
    """Apply each job's transformations, then run its data quality checks on each pending file.

    Lines that do not parse as records are skipped, and missing fields are treated as null.
    """
    jobs = [job for job in jobs if job.is_supported and job.checks]
    job_names = F.array(
        *(F.when(_is_pending_for_job(job), job.name) for job in jobs)
    ).cast("array<string>")
    pending_files = collect_small(
        _pending_field_names(jobs, lines_df).select(
            FILE, "names", job_names.alias("jobs")
        )
    )

    result_dfs = [create_literal_df(lines_df.sparkSession, [], _RESULT_SCHEMA)]
    for job in jobs:
        job_files = sorted(file for file in pending_files if job.name in file.jobs)
        if job_files:
            fields = dict.fromkeys(name for file in job_files for name in file.names)
            job = job.spelt_for(fields)
            parsed_df = parse_records(
                lines_df.filter(_is_pending_for_job(job)).select(FILE, LINE), fields
            )
            records_df = parsed_df.filter(F.col(PROBLEM).isNull()).drop(LINE, PROBLEM)
            records_df = apply_steps(
                records_df, job.transformations, [FILE], strict=False
            )
            check_results_df = run_checks(
                records_df,
                job.checks,
                FILE,
                distinct=ends_with_deduplication(job.transformations),
            )
            result_dfs.append(check_results_df.select(F.lit(job.name), "*"))
    return reduce(DataFrame.union, result_dfs)


def _find_config_problems(job: Job) -> list[tuple[str, str | None]]:
    if job.job_type != RAW_TO_STAGING:
        return [("job_type", job.job_type)]
    if not job.is_supported:
        return [("source_type", job.source_type)]
    unknown_kinds = [
        step.kind for step in (*job.transformations, *job.checks) if not step.is_known
    ]
    return [("unknown_kind", kind) for kind in dict.fromkeys(unknown_kinds)]


def _find_missing_columns(job: Job, fields: Sequence[str]) -> list[str | None]:
    """Return the columns that would be missing when the job needs them, given these fields."""
    available, missing = trace_columns(fields, job.transformations)
    required = [*(name for check in job.checks for name in check.needs), job.key_column]
    return missing + [name for name in required if name not in available]


def _is_pending_for_job(job: Job) -> Column:
    return is_pending(F.col(FILE), F.lit(job.source))


def _pending_field_names(jobs: Sequence[Job], lines_df: DataFrame) -> DataFrame:
    return field_names(
        lines_df.filter(any_of([_is_pending_for_job(job) for job in jobs]))
    )


def _string_array_literal(values: Sequence[str | None]) -> Column:
    return F.lit(list(values)).cast("array<string>")
