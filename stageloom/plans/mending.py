"""Replay the quarantined lines of a guarded job after later files have been loaded.

A history table stores only changed records, so the effect of an earlier line cannot be derived
from it. The affected keys are therefore rebuilt: start from the target snapshot before the first
affected file, then replay the landing files from there with repaired lines in their original
positions.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageloom.columns import FILE, LINE, LOAD_NO, POSITION, PROBLEM, column
from stageloom.operators.history.guarded import apply_versions, new_versions
from stageloom.operators.skew import build_key_set, salted_join
from stageloom.plans.guarded import (
    as_batches,
    merge_options,
    screen,
    sole_writer_note,
    sole_writer_since,
)
from stageloom.plans.job import GUARDED, Job
from stageloom.plans.merge import (
    current_or_closed_partition,
    get_loaded_sources,
    with_row_ids,
)
from stageloom.plans.workspace import LOADED, SKIPPED, Outcome, Workspace
from stageloom.session import ScratchSpace
from stageloom.sources.json_lines import parse_records
from stageloom.sources.small import collect_small, create_literal_df
from stageloom.sources.table import Table

RECOVERED_AT = "recovered_at"

_STAGE = "replay"
_WRITE_CONFLICT_REASON = (
    "another writer has changed the target since this file was loaded"
)


def replay_quarantine(
    job: Job, workspace: Workspace, run_time: datetime
) -> list[Outcome]:
    """Repair recoverable lines and rebuild the history as if they had been loaded originally.

    A line is recoverable if it parses as a record with a key. Fields of the wrong type become null
    and oversized values are truncated. The line stays in quarantine with ``recovered_at`` set.
    The landing files and the target's earlier data directories must still exist. Lines that
    predate a purge, a repair or another job's load are skipped, since replaying them would undo
    that change. The replay is idempotent and safe to rerun after an interruption.
    """
    quarantine = workspace.quarantine(job.name)
    target = workspace.target(job.target)
    if job.mode != GUARDED or not quarantine.exists:
        return []
    job, quarantined = job.spelt_for(job.fields), quarantine.read()
    runs = get_loaded_sources(target)
    min_version = sole_writer_since(job, target)
    if RECOVERED_AT not in quarantined.columns:
        quarantined = quarantined.withColumn(
            RECOVERED_AT, F.lit(None).cast("timestamp")
        )
    quarantined = quarantined.withColumnsRenamed({"file_path": FILE, "line_text": LINE})

    with ScratchSpace() as scratch:
        repaired = scratch.materialize(
            _repair_lines(job, quarantined.select(FILE, LINE).distinct())
        )
        recovery_times = repaired.select(FILE, LINE, F.lit(run_time).alias("__now"))
        quarantined = quarantined.join(recovery_times, [FILE, LINE], "left")
        pending = quarantined.filter(
            F.col("__now").isNotNull() & F.col(RECOVERED_AT).isNull()
        )
        counts_by_file = sorted(collect_small(pending.groupBy(FILE).count()))
        counts = {path: n for path, n in counts_by_file if path in runs}
        paths = [path for path in counts if runs[path]["version"] >= min_version]
        if paths:
            start_version = min(runs[path]["version"] for path in paths)
            replay_runs = {
                path: run
                for path, run in runs.items()
                if run and run["version"] >= start_version
            }
            _reload_repaired_keys(
                job, workspace, target, start_version, replay_runs, repaired, scratch
            )
            updated = quarantined.filter(F.col(FILE).isin(paths)).select(
                FILE, "reason", LINE, F.coalesce(RECOVERED_AT, "__now")
            )
            updated = updated.toDF("file_path", "reason", "line_text", RECOVERED_AT)
            quarantine.replace_partitions(updated, F.col("file_path"))

    outcomes = [
        (
            Outcome(job.name, _STAGE, path, LOADED, None, n, n)
            if path in paths
            else Outcome(job.name, _STAGE, path, SKIPPED, _WRITE_CONFLICT_REASON, n)
        )
        for path, n in counts.items()
    ]
    return workspace.report(outcomes, run_time)


def _repair_lines(job: Job, lines: DataFrame) -> DataFrame:
    """Return the raw text and repaired record of each line that passes validation after repair."""
    truncated_columns = {
        name: F.left(column(name), F.lit(n)) for name, n in job.max_lengths.items()
    }
    parsed = parse_records(
        lines.withColumn(POSITION, F.col(LINE)), job.schema, lenient=True
    )
    records = screen(job, parsed.withColumns(truncated_columns)).filter(
        F.col(PROBLEM).isNull()
    )
    return records.withColumn(LINE, F.col(POSITION)).drop(POSITION)


def _reload_repaired_keys(
    job: Job,
    workspace: Workspace,
    target: Table,
    start_version: int,
    runs: Mapping[str, Mapping],
    repaired: DataFrame,
    scratch: ScratchSpace,
) -> None:
    """Rebuild the history of the keys in ``repaired`` by replaying the files in ``runs``."""
    repaired = repaired.filter(F.col(FILE).isin(list(runs)))
    landed = screen(
        job, parse_records(workspace.landing(job).read(list(runs)), job.schema)
    )
    keys = build_key_set(job.key, repaired)
    is_invalid = F.col(PROBLEM).isNotNull()
    landed = keys.mark(landed, "__is_wanted").filter(F.col("__is_wanted") | is_invalid)
    landed = scratch.materialize(landed.drop("__is_wanted"))
    positions = landed.filter(is_invalid).select(FILE, LINE, POSITION)
    repaired_with_positions = salted_join(
        positions, repaired, [FILE, LINE], "inner", [POSITION]
    )

    run_rows = [
        (p, (run["version"], datetime.fromisoformat(run["time"])))
        for p, run in runs.items()
    ]
    schema = f"{FILE} string, {LOAD_NO} struct<version:bigint,time:timestamp>"
    records = landed.filter(~is_invalid).unionByName(repaired_with_positions)
    records = records.join(create_literal_df(target.spark, run_rows, schema), FILE)
    run = F.col(LOAD_NO)
    batches = as_batches(job, records, run["time"], run["version"]).drop(LOAD_NO)

    # Materialize the filtered snapshot, because the merge reads it several times.
    snapshot = scratch.materialize(keys.within(target.at(start_version).read()))
    versions = new_versions(snapshot, batches, job.key, **merge_options(job))
    versions, notes = with_row_ids(
        target, versions, scratch, sole_writer_note(job, target)
    )
    corrected = apply_versions(snapshot, versions, job.key)
    target.replace(
        keys.outside(target.read()).unionByName(corrected, True),
        current_or_closed_partition(),
        notes,
    )
