"""Multi-commit jobs that can be resumed after an interruption at any point."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageloom.columns import ROW_ID
from stageloom.operators.history.maintenance import find_superseded_before
from stageloom.plans.merge import get_loaded_sources, build_loaded_note, merge_classic
from stageloom.sources.small import collect_distinct_values, create_literal_df
from stageloom.sources.table import Table

LEDGER_SCHEMA = (
    "target_name string, created_by string, load_status string, logged_at timestamp"
)


class LoadLedger:
    """A log of load attempts for one target, stored in a table that several targets may share."""

    def __init__(self, table: Table, target_name: str) -> None:
        self._table = table
        self._target_name = target_name

    def done(self) -> set[str]:
        if not self._table.exists:
            return set()
        is_done = (F.col("target_name") == self._target_name) & (
            F.col("load_status") == "done"
        )
        return set(
            collect_distinct_values(self._table.read().filter(is_done), "created_by")
        )

    def record(self, names: Sequence[str], status: str, logged_at: datetime) -> None:
        if names:
            entries = [(self._target_name, name, status, logged_at) for name in names]
            self._table.append(
                create_literal_df(self._table.spark, entries, LEDGER_SCHEMA).coalesce(1)
            )


def resume_load(
    target: Table,
    ledger: LoadLedger,
    batches: DataFrame,
    key: str,
    run_time: datetime,
    batches_per_commit: int = 1,
) -> list[str]:
    """Load the batches not marked as done in the ledger, using the classic rules.

    Rows left by an interrupted load of these batches are dropped in the first commit. Each commit
    records its batches, so a failure before the ledger update causes no duplicate load. A higher
    ``batches_per_commit`` clears a large backlog faster but loses more work on failure.
    """
    done = ledger.done()
    committed = set(get_loaded_sources(target))
    pending = [
        name
        for name in collect_distinct_values(batches, "created_by")
        if name not in done
    ]
    ledger.record([name for name in pending if name in committed], "done", run_time)
    uncommitted = [name for name in pending if name not in committed]

    for start in range(0, len(uncommitted), batches_per_commit):
        names = uncommitted[start : start + batches_per_commit]
        ledger.record(names, "started", run_time)
        history = (
            None
            if start
            else target.read().filter(~F.col("created_by").isin(uncommitted))
        )
        load_times = dict.fromkeys(names, run_time)
        merge_classic(
            target,
            batches,
            key,
            load_times,
            history=history,
            notes=build_loaded_note(target, names),
        )
        ledger.record(names, "done", run_time)
    return uncommitted


def archive_versions(live: Table, archive: Table, key: str, cutoff: datetime) -> None:
    """Move the closed versions that were superseded before ``cutoff`` to the archive.

    The archive is written first, skipping rows it already contains, and then exactly the archived
    rows are deleted from the live table. A failure in between leaves rows in both tables until the
    next run, but never loses data.
    """
    to_archive = find_superseded_before(live.read(), key, cutoff)
    if archive.exists:
        to_archive = to_archive.join(archive.read().select(ROW_ID), ROW_ID, "left_anti")
    archive.append(to_archive)
    live.replace(live.read().join(archive.read().select(ROW_ID), ROW_ID, "left_anti"))
