"""Erase personal data from every table of a pipeline, including raw lines."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageloom.operators.skew import KeySet
from stageloom.plans.workspace import Workspace
from stageloom.session import ScratchSpace
from stageloom.sources.small import collect_distinct_values
from stageloom.sources.table import Table

_ID = "erased_id"


@dataclass(frozen=True)
class ErasureTarget:
    """A table to erase rows from, with its source, unique row id and search text columns.

    If the table is partitioned by source, only partitions containing a requested id are rewritten.
    """

    table: Table
    source: str
    row_id: str
    searched: str
    is_kept_by_source: bool = False


class ErasureRequest:
    """An erasure request, identified by a unique ``name``.

    ``extract_ids`` returns an array of all candidate ids in a text column, in the same format as
    the requested ids. Text is searched without decoding, so padded ids and malformed lines also
    match, and the cost is independent of the number of ids.
    """

    def __init__(
        self, workspace: Workspace, name: str, extract_ids: Callable[[Column], Column]
    ) -> None:
        self._note = f"erasure {name}"
        self._mentions = extract_ids
        self._due = workspace.table(f"erasures/{name}/ids")
        self._counts = workspace.table(f"erasures/{name}/counts")

    def run(
        self, ids_to_erase: DataFrame, targets: Mapping[str, ErasureTarget]
    ) -> list[str]:
        """Delete every row containing an id from the single-column DataFrame ``ids_to_erase``.

        The ids are persisted first, so an interrupted run resumes with the same ids even if they
        were already erased from their source table. Superseded directories written by this run
        are deleted, and those from earlier runs are returned. The erasure is complete only once
        their owner has deleted them, along with any external data that a table had adopted.
        """
        if not self._due.exists:
            self._due.replace(ids_to_erase.toDF(_ID).dropna().distinct())
        requested_ids = KeySet(self._due.read())
        stale_paths = []
        for name, target in targets.items():
            if self._note not in target.table.notes:
                self._clean(name, target, requested_ids)
            stale_paths += target.table.reclaim()
        return stale_paths

    def _clean(self, name: str, target: ErasureTarget, requested_ids: KeySet) -> None:
        table, df = target.table, target.table.read()
        candidate_id = F.explode(self._mentions(F.col(target.searched))).alias(_ID)
        with ScratchSpace() as scratch:
            matches = scratch.materialize(
                requested_ids.within(
                    df.select(target.source, target.row_id, candidate_id)
                )
            )
            counts = matches.groupBy(*_origin_columns(name, target)).agg(
                F.count_distinct(target.row_id).alias("n_erased"),
                F.count_distinct(_ID).alias("n_ids"),
            )
            self._counts.replace_partitions(counts, F.col("store_name"))

            partition_by, retained_partitions, sources = (
                None,
                set(),
                collect_distinct_values(matches, target.source),
            )
            if not sources:
                table.note({self._note: True})
                return
            if target.is_kept_by_source:
                partition_by, retained_partitions = F.col(target.source), set(
                    table.partitions
                ) - set(sources)
                df = table.read(sources)
            remaining = df.join(
                matches.select(target.row_id), target.row_id, "left_anti"
            )
            table.replace(
                remaining, partition_by, {self._note: True}, retained_partitions
            )

    def report(self, targets: Mapping[str, ErasureTarget]) -> DataFrame:
        """Count the erased rows, matched ids and remaining rows per table and source."""
        counts = self._counts.read()
        for name, target in targets.items():
            remaining = target.table.read().select(
                *_origin_columns(name, target), F.lit(1).alias("n_kept")
            )
            counts = counts.unionByName(remaining, allowMissingColumns=True)
        count_columns = ("n_erased", "n_ids", "n_kept")
        totals = (
            F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns
        )
        return counts.groupBy("store_name", "source_name").agg(*totals)


def _origin_columns(name: str, target: ErasureTarget) -> tuple[Column, Column]:
    return F.lit(name).alias("store_name"), F.col(target.source).alias("source_name")
