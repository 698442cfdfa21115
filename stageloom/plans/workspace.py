"""Storage layout for the files, tables, source registries and reports of one deployment."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from stageloom.columns import quoted
from stageloom.plans.job import Job
from stageloom.session import configure
from stageloom.sources.catalog import register_view
from stageloom.sources.landing import LandingArea
from stageloom.sources.register import SourceRegistry
from stageloom.sources.small import RunLog
from stageloom.sources.staged import StagingFolder
from stageloom.sources.storage import Storage
from stageloom.sources.table import Table

log = logging.getLogger(__name__)

STAGED = "staged"
LOADED = "loaded"
REFUSED = "refused"
SKIPPED = "skipped"


@dataclass(frozen=True)
class Outcome:
    """The result of a job stage for one file, with counts of non-blank lines and output rows."""

    job_name: str
    stage: str
    file: str | None
    outcome: str
    reason: str | None = None
    n_lines: int | None = None
    n_rows: int = 0


OUTCOME_SCHEMA = (
    "job_name string, stage string, file string, outcome string, reason string, "
    "n_lines bigint, n_rows bigint"
)

_CHECK_SCHEMA = (
    "job_name string, file string, check_no bigint, check_name string, "
    "n_rows bigint, n_bad bigint, passed boolean"
)


class Workspace:
    """A root directory on shared storage and the Spark catalog schema that exposes its targets.

    Job source paths are resolved relative to ``landing_root``, if given.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        landing_root: str = "",
        namespace: str = "staging",
    ) -> None:
        self.spark = configure(spark)
        self.root = (
            root.rstrip("/") if root.startswith("/") else Storage(spark).absolute(root)
        )
        self.landing_root = landing_root
        self.namespace = namespace
        self.staging_root = f"{self.root}/staged"
        self.outcomes = self._report("outcomes", OUTCOME_SCHEMA)
        self.checks = self._report("checks", _CHECK_SCHEMA)

    def _report(self, name: str, schema: str) -> RunLog:
        return RunLog(
            self.spark, f"{self.root}/reports/{name}", f"{schema}, run_time timestamp"
        )

    def landing(self, job: Job) -> LandingArea:
        return LandingArea(self.spark, self.landing_root, job.source)

    def staging(self, target: str) -> StagingFolder:
        return StagingFolder(self.spark, f"{self.staging_root}/{target}")

    def target(self, name: str) -> Table:
        """Return a target table. Each commit refreshes its catalog view, if one is registered."""

        def refresh_view() -> None:
            if self.spark.catalog.tableExists(
                f"{quoted(self.namespace)}.{quoted(name)}"
            ):
                self.register(name)

        return Table(self.spark, f"{self.root}/targets/{name}", on_commit=refresh_view)

    def quarantine(self, name: str) -> Table:
        return self.table(f"quarantine/{name}")

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.root}/{name}")

    def marks(self, target: str) -> SourceRegistry:
        return SourceRegistry(self.spark, f"{self.root}/marks/{target}")

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def report(self, outcomes: Sequence[Outcome], run_time: datetime) -> list[Outcome]:
        for result in outcomes:
            level = (
                logging.WARNING
                if result.outcome in (REFUSED, SKIPPED)
                else logging.INFO
            )
            log.log(
                level,
                "%s %s: %s %s",
                result.job_name,
                result.outcome,
                result.file,
                result.reason or "",
            )
        self.outcomes.add(
            {**asdict(result), "run_time": run_time} for result in outcomes
        )
        return list(outcomes)

    def register(self, target: str) -> None:
        """Register the latest version of a target as the SQL view ``namespace.target``."""
        register_view(
            self.target(target), self.namespace, target, f"{self.root}/targets"
        )
