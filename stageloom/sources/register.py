"""Track every file a job has processed while keeping commit metadata bounded in size."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from stageloom.sources.storage import Storage
from stageloom.sources.table import CommitLog

_MAX_RECENT_ENTRIES = 128


class Registry:
    """A mapping persisted as commit ``metadata`` plus a snapshot file in ``folder``.

    The metadata holds only recent entries. When they exceed the limit, all entries are compacted
    into a new snapshot file that the metadata references.
    """

    def __init__(
        self, storage: Storage, folder: str, metadata: Mapping[str, Any] | None
    ) -> None:
        self._storage, self._folder = storage, folder
        self._note = metadata or {"file": None, "recent": {}}

    def entries(self) -> dict[str, Any]:
        file_name = self._note["file"]
        snapshot = (
            json.loads(self._storage.first_line(f"{self._folder}/{file_name}"))
            if file_name
            else {}
        )
        return snapshot | self._note["recent"]

    def updated(self, entries: Mapping[str, Any]) -> dict[str, Any]:
        """Return the metadata to commit in order to upsert ``entries`` by name."""
        recent = {**self._note["recent"], **entries}
        if len(recent) <= _MAX_RECENT_ENTRIES:
            return {**self._note, "recent": recent}
        file_name = f"{uuid.uuid4().hex}.json"
        self._storage.create(
            f"{self._folder}/{file_name}", json.dumps(self.entries() | recent)
        )
        return {"file": file_name, "recent": {}}


class StagedFileSource(NamedTuple):
    """The source of a staged file. ``signature`` is set once the staged file is complete."""

    job_name: str
    path: str
    signature: str | None = None


class SourceRegistry:
    """Tracks the source of each staged file for a target, across all jobs that write to it."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._storage = Storage(spark)
        self._folder = folder
        self._log = CommitLog(spark, folder)

    def sources(self) -> dict[str, StagedFileSource]:
        return {
            name: StagedFileSource(*entry)
            for name, entry in self._register().entries().items()
        }

    def record(self, sources: Mapping[str, StagedFileSource]) -> None:
        self._log.commit(self._register().updated(sources))

    def _register(self) -> Registry:
        return Registry(self._storage, self._folder, self._log.state)
