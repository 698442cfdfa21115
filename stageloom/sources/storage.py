"""File operations on any Hadoop-compatible file system. Handles metadata only."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

PART_PREFIX = "part-"

# Folders allocated by this run for its own data. Deletion is restricted to these folders.
_OWN_FOLDERS: set[str] = set()


class StorageEntry(NamedTuple):
    name: str
    is_folder: bool


def is_ignored_by_spark(name: str) -> bool:
    """Return whether Spark's readers silently skip a file with this name."""
    is_metadata = name.startswith("_") and "=" not in name
    return is_metadata or name.startswith(".") or name.endswith("._COPYING_")


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class Storage:
    """List, create and rename files using a Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def absolute(self, path: str) -> str:
        """Return ``path`` fully qualified, so it is independent of the working directory."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).isDirectory()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def signature(self, path: str) -> str:
        """Return a fingerprint of size and modification time to detect redelivered files."""
        fs, hadoop_path = self._locate(path)
        return (
            f"{self.size(path)}@{fs.getFileStatus(hadoop_path).getModificationTime()}"
        )

    def first_part(self, folder: str) -> str | None:
        """Return the path of any ``part-`` file, or None if ``folder`` has none or is a file."""
        fs, hadoop_path = self._locate(folder)
        if not fs.getFileStatus(hadoop_path).isDirectory():
            return None
        children = fs.listStatusIterator(hadoop_path)
        while children.hasNext():
            if (name := children.next().getPath().getName()).startswith(PART_PREFIX):
                return f"{folder}/{name}"
        return None

    def entries(self, folder: str) -> list[StorageEntry]:
        """List the direct children of ``folder`` in bytewise name order, or [] if it is missing."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            StorageEntry(status.getPath().getName(), status.isDirectory())
            for status in fs.listStatus(hadoop_path)
        )

    def partition_folders(self, folder: str) -> dict[str, str]:
        """Map each partition value of a partitioned write to its subfolder name."""
        names = [entry.name for entry in self.entries(folder) if entry.is_folder]
        values = [unquote(name.partition("=")[2]) for name in names]
        return dict(
            zip(("" if v == "__HIVE_DEFAULT_PARTITION__" else v for v in values), names)
        )

    def first_line(self, path: str) -> str | None:
        """Return the first line of a UTF-8 file, or None if the file is empty."""
        fs, hadoop_path = self._locate(path)
        decoder = getattr(self._jvm, "java.io.InputStreamReader")(
            fs.open(hadoop_path), "UTF-8"
        )
        reader = getattr(self._jvm, "java.io.BufferedReader")(decoder)
        try:
            return reader.readLine()
        finally:
            reader.close()

    def create(self, path: str, text: str = "") -> None:
        """Create a small file atomically. The path must not already exist."""
        folder, _, name = path.rpartition("/")
        temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, destination: str) -> None:
        """Rename a file or folder, failing if the destination already exists."""
        fs, hadoop_path = self._locate(destination)
        if fs.exists(hadoop_path):
            raise FileExistsError(destination)
        if not fs.exists(hadoop_path.getParent()):
            fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"could not move {source} to {destination}")

    def own_folder(self, parent: str) -> str:
        """Allocate a unique path in ``parent`` and register it as deletable by ``remove_own``."""
        folder = f"{parent}/{uuid.uuid4().hex}"
        _OWN_FOLDERS.add(folder)
        return folder

    def remove_own(self, folder: str) -> bool:
        """Delete a folder owned by this run, or one of its partitions. Otherwise return False."""
        if folder not in _OWN_FOLDERS and folder.rpartition("/")[0] not in _OWN_FOLDERS:
            return False
        fs, hadoop_path = self._locate(folder)
        return fs.delete(hadoop_path, True)

    @contextmanager
    def draft_folder(self, parent: str) -> Iterator[str]:
        """Yield a hidden temporary folder path in ``parent`` and delete the folder on exit."""
        folder = f"{parent}/.draft-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(folder)
        try:
            yield folder
        finally:
            fs.delete(hadoop_path, True)

    def scanned_entry(self, folder: str) -> Column:
        """Return the direct child of ``folder`` that each row of a file scan was read from."""
        name = F.substring_index(self._scanned_uri(folder), "/", 1)
        return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))

    def scanned_depth(self, folder: str) -> Column:
        """Return the depth of each row's source file under ``folder`` (1 for direct children)."""
        return F.size(F.split(self._scanned_uri(folder), "/"))

    def _scanned_uri(self, folder: str) -> Column:
        fs, hadoop_path = self._locate(folder)
        depth = fs.makeQualified(hadoop_path).depth()
        prefix_pattern = rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}/"
        return F.regexp_replace("_metadata.file_path", prefix_pattern, "")
