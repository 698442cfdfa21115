"""Discover and read a job's pending files in the landing area.

A delivery is either a single file or a folder of ``part-`` files, as Spark and Hadoop write for
large outputs. This module refers to both as files and identifies them by path.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stageloom.columns import FILE, LINE, POSITION
from stageloom.functions.text import file_name, parent_dir
from stageloom.sources.small import broadcast_if_small
from stageloom.sources.storage import (
    PART_PREFIX,
    Storage,
    is_ignored_by_spark,
    literal_path,
)

# Paths containing this marker were already consumed by a loader that renames processed files.
CONSUMED_MARK = "processed_by_staging"

UNREADABLE_NAME_REASON = "Spark reads no plain file of such a name; rename it"

# The input split: a contiguous byte range of a file, read by a single task.
SPLIT = "__split"

_MIN_SCAN_TASKS = "spark.sql.files.minPartitionNum"


def is_pending(path: Column, prefix: Column) -> Column:
    """Check that a path matches the prefix, is in its folder, and is not consumed or hidden."""
    return (
        path.startswith(prefix)
        & (parent_dir(path) == parent_dir(prefix))
        & ~path.contains(CONSUMED_MARK)
        & ~file_name(path).startswith(".")
    )


def stem(path: str) -> str:
    """Return the base name without its last extension, like ``file_stem`` does for a column."""
    return re.sub(r"(?s)(?<=.)\.[^.]*\Z", "", posixpath.basename(path))


def list_delivered_files(
    storage: Storage, folder: str, skip: Collection[str] = ()
) -> list[str]:
    """List the sorted file names in a folder, excluding hidden files and those in ``skip``."""
    return [
        entry.name
        for entry in storage.entries(folder)
        if not entry.name.startswith(".") and entry.name not in skip
        if not entry.is_folder or storage.first_part(f"{folder}/{entry.name}")
    ]


class LandingArea:
    """The files under ``root`` that match a job's source prefix."""

    def __init__(self, spark: SparkSession, root: str, prefix: str) -> None:
        self._spark = spark
        self._storage = Storage(spark)
        self._prefix = prefix
        self._source_folder = prefix[: prefix.rfind("/") + 1]
        folder = f"{root}/{self._source_folder}" if root else self._source_folder or "."
        self._folder = folder.rstrip("/")

    def pending(self, consumed: Collection[str] = ()) -> list[str]:
        """List the paths of pending files in bytewise order, without opening them."""
        paths = (path.rpartition("/") for path in consumed)
        skip = {
            name
            for folder, slash, name in paths
            if folder + slash == self._source_folder
        }
        names = list_delivered_files(self._storage, self._folder, skip)
        paths = (self._source_folder + name for name in names)
        return [
            p for p in paths if p.startswith(self._prefix) and CONSUMED_MARK not in p
        ]

    def pending_unseen(self, consumed: Collection[str] = ()) -> list[str]:
        """List pending files that ``stream`` ignores because their names start with ``_``."""
        return [
            path
            for path in self.pending(consumed)
            if is_ignored_by_spark(posixpath.basename(path))
        ]

    def is_readable(self, path: str) -> bool:
        """Check whether Spark can read the path. Name restrictions apply to files, not folders."""
        name = posixpath.basename(path)
        return not is_ignored_by_spark(name) or self._storage.is_folder(
            self._location(path)
        )

    def signature(self, path: str) -> str:
        return self._storage.signature(self._location(path))

    def _location(self, path: str) -> str:
        return f"{self._folder}/{posixpath.basename(path)}"

    def read(self, paths: Sequence[str]) -> DataFrame:
        """Read the files in one splittable scan, returning ``FILE``, ``POSITION`` and ``LINE``."""
        locations = [literal_path(self._location(path)) for path in paths]
        return with_position(
            self._lines(self._spark.read.text(locations, lineSep="\n"))
        )

    def stream(self) -> DataFrame:
        """Stream lines from pending files as they land. Call ``with_position`` per micro-batch."""
        reader = self._spark.readStream.option("recursiveFileLookup", True)
        scan_df = reader.text(literal_path(self._folder), lineSep="\n")
        # Within subfolders, only include the part files of a delivery.
        depth = self._storage.scanned_depth(self._folder)
        is_part_file = (depth == 2) & F.col("_metadata.file_name").startswith(
            PART_PREFIX
        )
        lines_df = self._lines(scan_df.filter((depth == 1) | is_part_file))
        return lines_df.filter(is_pending(F.col(FILE), F.lit(self._prefix)))

    def _lines(self, scan_df: DataFrame) -> DataFrame:
        path = F.concat(
            F.lit(self._source_folder), self._storage.scanned_entry(self._folder)
        )
        return scan_df.select(
            path.alias(FILE), scanned_split(), F.col("value").alias(LINE)
        )


def scanned_split() -> Column:
    """Return a struct locating a row's input split within its delivery. Requires a file scan."""
    part_name = F.col("_metadata.file_name")
    part_no = F.regexp_extract(part_name, f"^{PART_PREFIX}([0-9]+)", 1).try_cast(
        "bigint"
    )
    block_start = F.col("_metadata.file_block_start").alias("start")
    return F.struct(
        part_no.alias("part_no"), part_name.alias("part"), block_start
    ).alias(SPLIT)


def with_position(lines_df: DataFrame) -> DataFrame:
    """Add a ``POSITION`` sort key that preserves file order. Apply directly after the scan."""
    position = F.struct(SPLIT, F.monotonically_increasing_id().alias("line"))
    return lines_df.select(FILE, position.alias(POSITION), LINE)


def line_spans(lines_df: DataFrame, *group_keys: Column) -> DataFrame:
    """Return the ``first`` and ``last`` line ID per ``FILE``, ``SPLIT`` and ``group_keys``.

    The spans remain valid for subsequent scans of ``lines_df``.
    """
    _pin_file_splits(lines_df.sparkSession)
    split = F.col(POSITION)[SPLIT].alias(SPLIT)
    line_id = F.col(POSITION)["line"]
    bounds = F.min(line_id).alias("first"), F.max(line_id).alias("last")
    return lines_df.groupBy(FILE, split, *group_keys).agg(*bounds)


def _pin_file_splits(spark: SparkSession) -> None:
    """Pin the minimum partition count so input splits stay stable as the executor count changes."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    default = spark.conf.get("spark.sql.leafNodeDefaultParallelism", parallelism)
    spark.conf.set(_MIN_SCAN_TASKS, spark.conf.get(_MIN_SCAN_TASKS, default))


def with_offsets(spans_df: DataFrame) -> DataFrame:
    """Add an ``offset`` to each split's span: the number of preceding lines in its file."""
    n_lines = F.col("last") - F.col("first") + 1
    window = Window.partitionBy(FILE).orderBy(SPLIT)
    return broadcast_if_small(
        spans_df.withColumn("offset", F.sum(n_lines).over(window) - n_lines)
    )


def numbered(lines_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Replace ``POSITION`` with the 1-based line number within the file.

    Lines within a split are scanned in order, so adding the split's offset avoids a sort.
    """
    split = F.col(POSITION)[SPLIT]
    line_id = F.col(POSITION)["line"]
    first = F.col("first")
    # Hash the join key to keep the lookup small. Spans never overlap, so collisions are harmless.
    spans_df = offsets_df.select(
        F.xxhash64(FILE, SPLIT).alias("hash"), "first", "last", "offset"
    )
    join_condition = (F.col("hash") == F.xxhash64(FILE, split)) & line_id.between(
        first, F.col("last")
    )
    file_changed_error = F.raise_error(
        F.concat(FILE, F.lit(" has changed since its lines were counted"))
    )
    line_number = F.coalesce(F.col("offset") + line_id - first + 1, file_changed_error)
    return lines_df.join(spans_df, join_condition, "left").select(
        FILE, line_number.alias(POSITION), LINE
    )
