"""Replay captured tables as the files and deliveries they were recorded from.

Jobs read from folders. These helpers write table rows out as files, unchanged and in parallel, to
restore a landing or staging area archived as a table of lines, or to feed a table into a stream.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageloom.functions.csv import (
    is_single_line_record,
    has_valid_quoting,
    quote_field,
)
from stageloom.session import new_folder_path
from stageloom.sources.small import broadcast_if_small
from stageloom.sources.storage import Storage, literal_path

_GROUP = "__group"


class LandingReplay:
    """Rebuilds files from ``file_path``, ``line_id`` and ``line_text`` for later delivery."""

    def __init__(self, lines_df: DataFrame, root: str, keep_order: bool = True) -> None:
        self._storage = Storage(lines_df.sparkSession)
        self._root = root
        temp_dir = new_folder_path(lines_df.sparkSession, "held")
        if keep_order:
            # Range partitioning preserves line order across the part files of a large file.
            sort_keys = ("file_path", "line_id")
            lines_df = lines_df.repartitionByRange(*sort_keys).sortWithinPartitions(
                *sort_keys
            )
        lines_df.select("file_path", "line_text").write.partitionBy("file_path").text(
            temp_dir
        )
        folders = self._storage.partition_folders(temp_dir)
        self._held = {path: f"{temp_dir}/{name}" for path, name in folders.items()}
        self.paths = sorted(self._held)

    def deliver(self, paths: Iterable[str]) -> None:
        """Move complete files under the landing root. Paths with no lines become empty files."""
        for path in paths:
            if ".." in path.split("/"):
                raise ValueError(f"{path} would land outside the root")
            if path in self._held:
                self._storage.move(self._held.pop(path), f"{self._root}/{path}")
            else:
                self._storage.create(f"{self._root}/{path}")


def restore_staged_files(
    manifest_df: DataFrame, records_df: DataFrame, folder: str, keep_order: bool = False
) -> None:
    """Write each listed file to ``folder/target_name/file_name`` as part files with headers.

    Record boundaries are explicit in the table but ambiguous in a file if a record is empty or has
    an unclosed quote or unquoted line feed. Such records are written as a single quoted field and
    remain ragged. All other records are written verbatim, regardless of their quoting.
    """
    spark = records_df.sparkSession
    text = F.col("record_text")
    n_partitions = max(records_df.rdd.getNumPartitions(), 1)
    path = F.concat_ws("/", "target_name", "file_name").alias(_GROUP)
    headers_df = manifest_df.select(
        path,
        F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1))).alias("part"),
        F.lit(None).cast("bigint").alias("place"),
        F.col("header_text").alias("text"),
    )
    can_write_verbatim = (text != "") & (
        has_valid_quoting(text) | is_single_line_record(text)
    )
    partition_id = F.pmod(F.hash("line_id"), n_partitions)
    if keep_order:
        line_id = F.col("line_id").cast("double")
        spans_df = records_df.groupBy("file_name").agg(
            F.min(line_id).alias("lo"), F.max(line_id).alias("hi")
        )
        manifest_df = manifest_df.join(spans_df, "file_name")
        relative_position = (line_id - F.col("lo")) / (F.col("hi") - F.col("lo") + 1)
        partition_id = F.least(
            (relative_position * n_partitions).cast("int"), F.lit(n_partitions - 1)
        )
    data_df = records_df.join(broadcast_if_small(manifest_df), "file_name").select(
        path,
        partition_id.alias("part"),
        (F.col("line_id") if keep_order else F.lit(0)).alias("place"),
        F.when(can_write_verbatim, text).otherwise(quote_field(text)).alias("text"),
    )
    temp_dir = new_folder_path(spark, "held")
    output_df = headers_df.union(data_df).repartitionById(n_partitions, "part")
    output_df = output_df.sortWithinPartitions(_GROUP, "place").select(_GROUP, "text")
    output_df.write.partitionBy(_GROUP).text(temp_dir)
    storage = Storage(spark)
    for name, partition_dir in storage.partition_folders(temp_dir).items():
        if ".." in name.split("/"):
            raise ValueError(f"{name} would land outside the folder")
        storage.move(f"{temp_dir}/{partition_dir}", f"{folder}/{name}")


class StreamReplay:
    """Replays a table as a file stream, split into batches by an integer batch ID."""

    def __init__(self, df: DataFrame, batch_id: Column) -> None:
        self._spark = df.sparkSession
        self._schema = df.schema
        self._storage = Storage(self._spark)
        self._held, self._inbox = new_folder_path(self._spark, "held"), new_folder_path(
            self._spark, "inbox"
        )
        df.withColumn(_GROUP, batch_id).write.partitionBy(_GROUP).parquet(self._held)
        self._storage.make_folder(self._inbox)

    def stream(self) -> DataFrame:
        reader = self._spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(literal_path(self._inbox))

    def arrivals(self) -> Iterator[DataFrame]:
        """Deliver one complete batch at a time, in order, yielding the stream after each."""
        folders = self._storage.partition_folders(self._held)
        for batch_id in sorted(folders, key=int):
            self._storage.move(
                f"{self._held}/{folders[batch_id]}", f"{self._inbox}/{batch_id}"
            )
            yield self.stream()
        if not folders:
            self._spark.read.schema(self._schema).parquet().write.parquet(
                f"{self._inbox}/0"
            )
            yield self.stream()
