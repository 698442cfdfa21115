"""Sharded binary storage for token ids, with an index for constant-time document lookup.

Directory layout:

``shards/*.ids``   Concatenated token ids, sorted by document id, as little-endian uint16 (or uint32
                   if the vocabulary requires it). No header.
``index/*.mph``    One file per hash partition: the seeds of a minimal perfect hash function,
                   followed by each slot's key fingerprint, offset, shard and length.
``contents/``      The same entries as a Parquet table, used to list the keys.
``manifest.json``  The committed files. Each task attempt writes a uniquely named file and the
                   manifest is written last, so failed or retried tasks cannot corrupt a store.

A key consists of a document id and a ``copy`` number that distinguishes rows with the same id.
"""

from __future__ import annotations

import hashlib
import json
import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain
from pathlib import Path
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stageloom.columns import column
from stageloom.llm.batches import (
    to_bytes_and_offsets,
    map_batches,
    lengths_to_offsets,
    iter_key_runs,
)
from stageloom.llm.frames import unicode_text
from stageloom.llm.perfect_hash import (
    SEED_TYPE,
    compute_buckets,
    find_seeds,
    n_buckets,
    compute_slots,
)
from stageloom.llm.tokenization import TextEncoder, Tokenization
from stageloom.llm.tokens import to_ids_and_offsets, pack_ids
from stageloom.session import ScratchSpace
from stageloom.sources.small import collect_small, create_literal_df
from stageloom.sources.storage import Storage, literal_path

_INDEX_RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("length", "<u4")]
)
_IDS_PER_READ = 2**20


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store. ``shard_starts`` holds each shard's global token offset."""

    folder: str
    id_type: str
    shard_files: list[str]
    shard_starts: list[int]
    index_files: list[str | None]
    index_sizes: list[int]

    @classmethod
    def open(cls, folder: str) -> TokenStore:
        with _open(f"{folder}/manifest.json") as file:
            return cls(**json.loads(file.read()) | {"folder": folder})

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if missing. Uses three small reads, without Spark."""
        digest = hashlib.sha256(
            f"{copy}:{'' if doc_id is None else doc_id}".encode()
        ).digest()
        key = np.frombuffer(digest[:16], "<u8")[None]
        partition = int.from_bytes(digest[16:20])
        partition %= len(self.index_files)
        if not (n_keys := self.index_sizes[partition]):
            return None
        with _open(f"{self.folder}/{self.index_files[partition]}") as file:
            seed = _read(file, SEED_TYPE, compute_buckets(key, n_keys)[0], 1)
            slot = compute_slots(key, seed, n_keys)[0]
            (record,) = _read(
                file, _INDEX_RECORD_DTYPE, slot, 1, after=_seed_bytes(n_keys)
            )
        if record["fingerprint"] != key[0, 1]:
            return None
        with _open(f"{self.folder}/{self.shard_files[record['shard']]}") as file:
            return _read(
                file, np.dtype(self.id_type), record["offset"], record["length"]
            )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` and ``copy`` of every stored document."""
        reader = spark.read.schema("doc_id bigint, copy bigint")
        return reader.parquet(literal_path(f"{self.folder}/contents"))

    def read(self, keys: DataFrame) -> DataFrame:
        """Look up documents in the index by ``doc_id`` and an optional ``copy`` column.

        Each matched key produces ``doc_id``, ``copy``, ``start`` (the global token offset),
        ``n_tokens`` and ``ids`` (packed as little-endian uint32).
        """
        copy = F.col("copy") if "copy" in keys.columns else F.lit(0)
        keys = keys.select(
            F.col("doc_id").cast("bigint"), copy.cast("bigint").alias("copy")
        )
        hashed_df = _with_hashes(keys, len(self.index_files))
        locations_df = map_batches(
            hashed_df.hint("rebalance", "part").sortWithinPartitions("part"),
            self._locate,
            "doc_id bigint, copy bigint, shard int, offset bigint, n_tokens bigint",
        )
        # Set the task count explicitly: these rows are much smaller than the data they fetch.
        n_tasks = max(
            len(self.shard_files), keys.sparkSession.sparkContext.defaultParallelism
        )
        partitioned_df = locations_df.repartition(
            n_tasks, "shard", F.floor(F.col("offset") / _IDS_PER_READ)
        )
        return map_batches(
            partitioned_df.sortWithinPartitions("shard", "offset"),
            self._fetch,
            "doc_id bigint, copy bigint, start bigint, n_tokens bigint, ids binary",
        )

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        loaded_partition = None
        for batch in batches:
            for start, stop in iter_key_runs(batch["part"].to_numpy()):
                rows = batch[start:stop]
                partition = rows["part"][0].as_py()
                if not (n_keys := self.index_sizes[partition]):
                    continue
                if partition != loaded_partition:
                    with _open(f"{self.folder}/{self.index_files[partition]}") as file:
                        seeds = _read(file, SEED_TYPE, 0, n_buckets(n_keys))
                        records = _read(
                            file,
                            _INDEX_RECORD_DTYPE,
                            0,
                            n_keys,
                            after=_seed_bytes(n_keys),
                        )
                    loaded_partition = partition
                keys = _key_pairs(rows["key"])
                key_seeds = seeds[compute_buckets(keys, n_keys)]
                entries = records[compute_slots(keys, key_seeds, n_keys)]
                is_match = entries["fingerprint"] == keys[:, 1]
                rows = rows.filter(is_match)
                entries = entries[is_match]
                yield rows["doc_id"], rows["copy"], entries["shard"], entries[
                    "offset"
                ], entries["length"]

    def _fetch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            shards = batch["shard"].to_numpy()
            offsets = batch["offset"].to_numpy()
            batch_offsets = lengths_to_offsets(batch["n_tokens"].to_numpy())
            # Coalesce contiguous documents in a shard into a single read.
            for start, stop in iter_key_runs(
                shards, offsets - batch_offsets[:-1], offsets // _IDS_PER_READ
            ):
                rows = batch[start:stop]
                bounds = batch_offsets[start : stop + 1] - batch_offsets[start]
                with _open(f"{self.folder}/{self.shard_files[shards[start]]}") as file:
                    ids = _read(
                        file, np.dtype(self.id_type), offsets[start], bounds[-1]
                    )
                global_offsets = self.shard_starts[shards[start]] + offsets[start:stop]
                yield rows["doc_id"], rows["copy"], global_offsets, rows[
                    "n_tokens"
                ], pack_ids(ids, bounds)


def write_token_store(
    docs: DataFrame,
    tokenization: Tokenization,
    folder: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    docs_per_shard: int = 100_000,
) -> TokenStore:
    """Tokenize ``docs`` and write a store to ``folder``, which must be a new path on shared storage.

    Document ids must be integers; nulls sort first. Rows with duplicate ids are all stored, ordered
    by text hash and numbered by ``copy``. A null or empty text is stored as just the end-of-document
    token. Empty input produces an empty store. Texts are shuffled once, and only one row per file
    is collected to the driver.
    """
    spark = docs.sparkSession
    storage = Storage(docs.sparkSession)
    folder = storage.absolute(folder)
    if storage.exists(folder):
        raise FileExistsError(folder)
    storage.make_folder(f"{folder}/shards")
    storage.make_folder(f"{folder}/index")

    definition = Path(tokenization.path).read_text(encoding="utf-8")
    max_token_id = max(
        tokenization.end_id, *Tokenizer.from_str(definition).get_vocab().values()
    )
    id_type = "<u2" if max_token_id < 2**16 else "<u4"
    n_partitions = max(
        math.ceil(docs.count() / docs_per_shard), spark.sparkContext.defaultParallelism
    )

    texts = docs.select(
        column(id_column).cast("bigint").alias("doc_id"),
        unicode_text(text_column).alias("text"),
    ).withColumn("tie", F.xxhash64("text"))
    sort_keys = ("doc_id", "tie")
    broadcast_definition = spark.sparkContext.broadcast(definition)
    with ScratchSpace() as scratch:
        entries_df = scratch.materialize(
            map_batches(
                texts.repartitionByRange(n_partitions, *sort_keys).sortWithinPartitions(
                    *sort_keys
                ),
                partial(
                    _write_shard, folder, broadcast_definition, tokenization, id_type
                ),
                "file string, doc_id bigint, copy bigint, offset bigint, n_tokens bigint",
            )
        )
        shards = _summarize_shards(entries_df)
        _number_across_shards(entries_df, shards).write.parquet(f"{folder}/contents")

    contents_df = _with_hashes(
        spark.read.parquet(literal_path(f"{folder}/contents")), n_partitions
    )
    by_partition = contents_df.repartition(n_partitions, "part").groupBy("part")
    index_df = by_partition.applyInArrow(
        lambda entries: _write_index_part(folder, entries),
        "part bigint, file string, size bigint",
    )
    partitions = {row.part: row for row in collect_small(index_df)}
    store = TokenStore(
        folder,
        id_type,
        shard_files=[shard.file for shard in shards],
        shard_starts=lengths_to_offsets([shard.n_tokens for shard in shards])[
            :-1
        ].tolist(),
        index_files=[
            partitions[i].file if i in partitions else None for i in range(n_partitions)
        ],
        index_sizes=[
            partitions[i].size if i in partitions else 0 for i in range(n_partitions)
        ],
    )
    storage.create(f"{folder}/manifest.json", json.dumps(asdict(store)))
    return store


def _write_shard(
    folder: str,
    definition: Broadcast,
    tokenization: Tokenization,
    id_type: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Sequence]:
    if (first_batch := next(batches, None)) is None:
        return
    encode = TextEncoder(definition.value, tokenization.by_word)
    file_name = f"shards/{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.ids"
    n_written, last_id, copy = 0, None, -1
    with _open_output_stream(f"{folder}/{file_name}") as file:
        for batch in chain([first_batch], batches):
            ids, offsets = to_ids_and_offsets(encode(batch["text"]))
            file.write(np.insert(ids.astype(id_type), offsets[1:], tokenization.end_id))

            copy_numbers = []
            for doc_id in batch["doc_id"].to_pylist():
                last_id, copy = doc_id, copy + 1 if doc_id == last_id else 0
                copy_numbers.append(copy)
            offsets = n_written + offsets + np.arange(len(offsets))
            n_written = offsets[-1]
            yield [file_name] * len(batch), batch["doc_id"], copy_numbers, offsets[
                :-1
            ], np.diff(offsets)


def _summarize_shards(entries_df: DataFrame) -> list[Row]:
    """Collect each shard's token count and first and last keys, in shard order."""
    key = F.struct("doc_id", "copy")
    summary = entries_df.groupBy("file").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.min_by(key, "offset").alias("head"),
        F.max_by(key, "offset").alias("tail"),
    )
    return sorted(collect_small(summary), key=lambda shard: shard.file)


def _number_across_shards(entries_df: DataFrame, shards: list[Row]) -> DataFrame:
    """Assign shard ids and offset the copy numbers of document ids that span multiple shards."""
    shard_rows, last_id, n_seen = [], None, 0
    for shard_id, shard in enumerate(shards):
        copy_offset = n_seen if shard.head.doc_id == last_id else 0
        shard_rows.append((shard.file, shard_id, shard.head.doc_id, copy_offset))
        last_id = shard.tail.doc_id
        n_seen = (
            shard.tail["copy"]
            + 1
            + (copy_offset if last_id == shard.head.doc_id else 0)
        )
    schema = "file string, shard int, first_id bigint, carried bigint"
    copy_offset = F.when(
        F.col("doc_id").eqNullSafe(F.col("first_id")), F.col("carried")
    ).otherwise(0)
    return (
        entries_df.join(
            F.broadcast(create_literal_df(entries_df.sparkSession, shard_rows, schema)),
            "file",
        )
        .withColumn("copy", F.col("copy") + copy_offset)
        .select("doc_id", "copy", "shard", "offset", "n_tokens")
    )


def _with_hashes(keys: DataFrame, n_partitions: int) -> DataFrame:
    """Add the 128-bit hash ``key`` and index partition ``part``. Must match ``TokenStore.get``."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    digest = F.sha2(F.concat_ws(":", "copy", doc_id), 256)
    partition = F.conv(F.substring(digest, 33, 8), 16, 10).cast("bigint") % n_partitions
    return keys.withColumns(
        {"key": F.unhex(F.substring(digest, 1, 32)), "part": partition}
    )


def _write_index_part(folder: str, entries: pa.Table) -> pa.Table:
    keys = _key_pairs(entries["key"].combine_chunks())
    partition = entries["part"][0].as_py()
    seeds = find_seeds(keys)
    slots = compute_slots(keys, seeds[compute_buckets(keys, len(keys))], len(keys))
    records = np.empty(len(keys), _INDEX_RECORD_DTYPE)
    records["fingerprint"][slots] = keys[:, 1]
    for field, name in (
        ("offset", "offset"),
        ("shard", "shard"),
        ("length", "n_tokens"),
    ):
        records[field][slots] = entries[name].to_numpy()
    name = f"index/{partition:08d}-{uuid.uuid4().hex}.mph"
    with _open_output_stream(f"{folder}/{name}") as file:
        file.write(seeds.tobytes() + records.tobytes())
    return pa.table({"part": [partition], "file": [name], "size": [len(keys)]})


def _key_pairs(keys: pa.Array) -> np.ndarray:
    return to_bytes_and_offsets(keys)[0].view("<u8").reshape(-1, 2)


def _seed_bytes(n_keys: int) -> int:
    return n_buckets(n_keys) * SEED_TYPE.itemsize


def _read(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, after: int = 0
) -> np.ndarray:
    """Read ``count`` items from index ``start`` of the array stored at byte offset ``after``."""
    data = file.read_at(
        int(count) * dtype.itemsize, after + int(start) * dtype.itemsize
    )
    return np.frombuffer(data, dtype, int(count))


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to an Arrow filesystem and path."""
    parsed_uri = urlsplit(location)
    if parsed_uri.scheme in ("", "file"):
        return fs.LocalFileSystem(), location.removeprefix("file:")
    return fs.FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )


def _open(location: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


def _open_output_stream(location: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_output_stream(path, compression=None)
