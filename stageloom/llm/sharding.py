"""Consistent, balanced assignment of documents to named shards using Maglev hashing.

Each shard ranks the slots of a prime-sized lookup table by a permutation derived only from its
name. Shards are assigned their highest-ranked free slot in round-robin order, so slot counts differ
by at most one, and adding or removing a shard moves few documents between the other shards.
Documents are assigned using only built-in expressions.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageloom.columns import column
from stageloom.llm.frames import text_or_empty
from stageloom.sources.storage import literal_path

# Capped because the lookup table is broadcast. This allows 100 slots each for 10,000 shards.
MAX_SLOTS = 2**20


class ShardTable:
    """Lookup table mapping ``n_slots`` slots to shards, based on the set of names, not the data."""

    def __init__(self, shards: Iterable[str], n_slots: int = 65_537) -> None:
        self.shards = sorted(set(shards))
        if not self.shards or not all(self.shards):
            raise ValueError("name at least one shard, and none with an empty name")
        if not max(2, len(self.shards)) <= n_slots <= MAX_SLOTS:
            raise ValueError(
                f"n_slots must lie between the number of shards and {MAX_SLOTS}"
            )
        if any(n_slots % divisor == 0 for divisor in range(2, math.isqrt(n_slots) + 1)):
            raise ValueError(
                "n_slots must be prime, so that every stride visits all slots"
            )

        self.owners: list[int] = [-1] * n_slots
        preferences = [self._preferences(name) for name in self.shards]
        for i in range(n_slots):
            shard = i % len(self.shards)
            self.owners[
                next(slot for slot in preferences[shard] if self.owners[slot] < 0)
            ] = shard

    def _preferences(self, name: str) -> Iterator[int]:
        n_slots = len(self.owners)
        digest = hashlib.sha256(name.encode()).digest()
        offset = int.from_bytes(digest[:8]) % n_slots
        stride = int.from_bytes(digest[8:16]) % (n_slots - 1) + 1
        return ((offset + rank * stride) % n_slots for rank in range(n_slots))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the lookup table as a DataFrame with one ``slot`` and ``shard`` row per slot."""
        owners = F.from_json(F.lit(str(self.owners)), "array<int>")
        slots = spark.range(0, 1, 1, 1).select(
            F.posexplode(owners).alias("slot", "owner")
        )
        return slots.select("slot", F.lit(self.shards)[F.col("owner")].alias("shard"))


def assign_shards(
    docs: DataFrame,
    table: ShardTable,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns using a single broadcast join with the lookup table.

    The slot is a hash of the id cast to string, so rows with the same id share a shard regardless
    of the id's type. Rows with a null id are hashed by their text to avoid skewing one shard.
    """
    shard_key = F.coalesce(column(id_column).cast("string"), text_or_empty(text_column))
    slot = F.pmod(F.xxhash64(shard_key), len(table.owners)).cast("int")
    with_slots = docs.withColumn("slot", slot).drop("shard")
    joined = with_slots.join(
        F.broadcast(table.to_frame(docs.sparkSession)), "slot", "left"
    )
    return joined.select(*map(column, with_slots.columns), "shard")


def write_shards(
    docs: DataFrame,
    table: ShardTable,
    output_dir: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write every row to ``output_dir/shard=NAME`` as Parquet and read the result back.

    ``output_dir`` must not already exist. Large shards are written by multiple tasks as evenly
    sized files. Empty shards get no partition directory, and empty input returns an empty result.
    """
    sharded = assign_shards(docs, table, id_column, text_column)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        output_dir, compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(
        literal_path(output_dir)
    )
