"""Near-duplicate detection with SimHash: cluster documents by fingerprint Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stageloom.columns import column
from stageloom.llm.batches import with_computed_columns
from stageloom.llm.components import connected_components
from stageloom.llm.frames import unique_column_name, row_key, stored, text_or_empty
from stageloom.llm.pivots import find_pivot_links
from stageloom.operators.skew import salted_join
from stageloom.session import ScratchSpace, configure

_HASH_SEED = 42
_SHINGLES_PER_CHUNK = 2**15


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash fingerprint of a text.

    A bit is set if it is set in more than half of the shingle hashes. Only ASCII letters are
    lowercased. A text shorter than a shingle counts as one shingle; a text with no words gets zero.
    """
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(chunk)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def _compute_fingerprints(
    shingle_words: int, text_blocks: Iterator[pa.Array]
) -> Iterator[Sequence]:
    for texts in text_blocks:
        yield [[simhash(text, shingle_words) for text in texts.to_pylist()]]


class NearDuplicates:
    """Groups ``docs`` into connected components, linking fingerprints within ``max_distance`` bits.

    Texts are scanned once to compute fingerprints. These are deduplicated before the similarity
    search, so many exact duplicates cost no more to search than one document. Null and blank texts
    have fingerprint zero and are grouped like any others. Empty input produces no groups.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 3,
        max_distance: int = 2,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> None:
        if shingle_words < 1:
            raise ValueError("shingle_words must be at least 1")
        configure(docs.sparkSession)
        self._docs = docs
        self._id_column = id_column
        self._key = row_key(id_column, text_column)
        texts = docs.select(
            self._key.alias("key"), text_or_empty(text_column).alias("text")
        )
        fingerprint_fn = partial(_compute_fingerprints, shingle_words)
        hashed_df = with_computed_columns(
            texts, F.col("text").cast("binary"), fingerprint_fn, "fingerprint bigint"
        )
        self._rows = stored(hashed_df.drop("text"), "fingerprints")

        rank = F.struct(F.col("key.id").isNull().alias("lacks_id"), "key")
        with ScratchSpace() as scratch:
            distinct_df = scratch.materialize(
                self._rows.groupBy("fingerprint").agg(F.min(rank).alias("rank"))
            )
            roots = connected_components(find_pivot_links(distinct_df, max_distance))
            labeled_df = distinct_df.join(
                roots.toDF("fingerprint", "root"), "fingerprint", "left"
            )
            root = F.coalesce("root", "fingerprint")
            self._roots = stored(labeled_df.withColumn("root", root), "roots")
        self._firsts = stored(
            self._roots.groupBy("root").agg(F.min("rank")["key"].alias("first")),
            "groups",
        )

    def groups(self) -> DataFrame:
        """Return each row's id, ``fingerprint`` and ``component_id`` (its group's minimum id).

        Duplicate rows are preserved. ``component_id`` is null only if all ids in the group are.
        """
        roots = self._roots.select("fingerprint", "root")
        labels = salted_join(roots, self._firsts, ["root"], "inner", ["fingerprint"])
        return salted_join(
            self._rows, labels, ["fingerprint"], "inner", ["key"]
        ).select(
            F.col("key.id").alias(self._id_column),
            "fingerprint",
            F.col("first.id").alias("component_id"),
        )

    def deduplicated(self) -> DataFrame:
        """Return the input row with the smallest id in each group, ordering null ids last.

        Ties are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
        """
        join_key = unique_column_name(self._docs, "key")
        canonical_keys = self._firsts.select(F.col("first").alias(join_key))
        # Cast before the join so that dropDuplicates can reuse the join's partitioning.
        keyed_df = self._docs.withColumn(
            join_key, self._key.cast(canonical_keys.schema[0].dataType)
        )
        keyed_df = keyed_df.join(canonical_keys, join_key)
        return keyed_df.dropDuplicates([join_key]).select(
            *map(column, self._docs.columns)
        )
