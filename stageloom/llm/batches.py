"""Helpers for running NumPy and Arrow code over DataFrame text in size-bounded blocks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stageloom.llm.frames import unique_column_name

BLOCK_BYTES = 2**20
BATCH_BYTES = 2**22

BlockFunction = Callable[[Iterator[pa.Array]], Iterable[Sequence]]


def prepare_workers(spark: SparkSession) -> None:
    """Cap the Arrow batch size and let Python workers import this package when run from source."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def iter_key_runs(*keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the ``(start, stop)`` indices of each run of consecutive equal keys."""
    if not len(keys[0]):
        return iter(())
    key_changed = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return pairwise([0, *(np.flatnonzero(key_changed) + 1).tolist(), len(keys[0])])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def blocks(values: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Yield slices of a string, binary or list array with a total length of about ``max_bytes``.

    Individual values are never split.
    """
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    starts = lengths_to_offsets(length_func(values).to_numpy())[:-1]
    for start, stop in iter_key_runs(starts // max_bytes):
        yield values[start:stop]


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array with no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and value offsets without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(is_word),
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def with_computed_columns(
    df: DataFrame,
    input_column: Column,
    compute: BlockFunction,
    output_ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns declared in ``output_ddl`` to ``df`` without a shuffle.

    ``compute`` runs once per task. It receives blocks of ``input_column``, which must not be null,
    and yields one sequence per output field for each block. No other column leaves the JVM.
    """
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for results in compute(
            block for batch in batches for block in blocks(batch, block_bytes)
        ):
            arrays = [
                pa.array(result, field.type)
                for result, field in zip(results, arrow_fields)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)
        _release_memory()

    # Marked nondeterministic only so the optimizer won't rerun the UDF for a filter on its result.
    udf = F.arrow_udf(process_batches, schema).asNondeterministic()
    result_col = unique_column_name(df, "computed")
    return (
        df.withColumn(result_col, udf(input_column))
        .withColumns({name: F.col(result_col)[name] for name in schema.names})
        .drop(result_col)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    output_ddl: str,
) -> DataFrame:
    """Wrap ``mapInArrow`` for a function that yields one type-compatible sequence per field."""
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = pa.schema(list(to_arrow_type(schema)))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in func(batches):
            arrays = [
                pa.array(result, field.type)
                for result, field in zip(results, arrow_schema)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        _release_memory()

    return df.mapInArrow(process_batches, schema)


def _release_memory() -> None:
    """Release unused Arrow memory. Workers are reused, and the next task may need it for NumPy."""
    pa.default_memory_pool().release_unused()
