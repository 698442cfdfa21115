"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stageloom.columns import column
from stageloom.session import new_folder_path
from stageloom.sources.storage import Storage, literal_path

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str) -> Column:
    return F.coalesce(column(name).cast("string"), F.lit(""))


def unicode_text(name: str) -> Column:
    """Replace invalid UTF-8, which Spark strings allow, with U+FFFD so Python can decode them."""
    return F.make_valid_utf8(text_or_empty(name))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``, which may read it in a loop."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def row_key(id_column: str, text_column: str) -> Column:
    """Build a compact, non-null key shared only by rows with the same id and text.

    Duplicate texts with different ids get different keys, so large duplicate groups don't skew
    joins on this key.
    """
    text_hash = F.xxhash64(text_or_empty(text_column))
    return F.struct(column(id_column).alias("id"), text_hash.alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column_name.lower() for column_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count so AQE cannot coalesce small but compute-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each query's shuffle files as soon as the query finishes.

    Otherwise, shuffle files from a chain of materialized steps accumulate until garbage collection.
    """
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared folder, for use after its operator finishes.

    The table survives executor loss and remains until the shared folder is cleared.
    """
    path = new_folder_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))


def materialize_if_absent(
    spark: SparkSession, parent: str, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table ``parent/name``, first computing and writing it atomically if it is absent."""
    storage, path = Storage(spark), f"{parent}/{name}"
    if not storage.exists(path):
        with storage.draft_folder(parent) as staging_path:
            compute().write.parquet(staging_path)
            storage.move(staging_path, path)
    return spark.read.parquet(literal_path(path))
