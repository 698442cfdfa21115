"""Helpers for small datasets that scale with the number of files, jobs or columns, not rows."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stageloom.sources.storage import Storage, literal_path

MAX_COLLECTED_ROWS = 1_000_000
MAX_BROADCAST_ROWS = 100_000


def collect_small(rows: DataFrame) -> list[Row]:
    """Collect a small DataFrame, raising an error above the row limit to avoid a driver OOM."""
    collected = rows.limit(MAX_COLLECTED_ROWS + 1).collect()
    if len(collected) > MAX_COLLECTED_ROWS:
        raise ValueError(
            f"expected at most {MAX_COLLECTED_ROWS} rows of {rows.columns}"
        )
    return collected


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a per-file summary if its actual row count is within the limit.

    Spark estimates a summary's size from its source, so it would otherwise shuffle the other side
    of the join by file. Larger tables fall back to a shuffle join, where AQE handles the skew.
    """
    arrow_table = rows.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if len(arrow_table) > MAX_BROADCAST_ROWS:
        return rows
    return F.broadcast(rows.sparkSession.createDataFrame(arrow_table, rows.schema))


def collect_distinct_values(rows: DataFrame, name: str) -> list[Any]:
    """Collect sorted, distinct non-null values of a low-cardinality column (files or periods)."""
    return sorted(
        row[0] for row in collect_small(rows.select(name).dropna().distinct())
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame of literals that has exact size statistics and needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


class RunLog:
    """An append-only log of run activity, stored as JSON Lines."""

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema

    def add(self, entries: Iterable[Mapping[str, Any]]) -> None:
        text = "".join(
            json.dumps(entry, default=datetime.isoformat) + "\n" for entry in entries
        )
        if text:
            Storage(self._spark).create(f"{self._folder}/{uuid.uuid4().hex}.json", text)

    def read(self) -> DataFrame:
        if not Storage(self._spark).exists(self._folder):
            return create_literal_df(self._spark, [], self._schema)
        reader = self._spark.read.schema(self._schema).option("mode", "FAILFAST")
        return reader.json(literal_path(self._folder))
