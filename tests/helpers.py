"""Helpers for reading test tables without Spark and comparing results regardless of row order."""

from __future__ import annotations

import inspect
import json
import math
import os
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
import pytest

from stageloom.queries import (
    analysis,
    files,
    loads,
    models,
    quality,
    streams,
    upkeep,
)
from stageloom.queries.shop import TABLE_TYPES
from stageloom.sources.small import create_literal_df

QUERIES = {
    name: function
    for module in (files, quality, loads, upkeep, analysis, models, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

VERSION_SCHEMA = (
    "k string, a bigint, b string, "
    "is_current string, etl_datetime timestamp, created_by string, deactivated_date timestamp"
)


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def day(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month, tzinfo=UTC)


def version(key: str | None, source: str, a: int | None, b: str | None = None) -> dict:
    """Build a current history row with the key ``k`` and the attributes ``a`` and ``b``."""
    audit = {"is_current": "Y", "etl_datetime": day(1), "deactivated_date": None}
    return {"k": key, "a": a, "b": b, "created_by": source, **audit}


def create_df(spark, rows: list[dict], schema: str = VERSION_SCHEMA):
    names = [field.split()[0] for field in schema.split(", ")]
    return create_literal_df(
        spark, ([row[name] for name in names] for row in rows), schema
    )


def read_table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_sql(folder: str, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in TABLE_TYPES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table().to_pylist()


def collect_dicts(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, selecting only ``columns`` if given."""
    rows = collect_dicts(df.select(*columns) if columns else df)
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(v is not None, v) for v in row],
    )


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert multiset equality, rounding floats to tolerate differences in summation order."""

    def normalize(value):
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else float(f"{value:.9g}")
        return value

    def to_multiset(rows):
        return Counter(
            tuple(sorted((k, normalize(v)) for k, v in row.items())) for row in rows
        )

    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert actual_counts == expected_counts, (
        f"{len(actual)} rows, {len(expected)} expected\n"
        f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"
    )


def write_landing_file(workspace, path: str, *lines) -> None:
    """Write a plain JSON Lines file to the workspace's landing area; strings are written as is."""
    file = Path(f"{workspace.landing_root}/{path}")
    file.parent.mkdir(parents=True, exist_ok=True)
    texts = (line if isinstance(line, str) else json.dumps(line) for line in lines)
    file.write_text("".join(f"{text}\n" for text in texts), encoding="utf-8")


class Stopped(Exception):
    """Raised to simulate a process crash."""


def crash_on_call(target_class: type, method: str, call_no: int):
    """Return a patch that makes call ``call_no`` raise ``Stopped`` instead of running."""
    original = getattr(target_class, method)
    call_counter = count(1)

    def wrapper(*args):
        if next(call_counter) == call_no:
            raise Stopped
        return original(*args)

    return patch.object(target_class, method, wrapper)


def get_final_plan(df) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def counting_records(spark) -> Iterator[Counter]:
    """Count the records 'read', 'shuffled' and 'written' by Spark jobs run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    totals = Counter()
    sc.setJobGroup(job_group, "counted")
    try:
        yield totals
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in filter(
        tracker.getStageInfo, {sid for job in jobs for sid in job.stageIds}
    ):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        totals.update(
            shuffled=stage.shuffleWriteRecords(), written=stage.outputRecords()
        )
        totals.update(read=stage.inputRecords())
