"""Tests for line-level lineage of staged records. All people and malformed lines are synthetic."""

from __future__ import annotations

from dataclasses import replace

import pytest
from stageloom.sources.landing import line_spans, numbered, with_offsets
from tests.helpers import get_final_plan, write_landing_file, collect_sorted_tuples
from tests.test_jobs import PEOPLE_JOB

N_LINES = 1000


def test_lines_are_numbered_without_shuffle_when_parallelism_changes(
    workspace, settings
):
    parallelism_key = "spark.sql.leafNodeDefaultParallelism"
    settings({parallelism_key: "2", "spark.sql.files.openCostInBytes": "1"})
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    write_landing_file(workspace, "in/f1.txt", *range(1, N_LINES))
    lines_df = workspace.landing(PEOPLE_JOB).read(["/in/f1.txt"])
    offsets = with_offsets(line_spans(lines_df))
    settings({parallelism_key: "7"})
    numbered_df = numbered(lines_df, offsets)
    assert collect_sorted_tuples(numbered_df) == [
        ("/in/f1.txt", n, str(n)) for n in range(1, N_LINES)
    ]
    assert "Exchange hashpartitioning" not in get_final_plan(numbered_df)
