"""End-to-end job tests on plain landing files. All people and malformed lines are synthetic."""

from __future__ import annotations

import json
from dataclasses import replace
from pathlib import Path

import pytest

from stageloom import Check, Job, Step
from stageloom.cli import main
from stageloom.operators.history.timeline import get_versions_as_of
from tests.helpers import write_landing_file, collect_sorted_tuples

EXAMPLE_JOBS_DIR = Path(__file__).parents[1] / "examples" / "jobs"

PEOPLE_JOB = Job(
    name="people",
    source="/in/",
    key_column="ID",
    target="person",
    transformations=(
        Step("extract_domain_from_email", "MAIL", "DOMAIN"),
        Step("drop_column", drop_columns=("MAIL",)),
        Step("remove_duplicates"),
    ),
    checks=(Check("check_column_null", "ID"), Check("check_duplicate")),
)
DECLARED_SCHEMA_JOB = replace(PEOPLE_JOB, fields={"ID": "string", "MAIL": "string"})
GUARDED_JOB = replace(DECLARED_SCHEMA_JOB, mode="guarded", max_lengths={"MAIL": 20})

ANA = {"ID": "a", "MAIL": "ana@x.test"}
BO = {"ID": "b", "MAIL": "bo@x.test"}
ANA_UPDATED = ANA | {"MAIL": "ana@y.test"}
VERSIONS_AFTER_UPDATE = [
    ("a", "x.test", "f1", "N"),
    ("a", "y.test", "f2", "Y"),
    ("b", "x.test", "f1", "Y"),
]

parametrize_job_modes = pytest.mark.parametrize(
    "job",
    [PEOPLE_JOB, DECLARED_SCHEMA_JOB, GUARDED_JOB],
    ids=["inferred", "declared", "guarded"],
)


def read_person_versions(workspace) -> list[tuple]:
    return collect_sorted_tuples(
        workspace.target("person").read(), "id", "domain", "created_by", "is_current"
    )


def summarize_outcomes(outcomes) -> list[tuple]:
    return [(result.file, result.outcome) for result in outcomes]


def test_cli_runs_stages_individually(workspace, capsys):
    write_landing_file(
        workspace,
        "landing/address/a1.txt",
        {"CA_ADDRESS_SK": 1, "CA_STREET": "1 Test Way"},
    )
    write_landing_file(workspace, "landing/address/a2.txt", "no record")
    cli_args = [
        str(EXAMPLE_JOBS_DIR / "address_feed.json"),
        f"--workspace={workspace.root}",
        f"--landing-root={workspace.landing_root}",
        f"--namespace={workspace.namespace}",
    ]
    assert [main([stage, *cli_args]) for stage in ("ingest", "schema", "load")] == [
        0,
        0,
        0,
    ]
    outcomes = [
        json.loads(line)["outcome"] for line in capsys.readouterr().out.splitlines()
    ]
    assert outcomes == ["staged", "refused", "loaded"]
    assert collect_sorted_tuples(
        workspace.target("address").read(), "ca_address_sk", "created_by"
    ) == [(1, "a1")]
    assert main(["run", "--strict", *cli_args]) == 1
