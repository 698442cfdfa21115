"""The command line, for a scheduler to call: whole jobs, or one stage of them at a time."""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence
from dataclasses import asdict

from stageloom.plans.mending import replay_quarantine
from stageloom.plans.runner import STAGES, run_job, run_jobs
from stageloom.plans.settings import jobs_from_files
from stageloom.plans.workspace import REFUSED, Workspace
from stageloom.session import start_session

_COMMANDS = {"run": run_job, **STAGES, "replay": replay_quarantine}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command, print each file's outcome as a JSON line, and return the exit code."""
    args = _parser().parse_args(argv)
    jobs = jobs_from_files(args.jobs)
    spark = start_session(master=args.master)
    workspace = Workspace(spark, args.workspace, args.landing_root, args.namespace)
    outcomes = run_jobs(jobs, workspace, run=_COMMANDS[args.command])
    for outcome in outcomes:
        print(json.dumps(asdict(outcome)))
    return int(args.strict and any(outcome.outcome == REFUSED for outcome in outcomes))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("stageloom", description=__doc__)
    parser.add_argument(
        "command", choices=_COMMANDS, help="run does the three stages in order"
    )
    parser.add_argument("jobs", help="a YAML or JSON job file, or a folder of them")
    parser.add_argument(
        "--workspace", required=True, help="shared folder for tables and marks"
    )
    parser.add_argument(
        "--landing-root", default="", help="folder that job sources lie under"
    )
    parser.add_argument(
        "--namespace", default="staging", help="catalog schema for the targets"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--strict", action="store_true", help="exit with 1 if a file is refused"
    )
    return parser
