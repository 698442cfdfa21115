"""Incremental staging and SCD Type 2 history tables on Apache Spark."""

from stageloom.operators.checks import Check
from stageloom.operators.transformations import Step
from stageloom.plans.job import Job
from stageloom.plans.workspace import Outcome, Workspace
from stageloom.session import configure, start_session

__all__ = [
    "Check",
    "Job",
    "Outcome",
    "Step",
    "Workspace",
    "configure",
    "start_session",
]
