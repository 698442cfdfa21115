"""Fixtures for a local Spark session, test datasets and settings that force hot-key handling."""

from __future__ import annotations

import uuid

import pytest

from stageloom import Workspace, start_session
from stageloom.operators.skew import MAX_ROWS_PER_ARRAY, SAMPLE_STRIDE
from tests.awkward_data import write_edge_case_tables
from tests.helpers import data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
    }
    session = start_session("stageloom-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shop_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder, seed=1)
    return str(folder)


@pytest.fixture
def settings(spark):
    """Override session settings for one test and restore them afterwards."""
    original_values = {}

    def apply_overrides(overrides):
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def hot_keys(settings):
    """Lower the skew threshold so that keys with only a few rows are treated as hot keys."""
    settings({SAMPLE_STRIDE: "1", MAX_ROWS_PER_ARRAY: "12"})


@pytest.fixture
def workspace(spark, tmp_path):
    namespace = f"staging_{uuid.uuid4().hex}"
    return Workspace(spark, str(tmp_path / "work"), str(tmp_path / "inbox"), namespace)
