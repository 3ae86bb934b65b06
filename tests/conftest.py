"""Shared fixtures for the Spark session and test data folders."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from musterbook.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    tables = made_up.generate_edge_case_tables(seed=7)
    return made_up.write_tables(tmp_path_factory.mktemp("awkward"), **tables)


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))
