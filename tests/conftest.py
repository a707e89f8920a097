"""Shared fixtures: the Spark session and the input tables for job tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from dwellfit.runtime import build_session
from tests import made_up
from tests.helpers import Tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="the subfolder of TEST_DATA_DIR that holds the sample tables",
    )


def data_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample(spark, request) -> Tables:
    """The sample tables selected by `--tables`."""
    return Tables(spark, data_folder() / request.config.getoption("--tables"))


@pytest.fixture(scope="session")
def large(spark) -> Tables:
    """Sample tables with more than 10,000 labelled listings."""
    return Tables(spark, data_folder() / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Tables:
    """Small synthetic tables that cover edge cases."""
    return Tables.of(
        spark, tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session", params=["sample", "awkward"])
def tables(request) -> Tables:
    """Parametrize a test over the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)
