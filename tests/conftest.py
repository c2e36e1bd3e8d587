"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from skylattice.plans import propagation
from skylattice.plans.sizing import BROADCAST_BYTES, TASK_ROWS, settings
from skylattice.session import build_session
from skylattice.sources.schemas import TABLE_SCHEMAS
from tests.awkward_data import generate_edge_case_tables, write_tables

# Thresholds low enough that even the smallest test input uses the plans for large tables.
FORCE_DISTRIBUTED_CONF = {BROADCAST_BYTES: "0", TASK_ROWS: "100"}


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        metavar="NAME",
        help="check the studies on this folder of TEST_DATA_DIR instead of the awkward rows",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "skylattice-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    """Disable broadcasting and treat keys with more than ten rows as hot keys."""
    with settings(spark, FORCE_DISTRIBUTED_CONF):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_way(request):
    """Run a test with both broadcast (small-table) and shuffle (large-table) plans."""
    if request.param == "shuffled":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def steps(monkeypatch):
    """Record how many iterations the search loops run between checkpoints."""
    step_counts = []
    original_repeat = propagation.repeat
    monkeypatch.setattr(
        propagation,
        "repeat",
        lambda *args: step_counts.append(args[2]) or original_repeat(*args),
    )
    return step_counts


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Write a dataset where only route requests, airport pairs and date windows have rows."""
    query_tables = ("route_requests", "airport_pairs", "date_windows")
    tables = {
        name: generate_edge_case_tables()[name] if name in query_tables else []
        for name in TABLE_SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir(request):
    """Return the directory every study is tested on: ``--data``, or the edge-case dataset."""
    name = request.config.getoption("--data", None)
    if name is None:
        return request.getfixturevalue("awkward_dir")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
