"""Shared fixtures for the Spark session, input data and failure injection."""

import os
from pathlib import Path

import pytest

from pacemill.session import build_session
from pacemill.sources.inputs import Inputs
from pacemill.sources.warehouse import DEFAULT_GRAIN, Grain, Warehouse
from tests.awkward import make_edge_case_tables
from tests.made_up import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # The tests write thousands of tiny local files, so skip checksums and distributed
            # file listing.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            # Far from both UTC and the marts' time zone, to expose any dependence on this setting.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder of sample tables", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(sample_root) -> str:
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture
def given(spark, tmp_path_factory):
    """Return a factory that builds input tables from lists of rows. Omitted tables are empty."""

    def make_inputs(grain: Grain = DEFAULT_GRAIN, **tables: list[tuple]) -> Inputs:
        return Inputs(
            spark, write_tables(tmp_path_factory.mktemp("given"), **tables), grain
        )

    return make_inputs


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


class Stopped(Exception):
    """Raised to simulate a killed job."""


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a helper that injects one failure just before or after the n-th subsequent commit."""

    def inject_failure(commit_number: int, *, after: bool = False) -> type[Exception]:
        original_commit, calls = Warehouse.commit, []

        def failing_commit(self: Warehouse) -> None:
            calls.append(self)
            if after or len(calls) != commit_number:
                original_commit(self)
            if len(calls) == commit_number:
                raise Stopped

        monkeypatch.setattr(Warehouse, "commit", failing_commit)
        return Stopped

    return inject_failure
