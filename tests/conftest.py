"""Shared fixtures: a small local Spark session and the test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tailback.session import build_session
from tests.rough_traffic import generate_dirty_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tests",
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "2",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="module")
def started_together(request):
    """Yield a helper that submits a function for each selected case of a parametrized test and returns futures by name.

    Several cases run concurrently because jobs this small spend most of their time in query planning.
    """
    executor = ThreadPoolExecutor(4)

    def submit_cases(test_func, run_case):
        cases = [item for item in request.session.items if item.function is test_func]
        return {
            item.name: executor.submit(run_case, **item.callspec.params)
            for item in cases
        }

    yield submit_cases
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def rough(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("rough"), **generate_dirty_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
