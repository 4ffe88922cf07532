"""Shared fixtures for the Spark session and the test datasets."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from largada.jobs.setup import clone_tables
from largada.plans.catalog import get_named_queries
from largada.schema import SCHEMAS, STORE_TABLES
from largada.session import build_session
from largada.sources.store import Store, open_tables
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ["TZ"] = "UTC"
    time.tzset()
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1",
            4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    """Return the path of a dataset large enough for statistically meaningful accuracy checks."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, [])
    )


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Run a test on both the sample tables and the synthetic edge-case tables."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def pending_answers(spark, request):
    """Run the queries for a module's selected tests concurrently, since one query leaves most cores idle."""

    def run_query(name, dataset_dir):
        result = get_named_queries()[name](spark, dataset_dir)
        return spark.createDataFrame(result.toArrow(), result.schema)

    pool = ThreadPoolExecutor(max_workers=5)
    futures = {}
    for test in request.session.items:
        if test.module is request.module and "answer" in test.fixturenames:
            dataset_dir = request.getfixturevalue(
                f"{test.callspec.params['data_dir']}_dir"
            )
            futures[test.nodeid] = pool.submit(
                run_query, test.callspec.params["name"], dataset_dir
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def answer(pending_answers, request, name, data_dir):
    """Return the result of running the query given by the test's ``name`` parameter on ``data_dir``."""
    return pending_answers[request.node.nodeid].result()


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def given(spark, awkward_dir, store):
    """Seed ``store`` with a clone of the edge-case tables and return the source tables."""
    tables = open_tables(spark, awkward_dir)
    clone_tables(store, tables, STORE_TABLES)
    return tables
