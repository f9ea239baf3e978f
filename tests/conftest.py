from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from quadmill.cli import get_available_jobs
from quadmill.plans import sizing
from quadmill.session import build_session
from tests.awkward_tables import write_awkward_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g",
    }
    session = build_session("quadmill-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped(spark):
    """Return a session with thresholds low enough that small tables use the query plans for large, skewed data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    limits = {
        sizing.SMALL_INPUT_BYTES: 0,
        sizing.ROWS_PER_TASK: 20,
        sizing.REQUESTS_PER_TASK: 20,
        sizing.MAX_FILTER_VALUES: 2,
    }
    for limit, value in limits.items():
        session.conf.set(limit.setting, str(value))
    return session


@pytest.fixture(params=["spark", "cramped"])
def either_session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def job_settings(spark, cramped, small_dir, tmp_path_factory) -> dict[str, tuple]:
    """Return the session and data directory for each scenario used to test the built-in jobs."""
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_awkward_tables(small_dir, edge_case_dir)
    write_empty_tables(small_dir, empty_dir)
    return {
        "awkward": (spark, str(edge_case_dir)),
        "cramped": (cramped, str(edge_case_dir)),
        "empty": (spark, str(empty_dir)),
    }


@pytest.fixture(scope="session", autouse=True)
def job_results(request):
    """Precompute job results for the selected tests concurrently, as one job on small tables leaves most cores idle."""
    test_params = [
        item.callspec.params
        for item in request.session.items
        if item.path.name == "test_results.py"
    ]
    settings = request.getfixturevalue("job_settings") if test_params else {}

    def run_job(name: str, setting: str):
        return get_available_jobs()[name](*settings[setting]).toArrow()

    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (params["name"], params["setting"]): pool.submit(run_job, **params)
        for params in test_params
    }
    pool.shutdown(cancel_futures=True)
