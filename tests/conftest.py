"""The Spark session, datasets, and job results shared between tests."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from shelfscan import build_session
from shelfscan.cli import JOBS
from tests.awkward_tables import write_edge_case_tables, write_table
from tests.brute_force.common import Tables

SHOP = {"index_name": "shop", "index_type": "product"}


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="awkward-1,sf0.001",
        help="comma list of folders in TEST_DATA_DIR, or awkward-<seed> for generated tables",
    )


def pytest_generate_tests(metafunc):
    already_parametrized = any(
        mark.args[0] == "dataset"
        for mark in metafunc.definition.iter_markers("parametrize")
    )
    if "dataset" in metafunc.fixturenames and not already_parametrized:
        metafunc.parametrize(
            "dataset", metafunc.config.getoption("datasets").split(",")
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # A time zone with daylight saving exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def open_dataset(spark, tmp_path_factory):
    @cache
    def load_dataset(dataset: str) -> Tables:
        if not dataset.startswith("awkward-"):
            return Tables(os.path.join(os.environ["TEST_DATA_DIR"], dataset))
        data_dir = tmp_path_factory.mktemp(dataset)
        write_edge_case_tables(data_dir, seed=int(dataset.removeprefix("awkward-")))
        return Tables(str(data_dir))

    return load_dataset


@pytest.fixture(scope="session")
def awkward(open_dataset):
    return open_dataset("awkward-1")


@pytest.fixture
def tables(open_dataset, dataset):
    return open_dataset(dataset)


@pytest.fixture
def given(spark, tmp_path):
    """Provide a function that writes input tables, with ``SHOP`` as row defaults, and returns their directory."""

    def write_tables(**tables):
        for name, rows in tables.items():
            write_table(tmp_path, name, [SHOP | row for row in rows])
        return str(tmp_path)

    return write_tables


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="module")
def job_runs(request, spark, open_dataset):
    """Submit the jobs for a module's selected tests. They run concurrently because small jobs leave most cores idle."""

    def run_job(job: str, data_dir: str) -> list[dict]:
        return JOBS[job](spark, data_dir).toArrow().to_pylist()

    selected = [
        item
        for item in request.session.items
        if item.module is request.module and "rows" in item.fixturenames
    ]
    run_keys = dict.fromkeys(
        (item.callspec.params["job"], item.callspec.params["dataset"])
        for item in selected
    )
    pool = ThreadPoolExecutor(5)
    yield {
        (job, dataset): pool.submit(run_job, job, open_dataset(dataset).folder)
        for job, dataset in run_keys
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def rows(job_runs, job, dataset):
    """Return the output rows of the test's ``job`` on its ``dataset``."""
    return job_runs[job, dataset].result()
