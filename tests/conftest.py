import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.helpers import to_records
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from yieldloom.session import BROADCAST_ROWS, ROWS_PER_TASK, build_session
from yieldloom.sources.jdbc import JdbcStore
from yieldloom.sources.warehouse import Warehouse

# Simulate a very large table: nearly every key is treated as skewed and nothing is small enough to broadcast.
SMALL_TASK_CONF = {
    ROWS_PER_TASK: "3",
    BROADCAST_ROWS: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Use fixed paths because test directories that import this fixture share one session.
        "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_path_factory.getbasetemp() / "catalog"),
        # An unusual time zone with a DST transition within the test data exposes any reliance on UTC.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(
        tmp_path_factory.mktemp("odd"), seed=int(os.environ.get("ODD_TABLES_SEED", "1"))
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def data_sets(sample_dir, odd_dir, empty_dir):
    return {
        "sample": sample_dir,
        "odd": odd_dir,
        "crowded": odd_dir,
        "empty": empty_dir,
    }


@pytest.fixture
def tiny_tasks(spark):
    for name, value in SMALL_TASK_CONF.items():
        spark.conf.set(name, value)
    yield
    for name in SMALL_TASK_CONF:
        spark.conf.unset(name)


@pytest.fixture(params=["sample", "odd", "crowded", "empty"])
def data_dir(request, data_sets):
    if request.param == "crowded":
        request.getfixturevalue("tiny_tasks")
    return data_sets[request.param]


@pytest.fixture(scope="module")
def running_jobs(request, spark, data_sets):
    """Run the jobs for a module's selected tests concurrently, since each is mostly idle on small tables."""
    sessions = {name: spark.newSession() for name in data_sets}
    for name, value in SMALL_TASK_CONF.items():
        sessions["crowded"].conf.set(name, value)

    def run_job(job, dataset_name):
        return to_records(job(sessions[dataset_name], data_sets[dataset_name]))

    tests = (
        test
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    )
    cases = (
        (test.callspec.params["job"], test.callspec.params["data_dir"])
        for test in tests
    )
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, running_jobs, job, data_dir):
    """Return the output rows of the test's ``job`` for its ``data_dir``."""
    return running_jobs[job, request.node.callspec.params["data_dir"]].result()


@pytest.fixture
def store(spark, tmp_path):
    """Return an in-memory JDBC store backed by the embedded Derby database bundled with Spark."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return JdbcStore(
        spark, {"url": f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"}
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
