"""Shared fixtures for the Spark session and test tables."""

import os

import pytest

from riskloom.schema import CLEAN_TRANSACTION_SCHEMA
from riskloom.session import start_session
from riskloom.sources.tables import load_table
from tests.support import data_dir

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="set of tables in TEST_DATA_DIR to run the queries on, such as sf0.1",
    )
    parser.addoption(
        "--full-grids",
        action="store_true",
        help="tune with ensembles of full size, which is slow",
    )


@pytest.fixture(scope="session")
def spark():
    """Yield a Spark session with a time zone far from UTC, to catch time-zone-dependent results."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        # These two settings only reduce the overhead of running thousands of tiny jobs.
        "spark.broadcast.blockSize": "128k",
        "spark.sql.ui.explainMode": "simple",
    }
    session = start_session("riskloom tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def unchecked_plans(spark):
    """Return a function that yields the physical plans executed since its previous call."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    seen_ids = set()

    def iter_new_plans():
        executions = status_store.executionsList().reverseIterator()
        while (
            executions.hasNext()
            and (execution := executions.next()).executionId() not in seen_ids
        ):
            seen_ids.add(execution.executionId())
            yield execution.physicalPlanDescription()

    return iter_new_plans


@pytest.fixture(autouse=True)
def plans_scale(request):
    """Fail any test that runs a cross join or row-at-a-time Python UDF, even upstream of a checkpoint or write."""
    iter_new_plans = (
        request.getfixturevalue("unchecked_plans")
        if "spark" in request.fixturenames
        else list
    )
    yield
    assert not {
        operator
        for plan in iter_new_plans()
        for operator in UNSCALABLE_OPERATORS
        if operator in (plan or "")
    }


@pytest.fixture(scope="session")
def tables(request):
    """Return the data directory for end-to-end queries.

    Defaults to the dataset with extra nulls and duplicates, if available.
    """
    default = "odd" if os.path.isdir(data_dir("odd")) else "sf0.01"
    return data_dir(request.config.getoption("--tables") or default)


@pytest.fixture(scope="session")
def small_tables():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def payments(spark, small_tables):
    return load_table(spark, small_tables, "payments").select(*CLEAN_TRANSACTION_SCHEMA)


@pytest.fixture(scope="session")
def raw(spark, small_tables):
    return load_table(spark, small_tables, "raw_transactions")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force the large-input code paths on small inputs: sliced windows, salted joins and join-based lookups."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("riskloom.operators.joins.BROADCAST_BYTES", 0)
    monkeypatch.setattr("riskloom.operators.dictionary.INLINE_ENTRIES", 0)
