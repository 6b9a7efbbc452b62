import os
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from tests.settings import STRESS_CONF, overridden


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session_dir = tmp_path_factory.mktemp("session")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # Share Spark's codegen cache across all tests and their sessions.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(session_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(session_dir / "warehouse"))
        # Use a time zone with daylight saving to verify that no result depends on it.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings until the test ends."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(overridden(spark, settings))


@pytest.fixture
def strained(configure):
    configure(STRESS_CONF)


@pytest.fixture
def tiny_batches(configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})


@pytest.fixture
def run_job(spark, tmp_path_factory):
    """Return a function that runs a job on a dataset of only the given incidents and areas."""

    def run(job, incidents, areas=()):
        tables = {"incidents": made_up.add_row_numbers(incidents), "areas": list(areas)}
        return job(
            spark, made_up.write_tables(tmp_path_factory.mktemp("tables"), **tables)
        )

    return run


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("messy"), **made_up.generate_messy_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))
