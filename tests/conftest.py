"""Fixtures for the shared Spark session and the sample tables under ``TEST_DATA_DIR``."""

import contextlib
import functools
import os
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from tillcast.plans.sql import build_query
from tillcast.runtime import JOB_SETTINGS

pytest.register_assert_rewrite("tests.support")

# The tests run thousands of tiny jobs, so compilation and startup dominate the runtime.
FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-XX:+UseParallelGC -Xms2g",
    "spark.sql.codegen.cache.maxEntries": "5000",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder in TEST_DATA_DIR to run the queries on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config(map=JOB_SETTINGS | FAST_STARTUP_CONF)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
    )
    # Start outside the repository so that, as on a cluster, Python workers cannot import the package.
    with contextlib.chdir(tmp_path_factory.mktemp("workers")):
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_dir(request):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables.")
    return str(Path(os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")))


@pytest.fixture(scope="session")
def database(data_dir):
    """Yield a DuckDB connection with the sample tables registered as views."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        yield connection


@pytest.fixture(scope="session")
def expected(database):
    """Return a cached function that runs a named query's reference SQL in DuckDB."""
    return functools.cache(
        lambda name: database.sql(build_query(name)).to_arrow_table()
    )
