import os

import pytest

from forecast_lake.session import build_session, create_small_dataframe
from forecast_lake.sources.lake import Lake
from forecast_lake.sources.store import Store
from tests.odd_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.duck")


@pytest.fixture(scope="session")
def spark():
    """Return a local session with task retries and a DST time zone that must not affect results."""
    spark_conf = {
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "3",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from column definitions and row tuples."""
    return lambda columns, rows: create_small_dataframe(spark, columns, list(rows))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def cluster_like(spark):
    """Return a session with automatic broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session
