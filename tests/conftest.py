"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest

from tallyshed.session import get_spark_session
from tallyshed.sinks.store import Store
from tests import samples

JVM_OPTIONS = (
    # Test queries are too short to benefit from the optimising JIT compiler.
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    # Simulate a cluster with no locale configured, where non-ASCII text must still be preserved.
    "-Dfile.encoding=US-ASCII",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_spark_session("tallyshed tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return directories for the two provided datasets and the generated edge-case and empty ones."""
    test_data_dir = os.environ["TEST_DATA_DIR"]
    return {
        "small": f"{test_data_dir}/sf0.001",
        "medium": f"{test_data_dir}/sf0.01",
        "odd": samples.write_tables(
            tmp_path_factory.mktemp("odd"), samples.make_edge_case_tables()
        ),
        "empty": samples.write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def setting(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def no_broadcasts(setting):
    """Disable auto-broadcast joins and AQE partition coalescing to simulate large-table plans."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
