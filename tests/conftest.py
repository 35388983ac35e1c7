"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from the environment
variable ``TEST_DATA_DIR``.
"""

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("kpiloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="kpiloom-wh-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kpiloom-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


@pytest.fixture(scope="session")
def empty_tables():
    """A folder of all source tables without rows."""
    import pyarrow.parquet as pq

    folder = tempfile.mkdtemp(prefix="kpiloom-empty-")
    for name in os.listdir(data_dir("odd")):
        pq.write_table(pq.read_schema(os.path.join(data_dir("odd"), name)).empty_table(), os.path.join(folder, name))
    return folder


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="kpiloom-test-")
