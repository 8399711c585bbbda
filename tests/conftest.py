"""Shared Spark session and data directory fixtures."""

import os

import pytest

from studymart.operators import joins
from studymart.session import SMALL_DATA_SETTINGS, build_session
from studymart.sources.warehouse import Warehouse
from tests.awkward import make_edge_case_registry
from tests.helpers import write_data_folder

# Tests run many tiny jobs, so favour fast JIT compilation over peak performance.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            **SMALL_DATA_SETTINGS,
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="class")
def stressed_spark(spark):
    """Yield a session that exercises large-scale code paths on small inputs.

    Disables automatic broadcast joins, keeps sorted rows and files spread across multiple
    partitions, and triggers key salting.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "PROBE_FRACTION", 1.0)
        patch.setattr(joins, "MIN_SIGHTINGS", 3)
        yield session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), make_edge_case_registry()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})
