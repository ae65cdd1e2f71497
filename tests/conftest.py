import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from millwright import Plant, Warehouse
from millwright.session import build_session, session_settings
from tests import awkward_plant
from tests.building import LARGE_CLUSTER_SETTINGS


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session that retries failed tasks, as a cluster would."""
    session = build_session(
        "local[*, 2]",
        {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_plant.write(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    awkward_plant.write(data_dir, empty=True)
    return str(data_dir)


@pytest.fixture
def awkward(spark, awkward_dir) -> Plant:
    return Plant.from_folder(spark, awkward_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def large_cluster(spark) -> Iterator[None]:
    with session_settings(spark, LARGE_CLUSTER_SETTINGS):
        yield
