import logging
import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_edge_case_tables
from tests.session_settings import NON_DEFAULT_CONF, SMALL_SLICE_CONF
from tillstream.session import build_session, overridden
from tillstream.streaming.deployment import Deployment

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.driver.memory": "4g",
        # Many tests run the same query plans on different data, so a large codegen cache avoids recompilation.
        "spark.sql.codegen.cache.maxEntries": "5000",
    }
    return build_session("tillstream tests", "local[*]", conf)


@pytest.fixture
def sliced(spark: SparkSession) -> Iterator[None]:
    with overridden(spark, SMALL_SLICE_CONF):
        yield


@pytest.fixture
def foreign_session(spark: SparkSession) -> Iterator[None]:
    with overridden(spark, NON_DEFAULT_CONF):
        yield


def get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory, odd_dir: str) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for path in Path(odd_dir).iterdir():
        pq.write_table(pq.read_schema(path).empty_table(), data_dir / path.name)
    return str(data_dir)


@pytest.fixture
def deployment(spark: SparkSession) -> Iterator[Deployment]:
    """Yield an empty temporary deployment with its own topic."""
    temp_deployment = Deployment.temporary(spark)
    yield temp_deployment
    temp_deployment.stop()


@pytest.fixture
def job_log(caplog: pytest.LogCaptureFixture) -> pytest.LogCaptureFixture:
    caplog.set_level(logging.INFO, logger="tillstream")
    return caplog
