import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from ratioquant.session import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS, build_session
from tests.builders import settings


def pytest_addoption(parser):
    parser.addoption(
        "--exhaustive",
        action="store_true",
        help="also run the slow sweeps and variants",
    )


def pytest_collection_modifyitems(config, items):
    if not config.getoption("--exhaustive"):
        config.hook.pytest_deselected(
            items=[item for item in items if "exhaustive" in item.keywords]
        )
        items[:] = [item for item in items if "exhaustive" not in item.keywords]


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            # Tuned for thousands of short queries that write small local files.
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_folder) -> str:
    return os.path.join(data_folder, "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_folder) -> str:
    return os.path.join(data_folder, "sf0.01")


GROUP_LIMITS = {"whole": {}, "split": {MAX_GROUP_ROWS: 3}}


@pytest.fixture(params=GROUP_LIMITS)
def any_group_size(request, spark) -> Iterator[None]:
    """Run a test twice: once with groups that fit in one task, and once treating groups over three rows as large."""
    with settings(spark, GROUP_LIMITS[request.param]):
        yield


@pytest.fixture(params=["whole", pytest.param("split", marks=pytest.mark.exhaustive)])
def split_if_exhaustive(request, spark) -> Iterator[None]:
    """Like ``any_group_size``, for multi-step methods whose slow split variant only runs with ``--exhaustive``."""
    with settings(spark, GROUP_LIMITS[request.param]):
        yield


@pytest.fixture
def nothing_fits(spark) -> Iterator[None]:
    """Lower the row limits so that groups are split and tables exceed the broadcast threshold."""
    with settings(spark, {MAX_GROUP_ROWS: 3, MAX_BROADCAST_ROWS: 1}):
        yield
