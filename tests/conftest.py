"""Shared pytest fixtures."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from sparkmine.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import CLUSTER_LIKE_SETTINGS, data_dir


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "3",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.unix.domain.socket.enabled": "true",
            # Mimic a cluster, where Python workers cannot import the package from the working directory.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure: Callable[[dict[str, str]], None]) -> None:
    configure(CLUSTER_LIKE_SETTINGS)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a directory with a small version of every table, populated with edge-case rows."""
    tables_dir = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="module", params=["generated", "odd"])
def folder(request: pytest.FixtureRequest, odd_dir: str) -> str:
    """Return the data directory, parametrized over the generated and edge-case tables."""
    return odd_dir if request.param == "odd" else data_dir("sf0.01")
