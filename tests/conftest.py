"""Shared fixtures for the Spark session and plant datasets."""

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from millgauge.session import build_session
from millgauge.sources.folders import SCRATCH_SETTING
from millgauge.sources.warehouse import Warehouse
from tests.plants import make_edge_case_tables, write_plant


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "millgauge-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Short tests finish before the optimizing JIT compiler would pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SCRATCH_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def session_with(spark) -> Callable[[dict[str, str]], SparkSession]:
    """Return a factory for isolated sessions with config overrides."""

    def make_session(settings: dict[str, str]) -> SparkSession:
        session = spark.newSession()
        for name, value in settings.items():
            session.conf.set(name, value)
        return session

    return make_session


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_plant(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_plant(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(make_edge_case_tables(seed=1), ())
    )


@pytest.fixture
def plant_dir(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes a plant dataset, with clean master tables by default."""
    return lambda **tables: write_plant(tmp_path_factory.mktemp("plant"), **tables)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
