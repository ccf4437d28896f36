from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from blotter.session import build_session
from blotter.sources.tables import SCHEMAS
from tests.helpers import TASK_ATTEMPTS, make_table, write_tables
from tests.odd_tables import generate_edge_case_tables

# A time zone with daylight saving time exposes timestamps that are not kept timezone-naive.
TIME_ZONE = "America/New_York"
FAST_STARTUP_JVM_OPTIONS = "-XX:+ExitOnOutOfMemoryError -XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tests",
        {
            "spark.master": f"local[4, {TASK_ATTEMPTS}]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Duser.timezone={TIME_ZONE} -Dderby.system.home={temp_dir}",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": TIME_ZONE,
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))


@pytest.fixture
def table(spark: SparkSession) -> Callable:
    """Return a factory that builds a DataFrame from partial records using an input table's schema."""
    return lambda name, records: spark.createDataFrame(
        make_table(name, records), SCHEMAS[name]
    )


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable]:
    """Yield a function that overrides the Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
