"""Shared Spark session and config overrides that exercise large-data code paths on small inputs."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tillhouse.operators.joins import BROADCAST_BYTES_CONF
from tillhouse.sources.warehouse import Warehouse

LARGE_DATA_CONF = {
    BROADCAST_BYTES_CONF: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    scratch_dir = tmp_path_factory.mktemp("spark")
    # The JVM and session use different time zones with DST. Results must not depend on either.
    java_options = [
        "-Duser.timezone=America/New_York",
        f"-Dderby.stream.error.file={scratch_dir}/derby.log",
        "-XX:TieredStopAtLevel=1",
        "-XX:ReservedCodeCacheSize=512m",
    ]
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", " ".join(java_options))
        .config("spark.sql.session.timeZone", "Europe/Paris")
        .config("spark.sql.warehouse.dir", str(scratch_dir / "catalog"))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Simulate large inputs by disabling broadcast joins and shuffle partition coalescing."""
    for key, value in LARGE_DATA_CONF.items():
        configure(key, value)
