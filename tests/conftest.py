import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.joins import BROADCAST_SETTING
from holdfast.session import build_session
from holdfast.sources import versions
from holdfast.sources.tables import create_local_table
from holdfast.telecom.workspace import Workspace
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Reduce memory allocation and compilation overhead, which is much of the runtime of small queries.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Results must not depend on the session time zone, so the tests run in an unusual one.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory) -> str:
    return datasets.derive_dataset(
        tiny_dir, tmp_path_factory.mktemp("awkward"), datasets.with_awkward_rows
    )


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory) -> str:
    return datasets.derive_dataset(
        tiny_dir, tmp_path_factory.mktemp("empty"), lambda name, rows: []
    )


@pytest.fixture(scope="session")
def table(spark) -> Callable[..., DataFrame]:
    return lambda schema, records: create_local_table(spark, records, schema)


@pytest.fixture(scope="session")
def published(spark) -> Callable[[str, str], str]:
    """Return a function that resolves the path of one part of a job's latest published output."""
    return (
        lambda job, part: f"{versions.find_latest(spark, Workspace(spark, '').output(job))}/{part}"
    )


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(key: str, value: str) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Disable partition coalescing and broadcast joins so that small inputs exercise the large-input code paths."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(BROADCAST_SETTING, "-1")
