from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ordertrail.operators.joins import BROADCAST_BYTES_SETTING, ROWS_PER_SALT_SETTING
from ordertrail.session import build_session, session_settings
from tests.awkward import generate_edge_case_tables
from tests.rows import write_tables

_JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn600m -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "ordertrail tests",
        "local[*]",
        {
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force joins onto their large-data path by disabling broadcasts and treating most keys as skewed."""
    settings = {
        BROADCAST_BYTES_SETTING: "-1",
        ROWS_PER_SALT_SETTING: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def with_daylight_saving(spark: SparkSession) -> Iterator[None]:
    """Use a session time zone with a daylight saving gap from 02:00 to 03:00 on 2026-03-08."""
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        yield
