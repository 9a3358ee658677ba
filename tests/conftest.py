from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tablewright import build_session
from tablewright.operators import sizing
from tests import awkward
from tests.support import CLUSTER_LIKE_SETTINGS, settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # The suite runs thousands of tiny jobs, so the optimising JIT only adds overhead.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def spread(spark: SparkSession) -> Iterator[None]:
    """Force shuffle joins and many partitions so that tiny tables execute like large ones."""
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture
def outgrown(spark: SparkSession, monkeypatch) -> Iterator[None]:
    """Lower size thresholds so small tables count as large, with far too few shuffle partitions."""
    monkeypatch.setattr(sizing, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(sizing, "TASK_BYTES", 64 * 2**10)
    overrides = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        message = "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        pytest.fail(message, pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def databases(spark, data_root, tmp_path_factory) -> dict[str, str]:
    """Return database paths by name: three scale factors, one of edge cases, and an empty one."""
    paths = {name: data_root / name for name in ["sf0.001", "sf0.01", "sf0.1"]}
    paths["awkward"] = awkward.write(
        tmp_path_factory.mktemp("awkward"), awkward.build()
    )
    paths["empty"] = awkward.write(tmp_path_factory.mktemp("empty"), {})
    return {name: str(path) for name, path in paths.items()}
