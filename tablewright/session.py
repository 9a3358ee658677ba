"""Helpers for creating a Spark session and running independent Spark jobs concurrently."""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Above this many shuffle partitions Spark reports only average block sizes, which hides skew from
# adaptive query execution, unless the setting below preserves accurate sizes for skewed blocks.
_MAX_EXACTLY_SIZED_PARTITIONS = 2000
_SKEWED_BLOCK_FACTOR_KEY = "spark.shuffle.accurateBlockSkewedFactor"

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    _SKEWED_BLOCK_FACTOR_KEY: "5",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run many similar stages, so cache the generated code to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``.

    Leave ``master`` unset under ``spark-submit``. Any other session gives the same results, but
    needs the adaptive and shuffle settings above to spread skewed join keys across the cluster.
    """
    conf = SparkConf().setAll(
        list({**RECOMMENDED_SETTINGS, **(settings or {})}.items())
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.appName("tablewright").config(conf=conf).getOrCreate()


def warn_if_skew_undetectable(spark: SparkSession) -> None:
    """Warn if the session's settings prevent Spark from detecting and splitting skewed joins."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    partitions = initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    if int(partitions) > _MAX_EXACTLY_SIZED_PARTITIONS:
        if float(spark.conf.get(_SKEWED_BLOCK_FACTOR_KEY, "0")) <= 0:
            warnings.warn(
                f"with {partitions} shuffle partitions, hot join keys are not split unless the "
                f"application is started with {_SKEWED_BLOCK_FACTOR_KEY}=5",
                RuntimeWarning,
                stacklevel=2,
            )


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item, running the resulting Spark jobs concurrently.

    Executors would otherwise sit idle during each job's final tasks and commit.
    """
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap once per item so that each thread gets its own copy of Spark's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
