"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, cuts the lineage of an iterative job, and tells the planner
the true size of a result, so that it is broadcast only if it really is small.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tablewright.functions.columns import Names
from tablewright.sources import files
from tablewright.sources.buckets import save_bucketed

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablewright-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new unique path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tablewright-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary table, kept until deleted or the application exits."""
    path = new_scratch_path(df.sparkSession, "scratch")
    df.write.parquet(path)
    return _register_materialized(
        df.sparkSession.read.schema(df.schema).parquet(path), path
    )


def materialize_bucketed(
    df: DataFrame, key: Names, n_buckets: int, *, in_place: bool = False
) -> DataFrame:
    """Materialize ``df`` as a bucketed table for repeated joins on ``key``."""
    path = new_scratch_path(df.sparkSession, "scratch")
    return _register_materialized(
        save_bucketed(df, path, key, n_buckets, in_place=in_place), path
    )


def _register_materialized(df: DataFrame, path: str) -> DataFrame:
    fs, hadoop_path = files.get_fs_and_path(df.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    _materialized_paths[df] = path
    return df


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing materialized DataFrames. Other DataFrames are ignored."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            fs, hadoop_path = files.get_fs_and_path(df.sparkSession, path)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and return it with the aggregate metrics observed during the write."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_columns)), observation.get


@contextmanager
def held(df: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Materialize ``df`` for the duration of a ``with`` block, reading it back with ``spark``."""
    path = new_scratch_path(spark, "scratch")
    fs, hadoop_path = files.get_fs_and_path(spark, path)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        fs.delete(hadoop_path, True)
