"""Shared helpers for the built-in jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tablewright.model import Table
from tablewright.sources.parquet import load_table, table_path
from tablewright.sources.scratch import new_scratch_path

Job = Callable[..., DataFrame]

_log = logging.getLogger(__name__)


def read(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Load a table from ``data_dir``, enforcing its declared schema."""
    return load_table(spark, table_path(data_dir, table.name), table)


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a new scratch path on the cluster's shared storage."""
    folder = out_dir.rstrip("/") if out_dir else new_scratch_path(spark, "output")
    _log.info("writing to %s", folder)
    return folder


def expected_sql(job: Job) -> str | None:
    """Return the DuckDB query that defines the expected output of ``job``, if there is one."""
    sql_file = (
        resources.files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
