"""Snapshots hash-bucketed by a key, so that joins and aggregations on that key avoid a shuffle.

Spark keeps bucketing metadata only in its catalog, which may not outlive the session. The layout
is therefore stored in a sidecar file, and a temporary catalog entry exists only while a write or
a scan is planned. Other readers see the snapshot as plain Parquet.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.functions.columns import Names, as_names, quoted, sql_text
from tablewright.sources import files

LAYOUT_FILE = "_buckets.json"


def save_bucketed(
    df: DataFrame, path: str, key: Names, n_buckets: int, *, in_place: bool = False
) -> DataFrame:
    """Write ``df`` as a new snapshot with one sorted file per bucket, and read it back.

    Tables with the same key types and bucket count join bucket by bucket. Set ``in_place`` to skip
    the shuffle before the write when each partition already holds only one bucket.
    """
    spark, key = df.sparkSession, list(as_names(key))
    files.require_absent(spark, path)
    partitioned = df if in_place else df.repartition(n_buckets, *map(quoted, key))
    with _temporary_table_name(spark) as name:
        writer = partitioned.write.bucketBy(n_buckets, key).sortBy(key)
        writer.saveAsTable(name, format="parquet", path=_qualify_path(spark, path))
    layout = {
        "key": key,
        "n_buckets": n_buckets,
        "schema": df.schema.toNullable().jsonValue(),
    }
    files.write_text(spark, f"{path}/{LAYOUT_FILE}", json.dumps(layout))
    return _scan_bucketed_table(spark, path, **layout)


def is_bucketed(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` was written by ``save_bucketed``."""
    return files.exists(spark, f"{path}/{LAYOUT_FILE}")


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``save_bucketed`` snapshot in any session, exposing its bucketing to the planner."""
    return _scan_bucketed_table(
        spark, path, **json.loads(files.read_text(spark, f"{path}/{LAYOUT_FILE}"))
    )


def _scan_bucketed_table(
    spark: SparkSession, path: str, key: list[str], n_buckets: int, schema: dict
) -> DataFrame:
    columns = ", ".join(map(quoted, key))
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({StructType.fromJson(schema).toDDL()}) USING parquet "
            f"CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {n_buckets} BUCKETS "
            f"LOCATION {sql_text(_qualify_path(spark, path))}"
        )
        return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table (but not its files) on exit."""
    name = f"tablewright_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path``, since the catalog resolves relative paths against the warehouse."""
    file_system, hadoop_path = files.get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()
