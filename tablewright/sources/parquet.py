"""Load Parquet tables with schema enforcement and save immutable snapshots.

A database is a directory with one ``<table>.parquet`` file or directory per table. Jobs read and
write the same layout, so the output of one can be the input of the next.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace
from pyspark.sql.types import StringType, StructType

from tablewright.functions.columns import Names, as_names, quoted
from tablewright.model import Table
from tablewright.session import run_in_parallel
from tablewright.sources import files
from tablewright.sources.schema import conform_to_schema

# Spark's placeholder for null in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Partition values that Spark would read back as null, or whose directory it would skip as an
# incomplete upload. They are escaped on write by appending an extra "~".
_RESERVED_VALUE_PATTERN = rf"((?:\A{NULL_PARTITION}|\._COPYING_)~*)"


def table_path(database_dir: str, name: str) -> str:
    """Return the path of table ``name`` in a database directory."""
    return f"{database_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read the Parquet data at ``path`` and conform it to the schema of ``table``.

    Missing columns and values that cannot be cast to their declared type cause an error.
    """
    return conform_to_schema(spark.read.parquet(path), table)


def load_tables(
    spark: SparkSession, database_dir: str, tables: Iterable[Table]
) -> dict[str, DataFrame]:
    """Load ``tables``, which may be an entire model, from a database directory."""

    def load(table: Table) -> tuple[str, DataFrame]:
        return table.name, load_table(
            spark, table_path(database_dir, table.name), table
        )

    return dict(run_in_parallel(spark, load, tables))


def load_with_inferred_schemas(
    spark: SparkSession, database_dir: str
) -> dict[str, DataFrame]:
    """Load every table in a database directory, inferring each schema from its files."""
    entries = files.list_names(spark, database_dir)
    names = [
        entry.removesuffix(".parquet")
        for entry in entries
        if entry.endswith(".parquet")
    ]
    if not names:
        raise FileNotFoundError(f"{database_dir} holds no <table>.parquet")
    paths = [table_path(database_dir, name) for name in names]
    return dict(
        zip(names, run_in_parallel(spark, lambda path: spark.read.parquet(path), paths))
    )


def save_table(df: DataFrame, path: str, partition_by: Names = ()) -> DataFrame:
    """Write ``df`` as a new Parquet snapshot and return a DataFrame that reads from it.

    Raises ``FileExistsError`` if ``path`` exists. Empty strings in a partition column are read back
    as null, because Spark writes both to the same partition.
    """
    spark = df.sparkSession
    partition_by = as_names(partition_by)
    files.require_absent(spark, path)
    escaped_df = _regexp_replace_columns(
        df, partition_by, rf"{_RESERVED_VALUE_PATTERN}\z", "$1~"
    )
    escaped_df.write.partitionBy(*partition_by).parquet(path, mode="errorifexists")
    _write_schema_if_empty(df, path, len(partition_by))
    return read_snapshot(spark, path, df.schema, partition_by)


def read_snapshot(
    spark: SparkSession, path: str, schema: StructType, partition_by: Names = ()
) -> DataFrame:
    """Read a ``save_table`` snapshot. The schema keeps partition values like ``01`` as strings."""
    snapshot_df = spark.read.schema(schema).parquet(path)
    if not partition_by:
        return snapshot_df
    unescaped_df = _regexp_replace_columns(
        snapshot_df, as_names(partition_by), rf"{_RESERVED_VALUE_PATTERN}~\z", "$1"
    )
    return unescaped_df.select(*map(quoted, schema.names))


def save_tables(
    tables: Mapping[str, DataFrame], database_dir: str
) -> dict[str, DataFrame]:
    """Save each table to a database directory and return DataFrames that read the saved data.

    Tables are committed individually; use a ``VersionStore`` to commit several atomically.
    """

    def save(name: str) -> tuple[str, DataFrame]:
        return name, save_table(tables[name], table_path(database_dir, name))

    spark = next(iter(tables.values())).sparkSession
    return dict(run_in_parallel(spark, save, tables))


def save_split(
    df: DataFrame, label_columns: Names, main_path: str, labeled_path: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into two new snapshots in a single pass and return a DataFrame for each.

    Rows whose ``label_columns`` are all null go to ``main_path`` without those columns. All other
    rows go to ``labeled_path``, partitioned by the labels. Each row is computed and written once,
    so it appears in exactly one output. ``main_path`` is created last by a rename, so both paths
    must be on the same file system, and the split is complete once ``main_path`` exists.
    """
    spark, label_columns = df.sparkSession, as_names(label_columns)
    files.require_absent(spark, main_path)
    files.require_absent(spark, labeled_path)
    df.write.partitionBy(*label_columns).parquet(labeled_path, mode="errorifexists")

    main_df = df.drop(*label_columns)
    null_partition_path = "/".join(
        [labeled_path, *(f"{name}={NULL_PARTITION}" for name in label_columns)]
    )
    if files.exists(spark, null_partition_path):
        files.move(spark, null_partition_path, main_path)
    else:
        main_df.limit(0).write.parquet(main_path, mode="errorifexists")
    _write_schema_if_empty(df, labeled_path, len(label_columns))
    return read_snapshot(spark, main_path, main_df.schema), read_snapshot(
        spark, labeled_path, df.schema
    )


def _write_schema_if_empty(df: DataFrame, path: str, partition_depth: int) -> None:
    """Write a schema-only file if there are no partitions, so that ``path`` can still be read."""

    def has_partition(directory: str, depth: int) -> bool:
        if depth == 0:
            return True
        names = files.list_names(df.sparkSession, directory)
        return any(
            has_partition(f"{directory}/{name}", depth - 1)
            for name in names
            if "=" in name
        )

    if not has_partition(path, partition_depth):
        df.limit(0).write.parquet(path, mode="append")


def _regexp_replace_columns(
    df: DataFrame, columns: Names, pattern: str, replacement: str
) -> DataFrame:
    for name in columns:
        if isinstance(df.schema[name].dataType, StringType):
            df = df.withColumn(name, regexp_replace(quoted(name), pattern, replacement))
    return df
