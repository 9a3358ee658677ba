"""Co-locate parent and child tables so that operations on their shared key need no shuffle.

The tables are bucketed identically, so a task reads all rows for its keys from one file per table.
A hot key would permanently skew its bucket, so each table stores the rows for hot keys separately,
keeping their input partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from tablewright.functions.columns import Names, as_names, quoted
from tablewright.operators.hot_keys import find_hot_values
from tablewright.session import run_in_parallel
from tablewright.sources import files
from tablewright.sources.buckets import read_bucketed, save_bucketed
from tablewright.sources.parquet import (
    load_with_inferred_schemas,
    save_tables,
    table_path,
)

Tables = Mapping[str, DataFrame]

_HOT_FOLDER = "hot_keys"
_BUCKETED_FOLDER = "bucketed"


@dataclass(frozen=True)
class ColocatedTables:
    """Co-located tables, split into ``bucketed`` rows and rows for ``hot`` keys, if any."""

    bucketed: Tables
    hot: Tables

    def per_key(self, transform: Callable[[Tables], DataFrame]) -> DataFrame:
        """Apply ``transform`` separately to the bucketed and hot rows, and union the results.

        ``transform`` must only combine rows with the same key. Regular joins and aggregations on
        that key shuffle only the hot rows.
        """
        bucketed_result = transform(self.bucketed)
        return (
            bucketed_result.unionByName(transform(self.hot))
            if self.hot
            else bucketed_result
        )

    def table(self, name: str) -> DataFrame:
        """Return all rows of the named table."""
        return self.per_key(lambda tables: tables[name])


def save_colocated(
    tables: Tables, keys: Mapping[str, Names], folder: str, n_buckets: int
) -> ColocatedTables:
    """Write each table in ``keys`` to a new ``folder``, bucketed by its key columns."""
    spark = next(iter(tables.values())).sparkSession
    files.require_absent(spark, folder)
    key_columns = {name: list(map(quoted, as_names(key))) for name, key in keys.items()}
    key_types = {
        tuple(dict(tables[name].select(key).dtypes).values())
        for name, key in key_columns.items()
    }
    if len(key_types) != 1:
        raise ValueError(
            f"keys of different types would fall into different buckets: {key_types}"
        )

    hashes = {name: xxhash64(*key) for name, key in key_columns.items()}
    hot_hashes_per_table = run_in_parallel(
        spark, lambda name: find_hot_values(tables[name], hashes[name]), keys
    )
    hot_hashes = sorted(set().union(*hot_hashes_per_table))
    hot_rows = {
        name: tables[name].where(hashes[name].isin(hot_hashes)) for name in keys
    }
    hot_rows = save_tables(hot_rows, f"{folder}/{_HOT_FOLDER}") if hot_hashes else {}

    def save(name: str) -> DataFrame:
        path = table_path(f"{folder}/{_BUCKETED_FOLDER}", name)
        return save_bucketed(
            tables[name].where(~hashes[name].isin(hot_hashes)),
            path,
            keys[name],
            n_buckets,
        )

    return ColocatedTables(
        dict(zip(keys, run_in_parallel(spark, save, keys))), hot_rows
    )


def read_colocated(spark: SparkSession, folder: str) -> ColocatedTables:
    """Read tables written by ``save_colocated`` in this or any other Spark session."""
    bucketed_path = f"{folder}/{_BUCKETED_FOLDER}"
    hot_path = f"{folder}/{_HOT_FOLDER}"
    table_names = [
        entry.removesuffix(".parquet")
        for entry in files.list_names(spark, bucketed_path)
    ]
    if not table_names:
        raise FileNotFoundError(f"{folder} holds no co-located tables")
    return ColocatedTables(
        {
            name: read_bucketed(spark, table_path(bucketed_path, name))
            for name in table_names
        },
        (
            load_with_inferred_schemas(spark, hot_path)
            if files.exists(spark, hot_path)
            else {}
        ),
    )
