"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple] = ()) -> DataFrame:
    """Build a DataFrame from literal rows, using Arrow to avoid Python workers on each action."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset of plain tuples, treating NaN values as equal."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(map(_to_hashable, rows))


def assert_rows(
    df: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that ``df`` contains exactly the expected rows, in any order."""
    actual = to_multiset(df)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:5]}, missing: {missing[:5]}"


def query_duckdb(data_dir: str | Path, query: str) -> pa.Table:
    """Run ``query`` with each ``<name>.parquet`` in ``data_dir`` registered as view ``name``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/**/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: pa.Table, data_dir: str | Path, query: str) -> None:
    """Assert that ``result`` matches the column names, types and rows of a DuckDB query."""
    expected = query_duckdb(data_dir, query)
    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    assert_rows(result, expected)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override Spark session config within the ``with`` block and restore it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_hashable(value: object) -> object:
    if isinstance(value, dict):
        value = value.values()
    elif isinstance(value, float) and math.isnan(value):
        return "NaN"
    elif not isinstance(value, list | tuple):
        return value
    return tuple(map(_to_hashable, value))
