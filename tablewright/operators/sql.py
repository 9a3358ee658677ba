"""Querying tables with Spark SQL."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.columns import quoted


def register_tables(tables: Mapping[str, DataFrame]) -> None:
    """Register each table as a temporary view, replacing any view of the same name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(quoted(name))


def sql(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    query: str,
    args: dict | list | None = None,
) -> DataFrame:
    """Run ``query`` over ``tables``.

    ``args`` binds named ``:name`` parameters from a dictionary or positional ``?`` parameters from
    a list. The values are bound as literals and never parsed as SQL.
    """
    register_tables(tables)
    return spark.sql(query, args)


def create_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a session-scoped temporary view for ``query``.

    The view stores its SQL text, so it picks up replacements of the underlying tables and views.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {quoted(name)} AS\n{query}")
