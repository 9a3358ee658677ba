"""Deduplicate a table to one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tablewright.functions.columns import Names, as_names, filled, quoted
from tablewright.operators.bags import except_all
from tablewright.operators.checks import check_not_null, check_unique
from tablewright.operators.joins import lookup


def latest_rows(df: DataFrame, key: Names, order: Names) -> DataFrame:
    """Return the row with the greatest ``order`` for each key, with nulls sorting lowest.

    The remaining columns break ties, so the result never depends on input order. Unlike a window
    function, this partially aggregates hot keys within each task and also supports streaming.
    """
    key, order = as_names(key), as_names(order)
    sort_cols = [*order, *(name for name in df.columns if name not in key + order)]
    latest = df.groupBy(*key).agg(F.max(struct(*map(quoted, sort_cols))).alias("_row"))
    return latest.select(*key, "_row.*").select(*map(quoted, df.columns))


def deduplicate_by_key(
    df: DataFrame, key: Names, order: Names
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate ``df`` so that ``key`` is a primary key, and return the kept and dropped rows.

    The row with the greatest ``order`` is kept for each key. All others are dropped, including
    exact duplicates of the kept row and rows with a null in the key.
    """
    deduplicated = latest_rows(df.where(filled(key)), key, order)
    duplicates = lookup(df, check_unique(df, key), key, "semi")
    superseded = except_all(duplicates, latest_rows(duplicates, key, order))
    return deduplicated, superseded.unionByName(check_not_null(df, key))
