"""Individual data quality checks. Each returns its violations, so an empty result is a pass.

The ``on`` argument specifies the join key: either one or more shared column names, or a mapping
from child columns to parent columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct

from tablewright.functions.columns import Expression, Names, as_column, as_names, filled
from tablewright.operators.joins import (
    JoinKeys,
    key_pairs,
    lookup,
    anti_join,
    with_child_totals,
)
from tablewright.operators.ordering import OrderedGroups


def check_not_null(df: DataFrame, cols: Names) -> DataFrame:
    """Return rows with a null in any of ``cols``."""
    return df.where(~filled(cols))


def check_unique(df: DataFrame, cols: Names, **extra_aggs: Column) -> DataFrame:
    """Return each duplicate key with its ``n_rows`` and any aggregates in ``extra_aggs``.

    Keys that contain a null are skipped.
    """
    aggregates = {"n_rows": F.count("*"), **extra_aggs}
    return (
        df.where(filled(cols))
        .groupBy(*as_names(cols))
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .where("n_rows > 1")
    )


def check_foreign_key(child: DataFrame, parent: DataFrame, on: JoinKeys) -> DataFrame:
    """Return orphan child rows. Keys containing a null pass; duplicate parent keys are allowed."""
    return anti_join(child.where(filled(list(key_pairs(on)))), parent, on)


def check_rule(df: DataFrame, predicate: Expression) -> DataFrame:
    """Return rows where ``predicate`` is false. A null result passes, as in a SQL ``CHECK``."""
    return df.where(~as_column(predicate))


def out_of_range(count: Column, min_n: int, max_n: int | None) -> Column:
    """Test whether ``count`` is below ``min_n`` or above the optional ``max_n``."""
    return count < min_n if max_n is None else ~count.between(min_n, max_n)


def check_cardinality(
    parent: DataFrame,
    child: DataFrame,
    on: JoinKeys,
    min_n: int,
    max_n: int | None = None,
) -> DataFrame:
    """Return the key and ``n_children`` of each parent row with too few or too many children."""
    join_keys = key_pairs(on)
    counts_df = with_child_totals(parent, child, join_keys, n_children=F.count("*"))
    violations_df = counts_df.where(out_of_range(col("n_children"), min_n, max_n))
    return violations_df.select(*join_keys.values(), "n_children")


def check_cross_table_rule(
    child: DataFrame, parent: DataFrame, on: JoinKeys, predicate: Expression
) -> DataFrame:
    """Join child rows to their parents and return the joined rows where ``predicate`` is false.

    Rows without a parent pass.
    """
    return check_rule(lookup(child, parent, on, "inner"), predicate)


def check_stored_total(
    parent: DataFrame, child: DataFrame, on: JoinKeys, stored_column: str, total: Column
) -> DataFrame:
    """Return parents whose ``stored_column`` differs from their children's aggregate ``total``.

    Adds ``derived``, ``difference`` (stored minus derived) and ``n_children``. Rows with a null
    difference pass.
    """
    totals_df = with_child_totals(
        parent, child, on, derived=total, n_children=F.count("*")
    )
    diff_df = totals_df.withColumn("difference", col(stored_column) - col("derived"))
    return diff_df.where("difference <> 0")


def check_functional_dependency(
    df: DataFrame, determinant: Names, dependent: str
) -> DataFrame:
    """Return each ``determinant`` value that maps to more than one ``dependent`` value.

    Adds ``n_rows``, ``n_values``, ``usual_value`` (the mode, or the lowest if tied) and
    ``n_deviating`` (rows with any other value). Rows with a null in any checked column are skipped.
    """
    determinant = as_names(determinant)
    value_counts = (
        df.where(filled([*determinant, dependent]))
        .groupBy(*determinant, col(dependent).alias("_value"))
        .agg(F.count("*").alias("_n"))
    )
    return (
        value_counts.groupBy(*value_counts.columns[: len(determinant)])
        .agg(
            F.sum("_n").alias("n_rows"),
            F.count("*").alias("n_values"),
            min_by("_value", struct(-col("_n"), "_value")).alias("usual_value"),
            (F.sum("_n") - F.max("_n")).alias("n_deviating"),
        )
        .where("n_values > 1")
    )


def check_sequence(
    df: DataFrame, group_columns: Names, sequence_column: str
) -> DataFrame:
    """Find gaps in the integer ``sequence_column`` between each group's minimum and maximum.

    Returns ``group_columns``, ``first_missing``, ``last_missing`` and ``n_missing``. Rows with a
    null are skipped. Duplicate numbers are ignored; use ``check_unique`` to detect them.
    """
    columns = [*as_names(group_columns), sequence_column]
    distinct_df = df.where(filled(columns)).select(*columns).distinct()
    with_next = OrderedGroups.of(
        distinct_df, group_columns, [sequence_column]
    ).annotate(following={"_next": col(sequence_column)})
    current_value = col(sequence_column)
    next_value = col("_next")
    return (
        with_next.where(next_value - 1 > current_value)
        .rows()
        .select(
            *as_names(group_columns),
            (current_value + 1).alias("first_missing"),
            (next_value - 1).alias("last_missing"),
            (next_value - 1 - current_value).alias("n_missing"),
        )
    )
