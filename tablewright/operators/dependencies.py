"""Discover inclusion dependencies and functional dependencies between columns."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, get, least, lit

from tablewright.functions.columns import Names, as_names
from tablewright.operators.bags import count_rows_by_key, literal_rows


def discover_foreign_keys(
    tables: Mapping[str, DataFrame], columns: Sequence[str], min_percent: int = 95
) -> DataFrame:
    """Measure value containment between all pairs of ``columns``, given as ``table.column``.

    Returns, per ordered pair, ``child_column``, ``parent_column``, ``n_values`` (the child's
    distinct count), ``n_contained``, ``parent_unique`` and ``is_candidate`` (the parent contains at
    least ``min_percent`` of the child's values).

    All pairs are computed from a single shuffle of the values: each value is reduced to the set of
    columns that contain it, and only the number of values per set is kept.
    """
    indices = range(len(columns))
    sources = [
        (tables[table], column)
        for table, column in (name.split(".", 1) for name in columns)
    ]
    # Per column: 0 if the value is absent, 1 if it occurs once, 2 if it is duplicated.
    occurrences = array(*(least(f"n_{i}", lit(2)) for i in indices)).alias("held")
    pattern_counts = (
        count_rows_by_key(sources)
        .where("complete")
        .groupBy(occurrences)
        .agg(count("*").alias("n"))
    )
    # An all-zero placeholder row ensures every pair appears even if there are no values.
    zero_row = [0] * len(columns), 0
    placeholder = literal_rows(
        pattern_counts.sparkSession, "held array<int>, n int", [zero_row]
    )
    pairs = ", ".join(map(str, itertools.permutations(indices, 2)))
    pair_stats = (
        pattern_counts.unionByName(placeholder)
        .selectExpr("*", f"inline(array({pairs})) AS (child, parent)")
        .groupBy("child", "parent")
        .agg(
            expr("sum(if(held[child] > 0, n, 0)) AS n_values"),
            expr("sum(if(held[child] > 0 AND held[parent] > 0, n, 0)) AS n_contained"),
            expr("every(held[parent] < 2) AS parent_unique"),
        )
    )
    column_names = lit(list(columns))
    n_values = F.col("n_values")
    n_contained = F.col("n_contained")
    return pair_stats.select(
        get(column_names, "child").alias("child_column"),
        get(column_names, "parent").alias("parent_column"),
        n_values,
        n_contained,
        "parent_unique",
        ((n_values > 0) & (100 * n_contained >= min_percent * n_values)).alias(
            "is_candidate"
        ),
    )


def discover_dependencies(df: DataFrame, columns: Names) -> DataFrame:
    """Measure approximate functional dependencies between all pairs of ``columns``.

    Returns, per ordered pair, ``determinant``, ``dependent``, ``n_rows`` (rows where both are
    non-null), ``n_values`` (distinct determinant values), ``n_ambiguous`` (determinant values with
    multiple dependent values) and ``n_deviating`` (the minimum number of rows that must change for
    the dependency to hold). Low cardinality and few deviating rows indicate columns that should be
    normalised into a separate table.
    """
    columns = as_names(columns)
    value_cols = [f"value_{i}" for i in range(len(columns))]
    pairs = list(itertools.permutations(range(len(columns)), 2))

    def mask_values_except(*index_cols: str) -> list[str]:
        """Build expressions that null out all value columns not indexed by ``index_cols``."""
        in_list = ", ".join(index_cols)
        return [
            f"if({i} IN ({in_list}), {col}, NULL) AS {col}"
            for i, col in enumerate(value_cols)
        ]

    # Count value combinations once per pair and reuse the counts for both directions.
    unordered_pairs = ", ".join(str(pair) for pair in pairs if pair[0] < pair[1])
    combination_counts = (
        df.select(*columns)
        .toDF(*value_cols)
        .selectExpr("*", f"inline(array({unordered_pairs})) AS (a, b)")
        .selectExpr("a", "b", *mask_values_except("a", "b"))
        .dropna(thresh=2, subset=value_cols)
        .groupBy("a", "b", *value_cols)
        .agg(count("*").alias("n"))
    )
    pair_stats = (
        combination_counts.selectExpr("*", "stack(2, a, b, b, a) AS (source, target)")
        .selectExpr("source", "target", *mask_values_except("source"), "n")
        .groupBy("source", "target", *value_cols)
        .agg(F.sum("n").alias("n_rows"), F.max("n").alias("n_usual"))
        .groupBy("source", "target")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("count(*) AS n_values"),
            expr("count_if(n_usual < n_rows) AS n_ambiguous"),
            expr("sum(n_rows - n_usual) AS n_deviating"),
        )
    )
    pair_names = literal_rows(
        df.sparkSession,
        "source int, target int, determinant string, dependent string",
        [
            (source, target, columns[source], columns[target])
            for source, target in pairs
        ],
    )
    return (
        pair_names.join(pair_stats, ["source", "target"], "left")
        .drop("source", "target")
        .fillna(0)
    )
