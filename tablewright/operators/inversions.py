"""Check that two columns are monotonically related by counting inversions.

The number of inverted pairs can be quadratic, so they are counted without being enumerated. The
distinct points are ranked by each column, and a pair is inverted exactly when the two rankings
disagree on its order. Each ranking is split into slices that fit in a task. Pairs that share a
slice of the first ranking, or else of the second, are counted by sorting that slice. Any other pair
is inverted exactly when its two cells in the grid of slices are, which reduces to the same problem
on far fewer points.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tablewright.functions.columns import Names, as_names, filled
from tablewright.operators.joins import lookup
from tablewright.operators.ordering import number_rows
from tablewright.sources.scratch import materialize_with_metrics
from tablewright.sources.shipping import distribute_package

# Points are divided evenly across slices, subject to these size bounds.
MIN_SLICE_POINTS = 1024
MAX_SLICE_POINTS = 2**20


def check_order(
    df: DataFrame, leading: str, following: str, within: Names = ()
) -> DataFrame:
    """Return rows violating the rule that ``following`` never decreases as ``leading`` increases.

    Two rows in the same ``within`` group form an inversion if one is strictly lower in ``leading``
    and strictly higher in ``following``. Adds ``n_lower`` and ``n_higher``, the number of
    conflicting rows with a lower and a higher ``leading`` value. Duplicate rows are counted
    individually, and rows with a null in any of these columns are skipped.
    """
    distribute_package(df.sparkSession)
    columns = [*as_names(within), leading, following]
    aliases = [*(f"group_{i}" for i in range(len(columns) - 2)), "x", "y"]
    non_null_df = df.where(filled(columns))
    points = (
        non_null_df.select(*columns)
        .toDF(*aliases)
        .groupBy(*aliases)
        .count()
        .toDF(*aliases, "weight")
    )
    violations = _count_inversions(points, aliases[:-2]).where("n_lower + n_higher > 0")
    return lookup(non_null_df, violations, dict(zip(columns, aliases)), "inner")


def _count_inversions(points: DataFrame, group_columns: list[str]) -> DataFrame:
    """For each distinct point (``x``, ``y``), sum the ``weight`` of its inversions on each side."""
    # Sort by group first and break ties on the other column, so that neither cross-group pairs
    # nor ties count as inversions.
    ranked = number_rows(points, [*group_columns, "x", "y"], "a")
    ranked = number_rows(ranked, [*group_columns, "y", "x"], "b")
    slice_size = _points_per_slice(ranked)
    sliced = ranked.selectExpr(
        "*", f"a DIV {slice_size} AS a_slice", f"b DIV {slice_size} AS b_slice"
    )

    cells = sliced.groupBy(col("a_slice").alias("x"), col("b_slice").alias("y"))
    cells, metrics = materialize_with_metrics(
        cells.agg(F.sum("weight").alias("weight")), n=count("*")
    )
    if metrics["n"] > slice_size:
        cell_inversions = _count_inversions(cells, [])
    else:
        single_slice = cells.selectExpr(
            "*", "0L AS n_lower", "0L AS n_higher", "true AS all"
        )
        cell_inversions = _add_inversions_within_slices(
            single_slice, "all", "x", "y"
        ).drop("weight", "all")

    inversions = lookup(
        sliced, cell_inversions, {"a_slice": "x", "b_slice": "y"}, "inner"
    )
    inversions = _add_inversions_within_slices(inversions, "a_slice", "a", "b")
    inversions = _add_inversions_within_slices(inversions, "b_slice", "a_slice", "b")
    return inversions.select(*group_columns, "x", "y", "n_lower", "n_higher")


def _points_per_slice(points: DataFrame) -> int:
    n_points = points.count()
    per_partition = (
        n_points // int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        + 1
    )
    # The square-root lower bound limits the grid to about a quarter as many cells as points.
    return max(
        min(per_partition, MAX_SLICE_POINTS),
        MIN_SLICE_POINTS,
        2 * math.isqrt(n_points) + 2,
    )


def _add_inversions_within_slices(
    points: DataFrame, slice_column: str, x: str, y: str
) -> DataFrame:
    def count_slice_inversions(table: pa.Table) -> pa.Table:
        xs, ys, weights = (table[name].to_numpy() for name in (x, y, "weight"))
        for name, sign in [("n_lower", 1), ("n_higher", -1)]:
            total = table[name].to_numpy() + _weight_to_upper_left(
                sign * xs, sign * ys, weights
            )
            table = table.set_column(
                table.schema.get_field_index(name), name, pa.array(total)
            )
        return table

    return points.groupBy(slice_column).applyInArrow(
        count_slice_inversions, points.schema.toNullable()
    )


def _weight_to_upper_left(
    xs: np.ndarray, ys: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """For each point, return the total weight of points with a lower ``x`` and a higher ``y``.

    Points are sorted by ``x``, then radix-partitioned on the rank of ``y``, one bit at a time.
    Each pair is counted at the most significant bit where its ranks differ.
    """
    order, (unique_ys, ranks) = np.lexsort([ys, xs]), np.unique(ys, return_inverse=True)
    totals = np.zeros(len(xs), np.int64)
    for bit in reversed(range((len(unique_ys) - 1).bit_length())):
        higher_bits, is_set = np.divmod(ranks[order] >> bit, 2)
        prefix_weights = np.cumsum(weights[order] * is_set) - weights[order] * is_set
        is_bucket_start = np.diff(higher_bits, prepend=-1) != 0
        bucket_offsets = np.maximum.accumulate(prefix_weights * is_bucket_start)
        totals[order] += (prefix_weights - bucket_offsets) * (1 - is_set)
        order = np.concatenate([order[is_set == 0], order[is_set == 1]])
    return totals
