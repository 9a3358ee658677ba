"""Supervised record linkage: learn from labelled pairs whether two rows are the same entity.

Each pair is reduced to a pattern of agreement levels, one per comparison, as in the Fellegi-Sunter
model. Spark counts the labelled pairs per pattern. The number of patterns is bounded by the
comparisons rather than the data size, so a logistic regression on those counts is cheap, uses
every labelled pair, and produces bit-identical weights regardless of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_size,
    col,
    count,
    count_if,
    exp,
    explode,
    get,
    greatest,
    least,
    levenshtein,
    lit,
    struct,
    when,
)

from tablewright.operators.joins import lookup, semi_join
from tablewright.sources.scratch import materialize

MAX_PATTERNS = 1_000_000


@dataclass(frozen=True)
class Comparison:
    """A comparison of one attribute between two records.

    ``value`` is evaluated on each record. ``level`` maps two values to an agreement level from 1
    to ``n_levels`` and must be symmetric. Level 0 is reserved for a null on either side.
    """

    value: Column
    level: Callable[[Column, Column], Column]
    n_levels: int


def exact_match_comparison(value: Column) -> Comparison:
    """Compare by equality: level 1 if the values are equal, otherwise 2."""
    return Comparison(value, lambda left, right: when(left == right, 1).otherwise(2), 2)


def edit_distance_comparison(text: Column, max_edits: int = 2) -> Comparison:
    """Compare by Levenshtein distance: level 1 if equal, 2 if within ``max_edits``, otherwise 3."""

    def compute_level(left: Column, right: Column) -> Column:
        # With a threshold, levenshtein runs in linear time and returns -1 if it is exceeded.
        distance = levenshtein(least(left, right), greatest(left, right), max_edits)
        return when(left == right, 1).when(distance >= 0, 2).otherwise(3)

    return Comparison(text, compute_level, 3)


def set_overlap_comparison(items: Column) -> Comparison:
    """Compare by how much of the smaller set overlaps: all (1), over half (2), some (3), none (4)."""

    def compute_level(left: Column, right: Column) -> Column:
        overlap_size = array_size(array_intersect(left, right))
        min_size = least(array_size(left), array_size(right))
        high_overlap_level = when(overlap_size == min_size, 1).when(
            2 * overlap_size > min_size, 2
        )
        return high_overlap_level.when(overlap_size > 0, 3).otherwise(4)

    return Comparison(
        when(array_size(items) > 0, array_distinct(items)), compute_level, 4
    )


def compare_pairs(
    pairs: DataFrame,
    pair_key_columns: tuple[str, str],
    records: DataFrame,
    key: str,
    comparisons: Mapping[str, Comparison],
) -> DataFrame:
    """Add a ``levels`` array to ``pairs``, with one agreement level per comparison.

    Both ``pair_key_columns`` reference the unique ``key`` of ``records``. Pairs with an unmatched
    key are dropped. Results are materialized so that each record is prepared once and each pair is
    compared once for both fitting and scoring.
    """
    referenced_keys = pairs.select(explode(array(*pair_key_columns)).alias(key))
    values = struct(
        *(comparison.value.alias(name) for name, comparison in comparisons.items())
    )
    record_values = materialize(
        semi_join(records, referenced_keys, key).select(key, values.alias("values"))
    )
    for key_column, alias in zip(pair_key_columns, ["_left", "_right"]):
        pairs = lookup(
            pairs,
            record_values.withColumnRenamed("values", alias),
            {key_column: key},
            "inner",
        )

    def compute_level(name: str) -> Column:
        left = col("_left")[name]
        right = col("_right")[name]
        agreement_level = comparisons[name].level(left, right)
        return when(left.isNull() | right.isNull(), 0).otherwise(agreement_level)

    compared_pairs = pairs.withColumn("levels", array(*map(compute_level, comparisons)))
    return materialize(compared_pairs.drop("_left", "_right"))


@dataclass(frozen=True)
class PairMatcher:
    """A logistic regression classifier for record pairs.

    The log odds of a match are ``intercept`` plus ``weights[name][level]`` for each comparison.
    """

    intercept: float
    weights: Mapping[str, Sequence[float]]

    @classmethod
    def fit(
        cls,
        compared_pairs: DataFrame,
        label: str,
        comparisons: Mapping[str, Comparison],
        penalty: float = 1.0,
    ) -> PairMatcher:
        """Train on ``compare_pairs`` output, skipping rows where the boolean ``label`` is null."""
        level_counts = [comparison.n_levels + 1 for comparison in comparisons.values()]
        if math.prod(level_counts) > MAX_PATTERNS:
            raise ValueError(f"the comparisons allow more than {MAX_PATTERNS} patterns")
        patterns = sorted(
            compared_pairs.where(col(label).isNotNull())
            .groupBy("levels")
            .agg(count("*").alias("pairs"), count_if(label).alias("matches"))
            .collect()
        )
        offsets = np.cumsum([1, *level_counts])
        design_matrix = np.zeros((len(patterns), offsets[-1]))
        for row, pattern in zip(design_matrix, patterns):
            row[[0, *(offsets[:-1] + pattern.levels)]] = 1
        pair_counts = np.array([pattern.pairs for pattern in patterns])
        match_counts = np.array([pattern.matches for pattern in patterns])
        intercept, *weights = np.split(
            _fit_logistic_regression(design_matrix, pair_counts, match_counts, penalty),
            offsets[:-1],
        )
        return cls(
            intercept.item(),
            {name: w.tolist() for name, w in zip(comparisons, weights)},
        )

    def score(self) -> Column:
        """Return the match probability as an expression over ``compare_pairs`` output."""
        log_odds = lit(self.intercept)
        for index, weights in enumerate(self.weights.values()):
            log_odds += get(lit(list(weights)), get("levels", index))
        return 1 / (1 + exp(-log_odds))


def _fit_logistic_regression(
    design_matrix: np.ndarray, trials: np.ndarray, successes: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an L2-regularized binomial regression using Newton's method with step halving."""

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = design_matrix @ weights
        neg_log_likelihood = trials @ np.logaddexp(0, log_odds) - successes @ log_odds
        return neg_log_likelihood + penalty * weights @ weights / 2

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(100):
        p = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        gradient = design_matrix.T @ (trials * p - successes) + penalty * weights
        hessian = (
            design_matrix.T * (trials * p * (1 - p))
        ) @ design_matrix + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights
