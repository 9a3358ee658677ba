"""Helpers for DataFrames of embedding vectors and for processing their batches as matrices."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, array_max, array_min, col
from pyspark.sql.types import FloatType

from tablewright.functions.columns import quoted


def filter_finite_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for non-empty vectors whose components are all finite.

    Single-precision vectors keep their type. All other types are cast to double.
    """
    df = vectors.select(
        col(quoted(id_column)).cast("long").alias("vec_id"),
        col(quoted(vector_column)).alias("vector"),
    )
    if component_type(df) != np.float32:
        df = df.withColumn("vector", col("vector").cast("array<double>"))
    is_bounded = (array_min("vector") > -math.inf) & (array_max("vector") < math.inf)
    # Arrays with null elements are also dropped: array_contains returns null instead of false.
    return df.where(is_bounded & ~array_contains("vector", math.nan))


def component_type(df: DataFrame) -> np.dtype:
    """Return the element dtype that ``filter_finite_vectors`` produces for ``vector``."""
    is_float32 = df.schema["vector"].dataType.elementType == FloatType()
    return np.dtype(np.float32 if is_float32 else np.float64)


def as_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(-1, width)


def rescale_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 rows rescaled to avoid overflow and underflow when squared, and their norms.

    The scale factors are powers of two, so cosine similarities are preserved exactly.
    """
    matrix = matrix.astype(np.float64)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    matrix = np.ldexp(matrix, -exponents)
    return matrix, np.sqrt(row_dot_products(matrix, matrix))


def row_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products. Equal pairs give identical results at any row position."""
    return np.einsum("ij,ij->i", left, right)
