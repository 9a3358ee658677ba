"""Shuffle partition sizing based on data volume.

A session uses one shuffle partition count for tables of any size, and adaptive query execution
coalesces partitions by compressed size. Either way, the data a task sorts or aggregates grows with
the table. Spark preserves a partition count that is set explicitly on the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from tablewright.functions.columns import quoted
from tablewright.operators.hot_keys import UNKNOWN_BYTES, find_hot_values, input_bytes

# Target rows per task, or input file bytes per task when the row count is unknown.
TASK_ROWS = 500_000
TASK_BYTES = 8 * 2**20

# Input up to this size cannot overload a task, however Spark partitions it.
SMALL_INPUT_BYTES = 32 * 2**20


def tasks_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for ``n_rows`` rows, with at least one task per core."""
    return max(math.ceil(n_rows / TASK_ROWS), spark.sparkContext.defaultParallelism)


def tasks_for_input(*dfs: DataFrame) -> int | None:
    """Return the task count for the total input size, or ``None`` if it is small or unknown."""
    n_bytes = sum(UNKNOWN_BYTES if df.isStreaming else input_bytes(df) for df in dfs)
    if not SMALL_INPUT_BYTES < n_bytes < UNKNOWN_BYTES:
        return None
    return max(
        math.ceil(n_bytes / TASK_BYTES),
        dfs[0].sparkSession.sparkContext.defaultParallelism,
    )


def count_row_occurrences(rows: DataFrame, name: str, n_tasks: int | None) -> DataFrame:
    """Return each distinct row with its count in column ``name``, using ``n_tasks`` tasks.

    Only hot rows are aggregated map-side, so the map tasks also hold few groups.
    """
    columns = list(map(quoted, rows.columns))
    counts = rows.withColumn(name, lit(1))
    if n_tasks:
        if hot_hashes := find_hot_values(rows, xxhash64(*columns), n_tasks):
            is_hot = xxhash64(*columns).isin(hot_hashes)
            counts = counts.where(~is_hot).union(
                count_row_occurrences(rows.where(is_hot), name, None)
            )
        counts = counts.repartition(n_tasks, *columns)
    return counts.groupBy(*columns).agg(F.sum(name).alias(name))
