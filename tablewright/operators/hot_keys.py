"""Detect skewed (hot) join keys that have too many rows for one task.

Adaptive query execution detects skew by compressed partition size, so it misses large numbers of
identical rows. This module uses row counts instead, taken from a sample of only the key columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

# A key is hot if it has more rows than an average partition and at least this fraction of all rows.
MIN_HOT_SHARE = 0.001
MIN_SAMPLED_ROWS = 100
SAMPLED_BYTES = 256 * 2**20

# Input below this size is trivial to process, even in a single task.
NEGLIGIBLE_BYTES = 128 * 2**10

# Spark reports at least this many bytes for a source of unknown size.
UNKNOWN_BYTES = 2**62


def find_hot_values(
    rows: DataFrame, value: Column, n_tasks: int | None = None
) -> list[int]:
    """Return the hot values of an integer expression, at most ``1 / MIN_HOT_SHARE`` of them."""
    size_bytes = input_bytes(rows)
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top_k = min(max(n_partitions, n_tasks or 0), round(1 / MIN_HOT_SHARE))
    sample = rows.select(value.alias("value"))
    if SAMPLED_BYTES < size_bytes < UNKNOWN_BYTES:
        sample = sample.sample(SAMPLED_BYTES / size_bytes, seed=0)
    n_rows, top_values = sample.selectExpr(
        "count(*)", f"approx_top_k(value, {top_k}, {32 * top_k})"
    ).first()
    return [
        item
        for item, count in top_values
        if count >= max(n_rows / top_k, MIN_SAMPLED_ROWS)
    ]


def needs_shuffle(rows: DataFrame, other: DataFrame) -> bool:
    """Return whether a join with ``other`` may shuffle enough of ``rows`` for skew to matter."""
    query_execution = other._jdf.queryExecution()
    plan = query_execution.analyzed()
    while plan.nodeName() == "Project":
        plan = plan.child()
    if rows.isStreaming or plan.nodeName() == "ResolvedHint":
        return False
    broadcast_threshold = (
        query_execution.sparkSession()
        .sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if input_bytes(rows) <= max(broadcast_threshold, NEGLIGIBLE_BYTES):
        return False
    return (
        int(str(query_execution.optimizedPlan().stats().sizeInBytes()))
        > broadcast_threshold
    )


def input_bytes(df: DataFrame) -> int:
    """Return the planner's estimate of the total size of the sources that ``df`` reads."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    # Count each table once, even if the plan scans it multiple times.
    sizes = {
        source.semanticHash(): str(source.stats().sizeInBytes()) for source in sources
    }
    return sum(map(int, sizes.values()))
