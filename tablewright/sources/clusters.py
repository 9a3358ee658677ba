"""Snapshots clustered for data skipping, so a lookup on any clustering column skips most files.

Rows are range-partitioned into equal-sized tiles by the first column, each tile is split evenly by
the second, and so on (sort-tile-recursive packing; Leutenegger et al., 1997). Ranges within one
split overlap only at their boundaries. With ``d`` columns and ``n`` clusters, a typical point lookup
thus scans a fraction ``n ** (-1 / d)`` of the rows, however skewed or correlated the columns are.
Z-ordering gives no such bound. Boundaries are computed from a sample, so the table itself is
shuffled once and never globally sorted.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    get,
    lit,
    ntile,
    rand,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tablewright.functions.columns import Names, as_names, quoted
from tablewright.sources import files
from tablewright.sources.parquet import read_snapshot, save_table
from tablewright.sources.scratch import held, materialize, delete_materialized

CLUSTER_COLUMN = "cluster_no"

# With this many sampled rows, a cluster's size is typically within 5% of the average.
SAMPLES_PER_CLUSTER = 400

_RANGES_FILE = "_clusters/ranges.parquet"
_SCHEMA_FILE = "_clusters/schema.json"


@dataclass(frozen=True)
class ClusteredTable:
    """A table's ``rows`` with their ``cluster_no``, and per-cluster min/max column ``ranges``.

    A range is a struct of ``low`` and ``high``, which are null if the cluster has only nulls.
    """

    rows: DataFrame
    ranges: DataFrame

    def lookup(self, column: str, low: object, high: object = None) -> DataFrame:
        """Return rows where ``column`` equals ``low``, or is between ``low`` and ``high`` if given.

        Only the files of clusters whose range overlaps the requested values are read.
        """
        low, high = lit(low), lit(low if high is None else high)
        value = col(quoted(column))
        overlapping = self.ranges.where((value["low"] <= high) & (value["high"] >= low))
        cluster_ids = [
            row[CLUSTER_COLUMN] for row in overlapping.select(CLUSTER_COLUMN).collect()
        ]
        return self.rows.where(
            col(CLUSTER_COLUMN).isin(cluster_ids) & value.between(low, high)
        )


def save_clustered(
    df: DataFrame, path: str, columns: Names, n_clusters: int
) -> ClusteredTable:
    """Write ``df`` as a new snapshot of at most ``n_clusters`` clusters, one directory each.

    Clusters are roughly equal in size. To achieve this, rows sharing a frequent value (including
    null) and even duplicate rows may be split across clusters by a random tiebreaker that depends
    on row order. ``df`` should therefore be a stored table, so that task retries read it
    deterministically. Any reader can load the result as a plain table.
    """
    spark, columns = df.sparkSession, as_names(columns)
    if n_clusters < 1 or not columns or CLUSTER_COLUMN in df.columns:
        raise ValueError(
            f"clustering needs a cluster, a column, and a table without {CLUSTER_COLUMN}"
        )
    files.require_absent(spark, path)
    n_rows = df.count()
    fan_outs = _fan_outs(n_clusters, len(columns))
    # Break ties using the other columns, which keeps their ranges narrow too.
    sort_keys = [
        struct(*map(quoted, columns[level:] + columns[:level]), "_draw")
        for level in range(len(columns))
    ]
    rows = df.withColumns({CLUSTER_COLUMN: lit(0), "_draw": rand(seed=0)})
    fraction = min(SAMPLES_PER_CLUSTER * n_clusters / max(n_rows, 1), 1.0)
    sampled = rows.select(*map(quoted, columns), CLUSTER_COLUMN, "_draw").sample(
        fraction, seed=2**31
    )
    with held(sampled, spark) as sample:
        boundaries = materialize(_cuts(sample, sort_keys, fan_outs))

    for level, (sort_key, fan_out) in enumerate(zip(sort_keys, fan_outs)):
        # There are fewer boundaries than clusters, which limits the broadcast size.
        lower_bounds = sort_array(collect_list(f"start_{level}")).alias("_starts")
        bounds_by_parent = broadcast(
            boundaries.groupBy(CLUSTER_COLUMN).agg(lower_bounds)
        )
        tile = _bisect_right(col("_starts"), sort_key, fan_out)
        rows = rows.join(bounds_by_parent, CLUSTER_COLUMN, "left")
        rows = rows.withColumn(
            CLUSTER_COLUMN, col(CLUSTER_COLUMN) * fan_out + tile
        ).drop("_starts")
    clustered = (
        rows.select(*map(quoted, df.columns), CLUSTER_COLUMN)
        .hint("rebalance", CLUSTER_COLUMN)
        .sortWithinPartitions(CLUSTER_COLUMN, *map(quoted, columns))
    )
    saved = save_table(clustered, path, CLUSTER_COLUMN)
    delete_materialized(boundaries)

    range_aggs = (
        struct(
            F.min(quoted(name)).alias("low"), F.max(quoted(name)).alias("high")
        ).alias(name)
        for name in columns
    )
    ranges = save_table(
        saved.groupBy(CLUSTER_COLUMN).agg(*range_aggs), f"{path}/{_RANGES_FILE}"
    )
    files.write_text(spark, f"{path}/{_SCHEMA_FILE}", saved.schema.json())
    return ClusteredTable(saved, ranges)


def read_clustered(spark: SparkSession, path: str) -> ClusteredTable:
    """Read a ``save_clustered`` snapshot, raising ``FileNotFoundError`` if it is incomplete."""
    schema = StructType.fromJson(
        json.loads(files.read_text(spark, f"{path}/{_SCHEMA_FILE}"))
    )
    ranges = spark.read.parquet(f"{path}/{_RANGES_FILE}")
    return ClusteredTable(read_snapshot(spark, path, schema), ranges)


def _fan_outs(n_clusters: int, n_columns: int) -> list[int]:
    """Return roughly equal tile counts per column whose product is at most ``n_clusters``."""
    fan_outs = []
    for remaining_columns in range(n_columns, 0, -1):
        fan_outs.append(int(n_clusters ** (1 / remaining_columns) + 1e-9))
        n_clusters //= fan_outs[-1]
    return fan_outs


def _cuts(sample: DataFrame, sort_keys: list[Column], fan_outs: list[int]) -> DataFrame:
    """Compute the split boundaries within each parent tile at every level.

    ``start_<level>`` holds the lower bound of each child tile except the first.
    """
    boundaries = sample.select(CLUSTER_COLUMN).limit(0)
    for level, (sort_key, fan_out) in enumerate(zip(sort_keys, fan_outs)):
        tile = (
            ntile(fan_out).over(Window.partitionBy(CLUSTER_COLUMN).orderBy(sort_key))
            - 1
        )
        sample = sample.withColumn("_part", tile)
        lower_bounds = sample.where("_part > 0").groupBy(CLUSTER_COLUMN, "_part")
        lower_bounds = lower_bounds.agg(F.min(sort_key).alias(f"start_{level}")).drop(
            "_part"
        )
        boundaries = boundaries.unionByName(lower_bounds, allowMissingColumns=True)
        sample = sample.withColumn(
            CLUSTER_COLUMN, col(CLUSTER_COLUMN) * fan_out + col("_part")
        )
    return boundaries


def _bisect_right(bounds: Column, value: Column, fan_out: int) -> Column:
    """Count the ``bounds`` that are at most ``value``, using binary search.

    ``bounds`` must be sorted and have fewer than ``fan_out`` elements.
    """
    strides = [2**power for power in reversed(range(fan_out.bit_length()))]

    def advance_index(index: Column, stride: Column) -> Column:
        return index + when(get(bounds, index + stride - 1) <= value, stride).otherwise(
            0
        )

    return aggregate(lit(strides), lit(0), advance_index)
