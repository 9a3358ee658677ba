"""Cheap approximate checks to run before the exact ones.

Columns are named ``table.column``. The estimates scan each table once and shuffle only fixed-size
sketches, never the raw values.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tablewright.functions.columns import filled, explode_records
from tablewright.operators.bags import union_all
from tablewright.operators.joins import JoinKeys, key_pairs

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14

# The Bloom filter is a table of 512-bit blocks. At 24 keys per block, the false positive rate is
# about 1 in 6,000.
BLOOM_WORDS = 8
BLOOM_KEYS_PER_BLOCK = 24


def distinct_estimate(value: Column) -> Column:
    """Return an aggregate expression that estimates the number of distinct non-null values."""
    # Hashing supports any data type and keeps the sketch from ignoring empty strings.
    hashed = when(value.isNotNull(), xxhash64(value))
    return hll_sketch_estimate(hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS))


def estimate_distinct(
    tables: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Estimate the distinct count of each column.

    Returns ``column_name``, the exact non-null count ``n_filled`` and ``est_distinct``.
    """
    return _sketch(tables, columns, distinct_estimate).selectExpr(
        "column_name", "n_filled", "least(sketch, n_filled) AS est_distinct"
    )


def estimate_quantiles(
    tables: Mapping[str, DataFrame],
    columns: Sequence[str],
    percents: Sequence[int],
    rank_error: float = 0.0001,
) -> DataFrame:
    """Return ``column_name``, ``pct``, the exact ``n_values`` and ``estimate`` per percentile.

    An estimate is a value of the column whose rank is off by at most ``rank_error`` times the
    number of values. A column with no non-null values produces no rows.
    """
    quantiles = [percent / 100 for percent in percents]
    sketches = _sketch(
        tables,
        columns,
        lambda value: percentile_approx(value, quantiles, round(1 / rank_error)),
    )
    return sketches.select(
        "*", posexplode("sketch").alias("position", "estimate")
    ).select(
        "column_name",
        get(lit(list(percents)), "position").alias("pct"),
        col("n_filled").alias("n_values"),
        "estimate",
    )


def find_hot_keys(
    tables: Mapping[str, DataFrame], columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Find the values that account for at least ``share`` of a column's non-null rows.

    Returns ``column_name``, ``key_value``, the exact ``n_filled`` and ``est_rows``. All such values
    are found, and none below half the threshold: a frequent-items sketch with *m* counters is off
    by at most 3.5 / *m* of the rows, which is kept under a quarter of the threshold.
    """
    n_counters = math.ceil(16 / share)
    n_candidates = math.ceil(2 / share)

    def estimate_top_k(name: str) -> DataFrame:
        table, column = name.split(".", 1)
        values = (
            tables[table].select(col(column).alias("value")).where("value IS NOT NULL")
        )
        top_k = values.selectExpr(
            "count(*) AS n_filled",
            f"approx_top_k(value, {n_candidates}, {n_counters}) AS top",
        )
        return top_k.select(
            lit(name).alias("column_name"),
            "n_filled",
            inline("top").alias("key_value", "est_rows"),
        )

    return (
        union_all(map(estimate_top_k, columns))
        .where(col("est_rows") >= 0.75 * share * col("n_filled"))
        .select("column_name", "key_value", "n_filled", "est_rows")
    )


def screen_orphans(child: DataFrame, parent: DataFrame, on: JoinKeys) -> DataFrame:
    """Find nearly all orphaned child keys, each with its exact row count ``n_rows``.

    The parent keys are stored in a Bloom filter of three bytes per key, kept as a table of blocks.
    Child rows are counted per key, and each key is tested against its block. A rare false positive
    can hide an orphan, but a valid key is never reported.
    """
    join_keys = key_pairs(on)
    key_cols = [f"key_{i}" for i in range(len(join_keys))]
    child, parent = child.select(*join_keys), parent.select(*join_keys.values())
    output_cols = [*child.columns, "n_rows"]
    n_blocks = parent.count() // BLOOM_KEYS_PER_BLOCK + 1
    child, parent = (
        df.toDF(*key_cols).where(filled(key_cols)) for df in (child, parent)
    )

    # Cast to a common type so that equal keys have equal hashes.
    common_schema = child.unionByName(parent).schema
    cast_keys = [col(field.name).cast(field.dataType) for field in common_schema]
    hash_cols = {
        "block": pmod(xxhash64(*cast_keys), n_blocks),
        "bits": xxhash64(lit(1), *cast_keys),
    }
    masks = [
        f"shiftleft(1L, int(shiftright(bits, {6 * i}) & 63))"
        for i in range(BLOOM_WORDS)
    ]
    bloom = (
        parent.withColumns(hash_cols)
        .groupBy("block")
        .agg(*(expr(f"bit_or({mask}) AS word_{i}") for i, mask in enumerate(masks)))
    )
    is_absent = " OR ".join(
        f"coalesce(word_{i}, 0) & {mask} = 0" for i, mask in enumerate(masks)
    )
    probes = child.groupBy(*key_cols).count().withColumns(hash_cols)
    return (
        probes.join(bloom, "block", "left")
        .where(is_absent)
        .select(*key_cols, "count")
        .toDF(*output_cols)
    )


def _sketch(
    tables: Mapping[str, DataFrame],
    columns: Sequence[str],
    sketch_fn: Callable[[Column], Column],
) -> DataFrame:
    """Return ``column_name``, ``n_filled`` and ``sketch`` per column, scanning each table once."""
    columns_by_table = defaultdict(list)
    for name in columns:
        table, column = name.split(".", 1)
        columns_by_table[table].append(column)

    def sketch_table(table: str) -> DataFrame:
        aggregates = tables[table].agg(
            *(
                struct(
                    count(column).alias("n"), sketch_fn(col(column)).alias("sketch")
                ).alias(f"column_{i}")
                for i, column in enumerate(columns_by_table[table])
            )
        )
        return aggregates.select(
            explode_records(
                {
                    "column_name": f"{table}.{column}",
                    "n_filled": col(f"column_{i}.n"),
                    "sketch": col(f"column_{i}.sketch"),
                }
                for i, column in enumerate(columns_by_table[table])
            )
        )

    return union_all(map(sketch_table, columns_by_table))
