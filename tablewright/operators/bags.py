"""Bag (multiset) operations on DataFrames: union, difference and row expansion."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    from_json,
    inline,
    least,
    lit,
    sequence,
)
from pyspark.sql.types import ArrayType, StructType

from tablewright.functions.columns import Names, as_names, quoted

# Maximum number of rows that a single input row is exploded into within a task.
EXPLODE_CHUNK_SIZE = 1024


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), frames)


def literal_rows(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a metadata DataFrame (e.g. constraint or column names) without a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    parsed = from_json(lit(records), ArrayType(schema))
    return spark.range(1, numPartitions=1).select(inline(parsed))


def count_rows_by_key(
    sides: Sequence[tuple[DataFrame, Names]], weight: Column | None = None
) -> DataFrame:
    """Count rows per key for each side, using a single shuffle and no join.

    Each side is a ``(DataFrame, key columns)`` pair. Returns the key as ``key_0``, ``key_1``, ...,
    ``complete`` (no key column is null) and one count per side as ``n_0``, ``n_1``, ... Map-side
    partial aggregation prevents hot keys from causing skew. If ``weight`` is given, it is summed
    instead of counting rows.
    """
    key_columns = [f"key_{i}" for i in range(len(as_names(sides[0][1])))]
    count_template = (
        "count_if(side = {})" if weight is None else "sum(if(side = {}, weight, 0))"
    )
    tagged_df = union_all(
        df.select(*as_names(columns), lit(side), lit(weight)).toDF(
            *key_columns, "side", "weight"
        )
        for side, (df, columns) in enumerate(sides)
    )
    counts = [
        expr(count_template.format(side)).alias(f"n_{side}")
        for side in range(len(sides))
    ]
    not_null_sql = " AND ".join(f"{name} IS NOT NULL" for name in key_columns)
    return (
        tagged_df.groupBy(*key_columns)
        .agg(*counts)
        .withColumn("complete", expr(not_null_sql))
    )


def explode_range(
    df: DataFrame, first: Column, last: Column, output_column: str
) -> DataFrame:
    """Explode each row over the inclusive range ``first`` to ``last``, stored in ``output_column``.

    Long ranges are split into chunks and repartitioned before being exploded to avoid skew.
    """
    ranges = df.withColumns({"_first": first.cast("long"), "_last": last.cast("long")})
    length = col("_last") - col("_first") + 1
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = (
        ranges.where(length > EXPLODE_CHUNK_SIZE)
        .withColumn(
            "_first", explode(sequence("_first", "_last", lit(EXPLODE_CHUNK_SIZE)))
        )
        .withColumn("_last", least("_last", col("_first") + EXPLODE_CHUNK_SIZE - 1))
        .repartition(n_partitions, "_first")
    )
    all_chunks = ranges.where(length.between(1, EXPLODE_CHUNK_SIZE)).unionByName(chunks)
    return all_chunks.withColumn(
        output_column, explode(sequence("_first", "_last"))
    ).drop("_first", "_last")


def except_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compute SQL ``EXCEPT ALL``: each row in ``right`` removes one matching row from ``left``.

    Unlike ``DataFrame.exceptAll``, which generates all remaining duplicates of a row in one task,
    this distributes them across tasks.
    """
    columns = [quoted(name) for name in left.columns]
    signed_df = left.withColumn("_copies", lit(1)).unionByName(
        right.withColumn("_copies", lit(-1))
    )
    net_counts = signed_df.groupBy(*columns).agg(F.sum("_copies").alias("_copies"))
    return explode_range(net_counts, lit(1), col("_copies"), "_copy").select(*columns)
