"""Discover the candidate keys of a table."""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    expr,
    isnull,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tablewright.functions.columns import Names, as_names
from tablewright.operators.bags import literal_rows
from tablewright.operators.hot_keys import MIN_HOT_SHARE
from tablewright.operators.sizing import tasks_for_rows
from tablewright.sources.scratch import materialize_with_metrics

# Values with at most this many rows fit easily in one task, regardless of their share of the table.
MAX_ORDINARY_ROWS = 10_000


def discover_keys(
    df: DataFrame, columns: Names, max_width: int | None = None
) -> DataFrame:
    """Test every combination of up to ``max_width`` of ``columns`` as a primary key.

    Returns ``column_set`` (sorted and comma-separated), ``n_null_rows``, ``n_repeated`` (the number
    of duplicated non-null keys), ``is_key`` and ``is_minimal`` (a key with no proper subset that is
    also a key).

    The table is scanned twice. The first scan finds the row count and hot values, which only affect
    performance. The second replicates each row once per non-hot value and partitions by that value,
    so each combination is counted in the partition of its first non-hot value. Combinations of only
    hot values use two-stage aggregation. The task count scales with the table to bound task size.
    """
    names_by_alias = {
        f"value_{i}": name for i, name in enumerate(sorted(as_names(columns)))
    }
    rows = df.select(*names_by_alias.values()).toDF(*names_by_alias)
    subsets = [
        subset
        for width in range(1, (max_width or len(names_by_alias)) + 1)
        for subset in itertools.combinations(names_by_alias, width)
    ]
    # Encode each column subset as a bitmask.
    masks = {
        subset: sum(1 << rows.columns.index(name) for name in subset)
        for subset in subsets
    }
    subsets_df = literal_rows(
        df.sparkSession,
        "mask bigint, column_set string",
        [
            (mask, ",".join(map(names_by_alias.get, subset)))
            for subset, mask in masks.items()
        ],
    )
    null_counts, duplicate_counts = _count_key_violations(rows, list(masks.values()))
    results_df = (
        subsets_df.unionByName(null_counts, allowMissingColumns=True)
        .unionByName(duplicate_counts, allowMissingColumns=True)
        .groupBy("mask")
        .agg(
            F.max("column_set").alias("column_set"),
            expr("zeroifnull(sum(n_null_rows)) AS n_null_rows"),
            expr("zeroifnull(sum(n_repeated)) AS n_repeated"),
        )
        .withColumn("is_key", expr("n_null_rows = 0 AND n_repeated = 0"))
        # The unpartitioned window is safe because there is only one row per subset.
        .withColumn("keys", expr("collect_list(if(is_key, mask, NULL)) OVER ()"))
    )
    is_minimal = (
        "is_key AND NOT exists(keys, part -> part <> mask AND part & mask = part)"
    )
    return results_df.withColumn("is_minimal", expr(is_minimal)).drop("mask", "keys")


def _null_mask(columns: Sequence[str]) -> str:
    return " + ".join(
        f"if({name} IS NULL, {1 << i}L, 0)" for i, name in enumerate(columns)
    )


def _mask_array_sql(masks: Iterable[int]) -> str:
    return f"array({', '.join(f'{mask}L' for mask in masks)})"


def _mask_columns(columns: Sequence[str]) -> list[Column]:
    """Return expressions that null out each column whose bit is not set in the ``mask`` column."""
    return [
        expr(f"if(mask & {1 << i}L = 0, NULL, {name}) AS {name}")
        for i, name in enumerate(columns)
    ]


def _column_hash_sql(columns: Sequence[str], bit: str) -> str:
    """Build SQL that hashes the column selected by ``bit``, or yields null if ``bit`` is 0."""
    branches = " ".join(
        f"WHEN {1 << i}L THEN xxhash64({i}, {c})" for i, c in enumerate(columns)
    )
    return f"CASE {bit} {branches} END"


def _count_key_violations(rows: DataFrame, masks: Sequence[int]) -> list[DataFrame]:
    """Return DataFrames of partial ``n_null_rows`` and ``n_repeated`` counts to sum by ``mask``."""
    spark, columns = rows.sparkSession, rows.columns
    n_rows, hot_hashes = _count_rows_and_find_hot_values(rows)
    counts = _count_per_route(
        _partition_by_value(rows, n_rows, hot_hashes), columns, masks, list(hot_hashes)
    )
    # Only partial counts keep their values, which are needed for the final aggregation.
    counts = counts.where("is_part OR n > 1").selectExpr(
        "is_part",
        "mask",
        "nulls",
        *(f"if(is_part, {c}, NULL) AS {c}" for c in ["n", *columns]),
    )
    counts, metrics = materialize_with_metrics(counts, parts=count_if("is_part"))
    merged_counts = (
        counts.where("is_part AND mask > 0")
        .repartition(tasks_for_rows(spark, metrics["parts"]), "mask", *columns)
        .groupBy("mask", *columns)
        .agg(F.sum("n").alias("n"))
    )
    non_hot_duplicates = counts.where("NOT is_part").select("mask")
    duplicates = non_hot_duplicates.union(merged_counts.where("n > 1").select("mask"))
    explode_masks_sql = f"explode({_mask_array_sql(masks)}) AS mask"
    null_counts = counts.where("mask = 0").selectExpr(
        "nulls", "n AS n_null_rows", explode_masks_sql
    )
    return [
        null_counts.where("mask & nulls <> 0").drop("nulls"),
        duplicates.withColumn("n_repeated", lit(1)),
    ]


def _count_rows_and_find_hot_values(
    rows: DataFrame,
) -> tuple[int, dict[int, list[int]]]:
    """Return the row count and the hot value hashes by column bit, highest cardinality first."""
    top_k = round(1 / MIN_HOT_SHARE)
    sketch_template = "struct(approx_count_distinct({0}) AS n_values, approx_top_k({0}, {1}, {2}) AS top)"
    n_rows, *sketches = rows.selectExpr(
        "count(*)",
        *(
            sketch_template.format(f"xxhash64({name})", top_k, 4 * top_k)
            for name in rows.columns
        ),
    ).first()
    threshold = max(n_rows * MIN_HOT_SHARE, MAX_ORDINARY_ROWS)
    ranked = sorted(enumerate(sketches), key=lambda item: -item[1].n_values)
    return n_rows, {
        1 << i: [value for value, n in sketch.top if n > threshold]
        for i, sketch in ranked
    }


def _partition_by_value(
    rows: DataFrame, n_rows: int, hot_hashes: Mapping[int, list[int]]
) -> DataFrame:
    """Replicate each row per non-null, non-hot value and partition by its hash, ``route``.

    Duplicate rows are pre-aggregated into the count ``n``. ``lead`` is the column bit of the value,
    and earlier non-hot values are set to null. An extra copy with ``lead`` 0 holds the row's hot
    values and its ``nulls`` bitmask, and is assigned to an arbitrary partition.
    """
    spark = rows.sparkSession
    columns = rows.columns
    order = [*hot_hashes, 0]
    n_tasks = tasks_for_rows(spark, n_rows * len(order))
    non_hot_mask = sum(
        when(isnull(name) | xxhash64(name).isin(hot_hashes[1 << i]), 0).otherwise(
            1 << i
        )
        for i, name in enumerate(columns)
    )
    leads_sql = ", ".join(
        f"struct({bit}L, {sum(order[:i])}L)" for i, bit in enumerate(order)
    )
    fallback_route_sql = f"pmod(xxhash64({', '.join(columns)}), {8 * n_tasks})"
    return (
        # Salt the key with the source partition ID so duplicate rows do not all land in one task.
        rows.withColumn("source", spark_partition_id())
        .repartition(tasks_for_rows(spark, n_rows), "source", *columns)
        .groupBy("source", *columns)
        .agg(count("*").alias("n"))
        .withColumn("ordinary", non_hot_mask)
        .selectExpr("*", f"inline(array({leads_sql})) AS (lead, earlier)")
        .where("lead & ordinary = lead")
        .withColumn("mask", expr("~(earlier & ordinary)"))
        .select(
            expr(
                f"coalesce({_column_hash_sql(columns, 'lead')}, {fallback_route_sql}) AS route"
            ),
            expr(f"if(lead = 0, {_null_mask(columns)}, 0) AS nulls"),
            "lead",
            "n",
            *_mask_columns(columns),
        )
        .repartition(n_tasks, "route")
    )


def _count_per_route(
    partitioned_df: DataFrame,
    columns: Sequence[str],
    masks: Sequence[int],
    order: Sequence[int],
) -> DataFrame:
    """Count rows (``n``) per route for each potential duplicate key and null pattern (mask 0).

    No shuffle is needed. A row can only be a duplicate on a combination if it is a duplicate on the
    lead column and its ``partner``, the remaining column with the highest cardinality. Checking
    that pair first prunes most rows before the wider combinations are counted.
    """
    masks_by_pair = defaultdict(list)
    for lead, mask in itertools.product([0, *order], [0, *masks]):
        if mask & lead == lead:
            masks_by_pair[
                lead, next((bit for bit in order if bit & mask & ~lead), 0)
            ].append(mask)
    branches = " ".join(
        f"WHEN lead = {lead} AND partner = {partner} THEN {_mask_array_sql(pair_masks)}"
        for (lead, partner), pair_masks in masks_by_pair.items()
    )
    null_mask_sql = _null_mask(columns)
    return (
        partitioned_df.withColumn(
            "partner", expr(f"explode({_mask_array_sql([0, *order])})")
        )
        .where(f"partner & (lead | ({null_mask_sql})) = 0")
        .withColumn(
            "pair", expr(f"xxhash64(route, {_column_hash_sql(columns, 'partner')})")
        )
        .withColumn("n_pair", expr("sum(n) OVER (PARTITION BY pair, route)"))
        .where("lead = 0 OR n_pair > 1")
        .withColumn("mask", expr(f"explode(CASE {branches} END)"))
        .where(f"mask & ({null_mask_sql}) = 0")
        .groupBy(
            "route",
            expr("lead = 0 AS is_part"),
            "mask",
            "nulls",
            *_mask_columns(columns),
        )
        .agg(F.sum("n").alias("n"))
    )
