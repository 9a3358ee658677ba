"""Enforce multiple unique keys at once, dropping as few rows as their ranking allows.

The result is equivalent to inserting rows in rank order and rejecting any that conflict with a row
already kept. Each iteration keeps all rows that rank first for every one of their key values and
drops the rows that conflict with them, which frees other values for the next iteration. Rows that
share a value are never joined pairwise, so any number of rows can share one.

Convergence is slow on long chains where each row depends on the previous one. If an iteration fails
to halve the unresolved rows, they are partitioned by connected component and resolved sequentially
in rank order. Only a bounded prefix of each component is processed, which is safe because a row
never depends on later rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from tablewright.functions.columns import Names, as_names, key_value, quoted
from tablewright.model import ModelError, Table, Unique
from tablewright.operators.duplicates import connected_components
from tablewright.operators.joins import lookup
from tablewright.operators.ordering import OrderedGroups
from tablewright.sources.scratch import (
    materialize,
    materialize_with_metrics,
    delete_materialized,
)
from tablewright.sources.shipping import distribute_package


@dataclass(frozen=True)
class ConflictResolution:
    """The ``kept`` rows, and the ``dropped`` rows with ``blocked_by`` and ``shared_keys``.

    ``blocked_by`` is the id of the first kept row that a dropped row conflicts with.
    ``shared_keys`` is a sorted, comma-separated list of the keys on which the two rows match.
    """

    kept: DataFrame
    dropped: DataFrame


def resolve_conflicts(
    df: DataFrame,
    table: Table,
    row_id: str,
    prefer: Names = (),
    *,
    group_rows: int = 1_000_000,
) -> ConflictResolution:
    """Enforce all unique constraints of ``table`` on ``df``.

    Rows are ranked by ``prefer``, ascending with nulls last, then by the unique ``row_id``. A row
    is kept if and only if no earlier kept row matches it on any key. Keys containing a null never
    match. A task processes at most ``group_rows`` rows per connected component in each iteration.
    """
    keys = sorted(
        (c.name, c.columns) for c in table.constraints if isinstance(c, Unique)
    )
    if not keys:
        raise ModelError(f"{table.name} declares no unique key")
    sort_cols = [
        col for name in as_names(prefer) for col in (isnull(name), F.col(name))
    ]
    rank = struct(
        *(col.alias(f"by_{i}") for i, col in enumerate(sort_cols)),
        F.col(row_id).alias("id"),
    )
    conflicts, metrics = materialize_with_metrics(
        _find_conflicting_keys(df, rank, dict(keys)), n=count("*")
    )

    owners = _get_value_owners(conflicts, metrics["n"], group_rows)
    blockers = lookup(conflicts, owners, "value", "inner").where("owner < rank")
    blockers = blockers.groupBy(F.col("rank.id").alias(row_id)).agg(
        sort_array(collect_list(struct("owner", "value.key"))).alias("blocks")
    )
    dropped = materialize(
        blockers.selectExpr(
            quoted(row_id),
            "blocks[0].owner.id AS blocked_by",
            "concat_ws(',', filter(blocks, b -> b.owner = blocks[0].owner).key) AS shared_keys",
        )
    )
    delete_materialized(conflicts)
    return ConflictResolution(
        lookup(df, dropped, row_id, "anti"), lookup(df, dropped, row_id, "inner")
    )


def _find_conflicting_keys(
    df: DataFrame, rank: Column, keys: dict[str, Names]
) -> DataFrame:
    """Return each row's ``rank`` paired with each of its duplicated key values.

    A ``value`` is identified by the key name and the lowest id among the rows that share it.
    """
    key_cols = {
        f"content_{i}": key_value(columns) for i, columns in enumerate(keys.values())
    }
    row_keys = df.select(rank, *key_cols.values()).toDF("rank", *key_cols)
    row_keys = row_keys.withColumn("key", explode(lit(list(keys)))).withColumns(
        {
            name: when(F.col("key") == key, F.col(name))
            for name, key in zip(key_cols, keys)
        }
    )
    row_keys = row_keys.dropna(how="all", subset=list(key_cols))
    key_counts = row_keys.groupBy(*key_cols).agg(
        F.min("rank.id").alias("holder"), count("*").alias("n")
    )
    conflicts = lookup(
        row_keys, key_counts.where("n > 1"), list(key_cols), "inner", null_safe=True
    )
    return conflicts.select("rank", struct("key", "holder").alias("value"))


def _get_value_owners(
    conflicts: DataFrame, n_conflicts: int, group_rows: int
) -> DataFrame:
    """Return each ``value`` that belongs to a kept row, with that row's rank as ``owner``."""
    owners = conflicts.limit(0)
    unresolved = conflicts
    stalled = False
    while n_conflicts:
        kept_ranks = (
            _resolve_group_prefixes(unresolved, group_rows)
            if stalled
            else _find_uncontested_rows(unresolved)
        )
        new_owners = materialize(unresolved.join(kept_ranks, "rank", "semi"))
        owners = owners.unionByName(new_owners)
        resolved = lookup(unresolved, new_owners.select("value"), "value", "semi")
        remaining, metrics = materialize_with_metrics(
            unresolved.join(resolved, "rank", "anti"), n=count("*")
        )
        if unresolved is not conflicts:
            delete_materialized(unresolved)
        unresolved = remaining
        stalled = 2 * metrics["n"] > n_conflicts
        n_conflicts = metrics["n"]
    return owners.withColumnRenamed("rank", "owner")


def _find_uncontested_rows(conflicts: DataFrame) -> DataFrame:
    min_ranks = conflicts.groupBy("value").agg(F.min("rank").alias("rank"))
    deltas = min_ranks.selectExpr("rank", "1 AS n").union(
        conflicts.selectExpr("rank", "-1 AS n")
    )
    return (
        deltas.groupBy("rank").agg(F.sum("n").alias("n")).where("n = 0").select("rank")
    )


def _resolve_group_prefixes(conflicts: DataFrame, group_rows: int) -> DataFrame:
    """Return the ranks to keep among the first ``group_rows`` rows of each connected component."""
    distribute_package(conflicts.sparkSession)
    representatives = conflicts.groupBy("value").agg(F.min("rank.id").alias("b"))
    edges = lookup(conflicts, representatives, "value", "inner").selectExpr(
        "rank.id AS a", "b"
    )
    rows = conflicts.groupBy("rank").agg(
        collect_list(F.col("value").cast("string")).alias("values")
    )
    rows = rows.join(connected_components(edges), expr("rank.id = node"))
    numbered = OrderedGroups.of(rows, "component", ["rank"]).annotate(
        running_sum={"place": lit(1)}
    )
    prefixes = numbered.where(F.col("place") <= group_rows).rows()
    sorted_df = prefixes.repartition("component").sortWithinPartitions(
        "component", "place"
    )
    return sorted_df.mapInArrow(_resolve_sequentially, conflicts.select("rank").schema)


def _resolve_sequentially(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    used_values: set[str] = set()
    for batch in batches:
        keep_mask = []
        for row_number, values in zip(
            batch["place"].to_pylist(), batch["values"].to_pylist()
        ):
            if row_number == 1:
                used_values.clear()
            keep_mask.append(used_values.isdisjoint(values))
            if keep_mask[-1]:
                used_values.update(values)
        yield batch.select(["rank"]).filter(keep_mask)
