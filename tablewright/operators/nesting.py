"""Nest child rows inside their parents for export as documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)

from tablewright.functions.columns import Names, as_names, filled
from tablewright.operators.hot_keys import find_hot_values
from tablewright.operators.joins import lookup, semi_join, anti_join
from tablewright.operators.sizing import tasks_for_input
from tablewright.sources.scratch import materialize_with_metrics

# Maximum number of orphan keys to broadcast.
MAX_BROADCAST_KEYS = 1_000_000


def nest_children(
    parent: DataFrame,
    child: DataFrame,
    key: Names,
    output_column: str,
    fields: Names,
    *,
    n_tasks: int | None = None,
) -> DataFrame:
    """Add ``output_column``, an array of each parent's child ``fields``, empty if it has none.

    The array keeps duplicates and is sorted by the fields in order, nulls last, so it does not
    depend on row order. Each parent's array is a single value and must fit in one task. Orphans are
    excluded. Large tables are shuffled once, into ``n_tasks`` partitions or a number derived from
    their size. Adding more arrays with the same ``n_tasks`` does not reshuffle the parents.
    """
    key, fields = list(as_names(key)), as_names(fields)
    sort_keys = [expr for field in fields for expr in (col(field).isNull(), col(field))]
    children = child.where(filled(key)).select(*dict.fromkeys([*key, *fields]))
    matched = _filter_matched_children(
        children, parent, key, n_tasks or tasks_for_input(parent, child)
    )
    entries = sort_array(collect_list(struct(*sort_keys, "_copies")))

    def expand_duplicates(entry: Column) -> Column:
        item = struct(*(entry[field].alias(field) for field in fields))
        return array_repeat(item, entry["_copies"].cast("int"))

    joined = parent.join(
        matched.groupBy(*key).agg(entries.alias(output_column)), key, "left"
    )
    return joined.withColumn(
        output_column,
        coalesce(flatten(transform(output_column, expand_duplicates)), array()),
    )


def find_orphans(parent: DataFrame, child: DataFrame, key: Names) -> DataFrame:
    """Return child rows whose key has no matching parent or contains a null.

    The orphan keys are materialized first and, if few enough, broadcast to avoid shuffling the
    child rows.
    """
    orphan_keys = anti_join(child.select(*as_names(key)).distinct(), parent, key)
    orphan_keys, metrics = materialize_with_metrics(orphan_keys, keys=count("*"))
    if metrics["keys"] <= MAX_BROADCAST_KEYS:
        orphan_keys = broadcast(orphan_keys)
    return lookup(child, orphan_keys, key, "semi", null_safe=True)


def as_json(*fields: Column | str) -> Column:
    """Serialize ``fields`` as a single-line JSON object, preserving order and including nulls."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def _filter_matched_children(
    children: DataFrame, parent: DataFrame, key: list[str], n_tasks: int | None
) -> DataFrame:
    """Return child rows that have a parent, each representing ``_copies`` identical rows.

    For hot keys, duplicates are pre-aggregated and orphans dropped before the remaining rows are
    shuffled to a single task.
    """

    def aggregate_matched(df: DataFrame) -> DataFrame:
        return semi_join(
            df.groupBy(*df.columns).agg(count("*").alias("_copies")), parent, key
        )

    if n_tasks is None:
        return aggregate_matched(children)
    child_counts = children.withColumn("_copies", lit(1))
    if hot_hashes := find_hot_values(children, xxhash64(*key), n_tasks):
        is_hot = xxhash64(*key).isin(hot_hashes)
        child_counts = child_counts.where(~is_hot).unionByName(
            aggregate_matched(children.where(is_hot))
        )
    # The join co-partitions the children with the parent keys, and the array aggregation reuses
    # that partitioning.
    parent_keys = parent.select(*key).repartition(n_tasks, *key).distinct()
    return child_counts.join(parent_keys.hint("merge"), key, "semi")
