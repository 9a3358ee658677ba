"""Skew-resistant joins for data where one key holds a large share of the rows.

Spark broadcasts a side that is below its size threshold and shuffles otherwise. Before a shuffle,
rows with hot keys, including null, are split off and joined in place by broadcasting their few
matches. Milder skew is left to adaptive query execution (AQE), which splits a partition only if
both inputs come directly from the join's own shuffles, no downstream operator depends on the join's
partitioning, and the large side is not the null-extended side of an outer join. The functions here
are designed to meet those conditions.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, when, xxhash64
from pyspark.sql.types import DataType

from tablewright.functions.columns import Names, all_of, as_names, filled, quoted
from tablewright.operators.hot_keys import find_hot_values, input_bytes, needs_shuffle
from tablewright.operators.sizing import count_row_occurrences, tasks_for_input
from tablewright.session import warn_if_skew_undetectable
from tablewright.sources.scratch import materialize

JoinKeys = Names | Mapping[str, str]

# The rows that match hot keys are broadcast if their files are no larger than this.
MAX_HOT_MATCH_BYTES = 16 * 2**20


def key_pairs(on: JoinKeys) -> dict[str, str]:
    """Map each left join key to its right join key. Plain names apply to both sides."""
    return (
        dict(on) if isinstance(on, Mapping) else {name: name for name in as_names(on)}
    )


def lookup(
    left_df: DataFrame,
    right_df: DataFrame,
    on: JoinKeys,
    how: str = "left",
    *,
    null_safe: bool = False,
    where: Column | None = None,
    keys_like: DataFrame | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Join ``left_df`` to ``right_df``, adding the non-key columns of the matching rows.

    ``left_df`` may be arbitrarily skewed; ``right_df`` should have few rows per key. ``how`` is
    ``left``, ``inner``, ``semi`` or ``anti``. ``null_safe`` enables null-safe equality, and
    ``where`` is an additional join condition. Unless one side is small, the keys of ``left_df`` are
    sampled eagerly; pass ``keys_like`` to sample a cheaper DataFrame with the same keys instead.
    ``n_tasks`` fixes the partition count of a shuffle join, which Spark then does not adjust.
    """
    warn_if_skew_undetectable(left_df.sparkSession)
    key_map = key_pairs(on)
    is_shuffle_join = needs_shuffle(left_df, right_df)
    aliases = {left: f"_join_key_{i}" for i, left in enumerate(key_map)}
    keys = [_opaque_column(right) for right in key_map.values()]
    if is_shuffle_join and n_tasks:
        # Spark co-partitions ``left_df``, provided the join does not have to cast these keys.
        keys = [
            key.cast(dtype)
            for key, dtype in zip(keys, _common_key_types(left_df, right_df, key_map))
        ]
        right_df = right_df.repartition(n_tasks, *keys)
    right_df = right_df.select(
        *(key.alias(alias) for key, alias in zip(keys, aliases.values())),
        *(quoted(name) for name in right_df.columns if name not in key_map.values()),
    )
    conditions = [
        (
            _opaque_column(left).eqNullSafe(col(alias))
            if null_safe
            else _opaque_column(left) == col(alias)
        )
        for left, alias in aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    splits = (
        _split_hot_keys(left_df, right_df, aliases, keys_like, n_tasks)
        if is_shuffle_join
        else [(left_df, right_df)]
    )
    joined = (left.join(right, all_of(conditions), how) for left, right in splits)
    return reduce(lambda acc, df: acc.union(df), joined).drop(*aliases.values())


def semi_join(left_df: DataFrame, right_df: DataFrame, on: JoinKeys) -> DataFrame:
    """Return rows whose key exists in ``right_df``. Both sides may contain duplicate keys."""
    return lookup(left_df, *_distinct_keys(right_df, on), "semi")


def anti_join(left_df: DataFrame, right_df: DataFrame, on: JoinKeys) -> DataFrame:
    """Return rows whose key does not exist in ``right_df``, including keys that contain a null."""
    return lookup(left_df, *_distinct_keys(right_df, on), "anti")


def mark_matched(
    left_df: DataFrame, right_df: DataFrame, on: JoinKeys, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether each row's key exists in ``right_df``."""
    keys_df, key_map = _distinct_keys(right_df, on)
    flagged = lookup(left_df, keys_df.withColumn(flag_column, lit(True)), key_map)
    return flagged.withColumn(flag_column, col(flag_column).isNotNull())


def with_child_totals(
    parent: DataFrame, child: DataFrame, on: JoinKeys, **totals: Column
) -> DataFrame:
    """Add counts or sums of child rows to ``parent``, using 0 for parents without children.

    ``on`` maps child columns to the parent's key. The children are aggregated before the shuffle,
    so the join sees one row per parent regardless of how many children it has.
    """
    key_map = key_pairs(on)
    aliases = {left: f"_join_key_{i}" for i, left in enumerate(key_map)}
    child_totals = (
        child.where(filled(list(key_map)))
        .groupBy(*(col(left).alias(alias) for left, alias in aliases.items()))
        .agg(*(total.alias(name) for name, total in totals.items()))
    )
    join_condition = all_of(
        col(key_map[left]) == col(alias) for left, alias in aliases.items()
    )
    joined = parent.join(child_totals, join_condition, "left").drop(*aliases.values())
    return joined.withColumns({name: coalesce(name, lit(0)) for name in totals})


def outer_join_children(
    parent: DataFrame, child: DataFrame, on: JoinKeys, *, keep_orphans: bool = False
) -> DataFrame:
    """Join parents to their children, keeping parents that have none.

    This is a left outer join, or a full outer join with ``keep_orphans``. The join key appears
    once, under the parent's column names, and ``has_parent`` and ``has_child`` indicate which sides
    are present. Spark cannot split the children of a hot parent key in either join type, so the
    children are joined to their parent instead and unioned with the childless parents. The task
    count scales with the input to keep task size bounded.
    """
    key_map = key_pairs(on)
    join_keys = list(key_map.values())
    parent = parent.withColumn("has_parent", lit(True))
    child = child.withColumnsRenamed(key_map).withColumn("has_child", lit(True))
    n_tasks = tasks_for_input(parent, child)
    with_children = lookup(
        child, parent, join_keys, "left" if keep_orphans else "inner", n_tasks=n_tasks
    )
    childless = parent.join(
        count_row_occurrences(child.select(*join_keys), "_children", n_tasks),
        join_keys,
        "anti",
    )
    joined = childless.unionByName(with_children, allowMissingColumns=True)
    return joined.fillna(False, ["has_parent", "has_child"])


def _split_hot_keys(
    left_df: DataFrame,
    right_df: DataFrame,
    key_map: dict[str, str],
    keys_like: DataFrame | None,
    n_tasks: int | None,
) -> list[tuple[DataFrame, DataFrame]]:
    """Return one (left, right) pair of join inputs for regular keys and one for any hot keys."""
    # Equal keys produce the same hash only if they have the same type.
    key_types = _common_key_types(left_df, right_df, key_map)
    left_hash, right_hash = (
        xxhash64(*(col(name).cast(dtype) for name, dtype in zip(names, key_types)))
        for names in (key_map, key_map.values())
    )
    hot_hashes = find_hot_values(
        left_df if keys_like is None else keys_like, left_hash, n_tasks
    )
    if not hot_hashes:
        return [(left_df, right_df)]
    matches = materialize(right_df.where(right_hash.isin(hot_hashes)))
    if input_bytes(matches) <= MAX_HOT_MATCH_BYTES:
        matches = broadcast(matches)
    return [
        (left_df.where(~left_hash.isin(hot_hashes)), right_df),
        (left_df.where(left_hash.isin(hot_hashes)), matches),
    ]


def _common_key_types(
    left_df: DataFrame, right_df: DataFrame, key_map: dict[str, str]
) -> list[DataType]:
    """Return the common type used to compare each pair of join keys."""
    unioned_keys = left_df.select(*key_map).union(right_df.select(*key_map.values()))
    return [field.dataType for field in unioned_keys.schema]


def _distinct_keys(
    right_df: DataFrame, on: JoinKeys
) -> tuple[DataFrame, dict[str, str]]:
    """Return the distinct null-free keys of ``right_df`` and a mapping from left keys to them."""
    key_map = key_pairs(on)
    aliases = {left: f"_key_{i}" for i, left in enumerate(key_map)}
    keys_df = right_df.select(
        *(col(right).alias(aliases[left]) for left, right in key_map.items())
    )
    return keys_df.where(filled(list(aliases.values()))).distinct(), aliases


def _opaque_column(name: str) -> Column:
    """Wrap a column in a no-op expression that the planner treats as distinct from the column.

    A join on it gets its own shuffles instead of sharing the partitioning of an upstream or
    downstream aggregation, which allows AQE to split a hot key.
    """
    return when(col(name).isNotNull(), col(name))
