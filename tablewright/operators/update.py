"""SQL-style ``UPDATE`` and natural-key upserts for DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, zeroifnull

from tablewright.functions.columns import (
    Expression,
    Names,
    any_of,
    as_column,
    as_names,
    is_true,
)
from tablewright.operators.joins import JoinKeys, lookup, anti_join, with_child_totals
from tablewright.operators.ordering import number_rows

_MAX_ID = 2**63 - 1


def update_rows(
    df: DataFrame,
    predicate: Expression,
    assignments: Mapping[str, Expression],
    flag: str | None = None,
) -> DataFrame:
    """Apply ``assignments`` to the rows of ``df`` where ``predicate`` is true.

    The predicate and all assignments are evaluated against the original values, and column types
    are preserved. A nested field such as ``address.city`` can be assigned wherever its struct is
    not null. ``flag`` names an extra boolean column that marks the matched rows. Constraints are
    not enforced here; use the audit to check them.
    """
    is_matched, columns = is_true(predicate), {}
    for path, value in assignments.items():
        name, _, field = path.partition(".")
        if name not in df.columns:
            raise ValueError(f"cannot assign to the unknown column {name}")
        cast_value = as_column(value).cast(df.select(path).schema[0].dataType)
        new_value = when(is_matched, cast_value).otherwise(col(path))
        columns[name] = (
            columns.get(name, col(name)).withField(field, new_value)
            if field
            else new_value
        )
    if flag:
        columns[flag] = is_matched
    return df.withColumns(columns)


def update_from_children(
    parent_df: DataFrame,
    child_df: DataFrame,
    on: JoinKeys,
    totals: Mapping[str, Column],
    predicate: Expression,
    assignments: Mapping[str, Expression],
    flag: str | None = None,
) -> DataFrame:
    """Like ``update_rows``, but expressions can also reference the child aggregates in ``totals``.

    The aggregates remain in the result as extra columns.
    """
    return update_rows(
        with_child_totals(parent_df, child_df, on, **totals),
        predicate,
        assignments,
        flag,
    )


def upsert_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Names,
    update: Names,
    id_column: str,
) -> DataFrame:
    """Merge ``source_df``, which must have at most one row per ``key``, into ``target_df``.

    Matched target rows take the source's non-null values in the ``update`` columns. Unmatched
    source rows are inserted with all their columns and an unused ID in ``id_column``. An extra
    ``action`` column marks each row as ``updated``, ``unchanged`` or ``inserted``.
    """
    key, update = as_names(key), as_names(update)
    joined_df = lookup(
        target_df, source_df.select(*key, struct(*update).alias("_new")), key
    )
    merged_values = {name: coalesce(col("_new")[name], name) for name in update}
    has_changed = any_of(
        ~value.eqNullSafe(col(name)) for name, value in merged_values.items()
    )
    action = when(has_changed, "updated").otherwise("unchanged")
    existing_df = joined_df.withColumns({**merged_values, "action": action}).drop(
        "_new"
    )

    inserts_df = assign_ids(
        anti_join(source_df, target_df, key), key, target_df, id_column
    )
    return existing_df.unionByName(
        inserts_df.withColumn("action", lit("inserted")), True
    )


def assign_ids(
    df: DataFrame, order: Names, target_df: DataFrame, id_column: str
) -> DataFrame:
    """Assign each row of ``df`` a unique ``id_column`` value that is not used in ``target_df``.

    IDs continue from the target's maximum and follow ``order``, which must be a total ordering. If
    that would overflow, the lowest unused positive IDs are assigned instead.
    """
    numbered_df = number_rows(df, as_names(order), "_number")
    max_used_id, n_used = target_df.agg(
        zeroifnull(F.max(id_column)), count(id_column)
    ).first()
    n_new = numbered_df.count()
    if max_used_id + n_new <= _MAX_ID:
        return numbered_df.withColumn(id_column, col("_number") + max_used_id).drop(
            "_number"
        )
    candidates_df = target_df.sparkSession.range(1, n_used + n_new + 1).toDF(id_column)
    unused_ids_df = number_rows(
        anti_join(candidates_df, target_df, id_column), [id_column], "_number"
    )
    return numbered_df.join(unused_ids_df, "_number").drop("_number")
