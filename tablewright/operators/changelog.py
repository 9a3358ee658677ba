"""Change data capture (CDC): merge change logs, build SCD Type 2 history and diff snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, struct, when

from tablewright.functions.columns import (
    Names,
    as_names,
    first_matching_label,
    is_true,
    concat_matching_labels,
)
from tablewright.operators.dedupe import latest_rows
from tablewright.operators.ordering import OrderedGroups


@dataclass(frozen=True)
class ChangeLog:
    """Configuration for a change log whose edits may be late, out of order or duplicated.

    An edit matching the SQL predicate ``is_delete`` deletes the row with its ``key``. Any other
    edit is an upsert that sets all ``values`` columns. Edits are applied in order of the ``at``
    column, with ties broken by ``sequence``.
    """

    key: str
    values: Sequence[str]
    at: str
    sequence: str
    is_delete: str


def get_latest_edits(edits: DataFrame, log: ChangeLog) -> DataFrame:
    """Return the latest edit per key with a boolean ``deleted`` flag. ``edits`` may be a stream."""
    return latest_rows(
        _select_edit_columns(edits, log), log.key, [log.at, log.sequence]
    )


def merge_edits(target_df: DataFrame, edits: DataFrame, log: ChangeLog) -> DataFrame:
    """Apply the upserts and deletes in ``edits`` to ``target_df``, which must have one row per key.

    Columns missing from the log keep their values, and are null in inserted rows. Adds an
    ``origin`` column set to ``kept``, ``updated`` or ``inserted``.
    """
    latest_edits = get_latest_edits(edits, log).select(
        log.key, struct("deleted", *log.values).alias("_edit")
    )
    edit = col("_edit")
    values = {
        name: when(edit.isNull(), col(name)).otherwise(edit[name])
        for name in log.values
    }
    origin = (
        when(edit.isNull(), "kept")
        .when(col("_stored"), "updated")
        .otherwise("inserted")
    )
    return (
        target_df.withColumn("_stored", lit(True))
        .join(latest_edits, log.key, "full")
        .where(~is_true(edit["deleted"]))
        .withColumns({**values, "origin": origin})
        .select(*target_df.columns, "origin")
    )


def build_history(edits: DataFrame, log: ChangeLog) -> DataFrame:
    """Build SCD Type 2 history, with one row per interval in which a key's values were unchanged.

    Returns the key, ``version_no`` (from 1 per key), the values, ``valid_from`` and ``valid_to``
    (exclusive; null for the current version). Timestamp ties resolve to the highest sequence.
    """
    deduplicated_edits = latest_rows(
        _select_edit_columns(edits, log), [log.key, log.at], log.sequence
    )
    states = deduplicated_edits.select(
        log.key, col(log.at).alias("valid_from"), _state(log).alias("state")
    )
    return (
        OrderedGroups.of(states, log.key, ["valid_from"])
        .annotate(previous={"state_before": "state"})
        .where("NOT state <=> state_before")
        .annotate(
            running_sum={"version_no": "int(state IS NOT NULL)"},
            following={"valid_to": "valid_from"},
        )
        .where("state IS NOT NULL")
        .rows()
        .select(log.key, "version_no", "state.*", "valid_from", "valid_to")
    )


def diff_tables(
    old_df: DataFrame, new_df: DataFrame, key: Names, columns: Names
) -> DataFrame:
    """Diff two tables that each have one row per key, comparing values with null-safe equality.

    Returns the key, ``change_kind`` (``added``, ``removed`` or ``changed``), ``changed_columns``
    (sorted and comma-separated; only for ``changed``), and the structs ``old`` and ``new``.
    """
    key = list(as_names(key))
    columns = as_names(columns)
    joined_df = old_df.select(*key, struct(*columns).alias("old")).join(
        new_df.select(*key, struct(*columns).alias("new")), key, "full"
    )
    return _classify_changes(joined_df, key, columns)


def diff_over_time(
    base_df: DataFrame,
    edits: DataFrame,
    log: ChangeLog,
    old_cutoff: Column,
    new_cutoff: Column,
) -> DataFrame:
    """Diff the two snapshots given by applying the edits before each cutoff to ``base_df``.

    The result matches ``diff_tables``, but neither snapshot is built. One aggregation finds each
    key's latest edit before both cutoffs, and only keys where these differ are joined to the table.
    """
    edit = struct(log.at, log.sequence, _state(log).alias("state"))
    cutoffs = {"old": old_cutoff, "new": new_cutoff}
    edited_keys = (
        _select_edit_columns(edits, log)
        .where(col(log.at) < greatest(old_cutoff, new_cutoff))
        .groupBy(log.key)
        .agg(
            *(
                F.max(when(col(log.at) < cutoff, edit)).alias(name)
                for name, cutoff in cutoffs.items()
            )
        )
        .where("NOT old <=> new")
    )
    stored_df = base_df.select(log.key, struct(*log.values).alias("stored"))
    states = {
        name: expr(f"if({name} IS NULL, stored, {name}.state)") for name in cutoffs
    }
    joined_df = edited_keys.join(stored_df, log.key, "left").withColumns(states)
    return _classify_changes(joined_df, [log.key], log.values)


def _classify_changes(
    joined_df: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Classify rows whose ``old`` and ``new`` structs differ. A null struct means a missing row."""
    old, new = col("old"), col("new")
    changed_columns = concat_matching_labels(
        {name: ~old[name].eqNullSafe(new[name]) for name in columns}
    )
    change_kinds = {
        "added": old.isNull(),
        "removed": new.isNull(),
        "changed": old != new,
    }
    return joined_df.where(~old.eqNullSafe(new)).select(
        *key,
        first_matching_label(change_kinds).alias("change_kind"),
        when(change_kinds["changed"], changed_columns).alias("changed_columns"),
        old,
        new,
    )


def _state(log: ChangeLog) -> Column:
    """Return a struct of the row's values after an edit, or null after a delete."""
    return when(~col("deleted"), struct(*log.values))


def _select_edit_columns(edits: DataFrame, log: ChangeLog) -> DataFrame:
    deleted = is_true(log.is_delete).alias("deleted")
    return edits.select(log.key, log.sequence, log.at, *log.values, deleted)
