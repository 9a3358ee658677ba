"""Delete and archive rows while enforcing foreign key ``ON DELETE`` actions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, least, lit, struct, when

from tablewright.functions.columns import Expression, as_column, key_value
from tablewright.model import ForeignKey, Model, ModelError, Table
from tablewright.operators.hierarchy import find_descendants
from tablewright.operators.joins import lookup
from tablewright.operators.sizing import tasks_for_input
from tablewright.operators.update import update_rows
from tablewright.session import run_in_parallel
from tablewright.sources.parquet import save_split, table_path
from tablewright.sources.scratch import materialize

# Null for retained rows. For removed rows, a struct of the minimum number of foreign key hops
# (``depth``) to a directly selected row, and that row's ``label``.
_CAUSE_COLUMN = "_cause"


class RestrictedDelete(RuntimeError):
    """Raised when rows to be removed are still referenced by a ``restrict`` foreign key."""

    def __init__(self, blocking: Mapping[str, int]) -> None:
        self.blocking = dict(blocking)
        details = ", ".join(
            f"{key} ({n_rows} rows)" for key, n_rows in blocking.items()
        )
        super().__init__(f"refused by the restricting foreign key {details}")


@dataclass(frozen=True)
class DeleteResult:
    """All ``tables`` after a delete, and the rows ``removed`` from each table in the cascade.

    Removed rows have an extra ``cascade_depth`` column: 0 if the row matched the predicate,
    otherwise the minimum number of foreign key hops to a matching row.
    """

    tables: dict[str, DataFrame]
    removed: dict[str, DataFrame]


def delete_rows(
    model: Model,
    tables: Mapping[str, DataFrame],
    table_name: str,
    predicate: Expression,
) -> DeleteResult:
    """Delete rows matching ``predicate`` from ``table_name``, enforcing the model's foreign keys.

    Deletes cascade to any depth, including through self-referencing keys. If a ``restrict`` key
    would be violated, ``RestrictedDelete`` is raised and nothing changes. A parent is considered
    deleted only when no remaining row has its key, and existing orphan rows are unaffected. The
    inputs are not modified.
    """
    label = when(as_column(predicate), True)
    marked_tables = _CascadePlanner(model, tables).follow(model[table_name], label)
    affected_tables = {
        table: df for table, df in marked_tables.items() if _CAUSE_COLUMN in df.columns
    }
    cause = col(_CAUSE_COLUMN)
    remaining = {
        table: df.where(cause.isNull()).drop(_CAUSE_COLUMN)
        for table, df in affected_tables.items()
    }
    removed = {
        table: df.where(cause.isNotNull())
        .withColumn("cascade_depth", cause["depth"])
        .drop(_CAUSE_COLUMN)
        for table, df in affected_tables.items()
    }
    return DeleteResult(marked_tables | remaining, removed)


def archive_rows(
    model: Model,
    tables: Mapping[str, DataFrame],
    table_name: str,
    period: Expression,
    folder: str,
    period_column: str = "period",
) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Archive the rows of ``table_name`` whose ``period`` is not null.

    Archiving cascades like a delete, and child rows inherit their parent's period. For each
    affected table, retained rows are written to ``<folder>/live`` and archived rows to
    ``<folder>/archive``, partitioned by period. Returns both saved DataFrames by table name.
    """
    marked_tables = _CascadePlanner(model, tables).follow(
        model[table_name], as_column(period)
    )

    def save(table: str) -> tuple[DataFrame, DataFrame]:
        df = marked_tables[table]
        label = (
            col(_CAUSE_COLUMN)["label"]
            if _CAUSE_COLUMN in df.columns
            else lit(None).cast("string")
        )
        labelled_df = df.withColumn(period_column, label).drop(_CAUSE_COLUMN)
        paths = table_path(f"{folder}/live", table), table_path(
            f"{folder}/archive", table
        )
        return save_split(labelled_df, period_column, *paths)

    changed_tables = [
        table for table, df in marked_tables.items() if df is not tables[table]
    ]
    return dict(
        zip(
            changed_tables,
            run_in_parallel(tables[table_name].sparkSession, save, changed_tables),
        )
    )


class _CascadePlanner:
    """Propagates a delete from one table in topological order, parents first."""

    def __init__(self, model: Model, tables: Mapping[str, DataFrame]) -> None:
        self._model = model
        self._tables = dict(tables)
        self._reached: set[str] = set()
        self._lost: dict[tuple, DataFrame] = {}

    def follow(self, root_table: Table, label: Column) -> dict[str, DataFrame]:
        """Propagate a delete from the rows of ``root_table`` whose ``label`` is not null.

        Returns all tables, with the cause column added to those that may have rows removed.
        """
        cause = when(label.isNotNull(), _cause(lit(0).cast("long"), label))
        self._tables[root_table.name] = self._tables[root_table.name].withColumn(
            _CAUSE_COLUMN, cause
        )
        self._reached.add(root_table.name)
        for table in self._model.parents_first(actions=["cascade"]):
            self._cascade_into(table)
        self._enforce_restrictions()
        for table, key in self._affected_keys("set_null"):
            self._set_null(table, key)
        return self._tables

    def _affected_keys(self, action: str) -> list[tuple[str, ForeignKey]]:
        return [
            (table.name, key)
            for table in self._model
            for key in table.foreign_keys
            if key.on_delete == action and key.parent in self._reached
        ]

    def _with_parent_cause(self, df: DataFrame, key: ForeignKey) -> DataFrame:
        """Add ``_parent_cause`` to ``df``; it is null unless the row's parent key is removed.

        The removed keys are materialized first so that their actual size is known. After a small
        delete, even the largest child table can then be filtered without a shuffle.
        """
        key_aliases = [f"_part_{i}" for i in range(len(key.columns))]
        cache_key = key.parent, key.parent_columns
        if cache_key not in self._lost:
            parent_df = self._tables[key.parent].select(
                *key.parent_columns, _CAUSE_COLUMN
            )
            self._lost[cache_key] = materialize(
                _find_removed_keys(
                    parent_df.toDF(*key_aliases, _CAUSE_COLUMN), key_aliases
                )
            )
        removed_keys = self._lost[cache_key]
        join_keys = dict(zip(key.columns, key_aliases))
        return lookup(
            df, removed_keys, join_keys, n_tasks=tasks_for_input(df, removed_keys)
        )

    def _cascade_into(self, table: Table) -> None:
        cascade_keys = [key for key in table.foreign_keys if key.on_delete == "cascade"]
        for key in cascade_keys:
            if key.parent != table.name and key.parent in self._reached:
                self._inherit(
                    table.name,
                    self._with_parent_cause(self._tables[table.name], key),
                    1,
                )
        self_references = [key for key in cascade_keys if key.parent == table.name]
        if self_references and table.name in self._reached:
            if len(self_references) > 1:
                raise ModelError(
                    f"{table.name} may cascade through only one key to itself"
                )
            self._cascade_within(table.name, self_references[0])

    def _cascade_within(self, table_name: str, key: ForeignKey) -> None:
        df = self._tables[table_name]
        edges = df.select(
            key_value(key.parent_columns).alias("node"),
            key_value(key.columns).alias("parent"),
            col(_CAUSE_COLUMN).isNotNull().alias("marked"),
            col(_CAUSE_COLUMN).alias("_parent_cause"),
        ).where("node IS NOT NULL")
        descendants = find_descendants(edges)
        removed_keys = materialize(
            descendants.selectExpr("node", "_parent_cause", "depth + 1 AS _steps")
        )
        joined_df = lookup(
            df.withColumn("_node", key_value(key.columns)),
            removed_keys,
            {"_node": "node"},
        )
        self._inherit(table_name, joined_df, col("_steps"))

    def _inherit(self, table_name: str, df: DataFrame, steps: Column | int) -> None:
        parent_cause = col("_parent_cause")
        cause = when(
            parent_cause.isNotNull(),
            _cause(parent_cause["depth"] + steps, parent_cause["label"]),
        )
        if table_name in self._reached:
            cause = least(_CAUSE_COLUMN, cause)
        self._tables[table_name] = df.withColumn(_CAUSE_COLUMN, cause).drop(
            "_parent_cause", "_node", "_steps"
        )
        self._reached.add(table_name)

    def _enforce_restrictions(self) -> None:
        blocking = {}
        for table_name, key in self._affected_keys("restrict"):
            df = self._tables[table_name]
            retained_df = (
                df.where(col(_CAUSE_COLUMN).isNull())
                if table_name in self._reached
                else df
            )
            orphaned_df = self._with_parent_cause(retained_df, key).where(
                "_parent_cause IS NOT NULL"
            )
            if n_rows := orphaned_df.count():
                blocking[f"{table_name}.{key.name}"] = n_rows
        if blocking:
            raise RestrictedDelete(blocking)

    def _set_null(self, table_name: str, key: ForeignKey) -> None:
        df = self._with_parent_cause(self._tables[table_name], key)
        updated_df = update_rows(
            df, "_parent_cause IS NOT NULL", dict.fromkeys(key.columns, "NULL")
        )
        self._tables[table_name] = updated_df.drop("_parent_cause")


def _cause(depth: Column, label: Column) -> Column:
    return struct(depth.alias("depth"), label.alias("label"))


def _find_removed_keys(parent_df: DataFrame, key: list[str]) -> DataFrame:
    """Return the keys whose rows are all marked for removal, along with the cause."""
    cause = col(_CAUSE_COLUMN)
    per_key = parent_df.groupBy(*key).agg(
        _cause(F.min(cause["depth"]), F.min(cause["label"])).alias("_parent_cause"),
        every(cause.isNotNull()).alias("_all_leave"),
    )
    return per_key.where("_all_leave").drop("_all_leave")
