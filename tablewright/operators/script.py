"""Run multiple statements as a single atomic, idempotent transaction."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablewright.functions.columns import Expression
from tablewright.model import Model
from tablewright.operators.cascade import delete_rows
from tablewright.operators.insert import insert_rows
from tablewright.operators.update import update_rows
from tablewright.sources.versions import Version, VersionStore

Tables = dict[str, DataFrame]


@dataclass(frozen=True)
class Insert:
    """Insert ``batch`` into ``table``. Rejected rows are appended to ``<table>_rejected``."""

    table: str
    batch: DataFrame

    def apply(self, model: Model, tables: Tables) -> Tables:
        result = insert_rows(model, tables, self.table, self.batch)
        quarantine_table = f"{self.table}_rejected"
        rejected = result.rejected
        if quarantine_table in tables:
            rejected = tables[quarantine_table].unionByName(rejected)
        return tables | {self.table: result.table, quarantine_table: rejected}


@dataclass(frozen=True)
class Update:
    """Apply ``assignments`` to the rows of ``table`` that match ``predicate``."""

    table: str
    predicate: Expression
    assignments: Mapping[str, Expression]

    def apply(self, model: Model, tables: Tables) -> Tables:
        updated = update_rows(tables[self.table], self.predicate, self.assignments)
        return tables | {self.table: updated}


@dataclass(frozen=True)
class Delete:
    """Delete the rows of ``table`` that match ``predicate``, enforcing the model's foreign keys."""

    table: str
    predicate: Expression

    def apply(self, model: Model, tables: Tables) -> Tables:
        return delete_rows(model, tables, self.table, self.predicate).tables


def run_script(
    model: Model,
    tables: Mapping[str, DataFrame],
    statements: Sequence[Insert | Update | Delete],
    store: VersionStore,
    script_id: str,
    on_saved: Callable[[str], None] | None = None,
) -> Version:
    """Apply ``statements`` in order and publish the changed tables as one version of ``store``.

    The script starts from the store's latest version, falling back to ``tables`` for any that are
    not in the store yet. It is safe to retry with the same ``script_id`` after an interruption at
    any point: tables that were already saved are reused, and a published script is not reapplied.
    ``on_saved`` is called with the name of each table once it is saved.
    """
    draft = store.begin(script_id)
    if draft is None:
        return store.version_of(script_id)
    before = after = {**tables, **draft.tables()}
    for statement in statements:
        after = statement.apply(model, after)
    for name, df in after.items():
        if df is not before.get(name):
            draft.replace(name, df)
            if on_saved:
                on_saved(name)
    return draft.publish()
