"""Incremental constraint audit, maintained from change data alone.

A change is a multiset of signed rows: +1 for an insert, -1 for a delete, and both for an update.
For not-null constraints and rules, the signs of the violating rows are added to the violation
count. The other three constraint kinds depend only on each table's row count per key value, so
those counts are stored as state. A change fetches the counts of the affected key values and adjusts
the report by their violations after the change minus their violations before it. The audited tables
are never rescanned, and deleting a parent costs the same regardless of how many rows it orphans.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
)

from tablewright.functions.columns import any_of, quoted
from tablewright.model import Model
from tablewright.operators.audit import (
    KeyConstraints,
    count_row_violations,
    group_constraints,
)
from tablewright.operators.bags import count_rows_by_key, literal_rows
from tablewright.operators.changelog import ChangeLog, get_latest_edits
from tablewright.operators.dedupe import latest_rows
from tablewright.operators.joins import lookup
from tablewright.session import run_in_parallel
from tablewright.sources.schema import conform_to_schema
from tablewright.sources.scratch import (
    materialize,
    materialize_with_metrics,
    delete_materialized,
)
from tablewright.sources.versions import DraftVersion, Version, VersionStore

Tables = Mapping[str, DataFrame]

# Number of hash buckets (slots) that state entries are assigned to by key.
NUM_SLOTS = 4096

_REPORTS = "reports"
_CONSTRAINT_ID_COLUMNS = ["table_name", "constraint_name", "kind"]
_SIGN_COLUMN = "_sign"


@dataclass(frozen=True)
class LiveAudit:
    """Incremental audit of ``model``, kept in a dedicated ``store`` and updated by named loads.

    Loads are atomic and idempotent: rerunning an interrupted load resumes it, and rerunning a
    published load is a no-op. ``logs`` specifies the tables that are updated by change log edits.
    """

    store: VersionStore
    model: Model
    logs: Mapping[str, ChangeLog] | None = None

    def start(self, tables: Tables) -> None:
        """Run load 0: audit ``tables`` in full and snapshot those that will receive edits."""
        if draft := self.store.begin("start"):
            for name in self.logs or {}:
                snapshot = conform_to_schema(tables[name], self.model[name])
                self._rows(name).add(draft, snapshot)
            self._publish(
                draft,
                {
                    table.name: self._signed(tables, table.name, 1)
                    for table in self.model
                },
            )

    def apply(self, load_id: str, added: Tables, removed: Tables) -> None:
        """Apply inserts and deletes. An updated row appears in both ``added`` and ``removed``."""
        if changelog_tables := {*added, *removed} & set(self.logs or {}):
            raise ValueError(
                f"{', '.join(sorted(changelog_tables))} can only be changed by edits"
            )
        if draft := self._begin(load_id):
            changes = {
                name: self._signed(added, name, 1).union(
                    self._signed(removed, name, -1)
                )
                for name in {*added, *removed}
            }
            self._publish(draft, changes)

    def apply_edits(self, load_id: str, table_name: str, edits: DataFrame) -> None:
        """Apply a batch from a table's change log. Stale and redelivered edits are ignored."""
        if not (draft := self._begin(load_id)):
            return
        log = self.logs[table_name]
        columns = list(self.model[table_name].columns)
        keep_latest = partial(latest_rows, key=log.key, order=[log.at, log.sequence])
        edit_state = _StateTable(f"edits_{table_name}", [log.key], keep_latest)
        incoming = _StateDelta.of(get_latest_edits(edits, log), edit_state)
        if not incoming.slots:
            self._publish(draft, {})
            return

        def pack_as_struct(entries: DataFrame, alias: str) -> DataFrame:
            return entries.select(
                log.key, struct(*map(quoted, entries.columns)).alias(alias)
            )

        def get_sort_key(edit: str) -> Column:
            return struct(
                col(edit)[log.at].alias("at"), col(edit)[log.sequence].alias("no")
            )

        effective_edits = materialize(
            pack_as_struct(incoming.entries, "new")
            .join(
                pack_as_struct(edit_state.fetch(draft, incoming), "old"),
                log.key,
                "left",
            )
            .where(isnull("old") | (get_sort_key("new") > get_sort_key("old")))
            .join(
                pack_as_struct(self._rows(table_name).fetch(draft, incoming), "first"),
                log.key,
                "left",
            )
        )

        def reconstruct_rows(edit: Column) -> Tables:
            values = {column: col("first")[column] for column in columns}
            values[log.key] = col(log.key)
            for column in set(log.values) & set(columns):
                values[column] = when(edit.isNull(), values[column]).otherwise(
                    edit[column]
                )
            exists = coalesce(~edit["deleted"], isnotnull("first"))
            return {
                table_name: effective_edits.where(exists)
                .select(*values.values())
                .toDF(*values)
            }

        removed = reconstruct_rows(col("old"))
        added = reconstruct_rows(col("new"))
        delta = self._signed(added, table_name, 1).union(
            self._signed(removed, table_name, -1)
        )
        self._publish(
            draft,
            {table_name: delta},
            lambda: edit_state.add(draft, effective_edits.select("new.*")),
        )
        delete_materialized(incoming.entries, effective_edits)

    def reports(self) -> DataFrame:
        """Return the ``audit`` report as of each load, with ``load_no`` and ``load_id``."""
        return self.store.version().read(_REPORTS)

    def _begin(self, load_id: str) -> DraftVersion | None:
        if not self.store.has_version(1):
            raise ValueError(f"the audit in {self.store.root} has not been started")
        return self.store.begin(f"load-{load_id}")

    def _rows(self, table_name: str) -> _StateTable:
        return _StateTable(
            f"rows_{table_name}", [self.logs[table_name].key], lambda df: df
        )

    def _signed(self, tables: Tables, table_name: str, sign: int) -> DataFrame:
        table = self.model[table_name]
        empty_df = literal_rows(self.store.spark, table.schema.toDDL(), []).limit(0)
        return conform_to_schema(tables.get(table_name, empty_df), table).withColumn(
            _SIGN_COLUMN, lit(sign)
        )

    def _publish(
        self, draft: DraftVersion, changes: Tables, *other_writes: Callable[[], None]
    ) -> None:
        """Apply the signed ``changes`` to the previous report and publish the result."""
        spark, (by_table, by_key) = self.store.spark, group_constraints(self.model)

        def collect_row_violations(name: str) -> list:
            return count_row_violations(
                name, changes[name], by_table[name], col(_SIGN_COLUMN)
            ).collect()

        steps = [
            partial(collect_row_violations, name)
            for name in by_table
            if name in changes
        ]
        steps += [
            partial(self._recount, draft, group, changes)
            for group in by_key
            if any(name in changes for name, _ in group.sides)
        ]
        counts = {
            (name, constraint.name, constraint.kind): 0
            for name, constraint in self.model.constraints()
        }
        previous_report = draft.notes(_REPORTS).get("rows", [])
        if previous_report and {tuple(row[:3]) for row in previous_report} != set(
            counts
        ):
            raise ValueError(
                f"the audit in {self.store.root} was started for other constraints"
            )
        for rows in [
            previous_report,
            *run_in_parallel(spark, lambda step: step(), [*steps, *other_writes]),
        ]:
            for *constraint_id, violations in rows or []:
                counts[tuple(constraint_id)] += violations

        rows = [
            (*constraint_id, violations) for constraint_id, violations in counts.items()
        ]
        load_metadata = draft.number - 1, draft.change_id.removeprefix("load-")
        ddl = f"load_no int, load_id string, {' string, '.join(_CONSTRAINT_ID_COLUMNS)} string, violations long"
        draft.append(
            _REPORTS, literal_rows(spark, ddl, [(*load_metadata, *row) for row in rows])
        )
        draft.note(_REPORTS, {"rows": rows})
        draft.publish()

    def _recount(
        self, draft: DraftVersion, group: KeyConstraints, changes: Tables
    ) -> list:
        """Update the stored row counts for one key and return each constraint's violation delta."""
        sides = [
            (changes.get(name, self._signed({}, name, 1)), key)
            for name, key in group.sides
        ]
        count_columns = [f"n_{side}" for side in range(len(sides))]
        delta = count_rows_by_key(sides, weight=col(_SIGN_COLUMN))
        key = delta.drop(*count_columns).columns
        any_nonzero = any_of(col(c) != 0 for c in count_columns)

        def sum_counts(entries: DataFrame) -> DataFrame:
            grouped = entries.groupBy(*entries.drop(*count_columns).columns)
            return grouped.agg(*(F.sum(c).alias(c) for c in count_columns)).where(
                any_nonzero
            )

        table_name, constraint = group.constraints[0]
        count_state = _StateTable(
            f"census_{table_name}_{constraint.name}_{constraint.kind}", key, sum_counts
        )
        if count_state.name not in draft:
            count_state.add(draft, delta)
            return group.count(draft.read(count_state.name)).collect()
        state_delta = _StateDelta.of(delta.where(any_nonzero), count_state)
        violation_deltas = []
        if state_delta.slots:
            # Retract the old counts (sign -1), then add them back combined with the delta (sign +1).
            stored = count_state.fetch(draft, state_delta).withColumn(
                _SIGN_COLUMN, explode(lit([-1, 1]))
            )
            signed_counts = sum_counts(
                stored.unionByName(state_delta.entries.withColumn(_SIGN_COLUMN, lit(1)))
            )
            violation_deltas = group.count(signed_counts, col(_SIGN_COLUMN)).collect()
            count_state.add(draft, state_delta.entries)
        delete_materialized(state_delta.entries)
        return violation_deltas


@dataclass(frozen=True)
class _StateTable:
    """A merge-on-read state table whose appended entries ``combine`` reduces to one per ``key``."""

    name: str
    key: list[str]
    combine: Callable[[DataFrame], DataFrame]

    @property
    def slot(self) -> Column:
        return pmod(F.hash(*self.key), lit(NUM_SLOTS))

    def add(self, draft: DraftVersion, entries: DataFrame) -> None:
        """Append ``entries``, compacting the table whenever it has doubled in size."""
        sizes = list(draft.folders(self.name).values())
        write = draft.append
        if sum(sizes[1:]) > sum(sizes[:1]):
            entries = self.combine(
                entries.unionByName(draft.read(self.name).drop("_slot"))
            )
            write = draft.replace
        bucketed = entries.withColumn("_slot", self.slot)
        write(
            self.name, bucketed.hint("rebalance", "_slot").sortWithinPartitions("_slot")
        )

    def fetch(self, version: Version, delta: _StateDelta) -> DataFrame:
        """Return the entry for each key in ``delta``. Parquet statistics prune other slots' pages."""
        if self.name not in version:
            return delta.entries.limit(0)
        stored = version.read(self.name)
        if len(delta.slots) < NUM_SLOTS / 2:
            stored = stored.where(f"_slot IN ({', '.join(map(str, delta.slots))})")
        changed_keys = delta.entries.select(*self.key)
        return self.combine(
            lookup(stored.drop("_slot"), changed_keys, self.key, "semi", null_safe=True)
        )


@dataclass(frozen=True)
class _StateDelta:
    """The materialized ``entries`` of one load, one per key, and the ``slots`` they hash to."""

    entries: DataFrame
    slots: list[int]

    @classmethod
    def of(cls, entries: DataFrame, table: _StateTable) -> _StateDelta:
        entries, metrics = materialize_with_metrics(
            entries, slots=collect_set(table.slot)
        )
        return cls(entries, list(metrics["slots"]))
