"""Referential integrity monitoring between a child stream and a parent stream.

A stream-stream join would keep every child row in state and send all children of a hot key to one
task. Instead, the state is one aggregate per key: the earliest parent timestamp and the child
count. A batch reads only its own rows and the state for their keys, however long the stream runs.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit

from tablewright.functions.columns import Names, as_names, filled, first_matching_label
from tablewright.operators.joins import JoinKeys, key_pairs, lookup
from tablewright.sources.versions import DraftVersion, Version
from tablewright.streaming.job import StreamJob


@dataclass(frozen=True)
class ForeignKeyMonitor:
    """Track child rows that arrived before their parent in table ``name``.

    Each finding has the child's ``ids``, the foreign key, ``child_at``, ``parent_at`` and an
    ``outcome``: ``deferred`` if the parent arrived within ``grace``, ``too_late`` if later, and
    ``missing`` until it arrives. The outcome depends only on event time, not processing order.

    Parents that arrive in a later batch than their children are stored separately and merged on
    read. They are compacted into the findings once their size exceeds both ``fold_share`` of the
    findings table and ``min_fold_bytes``.
    """

    name: str
    ids: Names
    on: JoinKeys
    grace: timedelta
    fold_share: float = 0.2
    min_fold_bytes: int = 2**20

    def job(
        self,
        child_df: DataFrame,
        child_time_column: str,
        parent_df: DataFrame,
        parent_time_column: str,
    ) -> StreamJob:
        """Build the job that maintains the table from both streams and their event-time columns."""
        key, key_mapping = self._key, key_pairs(self.on)
        child_df = child_df.select(
            *as_names(self.ids), *key, child_time_column, lit("child")
        )
        child_df = child_df.toDF(*self._child_columns, "role")
        parent_df = parent_df.select(
            *key_mapping.values(), parent_time_column, lit("parent")
        )
        parent_df = parent_df.toDF(*key, "parent_at", "role")
        events_df = child_df.unionByName(parent_df, allowMissingColumns=True).where(
            filled(key)
        )
        state_df = events_df.groupBy(*key).agg(
            F.min("parent_at").alias("earliest"),
            expr("count_if(role = 'child') AS n_children"),
        )
        stream = events_df.unionByName(state_df, allowMissingColumns=True)
        return StreamJob(stream, self._apply, stateful=True)

    def read(self, version: Version) -> DataFrame:
        """Read the findings as of ``version``."""
        findings_df = version.read(self.name)
        if self._late_parents in version:
            late_parent_df = version.read(self._late_parents)
            earliest_df = late_parent_df.groupBy(*self._key).agg(
                F.min("earliest").alias("earliest")
            )
            findings_df = self._judged(findings_df, earliest_df)
        # Deduplicate, because a child redelivered in a later batch is stored again.
        return findings_df.distinct()

    @property
    def _key(self) -> list[str]:
        return list(key_pairs(self.on))

    @property
    def _child_columns(self) -> list[str]:
        return [*as_names(self.ids), *self._key, "child_at"]

    @property
    def _late_parents(self) -> str:
        return f"{self.name}_late_parents"

    def _apply(self, batch_df: DataFrame, draft: DraftVersion) -> None:
        if self.name in draft:
            has_earlier_children = expr("max(n_children) > count_if(role = 'child')")
            per_key_df = batch_df.groupBy(*self._key).agg(
                F.min("earliest").alias("earliest"),
                (has_earlier_children & expr("any(role = 'parent')")).alias("is_late"),
            )
            draft.append(
                self._late_parents, per_key_df.where("is_late").drop("is_late")
            )

        child_df = batch_df.where("role = 'child'").select(
            *self._child_columns, "parent_at"
        )
        state_df = batch_df.where("role IS NULL").select(*self._key, "earliest")
        findings_df = self._judged(child_df, state_df).distinct()
        pending_bytes, findings_bytes = map(
            draft.size_in_bytes, [self._late_parents, self.name]
        )
        if pending_bytes > max(self.fold_share * findings_bytes, self.min_fold_bytes):
            draft.replace(self.name, self.read(draft).unionByName(findings_df))
            draft.forget(self._late_parents)
        else:
            draft.append(self.name, findings_df)

    def _judged(self, child_df: DataFrame, parent_df: DataFrame) -> DataFrame:
        """Return findings for ``child_df``, applying any ``earliest`` times from ``parent_df``."""
        outcome = first_matching_label(
            {
                "missing": col("parent_at").isNull(),
                "too_late": col("parent_at") > col("child_at") + lit(self.grace),
                "deferred": col("parent_at") > col("child_at"),
            }
        )
        return (
            lookup(child_df, parent_df, self._key)
            .select(
                *self._child_columns, least("parent_at", "earliest").alias("parent_at")
            )
            .withColumn("outcome", outcome)
            .where("outcome IS NOT NULL")
        )
