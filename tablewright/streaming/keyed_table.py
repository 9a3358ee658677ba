"""A merge-on-read table for frequent upserts and deletes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tablewright.functions.columns import Names
from tablewright.operators.dedupe import latest_rows
from tablewright.operators.joins import anti_join
from tablewright.sources.versions import DraftVersion, Version


@dataclass(frozen=True)
class KeyedTable:
    """The table ``name`` in a ``VersionStore``, with one row per ``key``.

    Rewriting a large table for every small batch would cost far more than the batch itself, so
    changes are stored separately and merged on read. Once they exceed ``fold_share`` of the base
    table's size they are compacted into it, which keeps the total rewrite cost proportional to
    the volume of changes.
    """

    name: str
    key: Names
    fold_share: float = 0.2

    def upsert(self, draft: DraftVersion, changes: DataFrame) -> None:
        """Apply ``changes``, which needs at most one row per key and a boolean ``deleted`` flag."""
        versioned_df = changes.withColumn("changed_in", lit(draft.number))
        if self.name not in draft:
            draft.replace(self.name, changes.where("NOT deleted").drop("deleted"))
        elif draft.size_in_bytes(
            self._pending
        ) <= self.fold_share * draft.size_in_bytes(self.name):
            draft.append(self._pending, versioned_df)
        else:
            pending_df = versioned_df.unionByName(draft.read(self._pending))
            draft.replace(self.name, self._applied(draft.read(self.name), pending_df))
            draft.forget(self._pending)

    def read(self, version: Version) -> DataFrame:
        """Read the table as of ``version``, merging in any pending changes."""
        base_df = version.read(self.name)
        if self._pending in version:
            return self._applied(base_df, version.read(self._pending))
        return base_df

    @property
    def _pending(self) -> str:
        return f"{self.name}_pending"

    def _applied(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        upserted_df = latest_rows(changes, self.key, "changed_in").where("NOT deleted")
        unchanged_df = anti_join(base_df, changes, self.key)
        return unchanged_df.unionByName(upserted_df.drop("deleted", "changed_in"))
