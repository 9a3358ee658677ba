"""Materialized aggregate views with incremental refresh."""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tablewright.functions.columns import Names, as_names
from tablewright.sources.versions import DraftVersion, VersionStore


@dataclass(frozen=True)
class MaterializedView:
    """An aggregate view of an append-only table, stored by partition in a ``VersionStore``.

    The view stores subtotals per ``partition_by``, ``group_by`` and ``distinct``, the columns used
    for distinct counts. A subtotal has ``n_rows``, the sum of each column in ``sums`` and the
    latest ``arrived_at``, which is never null. The summary computes ``measures`` over those
    subtotals, per ``partition_by`` and ``group_by``.

    Every version records a watermark (the latest arrival time processed) and row counts per
    partition. A refresh therefore never counts a row twice or rewrites unaffected partitions.
    """

    store: VersionStore
    name: str
    arrived_at: str
    partition_by: str
    measures: Mapping[str, Column]
    group_by: Names = ()
    distinct: Names = ()
    sums: Names = ()

    def refresh(self, df: DataFrame) -> None:
        """Merge the rows of ``df`` that arrived after the watermark into the view."""
        watermark, stored_counts = self._consumed()
        if watermark is not None:
            df = df.where(~self._arrived_by(df, watermark))
        new_counts, new_watermark = self._census(df)
        if new_counts or self.name not in self.store.version():
            self._publish(
                df,
                new_counts,
                new_watermark,
                stored_counts + new_counts,
                merge=bool(stored_counts),
            )

    def take_in_stragglers(self, source_df: DataFrame) -> None:
        """Rebuild the partitions where ``source_df`` has late rows at or before the watermark.

        This scans two columns of the whole table. Raises ``ValueError`` if the table has lost rows.
        """
        watermark, stored_counts = self._consumed()
        if watermark is None:
            return
        eligible_df = source_df.where(self._arrived_by(source_df, watermark))
        source_counts, _ = self._census(eligible_df)
        if stored_counts - source_counts:
            raise ValueError(
                f"{self.name} holds rows that its table lacks; build a new view"
            )
        if late_counts := source_counts - stored_counts:
            partition = col(self.partition_by).cast("string")
            is_stale = coalesce(
                partition.isin(list(late_counts.keys() - {None})), lit(False)
            )
            rebuild_df = eligible_df.where(
                is_stale | (partition.isNull() & lit(None in late_counts))
            )
            self._publish(
                rebuild_df, late_counts, watermark, source_counts, merge=False
            )

    def read(self) -> DataFrame:
        """Read the stored summary."""
        return self.store.version().read(self.name)

    def _consumed(self) -> tuple[str | None, Counter]:
        metadata = self.store.version().notes(self.name)
        return metadata.get("through"), Counter(dict(metadata.get("rows", [])))

    def _arrived_by(self, df: DataFrame, watermark: str) -> Column:
        return col(self.arrived_at) <= lit(watermark).cast(
            df.schema[self.arrived_at].dataType
        )

    def _census(self, df: DataFrame) -> tuple[Counter, str | None]:
        """Return the row count per partition and the latest arrival time.

        Partition values and the arrival time are cast to strings.
        """
        per_partition = df.groupBy(
            col(self.partition_by).cast("string").alias("value")
        ).agg(count("*").alias("n"), F.max(self.arrived_at).alias("at"))
        stats = per_partition.withColumn("moment", col("at").cast("string")).collect()
        latest_arrival = max(stats, key=lambda row: row.at).moment if stats else None
        return Counter({row.value: row.n for row in stats}), latest_arrival

    def _publish(
        self,
        df: DataFrame,
        changed_partitions: Counter,
        watermark: str | None,
        row_counts: Counter,
        merge: bool,
    ) -> None:
        metadata = {"through": watermark, "rows": sorted(row_counts.items(), key=str)}
        state_hash = hashlib.sha256(json.dumps(metadata).encode()).hexdigest()[:16]
        draft = DraftVersion(self.store.version(), f"{self.name}-{state_hash}")
        subtotals_table = f"{self.name}_subtotals"
        partitions = list(changed_partitions)
        group_cols = [self.partition_by, *as_names(self.group_by)]
        grain_cols = [*group_cols, *as_names(self.distinct)]
        sum_cols = ["n_rows", *as_names(self.sums)]

        df = df.withColumn("n_rows", lit(1)).select(
            *grain_cols, *sum_cols, self.arrived_at
        )
        if merge:
            df = df.unionByName(draft.read(subtotals_table, partitions))
        subtotals = df.groupBy(*grain_cols).agg(
            *(F.sum(_widen_for_sum(df, name)).alias(name) for name in sum_cols),
            F.max(self.arrived_at).alias(self.arrived_at),
        )
        draft.replace_partitions(subtotals_table, subtotals, self.partition_by)
        measures = (measure.alias(name) for name, measure in self.measures.items())
        summary = (
            draft.read(subtotals_table, partitions).groupBy(*group_cols).agg(*measures)
        )
        draft.replace_partitions(self.name, summary, self.partition_by)
        draft.note(self.name, metadata)
        draft.publish()


def _widen_for_sum(df: DataFrame, name: str) -> Column:
    """Widen a decimal column to maximum precision so repeated sums keep the same type."""
    scale = getattr(df.schema[name].dataType, "scale", None)
    return col(name) if scale is None else col(name).cast(f"decimal(38,{scale})")
