"""Streaming table writes: validated inserts and change data capture (CDC) merges."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tablewright.model import ModelError, Table, Unique
from tablewright.operators.changelog import ChangeLog, get_latest_edits
from tablewright.operators.flagging import VIOLATIONS_COLUMN, flag_rows
from tablewright.sources.versions import DraftVersion
from tablewright.streaming.job import StreamJob
from tablewright.streaming.keyed_table import KeyedTable
from tablewright.streaming.source import deduplicate_stream


def insert_stream(
    stream: DataFrame, table: Table, id_column: str, parents: Mapping[str, DataFrame]
) -> StreamJob:
    """Append the valid rows of ``stream`` to the table, and the rest to ``<table>_rejected``.

    Redelivered rows are deduplicated on ``id_column``, with no time limit. Rejected rows list their
    violations in the ``broken`` column. ``parents`` holds the static tables referenced by foreign
    keys. Enforcing uniqueness on other columns would make the result depend on arrival order; use
    ``watch_unique`` to report those violations instead.
    """
    for constraint in table.constraints:
        if isinstance(constraint, Unique) and id_column not in constraint.columns:
            raise ModelError(
                f"a stream cannot enforce {constraint.name}; use watch_unique"
            )
    constraints = [c for c in table.constraints if not isinstance(c, Unique)]

    def process_batch(batch_df: DataFrame, draft: DraftVersion) -> None:
        flagged_df = flag_rows(batch_df, constraints, parents)
        draft.append_split(
            table.name, f"{table.name}_rejected", flagged_df, VIOLATIONS_COLUMN
        )

    return StreamJob(
        deduplicate_stream(stream, id_column), process_batch, stateful=True
    )


def merge_stream(
    changes: DataFrame, change_log: ChangeLog, target: KeyedTable
) -> StreamJob:
    """Merge the latest change per key into ``target``, even if ``changes`` arrive out of order.

    The streaming state holds the latest change for each key, including tombstones, so a stale
    change that arrives late neither overwrites a newer one nor restores a deleted row.
    """
    return StreamJob(
        get_latest_edits(changes, change_log),
        lambda df, draft: target.upsert(draft, df),
        stateful=True,
    )
