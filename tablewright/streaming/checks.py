"""Streaming data quality checks: incremental audits and duplicate key detection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, find_in_set, lit, struct, zeroifnull

from tablewright.functions.columns import Names, as_names, filled
from tablewright.model import (
    Constraint,
    ForeignKey,
    ModelError,
    NotNull,
    Rule,
    index_by_label,
)
from tablewright.operators.checks import check_unique
from tablewright.operators.flagging import VIOLATIONS_COLUMN, flag_rows
from tablewright.sources.versions import DraftVersion
from tablewright.streaming.job import StreamJob
from tablewright.streaming.keyed_table import KeyedTable
from tablewright.streaming.source import deduplicate_stream


def audit_stream(
    stream: DataFrame,
    constraints: Sequence[Constraint],
    parents: Mapping[str, DataFrame],
    by: Names,
    report: str = "report",
) -> StreamJob:
    """Maintain table ``report`` with ``n_rows`` and violations per constraint, grouped by ``by``.

    Each batch's counts are added to the stored totals, so a late row updates its group no matter
    how old it is. The report is rewritten on every batch, so ``by`` should have low cardinality,
    such as a date. ``parents`` holds the static tables referenced by foreign keys.
    """
    if not all(
        isinstance(constraint, NotNull | Rule | ForeignKey)
        for constraint in constraints
    ):
        raise ModelError(
            "a running audit takes not-null constraints, rules and foreign keys"
        )
    by, constraint_names = as_names(by), list(index_by_label(constraints))

    def process_batch(batch_df: DataFrame, draft: DraftVersion) -> None:
        violation_flags = [
            zeroifnull(find_in_set(lit(name), col(VIOLATIONS_COLUMN))) > 0
            for name in constraint_names
        ]
        counts_df = flag_rows(batch_df, constraints, parents).select(
            *by,
            lit(1).alias("n_rows"),
            *(
                flag.cast("int").alias(name)
                for name, flag in zip(constraint_names, violation_flags)
            ),
        )
        if report in draft:
            counts_df = counts_df.unionByName(draft.read(report))
        totals = (F.sum(name).alias(name) for name in ["n_rows", *constraint_names])
        draft.replace(report, counts_df.groupBy(*by).agg(*totals))

    return StreamJob(stream, process_batch)


def watch_unique(
    stream: DataFrame, id_column: str, time_column: str, findings: KeyedTable
) -> StreamJob:
    """Upsert into ``findings`` each value of ``findings.key`` that is duplicated in ``stream``.

    Rows with the same ``id_column`` are redeliveries, not violations. Each finding has the key,
    ``n_rows``, ``first_id`` (earliest by ``time_column``, then lowest id) and ``last_at``.
    """
    keyed_df = stream.select(id_column, time_column, *as_names(findings.key)).where(
        filled(findings.key)
    )
    duplicates_df = check_unique(
        deduplicate_stream(keyed_df, id_column),
        findings.key,
        first_id=F.min(struct(time_column, id_column))[id_column],
        last_at=F.max(time_column),
    )

    def process_batch(batch_df: DataFrame, draft: DraftVersion) -> None:
        findings.upsert(draft, batch_df.withColumn("deleted", lit(False)))

    return StreamJob(duplicates_df, process_batch, stateful=True)
