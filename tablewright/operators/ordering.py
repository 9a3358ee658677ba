"""Row numbers, ranks, running sums and lag/lead without sending a whole group to one task.

A window function processes each partition in a single task, which does not scale to a whole table
or to a skewed key that holds a third of it. Instead, the rows are range-partitioned by a total
order into evenly sized *slices*, so a large group spans many slices. Each slice is processed
independently and then adjusted using aggregates of the other slices. These have at most two rows
per slice and are therefore safe to broadcast.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    from_json,
    get,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tablewright.functions.columns import Expression, Names, as_column, as_names
from tablewright.operators.joins import lookup
from tablewright.sources.scratch import materialize

Order = Sequence[str | Column]

SLICE_COLUMN = "_slice"
POSITION_COLUMN = "_position"


def number_rows(df: DataFrame, order: Order, name: str) -> DataFrame:
    """Add consecutive row numbers from 1 as column ``name``. ``order`` must be a total order."""
    sliced = _range_partition(df, order)
    return sliced.withColumn(name, _row_number(sliced)[0]).drop(
        SLICE_COLUMN, POSITION_COLUMN
    )


def rank_rows(
    df: DataFrame, by: str, tie_break: Names, descending: bool = False
) -> DataFrame:
    """Rank the rows of ``df`` globally by the column ``by``.

    Adds ``place`` (1 to N, ties broken by ``tie_break``), ``rank`` (the lowest ``place`` among
    rows with the same value) and ``n_ranked`` (N).
    """
    sliced = _range_partition(
        df, [desc(by) if descending else asc(by), *as_names(tie_break)]
    )
    row_number, n_rows = _row_number(sliced)
    ties = OrderedGroups(
        sliced.withColumn("place", row_number), (by,), _first_row_per_slice(sliced)
    )
    ranked = ties.annotate(running_sum={"_tie_no": lit(1)}).rows()
    return ranked.withColumns(
        {"rank": expr("place - _tie_no + 1"), "n_ranked": lit(n_rows).cast("long")}
    ).drop("_tie_no")


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key and sorted within each group, supporting groups of any size.

    ``openers`` holds the first row of each slice. Only their groups can span multiple slices.
    """

    sliced: DataFrame
    key: tuple[str, ...]
    openers: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: Names, order: Order) -> OrderedGroups:
        """Group ``df`` by ``key``. ``order`` must be a total order within each group."""
        key = as_names(key)
        sliced = _range_partition(df, [*key, *order])
        return cls(sliced, key, _first_row_per_slice(sliced))

    def where(self, condition: Expression) -> OrderedGroups:
        """Filter the rows by ``condition``, preserving their order."""
        return replace(self, sliced=self.sliced.where(condition))

    def numbered(self, name: str) -> OrderedGroups:
        """Add row numbers from 1 across all groups as column ``name``. Call before ``where``."""
        return replace(
            self, sliced=self.sliced.withColumn(name, _row_number(self.sliced)[0])
        )

    def rows(self) -> DataFrame:
        """Return the rows as a DataFrame without the internal columns."""
        return self.sliced.drop(SLICE_COLUMN, POSITION_COLUMN)

    def annotate(
        self,
        running_sum: Mapping[str, Expression] | None = None,
        previous: Mapping[str, Expression] | None = None,
        following: Mapping[str, Expression] | None = None,
        latest: Mapping[str, Expression] | None = None,
    ) -> OrderedGroups:
        """Add window columns over each group. Each argument maps new column names to expressions.

        ``running_sum`` sums up to and including the current row, treating null as 0. ``previous``
        and ``following`` return the lag and lead values, or null at the group boundaries.
        ``latest`` returns the last non-null value up to and including the current row.
        """
        row_window = Window.partitionBy(SLICE_COLUMN, *self.key).orderBy(
            POSITION_COLUMN
        )
        slice_window = Window.partitionBy(*self.key).orderBy(SLICE_COLUMN)
        slice_aggs, carry_exprs, columns = {}, {}, {}

        for name, expression in (running_sum or {}).items():
            value = zeroifnull(as_column(expression))
            carry_value = col("_carry")[name]
            slice_aggs[name] = F.sum(value)
            carry_exprs[name] = F.sum(name).over(
                slice_window.rowsBetween(Window.unboundedPreceding, -1)
            )
            local_sum = F.sum(value).over(
                row_window.rowsBetween(Window.unboundedPreceding, 0)
            )
            columns[name] = local_sum + zeroifnull(carry_value)

        for name, expression in (latest or {}).items():
            value = as_column(expression)
            prior_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
            slice_aggs[name] = max_by(
                value, when(value.isNotNull(), col(POSITION_COLUMN))
            )
            carry_exprs[name] = last(name, ignorenulls=True).over(prior_slices)
            running_window = row_window.rowsBetween(Window.unboundedPreceding, 0)
            local_last = last(value, ignorenulls=True).over(running_window)
            columns[name] = coalesce(local_last, col("_carry")[name])

        directions = [(previous, lag, max_by), (following, lead, min_by)]
        for expressions, offset_fn, boundary_agg in directions:
            for name, expression in (expressions or {}).items():
                value = as_column(expression)
                carry_value = col("_carry")[name]
                slice_aggs[name] = boundary_agg(value, POSITION_COLUMN)
                carry_exprs[name] = offset_fn(name).over(slice_window)
                at_boundary = offset_fn(POSITION_COLUMN).over(row_window).isNull()
                columns[name] = when(at_boundary, carry_value).otherwise(
                    offset_fn(value).over(row_window)
                )

        slice_keys = [SLICE_COLUMN, *self.key]
        carry_df = (
            lookup(
                self.sliced, broadcast(self.openers), self.key, "semi", null_safe=True
            )
            .groupBy(*slice_keys)
            .agg(*(agg_expr.alias(name) for name, agg_expr in slice_aggs.items()))
            .withColumns(carry_exprs)
            .select(*slice_keys, struct(*carry_exprs).alias("_carry"))
        )
        joined = lookup(self.sliced, broadcast(carry_df), slice_keys, null_safe=True)
        return replace(self, sliced=joined.withColumns(columns).drop("_carry"))


def _range_partition(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition ``df``, adding each row's slice id and zero-based position in the slice.

    The range boundaries come from sampling, so the result is materialized to keep them stable.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The lower 33 bits of this id hold the row index within the partition.
    position = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    return materialize(
        sorted_df.withColumns(
            {SLICE_COLUMN: spark_partition_id(), POSITION_COLUMN: position}
        )
    )


def _first_row_per_slice(sliced: DataFrame) -> DataFrame:
    return sliced.where(col(POSITION_COLUMN) == 0)


def _row_number(sliced: DataFrame) -> tuple[Column, int]:
    """Return the global row number expression and the total row count.

    Only one count per slice is collected; the rows themselves are not shuffled again.
    """
    sizes = dict(sliced.groupBy(SLICE_COLUMN).count().collect())
    slice_ids = range(max(sizes, default=0) + 1)
    *starts, end = itertools.accumulate(
        (sizes.get(slice_id, 0) for slice_id in slice_ids), initial=1
    )
    start = get(from_json(lit(json.dumps(starts)), "array<bigint>"), SLICE_COLUMN)
    return start + col(POSITION_COLUMN), end - 1
