"""Table statistics that are small enough to collect and analyse on the driver.

Their size depends only on the number of columns, and computing them shuffles no input rows.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct
from pyspark.sql.types import (
    DataType,
    DateType,
    DatetimeType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from tablewright.functions.columns import key_value, quoted, quote_column_path
from tablewright.operators.sketches import distinct_estimate

# Minimum number of most frequent values to track per column.
TOP_VALUES = 64

# Data types eligible for key columns.
KEY_TYPES = (IntegralType, StringType, DateType)


@dataclass(frozen=True)
class TableStats:
    """Statistics for the columns and struct fields of a table, sorted by name.

    ``distinct_rows`` is the estimated row count after removing exact duplicates.
    Each entry of ``columns`` has the non-null count ``filled`` and, for key types, the approximate
    ``distinct`` count and the ``top`` values with their frequencies. Numeric columns also have
    ``negative``, ``zero`` and ``above_one`` counts, and string columns have ``blank`` and ``wordy``
    (multi-word) counts.
    ``orders`` counts, per ordered pair of datetime columns, the rows where both are non-null
    (``filled``) and where the first is ``before`` the second. ``codes`` has the value counts of
    each categorical column.
    """

    name: str
    n_rows: int
    distinct_rows: int
    types: dict[str, DataType]
    columns: dict[str, Row]
    orders: dict[tuple[str, str], Row]
    codes: dict[str, dict[str, int]]

    def agreement(self, path: str) -> float:
        """Estimate the probability that two random rows have the same value in a key column."""
        stats = self.columns[path]
        # The sketch overestimates frequencies by up to a few thousandths, so ignore small ones.
        frequencies = [
            n / stats.filled for _, n in stats.top if n >= stats.filled / TOP_VALUES / 2
        ]
        n_others = max(stats.distinct - len(frequencies), 1)
        return (
            sum(freq**2 for freq in frequencies)
            + max(1 - sum(frequencies), 0) ** 2 / n_others
        )


def collect_table_stats(table_name: str, df: DataFrame, max_codes: int) -> TableStats:
    """Compute statistics for ``df`` in a single scan.

    String columns with at most ``max_codes`` frequently repeated values are treated as categorical.
    """
    types = dict(sorted(_iter_leaf_fields(df.schema), key=lambda leaf: leaf[0]))
    hashable_cols = [
        path
        for path in types
        if not re.search("map<|variant", types[path].simpleString())
    ]
    datetime_cols = [path for path in types if isinstance(types[path], DatetimeType)]
    pairs = [
        (a, b)
        for a, b in itertools.permutations(datetime_cols, 2)
        if types[a] == types[b]
    ]
    top_k = max(TOP_VALUES, 2 * max_codes)
    n_rows, distinct_rows, *summaries = df.agg(
        count("*"),
        distinct_estimate(struct(*hashable_cols)),
        *(_column_summary(path, data_type, top_k) for path, data_type in types.items()),
        *itertools.starmap(_order_summary, pairs),
    ).first()
    column_stats = dict(zip(types, summaries))
    order_stats = dict(zip(pairs, summaries[len(types) :]))
    category_counts = {
        path: dict(stats.top)
        for path, stats in column_stats.items()
        if isinstance(types[path], StringType)
        and stats.filled >= n_rows / 2
        and 1 < stats.distinct <= min(max_codes, stats.filled / 10)
    }
    return TableStats(
        table_name,
        n_rows,
        distinct_rows,
        types,
        column_stats,
        order_stats,
        category_counts,
    )


def summarize_keys(df: DataFrame, keys: Sequence[Sequence[str]]) -> list[Row]:
    """Compute each key's non-null (``filled``) and approximate ``distinct`` counts in one scan."""
    summaries = (
        struct(count(value).alias("filled"), distinct_estimate(value).alias("distinct"))
        for value in map(key_value, keys)
    )
    return list(df.agg(*summaries).first())


def _iter_leaf_fields(
    schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, DataType]]:
    for field in schema:
        path = prefix + (
            field.name if re.fullmatch(r"\w+", field.name) else quoted(field.name)
        )
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(field.dataType, f"{path}.")
        else:
            yield path, field.dataType


def _conditional_counts(**conditions: str) -> list[Column]:
    return [
        expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]


def _column_summary(path: str, data_type: DataType, top_k: int) -> Column:
    col, aggregates = quote_column_path(path), []
    if isinstance(data_type, NumericType):
        aggregates = _conditional_counts(
            negative=f"{col} < 0", zero=f"{col} = 0", above_one=f"{col} > 1"
        )
    elif isinstance(data_type, StringType):
        aggregates = _conditional_counts(
            blank=f"trim({col}) = ''", wordy=f"contains(trim({col}), ' ')"
        )
    if isinstance(data_type, KEY_TYPES):
        aggregates.append(distinct_estimate(F.col(path)).alias("distinct"))
        # The sketch is exact when it has more counters than there are distinct values.
        aggregates.append(expr(f"approx_top_k({col}, {top_k}, {16 * top_k}) AS top"))
    return struct(count(path).alias("filled"), *aggregates)


def _order_summary(first: str, second: str) -> Column:
    is_before = f"{quote_column_path(first)} < {quote_column_path(second)}"
    return struct(
        *_conditional_counts(filled=f"({is_before}) IS NOT NULL", before=is_before)
    )
