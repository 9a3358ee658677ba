"""Helpers for handling column names and combining conditions."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    expr,
    inline,
    lit,
    nullif,
    struct,
    when,
)

Names = str | Sequence[str]
Expression = str | Column


def as_names(columns: Names) -> tuple[str, ...]:
    """Normalize a column name or a sequence of names to a tuple."""
    return (columns,) if isinstance(columns, str) else tuple(columns)


def as_column(expression: Expression) -> Column:
    """Convert a SQL expression string to a Column, or return an existing Column unchanged."""
    return expr(expression) if isinstance(expression, str) else expression


def quoted(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def split_column_path(path: str) -> list[str]:
    """Split a path such as ``address.city`` into names. Backticks quote special characters."""
    parts = re.findall(r"`((?:[^`]|``)*)`|([^.]+)", path)
    return [
        unquoted_part or quoted_part.replace("``", "`")
        for quoted_part, unquoted_part in parts
    ]


def quote_column_path(path: str) -> str:
    """Quote each part of a column or struct field path such as ``address.city``."""
    return ".".join(map(quoted, split_column_path(path)))


def sql_text(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. The result is true if there are none."""
    return reduce(operator.and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. The result is false if there are none."""
    return reduce(operator.or_, list(conditions) or [lit(False)])


def filled(columns: Names) -> Column:
    """Return a condition that is true when all of ``columns`` are non-null."""
    return all_of(col(name).isNotNull() for name in as_names(columns))


def is_true(predicate: Expression) -> Column:
    """Coalesce ``predicate`` to false, so that negating it keeps the rows where it was null."""
    return coalesce(as_column(predicate), lit(False))


def key_value(columns: Names) -> Column:
    """Return a single or composite key as one comparable value, or null if any part is null."""
    columns = as_names(columns)
    if len(columns) == 1:
        return col(columns[0])
    parts = [col(name).alias(f"part_{i}") for i, name in enumerate(columns)]
    return when(filled(columns), struct(*parts))


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated labels of all true conditions, or null if none match."""
    labels = [when(conditions[label], label) for label in sorted(conditions)]
    return nullif(concat_ws(",", *labels), lit(""))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(None).cast("string"))


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator expression with one row per record. Values may be Columns or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))
