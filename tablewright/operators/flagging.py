"""Flag each row of a table with all the constraints it violates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tablewright.functions.columns import filled, concat_matching_labels, quoted
from tablewright.model import (
    Constraint,
    ForeignKey,
    NotNull,
    Rule,
    Unique,
    index_by_label,
)
from tablewright.operators.bags import count_rows_by_key
from tablewright.operators.joins import lookup, semi_join
from tablewright.session import run_in_parallel
from tablewright.sources.scratch import materialize

VIOLATIONS_COLUMN = "broken"


def flag_rows(
    df: DataFrame,
    constraints: Sequence[Constraint],
    tables: Mapping[str, DataFrame],
    existing: DataFrame | None = None,
    *,
    keys_first: bool = False,
) -> DataFrame:
    """Add a ``broken`` column with the sorted, comma-separated names of violated constraints.

    The column is null for valid rows. ``tables`` contains the parent tables of the foreign keys.
    All rows that share a unique key violate it, as does any row whose key is already in
    ``existing``. Cardinality depends on a parent and all its children, so it is left to the audit.

    Use ``keys_first`` for full tables. It materializes the violating keys up front, so Spark knows
    how few there are and can flag the rows without shuffling ``df``.
    """
    if VIOLATIONS_COLUMN in df.columns:
        raise ValueError(f"the rows already have a column named {VIOLATIONS_COLUMN}")
    constraints_by_label = index_by_label(constraints)
    violating_keys = {
        label: _find_violating_keys(df, constraint, tables, existing)
        for label, constraint in constraints_by_label.items()
        if isinstance(constraint, ForeignKey | Unique)
    }
    if keys_first:
        materialized = run_in_parallel(
            df.sparkSession, materialize, violating_keys.values()
        )
        violating_keys = dict(zip(violating_keys, materialized))

    flagged, violations = df, {}
    for label, constraint in constraints_by_label.items():
        if isinstance(constraint, NotNull):
            violations[label] = ~filled(constraint.columns)
        elif isinstance(constraint, Rule):
            violations[label] = ~expr(constraint.predicate)
        elif label in violating_keys:
            keys = violating_keys[label]
            flag_col = f"_mark_{len(violations)}"
            join_keys = dict(zip(constraint.columns, keys.columns))
            flagged = lookup(
                flagged, keys.withColumn(flag_col, lit(True)), join_keys, keys_like=df
            )
            violations[label] = col(flag_col)
    return flagged.select(
        *map(quoted, df.columns),
        concat_matching_labels(violations).alias(VIOLATIONS_COLUMN),
    )


def _find_violating_keys(
    df: DataFrame,
    constraint: ForeignKey | Unique,
    tables: Mapping[str, DataFrame],
    existing: DataFrame | None,
) -> DataFrame:
    """Return the keys in ``df`` that have no parent or are duplicated in new or existing rows."""
    key_cols = [f"key_{i}" for i in range(len(constraint.columns))]
    sources = [(df, constraint.columns)]
    if isinstance(constraint, ForeignKey):
        sources.append((tables[constraint.parent], constraint.parent_columns))
        is_violation = "n_1 = 0"
    elif existing is None:
        is_violation = "n_0 > 1"
    else:
        # For a small batch, this semi join filters the existing keys without shuffling them.
        sources.append(
            (semi_join(existing, df, constraint.columns), constraint.columns)
        )
        is_violation = "n_0 + n_1 > 1"
    return (
        count_rows_by_key(sources)
        .where(f"complete AND {is_violation}")
        .select(*key_cols)
    )
