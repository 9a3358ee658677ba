"""Normalize a table by extracting repeated values into a lookup table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablewright.functions.columns import any_of
from tablewright.operators.joins import lookup
from tablewright.operators.ordering import number_rows


def extract_lookup(
    df: DataFrame, columns: Mapping[str, str], id_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with ``columns`` replaced by ``id_column``, along with the new lookup table.

    ``columns`` maps columns or struct fields of ``df`` to their names in the lookup table. The
    lookup table has one row per distinct combination, using null-safe equality. Surrogate keys are
    assigned consecutively from 1 in ascending order, nulls first. A row whose values are all null
    gets a null id.
    """
    lookup_columns = list(columns.values())
    combinations = df.select(*columns).toDF(*lookup_columns)
    combinations = combinations.where(
        any_of(col(name).isNotNull() for name in lookup_columns)
    ).distinct()
    lookup_table = number_rows(combinations, lookup_columns, id_column).select(
        id_column, *lookup_columns
    )

    normalized_df = lookup(df, lookup_table, columns, null_safe=True)
    for path in columns:
        column, _, field = path.partition(".")
        if field:
            normalized_df = normalized_df.withColumn(
                column, col(column).dropFields(field)
            )
        else:
            normalized_df = normalized_df.drop(column)
    return normalized_df, lookup_table
