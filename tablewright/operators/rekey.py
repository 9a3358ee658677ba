"""Change key values and propagate the changes to foreign keys, like ``ON UPDATE CASCADE``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tablewright.functions.columns import Names, as_names
from tablewright.model import Model
from tablewright.operators.joins import lookup
from tablewright.operators.ordering import number_rows

Tables = Mapping[str, DataFrame]


def remap_foreign_keys(
    model: Model,
    tables: Tables,
    table_name: str,
    key: str,
    key_mapping: DataFrame,
    keep_others: bool = True,
) -> dict[str, DataFrame]:
    """Remap every foreign key that references ``key`` of ``table_name`` and return all tables.

    ``key_mapping`` has two columns: the old key, which must be unique, and its replacement.
    Unmapped values are left unchanged, or set to null if ``keep_others`` is false.
    """
    tables = dict(tables)
    for table in model:
        columns = {
            column
            for foreign_key in table.foreign_keys
            for column, parent_column in foreign_key.on.items()
            if (foreign_key.parent, parent_column) == (table_name, key)
        }
        for column in sorted(columns):
            tables[table.name] = _remap_column(
                tables[table.name], column, key_mapping, keep_others
            )
    return tables


def renumber_keys(
    model: Model, tables: Tables, table_name: str, key: str, order: Names = ()
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Renumber the unique ``key`` of ``table_name`` from 1, sorted by ``order`` and the old key.

    Returns all tables and the mapping from ``old_id`` to ``new_id``. Orphaned foreign keys are set
    to null, since their old values could otherwise reference unrelated rows after renumbering.
    """
    order = [*as_names(order), key]
    numbered = number_rows(tables[table_name].select(*order), order, "new_id")
    key_mapping = numbered.select(col(key).alias("old_id"), "new_id")
    renumbered = {
        **tables,
        table_name: _remap_column(
            tables[table_name], key, key_mapping, keep_others=False
        ),
    }
    return (
        remap_foreign_keys(
            model, renumbered, table_name, key, key_mapping, keep_others=False
        ),
        key_mapping,
    )


def _remap_column(
    df: DataFrame, column: str, key_mapping: DataFrame, keep_others: bool
) -> DataFrame:
    value = coalesce("_new", column) if keep_others else col("_new")
    joined = lookup(df, key_mapping.toDF("_old", "_new"), {column: "_old"})
    return joined.withColumn(column, value).drop("_new")
