"""Restore referential integrity by inserting a placeholder row for each missing parent."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablewright.functions.columns import Expression, as_column, quoted
from tablewright.model import Model, ModelError, Table
from tablewright.operators.bags import count_rows_by_key
from tablewright.session import run_in_parallel
from tablewright.sources.scratch import materialize


@dataclass(frozen=True)
class OrphanRepairResult:
    """All ``tables`` after a repair, and the keys ``added`` to each parent table.

    Each added key includes ``n_adopted``, the number of orphan rows that referenced it.
    """

    tables: dict[str, DataFrame]
    added: dict[str, DataFrame]


def adopt_orphans(
    model: Model,
    tables: Mapping[str, DataFrame],
    defaults: Mapping[str, Mapping[str, Expression]] | None = None,
) -> OrphanRepairResult:
    """Insert one placeholder row for each referenced key that is missing from its parent table.

    A placeholder contains its key, the ``defaults`` for its table, and nulls elsewhere. Child
    tables are repaired first, so a placeholder that references another table also gets a parent.
    Keys containing a null are ignored, existing rows are unchanged, and the repair is idempotent.

    Only keys are shuffled, pre-aggregated per task, so even a hot key costs one row per task.
    """
    tables, added = dict(tables), {}
    spark = next(iter(tables.values())).sparkSession
    references = defaultdict(list)
    for table in model:
        for foreign_key in table.foreign_keys:
            references[foreign_key.parent].append((table.name, foreign_key))

    def find_missing_keys(parent: Table) -> DataFrame:
        key, *other_keys = {fk.parent_columns for _, fk in references[parent.name]}
        if other_keys:
            raise ModelError(
                f"placeholders need all references to {parent.name} to use one key"
            )
        children = [(tables[name], fk.columns) for name, fk in references[parent.name]]
        orphan_counts = count_rows_by_key(
            [(tables[parent.name], key), *children]
        ).where("complete AND n_0 = 0")
        n_orphans = sum(col(f"n_{i + 1}") for i in range(len(children)))
        key_columns = (col(f"key_{i}").alias(name) for i, name in enumerate(key))
        return materialize(
            orphan_counts.select(*key_columns, n_orphans.alias("n_adopted"))
        )

    for generation in reversed(model.generations()):
        parents = [table for table in generation if table.name in references]
        for parent, missing_keys in zip(
            parents, run_in_parallel(spark, find_missing_keys, parents)
        ):
            parent_df, added[parent.name] = tables[parent.name], missing_keys
            values = dict((defaults or {}).get(parent.name, {}))
            values |= {name: quoted(name) for name in missing_keys.columns[:-1]}
            placeholder_columns = (
                as_column(values.get(field.name, "NULL")).cast(field.dataType)
                for field in parent_df.schema
            )
            tables[parent.name] = parent_df.union(
                missing_keys.select(*placeholder_columns)
            )
    return OrphanRepairResult(tables, added)
