"""Database subsetting that preserves referential integrity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from tablewright.functions.columns import Names, any_of, as_names, filled
from tablewright.model import Model
from tablewright.operators.joins import mark_matched
from tablewright.sources.parquet import save_table, table_path

Link = tuple[DataFrame, dict[str, str]]


def sample_subset(
    model: Model,
    tables: Mapping[str, DataFrame],
    root_table: str,
    key: Names,
    fraction: float,
    output_dir: str,
    seed: int = 0,
) -> dict[str, DataFrame]:
    """Save a random ``fraction`` of ``root_table`` along with its related rows.

    Descendants of the sampled rows are included recursively. Ancestor tables contribute only the
    referenced rows. Self-referencing foreign keys are not followed. Sampling depends only on
    ``seed`` and each row's ``key``, so it is deterministic across row orders and task retries.
    Returns the tables as saved in ``output_dir``.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie between 0 and 1")
    subset: dict[str, DataFrame] = {}

    def save(table: str, df: DataFrame) -> None:
        subset[table] = save_table(df, table_path(output_dir, table))

    save(root_table, tables[root_table].where(_uniform_hash(key, seed) < fraction))
    for table in model.parents_first():
        parents = [
            (subset[fk.parent], fk.on)
            for fk in table.foreign_keys
            if fk.parent in subset
        ]
        if parents and table.name not in subset:
            save(table.name, _select_child_rows(tables[table.name], parents))
    for table in reversed(model.parents_first()):
        children = [
            (subset[child], dict(zip(fk.parent_columns, fk.columns)))
            for child in subset
            for fk in model[child].foreign_keys
            if fk.parent == table.name
        ]
        if children and table.name not in subset:
            save(table.name, _select_parent_rows(tables[table.name], children))
    return subset


def _uniform_hash(key: Names, seed: int) -> Column:
    """Hash ``key`` to a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *as_names(key)), 11) / float(2**53)


def _add_match_flags(df: DataFrame, links: list[Link]) -> tuple[DataFrame, list[str]]:
    flag_cols = [f"_linked_{i}" for i in range(len(links))]
    for (related_df, on), flag in zip(links, flag_cols):
        df = mark_matched(df, related_df, on, flag)
    return df, flag_cols


def _select_child_rows(df: DataFrame, parents: list[Link]) -> DataFrame:
    """Return rows that reference at least one parent in the subset and none outside it."""
    flagged_df, flag_cols = _add_match_flags(df, parents)
    is_orphan = any_of(
        filled(list(on)) & ~col(flag) for (_, on), flag in zip(parents, flag_cols)
    )
    return flagged_df.where(any_of(map(col, flag_cols)) & ~is_orphan).drop(*flag_cols)


def _select_parent_rows(df: DataFrame, children: list[Link]) -> DataFrame:
    flagged_df, flag_cols = _add_match_flags(df, children)
    return flagged_df.where(any_of(map(col, flag_cols))).drop(*flag_cols)
