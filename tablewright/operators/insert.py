"""Batch inserts and initial loads that enforce the database's constraints."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_sort,
    arrays_overlap,
    col,
    concat_ws,
    count,
    lit,
    split,
    when,
)

from tablewright.functions.columns import first_matching_label, key_value
from tablewright.model import (
    Constraint,
    ForeignKey,
    Model,
    ModelError,
    NotNull,
    Table,
    Unique,
    index_by_label,
)
from tablewright.operators.bags import count_rows_by_key, union_all
from tablewright.operators.flagging import VIOLATIONS_COLUMN, flag_rows
from tablewright.operators.hierarchy import find_descendants
from tablewright.operators.joins import lookup, mark_matched, anti_join
from tablewright.session import run_in_parallel
from tablewright.sources.parquet import save_split, table_path
from tablewright.sources.schema import conform_to_schema
from tablewright.sources.scratch import materialize


@dataclass(frozen=True)
class InsertResult:
    """The ``table`` after an insert, and the batch split into ``accepted`` and ``rejected`` rows.

    Rejected rows have an additional ``broken`` column listing the constraints they violate.
    """

    table: DataFrame
    accepted: DataFrame
    rejected: DataFrame


def insert_rows(
    model: Model, tables: Mapping[str, DataFrame], table_name: str, batch: DataFrame
) -> InsertResult:
    """Add the rows of ``batch`` that break no constraint to the table ``name``.

    All batch rows that share a unique key are rejected, so the batch's order never matters. The
    stored rows are not checked, cardinalities are left to the audit, and the inputs are left
    alone.
    """
    existing = conform_to_schema(tables[table_name], model[table_name])
    validated = materialize(
        _validate_batch(
            conform_to_schema(batch, model[table_name]),
            model[table_name],
            tables,
            existing,
        )
    )
    accepted = validated.where(col(VIOLATIONS_COLUMN).isNull()).drop(VIOLATIONS_COLUMN)
    rejected = validated.where(col(VIOLATIONS_COLUMN).isNotNull())
    return InsertResult(existing.unionByName(accepted), accepted, rejected)


def populate(
    model: Model, exports: Mapping[str, DataFrame], folder: str
) -> dict[str, InsertResult]:
    """Load raw ``exports`` into an empty database folder, parent tables first.

    Exact duplicates are removed. Child rows are validated against the loaded parents, so rejecting
    a parent cascades to its children. Rejected rows are written to ``<folder>/quarantine``
    with ``broken`` and an ``outcome``: the first of ``bad_key``, ``bad_value`` and ``no_parent``
    that applies. Returns each table's rows as saved.
    """
    spark = next(iter(exports.values())).sparkSession
    results: dict[str, InsertResult] = {}

    def prepare_export(table: Table) -> tuple[str, DataFrame]:
        return table.name, _drop_exact_duplicates(
            conform_to_schema(exports[table.name], table), table
        )

    def load_table(table: Table) -> tuple[str, InsertResult]:
        parents = {name: result.table for name, result in results.items()}
        validated = _validate_batch(deduplicated[table.name], table, parents)
        loaded, rejected = save_split(
            validated.withColumn("outcome", _outcome(table)),
            ["outcome", VIOLATIONS_COLUMN],
            table_path(folder, table.name),
            table_path(f"{folder}/quarantine", table.name),
        )
        return table.name, InsertResult(loaded, loaded, rejected)

    deduplicated = dict(run_in_parallel(spark, prepare_export, model))
    for generation in model.generations():
        results.update(run_in_parallel(spark, load_table, generation))
    return results


def count_outcomes(results: Mapping[str, InsertResult]) -> DataFrame:
    """Return ``n_rows`` per ``table_name`` and ``outcome`` for the results of ``populate``."""
    outcomes = union_all(
        df.select(lit(name).alias("table_name"), "outcome")
        for name, result in results.items()
        for df in [
            result.accepted.withColumn("outcome", lit("loaded")),
            result.rejected,
        ]
    )
    return outcomes.groupBy("table_name", "outcome").agg(count("*").alias("n_rows"))


def _drop_exact_duplicates(df: DataFrame, table: Table) -> DataFrame:
    """Drop exact duplicates, shuffling only the candidates: rows with a duplicated key."""
    key = next((c.columns for c in table.constraints if isinstance(c, Unique)), None)
    if key is None:
        return df.distinct()
    join_keys = {column: f"key_{i}" for i, column in enumerate(key)}
    duplicate_counts = count_rows_by_key([(df, key)]).where("n_0 > 1")
    duplicate_keys = materialize(
        duplicate_counts.selectExpr(*join_keys.values(), "true AS _repeated")
    )
    flagged = lookup(df, duplicate_keys, join_keys, null_safe=True)
    unique_rows = flagged.where("_repeated IS NULL")
    candidates = flagged.where("_repeated")
    return unique_rows.drop("_repeated").union(
        materialize(candidates.drop("_repeated").distinct())
    )


def _validate_batch(
    batch: DataFrame,
    table: Table,
    tables: Mapping[str, DataFrame],
    existing: DataFrame | None = None,
) -> DataFrame:
    """Add ``broken`` to ``batch``. A row's parent may be another accepted row in the same batch."""
    self_references = [
        (label, constraint)
        for label, constraint in index_by_label(table.constraints).items()
        if isinstance(constraint, ForeignKey) and constraint.parent == table.name
    ]
    if len(self_references) > 1:
        raise ModelError(
            f"inserts into {table.name} support only one foreign key to itself"
        )
    combined = batch if existing is None else existing.unionByName(batch)
    parents = {**tables, table.name: combined}
    validated = flag_rows(
        batch, table.constraints, parents, existing, keys_first=existing is None
    )
    return (
        _reject_descendants(materialize(validated), *self_references[0], existing)
        if self_references
        else validated
    )


def _reject_descendants(
    validated: DataFrame, label: str, key: ForeignKey, existing: DataFrame | None
) -> DataFrame:
    """Cascade rejections by adding ``label`` to ``broken`` for all descendants of rejected rows."""
    new_rows = (
        validated
        if existing is None
        else anti_join(validated, existing, key.parent_columns)
    )
    edges = new_rows.select(
        key_value(key.parent_columns).alias("node"),
        when(col(VIOLATIONS_COLUMN).isNull(), key_value(key.columns)).alias("parent"),
        col(VIOLATIONS_COLUMN).isNotNull().alias("marked"),
    )
    rejected = find_descendants(edges.where("node IS NOT NULL").distinct())
    flagged = mark_matched(
        validated.withColumn("_parent", key_value(key.columns)),
        rejected,
        {"_parent": "node"},
        "_lost",
    )
    labels = array_sort(split(concat_ws(",", VIOLATIONS_COLUMN, lit(label)), ","))
    violations = when(col("_lost"), array_join(labels, ",")).otherwise(
        col(VIOLATIONS_COLUMN)
    )
    return flagged.withColumn(VIOLATIONS_COLUMN, violations).drop("_parent", "_lost")


def _outcome(table: Table) -> Column:
    unique_keys = {c.columns for c in table.constraints if isinstance(c, Unique)}

    def classify_constraint(constraint: Constraint) -> str:
        if (
            isinstance(constraint, NotNull | Unique)
            and constraint.columns in unique_keys
        ):
            return "bad_key"
        return "no_parent" if isinstance(constraint, ForeignKey) else "bad_value"

    def has_violation(outcome: str) -> Column:
        constraints = index_by_label(table.constraints)
        labels = [
            label
            for label in constraints
            if classify_constraint(constraints[label]) == outcome
        ]
        return arrays_overlap(split(VIOLATIONS_COLUMN, ","), lit(labels))

    return first_matching_label(
        {name: has_violation(name) for name in ["bad_key", "bad_value", "no_parent"]}
    )
