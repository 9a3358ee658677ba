"""Audit a database against the constraints in its model."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    split,
    struct,
    when,
    zeroifnull,
)

from tablewright.functions.columns import filled, explode_records
from tablewright.model import (
    Cardinality,
    Constraint,
    ForeignKey,
    Model,
    ModelError,
    NotNull,
    Rule,
    Table,
    Unique,
    index_by_label,
)
from tablewright.operators.bags import count_rows_by_key, literal_rows, union_all
from tablewright.operators.checks import check_cardinality, check_unique, out_of_range
from tablewright.operators.flagging import VIOLATIONS_COLUMN, flag_rows
from tablewright.session import run_in_parallel
from tablewright.sources.parquet import save_table, table_path

Tables = Mapping[str, DataFrame]
Key = tuple[str, tuple[str, ...]]


@dataclass(frozen=True)
class KeyConstraints:
    """``(table name, constraint)`` pairs that share a parent key and are checked together."""

    constraints: list[tuple[str, Constraint]]

    @property
    def sides(self) -> list[Key]:
        """The distinct ``(table name, key columns)`` pairs that need per-key row counts."""
        return list(
            dict.fromkeys(
                key
                for entry in self.constraints
                for key in _get_parent_child_keys(*entry)
            )
        )

    def count(self, key_counts: DataFrame, weight: Column | int = 1) -> DataFrame:
        """Build report rows from ``key_counts``, scaling each key's violations by ``weight``."""
        sides, is_complete = self.sides, col("complete")

        def violation_count(table_name: str, constraint: Constraint) -> Column:
            n_parents, n_children = (
                col(f"n_{sides.index(k)}")
                for k in _get_parent_child_keys(table_name, constraint)
            )
            if isinstance(constraint, Unique):
                return when(is_complete & (n_parents > 1), 1)
            if isinstance(constraint, ForeignKey):
                return when(is_complete & (n_parents == 0), n_children)
            n_matched = when(is_complete, n_children).otherwise(0)
            is_violation = out_of_range(
                n_matched, constraint.min_children, constraint.max_children
            )
            return when(is_violation, n_parents)

        totals = [
            (*entry, F.sum(violation_count(*entry) * weight))
            for entry in self.constraints
        ]
        return _build_report(key_counts, totals)


def audit(model: Model, tables: Tables) -> DataFrame:
    """Report each constraint's ``table_name``, ``constraint_name``, ``kind`` and ``violations``.

    ``violations`` counts duplicate keys for unique constraints and violating rows otherwise.
    No joins are needed: one scan per table checks its not-null constraints and rules, and one
    aggregation per key checks all of its unique, foreign key and cardinality constraints.
    """
    by_table, by_key = group_constraints(model)
    key_counts = (
        count_rows_by_key([(tables[name], key) for name, key in group.sides])
        for group in by_key
    )
    return union_all(
        [
            count_row_violations(name, tables[name], constraints)
            for name, constraints in by_table.items()
        ]
        + [group.count(counts_df) for group, counts_df in zip(by_key, key_counts)]
    )


def group_constraints(
    model: Model,
) -> tuple[dict[str, list[Constraint]], list[KeyConstraints]]:
    """Group not-null constraints and rules by table, and all other constraints by parent key."""
    _require_constraints(model)
    by_table: dict[str, list[Constraint]] = defaultdict(list)
    by_key: dict[Key, list[tuple[str, Constraint]]] = defaultdict(list)
    for table_name, constraint in model.constraints():
        if isinstance(constraint, NotNull | Rule):
            by_table[table_name].append(constraint)
        else:
            by_key[_get_parent_child_keys(table_name, constraint)[0]].append(
                (table_name, constraint)
            )
    return dict(by_table), list(map(KeyConstraints, by_key.values()))


def count_row_violations(
    table_name: str,
    df: DataFrame,
    constraints: Sequence[Constraint],
    weight: Column | int = 1,
) -> DataFrame:
    """Build report rows for not-null constraints and rules, weighting each row by ``weight``."""

    def is_satisfied(constraint: Constraint) -> Column:
        is_rule = isinstance(constraint, Rule)
        return expr(constraint.predicate) if is_rule else filled(constraint.columns)

    return _build_report(
        df,
        [(table_name, c, F.sum(when(~is_satisfied(c), weight))) for c in constraints],
    )


def save_audit(model: Model, tables: Tables, folder: str) -> DataFrame:
    """Write each constraint's violations and a summary report, and return the report.

    Output layout under ``folder``::

        report.parquet                       the same report that ``audit`` returns
        rows/<table>.parquet                 rows that violate a not-null constraint, a rule or a
                                             foreign key, partitioned by kind and constraint name
        keys/<table>/<kind>/<name>.parquet   keys that violate a unique or cardinality constraint
    """
    _require_constraints(model)
    spark = next(iter(tables.values())).sparkSession
    id_columns = ["constraint_kind", "constraint_name"]

    def save_violations(task: tuple[str, Sequence[Constraint]]) -> DataFrame:
        table_name, constraints = task
        if _is_key_constraint(first := constraints[0]):
            path = table_path(f"{folder}/keys/{table_name}/{first.kind}", first.name)
            saved_df = save_table(
                _find_violating_keys(tables[table_name], first, tables), path
            )
        else:
            path = table_path(f"{folder}/rows", table_name)
            violations_df = _find_violating_rows(
                tables[table_name], constraints, tables, keys_first=True
            )
            saved_df = save_table(violations_df, path, id_columns)
        return saved_df.select(
            lit(table_name).alias("table_name"), *id_columns, lit(1).alias("n")
        )

    tasks = []
    for table in model:
        tasks += [(table.name, [c]) for c in table.constraints if _is_key_constraint(c)]
        if row_constraints := [
            c for c in table.constraints if not _is_key_constraint(c)
        ]:
            tasks.append((table.name, row_constraints))

    zero_counts = literal_rows(
        spark,
        "table_name string, constraint_name string, constraint_kind string, n int",
        [(table_name, c.name, c.kind, 0) for table_name, c in model.constraints()],
    )
    report = (
        union_all([zero_counts, *run_in_parallel(spark, save_violations, tasks)])
        .groupBy("table_name", "constraint_name", col("constraint_kind").alias("kind"))
        .agg(F.sum("n").alias("violations"))
    )
    return save_table(report, table_path(folder, "report"))


def compare_audits(
    model: Model, before: Tables, after: Tables, row_ids: Mapping[str, str]
) -> DataFrame:
    """Classify violations across two snapshots as ``introduced``, ``resolved`` or ``remaining``.

    ``row_ids`` maps each table to compare to its row ID column. Returns ``table_name``,
    ``constraint_name``, ``kind``, ``offender_id`` and ``effect``. For unique constraints, every row
    with a duplicate key is a violation. Cardinality constraints are not compared.
    """

    def find_violations(table: Table, tables: Tables, is_after: bool) -> DataFrame:
        return _find_violating_rows(
            tables[table.name], table.constraints, tables
        ).select(
            lit(table.name).alias("table_name"),
            "constraint_name",
            col("constraint_kind").alias("kind"),
            col(row_ids[table.name]).alias("offender_id"),
            lit(is_after).alias("is_after"),
        )

    violations_df = union_all(
        find_violations(model[table_name], tables, is_after)
        for table_name in row_ids
        for tables, is_after in [(before, False), (after, True)]
    )
    effect = (
        when(bool_and("is_after"), "introduced")
        .when(bool_or("is_after"), "remaining")
        .otherwise("resolved")
    )
    return violations_df.groupBy(*violations_df.drop("is_after").columns).agg(
        effect.alias("effect")
    )


def _require_constraints(model: Model) -> None:
    if not model.constraints():
        raise ModelError("the model declares no constraint to audit")


def _is_key_constraint(constraint: Constraint) -> bool:
    return isinstance(constraint, Unique | Cardinality)


def _build_report(
    df: DataFrame, counts: Sequence[tuple[str, Constraint, Column]]
) -> DataFrame:
    """Compute all counts in one aggregation of ``df`` and unpivot the result into report rows."""
    totals = df.agg(
        *(count.alias(f"count_{i}") for i, (_, _, count) in enumerate(counts))
    )
    return totals.select(
        explode_records(
            {
                "table_name": table_name,
                "constraint_name": constraint.name,
                "kind": constraint.kind,
                "violations": zeroifnull(f"count_{i}"),
            }
            for i, (table_name, constraint, _) in enumerate(counts)
        )
    )


def _get_parent_child_keys(table_name: str, constraint: Constraint) -> tuple[Key, Key]:
    """Return the parent and child keys, which are identical for a unique constraint."""
    table_key = (table_name, constraint.columns)
    if isinstance(constraint, ForeignKey):
        return (constraint.parent, constraint.parent_columns), table_key
    if isinstance(constraint, Cardinality):
        return table_key, (constraint.child, constraint.child_columns)
    return table_key, table_key


def _find_violating_rows(
    df: DataFrame,
    constraints: Sequence[Constraint],
    tables: Tables,
    keys_first: bool = False,
) -> DataFrame:
    """Return each row once per constraint it violates, in a single pass over the table."""
    by_label = index_by_label(constraints)
    constraint_ids = map_from_arrays(
        lit(list(by_label)),
        array(*(struct(*_constraint_id_columns(c)) for c in by_label.values())),
    )
    return (
        flag_rows(df, constraints, tables, keys_first=keys_first)
        .withColumn(VIOLATIONS_COLUMN, explode(split(VIOLATIONS_COLUMN, ",")))
        .withColumn(VIOLATIONS_COLUMN, constraint_ids[col(VIOLATIONS_COLUMN)])
        .select("*", f"{VIOLATIONS_COLUMN}.*")
        .drop(VIOLATIONS_COLUMN)
    )


def _find_violating_keys(
    df: DataFrame, constraint: Unique | Cardinality, tables: Tables
) -> DataFrame:
    if isinstance(constraint, Unique):
        keys = check_unique(df, constraint.columns)
    else:
        bounds = constraint.min_children, constraint.max_children
        keys = check_cardinality(df, tables[constraint.child], constraint.on, *bounds)
    return keys.select("*", *_constraint_id_columns(constraint))


def _constraint_id_columns(constraint: Constraint) -> list[Column]:
    return [
        lit(constraint.kind).alias("constraint_kind"),
        lit(constraint.name).alias("constraint_name"),
    ]
