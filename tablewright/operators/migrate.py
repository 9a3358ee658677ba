"""Atomically migrate a populated table to a new version of its model.

Every change is a projection, so only validating a new key requires a shuffle. Changes that the
table definition already reflects are skipped, which makes migrations idempotent.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, posexplode

from tablewright.functions.columns import Expression, Names, as_column, as_names, quoted
from tablewright.model import (
    Cardinality,
    Constraint,
    ForeignKey,
    Model,
    ModelError,
    NotNull,
    Rule,
    Table,
    primary_key,
)
from tablewright.operators.audit import audit
from tablewright.sources.model_file import model_from_json, model_to_json
from tablewright.sources.schema import conform_to_schema
from tablewright.sources.versions import Version, VersionStore

Tables = Mapping[str, DataFrame]


class MigrationError(RuntimeError):
    """Raised when the migrated rows would violate constraints added by the migration."""

    def __init__(self, violations: Mapping[str, int]) -> None:
        self.violations = dict(violations)
        details = ", ".join(
            f"{name} ({count} times)" for name, count in violations.items()
        )
        super().__init__(f"the migration would break {details}")


@dataclass(frozen=True)
class Database:
    """A ``model`` and the ``tables`` that it describes."""

    model: Model
    tables: Tables

    def with_table(self, table: Table, df: DataFrame) -> Database:
        definitions = {existing.name: existing for existing in self.model} | {
            table.name: table
        }
        tables = {**self.tables, table.name: conform_to_schema(df, table)}
        return Database(Model(*definitions.values()), tables)

    def with_column_replaced(
        self,
        table_name: str,
        column: str,
        replacements: Mapping[str, tuple[str, Column]],
        renames: Mapping[str, str],
    ) -> Database:
        """Replace ``column`` with ``replacements``, a mapping of column name to (type, value).

        Column paths in constraints are updated using ``renames``. A constraint that still
        references a dropped column is an error.
        """
        old_table, types, values = self.model[table_name], {}, []
        if conflicts := replacements.keys() & old_table.columns.keys() - {column}:
            raise ModelError(
                f"{table_name} already has the column(s) {', '.join(sorted(conflicts))}"
            )
        for name, sql_type in old_table.columns.items():
            new_columns = (
                replacements
                if name == column
                else {name: (sql_type, col(quoted(name)))}
            )
            types |= {
                new_name: new_type for new_name, (new_type, _) in new_columns.items()
            }
            values += [
                value.alias(new_name) for new_name, (_, value) in new_columns.items()
            ]

        def remap_table(table: Table) -> Table:
            constraints = [
                _remap_constraint_columns(c, table.name, table_name, renames)
                for c in table.constraints
            ]
            return Table(
                table.name, types if table is old_table else table.columns, constraints
            )

        model = Model(*map(remap_table, self.model))
        df = self.tables[table_name].select(values)
        return Database(model, self.tables).with_table(model[table_name], df)

    def lacks(self, table_name: str, column: str, replacements: Names = ()) -> bool:
        """Return whether ``column`` is absent, in which case its ``replacements`` must exist."""
        if column not in self.model[table_name].columns:
            self.model[table_name].require_columns(replacements)
        return column not in self.model[table_name].columns


@dataclass(frozen=True)
class Rename:
    """Rename ``column``."""

    column: str
    to: str

    def apply(self, database: Database, table_name: str) -> Database:
        if database.lacks(table_name, self.column, self.to):
            return database
        replacements = {
            self.to: (
                database.model[table_name].columns[self.column],
                col(quoted(self.column)),
            )
        }
        return database.with_column_replaced(
            table_name, self.column, replacements, {self.column: self.to}
        )


@dataclass(frozen=True)
class Retype:
    """Change the type of ``column``, optionally renaming it or computing it from ``value``."""

    column: str
    sql_type: str
    to: str | None = None
    value: Expression | None = None

    def apply(self, database: Database, table_name: str) -> Database:
        new_name = self.to or self.column
        column_types = database.model[table_name].columns
        if database.lacks(table_name, self.column, new_name):
            return database
        if new_name == self.column and column_types[new_name] == self.sql_type:
            return database
        value = as_column(quoted(self.column) if self.value is None else self.value)
        replacements = {new_name: (self.sql_type, value)}
        return database.with_column_replaced(
            table_name, self.column, replacements, {self.column: new_name}
        )


@dataclass(frozen=True)
class Require:
    """Add a not-null constraint on ``column``, backfilling nulls with ``default`` if provided."""

    column: str
    default: Expression = "NULL"

    def apply(self, database: Database, table_name: str) -> Database:
        table = database.model[table_name]
        not_null = NotNull(f"{self.column}_filled", self.column)
        if not_null in table.constraints:
            return database
        table = table.constrained(not_null)
        value = coalesce(self.column, as_column(self.default))
        return database.with_table(
            table, database.tables[table_name].withColumn(self.column, value)
        )


@dataclass(frozen=True)
class Flatten:
    """Replace the struct ``column`` with its fields. A null struct yields null in every field."""

    column: str

    def apply(self, database: Database, table_name: str) -> Database:
        if database.lacks(table_name, self.column):
            return database
        fields = database.model[table_name].schema[self.column].dataType
        struct = col(self.column)
        replacements = {
            field.name: (field.dataType.simpleString(), struct[field.name])
            for field in fields
        }
        renames = {f"{self.column}.{field}": field for field in replacements}
        return database.with_column_replaced(
            table_name, self.column, replacements, renames
        )


@dataclass(frozen=True)
class SplitList:
    """Explode the array ``column`` into the table ``child``, with one row per non-null element.

    Each row has its parent's ``key``, its 1-based ``position`` in the array, and the ``element``.
    The column is dropped from the parent.
    """

    column: str
    child: str
    key: Names
    position: str
    element: str

    def apply(self, database: Database, table_name: str) -> Database:
        if database.lacks(table_name, self.column):
            database.model[self.child].require_columns(self.element)
            return database
        parent = database.model[table_name]
        key = as_names(self.key)
        parent.require_columns(key)
        element_type = parent.schema[self.column].dataType.elementType.simpleString()
        columns = {name: parent.columns[name] for name in key}
        columns |= {self.position: "int", self.element: element_type}
        child = Table(self.child, columns, primary_key("id", [*key, self.position]))
        child = child.constrained(
            ForeignKey(table_name, key, table_name, key, "cascade")
        )
        elements = posexplode(quoted(self.column)).alias(self.position, self.element)
        child_df = (
            database.tables[table_name]
            .select(*key, elements)
            .where(col(self.element).isNotNull())
        )
        child_df = child_df.withColumn(self.position, col(self.position) + 1)
        return database.with_table(child, child_df).with_column_replaced(
            table_name, self.column, {}, {}
        )


Change = Rename | Retype | Require | Flatten | SplitList


def migrate(
    model: Model,
    tables: Tables,
    table_name: str,
    changes: Sequence[Change],
    store: VersionStore,
    migration_id: str,
) -> Database:
    """Apply ``changes`` to ``table_name`` and publish the modified tables as a single version.

    Returns the new model, which is also stored in the version, and all tables, with the modified
    ones read back from the store. Nothing is published if a value does not fit its new type, which
    fails the write, or if a newly added constraint is violated, which raises ``MigrationError``.
    """
    migrated = Database(model, tables)
    for change in changes:
        migrated = change.apply(migrated, table_name)
    modified_tables = [
        table for table, df in migrated.tables.items() if df is not tables.get(table)
    ]
    if not modified_tables:
        return migrated

    if draft := store.begin(migration_id):
        _validate_new_constraints(model, migrated)
        for table in modified_tables:
            draft.replace(table, migrated.tables[table])
        draft.note(table_name, {"model": model_to_json(migrated.model)})
        draft.publish()
    version = store.version_of(migration_id)
    return Database(
        migrated.model,
        {**tables, **{table: version.read(table) for table in modified_tables}},
    )


def load_stored_model(version: Version, table_name: str) -> Model:
    """Load the model that a migration stored with ``table_name``."""
    return model_from_json(version.notes(table_name)["model"])


def _validate_new_constraints(old_model: Model, migrated: Database) -> None:
    existing_ids = {(table, c.name, c.kind) for table, c in old_model.constraints()}

    def keep_new_constraints(table: Table) -> Table:
        for rule in (c for c in table.constraints if isinstance(c, Rule)):
            # Query analysis fails if the rule still references a dropped column.
            migrated.tables[table.name].where(rule.predicate)
        new_constraints = [
            c
            for c in table.constraints
            if (table.name, c.name, c.kind) not in existing_ids
        ]
        return replace(table, constraints=new_constraints)

    audit_model = Model(*map(keep_new_constraints, migrated.model))
    if audit_model.constraints():
        failures = audit(audit_model, migrated.tables).where("violations > 0").collect()
        if failures:
            raise MigrationError(
                {f"{row[0]}.{row[1]}": row.violations for row in sorted(failures)}
            )


def _remap_constraint_columns(
    constraint: Constraint,
    owner_table: str,
    migrated_table: str,
    renames: Mapping[str, str],
) -> Constraint:
    """Update a constraint on ``owner_table`` to reflect column renames in ``migrated_table``."""
    if isinstance(constraint, Rule):
        if owner_table != migrated_table:
            return constraint

        def remap_token(token: re.Match) -> str:
            path = token[0].replace("`", "")
            return quoted(renames[path]) if path in renames else token[0]

        token_pattern = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|(?:[\w.]|`[^`]*`)+\(?"""
        return replace(
            constraint,
            predicate=re.sub(token_pattern, remap_token, constraint.predicate),
        )
    table_by_field = {"columns": owner_table}
    if isinstance(constraint, ForeignKey):
        table_by_field["parent_columns"] = constraint.parent
    elif isinstance(constraint, Cardinality):
        table_by_field["child_columns"] = constraint.child
    updated_fields = {
        field: [renames.get(path, path) for path in getattr(constraint, field)]
        for field, table in table_by_field.items()
        if table == migrated_table
    }
    return replace(constraint, **updated_fields)
