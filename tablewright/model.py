"""The relational model: tables, their column types and their named constraints.

A model is metadata only and needs no Spark session. Constraints accept either one column name or a
sequence of names, and a name may refer to a nested struct field, such as ``address.city``.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, fields, replace
from functools import cached_property
from graphlib import CycleError, TopologicalSorter
from typing import ClassVar

from pyspark.sql.types import StructType

from tablewright.functions.columns import Names, as_names, split_column_path, quoted

DELETE_ACTIONS = ("restrict", "cascade", "set_null")


class ModelError(ValueError):
    """Raised when the model is inconsistent or does not support the requested operation."""


def _require_plain_name(name: str) -> None:
    """Validate a table or constraint name for use in directory names and comma-separated lists."""
    if not re.fullmatch(r"[^\W_]\w*", name):
        raise ModelError(
            f"{name!r} must be a letter or digit followed by letters, digits or '_'"
        )


def _require_distinct(names: Sequence[str], description: str) -> None:
    duplicates = sorted({name for name in names if names.count(name) > 1})
    if duplicates:
        raise ModelError(
            f"{description} declared more than once: {', '.join(duplicates)}"
        )


@dataclass(frozen=True)
class Constraint(ABC):
    """A named condition on a table. Name and kind together identify it within that table."""

    name: str
    kind: ClassVar[str]

    def __post_init__(self) -> None:
        _require_plain_name(self.name)
        column_counts = set()
        for field in fields(self):
            if field.name.endswith("columns"):
                columns = as_names(getattr(self, field.name))
                object.__setattr__(self, field.name, columns)
                column_counts.add(len(columns))
        if 0 in column_counts or len(column_counts) > 1:
            raise ModelError(
                f"{self.name}: column lists must be non-empty and equally long"
            )

    @property
    @abstractmethod
    def definition(self) -> str:
        """A human-readable, SQL-style definition of the constraint."""


@dataclass(frozen=True)
class NotNull(Constraint):
    """Requires all of ``columns`` to be non-null."""

    columns: Names
    kind: ClassVar[str] = "not_null"

    @property
    def definition(self) -> str:
        return f"NOT NULL ({', '.join(self.columns)})"


@dataclass(frozen=True)
class Unique(Constraint):
    """Requires ``columns`` to form a unique key. Keys that contain a null are exempt."""

    columns: Names
    kind: ClassVar[str] = "unique"

    @property
    def definition(self) -> str:
        return f"UNIQUE ({', '.join(self.columns)})"


@dataclass(frozen=True)
class Rule(Constraint):
    """A CHECK constraint: the SQL expression ``predicate`` must be true or null for every row."""

    predicate: str
    kind: ClassVar[str] = "rule"

    @property
    def definition(self) -> str:
        return f"CHECK ({self.predicate})"


@dataclass(frozen=True)
class ForeignKey(Constraint):
    """Requires each key in ``columns`` to exist in the parent table, unless it contains a null.

    ``on_delete`` sets the referential action when a parent row is deleted: reject the delete
    (``restrict``), delete the child rows (``cascade``) or set their key to null (``set_null``).
    """

    columns: Names
    parent: str
    parent_columns: Names
    on_delete: str = "restrict"
    kind: ClassVar[str] = "foreign_key"

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.on_delete not in DELETE_ACTIONS:
            raise ModelError(
                f"{self.name}: on_delete must be one of {', '.join(DELETE_ACTIONS)}"
            )

    @property
    def on(self) -> dict[str, str]:
        """The join keys, as a mapping from child column to parent column."""
        return dict(zip(self.columns, self.parent_columns))

    @property
    def definition(self) -> str:
        target = f"{self.parent} ({', '.join(self.parent_columns)})"
        return f"FOREIGN KEY ({', '.join(self.columns)}) REFERENCES {target}"


@dataclass(frozen=True)
class Cardinality(Constraint):
    """Requires each row to have ``min_children`` to ``max_children`` rows in the child table."""

    columns: Names
    child: str
    child_columns: Names
    min_children: int = 0
    max_children: int | None = None
    kind: ClassVar[str] = "cardinality"

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.max_children is not None and self.max_children < self.min_children:
            raise ModelError(f"{self.name}: max_children is below min_children")

    @property
    def on(self) -> dict[str, str]:
        """The join keys, as a mapping from child column to parent column."""
        return dict(zip(self.child_columns, self.columns))

    @property
    def definition(self) -> str:
        limits = f"{self.min_children}..{'*' if self.max_children is None else self.max_children}"
        children = f"{self.child} ({', '.join(self.child_columns)})"
        return f"({', '.join(self.columns)}) HAS {limits} {children}"


def primary_key(name: str, columns: Names) -> tuple[NotNull, Unique]:
    """Return the two constraints of a primary key: ``<name>_filled`` and ``<name>_unique``."""
    return NotNull(f"{name}_filled", columns), Unique(f"{name}_unique", columns)


def index_by_label(constraints: Sequence[Constraint]) -> dict[str, Constraint]:
    """Index constraints by name, or by ``name:kind`` when several kinds share a name."""
    names = [c.name for c in constraints]
    return {
        c.name if names.count(c.name) == 1 else f"{c.name}:{c.kind}": c
        for c in constraints
    }


@dataclass(frozen=True)
class Table:
    """A table's name, its columns with their Spark SQL types, and its constraints."""

    name: str
    columns: Mapping[str, str]
    constraints: Sequence[Constraint] = ()

    def __post_init__(self) -> None:
        _require_plain_name(self.name)
        object.__setattr__(self, "constraints", tuple(self.constraints))
        constraint_ids = [f"{c.kind} {c.name}" for c in self.constraints]
        _require_distinct(constraint_ids, f"constraints of {self.name}")
        for constraint in self.constraints:
            if not isinstance(constraint, Rule):
                self.require_columns(constraint.columns)

    @cached_property
    def schema(self) -> StructType:
        """The table's Spark schema. Requires an active Spark session to parse the types."""
        return StructType.fromDDL(
            ", ".join(
                f"{quoted(name)} {sql_type}" for name, sql_type in self.columns.items()
            )
        )

    @property
    def foreign_keys(self) -> list[ForeignKey]:
        return [c for c in self.constraints if isinstance(c, ForeignKey)]

    def constrained(self, *constraints: Constraint) -> Table:
        """Return a copy of the table with additional constraints."""
        return replace(self, constraints=(*self.constraints, *constraints))

    def require_columns(self, columns: Names) -> None:
        """Raise ``ModelError`` unless the table declares all of ``columns``."""
        for path in as_names(columns):
            if split_column_path(path)[0] not in self.columns:
                raise ModelError(f"{self.name} has no column {path}")


class Model:
    """An iterable collection of tables whose constraints may reference one another's columns."""

    def __init__(self, *tables: Table) -> None:
        _require_distinct([table.name for table in tables], "tables")
        self._tables = {table.name: table for table in tables}
        for _, constraint in self.constraints():
            if isinstance(constraint, ForeignKey):
                self[constraint.parent].require_columns(constraint.parent_columns)
            elif isinstance(constraint, Cardinality):
                self[constraint.child].require_columns(constraint.child_columns)
        self.parents_first(actions=["cascade"])

    def __getitem__(self, name: str) -> Table:
        if name not in self._tables:
            raise ModelError(f"the model has no table {name}")
        return self._tables[name]

    def __iter__(self) -> Iterator[Table]:
        return iter(self._tables.values())

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Model) and self._tables == other._tables

    def __repr__(self) -> str:
        return f"Model({', '.join(self._tables)})"

    def constraints(self) -> list[tuple[str, Constraint]]:
        """Return all constraints as (table name, constraint) pairs."""
        return [
            (table.name, constraint)
            for table in self
            for constraint in table.constraints
        ]

    def parents_first(self, actions: Sequence[str] = DELETE_ACTIONS) -> list[Table]:
        """Return the tables in topological order, with parents before children.

        Only foreign keys whose ``on_delete`` is in ``actions`` count as dependencies.
        """
        return [
            table for generation in self.generations(actions) for table in generation
        ]

    def generations(self, actions: Sequence[str] = DELETE_ACTIONS) -> list[list[Table]]:
        """Return groups of mutually independent tables, in ``parents_first`` order.

        Self-references are allowed. A cycle across multiple tables has no topological order and
        raises ``ModelError``.
        """
        sorter = TopologicalSorter()
        for table in self:
            parents = [
                key.parent for key in table.foreign_keys if key.on_delete in actions
            ]
            sorter.add(
                table.name, *(parent for parent in parents if parent != table.name)
            )
        try:
            sorter.prepare()
        except CycleError as error:
            raise ModelError(
                f"foreign keys form a cycle: {' -> '.join(error.args[1])}"
            ) from None
        generations = []
        while names := sorter.get_ready():
            generations.append([self[name] for name in names])
            sorter.done(*names)
        return generations
