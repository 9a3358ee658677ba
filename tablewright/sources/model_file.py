"""JSON serialization of models, for version control and command-line use."""

from __future__ import annotations

import json
from dataclasses import asdict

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
)

_CONSTRAINT_TYPES = {
    cls.kind: cls for cls in (NotNull, Unique, Rule, ForeignKey, Cardinality)
}


def model_to_json(model: Model) -> str:
    """Serialize a model to JSON, mapping each table name to its ``columns`` and ``constraints``."""
    document = {
        table.name: {
            "columns": dict(table.columns),
            "constraints": [
                {"kind": constraint.kind, **asdict(constraint)}
                for constraint in table.constraints
            ],
        }
        for table in model
    }
    return json.dumps(document, indent=2, ensure_ascii=False)


def model_from_json(text: str) -> Model:
    """Deserialize a model from JSON in the ``model_to_json`` format, generated or handwritten."""
    return Model(
        *(
            Table(
                name,
                table["columns"],
                list(map(_parse_constraint, table.get("constraints", []))),
            )
            for name, table in json.loads(text).items()
        )
    )


def _parse_constraint(entry: dict) -> Constraint:
    if entry.get("kind") not in _CONSTRAINT_TYPES:
        raise ModelError(f"{entry} needs a kind out of {', '.join(_CONSTRAINT_TYPES)}")
    try:
        return _CONSTRAINT_TYPES[entry["kind"]](
            **{key: entry[key] for key in entry if key != "kind"}
        )
    except TypeError as error:
        raise ModelError(f"{entry}: {error}") from None
