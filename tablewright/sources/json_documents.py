"""Strict parsing of JSON documents against a declared schema.

On its own, ``from_json`` coerces the number 7 to a string and ignores any content after the first
value. This module reads required values as variants, which preserve their JSON type, and wraps each
payload in an envelope that is only valid if the payload is exactly one value.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    forall,
    from_json,
    get,
    lit,
    schema_of_variant,
    struct,
    transform,
    when,
)

from tablewright.functions.columns import all_of, is_true, quoted

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}

_BOUNDED_NUMBER_PATTERN = r"\A\s*[-+]?[0-9.]{1,100}(?:[eE][-+]?[0-9]{1,3})?\s*\z"

# The envelope key is random so that a payload cannot include it and close the envelope early.
_SENTINEL = f"seal_{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Text:
    """A required JSON string."""

    read_as = "variant"

    def fits(self, raw: Column) -> Column:
        return schema_of_variant(raw) == "STRING"

    def value(self, raw: Column) -> Column:
        return raw.try_cast("string")


@dataclass(frozen=True)
class Integer:
    """A required integer from ``low`` to ``high`` inclusive, with no fraction or exponent."""

    low: int
    high: int
    read_as = "variant"

    def fits(self, raw: Column) -> Column:
        return (schema_of_variant(raw) == "BIGINT") & self.value(raw).between(
            self.low, self.high
        )

    def value(self, raw: Column) -> Column:
        return raw.try_cast("bigint")


@dataclass(frozen=True)
class Optional:
    """An optional value cast to ``sql_type``, or null on failure. It never fails validation."""

    sql_type: str
    read_as = "string"

    def fits(self, raw: Column) -> Column:
        return lit(True)

    def value(self, raw: Column) -> Column:
        # Even ``try_cast`` fails the job when a decimal's exponent is extreme.
        is_decimal = self.sql_type.lower().startswith(("dec", "numeric"))
        is_safe_to_cast = (
            raw.rlike(_BOUNDED_NUMBER_PATTERN) if is_decimal else lit(True)
        )
        return when(is_safe_to_cast, raw.try_cast(self.sql_type))


@dataclass(frozen=True)
class Array:
    """A required array of at least ``min_length`` elements, each matching ``element``."""

    element: Shape
    min_length: int = 0

    @property
    def read_as(self) -> str:
        return f"array<{self.element.read_as}>"

    def fits(self, raw: Column) -> Column:
        all_elements_valid = forall(raw, lambda item: self.element.fits(item))
        return (array_size(raw) >= self.min_length) & all_elements_valid

    def value(self, raw: Column) -> Column:
        return transform(raw, lambda item: self.element.value(item))


@dataclass(frozen=True)
class Object:
    """A required object with the given ``fields``. Other fields are ignored."""

    fields: Mapping[str, Shape]

    @property
    def read_as(self) -> str:
        fields = (
            f"{quoted(name)}: {shape.read_as}" for name, shape in self.fields.items()
        )
        return f"struct<{', '.join(fields)}>"

    def fits(self, raw: Column) -> Column:
        return raw.isNotNull() & all_of(
            shape.fits(raw[name]) for name, shape in self.fields.items()
        )

    def value(self, raw: Column) -> Column:
        return struct(
            *(shape.value(raw[name]).alias(name) for name, shape in self.fields.items())
        )


Shape = Text | Integer | Optional | Array | Object


def parse_documents(
    df: DataFrame, column: str, shape: Object, output_column: str = "document"
) -> DataFrame:
    """Parse the JSON text in ``column`` and add the resulting struct as ``output_column``.

    The struct is null unless the text is exactly one valid JSON object matching ``shape``. Spark's
    parser also rejects nesting deeper than about 1,000 levels and numbers longer than 1,000 digits,
    even in fields that ``shape`` ignores.
    """
    shape_with_sentinel = Object({**shape.fields, _SENTINEL: Optional("boolean")})
    envelope = concat(
        lit(f'{{"{_SENTINEL}":['), column, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    schema = f"{_SENTINEL} array<{shape_with_sentinel.read_as}>, unparsed string"
    parsed = from_json(envelope, schema, _STRICT_JSON_OPTIONS)

    items = col("_envelope")[_SENTINEL]
    is_valid_envelope = (
        col("_envelope.unparsed").isNull()
        & (array_size(items) == 2)
        & get(items, 1)[_SENTINEL].isNotNull()
    )
    raw = get(items, 0)
    document = when(is_true(is_valid_envelope & shape.fits(raw)), shape.value(raw))
    return (
        df.withColumn("_envelope", parsed)
        .withColumn(output_column, document)
        .drop("_envelope")
    )
