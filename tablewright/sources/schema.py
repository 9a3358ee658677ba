"""Schema enforcement: conform DataFrames to a table's declared columns and types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    raise_error,
    transform,
    transform_keys,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StructType,
)

from tablewright.functions.columns import quoted
from tablewright.model import Table


class SchemaError(ValueError):
    """Raised when the data is missing a declared column or struct field."""


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select only the declared columns of ``df``, in schema order and cast to their declared types.

    A missing column raises ``SchemaError`` immediately. A value that cannot be cast fails the job
    that reads it instead of becoming null, regardless of the session's ANSI setting. Columns that
    already have the right type are left unchanged, which preserves predicate pushdown.
    """
    if _same_type(df.schema, table.schema):
        return df
    return df.select(_convert_fields(None, df.schema, table.schema, table.name))


def _same_type(source_type: DataType, target_type: DataType) -> bool:
    """Compare two types, ignoring nullability because files do not enforce it."""
    return source_type.simpleString() == target_type.simpleString()


def _convert_fields(
    struct: Column | None, source_type: StructType, target_type: StructType, path: str
) -> list[Column]:
    """Select and cast the declared fields by name, from ``struct`` or, if None, from the row."""
    missing = [name for name in target_type.names if name not in source_type.names]
    if missing:
        raise SchemaError(f"{path} lacks the declared column(s) {', '.join(missing)}")
    converted = []
    for name in target_type.names:
        value = col(quoted(name)) if struct is None else struct[name]
        value = _convert(
            value,
            source_type[name].dataType,
            target_type[name].dataType,
            f"{path}.{name}",
        )
        converted.append(value.alias(name))
    return converted


def _convert(
    value: Column, source_type: DataType, target_type: DataType, path: str
) -> Column:
    if _same_type(source_type, target_type):
        return value
    match source_type, target_type:
        case StructType(), StructType():
            fields = _convert_fields(value, source_type, target_type, path)
            return when(value.isNotNull(), F.struct(*fields))
        case ArrayType(), ArrayType():
            return transform(
                value,
                lambda item: _convert(
                    item, source_type.elementType, target_type.elementType, path
                ),
            )
        case MapType(), MapType():
            with_converted_keys = transform_keys(
                value,
                lambda key, _: _convert(
                    key, source_type.keyType, target_type.keyType, path
                ),
            )
            return transform_values(
                with_converted_keys,
                lambda _, item: _convert(
                    item, source_type.valueType, target_type.valueType, path
                ),
            )
    return _cast_or_fail(value, source_type, target_type, path)


def _cast_or_fail(
    value: Column, source_type: DataType, target_type: DataType, path: str
) -> Column:
    """Cast with explicit checks: even an ANSI cast turns NaN into a null decimal and 1.5 into 1."""
    cast_value = value.try_cast(target_type)
    is_invalid = value.isNotNull() & cast_value.isNull()
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        is_invalid |= cast_value != value
    message = concat(
        lit(f"{path} holds a value that does not fit {target_type.simpleString()}: "),
        value.cast("string"),
    )
    return when(is_invalid, raise_error(message)).otherwise(cast_value)
