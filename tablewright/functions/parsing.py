"""Strict parsing that casts strings only when they exactly match the target type's format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

# Matches YYYY-MM-DD, excluding year 0000, which is not a valid calendar year.
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_strictly(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, or return null if it needs trimming, rounding or coercion."""
    if isinstance(data_type, StringType):
        return text
    return when(
        text.rlike(rf"\A(?:{_get_type_pattern(data_type)})\z"), text.try_cast(data_type)
    )


def _get_type_pattern(data_type: DataType) -> str:
    match data_type:
        case DecimalType(precision=precision, scale=scale):
            fraction = rf"(?:\.[0-9]{{1,{scale}}})?" if scale else ""
            return rf"-?[0-9]{{1,{max(precision - scale, 1)}}}{fraction}"
        case IntegralType():
            return r"-?[0-9]+"
        case FractionalType():
            return r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
        case BooleanType():
            return "true|false"
        case DateType():
            return _DATE
        case TimestampNTZType():
            return _DATE + r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
    raise TypeError(f"text cannot be parsed as {data_type.simpleString()}")
