"""Strict parsing of raw CSV lines against a table schema.

Spark's ``from_csv`` tolerates unescaped quotes, excess decimal places and malformed dates. A load
that must quarantine such lines cannot use it, so this module validates the format with regexes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    when,
)

from tablewright.functions.columns import first_matching_label
from tablewright.functions.parsing import parse_strictly
from tablewright.functions.text import null_if_empty
from tablewright.model import NotNull, Table

# Matches one field: double-quoted with inner quotes doubled, or containing no quotes or commas.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def parse_csv_lines(
    df: DataFrame,
    column: str,
    table: Table,
    problem_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse the CSV text in ``column``, adding the columns of ``table`` and a ``problem`` column.

    Header lines are dropped wherever they appear. Whitespace is preserved, backslashes are literal,
    and empty fields become null. ``problem`` is ``shape`` if a line does not have exactly one field
    per column. Otherwise it names the first column that violates its type or a not-null
    constraint; ``problem_names`` optionally maps column names to custom labels. All parsed columns
    are null for invalid lines.
    """
    line, names = col(column), table.schema.names
    is_well_formed = line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(names) - 1}}}\z"
    )
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),")
    )
    raw_columns = {name: f"_text_{i}" for i, name in enumerate(names)}
    parsed_df = (
        df.where(~line.eqNullSafe(",".join(names)))
        .withColumn("_fields", when(is_well_formed, raw_fields))
        .withColumns(
            {
                raw_columns[name]: _unquote(get("_fields", i))
                for i, name in enumerate(names)
            }
        )
        .withColumns(
            {
                field.name: parse_strictly(col(raw_columns[field.name]), field.dataType)
                for field in table.schema
            }
        )
    )

    required_columns = {
        name
        for constraint in table.constraints
        if isinstance(constraint, NotNull)
        for name in constraint.columns
    }
    problem_conditions = {"shape": col("_fields").isNull()}
    for name, raw_column in raw_columns.items():
        expects_value = (
            lit(True) if name in required_columns else col(raw_column).isNotNull()
        )
        problem_conditions[(problem_names or {}).get(name, name)] = (
            expects_value & col(name).isNull()
        )
    return (
        parsed_df.withColumn("problem", first_matching_label(problem_conditions))
        .withColumns({name: when(col("problem").isNull(), col(name)) for name in names})
        .drop("_fields", *raw_columns.values())
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return null_if_empty(when(field.startswith('"'), unescaped).otherwise(field))
