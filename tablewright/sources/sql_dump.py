"""Export a database as a standard SQL script. Identical rows produce identical statements."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    replace,
    rpad,
    split_part,
    timestamp_add,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tablewright.functions.columns import split_column_path, quoted
from tablewright.model import (
    Constraint,
    ForeignKey,
    Model,
    NotNull,
    Rule,
    Table,
    Unique,
)
from tablewright.session import run_in_parallel
from tablewright.sources import files
from tablewright.sources.schema import conform_to_schema

RUN_ORDER_FILE = "run_order.txt"

# Standard SQL equivalents of Spark-specific type names.
_SQL_TYPE_NAMES = {
    "string": "VARCHAR",
    "binary": "VARBINARY",
    "tinyint": "SMALLINT",
    "float": "REAL",
    "double": "DOUBLE PRECISION",
    "timestamp_ntz": "TIMESTAMP",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
}


def dump_database(
    model: Model, tables: Mapping[str, DataFrame], output_dir: str
) -> None:
    """Write a SQL dump to the new directory ``output_dir``, with the following layout::

        tables.sql          table definitions
        rows/<table>/*.txt  rows in arbitrary order, including those that violate constraints
        constraints.sql     keys and rules, to be applied after the rows are loaded
        run_order.txt       manifest of the files above in execution order, written last

    Rules are written as declared. Cardinality constraints have no SQL equivalent and are omitted.
    """
    spark = next(iter(tables.values())).sparkSession

    def write_rows(table: Table) -> str:
        build_insert_statements(tables[table.name], table).write.text(
            f"{output_dir}/rows/{table.name}"
        )
        return f"rows/{table.name}/*.txt"

    def write_lines(name: str, lines: Iterable[str]) -> str:
        files.write_text(
            spark, f"{output_dir}/{name}", "".join(f"{line}\n" for line in lines)
        )
        return name

    run_order = [
        write_lines("tables.sql", map(_build_create_table, model)),
        *run_in_parallel(spark, write_rows, model),
        write_lines("constraints.sql", _build_alter_statements(model)),
    ]
    write_lines(RUN_ORDER_FILE, run_order)


def build_insert_statements(df: DataFrame, table: Table) -> DataFrame:
    """Build one INSERT ``statement`` per row. Strings are preserved exactly and may span lines."""
    values = (
        to_sql_literal(col(quoted(field.name)), field.dataType)
        for field in table.schema
    )
    statement = _enclose(
        f"INSERT INTO {table.name} VALUES (", concat_ws(", ", *values), ");"
    )
    return conform_to_schema(df, table).select(statement.alias("statement"))


def to_sql_literal(value: Column, data_type: DataType) -> Column:
    """Format ``value`` as a SQL literal, independent of the session time zone."""
    match data_type:
        case StringType():
            literal = _enclose("'", replace(value, lit("'"), lit("''")), "'")
        case BinaryType():
            literal = _enclose("X'", F.hex(value), "'")
        case IntegralType() | DecimalType():
            literal = value.cast("string")
        case FractionalType():
            literal = _enclose(
                "CAST('", value.cast("string"), f"' AS {_to_sql_type(data_type)})"
            )
        case BooleanType():
            literal = when(value, "TRUE").otherwise("FALSE")
        case DateType():
            literal = _enclose("DATE '", value.cast("string"), "'")
        case TimestampNTZType():
            literal = _enclose("TIMESTAMP '", _format_with_microseconds(value), "'")
        case TimestampType():
            epoch = lit("1970-01-01").cast("timestamp_ntz")
            utc_timestamp = timestamp_add("microsecond", unix_micros(value), epoch)
            literal = _enclose(
                "TIMESTAMP WITH TIME ZONE '",
                _format_with_microseconds(utc_timestamp),
                "+00:00'",
            )
        case StructType():
            fields = (
                to_sql_literal(value[field.name], field.dataType) for field in data_type
            )
            literal = _enclose("ROW(", concat_ws(", ", *fields), ")")
        case ArrayType():
            items = transform(
                value, lambda item: to_sql_literal(item, data_type.elementType)
            )
            literal = _enclose("ARRAY[", concat_ws(", ", items), "]")
        case _:
            raise TypeError(f"SQL has no literal for {data_type.simpleString()}")
    return when(value.isNull(), "NULL").otherwise(literal)


def _enclose(prefix: str, text: Column, suffix: str) -> Column:
    return concat(lit(prefix), text, lit(suffix))


def _format_with_microseconds(timestamp: Column) -> Column:
    # Use a cast because ``date_format`` depends on the session time zone and its DST transitions.
    seconds, fraction = (
        split_part(timestamp.cast("string"), lit("."), lit(i)) for i in (1, 2)
    )
    return concat(seconds, lit("."), rpad(fraction, 6, "0"))


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _quote_column_paths(paths: Iterable[str]) -> list[str]:
    return [".".join(map(_quote_identifier, split_column_path(path))) for path in paths]


def _fields(schema: StructType) -> str:
    return ", ".join(
        f"{_quote_identifier(field.name)} {_to_sql_type(field.dataType)}"
        for field in schema
    )


def _to_sql_type(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return f"ROW({_fields(data_type)})"
    if isinstance(data_type, ArrayType):
        return f"{_to_sql_type(data_type.elementType)} ARRAY"
    return _SQL_TYPE_NAMES.get(
        data_type.simpleString(), data_type.simpleString().upper()
    )


def _build_create_table(table: Table) -> str:
    return f"CREATE TABLE {table.name} ({_fields(table.schema)});"


def _build_alter_statements(model: Model) -> Iterator[str]:
    """Yield ADD CONSTRAINT statements, with foreign keys last so their referenced keys exist."""
    for constraint_type in (NotNull, Rule, Unique, ForeignKey):
        for table, constraint in model.constraints():
            if isinstance(constraint, constraint_type):
                name = _quote_identifier(f"{table}_{constraint.name}_{constraint.kind}")
                yield f"ALTER TABLE {table} ADD CONSTRAINT {name} {_format_constraint(constraint)};"


def _format_constraint(constraint: Constraint) -> str:
    if isinstance(constraint, Rule):
        return constraint.definition
    columns = _quote_column_paths(constraint.columns)
    if isinstance(constraint, NotNull):
        return f"CHECK ({' AND '.join(f'{column} IS NOT NULL' for column in columns)})"
    if isinstance(constraint, Unique):
        return f"UNIQUE ({', '.join(columns)})"
    target = f"{constraint.parent} ({', '.join(_quote_column_paths(constraint.parent_columns))})"
    action = constraint.on_delete.replace("_", " ").upper()
    return f"FOREIGN KEY ({', '.join(columns)}) REFERENCES {target} ON DELETE {action}"
