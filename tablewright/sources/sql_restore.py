"""Restore tables from a SQL script in the format written by ``sql_dump``.

A file may be too large for one task, and a newline or semicolon only terminates a statement outside
quotes. The first pass therefore counts the quotes in each file split to determine which splits
start inside a string literal. The second pass joins lines into statements locally, so only
statements that cross a split or batch boundary are shuffled. Values are parsed with regexes derived
from the column types.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    expr,
    format_string,
    left,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    sort_array,
    split_part,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tablewright.sources import files
from tablewright.sources.parquet import save_tables
from tablewright.sources.scratch import materialize, delete_materialized
from tablewright.sources.shipping import distribute_package
from tablewright.sources.sql_dump import RUN_ORDER_FILE

_TABLE_NAME_PATTERN = r"((?!_)[\p{L}\p{N}_]++)"
_CREATE_TABLE_PATTERN = rf"\A\s*+CREATE TABLE {_TABLE_NAME_PATTERN}"
_INSERT_PATTERN = rf"\A\s*+INSERT INTO {_TABLE_NAME_PATTERN}\s++VALUES\s*+\("
_SKIPPED_STATEMENT_PATTERN = rf"(?s)\A\s*+(ALTER TABLE {_TABLE_NAME_PATTERN} ADD CONSTRAINT (?:'[^']*+'|[^';]++)*+;\s*+)?\z"

_STRING_LITERAL_PATTERN = r"(?:'[^']*+')++"
_COMMA_PATTERN = r"\s*+,\s*+"

# Spark equivalents of the standard SQL primitive types.
_SQL_TO_SPARK_TYPES = {
    "BOOLEAN": BooleanType(),
    "SMALLINT": ShortType(),
    "INT": IntegerType(),
    "INTEGER": IntegerType(),
    "BIGINT": LongType(),
    "REAL": FloatType(),
    "DOUBLE PRECISION": DoubleType(),
    "VARCHAR": StringType(),
    "VARBINARY": BinaryType(),
    "DATE": DateType(),
    "TIMESTAMP WITH TIME ZONE": TimestampType(),
    "TIMESTAMP": TimestampNTZType(),
}

_MAX_EXCERPT_CHARS = 200


class ScriptError(ValueError):
    """Raised when a script statement cannot be parsed or references an undefined table."""


def script_files(spark: SparkSession, dump_dir: str) -> list[str]:
    """Return the paths and globs of the files that ``dump_database`` wrote to ``dump_dir``."""
    run_order = files.read_text(spark, f"{dump_dir}/{RUN_ORDER_FILE}").splitlines()
    return [f"{dump_dir}/{name}" for name in run_order]


def restore_database(
    spark: SparkSession, paths: Sequence[str], output_dir: str
) -> dict[str, DataFrame]:
    """Restore the tables from the script files, save them to ``output_dir`` and return them.

    Statements may appear in any file and order, but each must terminate at the end of a line.
    Constraints are skipped, so rows that violate them are kept. Unsupported statements raise
    ``ScriptError``, and a row that does not match its table's schema without rounding fails that
    table's write. Both errors include the file name.
    """
    fragments_df = materialize(_read_statement_fragments(spark, paths))
    reassembled_df = materialize(_reassemble_statements(fragments_df))
    statements_df = (
        fragments_df.where("whole")
        .select(*reassembled_df.columns)
        .union(reassembled_df)
    )
    ddl_df = statements_df.where(
        (col("table") == "") & col("statement").rlike(_CREATE_TABLE_PATTERN)
    )
    schemas = {}
    for row in ddl_df.collect():
        name, schema = _parse_create_table(row.statement, row.file)
        if schemas.setdefault(name, schema) is not schema:
            raise ScriptError(f"{row.file} defines {name} a second time")

    is_recognized = col("statement").rlike(_CREATE_TABLE_PATTERN) | col(
        "statement"
    ).rlike(_SKIPPED_STATEMENT_PATTERN)
    if invalid_row := statements_df.where(
        ~col("table").isin(list(schemas)) & ~is_recognized
    ).first():
        reason = (
            f"inserts into the undefined {invalid_row.table}"
            if invalid_row.table
            else "is unreadable"
        )
        raise ScriptError(
            f"{invalid_row.file} {reason}: {invalid_row.statement[:_MAX_EXCERPT_CHARS]}"
        )
    if not schemas:
        raise ScriptError(f"no table is defined in {', '.join(paths)}")
    tables = {
        name: _rows(statements_df.where(col("table") == name), schemas[name])
        for name in schemas
    }
    saved_tables = save_tables(tables, output_dir)
    delete_materialized(fragments_df, reassembled_df)
    return saved_tables


def _read_statement_fragments(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read scripts as statement fragments, flagging those complete within a batch as ``whole``."""
    distribute_package(spark)
    lines_df = spark.read.text(list(paths), lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "value AS line",
        "octet_length(value) - octet_length(replace(value, chr(39))) AS quotes",
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    splits_df = lines_df.groupBy("file", "split").agg(F.sum("quotes").alias("quotes"))
    splits_df = splits_df.withColumn("before", F.sum("quotes").over(preceding_window))
    # Safe to collect: at most one row per split, and the driver lists all splits to plan the scan.
    splits_starting_in_string = {
        (row.file, row.split) for row in splits_df.where("before % 2 = 1").collect()
    }

    def extract_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_split = None
        for split, batch in _slice_batches_by_split(batches):
            if split != current_split:
                current_split = split
                at_statement_start = split[1] == 0
                n_quotes = int(split in splits_starting_in_string)
                n_lines = 0
            cumulative_quotes = n_quotes + np.cumsum(batch["quotes"].to_numpy())
            ends_statement = (cumulative_quotes % 2 == 0) & batch["closes"].to_numpy(
                zero_copy_only=False
            )
            offsets = np.union1d([0, len(batch)], np.flatnonzero(ends_statement) + 1)
            fragment_lines = pa.ListArray.from_arrays(
                offsets.astype(np.int32), batch["line"]
            )
            starts_statement = np.append(at_statement_start, ends_statement)[
                offsets[:-1]
            ]
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(offsets[:-1])
                        for name in ["file", "split"]
                    },
                    "line_no": n_lines + offsets[:-1],
                    "opens": starts_statement,
                    "ends": ends_statement[offsets[1:] - 1],
                    "statement": pc.binary_join(fragment_lines, "\n"),
                }
            )
            n_quotes = cumulative_quotes[-1]
            n_lines = n_lines + len(batch)
            at_statement_start = ends_statement[-1]

    flagged_df = lines_df.withColumn(
        "closes", rtrim("line", lit(" \t\r")).endswith(";")
    )
    schema = "file string, split long, line_no long, opens boolean, ends boolean, statement string"
    fragments_df = flagged_df.mapInArrow(extract_fragments, schema)
    return fragments_df.withColumns(
        {"whole": expr("opens AND ends"), "table": _extract_target_table()}
    )


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Slice batches at file split boundaries, yielding ``((file, split), batch)`` pairs."""
    for batch in batches:
        run_ends = (
            pc.run_end_encode(batch[name]).run_ends.to_pylist()
            for name in ["file", "split"]
        )
        for start, end in pairwise(sorted({0}.union(*run_ends))):
            yield (batch["file"][start].as_py(), batch["split"][start].as_py()), batch[
                start:end
            ]


def _reassemble_statements(fragments_df: DataFrame) -> DataFrame:
    """Concatenate the fragments not flagged as ``whole`` into complete statements."""
    file_window = Window.partitionBy("file").orderBy("split", "line_no")
    statement_index = count_if("ends").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sorted_fragments = sort_array(collect_list(struct("split", "line_no", "statement")))
    numbered_df = fragments_df.where("NOT whole").withColumn("number", statement_index)
    reassembled_df = numbered_df.groupBy("file", "number").agg(
        concat_ws("\n", sorted_fragments["statement"])
    )
    return (
        reassembled_df.drop("number")
        .toDF("file", "statement")
        .withColumn("table", _extract_target_table())
    )


def _extract_target_table() -> Column:
    """Extract the target table from ``statement``, or an empty string if it is not an INSERT."""
    return regexp_extract("statement", _INSERT_PATTERN, 1)


def _parse_create_table(statement: str, file: str) -> tuple[str, StructType]:
    """Parse a ``CREATE TABLE`` statement into its table name and schema."""
    remaining = statement

    def consume(pattern: str, required: bool = True) -> re.Match | None:
        nonlocal remaining
        if token := re.match(rf"\s*(?:{pattern})", remaining):
            remaining = remaining[token.end() :]
        elif required:
            raise ScriptError(
                f"{file} has an unreadable definition at: {remaining[:_MAX_EXCERPT_CHARS]}"
            )
        return token

    def parse_struct() -> StructType:
        fields, separator = [], consume(r"(\()")
        while separator[1] != ")":
            name = consume(r'"((?:[^"]|"")+)"|(\w+)')
            fields.append(
                StructField(name[2] or name[1].replace('""', '"'), parse_data_type())
            )
            separator = consume("([,)])")
        return StructType(fields)

    def parse_data_type() -> DataType:
        if consume(r"ROW\b", required=False):
            data_type = parse_struct()
        elif decimal_match := consume(r"DECIMAL\((\d+),\s*(\d+)\)", required=False):
            data_type = DecimalType(*map(int, decimal_match.groups()))
        else:
            data_type = _SQL_TO_SPARK_TYPES[
                consume(rf"({'|'.join(_SQL_TO_SPARK_TYPES)})\b")[1]
            ]
        while consume(r"ARRAY\b", required=False):
            data_type = ArrayType(data_type)
        return data_type

    definition = consume(r"CREATE TABLE (\w+)")[1], parse_struct()
    consume(r";\s*\Z")
    return definition


def _rows(inserts_df: DataFrame, schema: StructType) -> DataFrame:
    excerpt = left("statement", lit(_MAX_EXCERPT_CHARS))
    error_expr = raise_error(
        format_string("%s has a row that does not fit: %s", "file", excerpt)
    )
    literal_list = regexp_extract(
        "statement", rf"{_INSERT_PATTERN}\s*+({_fields(schema)})\s*+\);\s*+\z", 2
    )
    literals_df = (
        inserts_df.withColumn("listed", literal_list)
        .withColumn(
            "listed", when(col("listed") == "", error_expr).otherwise(col("listed"))
        )
        .withColumn(
            "literals", _split_literals(col("listed"), _get_nesting_depth(schema) - 1)
        )
    )
    values = (
        _value(col("literals")[i], field.dataType, error_expr)
        for i, field in enumerate(schema)
    )
    return literals_df.select(*values).toDF(*schema.names)


def _fields(schema: StructType) -> str:
    return _COMMA_PATTERN.join(
        _build_literal_pattern(field.dataType) for field in schema
    )


def _build_literal_pattern(data_type: DataType) -> str:
    """Build a regex for a type's literals. It never backtracks, so literals can be any length."""
    match data_type:
        case StructType():
            pattern = rf"ROW\({_fields(data_type)}\)"
        case ArrayType():
            item_pattern = _build_literal_pattern(data_type.elementType)
            pattern = (
                rf"ARRAY\[(?:{item_pattern}(?:{_COMMA_PATTERN}{item_pattern})*+)?+\]"
            )
        case DecimalType(scale=scale):
            pattern = rf"-?+\d++(?:\.\d{{0,{scale}}}+0*+)?+"
        case IntegralType():
            pattern = r"-?+\d++"
        case FractionalType():
            pattern = r"CAST\('[\w.+-]++' AS [A-Z ]++\)"
        case BooleanType():
            pattern = "TRUE|FALSE"
        case BinaryType():
            pattern = r"X'(?:\p{XDigit}{2})*+'"
        case DateType():
            pattern = r"DATE '[+-]?+\d++-\d\d-\d\d'"
        case TimestampNTZType():
            pattern = r"TIMESTAMP '[+-]?+\d++-\d\d-\d\d [\d:]{8}(?:\.\d{1,6})?+'"
        case TimestampType():
            pattern = rf"TIMESTAMP WITH TIME ZONE {_STRING_LITERAL_PATTERN}"
        case _:
            pattern = _STRING_LITERAL_PATTERN
    return f"(?>NULL|{pattern})"


def _get_nesting_depth(data_type: DataType) -> int:
    """Return the maximum bracket nesting depth of a type's literals."""
    if isinstance(data_type, StructType):
        return 1 + max(_get_nesting_depth(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return 1 + _get_nesting_depth(data_type.elementType)
    return int(isinstance(data_type, FloatType | DoubleType))


def _split_literals(literal_list: Column, depth: int) -> Column:
    """Split a well-formed list of literals on commas outside strings and brackets."""
    nested_pattern = ""
    for _ in range(depth):
        nested_pattern = (
            rf"|[(\[](?:{_STRING_LITERAL_PATTERN}|[^'()\[\]]++{nested_pattern})*+[)\]]"
        )
    item_pattern = rf"(?=\S)(?:{_STRING_LITERAL_PATTERN}|[^'()\[\],\s]++|\s++(?!,){nested_pattern})++"
    return regexp_extract_all(literal_list, lit(item_pattern), 0)


def _value(literal: Column, data_type: DataType, error_expr: Column) -> Column:
    """Parse a well-formed literal as ``data_type``, evaluating ``error_expr`` if the cast fails."""

    def strip_delimiters(prefix: str) -> Column:
        return literal.substr(lit(len(prefix) + 1), length(literal) - len(prefix) - 1)

    match data_type:
        case StructType():
            items = _split_literals(
                strip_delimiters("ROW("), _get_nesting_depth(data_type) - 1
            )
            fields = enumerate(data_type)
            value = struct(
                *(
                    _value(items[i], f.dataType, error_expr).alias(f.name)
                    for i, f in fields
                )
            )
        case ArrayType():
            items = _split_literals(
                strip_delimiters("ARRAY["), _get_nesting_depth(data_type) - 1
            )
            value = transform(
                items, lambda item: _value(item, data_type.elementType, error_expr)
            )
        case StringType():
            value = replace(strip_delimiters("'"), lit("''"), lit("'"))
        case BinaryType():
            value = unhex(strip_delimiters("X'"))
        case IntegralType() | DecimalType() | BooleanType():
            value = coalesce(literal.try_cast(data_type), error_expr)
        case _:
            value = coalesce(
                split_part(literal, lit("'"), lit(2)).try_cast(data_type), error_expr
            )
    return when(literal != "NULL", value)
