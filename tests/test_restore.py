"""Test restoring SQL dumps. The invalid statements are synthetic test data."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from tablewright import Model, Table, dump_database, restore_database, script_files
from tablewright.cli import main
from tablewright.plans.exporting.jobs import DUMPED_MODEL, dump_wholesale
from tests.support import assert_rows, make_df, query_duckdb, settings

TEXTS = [
    "",
    None,
    "NULL",
    "'",
    "''",
    "\\'",
    "a\r\nb\r",
    "\n\n",
    " , ",
    "é 😀",
    "ROW(1, [2",
]
TEXTS += [
    "');\nINSERT INTO t VALUES (1, 'x');\nCREATE TABLE u (a INT);\n",
    "it's;\n" * 5000,
]


def test_all_types_and_strings_round_trip_across_input_splits(spark, tmp_path):
    columns = {
        "id": ("bigint", -(2**63)),
        'the "price"': ("decimal(4,2)", Decimal("-0.50")),
        "day": ("date", date(1987, 3, 9)),
        "at": ("timestamp_ntz", datetime(2024, 3, 10, 2, 30, 0, 1)),
        "instant": ("timestamp", datetime(2024, 3, 10, 7, 0, 0, 120, UTC)),
        "numbers": ("array<array<double>>", [[1e-300, float("nan"), None], [], None]),
        "data": ("binary", b"\0'\xff"),
    }
    base_types = {name: sql_type for name, (sql_type, _) in columns.items()}
    text_types = {
        "text": "string",
        "home": "struct<a: string, b: boolean, c: array<string>>",
    }
    model = Model(Table("t", base_types | text_types), Table("nothing", {"a": "int"}))
    base_values = [value for _, value in columns.values()]
    texts = TEXTS + TEXTS[:-1] * 9
    rows = [
        (*base_values, text, {"a": text, "b": False, "c": [text, None]})
        for text in texts
    ]
    rows += [(None,) * 9, (*base_values, "", {"a": None, "b": None, "c": None})]
    source_df = make_df(spark, model["t"].schema.toDDL(), rows).coalesce(2)
    tables = {"t": source_df, "nothing": make_df(spark, "a int")}
    dump_database(model, tables, f"{tmp_path}/script")
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 9001,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 23,
    }
    with settings(
        spark, small_split_conf | {"spark.sql.session.timeZone": "America/New_York"}
    ):
        restored = restore_database(
            spark, script_files(spark, f"{tmp_path}/script"), str(tmp_path)
        )
    for name, expected_df in tables.items():
        assert restored[name].dtypes == expected_df.dtypes
        assert_rows(restored[name], expected_df)


def test_cli_restores_dump_and_compare_finds_no_differences(spark, databases, tmp_path):
    dump_wholesale(spark, databases["awkward"], f"{tmp_path}/script")
    assert (
        main(["restore", f"{tmp_path}/script", "--out", f"{tmp_path}/db"], spark) == 0
    )
    for query in (f"FROM {table.name}" for table in DUMPED_MODEL):
        assert_rows(
            query_duckdb(tmp_path / "db", query),
            query_duckdb(databases["awkward"], query),
        )
    diff_path = f"{tmp_path}/differences.parquet"
    assert (
        main(
            ["compare", f"{tmp_path}/db", databases["awkward"], "--save", diff_path],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(diff_path).isEmpty()


@pytest.mark.parametrize(
    "statement",
    [
        "INSERT INTO t VALUES (1, 0.5);",
        "INSERT INTO t VALUES ('1', 0.5, NULL);",
        "INSERT INTO t VALUES (2147483648, 0.5, NULL);",
        "INSERT INTO t VALUES (1, 0.55, NULL);",
        "INSERT INTO t VALUES (1, 0.5, DATE '2023-02-29');",
        "INSERT INTO t VALUES (1, 0.5, DATE '2023-",
        "INSERT INTO u VALUES (1);",
        "DROP TABLE t;",
        "CREATE TABLE u (a GEOMETRY);",
    ],
)
def test_invalid_statement_error_includes_file_name(spark, tmp_path, statement):
    (tmp_path / "tables.sql").write_text(
        "CREATE TABLE t (\n a INT,\n b DECIMAL(2,1),\n c DATE\n);\n\n"
    )
    (tmp_path / "faulty.sql").write_text(
        f"INSERT INTO t VALUES (1, 0.50, NULL);\n{statement}\n"
    )
    with pytest.raises(Exception, match=r"faulty\.sql") as exc_info:
        restore_database(spark, [f"{tmp_path}/*.sql"], f"{tmp_path}/db")
    assert statement[-9:] in str(exc_info.value)
