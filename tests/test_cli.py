import pytest

from tablewright import save_tables
from tablewright.cli import EXIT_VIOLATIONS_FOUND, main
from tablewright.plans.catalog import get_all_jobs
from tests.support import assert_rows, make_df


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    listed_jobs = dict(line.split(None, 1) for line in lines if line.startswith(" "))
    assert set(listed_jobs) == set(get_all_jobs())


def test_end_to_end_from_raw_tables_to_clean_database(spark, tmp_path):
    raw, clean, model = (
        f"{tmp_path}/{name}" for name in ["raw", "clean", "model.json"]
    )
    loans = [(i, i % 20) for i in range(99)] + [(99, 777)]
    books = spark.range(20).toDF("book_id")
    save_tables(
        {"books": books, "loans": make_df(spark, "loan_no int, book_id bigint", loans)},
        raw,
    )

    assert main(["suggest", raw, "--model", model], spark) == 0
    updated_json = (tmp_path / "model.json").read_text().replace("restrict", "cascade")
    (tmp_path / "model.json").write_text(updated_json)
    assert main(["audit", raw, "--model", model], spark) == EXIT_VIOLATIONS_FOUND
    assert main(["populate", raw, "--model", model, "--out", clean], spark) == 0
    assert main(["audit", clean, "--model", model], spark) == 0
    sql_args = [
        "SELECT count(*) AS n FROM loans WHERE loan_no >= :first",
        "--param",
        "first",
        "90",
    ]
    assert main(["sql", clean, *sql_args, "--save", f"{tmp_path}/answer"], spark) == 0
    assert_rows(spark.read.parquet(f"{tmp_path}/answer"), [(9,)])


def test_missing_model_file_prints_single_line_error(spark, tmp_path, capsys):
    assert (
        main(["audit", str(tmp_path), "--model", f"{tmp_path}/absent.json"], spark) == 1
    )
    assert (
        capsys.readouterr().err
        == f"tablewright: {tmp_path}/absent.json does not exist\n"
    )


def test_out_option_sets_output_path_and_is_rejected_for_read_only_jobs(
    spark, databases, tmp_path
):
    main(
        ["run", databases["awkward"], "save_orders_by_status", "--out", str(tmp_path)],
        spark,
    )
    assert (tmp_path / "orders.parquet" / "o_orderstatus=O").is_dir()
    with pytest.raises(SystemExit):
        main(
            ["run", databases["awkward"], "open_orders", "--out", str(tmp_path)], spark
        )
