"""The command line: work on your own tables with a model file, or run a ready-made job."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tablewright.functions.columns import quoted
from tablewright.model import Model, ModelError
from tablewright.operators.audit import audit, save_audit
from tablewright.operators.bags import union_all
from tablewright.operators.insert import count_outcomes, populate
from tablewright.operators.nesting import as_json
from tablewright.operators.profile import profile_columns
from tablewright.operators.replicas import compare_replica
from tablewright.operators.sql import sql
from tablewright.operators.suggest import suggest_model
from tablewright.plans import catalog
from tablewright.session import build_session
from tablewright.sources import files
from tablewright.sources.model_file import model_from_json, model_to_json
from tablewright.sources.parquet import (
    load_tables,
    load_with_inferred_schemas,
    save_table,
)
from tablewright.sources.schema import SchemaError
from tablewright.sources.scratch import materialize
from tablewright.sources.sql_restore import ScriptError, restore_database, script_files

# Exit code for an audit that completes but finds violations. Failures exit 1, usage errors 2.
EXIT_VIOLATIONS_FOUND = 3

_DATABASE_HELP = "folder with one <table>.parquet per table"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        _list_jobs()
        return 0
    if args.command == "run" and args.out:
        if not catalog.writes_tables(catalog.get_all_jobs()[args.job]):
            parser.error(f"{args.job} writes no tables; use --save to keep its result")

    logging.basicConfig(format="%(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    try:
        result = args.action(spark or build_session(args.master), args)
        if args.save:
            result = save_table(result, args.save)
    except (ModelError, SchemaError, ScriptError, OSError, AnalysisException) as error:
        print(f"tablewright: {error}", file=sys.stderr)
        return 1
    result.show(args.show, truncate=100)
    if args.command == "audit" and not result.where("violations > 0").isEmpty():
        return EXIT_VIOLATIONS_FOUND
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablewright", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="List the ready-made jobs.")

    def add_command(
        name: str, action, data_help: str = _DATABASE_HELP
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        subparser.add_argument("data", help=data_help)
        subparser.add_argument(
            "--save", metavar="PATH", help="save the whole result as a new table"
        )
        subparser.add_argument(
            "--show", metavar="N", type=int, default=100, help="rows to print"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        return subparser

    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "job",
        choices=catalog.get_all_jobs(),
        metavar="job",
        help="see the command jobs",
    )
    run_parser.add_argument("--out", help="folder for the tables that the job writes")

    add_command("profile", _profile)
    add_command("suggest", _suggest).add_argument(
        "--model", help="new file for the proposed model"
    )

    audit_parser = add_command("audit", _audit)
    audit_parser.add_argument("--model", required=True, help="model file")
    audit_parser.add_argument(
        "--out", help="new folder for the report and all offenders"
    )

    populate_parser = add_command("populate", _populate)
    populate_parser.add_argument("--model", required=True, help="model file")
    populate_parser.add_argument(
        "--out", required=True, help="new folder for the clean database"
    )

    add_command("compare", _compare).add_argument(
        "replica", help="folder with the same tables"
    )
    restore_parser = add_command(
        "restore", _restore, data_help="folder of an SQL script with its run_order.txt"
    )
    restore_parser.add_argument(
        "--out", required=True, help="new folder for the restored database"
    )

    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("query", help="Spark SQL, with :name for a parameter")
    sql_parser.add_argument(
        "--param", nargs=2, action="append", metavar=("NAME", "VALUE"), default=[]
    )
    return parser


def _list_jobs() -> None:
    for group in catalog.GROUPS:
        print(f"{group}:")
        for name, job in catalog.get_group_jobs(group).items():
            print(f"  {name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made job."""
    options = {"out_dir": args.out} if args.out else {}
    return catalog.get_all_jobs()[args.job](spark, args.data, **options)


def _profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Measure nulls, distinct values and skew in every column."""
    return profile_columns(load_with_inferred_schemas(spark, args.data))


def _suggest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Propose a model for tables that have none."""
    suggestion = suggest_model(load_with_inferred_schemas(spark, args.data))
    if args.model:
        files.write_text(spark, args.model, model_to_json(suggestion.model))
    return suggestion.evidence


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the violations of each constraint of a model. Exits with 3 if there are any."""
    model, tables = _load_database(spark, args)
    return (
        save_audit(model, tables, args.out)
        if args.out
        else materialize(audit(model, tables))
    )


def _populate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy the rows that keep a model into a new database, and quarantine the others."""
    return count_outcomes(populate(*_load_database(spark, args), args.out))


def _compare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the rows in which a replica differs from a database, without shuffling the others."""
    replica = load_with_inferred_schemas(spark, args.replica)
    return union_all(
        compare_replica(table, replica.get(name, table.limit(0))).select(
            lit(name).alias("table_name"),
            as_json(*map(quoted, table.columns)).alias("row"),
            "surplus",
        )
        for name, table in load_with_inferred_schemas(spark, args.data).items()
    )


def _restore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild a database from its SQL script, and count the rows."""
    tables = restore_database(spark, script_files(spark, args.data), args.out)
    return union_all(
        table.select(lit(name).alias("table_name"), count("*").alias("n_rows"))
        for name, table in tables.items()
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a query over all tables of a folder."""
    return sql(
        spark,
        load_with_inferred_schemas(spark, args.data),
        args.query,
        dict(args.param),
    )


def _load_database(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Model, dict[str, DataFrame]]:
    model = model_from_json(files.read_text(spark, args.model))
    return model, load_tables(spark, args.data, model)
