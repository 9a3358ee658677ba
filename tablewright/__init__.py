"""Declare a relational model over Parquet tables, then validate, modify and query them on Spark."""

from tablewright.model import (
    Cardinality,
    ForeignKey,
    Model,
    ModelError,
    NotNull,
    Rule,
    Table,
    Unique,
    primary_key,
)
from tablewright.operators.audit import audit, compare_audits, save_audit
from tablewright.operators.cascade import RestrictedDelete, archive_rows, delete_rows
from tablewright.operators.checks import (
    check_cardinality,
    check_foreign_key,
    check_not_null,
    check_rule,
    check_unique,
)
from tablewright.operators.colocation import read_colocated, save_colocated
from tablewright.operators.conflicts import resolve_conflicts
from tablewright.operators.insert import insert_rows, populate
from tablewright.operators.inversions import check_order
from tablewright.operators.live_audit import LiveAudit
from tablewright.operators.migrate import migrate
from tablewright.operators.orphans import adopt_orphans
from tablewright.operators.replicas import compare_replica
from tablewright.operators.script import Delete, Insert, Update, run_script
from tablewright.operators.similar import find_similar
from tablewright.operators.sql import create_view, sql
from tablewright.operators.update import update_rows, upsert_rows
from tablewright.session import build_session
from tablewright.sources.clusters import read_clustered, save_clustered
from tablewright.sources.parquet import load_table, load_tables, save_table, save_tables
from tablewright.sources.schema import SchemaError
from tablewright.sources.sql_dump import dump_database
from tablewright.sources.sql_restore import restore_database, script_files
from tablewright.sources.versions import VersionStore

__all__ = [
    "Cardinality",
    "Delete",
    "ForeignKey",
    "Insert",
    "LiveAudit",
    "Model",
    "ModelError",
    "NotNull",
    "RestrictedDelete",
    "Rule",
    "SchemaError",
    "Table",
    "Unique",
    "Update",
    "VersionStore",
    "adopt_orphans",
    "archive_rows",
    "audit",
    "build_session",
    "check_cardinality",
    "check_foreign_key",
    "check_not_null",
    "check_order",
    "check_rule",
    "check_unique",
    "compare_audits",
    "compare_replica",
    "create_view",
    "delete_rows",
    "dump_database",
    "find_similar",
    "insert_rows",
    "load_table",
    "load_tables",
    "migrate",
    "populate",
    "primary_key",
    "read_clustered",
    "read_colocated",
    "resolve_conflicts",
    "restore_database",
    "run_script",
    "save_audit",
    "save_clustered",
    "save_colocated",
    "save_table",
    "save_tables",
    "script_files",
    "sql",
    "update_rows",
    "upsert_rows",
]
