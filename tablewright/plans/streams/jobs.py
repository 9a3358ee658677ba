"""Streaming jobs. Each processes all available files in its source tables and then stops.

When rerun with the same ``out_dir``, a job resumes where it stopped and reads only new files.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tablewright.model import ForeignKey, NotNull, Rule, Table
from tablewright.plans.common import output_folder
from tablewright.plans.wholesale_tables import (
    BUYER_EDITS,
    BUYER_LOG,
    BUYERS,
    INVOICES,
    PAYMENTS,
)
from tablewright.sources.parquet import load_tables, table_path
from tablewright.sources.versions import VersionStore
from tablewright.streaming.changes import insert_stream, merge_stream
from tablewright.streaming.checks import audit_stream, watch_unique
from tablewright.streaming.foreign_key import ForeignKeyMonitor
from tablewright.streaming.keyed_table import KeyedTable
from tablewright.streaming.source import read_stream

VALID_PAYMENTS = PAYMENTS.constrained(
    NotNull("amount_filled", "amount"),
    Rule("amount_positive", "amount > 0"),
    ForeignKey("invoice_exists", "invoice_id", "invoices", "invoice_id"),
    Rule("times_ordered", "received_at >= paid_at"),
)

# Each constraint is named for the report column that counts its violations.
DAILY_CHECKS = (
    NotNull("n_no_buyer", "buyer_id"),
    ForeignKey("n_orphans", "buyer_id", "buyers", "buyer_id"),
    Rule("n_negative", "total >= 0"),
    Rule("n_bad_dates", "due_on >= issued_on"),
)


def book_payments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate incoming payments, insert each valid one once and quarantine the invalid ones."""
    parents = load_tables(spark, data_dir, [INVOICES])
    job = insert_stream(
        _read_table_stream(spark, data_dir, PAYMENTS),
        VALID_PAYMENTS,
        "payment_id",
        parents,
    )
    version = job.catch_up(_open_version_store(spark, out_dir))
    inserted = version.read("payments")
    rejected = version.read("payments_rejected")
    outcome = "if(broken IS NULL, 'inserted', 'rejected') AS outcome"
    payments = inserted.unionByName(rejected, allowMissingColumns=True)
    return payments.selectExpr("payment_id", "invoice_id", "amount", outcome, "broken")


def daily_invoice_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count constraint violations in incoming invoices by issue date, including late arrivals."""
    invoices = _read_table_stream(spark, data_dir, INVOICES).select(
        "issued_on", "due_on", "buyer_id", "total"
    )
    parents = load_tables(spark, data_dir, [BUYERS])
    job = audit_stream(
        invoices, DAILY_CHECKS, parents, by="issued_on", report="daily_audit"
    )
    return job.catch_up(_open_version_store(spark, out_dir)).read("daily_audit")


def current_buyers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge change events, which may arrive out of order, into the buyers table."""
    buyers = KeyedTable("buyers", "buyer_id")
    job = merge_stream(
        _read_table_stream(spark, data_dir, BUYER_EDITS), BUYER_LOG, buyers
    )
    return buyers.read(job.catch_up(_open_version_store(spark, out_dir)))


def reused_bank_refs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track bank references that are used by more than one payment."""
    violations = KeyedTable("reused_bank_refs", "bank_ref")
    job = watch_unique(
        _read_table_stream(spark, data_dir, PAYMENTS),
        "payment_id",
        "received_at",
        violations,
    )
    return violations.read(
        job.catch_up(_open_version_store(spark, out_dir))
    ).selectExpr(
        "bank_ref",
        "n_rows AS n_payments",
        "first_id AS first_payment_id",
        "last_at AS last_received_at",
    )


def payments_ahead_of_invoices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, grace_days: int = 7
) -> DataFrame:
    """Track payments received before their invoice, allowing ``grace_days`` for it to arrive."""
    monitor = ForeignKeyMonitor(
        "early_payments", "payment_id", "invoice_id", timedelta(grace_days)
    )
    payments, invoices = (
        _read_table_stream(spark, data_dir, table) for table in (PAYMENTS, INVOICES)
    )
    job = monitor.job(payments, "received_at", invoices, "recorded_at")
    return monitor.read(job.catch_up(_open_version_store(spark, out_dir))).selectExpr(
        "payment_id",
        "invoice_id",
        "child_at AS received_at",
        "parent_at AS recorded_at",
        "outcome",
    )


def _read_table_stream(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_stream(spark, table_path(data_dir, table.name), table)


def _open_version_store(spark: SparkSession, out_dir: str | None) -> VersionStore:
    return VersionStore(spark, output_folder(spark, out_dir))
