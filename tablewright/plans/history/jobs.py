"""Jobs that merge the buyer change log, build version history and audit the changes."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablewright.model import Cardinality, ForeignKey, Model, NotNull, Rule, Unique
from tablewright.operators.audit import compare_audits
from tablewright.operators.changelog import build_history, diff_over_time, merge_edits
from tablewright.operators.live_audit import LiveAudit
from tablewright.plans.common import output_folder, read
from tablewright.plans.wholesale_tables import BUYER_EDITS, BUYER_LOG, BUYERS, INVOICES
from tablewright.sources.parquet import load_tables, save_table, table_path
from tablewright.sources.scratch import materialize
from tablewright.sources.versions import VersionStore

BUYER_MODEL = Model(
    BUYERS.constrained(
        NotNull("segment_filled", "segment"),
        Rule("balance_not_negative", "balance >= 0"),
        Unique("email_unique", "email"),
    ),
    INVOICES.constrained(ForeignKey("invoice_buyer", "buyer_id", "buyers", "buyer_id")),
)

MONITORED_MODEL = Model(
    BUYER_MODEL["buyers"].constrained(
        ForeignKey("parent_exists", "parent_id", "buyers", "buyer_id"),
        Cardinality(
            "buyer_has_invoices", "buyer_id", "invoices", "buyer_id", min_children=1
        ),
    ),
    BUYER_MODEL["invoices"],
)

# Boundaries between consecutive incremental loads of the change log.
LOAD_CUTOFFS = ("2025-02-01", "2025-03-01", "2025-04-01")


def merge_buyer_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the change log into the buyers table, handling late-arriving and duplicate events."""
    buyers, edits = load_tables(spark, data_dir, [BUYERS, BUYER_EDITS]).values()
    merged = materialize(merge_edits(buyers, edits, BUYER_LOG))
    save_table(
        merged.drop("origin"), table_path(output_folder(spark, out_dir), "buyers")
    )
    return merged.select("buyer_id", *BUYER_LOG.values, "origin")


def violations_before_and_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which violations the pending changes would introduce, resolve or leave unresolved."""
    before = load_tables(spark, data_dir, [*BUYER_MODEL, BUYER_EDITS])
    merged = merge_edits(before["buyers"], before["buyer_edits"], BUYER_LOG)
    after = before | {
        "buyers": materialize(merged.select("buyer_id", *BUYER_LOG.values))
    }
    id_columns = {"buyers": "buyer_id", "invoices": "invoice_id"}
    audit_diff = compare_audits(BUYER_MODEL, before, after, id_columns)
    return audit_diff.select("constraint_name", "offender_id", "effect")


def buyer_changes_between(
    spark: SparkSession, data_dir: str, old: str = "2025-02-01", new: str = "2025-03-01"
) -> DataFrame:
    """Diff two point-in-time snapshots of the buyers table by key and column."""
    buyers, edits = load_tables(spark, data_dir, [BUYERS, BUYER_EDITS]).values()
    cutoffs = (lit(timestamp).cast("timestamp_ntz") for timestamp in (old, new))
    return diff_over_time(buyers, edits, BUYER_LOG, *cutoffs).selectExpr(
        "buyer_id",
        "change_kind",
        "changed_columns",
        "old.balance AS old_balance",
        "new.balance AS new_balance",
    )


def buyer_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 table from the change log, with one validity period per buyer version."""
    history = build_history(read(spark, data_dir, BUYER_EDITS), BUYER_LOG)
    return save_table(
        history, table_path(output_folder(spark, out_dir), "buyer_history")
    )


def audit_load_by_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Audit buyers and invoices, then incrementally update the report for each month of edits.

    Rerunning with the same ``out_dir`` resumes from the first uncommitted load.
    """
    tables = load_tables(spark, data_dir, [*MONITORED_MODEL, BUYER_EDITS])
    store = VersionStore(spark, output_folder(spark, out_dir))
    live_audit = LiveAudit(store, MONITORED_MODEL, {"buyers": BUYER_LOG})
    live_audit.start(tables)
    filters = [f"logged_at < TIMESTAMP_NTZ '{cutoff}'" for cutoff in LOAD_CUTOFFS]
    for load_no, (before_start, before_end) in enumerate(
        pairwise(["false", *filters, "true"]), 1
    ):
        batch = tables["buyer_edits"].where(f"{before_end} AND NOT {before_start}")
        live_audit.apply_edits(str(load_no), "buyers", batch)
    return live_audit.reports().select("load_no", "constraint_name", "violations")
