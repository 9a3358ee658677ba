"""Jobs that export the database as an SQL script, JSON documents or a star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_count, regexp_extract, struct

from tablewright.model import Model, Rule, Unique, primary_key
from tablewright.operators import star
from tablewright.operators.bags import union_all
from tablewright.operators.insert import insert_rows
from tablewright.operators.joins import lookup
from tablewright.operators.nesting import as_json, nest_children, find_orphans
from tablewright.operators.sizing import tasks_for_input
from tablewright.plans.checking.jobs import WHOLESALE_MODEL
from tablewright.plans.common import output_folder
from tablewright.plans.wholesale_tables import (
    BUYER_EDITS,
    BUYER_LOG,
    BUYERS,
    DEPOTS,
    INVOICE_BATCH,
    INVOICE_LINES,
    INVOICES,
    PAYMENTS,
    PRICE_PERIODS,
    deduplicate_payments,
    product_key,
)
from tablewright.session import run_in_parallel
from tablewright.sources.parquet import load_tables, save_table, save_tables, table_path
from tablewright.sources.sql_dump import dump_database, build_insert_statements

# SQL requires a foreign key to reference a declared primary or unique key.
_REFERENCED_KEYS = {
    "depots": [Unique("depot", ["country", "depot_code"])],
    "buyers": primary_key("id", "buyer_id"),
    "invoices": primary_key("id", "invoice_id"),
}

DUMPED_MODEL = Model(
    *(
        table.constrained(*_REFERENCED_KEYS.get(table.name, ()))
        for table in WHOLESALE_MODEL
    ),
    PRICE_PERIODS.constrained(
        *primary_key("id", "period_id"),
        product_key(),
        Rule("ordered", "valid_from < valid_to"),
    ),
)

KEYED_INVOICES = Model(INVOICES.constrained(*primary_key("id", "invoice_id")))


def dump_wholesale(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the database as an SQL script and return the INSERT statement for each row."""
    tables = load_tables(spark, data_dir, DUMPED_MODEL)
    dump_database(DUMPED_MODEL, tables, output_folder(spark, out_dir))
    return union_all(
        build_insert_statements(tables[table.name], table).select(
            lit(table.name).alias("table_name"), "statement"
        )
        for table in DUMPED_MODEL
    )


def export_invoice_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export invoices as JSON Lines, nesting the buyer, lines and payments in each document.

    Serialization is deterministic. Orphaned lines and payments are saved under ``unattached``.
    Returns the documents read back from the output files.
    """
    tables = load_tables(spark, data_dir, [INVOICES, BUYERS, INVOICE_LINES, PAYMENTS])
    invoices, buyers, lines, payments = tables.values()
    buyers = buyers.select(
        "buyer_id", struct("buyer_id", "buyer_name", "tax_no").alias("buyer")
    )
    line_fields = ["line_no", "product_id", "quantity", "unit_price", "discount"]
    n_tasks = tasks_for_input(*tables.values())
    nested = lookup(invoices, buyers, "buyer_id", n_tasks=n_tasks)
    nested = nest_children(
        nested, lines, "invoice_id", "lines", line_fields, n_tasks=n_tasks
    )
    deduped_payments = deduplicate_payments(payments, "invoice_id", "amount")
    payment_fields = ["payment_id", "amount"]
    nested = nest_children(
        nested,
        deduped_payments,
        "invoice_id",
        "payments",
        payment_fields,
        n_tasks=n_tasks,
    )
    header_fields = ["invoice_id", "invoice_no", "issued_on", "total", "note"]
    folder = output_folder(spark, out_dir)
    path = f"{folder}/invoices.jsonl"
    nested.select(as_json(*header_fields, "buyer", "lines", "payments")).write.text(
        path
    )
    child_tables = ["invoice_lines", "payments"]
    orphans = {
        name: find_orphans(invoices, tables[name], "invoice_id")
        for name in child_tables
    }
    save_tables(orphans, f"{folder}/unattached")
    # Quotes inside JSON strings are escaped, so these patterns only match the start of an object.
    invoice_id = regexp_extract("value", r'^\{"invoice_id":([^,]*)', 1)
    return spark.read.text(path, lineSep="\n").select(
        invoice_id.try_cast("long").alias("invoice_id"),
        col("value").alias("body"),
        regexp_count("value", lit(r'\{"line_no":')).cast("long").alias("n_lines"),
        regexp_count("value", lit(r'\{"payment_id":')).cast("long").alias("n_payments"),
    )


def load_invoice_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load existing and pending invoices as facts with depot and point-in-time buyer keys.

    Saves ``fact_invoices``, ``dim_buyers`` and ``dim_depots``, and returns the joined tables.
    """
    tables = load_tables(
        spark, data_dir, [INVOICES, INVOICE_BATCH, BUYERS, BUYER_EDITS, DEPOTS]
    )
    folder = output_folder(spark, out_dir)
    depot_natural_key = ["country", "depot_code"]

    def save_buyer_dimension() -> DataFrame:
        scd2_inputs = tables["buyers"], tables["buyer_edits"], BUYER_LOG
        dimension = star.build_scd2_dimension(*scd2_inputs, "buyer_key")
        return save_table(dimension, table_path(folder, "dim_buyers"))

    def save_depot_dimension() -> DataFrame:
        dimension = star.build_dimension(
            tables["depots"], depot_natural_key, "depot_key"
        )
        return save_table(dimension, table_path(folder, "dim_depots"))

    def insert_pending_invoices() -> DataFrame:
        return insert_rows(
            KEYED_INVOICES, tables, "invoices", tables["invoice_batch"]
        ).table

    steps = [save_buyer_dimension, save_depot_dimension, insert_pending_invoices]
    buyers, depots, invoices = run_in_parallel(spark, lambda step: step(), steps)
    fact_columns = ["invoice_id", "buyer_id", "recorded_at", "total"]
    facts = star.lookup_surrogate_key(
        invoices, depots, depot_natural_key, "depot_key"
    ).select(*fact_columns, "depot_key")
    facts = star.lookup_surrogate_key_as_of(
        facts, buyers, "buyer_id", "recorded_at", "buyer_key"
    )
    facts = save_table(facts, table_path(folder, "fact_invoices"))

    joined = lookup(facts, buyers.drop("buyer_id"), "buyer_key", "inner")
    joined = lookup(joined, depots, "depot_key", "inner", keys_like=facts)
    buyer_known = (col("buyer_key") != star.UNKNOWN_MEMBER_KEY).alias("buyer_known")
    return joined.select(
        *fact_columns, buyer_known, "edit_id", "buyer_name", "segment", "depot_name"
    )
