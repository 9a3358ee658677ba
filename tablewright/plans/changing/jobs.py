"""Update, delete, archive and script jobs. Changes are written as snapshots, never in place."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    format_string,
    lit,
    when,
    year,
)

from tablewright.functions.money import MONEY_TOTAL, money_sum
from tablewright.model import ForeignKey, Model, primary_key
from tablewright.operators.bags import union_all
from tablewright.operators.cascade import RestrictedDelete, archive_rows, delete_rows
from tablewright.operators.joins import with_child_totals
from tablewright.operators.ledger import charge_accounts
from tablewright.operators.migrate import (
    Change,
    Flatten,
    Rename,
    Require,
    Retype,
    SplitList,
    migrate,
)
from tablewright.operators.script import Delete, Insert, Update, run_script
from tablewright.operators.sizing import count_row_occurrences, tasks_for_input
from tablewright.operators.update import update_from_children, update_rows
from tablewright.plans.common import output_folder, read
from tablewright.plans.order_tables import CUSTOMER, LINEITEM, ORDERS
from tablewright.plans.wholesale_tables import (
    BUYERS,
    INVOICE_BATCH,
    INVOICE_LINES,
    INVOICES,
    PAYMENTS,
    PRICE_PERIODS,
    PRODUCTS,
    buyer_key,
    invoice_key,
    owner_key,
    deduplicate_payments,
    product_key,
)
from tablewright.session import run_in_parallel
from tablewright.sources.parquet import load_tables, save_tables
from tablewright.sources.scratch import materialize
from tablewright.sources.versions import VersionStore

ORDER_CASCADES = Model(
    CUSTOMER,
    ORDERS.constrained(
        ForeignKey("customer", "o_custkey", "customer", "c_custkey", "cascade")
    ),
    LINEITEM.constrained(
        ForeignKey("order", "l_orderkey", "orders", "o_orderkey", "cascade")
    ),
)

PAYMENTS_RESTRICT = Model(
    BUYERS,
    INVOICES.constrained(buyer_key("cascade")),
    INVOICE_LINES.constrained(invoice_key("cascade")),
    PAYMENTS.constrained(invoice_key("restrict")),
)

OWNERSHIP_CASCADES = Model(
    BUYERS.constrained(owner_key("cascade")),
    INVOICES.constrained(buyer_key("cascade")),
    INVOICE_LINES.constrained(invoice_key("cascade")),
)

INVOICES_WITH_CHILDREN = Model(
    INVOICES,
    INVOICE_LINES.constrained(invoice_key("cascade")),
    PAYMENTS.constrained(invoice_key("cascade")),
)

KEYS_TO_PRODUCTS = Model(
    PRODUCTS,
    PRICE_PERIODS.constrained(product_key("cascade")),
    INVOICE_LINES.constrained(product_key("set_null")),
)

SCRIPT_MODEL = Model(
    INVOICES.constrained(*primary_key("id", "invoice_id")),
    INVOICE_LINES.constrained(invoice_key("cascade")),
)

# Delete statements attempted by ``try_deletes``, as (table, predicate) pairs.
PROPOSED_DELETES = {
    "drafts": ("invoices", "status = 'draft'"),
    "voids": ("invoices", "status = 'void'"),
    "negative_buyers": ("buyers", "balance < 0"),
}

BUYER_V2_MIGRATION = (
    Rename("buyer_name", to="legal_name"),
    Require("segment", default="'unknown'"),
    Retype("balance", "bigint", to="balance_cents", value="balance * 100"),
    Flatten("address"),
    SplitList(
        "phones", "buyer_phones", key="buyer_id", position="phone_no", element="phone"
    ),
)


def swap_reversed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap the issue and due dates on invoices where the due date precedes the issue date."""
    updated_df = update_rows(
        read(spark, data_dir, INVOICES),
        "due_on < issued_on",
        {"issued_on": "due_on", "due_on": "issued_on"},
        flag="changed",
    )
    return updated_df.select(
        "invoice_id", "status", "issued_on", "due_on", "total", "changed"
    )


def settle_paid_invoices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Mark open invoices as paid when their payments cover the total."""
    invoices, payments = load_tables(spark, data_dir, [INVOICES, PAYMENTS]).values()
    updated_df = update_from_children(
        invoices,
        deduplicate_payments(payments, "invoice_id", "amount"),
        on="invoice_id",
        totals={"received": money_sum("amount")},
        predicate="status = 'open' AND total > 0 AND received >= total",
        assignments={"status": "'paid'"},
        flag="changed",
    )
    updated_df = materialize(updated_df)
    save_tables(
        {"invoices": updated_df.select(*invoices.columns)},
        output_folder(spark, out_dir),
    )
    return updated_df.select("invoice_id", "status", "received", "changed")


def delete_overdrawn_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete overdrawn customers with their orders and line items; count remaining rows by key."""
    tables = load_tables(spark, data_dir, ORDER_CASCADES)
    deletion = delete_rows(ORDER_CASCADES, tables, "customer", "c_acctbal < 0")
    remaining = save_tables(deletion.tables, output_folder(spark, out_dir))
    keys = {"customer": "c_custkey", "orders": "o_orderkey", "lineitem": "l_orderkey"}
    return _count_rows_per_key(remaining, keys, "row_key")


def try_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run three deletes that payments may restrict; report outcomes and remaining row counts."""
    tables = load_tables(spark, data_dir, PAYMENTS_RESTRICT)
    aliases = {
        "buyers": "buyers_left",
        "invoices": "invoices_left",
        "invoice_lines": "lines_left",
    }

    def dry_run_delete(statement: str) -> DataFrame:
        try:
            remaining = delete_rows(
                PAYMENTS_RESTRICT, tables, *PROPOSED_DELETES[statement]
            ).tables
            outcome, n_blocking = "applied", 0
        except RestrictedDelete as exc:
            remaining, outcome, n_blocking = (
                tables,
                "refused",
                sum(exc.blocking.values()),
            )
        tagged_df = union_all(
            remaining[name].select(lit(name).alias("name")) for name in aliases
        )
        return tagged_df.agg(
            lit(statement).alias("statement_name"),
            lit(outcome).alias("outcome"),
            lit(n_blocking).cast("long").alias("n_blocking"),
            *(
                count_if(col("name") == name).alias(alias)
                for name, alias in aliases.items()
            ),
        )

    return union_all(run_in_parallel(spark, dry_run_delete, PROPOSED_DELETES))


def delete_overdrawn_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete overdrawn buyers, cascading recursively to their subsidiaries, invoices and lines."""
    tables = load_tables(spark, data_dir, OWNERSHIP_CASCADES)
    deletion = delete_rows(OWNERSHIP_CASCADES, tables, "buyers", "balance < 0")
    save_tables(deletion.tables, output_folder(spark, out_dir))

    # The delete cascades to all of a buyer's invoices and lines, so count them from the input.
    buyers = deletion.removed["buyers"].select("buyer_id", "cascade_depth")
    lines = tables["invoice_lines"]
    invoices = with_child_totals(
        tables["invoices"], lines, "invoice_id", n_lines=count("*")
    )
    buyers = with_child_totals(
        buyers, invoices, "buyer_id", n_invoices=count("*"), n_lines=F.sum("n_lines")
    )
    return buyers.selectExpr(
        "buyer_id", "int(cascade_depth) AS depth", "n_invoices", "n_lines"
    )


def delete_mispriced_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete product rows with a negative price, and count the remaining rows by product.

    When a product's last row is deleted, the delete cascades to its price periods. Its invoice
    lines are retained with ``product_id`` set to null.
    """
    tables = load_tables(spark, data_dir, KEYS_TO_PRODUCTS)
    deletion = delete_rows(KEYS_TO_PRODUCTS, tables, "products", "list_price < 0")
    remaining = save_tables(deletion.tables, output_folder(spark, out_dir))
    return _count_rows_per_key(
        remaining, dict.fromkeys(remaining, "product_id"), "product_id"
    )


def archive_settled_invoices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    before: str = "2024-01-01",
) -> DataFrame:
    """Archive old paid invoices with their lines and payments, by issue month.

    Returns row and invoice counts for both the live and archived data.
    """
    tables = load_tables(spark, data_dir, INVOICES_WITH_CHILDREN)
    should_archive = (col("status") == "paid") & (
        col("issued_on") < lit(before).cast("date")
    )
    month = when(
        should_archive,
        format_string("%04d-%02d", year("issued_on"), F.month("issued_on")),
    )
    folder = output_folder(spark, out_dir)
    saved = archive_rows(
        INVOICES_WITH_CHILDREN, tables, "invoices", month, folder, "issue_month"
    )
    tagged_df = union_all(
        df.select(
            lit(name).alias("table_name"), location.alias("stored_in"), "invoice_id"
        )
        for name, (live_df, archived_df) in saved.items()
        for df, location in [(live_df, lit("live")), (archived_df, col("issue_month"))]
    )
    per_invoice_df = count_row_occurrences(
        tagged_df, "n_rows", tasks_for_input(tagged_df)
    )
    return per_invoice_df.groupBy("table_name", "stored_in").agg(
        F.sum("n_rows").alias("n_rows"), count("invoice_id").alias("n_invoices")
    )


def close_quarter(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_saved: Callable[[str], None] | None = None,
) -> DataFrame:
    """Atomically insert pending invoices, extend open due dates by 14 days and delete drafts.

    Rerunning with the same ``out_dir`` is idempotent: it completes an interrupted run and never
    extends a due date twice.
    """
    tables = load_tables(spark, data_dir, [*SCRIPT_MODEL, INVOICE_BATCH])
    script = [
        Insert("invoices", tables["invoice_batch"]),
        Update("invoices", "status = 'open'", {"due_on": "date_add(due_on, 14)"}),
        Delete("invoices", "status = 'draft'"),
    ]
    store = VersionStore(spark, output_folder(spark, out_dir))
    published = run_script(
        SCRIPT_MODEL, tables, script, store, "close-quarter", on_saved
    )
    invoices = published.read("invoices").select("invoice_id", "status", "due_on")
    lines = published.read("invoice_lines")
    return with_child_totals(invoices, lines, "invoice_id", n_lines=count("*"))


def close_quarter_drill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Test recovery by interrupting ``close_quarter`` after its first write and rerunning it."""

    def inject_failure(table_name: str) -> None:
        raise InterruptedError(f"stopped after saving {table_name}")

    folder = output_folder(spark, out_dir)
    with suppress(InterruptedError):
        close_quarter(spark, data_dir, folder, on_saved=inject_failure)
    return close_quarter(spark, data_dir, folder)


def migrate_buyers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    changes: Sequence[Change] = BUYER_V2_MIGRATION,
) -> DataFrame:
    """Migrate buyers to the v2 schema in one commit and return them with their phone numbers."""
    model = Model(BUYERS)
    store = VersionStore(spark, output_folder(spark, out_dir))
    tables = load_tables(spark, data_dir, model)
    tables = migrate(
        model, tables, "buyers", changes, store, "second-buyer-layout"
    ).tables
    report_cols = [
        "buyer_id",
        "legal_name",
        "segment",
        "balance_cents",
        "street",
        "city",
        "postcode",
    ]
    return (
        tables["buyers"]
        .select(*report_cols)
        .join(tables["buyer_phones"], "buyer_id", "left")
    )


def charge_invoice_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Charge pending invoices to prepaid accounts in chronological order.

    Invoices that exceed the available balance are rejected. Saves the buyers with their updated
    balances, in a type wide enough for any credit, and quarantines rejected and invalid invoices.
    """
    batch, buyers = load_tables(spark, data_dir, [INVOICE_BATCH, BUYERS]).values()
    order = [asc_nulls_last(name) for name in ["recorded_at", "invoice_id", "total"]]
    ledger = materialize(
        charge_accounts(batch, buyers, "buyer_id", order, "total", "balance")
    )
    updated_df = update_from_children(
        buyers.withColumn("balance", col("balance").cast(MONEY_TOTAL)),
        ledger.where("outcome = 'posted'"),
        on="buyer_id",
        totals={"spent": money_sum("total"), "n_posted": count("*")},
        predicate="n_posted > 0",
        assignments={"balance": "zeroifnull(balance) - spent"},
    )
    unposted_df = ledger.where("outcome <> 'posted'").drop("balance_after")
    save_tables(
        {
            "buyers": updated_df.select(*buyers.columns),
            "quarantine/invoice_batch": unposted_df,
        },
        output_folder(spark, out_dir),
    )
    report_cols = ["invoice_id", "buyer_id", "recorded_at", "total"]
    return ledger.select(*report_cols, "outcome", "balance_after")


def _count_rows_per_key(
    tables: dict[str, DataFrame], keys: dict[str, str], alias: str
) -> DataFrame:
    tagged_df = union_all(
        tables[name].select(lit(name).alias("table_name"), col(key).alias(alias))
        for name, key in keys.items()
    )
    return tagged_df.groupBy("table_name", alias).agg(count("*").alias("n_rows"))
