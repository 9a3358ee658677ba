"""Jobs that ingest raw exports, CSV lines and JSON documents and save them as typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from tablewright.functions.columns import Names
from tablewright.functions.money import MONEY_TOTAL
from tablewright.model import ForeignKey, Model, NotNull, Rule, Table, primary_key
from tablewright.operators.bags import union_all
from tablewright.operators.dedupe import latest_rows
from tablewright.operators.documents import DocumentFeed, split_documents
from tablewright.operators.insert import count_outcomes, insert_rows, populate
from tablewright.operators.joins import (
    lookup,
    mark_matched,
    outer_join_children,
    with_child_totals,
)
from tablewright.operators.subset import sample_subset
from tablewright.operators.synthesis import Recipe, generate, summarize
from tablewright.operators.update import upsert_rows
from tablewright.plans.common import output_folder, read
from tablewright.plans.order_tables import ORDERS
from tablewright.plans.wholesale_tables import (
    BUYERS,
    INVOICE_BATCH,
    INVOICE_LINES,
    INVOICE_MESSAGES,
    INVOICES,
    PRODUCT_FEED,
    PRODUCTS,
    buyer_key,
    invoice_key,
    product_key,
)
from tablewright.sources import json_documents as shapes
from tablewright.sources.clusters import save_clustered
from tablewright.sources.csv_lines import parse_csv_lines
from tablewright.sources.parquet import (
    load_tables,
    save_split,
    save_table,
    save_tables,
    table_path,
)
from tablewright.sources.scratch import materialize

EXACT_ORDERS = Table(
    "orders", {**ORDERS.columns, "o_totalprice": "decimal(18,2)", "o_orderdate": "date"}
)

TEST_MODEL = Model(
    Table(
        "buyers",
        {"buyer_id": "bigint", "buyer_name": "string", "country": "string"},
        [*primary_key("id", "buyer_id"), NotNull("filled", ["buyer_name", "country"])],
    ),
    Table(
        "invoices",
        {
            "invoice_id": "bigint",
            "buyer_id": "bigint",
            "status": "string",
            "issued_on": "date",
            "due_on": "date",
            "total": MONEY_TOTAL,
        },
        [
            *primary_key("id", "invoice_id"),
            NotNull("filled", ["buyer_id", "status", "issued_on", "due_on", "total"]),
            Rule("due", "due_on >= issued_on"),
            buyer_key(),
        ],
    ),
    Table(
        "invoice_lines",
        {
            "invoice_id": "bigint",
            "line_no": "int",
            "quantity": "int",
            "unit_price": "decimal(10,2)",
        },
        [
            *primary_key("id", ["invoice_id", "line_no"]),
            NotNull("filled", ["quantity", "unit_price"]),
            Rule("quantity", "quantity > 0"),
            Rule("price", "unit_price >= 0"),
            invoice_key(),
        ],
    ),
)

TEST_RECIPES = {
    "buyers": Recipe(private="buyer_name"),
    "invoices": Recipe(
        offsets={"due_on": "issued_on"},
        totals={"total": ("invoice_lines", "quantity * unit_price")},
    ),
}

INITIAL_LOAD_MODEL = Model(
    BUYERS.constrained(
        *primary_key("id", "buyer_id"), NotNull("name_filled", "buyer_name")
    ),
    PRODUCTS.constrained(
        *primary_key("id", "product_id"), Rule("price", "list_price >= 0")
    ),
    INVOICES.constrained(
        *primary_key("id", "invoice_id"),
        Rule("total", "total >= 0"),
        buyer_key(),
    ),
    INVOICE_LINES.constrained(
        *primary_key("position", ["invoice_id", "line_no"]),
        Rule("quantity", "quantity >= 1"),
        invoice_key(),
        product_key(),
    ),
)

INSERT_MODEL = Model(
    BUYERS,
    INVOICES.constrained(
        *primary_key("id", "invoice_id"),
        NotNull("buyer_filled", "buyer_id"),
        ForeignKey("buyer_exists", "buyer_id", "buyers", "buyer_id"),
        Rule("total_not_negative", "total >= 0"),
    ),
)

CATALOGUE = Table(
    "catalogue",
    {
        "sku": "string",
        "product_name": "string",
        "category": "string",
        "list_price": "decimal(10,2)",
        "changed_on": "date",
    },
    [NotNull("required", ["sku", "changed_on"])],
)

ELECTRONIC_INVOICES = DocumentFeed(
    id="message_id",
    received_at="received_at",
    body="body",
    shape=shapes.Object(
        {
            "invoice_no": shapes.Text(),
            "buyer_tax_no": shapes.Optional("string"),
            "issued_on": shapes.Optional("date"),
            "lines": shapes.Array(
                shapes.Object(
                    {
                        "sku": shapes.Text(),
                        "quantity": shapes.Integer(1, 1_000_000),
                        "unit_price": shapes.Optional("decimal(10,2)"),
                    }
                ),
                min_length=1,
            ),
        }
    ),
    key="invoice_no",
    items="lines",
    item_key="sku",
)


def typed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders with decimal prices and date-typed order dates, failing on invalid casts."""
    return read(spark, data_dir, EXACT_ORDERS)


def save_orders_by_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the orders as a new snapshot partitioned by status, and read them back."""
    path = table_path(output_folder(spark, out_dir), "orders")
    return save_table(read(spark, data_dir, ORDERS), path, partition_by="o_orderstatus")


def populate_wholesale(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Populate a clean database from the raw exports and count the loaded and quarantined rows."""
    raw_tables = load_tables(spark, data_dir, INITIAL_LOAD_MODEL)
    return count_outcomes(
        populate(INITIAL_LOAD_MODEL, raw_tables, output_folder(spark, out_dir))
    )


def insert_invoice_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert the pending invoices, enforcing constraints, and return the outcome of every row."""
    tables = load_tables(spark, data_dir, [*INSERT_MODEL, INVOICE_BATCH])
    result = insert_rows(INSERT_MODEL, tables, "invoices", tables["invoice_batch"])
    saved_tables = save_tables(
        {"invoices": result.table, "quarantine/invoices": result.rejected},
        output_folder(spark, out_dir),
    )
    columns = ["invoice_id", "buyer_id", "total"]
    return union_all(
        [
            saved_tables["quarantine/invoices"].selectExpr(
                *columns, "'rejected' AS outcome", "broken"
            ),
            result.accepted.selectExpr(
                *columns, "'inserted' AS outcome", "NULL AS broken"
            ),
            tables["invoices"].selectExpr(
                *columns, "'existing' AS outcome", "NULL AS broken"
            ),
        ]
    )


def load_catalogue_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the supplier CSV feed into a typed table and quarantine invalid records."""
    valid_rows, invalid_rows = _split_feed(
        spark, data_dir, CATALOGUE, output_folder(spark, out_dir)
    )
    all_rows = valid_rows.unionByName(invalid_rows, allowMissingColumns=True)
    return all_rows.select("record_id", *CATALOGUE.columns, "problem")


def upsert_catalogue_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each SKU's latest name and price from the supplier CSV feed into products."""
    folder = output_folder(spark, out_dir)
    feed_table = CATALOGUE.constrained(NotNull("priced", "list_price"))
    valid_rows, _ = _split_feed(spark, data_dir, feed_table, folder)
    latest = latest_rows(
        valid_rows.select("record_id", *feed_table.columns),
        "sku",
        ["changed_on", "record_id"],
    )
    changes = latest.withColumn("updated_at", col("changed_on").cast("timestamp_ntz"))
    products = upsert_rows(
        read(spark, data_dir, PRODUCTS),
        changes.drop("record_id", "changed_on"),
        key="sku",
        update=["product_name", "list_price"],
        id_column="product_id",
    )
    products = materialize(products)
    save_table(products.drop("action"), table_path(folder, "products"))
    old_id_expr = "if(action = 'inserted', NULL, product_id) AS old_product_id"
    return products.selectExpr(
        old_id_expr, "sku", "product_name", "list_price", "action"
    )


def insert_electronic_invoices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split JSON invoices into header and line tables, accepting or rejecting each in full."""
    messages, products = load_tables(
        spark, data_dir, [INVOICE_MESSAGES, PRODUCTS]
    ).values()
    result = split_documents(messages, ELECTRONIC_INVOICES, products)
    save_tables(
        {
            "electronic_invoices": result.headers,
            "electronic_invoice_lines": result.items,
            "quarantine/invoice_messages": result.rejected,
        },
        output_folder(spark, out_dir),
    )
    return result.outcomes.selectExpr(
        "message_id",
        "outcome",
        "document.invoice_no",
        "bigint(array_size(document.lines)) AS n_lines",
        "aggregate(document.lines.quantity, 0L, (units, quantity) -> units + quantity) AS units",
    )


def draw_test_database(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Save a sample of buyers with their invoices, lines and products; return per-buyer counts."""
    tables = load_tables(spark, data_dir, INITIAL_LOAD_MODEL)
    folder = output_folder(spark, out_dir)
    subset = sample_subset(
        INITIAL_LOAD_MODEL, tables, "buyers", "buyer_id", fraction, folder, seed
    )

    invoices = subset["invoices"].select("invoice_id", "buyer_id")
    lines = lookup(subset["invoice_lines"], invoices, "invoice_id")
    line_counts = lines.groupBy("buyer_id", "product_id").count()
    line_counts = mark_matched(line_counts, subset["products"], "product_id", "listed")
    buyers = subset["buyers"].select("buyer_id")
    buyers = with_child_totals(buyers, invoices, "buyer_id", n_invoices=count("*"))
    return with_child_totals(
        buyers,
        line_counts,
        "buyer_id",
        n_lines=F.sum("count"),
        n_products=count_if("listed"),
    )


def invent_test_database(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    factor: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Generate synthetic buyers, invoices and lines from summary statistics, scaled by ``factor``.

    Saves the three tables and the summary, which has no real names or rows. Returns joined tables.
    """
    folder = output_folder(spark, out_dir)
    summary = summarize(
        TEST_MODEL, load_tables(spark, data_dir, TEST_MODEL), TEST_RECIPES
    )
    summary = save_table(summary, table_path(f"{folder}/summary", "quantiles"))
    synthetic_tables = generate(TEST_MODEL, summary, TEST_RECIPES, folder, factor, seed)
    buyers, invoices, lines = synthetic_tables.values()
    joined = outer_join_children(invoices, lines, "invoice_id").drop(
        "has_parent", "has_child"
    )
    columns = dict.fromkeys([*buyers.columns, *invoices.columns, *lines.columns])
    return outer_join_children(buyers, joined, "buyer_id").select(*columns)


def cluster_invoice_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    columns: Names = ("product_id", "shipped_on"),
    n_clusters: int = 64,
) -> DataFrame:
    """Cluster invoice lines to enable data skipping for filters on product or ship date."""
    path = table_path(output_folder(spark, out_dir), INVOICE_LINES.name)
    lines = save_clustered(
        read(spark, data_dir, INVOICE_LINES), path, columns, n_clusters
    ).rows
    return lines.select(
        "invoice_id", "line_no", "product_id", "shipped_on", "quantity", "cluster_no"
    )


def _split_feed(
    spark: SparkSession, data_dir: str, table: Table, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Save valid feed records as ``table`` and quarantine invalid ones with their ``raw_line``."""
    error_labels = {"list_price": "price", "changed_on": "date"}
    parsed = parse_csv_lines(
        read(spark, data_dir, PRODUCT_FEED), "raw_line", table, error_labels
    )
    return save_split(
        parsed.withColumn("raw_line", expr("if(problem IS NULL, NULL, raw_line)")),
        "problem",
        table_path(folder, table.name),
        table_path(f"{folder}/quarantine", PRODUCT_FEED.name),
    )
