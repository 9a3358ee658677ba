"""Exact and approximate data profiling jobs for discovering candidate constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.model import ForeignKey, Model
from tablewright.operators import sketches
from tablewright.operators.candidate_keys import discover_keys
from tablewright.operators.dependencies import (
    discover_dependencies,
    discover_foreign_keys,
)
from tablewright.operators.profile import profile_columns, profile_relationships
from tablewright.operators.suggest import suggest_model
from tablewright.plans.common import output_folder, read
from tablewright.plans.order_tables import (
    CUSTOMER,
    LINEITEM,
    NATION,
    ORDERS,
    PART,
    REGION,
    SUPPLIER,
)
from tablewright.plans.wholesale_tables import (
    BUYERS,
    DEPOTS,
    INVOICE_LINES,
    INVOICES,
    PAYMENTS,
    PRODUCTS,
)
from tablewright.sources.files import write_text
from tablewright.sources.model_file import model_to_json
from tablewright.sources.parquet import load_tables

STAR_SCHEMA = Model(
    REGION,
    PART,
    NATION.constrained(ForeignKey("region", "n_regionkey", "region", "r_regionkey")),
    CUSTOMER.constrained(ForeignKey("nation", "c_nationkey", "nation", "n_nationkey")),
    SUPPLIER.constrained(ForeignKey("nation", "s_nationkey", "nation", "n_nationkey")),
    ORDERS.constrained(ForeignKey("customer", "o_custkey", "customer", "c_custkey")),
    LINEITEM.constrained(
        ForeignKey("order", "l_orderkey", "orders", "o_orderkey"),
        ForeignKey("part", "l_partkey", "part", "p_partkey"),
        ForeignKey("supplier", "l_suppkey", "supplier", "s_suppkey"),
    ),
)


def invoice_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct counts, skew and string length for every invoice and line column."""
    return profile_columns(load_tables(spark, data_dir, [INVOICES, INVOICE_LINES]))


def order_relationship_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile foreign key fan-out, childless parents and orphans in the order database."""
    tables = load_tables(spark, data_dir, STAR_SCHEMA)
    return profile_relationships(STAR_SCHEMA, tables).drop("table_name")


def lineitem_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test which subsets of five line item columns are candidate keys."""
    columns = ["l_linenumber", "l_orderkey", "l_partkey", "l_shipdate", "l_suppkey"]
    return discover_keys(read(spark, data_dir, LINEITEM), columns)


def foreign_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure inclusion dependencies between wholesale ID columns to identify foreign keys."""
    tables = load_tables(
        spark, data_dir, [BUYERS, PRODUCTS, INVOICES, INVOICE_LINES, PAYMENTS]
    )
    columns = [
        f"{name}.{column}"
        for name, df in tables.items()
        for column in df.columns
        if column in ("buyer_id", "parent_id", "product_id", "invoice_id")
    ]
    return discover_foreign_keys(tables, columns)


def buyer_dependency_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure functional dependencies between buyer columns to guide normalization."""
    columns = ["tax_no", "segment", "country", "address.postcode", "address.city"]
    return discover_dependencies(read(spark, data_dir, BUYERS), columns)


def suggest_wholesale_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Suggest constraints that nearly all rows satisfy, save the model and return the evidence."""
    unconstrained_tables = [BUYERS, PRODUCTS, DEPOTS, INVOICES, INVOICE_LINES, PAYMENTS]
    suggestion = suggest_model(load_tables(spark, data_dir, unconstrained_tables))
    path = f"{output_folder(spark, out_dir)}/model.json"
    write_text(spark, path, model_to_json(suggestion.model))
    return suggestion.evidence


def estimate_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of key columns to decide which warrant an exact uniqueness check."""
    tables = load_tables(spark, data_dir, [BUYERS, INVOICES, INVOICE_LINES, PAYMENTS])
    columns = [
        "buyers.email",
        "invoices.invoice_no",
        "invoices.buyer_id",
        "invoice_lines.invoice_id",
        "invoice_lines.product_id",
        "payments.payment_id",
        "payments.bank_ref",
    ]
    return sketches.estimate_distinct(tables, columns)


def estimate_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of amounts and quantities to help choose bounds for range checks."""
    tables = load_tables(spark, data_dir, [INVOICES, INVOICE_LINES, PAYMENTS])
    columns = [
        "invoices.total",
        "invoice_lines.quantity",
        "invoice_lines.unit_price",
        "payments.amount",
    ]
    quantiles = sketches.estimate_quantiles(
        tables, columns, percents=[1, 25, 50, 75, 99]
    )
    return quantiles.withColumn("estimate", col("estimate").cast("decimal(14,2)"))


def estimate_hot_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: products, buyers and owners referenced by at least 1% of child rows."""
    tables = load_tables(spark, data_dir, [INVOICE_LINES, INVOICES, BUYERS])
    columns = ["invoice_lines.product_id", "invoices.buyer_id", "buyers.parent_id"]
    return sketches.find_hot_keys(tables, columns, share=0.01)


def screen_lines_for_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the invoice IDs of orphaned lines with a cheap approximate check that may miss a few."""
    lines, invoices = load_tables(spark, data_dir, [INVOICE_LINES, INVOICES]).values()
    return sketches.screen_orphans(lines, invoices, "invoice_id")
