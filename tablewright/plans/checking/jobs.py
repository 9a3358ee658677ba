"""Database-wide audits and individual data quality checks that return violations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    left,
    length,
    lit,
    lpad,
    ltrim,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from tablewright.functions.money import MONEY_TOTAL, line_amount, money_sum
from tablewright.functions.text import trim_and_lowercase
from tablewright.model import Cardinality, ForeignKey, Model, NotNull, Rule, Unique
from tablewright.operators import checks
from tablewright.operators.audit import audit, save_audit
from tablewright.operators.bags import union_all
from tablewright.operators.colocation import save_colocated
from tablewright.operators.hierarchy import find_cycles
from tablewright.operators.inversions import check_order
from tablewright.operators.periods import find_gaps, find_overlaps
from tablewright.operators.similar import find_similar
from tablewright.plans.common import output_folder, read
from tablewright.plans.order_tables import CUSTOMER, LINEITEM, ORDERS
from tablewright.plans.wholesale_tables import (
    BUYERS,
    DEPOTS,
    INVOICE_LINES,
    INVOICES,
    PAYMENTS,
    PRICE_PERIODS,
    PRICE_VALIDITY,
    PRODUCTS,
    buyer_key,
    invoice_key,
    owner_key,
    product_key,
)
from tablewright.sources.parquet import load_tables

LINES_PER_INVOICE = (1, 50)

ORDER_MODEL = Model(
    CUSTOMER.constrained(Rule("customer_balance", "c_acctbal >= 0")),
    ORDERS.constrained(
        Unique("orders_key", "o_orderkey"),
        NotNull("orders_customer_filled", "o_custkey"),
        ForeignKey("orders_customer", "o_custkey", "customer", "c_custkey"),
        Cardinality(
            "orders_have_lines", "o_orderkey", "lineitem", "l_orderkey", min_children=1
        ),
    ),
    LINEITEM.constrained(
        Unique("lineitem_key", ["l_orderkey", "l_linenumber"]),
        ForeignKey("lineitem_order", "l_orderkey", "orders", "o_orderkey"),
    ),
)

WHOLESALE_MODEL = Model(
    DEPOTS,
    BUYERS.constrained(
        NotNull("buyer_name", "buyer_name"),
        Unique("tax_no", "tax_no"),
        owner_key(),
    ),
    PRODUCTS.constrained(NotNull("sku", "sku"), Unique("product_id", "product_id")),
    INVOICES.constrained(
        NotNull("buyer_id", "buyer_id"),
        Unique("invoice_no", "invoice_no"),
        buyer_key(),
        ForeignKey(
            "depot", ["country", "depot_code"], "depots", ["country", "depot_code"]
        ),
        Rule("total", "total >= 0"),
        Cardinality(
            "line_count",
            "invoice_id",
            "invoice_lines",
            "invoice_id",
            *LINES_PER_INVOICE,
        ),
    ),
    INVOICE_LINES.constrained(
        NotNull("line_no", "line_no"),
        Unique("line_key", ["invoice_id", "line_no"]),
        invoice_key(),
        product_key(),
        Rule("quantity", "quantity >= 0"),
    ),
    PAYMENTS.constrained(
        Unique("payment_id", "payment_id"),
        invoice_key(),
        Rule("amount", "amount >= 0"),
    ),
)


def audit_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each constraint in the order model."""
    return audit(ORDER_MODEL, load_tables(spark, data_dir, ORDER_MODEL))


def audit_wholesale(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Audit the raw wholesale database and save the report with all violating rows and keys."""
    tables = load_tables(spark, data_dir, WHOLESALE_MODEL)
    return save_audit(WHOLESALE_MODEL, tables, output_folder(spark, out_dir))


def incomplete_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyers with a null name, segment or city."""
    required_columns = ["buyer_name", "segment", "address.city"]
    violations = checks.check_not_null(read(spark, data_dir, BUYERS), required_columns)
    return violations.select("buyer_id", *required_columns)


def repeated_line_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the line numbers that occur more than once on an invoice."""
    return checks.check_unique(
        read(spark, data_dir, INVOICE_LINES), ["invoice_id", "line_no"]
    )


def repeated_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate buyer email addresses, compared after trimming and lowercasing."""
    buyers = read(spark, data_dir, BUYERS).withColumn(
        "email_key", trim_and_lowercase(col("email"))
    )
    return checks.check_unique(
        buyers,
        "email_key",
        n_spellings=count_distinct("email"),
        first_buyer_id=F.min("buyer_id"),
    )


def lines_of_unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice lines whose foreign key has no matching product."""
    lines, products = load_tables(spark, data_dir, [INVOICE_LINES, PRODUCTS]).values()
    orphans = checks.check_foreign_key(lines, products, "product_id")
    return orphans.select("invoice_id", "line_no", "product_id", "quantity")


def invoices_of_unknown_depots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices whose composite foreign key (country, depot code) has no matching depot."""
    invoices, depots = load_tables(spark, data_dir, [INVOICES, DEPOTS]).values()
    orphans = checks.check_foreign_key(invoices, depots, ["country", "depot_code"])
    return orphans.select("invoice_id", "country", "depot_code")


def lines_out_of_range(
    spark: SparkSession,
    data_dir: str,
    rule: str = "quantity > 0 AND unit_price >= 0 AND discount BETWEEN 0 AND 1",
) -> DataFrame:
    """Return invoice lines with an out-of-range quantity, price or discount."""
    violations = checks.check_rule(read(spark, data_dir, INVOICE_LINES), rule)
    return violations.select(
        "invoice_id", "line_no", "quantity", "unit_price", "discount"
    )


def invoices_with_odd_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices with no lines or more than 50 lines."""
    invoices, lines = load_tables(spark, data_dir, [INVOICES, INVOICE_LINES]).values()
    return checks.check_cardinality(invoices, lines, "invoice_id", *LINES_PER_INVOICE)


def lines_shipped_early(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line items whose ship date is before the order date."""
    lineitem, orders = load_tables(spark, data_dir, [LINEITEM, ORDERS]).values()
    violations = checks.check_cross_table_rule(
        lineitem, orders, {"l_orderkey": "o_orderkey"}, "l_shipdate >= o_orderdate"
    )
    return violations.selectExpr(
        "l_orderkey",
        "l_linenumber",
        "l_shipdate",
        "o_orderdate",
        "datediff(date(o_orderdate), date(l_shipdate)) AS days_early",
    )


def wrong_invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices whose stored total does not match the sum of their line amounts."""
    invoices, lines = load_tables(spark, data_dir, [INVOICES, INVOICE_LINES]).values()
    amount = line_amount(col("quantity"), col("unit_price"), col("discount"))
    mismatches = checks.check_stored_total(
        invoices, lines, "invoice_id", "total", money_sum(amount)
    )
    return mismatches.select(
        "invoice_id",
        "total",
        col("derived").alias("lines_total"),
        col("difference").cast(MONEY_TOTAL),
        col("n_children").alias("n_lines"),
    )


def postcodes_with_several_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer postcodes that map to multiple cities, with the most frequent city for each."""
    conflicts = checks.check_functional_dependency(
        read(spark, data_dir, BUYERS), ["country", "address.postcode"], "address.city"
    )
    return conflicts.withColumnsRenamed(
        {"n_values": "n_cities", "usual_value": "usual_city"}
    )


def overlapping_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of overlapping price periods for the same product."""
    return find_overlaps(read(spark, data_dir, PRICE_PERIODS), PRICE_VALIDITY)


def days_without_a_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps between each product's price periods."""
    return find_gaps(read(spark, data_dir, PRICE_PERIODS), PRICE_VALIDITY)


def skipped_invoice_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing numbers in each invoice number series.

    ``invoice_no`` is parsed as a series prefix, an optional hyphen and a numeric suffix. Missing
    ranges have ``finding`` set to ``gap``. An invoice number with no numeric suffix, or with more
    than 38 significant digits in it, is returned in full in ``series`` and flagged ``unreadable``.
    """
    digits = regexp_extract("invoice_no", r"(?<![0-9])([0-9]++)\z", 1)
    significant_digits = ltrim(digits, lit("0"))
    is_valid = (digits != "") & (length(significant_digits) <= 38)
    parsed = read(spark, data_dir, INVOICES).select(
        "invoice_no",
        regexp_replace("invoice_no", r"-?(?<![0-9])[0-9]++\z", "").alias("series"),
        when(is_valid, lpad(significant_digits, 38, "0").cast("decimal(38,0)")).alias(
            "number"
        ),
    )
    gaps = checks.check_sequence(parsed, "series", "number").withColumn(
        "finding", lit("gap")
    )
    malformed = parsed.where("invoice_no IS NOT NULL AND number IS NULL")
    malformed = malformed.selectExpr(
        "invoice_no AS series", "'unreadable' AS finding"
    ).distinct()
    return gaps.unionByName(malformed, allowMissingColumns=True)


def ownership_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyers that form a cycle in the ownership hierarchy, and their descendants."""
    edges = read(spark, data_dir, BUYERS).selectExpr(
        "buyer_id AS node", "parent_id AS parent"
    )
    return find_cycles(edges).selectExpr(
        "node AS buyer_id", "cycle_id", "int(cycle_length)", "int(steps_to_cycle)"
    )


def similar_buyer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyers whose name is within edit distance 2 of another's, with the closest match."""
    return find_similar(
        read(spark, data_dir, BUYERS),
        "buyer_id",
        trim_and_lowercase(col("buyer_name")),
        2,
    )


def invoices_numbered_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices numbered out of issue date order within their series.

    ``invoice_no`` is parsed as a series prefix, a hyphen and up to 18 digits. ``n_lower`` counts
    invoices with a lower number but a later date, and ``n_higher`` counts those with a higher
    number but an earlier date.
    """
    invoices = read(spark, data_dir, INVOICES).where(
        col("invoice_no").rlike(r"-[0-9]{1,18}\z")
    )
    digits = substring_index("invoice_no", "-", -1)
    parsed = invoices.select(
        "invoice_id",
        left("invoice_no", length("invoice_no") - length(digits) - 1).alias("series"),
        digits.try_cast("long").alias("serial_no"),
        "issued_on",
    )
    return check_order(parsed, "serial_no", "issued_on", within="series")


def check_colocated_invoices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Save invoices, lines and payments bucketed by ``invoice_id`` and validate keys per bucket.

    Returns the number of affected rows for each ``invoice_id`` and ``finding``. ``n_buckets``
    defaults to the number of shuffle partitions.
    """
    tables = load_tables(spark, data_dir, [INVOICES, INVOICE_LINES, PAYMENTS])
    n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucket_keys = dict.fromkeys(tables, "invoice_id")
    path = f"{output_folder(spark, out_dir)}/by_invoice"
    return save_colocated(tables, bucket_keys, path, n_buckets).per_key(
        _find_invoice_key_violations
    )


def _find_invoice_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    invoices, lines, payments = (
        tables[name].select("invoice_id").dropna()
        for name in ["invoices", "invoice_lines", "payments"]
    )
    duplicates = checks.check_unique(tables["invoice_lines"], ["invoice_id", "line_no"])
    findings = {
        "lines without invoice": (
            lines.join(invoices, "invoice_id", "anti"),
            F.count("*"),
        ),
        "payments without invoice": (
            payments.join(invoices, "invoice_id", "anti"),
            F.count("*"),
        ),
        "invoice without lines": (
            invoices.join(lines.distinct(), "invoice_id", "anti"),
            F.count("*"),
        ),
        "repeated line numbers": (duplicates, F.sum("n_rows")),
    }
    return union_all(
        df.groupBy("invoice_id")
        .agg(count.alias("n_rows"))
        .withColumn("finding", lit(finding))
        for finding, (df, count) in findings.items()
    )
