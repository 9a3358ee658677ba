"""Reports on sales, accounts and buyers.

Reports use plain Spark SQL where it tolerates key skew. Where windows, outer joins or recursion
would process a whole group or table in a single task, they use ``tablewright.operators`` instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, get, lit, trunc, when

from tablewright.functions.columns import first_matching_label
from tablewright.functions.money import MONEY_TOTAL, line_amount, money_sum
from tablewright.functions.text import (
    email_domain,
    extract_phone_digits,
    collapse_spaces,
)
from tablewright.operators.bags import except_all
from tablewright.operators.hierarchy import roll_up
from tablewright.operators.joins import lookup, outer_join_children, with_child_totals
from tablewright.operators.ordering import OrderedGroups, rank_rows
from tablewright.operators.periods import lookup_effective_period
from tablewright.operators.sql import create_view, register_tables, sql
from tablewright.operators.stored_view import MaterializedView
from tablewright.plans.common import output_folder, read
from tablewright.plans.wholesale_tables import (
    BUYERS,
    DEPOTS,
    INVOICE_BATCH,
    INVOICE_LINES,
    INVOICES,
    PAYMENTS,
    PRICE_PERIODS,
    PRICE_VALIDITY,
    PRODUCTS,
    deduplicate_payments,
)
from tablewright.sources.parquet import load_tables
from tablewright.sources.versions import VersionStore

# Filter for the invoices that count as sales.
BILLED_PREDICATE = "status IN ('open', 'paid')"


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join invoices with payments, labeling each row by the sides it came from."""
    invoices, payments = load_tables(spark, data_dir, [INVOICES, PAYMENTS]).values()
    payments = deduplicate_payments(payments, "invoice_id", "amount")
    joined = outer_join_children(invoices, payments, "invoice_id", keep_orphans=True)
    side = when(~col("has_child"), "invoice_only").when(col("has_parent"), "both")
    return joined.select(
        "invoice_id",
        "payment_id",
        "total",
        "amount",
        side.otherwise("payment_only").alias("side"),
    )


def list_prices_at_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each invoice line to the list price effective on its ship date."""
    lines, periods = load_tables(
        spark, data_dir, [INVOICE_LINES, PRICE_PERIODS]
    ).values()
    lines = lines.select(
        "invoice_id", "line_no", "product_id", "shipped_on", "unit_price"
    )
    priced_lines = lookup_effective_period(
        lines, "shipped_on", periods, PRICE_VALIDITY, "price"
    )
    return priced_lines.withColumnRenamed("price", "list_price")


def unusually_large_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the invoices above three times the average of their buyer's other invoices."""
    invoices = read(spark, data_dir, INVOICES).select("invoice_id", "buyer_id", "total")
    invoices = invoices.where("buyer_id IS NOT NULL AND total IS NOT NULL")
    buyer_totals = invoices.groupBy("buyer_id").agg(
        count("*").alias("n_invoices"), F.sum("total").alias("buyer_total")
    )
    enriched = lookup(invoices, buyer_totals, "buyer_id").selectExpr(
        *invoices.columns,
        "n_invoices - 1 AS n_others",
        "buyer_total - total AS others_total",
    )
    outliers = enriched.where("n_others >= 1 AND total * n_others > 3 * others_total")
    return outliers.withColumn("others_total", col("others_total").cast(MONEY_TOTAL))


def buyers_at_every_depot(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the buyers that were invoiced by every depot of their own country."""
    query = """
        WITH per_depot AS (
            SELECT buyer_id, country, depot_code, count(*) AS n_invoices
            FROM invoices
            GROUP BY buyer_id, country, depot_code
        ),
        visited AS (
            SELECT buyer_id, country, count(*) AS n_depots, sum(n_invoices) AS n_invoices
            FROM per_depot LEFT SEMI JOIN depots USING (country, depot_code)
            GROUP BY buyer_id, country
        ),
        required AS (SELECT country, count(*) AS n_depots FROM depots GROUP BY country)
        SELECT buyer_id, country, n_depots, n_invoices
        FROM visited
        JOIN required USING (country, n_depots)
        JOIN buyers USING (buyer_id, country)
    """
    return sql(spark, load_tables(spark, data_dir, [BUYERS, INVOICES, DEPOTS]), query)


def revenue_with_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by year, country and product category, with subtotals at each level."""
    tables = load_tables(spark, data_dir, [INVOICE_LINES, INVOICES, PRODUCTS])
    categories = (
        tables["products"]
        .groupBy("product_id")
        .agg(F.min("category").alias("category"))
    )
    amount = line_amount(col("quantity"), col("unit_price"), col("discount"))
    lines = lookup(
        tables["invoice_lines"].withColumn("amount", amount), categories, "product_id"
    )
    # Pre-aggregate each invoice's lines by category and overall. An invoice has one year and
    # country, so a row count then gives distinct invoices, and the coarser grains are additive.
    query = f"""
        WITH per_invoice AS (
            SELECT invoice_id, category, grouping(category) = 0 AS by_category,
                   count(*) AS n_lines, sum(amount) AS revenue
            FROM priced_lines
            GROUP BY GROUPING SETS ((invoice_id, category), (invoice_id))
        ),
        finest AS (
            SELECT if(by_category, array(3), array(2, 1, 0)) AS grains,
                   year(issued_on) AS issue_year, country, category,
                   sum(n_lines) AS n_lines, count(*) AS n_invoices, sum(revenue) AS revenue
            FROM per_invoice JOIN invoices USING (invoice_id)
            WHERE {BILLED_PREDICATE}
            GROUP BY by_category, year(issued_on), country, category
            UNION ALL
            SELECT array(0), NULL, NULL, NULL, 0, 0, 0
        )
        SELECT grain,
               if(grain >= 1, issue_year, NULL) AS issue_year,
               if(grain >= 2, country, NULL) AS country,
               category,
               sum(n_lines) AS n_lines,
               sum(n_invoices) AS n_invoices,
               coalesce(sum(revenue), 0) AS revenue
        FROM finest LATERAL VIEW explode(grains) AS grain
        GROUP BY 1, 2, 3, 4
    """
    return sql(spark, {"priced_lines": lines, "invoices": tables["invoices"]}, query)


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every buyer's invoices and payments chronologically, with a running balance."""
    invoices, payments = load_tables(spark, data_dir, [INVOICES, PAYMENTS]).values()
    invoices = invoices.where(f"buyer_id IS NOT NULL AND {BILLED_PREDICATE}")
    payments = deduplicate_payments(payments, "invoice_id", "paid_at", "amount")
    payments = lookup(
        payments, invoices.select("invoice_id", "buyer_id"), "invoice_id", "inner"
    )
    debits = invoices.selectExpr(
        "buyer_id", "'invoice'", "invoice_id", "recorded_at", "zeroifnull(total)"
    )
    credits = payments.selectExpr(
        "buyer_id", "'payment'", "payment_id", "paid_at", "-zeroifnull(amount)"
    )
    entries = debits.union(credits).toDF(
        "buyer_id", "kind", "entry_id", "entry_at", "delta"
    )
    statements = OrderedGroups.of(
        entries, "buyer_id", ["entry_at", "kind", "entry_id"]
    ).annotate(
        running_sum={"running_balance": "delta"}, previous={"previous_at": "entry_at"}
    )
    balance = col("running_balance").cast(MONEY_TOTAL)
    return statements.rows().withColumn("running_balance", balance)


def most_widely_bought_products(
    spark: SparkSession, data_dir: str, top: int = 20
) -> DataFrame:
    """Return the ``top`` products ranked by number of distinct buyers."""
    lines, invoices = load_tables(spark, data_dir, [INVOICE_LINES, INVOICES]).values()
    line_counts = lines.groupBy("invoice_id", "product_id").count()
    invoice_buyers = invoices.select("invoice_id", "buyer_id")
    purchases = lookup(
        line_counts, invoice_buyers, "invoice_id", "inner", keys_like=lines
    )
    query = """
        WITH leaders AS (
            SELECT product_id, count(DISTINCT buyer_id) AS n_buyers, sum(count) AS n_lines
            FROM purchases
            WHERE product_id IS NOT NULL AND buyer_id IS NOT NULL
            GROUP BY product_id
            ORDER BY n_buyers DESC, product_id
            LIMIT :top
        )
        SELECT row_number() OVER (ORDER BY n_buyers DESC, product_id) AS place, * FROM leaders
    """
    return sql(spark, {"purchases": purchases}, query, {"top": top})


def invoice_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each invoice's row number, rank and decile by total, in descending order."""
    invoices = read(spark, data_dir, INVOICES).select("invoice_id", "total")
    ranked = rank_rows(
        invoices.where("total IS NOT NULL"), "total", "invoice_id", descending=True
    )
    decile = "int(1 + 10 * (place - 1) DIV n_ranked) AS decile"
    return ranked.selectExpr(
        "invoice_id", "total", "place", "rank AS total_rank", decile
    )


def unstored_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending batch minus the stored invoices, using ``EXCEPT ALL`` on whole rows."""
    batch, invoices = load_tables(spark, data_dir, [INVOICE_BATCH, INVOICES]).values()
    new_rows = except_all(batch, invoices)
    return new_rows.select(
        "invoice_id", "invoice_no", "buyer_id", "total", "recorded_at"
    )


def contact_list(
    spark: SparkSession, data_dir: str, as_of: str = "2025-01-01"
) -> DataFrame:
    """Build a normalized contact list from buyer names, emails, phones and account details."""
    created_on = col("created_at").cast("date")
    balance = col("balance")
    standing_conditions = {
        "funded": balance > 0,
        "overdrawn": balance < 0,
        "even": balance == 0,
        "unknown": balance.isNull(),
    }
    return read(spark, data_dir, BUYERS).select(
        "buyer_id",
        collapse_spaces(col("buyer_name")).alias("display_name"),
        email_domain(col("email")).alias("email_domain"),
        get(extract_phone_digits(col("phones")), 0).alias("phone"),
        trunc(created_on, "quarter").alias("created_quarter"),
        datediff(lit(as_of).cast("date"), created_on).alias("age_days"),
        first_matching_label(standing_conditions).alias("standing"),
    )


def group_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's root company, hierarchy depth and turnover including all descendants."""
    buyers, invoices = load_tables(spark, data_dir, [BUYERS, INVOICES]).values()
    buyers = with_child_totals(
        buyers, invoices, "buyer_id", group_total=money_sum("total")
    )
    hierarchy = buyers.selectExpr(
        "buyer_id AS node", "parent_id AS parent", "1L AS n_members", "group_total"
    )
    return roll_up(hierarchy, ["n_members", "group_total"]).selectExpr(
        "node AS buyer_id", "root AS root_id", "int(depth)", "n_members", "group_total"
    )


def aged_receivables(
    spark: SparkSession, data_dir: str, as_of: str = "2025-01-01"
) -> DataFrame:
    """Report each buyer's outstanding balance by aging bucket.

    Creates two views that remain available afterwards: ``invoice_payments`` has the amount paid
    per invoice, and ``invoice_debts`` is built on it.
    """
    tables = load_tables(spark, data_dir, [INVOICES, PAYMENTS, BUYERS])
    register_tables(tables)
    create_view(
        spark,
        "invoice_payments",
        """
        SELECT invoice_id, coalesce(sum(amount), 0) AS paid
        FROM (SELECT DISTINCT payment_id, invoice_id, amount FROM payments)
        GROUP BY invoice_id
        """,
    )
    create_view(
        spark,
        "invoice_debts",
        f"""
        SELECT invoice_id, buyer_id, due_on, total - coalesce(paid, 0) AS debt
        FROM invoices LEFT JOIN invoice_payments USING (invoice_id)
        WHERE {BILLED_PREDICATE} AND total IS NOT NULL
        """,
    )
    query = f"""
        WITH aged AS (
            SELECT buyer_id,
                   CAST(debt AS {MONEY_TOTAL}) AS debt,
                   coalesce(datediff(date(:as_of), due_on), 0) AS age
            FROM invoice_debts
            WHERE debt > 0
        ),
        per_buyer AS (
            SELECT buyer_id,
                   count(*) AS n_invoices,
                   sum(if(age <= 0, debt, 0)) AS not_due,
                   sum(if(age BETWEEN 1 AND 30, debt, 0)) AS days_1_30,
                   sum(if(age BETWEEN 31 AND 90, debt, 0)) AS days_31_90,
                   sum(if(age > 90, debt, 0)) AS days_over_90
            FROM aged
            GROUP BY buyer_id
        )
        SELECT buyer_id, buyer_name, n_invoices, not_due, days_1_30, days_31_90, days_over_90
        FROM per_buyer LEFT JOIN buyers USING (buyer_id)
    """
    return sql(spark, tables, query, {"as_of": as_of})


def refreshed_monthly_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_starts: Sequence[str] = ("2024-07-01", "2024-10-01"),
) -> DataFrame:
    """Incrementally refresh a materialized view of sales by month and country, one load at a time.

    Load 0 holds the invoices recorded before the first of ``load_starts``, and so on. Late-arriving
    invoices update earlier months; months without new invoices are not rewritten. A rerun with the
    same ``out_dir`` processes only new invoices, and the result equals a full rebuild regardless
    of its ``load_starts``.
    """
    view = MaterializedView(
        VersionStore(spark, output_folder(spark, out_dir)),
        "monthly_sales",
        arrived_at="recorded_at",
        partition_by="issue_month",
        group_by="country",
        distinct="buyer_id",
        sums="total",
        measures={
            "n_invoices": F.sum("n_rows"),
            "n_buyers": count("buyer_id"),
            "total_sum": money_sum("total"),
            "last_recorded_at": F.max("recorded_at"),
        },
    )
    invoices = read(spark, data_dir, INVOICES)
    invoices = invoices.withColumn("issue_month", trunc("issued_on", "month"))
    cutoffs = [lit(start).cast("timestamp_ntz") for start in load_starts]
    view.take_in_stragglers(invoices)
    for cutoff in cutoffs:
        view.refresh(invoices.where(col("recorded_at") < cutoff))
    view.refresh(invoices)
    cutoff_flags = (
        (col("last_recorded_at") >= cutoff).cast("int") for cutoff in cutoffs
    )
    return (
        view.read()
        .withColumn("last_load", sum(cutoff_flags, lit(0)))
        .drop("last_recorded_at")
    )
