"""Common queries on customers and orders.

Queries that only filter on or count a customer's orders aggregate them instead of joining to
them, so that map-side partial aggregation reduces skewed customer keys before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.joins import outer_join_children
from tablewright.operators.sql import create_view, register_tables, sql
from tablewright.plans.order_tables import CUSTOMER, LINEITEM, NATION, ORDERS
from tablewright.sources.parquet import load_tables


def find_orders(
    spark: SparkSession,
    data_dir: str,
    statuses: Sequence[str] = ("O", "P"),
    low: float = 100_000,
    high: float = 200_000,
    priority: str = "1-",
) -> DataFrame:
    """Filter orders by status, price range and priority prefix using a parameterized query."""
    status_params = {f"status_{i}": status for i, status in enumerate(statuses)}
    placeholders = ", ".join(f":{name}" for name in status_params) or "NULL"
    query = f"""
        SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderpriority
        FROM orders
        WHERE o_orderstatus IN ({placeholders})
          AND o_totalprice BETWEEN :low AND :high
          AND startswith(o_orderpriority, :priority)
    """
    params = {**status_params, "low": low, "high": high, "priority": priority}
    return sql(spark, load_tables(spark, data_dir, [ORDERS]), query, params)


def open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the ``open_orders`` view and return its rows."""
    register_tables(load_tables(spark, data_dir, [ORDERS]))
    create_view(spark, "open_orders", "SELECT * FROM orders WHERE o_orderstatus = 'O'")
    return spark.sql("SELECT * FROM open_orders")


def orders_with_nations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its customer and that customer's nation."""
    query = """
        SELECT o_orderkey, o_totalprice, c_custkey, c_name, n_name
        FROM customer
        JOIN nation ON c_nationkey = n_nationkey
        JOIN orders ON o_custkey = c_custkey
    """
    return sql(spark, load_tables(spark, data_dir, [ORDERS, CUSTOMER, NATION]), query)


def orders_with_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer join orders to their line items, keeping orders that have none."""
    orders, lineitem = load_tables(spark, data_dir, [ORDERS, LINEITEM]).values()
    return outer_join_children(
        orders, lineitem, {"l_orderkey": "o_orderkey"}
    ).selectExpr(
        "o_orderkey",
        "o_orderstatus",
        "has_child AS has_line",
        "l_linenumber",
        "l_partkey",
        "l_quantity",
    )


def urgent_but_never_low_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with at least one urgent order and no low-priority orders."""
    query = """
        SELECT c_custkey, c_name
        FROM customer
        WHERE c_custkey IN (
            SELECT o_custkey
            FROM orders
            WHERE o_orderpriority IN ('1-URGENT', '5-LOW')
            GROUP BY o_custkey
            HAVING every(o_orderpriority = '1-URGENT')
        )
    """
    return sql(spark, load_tables(spark, data_dir, [CUSTOMER, ORDERS]), query)


def urgent_and_low_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of customers with both urgent and low-priority orders."""
    query = """
        SELECT o_custkey
        FROM orders
        WHERE o_orderpriority IN ('1-URGENT', '5-LOW')
        GROUP BY o_custkey
        HAVING any(o_orderpriority = '1-URGENT') AND any(o_orderpriority = '5-LOW')
    """
    return sql(spark, load_tables(spark, data_dir, [ORDERS]), query)


def frequent_customers(
    spark: SparkSession, data_dir: str, min_orders: int = 15
) -> DataFrame:
    """Return customers with at least ``min_orders`` orders and their total spend to the cent."""
    query = """
        WITH priced AS (
            SELECT *, if(abs(o_totalprice) < 1e16, o_totalprice, NULL) AS price FROM orders
        )
        SELECT o_custkey,
               count(*) AS n_orders,
               coalesce(sum(CAST(price AS DECIMAL(28, 2))), 0) AS spent,
               max(o_orderdate) AS last_order
        FROM priced
        WHERE o_custkey IS NOT NULL
        GROUP BY o_custkey
        HAVING n_orders >= :min_orders
    """
    return sql(
        spark, load_tables(spark, data_dir, [ORDERS]), query, {"min_orders": min_orders}
    )


def latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most recent orders for each customer."""
    # Spark pushes the row_number limit below the shuffle, so the window receives at most three
    # rows per customer from each task, even for skewed keys.
    query = """
        SELECT o_custkey, recency, o_orderkey, o_orderdate
        FROM (
            SELECT *, row_number() OVER latest_first AS recency
            FROM orders
            WHERE o_custkey IS NOT NULL
            WINDOW latest_first AS (
                PARTITION BY o_custkey ORDER BY o_orderdate DESC NULLS LAST, o_orderkey
            )
        )
        WHERE recency <= 3
    """
    return sql(spark, load_tables(spark, data_dir, [ORDERS]), query)
