"""Test the output tables that jobs write in addition to the reports they return."""

import re

import pytest

from tablewright.plans.catalog import get_all_jobs
from tablewright.plans.common import expected_sql
from tests.support import assert_rows, query_duckdb

# Query pairs that must return the same rows, keyed by job. "@name" refers to a saved table and
# "report" to the job's result.
INVARIANTS = {
    "insert_invoice_batch": [
        (
            "FROM @invoices UNION ALL SELECT * EXCLUDE broken FROM @quarantine/invoices",
            "FROM invoices UNION ALL FROM invoice_batch",
        ),
    ],
    "load_catalogue_feed": [
        (
            "SELECT record_id, file_name, raw_line, problem FROM @quarantine/product_feed",
            "SELECT product_feed.*, problem FROM product_feed JOIN report USING (record_id) "
            "WHERE problem IS NOT NULL",
        ),
    ],
    "upsert_catalogue_feed": [
        (
            "SELECT sku, product_name, list_price FROM @products",
            "SELECT sku, product_name, list_price FROM report",
        ),
        (
            "SELECT count(DISTINCT product_id) "
            "FROM @products ANTI JOIN products USING (product_id)",
            "SELECT count(*) FROM report WHERE action = 'inserted'",
        ),
    ],
    "insert_electronic_invoices": [
        (
            "SELECT message_id, count(*), max(line_no), sum(quantity) "
            "FROM @electronic_invoices JOIN @electronic_invoice_lines USING (invoice_no) "
            "GROUP BY message_id",
            "SELECT message_id, n_lines, n_lines, units FROM report WHERE outcome = 'accepted'",
        ),
        (
            "FROM @quarantine/invoice_messages",
            "SELECT m.*, outcome FROM invoice_messages AS m JOIN report USING (message_id) "
            "WHERE outcome <> 'accepted'",
        ),
    ],
    "settle_paid_invoices": [
        (
            "FROM @invoices",
            "SELECT i.* REPLACE (r.status AS status) "
            "FROM invoices AS i JOIN report AS r USING (invoice_id)",
        ),
    ],
    "delete_overdrawn_groups": [
        ("FROM @buyers", "FROM buyers ANTI JOIN report USING (buyer_id)"),
        ("FROM @invoices", "FROM invoices ANTI JOIN report USING (buyer_id)"),
        (
            "FROM @invoice_lines",
            "FROM invoice_lines ANTI JOIN (FROM invoices EXCEPT FROM @invoices) USING (invoice_id)",
        ),
    ],
    "archive_settled_invoices": [
        (
            f"FROM @live/{table} UNION ALL SELECT * EXCLUDE issue_month FROM @archive/{table}",
            f"FROM {table}",
        )
        for table in ["invoices", "invoice_lines", "payments"]
    ],
    "merge_buyer_edits": [
        (
            "SELECT buyer_id, email, address, created_at FROM @buyers",
            "SELECT buyer_id, r.email, address, created_at "
            "FROM report AS r LEFT JOIN buyers USING (buyer_id)",
        ),
    ],
    "keep_newest_products": [
        ("FROM @products UNION ALL FROM @quarantine/products", "FROM products"),
    ],
    "merge_duplicate_buyers": [
        (
            "FROM @invoices",
            "SELECT i.* REPLACE (coalesce(survivor_id, i.buyer_id) AS buyer_id) "
            "FROM invoices AS i LEFT JOIN report AS r ON r.buyer_id = i.buyer_id",
        ),
        (
            "FROM @buyers",
            "SELECT b.* REPLACE (coalesce(survivor_id, parent_id) AS parent_id) "
            "FROM buyers AS b LEFT JOIN report AS r ON r.buyer_id = parent_id "
            "WHERE b.buyer_id IN (SELECT survivor_id FROM report)",
        ),
    ],
    "extract_places": [
        (
            "SELECT buyer_id, email, address.street, country, postcode, city "
            "FROM @buyers LEFT JOIN @places USING (place_id)",
            "SELECT buyer_id, email, address.street, country, address.postcode, address.city "
            "FROM buyers",
        ),
    ],
}


@pytest.mark.parametrize("name", INVARIANTS)
def test_saved_tables_reconcile_with_input_and_report(spark, databases, tmp_path, name):
    job = get_all_jobs()[name]
    job(spark, databases["awkward"], str(tmp_path))

    def run_query(query):
        query = re.sub(
            r"@([\w/]+)", rf"(FROM '{tmp_path}/\1.parquet/**/*.parquet')", query
        )
        return query_duckdb(
            databases["awkward"], f"WITH report AS ({expected_sql(job)}) {query}"
        )

    for actual_query, expected_query in INVARIANTS[name]:
        assert len(run_query(expected_query)) > 0
        assert_rows(run_query(actual_query), run_query(expected_query))
