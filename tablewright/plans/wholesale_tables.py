"""Table and feed schemas for a wholesale database that never enforced its constraints.

They are declared without constraints; each job adds those that it enforces or checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablewright.model import ForeignKey, Table
from tablewright.operators.changelog import ChangeLog
from tablewright.operators.periods import PeriodSpec

DEPOTS = Table(
    "depots",
    {
        "country": "string",
        "depot_code": "string",
        "depot_name": "string",
        "opened_on": "date",
    },
)

BUYERS = Table(
    "buyers",
    {
        "buyer_id": "bigint",
        "parent_id": "bigint",
        "buyer_name": "string",
        "email": "string",
        "tax_no": "string",
        "country": "string",
        "segment": "string",
        "address": "struct<street: string, city: string, postcode: string>",
        "phones": "array<string>",
        "balance": "decimal(12,2)",
        "created_at": "timestamp_ntz",
    },
)

BUYER_EDITS = Table(
    "buyer_edits",
    {
        "edit_id": "bigint",
        "buyer_id": "bigint",
        "op": "string",
        "buyer_name": "string",
        "email": "string",
        "segment": "string",
        "balance": "decimal(12,2)",
        "changed_at": "timestamp_ntz",
        "logged_at": "timestamp_ntz",
    },
)

BUYER_PAIRS = Table(
    "buyer_pairs",
    {
        "pair_id": "bigint",
        "left_id": "bigint",
        "right_id": "bigint",
        "same_buyer": "boolean",
        "reviewed_at": "timestamp_ntz",
    },
)

PRODUCTS = Table(
    "products",
    {
        "product_id": "bigint",
        "sku": "string",
        "product_name": "string",
        "category": "string",
        "brand": "string",
        "list_price": "decimal(10,2)",
        "tags": "array<string>",
        "description": "string",
        "updated_at": "timestamp_ntz",
    },
)

PRICE_PERIODS = Table(
    "price_periods",
    {
        "period_id": "bigint",
        "product_id": "bigint",
        "valid_from": "date",
        "valid_to": "date",
        "price": "decimal(10,2)",
    },
)

PRODUCT_FEED = Table(
    "product_feed", {"record_id": "bigint", "file_name": "string", "raw_line": "string"}
)

INVOICES = Table(
    "invoices",
    {
        "invoice_id": "bigint",
        "invoice_no": "string",
        "buyer_id": "bigint",
        "country": "string",
        "depot_code": "string",
        "status": "string",
        "issued_on": "date",
        "due_on": "date",
        "total": "decimal(14,2)",
        "note": "string",
        "recorded_at": "timestamp_ntz",
    },
)

INVOICE_BATCH = Table("invoice_batch", INVOICES.columns)

INVOICE_LINES = Table(
    "invoice_lines",
    {
        "invoice_id": "bigint",
        "line_no": "int",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price": "decimal(10,2)",
        "discount": "decimal(3,2)",
        "shipped_on": "date",
        "remark": "string",
    },
)

INVOICE_MESSAGES = Table(
    "invoice_messages",
    {"message_id": "bigint", "received_at": "timestamp_ntz", "body": "string"},
)

PAYMENTS = Table(
    "payments",
    {
        "payment_id": "bigint",
        "invoice_id": "bigint",
        "bank_ref": "string",
        "amount": "decimal(14,2)",
        "pay_method": "string",
        "paid_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
)

BUYER_LOG = ChangeLog(
    key="buyer_id",
    values=("buyer_name", "email", "segment", "balance"),
    at="changed_at",
    sequence="edit_id",
    is_delete="op = 'D'",
)

PRICE_VALIDITY = PeriodSpec(
    id="period_id", key="product_id", start="valid_from", end="valid_to"
)


def owner_key(on_delete: str = "restrict") -> ForeignKey:
    """Return the foreign key from a buyer to its parent company."""
    return ForeignKey("parent_id", "parent_id", "buyers", "buyer_id", on_delete)


def buyer_key(on_delete: str = "restrict") -> ForeignKey:
    """Return the foreign key from an invoice to its buyer."""
    return ForeignKey("buyer_id", "buyer_id", "buyers", "buyer_id", on_delete)


def invoice_key(on_delete: str = "restrict") -> ForeignKey:
    """Return the foreign key from an invoice line or a payment to its invoice."""
    return ForeignKey("invoice_id", "invoice_id", "invoices", "invoice_id", on_delete)


def product_key(on_delete: str = "restrict") -> ForeignKey:
    """Return the foreign key from an invoice line or a price period to its product."""
    return ForeignKey("product_id", "product_id", "products", "product_id", on_delete)


def deduplicate_payments(payments: DataFrame, *columns: str) -> DataFrame:
    """Select ``payment_id`` and ``columns``, dropping duplicates redelivered by the bank."""
    return payments.select("payment_id", *columns).distinct()
