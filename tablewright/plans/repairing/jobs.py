"""Rule-based and ML-based repairs for duplicate keys and records, missing data and redundancy."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, lower, split

from tablewright.functions.money import MONEY_TOTAL
from tablewright.functions.text import (
    email_domain,
    trim_and_lowercase,
    null_if_empty,
    extract_phone_digits,
    collapse_spaces,
)
from tablewright.learning.imputation import LabelPredictor
from tablewright.learning.matching import (
    PairMatcher,
    compare_pairs,
    exact_match_comparison,
    set_overlap_comparison,
    edit_distance_comparison,
)
from tablewright.model import Model, Unique
from tablewright.operators.bags import union_all
from tablewright.operators.conflicts import resolve_conflicts
from tablewright.operators.dedupe import deduplicate_by_key
from tablewright.operators.duplicates import merge_duplicates
from tablewright.operators.joins import lookup, anti_join, with_child_totals
from tablewright.operators.normalize import extract_lookup
from tablewright.operators.orphans import adopt_orphans
from tablewright.operators.pairing import PairingInput, pair_closest
from tablewright.operators.periods import resolve_overlaps
from tablewright.operators.rekey import renumber_keys
from tablewright.plans.common import output_folder, read
from tablewright.plans.wholesale_tables import (
    BUYER_PAIRS,
    BUYERS,
    INVOICE_LINES,
    INVOICES,
    PAYMENTS,
    PRICE_PERIODS,
    PRICE_VALIDITY,
    PRODUCTS,
    buyer_key,
    invoice_key,
    owner_key,
    deduplicate_payments,
    product_key,
)
from tablewright.sources.parquet import load_tables, save_tables
from tablewright.sources.scratch import materialize

KEYS_TO_BUYERS = Model(
    BUYERS.constrained(owner_key()), INVOICES.constrained(buyer_key())
)

ALL_REFERENCES = Model(
    *KEYS_TO_BUYERS,
    PRODUCTS,
    INVOICE_LINES.constrained(invoice_key(), product_key()),
    PRICE_PERIODS.constrained(product_key()),
    PAYMENTS.constrained(invoice_key()),
)

UNIQUE_BUYERS = BUYERS.constrained(
    Unique("email", "email"),
    Unique("tax_no", "tax_no"),
    Unique("name", ["country", "buyer_name"]),
)

# Limits for matching a payment to an invoice: amount difference, and days after the issue date.
PAYMENT_TOLERANCE = Decimal("1.00")
PAYMENT_DAYS = 90

# Default values for the non-nullable columns of placeholder rows.
PLACEHOLDER_VALUES = {
    "buyers": {"created_at": "TIMESTAMP_NTZ '1970-01-01'"},
    "invoices": {"recorded_at": "TIMESTAMP_NTZ '1970-01-01'"},
}


def add_placeholder_parents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert placeholder rows for missing buyers, products and invoices, and count rows by key."""
    tables = load_tables(spark, data_dir, ALL_REFERENCES)
    result = adopt_orphans(ALL_REFERENCES, tables, PLACEHOLDER_VALUES)
    repaired = {name: result.tables[name] for name in result.added}
    saved = save_tables(repaired, output_folder(spark, out_dir))
    counts = union_all(
        df.select(lit(name), placeholders.columns[0], lit(n_rows), n_orphans).toDF(
            "table_name", "row_key", "n_rows", "n_adopted"
        )
        for name, placeholders in result.added.items()
        for df, n_rows, n_orphans in [
            (saved[name], 1, lit(0)),
            (placeholders, 0, "n_adopted"),
        ]
    )
    return counts.groupBy("table_name", "row_key").agg(
        F.sum("n_rows").alias("n_rows"),
        (F.sum("n_adopted") > 0).alias("is_placeholder"),
        F.sum("n_adopted").alias("n_adopted"),
    )


def keep_newest_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate products by id, keeping the latest row and quarantining the rest."""
    products = read(spark, data_dir, PRODUCTS)
    precedence = ["updated_at", "list_price", "sku", "product_name", "category"]
    latest, duplicates = deduplicate_by_key(products, "product_id", precedence)
    latest, duplicates = save_tables(
        {"products": latest, "quarantine/products": duplicates},
        output_folder(spark, out_dir),
    ).values()
    latest = latest.select(
        "product_id", "sku", "product_name", "category", "list_price", "updated_at"
    )
    return with_child_totals(latest, duplicates, "product_id", n_dropped=count("*"))


def keep_oldest_buyers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine buyers that conflict with an older retained buyer on email, tax number or name."""
    resolution = resolve_conflicts(
        read(spark, data_dir, BUYERS), UNIQUE_BUYERS, "buyer_id", "created_at"
    )
    retained, quarantined = save_tables(
        {"buyers": resolution.kept, "quarantine/buyers": resolution.dropped},
        output_folder(spark, out_dir),
    ).values()
    conflicts = quarantined.selectExpr(
        "buyer_id", "false AS kept", "blocked_by", "shared_keys"
    )
    return retained.selectExpr("buyer_id", "true AS kept").unionByName(
        conflicts, allowMissingColumns=True
    )


def attach_stray_payments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match payments without a valid invoice to the invoices with the closest outstanding balance.

    Saves the repaired payments, and writes the rows that remain unmatched under ``unattached``.
    """
    payments, invoices = load_tables(spark, data_dir, [PAYMENTS, INVOICES]).values()
    orphan_payments = materialize(anti_join(payments, invoices, "invoice_id"))
    unique_payments = deduplicate_payments(payments, "invoice_id", "amount")
    outstanding = materialize(
        with_child_totals(invoices, unique_payments, "invoice_id", paid=F.sum("amount"))
        .where("status IN ('open', 'paid') AND total > paid")
        .select(
            "invoice_id",
            "issued_on",
            expr("total - paid").cast(MONEY_TOTAL).alias("debt"),
        )
    )
    candidates = deduplicate_payments(orphan_payments, "amount", "paid_at")
    matches = pair_closest(
        PairingInput(candidates, "payment_id", "amount", "paid_at"),
        PairingInput(outstanding, "invoice_id", "debt", "issued_on"),
        PAYMENT_TOLERANCE,
        PAYMENT_DAYS,
    ).toDF("payment_id", "matched_invoice_id")

    repaired = lookup(payments, matches, "payment_id")
    repaired = repaired.withColumn(
        "invoice_id", coalesce("matched_invoice_id", "invoice_id")
    )
    save_tables(
        {
            "payments": repaired.select(*payments.columns),
            "unattached/payments": lookup(
                orphan_payments, matches, "payment_id", "anti"
            ),
        },
        output_folder(spark, out_dir),
    )
    results = lookup(candidates.drop("paid_at"), matches, "payment_id")
    return lookup(
        results, outstanding.drop("issued_on"), {"matched_invoice_id": "invoice_id"}
    )


def merge_duplicate_buyers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge duplicate buyers into the oldest record and update foreign keys to reference it.

    Buyers are duplicates if they are linked, directly or transitively, by tax number or email.
    """
    tables = load_tables(spark, data_dir, KEYS_TO_BUYERS)
    match_keys = [null_if_empty(col("tax_no")), trim_and_lowercase(col("email"))]
    merge_result = merge_duplicates(
        KEYS_TO_BUYERS, tables, "buyers", "buyer_id", match_keys, prefer="created_at"
    )
    saved = save_tables(merge_result.tables, output_folder(spark, out_dir))
    buyers = lookup(tables["buyers"], merge_result.groups, "buyer_id").selectExpr(
        "buyer_id",
        "coalesce(survivor_id, buyer_id) AS survivor_id",
        "coalesce(group_size, 1) AS group_size",
    )
    return with_child_totals(
        buyers, saved["invoices"], "buyer_id", n_invoices=count("*")
    )


def renumber_buyers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Renumber buyers from 1 in creation order and cascade the new ids to all foreign keys."""
    tables = load_tables(spark, data_dir, KEYS_TO_BUYERS)
    tables, id_mapping = renumber_keys(
        KEYS_TO_BUYERS, tables, "buyers", "buyer_id", "created_at"
    )
    saved = save_tables(
        tables | {"buyer_ids": id_mapping}, output_folder(spark, out_dir)
    )
    buyers = saved["buyers"].select("buyer_id", "parent_id")
    buyers = lookup(buyers, saved["buyer_ids"], {"buyer_id": "new_id"})
    return with_child_totals(
        buyers, saved["invoices"], "buyer_id", n_invoices=count("*")
    )


def untangle_price_periods(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Trim overlapping price periods so that a product has at most one price on any day."""
    periods = resolve_overlaps(
        read(spark, data_dir, PRICE_PERIODS), PRICE_VALIDITY, "price"
    )
    return save_tables({"price_timeline": periods}, output_folder(spark, out_dir))[
        "price_timeline"
    ]


def extract_places(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalize buyer country, postcode and city into a places lookup table, and join it back."""
    place_columns = {
        "country": "country",
        "address.postcode": "postcode",
        "address.city": "city",
    }
    buyers, places = extract_lookup(
        read(spark, data_dir, BUYERS), place_columns, "place_id"
    )
    saved = save_tables(
        {"buyers": buyers, "places": places}, output_folder(spark, out_dir)
    )
    return lookup(
        saved["buyers"].select("buyer_id", "place_id"), saved["places"], "place_id"
    )


def score_buyer_pairs(
    spark: SparkSession, data_dir: str, train_before: str = "2024-07-01"
) -> DataFrame:
    """Train a matcher on reviewed buyer pairs and score how likely each pair is a duplicate."""
    pairs, buyers = load_tables(spark, data_dir, [BUYER_PAIRS, BUYERS]).values()
    normalized_name = lower(collapse_spaces(col("buyer_name")))
    comparisons = {
        "name": edit_distance_comparison(normalized_name),
        "name_words": set_overlap_comparison(split(normalized_name, " ")),
        "email": edit_distance_comparison(trim_and_lowercase(col("email"))),
        "email_domain": edit_distance_comparison(email_domain(col("email"))),
        "tax_no": exact_match_comparison(trim_and_lowercase(col("tax_no"))),
        "street": edit_distance_comparison(
            lower(collapse_spaces(col("address.street")))
        ),
        "postcode": exact_match_comparison(trim_and_lowercase(col("address.postcode"))),
        "phones": set_overlap_comparison(extract_phone_digits(col("phones"))),
    }
    features = compare_pairs(
        pairs, ("left_id", "right_id"), buyers, "buyer_id", comparisons
    )
    training = features.where(
        col("reviewed_at") < lit(train_before).cast("timestamp_ntz")
    )
    matcher = PairMatcher.fit(training, "same_buyer", comparisons)
    return features.select("pair_id", "same_buyer", matcher.score().alias("score"))


def fill_missing_categories(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: str = "2024-07-01",
) -> DataFrame:
    """Impute missing product categories with a classifier trained on names and brands."""
    products = read(spark, data_dir, PRODUCTS)
    training = products.where(
        col("updated_at") < lit(train_before).cast("timestamp_ntz")
    )
    predictor = LabelPredictor.fit(training, ["product_name", "brand"], "category")
    filled_category = coalesce("category", "predicted")
    predictions = materialize(predictor.predict(products))
    imputed = predictions.withColumn("category", filled_category).drop("predicted")
    save_tables({"products": imputed}, output_folder(spark, out_dir))
    return predictions.select(
        "product_id",
        "updated_at",
        "category",
        "predicted",
        filled_category.alias("filled_category"),
    )
