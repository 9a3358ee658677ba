"""Test the ML jobs for accuracy on held-out rows and for label leakage."""

import random
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tablewright.learning.imputation import LabelPredictor
from tablewright.learning.matching import (
    PairMatcher,
    compare_pairs,
    exact_match_comparison,
    edit_distance_comparison,
)
from tablewright.plans.repairing.jobs import fill_missing_categories, score_buyer_pairs
from tests.support import assert_rows, make_df, query_duckdb

CUTOFF = datetime(2024, 7, 1)


def derive_database(data_dir, out_dir, **queries):
    """Run each query on ``data_dir``, write the results to ``out_dir`` and return its path."""
    for name, query in queries.items():
        pq.write_table(query_duckdb(data_dir, query), out_dir / f"{name}.parquet")
    return str(out_dir)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_pair_scores_meet_auc_threshold_on_held_out_pairs(spark, databases, scale):
    scores = {
        row.pair_id: row for row in score_buyer_pairs(spark, databases[scale]).collect()
    }
    test_pairs = query_duckdb(
        databases[scale], f"FROM buyer_pairs WHERE reviewed_at >= '{CUTOFF}'"
    )
    held_out = [
        scores[pair] for pair in test_pairs["pair_id"].to_pylist() if pair in scores
    ]
    positive_scores = [row.score for row in held_out if row.same_buyer is True]
    negative_scores = [row.score for row in held_out if row.same_buyer is False]
    assert (
        1 + np.sign(np.subtract.outer(positive_scores, negative_scores)).mean()
    ) / 2 >= 0.9


@pytest.mark.parametrize("database", ["sf0.01", "awkward"])
def test_scores_are_symmetric_and_ignore_row_order_and_held_out_labels(
    spark, databases, tmp_path, database
):
    altered_query = f"""
        SELECT pair_id, right_id AS left_id, left_id AS right_id, reviewed_at,
               if(reviewed_at < '{CUTOFF}', same_buyer, true) AS same_buyer
        FROM buyer_pairs ORDER BY hash(pair_id)
    """
    altered_dir = derive_database(
        databases[database], tmp_path, buyers="FROM buyers", buyer_pairs=altered_query
    )
    scores_df = score_buyer_pairs(spark, databases[database]).select("pair_id", "score")
    assert_rows(
        score_buyer_pairs(spark, altered_dir).select("pair_id", "score"), scores_df
    )
    valid_pairs_query = """
        SELECT pair_id FROM buyer_pairs
        WHERE left_id IN (SELECT buyer_id FROM buyers) AND right_id IN (SELECT buyer_id FROM buyers)
    """
    in_range_df = scores_df.where("score BETWEEN 0 AND 1").select("pair_id")
    assert_rows(in_range_df, query_duckdb(altered_dir, valid_pairs_query))


def test_matcher_learns_informative_feature_despite_label_noise(spark):
    # Synthetic firms: each odd id duplicates the previous firm with a typo; town is random noise.
    rng = random.Random(9)
    names = [
        "".join(rng.choices("abcdé😀 ", k=rng.choice([12, 3000]))) for _ in range(60)
    ]
    firms = [
        (i, names[i // 2] + "x" * (i % 2), rng.choice(["a", "b", None]))
        for i in range(120)
    ]
    pairs = [
        (i, i + 1, (i % 2 == 0) != (i % 13 == 0) if i < 80 else None)
        for i in range(119)
    ]
    comparisons = {
        "name": edit_distance_comparison(col("name")),
        "town": exact_match_comparison(col("town")),
    }
    features_df = compare_pairs(
        make_df(spark, "a int, b int, same boolean", pairs),
        ("a", "b"),
        make_df(spark, "id int, name string, town string", firms),
        "id",
        comparisons,
    )
    score = PairMatcher.fit(features_df, "same", comparisons).score()
    held_out_df = features_df.where("same IS NULL").select("a", score > 0.5)
    assert_rows(held_out_df, [(i, i % 2 == 0) for i in range(80, 119)])


@pytest.mark.parametrize("scale, least", [("sf0.01", 0.6), ("sf0.1", 0.8)])
def test_held_out_categories_are_predicted(spark, databases, tmp_path, scale, least):
    rows = fill_missing_categories(spark, databases[scale], str(tmp_path)).collect()
    held_out = [
        row
        for row in rows
        if row.category and row.updated_at and row.updated_at >= CUTOFF
    ]
    assert np.mean([row.predicted == row.category for row in held_out]) >= least
    saved = query_duckdb(tmp_path, "SELECT product_id, category FROM products")
    assert saved["category"].null_count == 0
    assert_rows(
        saved, [(row.product_id, row.category or row.predicted) for row in rows]
    )


def test_predictions_ignore_row_order_and_held_out_categories(
    spark, databases, tmp_path
):
    altered_query = f"""
        SELECT * REPLACE (if(updated_at < '{CUTOFF}', category, 'leaked') AS category)
        FROM products ORDER BY brand, sku
    """
    altered_dir = derive_database(
        databases["awkward"], tmp_path, products=altered_query
    )
    original_df = fill_missing_categories(spark, databases["awkward"], f"{tmp_path}/a")
    altered_df = fill_missing_categories(spark, altered_dir, f"{tmp_path}/b").dropna(
        subset="predicted"
    )
    assert_rows(
        altered_df.select("product_id", "predicted"),
        original_df.select("product_id", "predicted"),
    )


def test_out_of_vocabulary_rows_get_most_frequent_label_or_null_if_untrained(spark):
    train_df = make_df(
        spark, "name string, label string", [("Saw", "x"), ("nut", ""), ("bolt", "")]
    )
    test_df = make_df(spark, "name string", [("big SAW",), ("unheard",), (None,)])
    predictions_df = LabelPredictor.fit(train_df, "name", "label").predict(test_df)
    assert_rows(predictions_df, [("big SAW", "x"), ("unheard", ""), (None, "")])
    untrained_df = LabelPredictor.fit(train_df.limit(0), "name", "label").predict(
        test_df
    )
    assert_rows(untrained_df.select("predicted"), [(None,)] * 3)
