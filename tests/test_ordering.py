"""Compare the skew-resistant operators with built-in window functions and set operations."""

import random

import pytest
from pyspark.sql.functions import col, desc, lit

from tablewright.operators.bags import EXPLODE_CHUNK_SIZE, except_all, explode_range
from tablewright.operators.joins import outer_join_children
from tablewright.operators.ordering import OrderedGroups, number_rows, rank_rows
from tests.support import assert_rows, make_df

pytestmark = pytest.mark.usefixtures("spread")

GROUP_WINDOW_SQL = "OVER (PARTITION BY key ORDER BY id)"


@pytest.fixture
def rows(spark):
    rng = random.Random(2)
    keys = ["hot"] * 12 + [None] * 8 + list("abcdwxyz")
    records = [
        (rng.choice(keys), i, rng.choice([None, 1, 1, 1, 2, -5])) for i in range(400)
    ]
    return make_df(
        spark, "key string, id int, value int", rng.sample(records, len(records))
    )


def test_row_numbers_are_consecutive(rows):
    expected_df = rows.selectExpr("*", "row_number() OVER (ORDER BY key DESC, id)")
    assert_rows(number_rows(rows, [desc("key"), "id"], "number"), expected_df)


def test_ties_across_partitions_get_same_rank(rows):
    expected_df = rows.selectExpr(
        "*",
        "row_number() OVER (ORDER BY value, id)",
        "rank() OVER (ORDER BY value)",
        "count(*) OVER ()",
    )
    assert_rows(rank_rows(rows, "value", "id"), expected_df)


@pytest.mark.parametrize("condition", ["true", "id NOT BETWEEN 20 AND 380"])
def test_running_sum_lag_and_lead_span_partitions_including_empty_ones(rows, condition):
    groups = OrderedGroups.of(rows, "key", ["id"]).where(condition)
    annotated = groups.annotate(
        {"sum": "value"}, {"before": "value"}, {"after": "value"}
    )
    expected_df = rows.where(condition).selectExpr(
        "*",
        f"sum(zeroifnull(value)) {GROUP_WINDOW_SQL}",
        f"lag(value) {GROUP_WINDOW_SQL}",
        f"lead(value) {GROUP_WINDOW_SQL}",
    )
    assert_rows(annotated.rows(), expected_df)


def test_explode_range_is_complete_at_chunk_boundaries(spark):
    ends = [
        None,
        0,
        1,
        EXPLODE_CHUNK_SIZE,
        EXPLODE_CHUNK_SIZE + 1,
        3 * EXPLODE_CHUNK_SIZE,
    ]
    exploded_df = explode_range(
        make_df(spark, "last int", zip(ends)), lit(1), col("last"), "i"
    )
    assert_rows(exploded_df, [(last, i + 1) for last in ends for i in range(last or 0)])


def test_except_all_matches_builtin(rows):
    left_df = rows.drop("id")
    right_df = rows.where("id < 150").drop("id")
    assert_rows(
        except_all(left_df, right_df.union(right_df)),
        left_df.exceptAll(right_df.union(right_df)),
    )


@pytest.mark.parametrize("how", ["left", "full"])
def test_outer_join_matches_builtin(spark, rows, how):
    parent_df = make_df(
        spark, "name string, n int", [("hot", 1), ("hot", 2), (None, 3), ("alone", 4)]
    )
    joined_df = outer_join_children(
        parent_df, rows, {"key": "name"}, keep_orphans=how == "full"
    )
    expected_df = parent_df.join(rows.withColumnRenamed("key", "name"), "name", how)
    assert_rows(
        joined_df.select(*expected_df.columns, "has_parent", "has_child"),
        expected_df.selectExpr("*", "n IS NOT NULL", "id IS NOT NULL"),
    )
