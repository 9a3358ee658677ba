"""Test outer joins on tables too large for the session's shuffle partition count."""

from tablewright.operators.joins import outer_join_children
from tablewright.plans.common import expected_sql
from tablewright.plans.querying.jobs import orders_with_lines
from tests.event_log import recorded_stages
from tests.support import assert_matches_sql, assert_rows


def test_orders_with_lines_scales_task_count_with_input_size(
    spark, databases, outgrown, tmp_path
):
    with recorded_stages(spark, tmp_path) as stages:
        joined = orders_with_lines(spark, databases["sf0.01"]).toArrow()
    assert_matches_sql(joined, databases["sf0.01"], expected_sql(orders_with_lines))
    assert max(n_rows for stage in stages for n_rows in stage.shuffled) < 0.1 * len(
        joined
    )


def test_hot_and_null_keys_stay_distributed_when_join_key_types_differ(
    spark, outgrown, tmp_path
):
    key_expr = "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 9001 END AS key"
    child_df = spark.range(100_000).selectExpr(key_expr, "id AS child_id")
    parent_df = spark.range(9000).selectExpr(
        "nullif(int(id * 7 % 12000), 14) AS key", "id"
    )
    with recorded_stages(spark, tmp_path) as stages:
        joined = outer_join_children(parent_df, child_df, "key", keep_orphans=True)
        joined = joined.select("key", "id", "child_id").toArrow()
    assert_rows(joined, parent_df.join(child_df, "key", "full"))
    assert max(n_rows for stage in stages for n_rows in stage.shuffled) < 10_000
