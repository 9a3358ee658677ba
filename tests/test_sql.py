import pytest

from tablewright import create_view, sql
from tablewright.functions.columns import sql_text
from tests.support import assert_rows, make_df

# Synthetic SQL injection attempts, passed as values.
INJECTION_PAYLOADS = ["x' OR '1'='1", "\\'; --", "${spark.app.name}", "{name}", ":name"]


@pytest.mark.parametrize("text", INJECTION_PAYLOADS)
def test_injection_payloads_are_treated_as_literals(spark, text):
    people_df = make_df(spark, "name string", zip(INJECTION_PAYLOADS))
    query = "SELECT * FROM people WHERE name = :name"
    result_df = sql(spark, {"people": people_df}, query, {"name": text})
    assert_rows(result_df, [(text,)])
    assert_rows(people_df.where(f"name = {sql_text(text)}"), [(text,)])


def test_view_reflects_replaced_upstream_view(spark):
    create_view(spark, "lower view", "SELECT 1 AS n")
    create_view(spark, "upper_view", "SELECT n + 1 AS n FROM `lower view`")
    create_view(spark, "lower view", "SELECT 10 AS n")
    assert_rows(sql(spark, {}, "SELECT n * ? FROM upper_view", [2]), [(22,)])
