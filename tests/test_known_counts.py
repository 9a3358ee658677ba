"""Check row counts on the sf0.01 order database against values computed independently of Spark."""

import pytest

import tablewright as tw
from tablewright.plans.changing.jobs import ORDER_CASCADES
from tablewright.plans.order_tables import CUSTOMER


@pytest.fixture(scope="module")
def tables(spark, databases):
    return tw.load_tables(spark, databases["sf0.01"], ORDER_CASCADES)


def test_constraint_checks(tables):
    customer, orders, lineitem = tables.values()
    with_nulls_df = tw.update_rows(
        customer, "c_custkey % 7 = 0", {"c_mktsegment": "NULL"}
    )
    filtered_df = customer.where("c_custkey % 10 <> 0")
    assert tw.check_not_null(with_nulls_df, ["c_mktsegment"]).count() == 215
    assert tw.check_unique(lineitem, ["l_orderkey", "l_linenumber"]).count() == 11_785
    assert (
        tw.check_foreign_key(orders, filtered_df, {"o_custkey": "c_custkey"}).count()
        == 1_481
    )
    assert tw.check_rule(customer, "c_acctbal >= 0").count() == 122
    assert (
        tw.check_cardinality(orders, lineitem, {"l_orderkey": "o_orderkey"}, 1).count()
        == 257
    )


def test_insert(tables):
    constraints = [
        *tw.primary_key("id", "c_custkey"),
        tw.Rule("funded", "c_acctbal >= 0"),
    ]
    existing = {
        "customer": tables["customer"].where("c_custkey % 2 = 0 AND c_acctbal >= 0")
    }
    batch_df = tables["customer"].where("c_custkey % 3 = 0")
    result = tw.insert_rows(
        tw.Model(CUSTOMER.constrained(*constraints)), existing, "customer", batch_df
    )
    assert (result.accepted.count(), result.rejected.count()) == (225, 275)


def test_cascading_delete(tables):
    removed = tw.delete_rows(
        ORDER_CASCADES, tables, "customer", "c_acctbal < 0"
    ).removed
    assert [df.count() for df in removed.values()] == [122, 1_249, 5_046]
