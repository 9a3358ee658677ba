"""Test the physical plan properties that let jobs scale to large, skewed tables."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tablewright import (
    ForeignKey,
    Model,
    Table,
    Unique,
    check_foreign_key,
    delete_rows,
    populate,
)
from tablewright.operators.bags import except_all
from tablewright.operators.flagging import flag_rows
from tablewright.operators.joins import lookup, outer_join_children
from tablewright.operators.ordering import OrderedGroups
from tablewright.plans.catalog import get_all_jobs
from tablewright.session import warn_if_skew_undetectable
from tests.event_log import recorded_stages
from tests.support import CLUSTER_LIKE_SETTINGS, settings

# Spark's AQE skew join thresholds, scaled down to the size of the test tables.
SMALL_THRESHOLDS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "40k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one hot key accounts for a third of the rows."""
    df = spark.range(90_000, numPartitions=8)
    return df.selectExpr("if(id % 3 = 0, 7, id % 5000) AS key", "xxhash64(id) AS value")


def get_final_plan(df, capsys):
    summary_df = df.agg(*(F.max(name) for name in df.columns))
    summary_df.collect()
    summary_df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def largest_task_share(df):
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(Counter(partition_ids).values()) / len(partition_ids)


def per_key(df):
    return df.groupBy("key").count()


def flag_key_twice(df):
    return flag_rows(
        df, [Unique("u", "key"), ForeignKey("f", "key", "t", "key")], {"t": df}
    )


@pytest.mark.parametrize(
    "operation",
    [
        lambda df: lookup(df, per_key(df), "key"),
        lambda df: lookup(df, per_key(df), "key", "inner").distinct(),
        lambda df: check_foreign_key(df, df.where("value > 0"), "key"),
        lambda df: outer_join_children(per_key(df), df, "key", keep_orphans=True),
        flag_key_twice,
    ],
    ids=[
        "aggregated side",
        "aggregation after",
        "foreign key",
        "full join",
        "same key twice",
    ],
)
def test_hot_key_is_split_in_shuffle_join(spark, skewed, tmp_path, operation):
    with settings(spark, SMALL_THRESHOLDS | CLUSTER_LIKE_SETTINGS):
        with recorded_stages(spark, tmp_path) as stages:
            operation(skewed).toArrow()
    assert (
        0 < max(n_rows for stage in stages for n_rows in stage.shuffled) < 0.05 * 90_000
    )


def test_skew_from_few_large_rows_is_detected_with_thousands_of_partitions(
    spark, capsys
):
    large_value_expr = (
        "array_join(transform(sequence(1, 200), i -> sha2(string(id * i), 256)), '')"
    )
    df = spark.range(20_000, numPartitions=8).selectExpr(
        "if(id % 250 = 0, 7, id % 20000) AS key",
        f"if(id % 250 = 0, {large_value_expr}, '') AS value",
    )
    with settings(spark, {**SMALL_THRESHOLDS, "spark.sql.shuffle.partitions": "2500"}):
        assert "skew=true" in get_final_plan(lookup(df, per_key(df), "key"), capsys)


def test_warns_when_session_config_prevents_skew_detection():
    session = SimpleNamespace(conf={"spark.sql.shuffle.partitions": "2500"})
    with pytest.warns(RuntimeWarning, match="accurateBlockSkewedFactor"):
        warn_if_skew_undetectable(session)


def test_running_sum_for_hot_key_is_distributed_across_tasks(spark, skewed, spread):
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        groups = OrderedGroups.of(skewed, "key", ["value"])
        assert largest_task_share(groups.annotate(running_sum={"n": "1"}).rows()) < 0.2


def test_except_all_distributes_remaining_duplicates_across_tasks(skewed, spread):
    duplicates_df = skewed.where("key = 7").select("key")
    assert largest_task_share(except_all(duplicates_df, duplicates_df.limit(1))) < 0.3


def test_small_cascading_delete_does_not_shuffle_child_table(spark, skewed, capsys):
    child_table = Table(
        "child", {"key": "bigint"}, [ForeignKey("f", "key", "parent", "id", "cascade")]
    )
    model = Model(Table("parent", {"id": "bigint"}), child_table)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        tables = {"parent": spark.range(100_000), "child": skewed}
        remaining_df = delete_rows(model, tables, "parent", "id < 10").tables["child"]
        assert "Exchange hashpartitioning" not in get_final_plan(remaining_df, capsys)


def test_initial_load_shuffles_keys_but_not_full_rows(spark, tmp_path):
    constraints = [Unique("own", "id"), ForeignKey("f", "key", "parent", "id")]
    child_table = Table("child", {"id": "bigint", "key": "bigint"}, constraints)
    child_df = spark.range(50_000).selectExpr("greatest(id, 1) AS id", "id + 5 AS key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        with recorded_stages(spark, tmp_path) as stages:
            sources = {"parent": spark.range(50_000), "child": child_df}
            populate(
                Model(Table("parent", {"id": "bigint"}), child_table),
                sources,
                f"{tmp_path}/out",
            )
    write_stage = stages[-1]
    assert sum(write_stage.scanned) >= 50_000 and sum(write_stage.shuffled) == 0


@pytest.mark.parametrize(
    "job, present, absent",
    [
        ("audit_orders", "partial_count", "Join|l_quantity"),
        (
            "find_orders",
            r"PushedFilters: .*StringStartsWith\(o_orderpriority",
            "o_orderdate",
        ),
        ("find_orders", r"In\(o_orderstatus, \[O,P\]\)", "array_contains"),
        ("settle_paid_invoices", "Scan parquet", "Join"),
        ("merge_buyer_edits", "Scan parquet", "Join"),
        ("upsert_catalogue_feed", "Scan parquet", "Join"),
        ("fill_missing_categories", "Scan parquet", "Join"),
        ("incomplete_buyers", r"PushedFilters: .*IsNull\(address.city\)", "street"),
        (
            "repeated_line_numbers",
            "ReadSchema: struct<invoice_id:bigint,line_no:int>",
            "Window",
        ),
        ("latest_orders", r"row_number\(\), 3, Partial", "o_totalprice"),
        (
            "list_prices_at_shipping",
            "HashJoin|SortMergeJoin",
            "NestedLoop|Cartesian|Window",
        ),
        ("foreign_key_candidates", "partial_count", "Join|Cartesian"),
        ("estimate_key_counts", "partial_hll_sketch_agg", "hashpartitioning"),
    ],
)
def test_job_plan(spark, databases, capsys, job, present, absent):
    get_all_jobs()[job](spark, databases["sf0.001"]).explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(present, plan)
    assert not re.search(absent, plan)
