"""Tests for clustered and co-located snapshot layouts."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from tablewright import read_clustered, read_colocated, save_clustered, save_colocated
from tablewright.plans.checking.jobs import check_colocated_invoices
from tablewright.plans.loading.jobs import cluster_invoice_lines
from tests.support import assert_rows, make_df, query_duckdb


def assert_well_clustered(rows, columns, max_scan_fraction):
    sizes = Counter(row["cluster_no"] for row in rows)
    assert set(sizes) <= set(range(64)) and max(sizes.values()) <= 0.025 * len(rows)
    for column in columns:
        cluster_values = [
            (row["cluster_no"], row[column]) for row in rows if row[column] is not None
        ]
        mins, maxes = dict(sorted(cluster_values, reverse=True)), dict(
            sorted(cluster_values)
        )
        values = {value for _, value in cluster_values}
        n_scanned = sum(
            sizes[c] for value in values for c in mins if mins[c] <= value <= maxes[c]
        )
        assert n_scanned <= max_scan_fraction * len(rows) * len(values)


def test_clustering_job_preserves_rows_and_limits_lookup_scans(
    spark, databases, tmp_path
):
    rows = (
        cluster_invoice_lines(spark, databases["sf0.01"], str(tmp_path))
        .toArrow()
        .to_pylist()
    )
    assert_well_clustered(rows, ["product_id", "shipped_on"], 1 / 7)
    saved_df = spark.read.parquet(f"{tmp_path}/invoice_lines.parquet").drop(
        "cluster_no"
    )
    assert_rows(saved_df, query_duckdb(databases["sf0.01"], "FROM invoice_lines"))


def test_cluster_balance_and_file_pruning_with_duplicates_nulls_and_correlation(
    spark, tmp_path
):
    rng = random.Random(1)
    rows = [(n, f"name {n // 2:03}") for n in rng.choices(range(200), k=1000)]
    rows += [(7, "name 090")] * 1000 + [(None, None)] * 700 + [(None, "name 000")] * 300
    save_clustered(
        make_df(spark, "n int, `the name` string", rows),
        str(tmp_path / "t"),
        ["n", "the name"],
        64,
    )
    table = read_clustered(spark, str(tmp_path / "t"))
    assert_well_clustered(table.rows.toArrow().to_pylist(), ["n", "the name"], 0.15)
    for column, low, high in [
        ("n", 150, None),
        ("the name", "name 010", "name 012"),
        ("n", 999, None),
    ]:
        result_df, col_idx = table.lookup(column, low, high), int(column != "n")
        expected = [
            row for row in rows if row[col_idx] and low <= row[col_idx] <= (high or low)
        ]
        assert Counter(row[:2] for row in result_df.collect()) == Counter(expected)
        metrics = (
            result_df._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .metrics()
        )
        assert not expected or metrics.apply("numFiles").value() <= 9


@pytest.mark.parametrize("n_rows, n_clusters", [(0, 64), (3, 64), (500, 1), (500, 36)])
def test_clustering_handles_small_inputs_and_unusual_cluster_counts(
    spark, tmp_path, n_rows, n_clusters
):
    df = spark.range(n_rows).selectExpr("id", "id % 7 AS b", "-id AS c")
    saved_df = save_clustered(
        df, str(tmp_path / "t"), ["id", "b", "c"], n_clusters
    ).rows
    assert_rows(saved_df.drop("cluster_no"), df)
    assert saved_df.select("cluster_no").distinct().count() == min(n_rows, n_clusters)


def count_shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")


def test_key_checks_on_colocated_tables_have_no_exchange(
    spark, spread, databases, tmp_path
):
    violations_df = check_colocated_invoices(
        spark, databases["sf0.001"], str(tmp_path), n_buckets=3
    )
    assert count_shuffles(violations_df) == 0 and not violations_df.isEmpty()
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_colocated_layout_isolates_hot_keys_and_loads_in_new_session(spark, tmp_path):
    parent_df = spark.range(900).toDF("id")
    child_df = spark.range(6000).selectExpr(
        "CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN 5 ELSE id END AS up"
    )
    tables = {"parents": parent_df, "children": child_df}
    out_dir = str(tmp_path / "db")
    save_colocated(tables, {"parents": "id", "children": "up"}, out_dir, 8)

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    colocated = read_colocated(session, out_dir)

    def join_parents(tables):
        return tables["children"].join(tables["parents"], expr("up = id"), "left")

    assert_rows(colocated.per_key(join_parents), join_parents(tables))
    assert count_shuffles(join_parents(colocated.bucketed)) == 0
    assert_rows(
        colocated.hot["children"].groupBy("up").count(), [(None, 1000), (5, 1001)]
    )
    with pytest.raises(ValueError, match="different types"):
        mismatched_tables = {
            "parents": parent_df.selectExpr("int(id)"),
            "children": child_df,
        }
        save_colocated(
            mismatched_tables, {"parents": "id", "children": "up"}, f"{out_dir}2", 8
        )
