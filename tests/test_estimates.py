"""Validate approximate statistics and sampling against exact results."""

import bisect
import math
from collections import Counter

import pytest

from tablewright import Model, Table
from tablewright.operators.sketches import screen_orphans
from tablewright.operators.subset import sample_subset
from tablewright.plans.loading.jobs import draw_test_database
from tablewright.plans.profiling import jobs
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_rows,
    to_multiset,
    make_df,
    query_duckdb,
    settings,
)


@pytest.fixture(params=["sf0.1", "awkward", "empty"])
def data_dir(request, databases):
    return databases[request.param]


def read_column_values(data_dir, qualified_name):
    table, column = qualified_name.split(".")
    query = f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL ORDER BY 1"
    return query_duckdb(data_dir, query)[0].to_pylist()


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    rows = jobs.estimate_key_counts(spark, data_dir).collect()
    assert len(rows) == 7
    for name, n_non_null, estimate in rows:
        values = read_column_values(data_dir, name)
        assert estimate <= n_non_null == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)


def test_quantiles_are_column_values_within_rank_error_bound(
    spark, databases, data_dir
):
    rows = jobs.estimate_value_ranges(spark, data_dir).collect()
    assert len(rows) == (0 if data_dir == databases["empty"] else 20)
    columns = {
        name: read_column_values(data_dir, name)
        for name in {row.column_name for row in rows}
    }
    for name, percentile, n, estimate in rows:
        values, tolerance = columns[name], 0.001 * n + 1
        min_rank = bisect.bisect_left(values, estimate) + 1
        max_rank = bisect.bisect(values, estimate)
        assert n == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= percentile * n / 100 <= max_rank + tolerance


def test_hot_keys_include_all_above_one_percent_and_none_below_half_percent(
    spark, data_dir
):
    rows = jobs.estimate_hot_parents(spark, data_dir).collect()
    for name in ["invoice_lines.product_id", "invoices.buyer_id", "buyers.parent_id"]:
        counts = Counter(read_column_values(data_dir, name))
        total = counts.total()
        reported = {row.key_value: row for row in rows if row.column_name == name}
        assert {key for key, n in counts.items() if n >= 0.01 * total} <= set(reported)
        for key, row in reported.items():
            assert row.n_filled == total and counts[key] >= 0.005 * total
            assert abs(row.est_rows - counts[key]) <= 0.005 * total


def test_orphan_screen_has_no_false_positives_and_few_false_negatives(spark, data_dir):
    query = """
        SELECT invoice_id, count(*) FROM invoice_lines ANTI JOIN invoices USING (invoice_id)
        WHERE invoice_id IS NOT NULL GROUP BY invoice_id
    """
    orphans = to_multiset(query_duckdb(data_dir, query))
    detected = to_multiset(jobs.screen_lines_for_orphans(spark, data_dir))
    assert detected <= orphans
    assert len(orphans) - len(detected) <= max(2, 0.05 * len(orphans))


def test_orphan_screen_finds_same_keys_with_broadcast_and_shuffled_filter(
    spark, capsys
):
    parent_df = spark.range(50_000).selectExpr("id AS a", "'x' AS b")
    child_df = spark.range(100_000).selectExpr("int(id) AS c", "'x' AS d")
    child_df = child_df.union(
        make_df(spark, "c int, d string", [(None, "x"), (-1, None)])
    )
    orphans_df = screen_orphans(child_df, parent_df, {"c": "a", "d": "b"})
    min_key, n_orphans = orphans_df.selectExpr("min(c)", "sum(n_rows)").first()
    assert min_key >= 50_000 and 50_000 - 50 <= n_orphans <= 50_000
    broadcast_result = orphans_df.toArrow()
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        shuffled_df = screen_orphans(child_df, parent_df, {"c": "a", "d": "b"})
        assert_rows(shuffled_df, broadcast_result)
        shuffled_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_sampled_database_has_ten_percent_of_buyers_and_related_rows(
    spark, data_dir, tmp_path
):
    report_df = draw_test_database(spark, data_dir, str(tmp_path))
    sample_ctes = f"""
        WITH b AS (FROM buyers SEMI JOIN '{tmp_path}/buyers.parquet/*.parquet' USING (buyer_id)),
        i AS (SELECT * FROM invoices SEMI JOIN b USING (buyer_id)),
        l AS (SELECT * FROM invoice_lines SEMI JOIN i USING (invoice_id)),
        p AS (SELECT * FROM products SEMI JOIN l USING (product_id))
    """
    for name, alias in zip(["buyers", "invoices", "invoice_lines", "products"], "bilp"):
        saved = query_duckdb(tmp_path, f"FROM {name}")
        assert_rows(saved, query_duckdb(data_dir, f"{sample_ctes} FROM {alias}"))
    counts_query = """
        SELECT b.buyer_id, count(DISTINCT i.invoice_id), count(l.invoice_id), count(DISTINCT known)
        FROM b LEFT JOIN i USING (buyer_id) LEFT JOIN l ON l.invoice_id = i.invoice_id
        LEFT JOIN (SELECT DISTINCT product_id AS known FROM p) ON known = l.product_id
        GROUP BY b.buyer_id
    """
    expected = query_duckdb(data_dir, sample_ctes + counts_query)
    assert_rows(report_df, expected)
    n_buyers = len(read_column_values(data_dir, "buyers.buyer_id"))
    assert abs(len(expected) - n_buyers / 10) <= 1.2 * math.sqrt(n_buyers) + 1


def test_sample_depends_on_seed_and_not_on_row_order(spark, tmp_path):
    def sample_rows(df, seed, subdir):
        model = Model(Table("t", {"id": "bigint"}))
        subset = sample_subset(
            model, {"t": df}, "t", "id", 0.1, f"{tmp_path}/{subdir}", seed
        )
        return to_multiset(subset["t"])

    df = spark.range(1000)
    assert (
        sample_rows(df.orderBy(-df.id), 1, "a")
        == sample_rows(df, 1, "b")
        != sample_rows(df, 2, "c")
    )
