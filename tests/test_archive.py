"""Tests for archiving tables that are too large for the session's partition count."""

from tablewright.plans.changing.jobs import archive_settled_invoices
from tablewright.plans.common import expected_sql
from tests.event_log import recorded_stages
from tests.support import assert_matches_sql, query_duckdb


def test_archive_write_and_count_tasks_scale_with_data_size(
    spark, databases, outgrown, tmp_path
):
    data_dir = databases["sf0.01"]
    with recorded_stages(spark, tmp_path) as stages:
        counts = archive_settled_invoices(spark, data_dir, f"{tmp_path}/out").toArrow()
    assert_matches_sql(counts, data_dir, expected_sql(archive_settled_invoices))
    n_lines = len(query_duckdb(data_dir, "FROM invoice_lines"))
    assert max(n_rows for stage in stages for n_rows in stage.shuffled) < 0.3 * n_lines
