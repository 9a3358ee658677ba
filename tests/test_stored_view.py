"""Test that a materialized view matches a full rebuild however its source grows between runs."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tablewright import VersionStore
from tablewright.plans.common import expected_sql
from tablewright.plans.reporting.jobs import refreshed_monthly_sales
from tests import awkward
from tests.support import assert_matches_sql, assert_rows


def invoice(buyer_id, issue_month, recorded_month):
    issued_on = issue_month and date(2024, issue_month, 9)
    recorded_at = datetime(2024, recorded_month, 20)
    return (
        1,
        None,
        buyer_id,
        "QM",
        None,
        None,
        issued_on,
        None,
        Decimal(5),
        None,
        recorded_at,
    )


INITIAL_INVOICES = [
    invoice(*row)
    for row in [(1, 1, 1), (1, 6, 6), (1, 6, 8), (None, None, 2), (2, 11, 11)]
]
NEWER_INVOICES = [invoice(*row) for row in [(1, 6, 12), (2, 6, 12), (3, 12, 12)]]
BACKDATED_INVOICES = [invoice(*row) for row in [(4, None, 3), (4, 11, 11), (4, 4, 4)]]


def test_refresh_matches_full_rebuild_with_new_rows_and_load_boundaries(
    spark, tmp_path_factory
):
    out_dir = str(tmp_path_factory.mktemp("view"))
    store = VersionStore(spark, out_dir)

    def refresh_and_verify(rows):
        data_dir = awkward.write(
            tmp_path_factory.mktemp("invoices"), {"invoices": rows}
        )
        summary_df = refreshed_monthly_sales(spark, str(data_dir), out_dir)
        assert_matches_sql(
            summary_df.toArrow(), data_dir, expected_sql(refreshed_monthly_sales)
        )
        return str(data_dir), {
            path for path in summary_df.inputFiles() if "=2024-01-01" in path
        }

    _, january_files_before = refresh_and_verify(INITIAL_INVOICES)
    refresh_and_verify(INITIAL_INVOICES + NEWER_INVOICES + BACKDATED_INVOICES)
    n_versions = store.version().number
    data_dir, january_files_after = refresh_and_verify(
        INITIAL_INVOICES + NEWER_INVOICES + BACKDATED_INVOICES
    )
    assert january_files_before == january_files_after != set()

    load_starts = ["2024-07-01", "2024-10-01", "2024-12-01"]
    refreshed_df = refreshed_monthly_sales(spark, data_dir, out_dir, load_starts)
    assert_rows(
        refreshed_df, refreshed_monthly_sales(spark, data_dir, load_starts=load_starts)
    )
    assert refreshed_df.where("last_load = 3").count() == 2
    assert store.version().number == n_versions

    with pytest.raises(ValueError, match="build a new view"):
        refresh_and_verify(INITIAL_INVOICES)
