import pytest
from pyspark.sql.functions import col, lit

from tablewright import load_tables
from tablewright.operators.changelog import (
    build_history,
    diff_over_time,
    diff_tables,
    merge_edits,
)
from tablewright.plans.wholesale_tables import BUYER_EDITS, BUYER_LOG, BUYERS
from tests.support import assert_rows

COLUMNS = [BUYER_LOG.key, *BUYER_LOG.values]


@pytest.fixture
def buyers_and_edits(spark, databases):
    return load_tables(spark, databases["awkward"], [BUYERS, BUYER_EDITS]).values()


def moment(text):
    return lit(text).cast("timestamp_ntz")


def test_merge_edits_is_idempotent(buyers_and_edits):
    buyers, edits = buyers_and_edits
    merged = merge_edits(buyers, edits, BUYER_LOG).drop("origin")
    assert_rows(merge_edits(merged, edits, BUYER_LOG).drop("origin"), merged)


@pytest.mark.parametrize(
    "cutoffs", [("2024-03-17", "2025-02-01"), ("2025-03-01", "2000-01-01")]
)
def test_diff_over_time_matches_diff_of_snapshots(buyers_and_edits, cutoffs):
    buyers, edits = buyers_and_edits
    snapshots = [
        merge_edits(buyers, edits.where(col("changed_at") < moment(cutoff)), BUYER_LOG)
        for cutoff in cutoffs
    ]
    expected = diff_tables(*snapshots, BUYER_LOG.key, BUYER_LOG.values)
    assert not expected.isEmpty()
    assert_rows(
        diff_over_time(buyers, edits, BUYER_LOG, *map(moment, cutoffs)), expected
    )


def test_current_history_versions_match_merged_changelog(buyers_and_edits, spread):
    buyers, edits = buyers_and_edits
    current = build_history(edits, BUYER_LOG).where("valid_to IS NULL")
    merged = merge_edits(buyers.limit(0), edits, BUYER_LOG)
    assert_rows(current.select(COLUMNS), merged.select(COLUMNS))
