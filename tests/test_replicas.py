import pytest

from tablewright import compare_replica
from tests.event_log import recorded_stages
from tests.support import assert_rows, to_multiset, make_df


def test_detects_differences_in_nulls_arrays_and_duplicate_counts(spark):
    ddl = "a int, b int, items array<string>, home struct<x: string, y: string>"
    home = {"x": None, "y": None}
    common_rows = [(i, None, ["a"], None) for i in range(500)]
    source_rows = [(None, 5, [], home), (1, 1, [None], None), (2, 2, ["a", "b"], None)]
    source_rows += [(3, 3, [], home)] * 900
    replica_rows = [(5, None, [], home), (1, 1, [], None), (2, 2, ["ab"], None)]
    replica_rows += [(3, 3, [], home), (3, 3, [], None)]
    count_diffs = to_multiset(source_rows)
    count_diffs.subtract(to_multiset(replica_rows))
    diff_df = compare_replica(
        make_df(spark, ddl, common_rows + source_rows),
        make_df(spark, ddl, replica_rows + common_rows).select(
            "home", "b", "a", "items"
        ),
    )
    assert_rows(diff_df, [(*row, n) for row, n in count_diffs.items()])


def test_retries_when_diff_size_far_exceeds_estimate(spark):
    diff_df = compare_replica(
        spark.range(30_000), spark.range(20_000, 45_000), expected_rows=1
    )
    assert_rows(
        diff_df,
        [(i, 1) for i in range(20_000)] + [(i, -1) for i in range(30_000, 45_000)],
    )


def test_only_sketch_cells_are_shuffled(spark, tmp_path):
    with recorded_stages(spark, tmp_path) as stages:
        diff_rows = compare_replica(
            spark.range(0, 10**6, 1, 2), spark.range(1, 10**6, 1, 2)
        ).collect()
    assert diff_rows == [(0, 1)]
    assert sum(sum(stage.shuffled) for stage in stages) < 25_000


def test_handles_identical_tables_empty_tables_and_schema_mismatch(spark):
    assert compare_replica(spark.range(99), spark.range(99)).isEmpty()
    assert compare_replica(spark.range(0), spark.range(0)).isEmpty()
    with pytest.raises(ValueError, match="other types"):
        compare_replica(spark.range(1), spark.range(1).selectExpr("int(id)"))
