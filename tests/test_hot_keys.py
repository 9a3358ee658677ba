"""Check that shuffles stay balanced when a third of the largest table duplicates a single row."""

import shutil
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from tablewright.operators.joins import lookup
from tablewright.plans.catalog import get_all_jobs
from tests.event_log import recorded_stages
from tests.support import CLUSTER_LIKE_SETTINGS, assert_rows

KEYS = {"invoice_lines": ["invoice_id", "product_id"], "lineitem": ["l_orderkey"]}
CASES = [
    ("lines_of_unknown_products", "copies"),
    ("list_prices_at_shipping", "copies"),
    ("list_prices_at_shipping", "nulls"),
    ("most_widely_bought_products", "copies"),
    ("revenue_with_subtotals", "copies"),
    ("revenue_with_subtotals", "nulls"),
    ("audit_wholesale", "copies"),
    ("try_deletes", "copies"),
    ("delete_mispriced_products", "copies"),
    ("delete_mispriced_products", "nulls"),
    ("close_quarter", "copies"),
    ("archive_settled_invoices", "copies"),
    ("delete_overdrawn_groups", "copies"),
    ("delete_overdrawn_customers", "nulls"),
    ("orders_with_lines", "copies"),
    ("lines_shipped_early", "copies"),
    ("draw_test_database", "copies"),
]
LARGE_STAGE_ROWS = 15_000


def write_skewed_database(source_dir, out_dir, skew_type):
    shutil.copytree(
        source_dir, out_dir, ignore=lambda *_: [f"{name}.parquet" for name in KEYS]
    )
    out_dir.chmod(0o700)
    for name, keys in KEYS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        hot_row = table.slice(100, 1).to_pylist()[0] | dict.fromkeys(
            keys if skew_type == "nulls" else []
        )
        duplicates = pa.Table.from_pylist([hot_row] * (len(table) // 2), table.schema)
        pq.write_table(
            pa.concat_tables([table, duplicates]), out_dir / f"{name}.parquet"
        )
    return str(out_dir)


@pytest.fixture(scope="module")
def stages(spark, databases, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("skewed")
    data_dirs = {
        k: write_skewed_database(databases["sf0.01"], tmp_dir / k, k)
        for k in ["copies", "nulls"]
    }

    def run_case(case):
        session = spark.newSession()
        for name, value in {
            **CLUSTER_LIKE_SETTINGS,
            "spark.sql.shuffle.partitions": "32",
        }.items():
            session.conf.set(name, value)
        session.sparkContext.setLocalProperty("case", str(case))
        get_all_jobs()[case[0]](session, data_dirs[case[1]]).write.format("noop").mode(
            "append"
        ).save()

    with recorded_stages(spark, tmp_dir) as recorded, ThreadPoolExecutor(6) as pool:
        list(pool.map(run_case, CASES))
    return recorded


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_no_task_reads_over_ten_percent_of_large_shuffle(stages, case):
    shuffle_reads = [
        stage.shuffled for stage in stages if stage.properties.get("case") == str(case)
    ]
    max_shares = [
        max(counts) / sum(counts)
        for counts in shuffle_reads
        if sum(counts) >= LARGE_STAGE_ROWS
    ]
    assert max_shares and max(max_shares) <= 0.1


@pytest.mark.parametrize(
    "how, null_safe",
    [("left", False), ("inner", True), ("semi", False), ("anti", False)],
)
def test_hot_key_isolation_preserves_join_results(spark, spread, how, null_safe):
    key_expr = "CASE id % 5 WHEN 0 THEN 7 WHEN 1 THEN -1 WHEN 2 THEN NULL ELSE int(id % 900) END AS key"
    left_df = spark.range(20_000).selectExpr("id", key_expr)
    right_df = spark.range(1200).selectExpr(
        "nullif(id % 600, 3) AS wide_key", "id AS value"
    )
    join_condition = expr("key <=> wide_key" if null_safe else "key = wide_key")
    joined_df = lookup(left_df, right_df, {"key": "wide_key"}, how, null_safe=null_safe)
    assert joined_df.inputFiles(), "the matches of the hot keys were not written out"
    assert_rows(joined_df, left_df.join(right_df, join_condition, how).drop("wide_key"))
