"""Streaming results must match batch results regardless of arrival order, batch size or failure."""

import os
import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tablewright import ModelError, SchemaError, Table, Unique, VersionStore
from tablewright.plans.catalog import get_group_jobs
from tablewright.plans.common import expected_sql
from tablewright.sources.versions import DraftVersion
from tablewright.streaming.changes import insert_stream
from tablewright.streaming.foreign_key import ForeignKeyMonitor
from tablewright.streaming.job import StreamJob
from tablewright.streaming.keyed_table import KeyedTable
from tablewright.streaming.source import read_stream
from tests.event_log import recorded_stages
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    make_df,
    settings,
)

STREAMED_TABLES = {
    "book_payments": ["payments"],
    "daily_invoice_audit": ["invoices"],
    "current_buyers": ["buyer_edits"],
    "reused_bank_refs": ["payments"],
    "payments_ahead_of_invoices": ["payments", "invoices"],
}
NUMBERS = Table("numbers", {"id": "bigint"})
LINKS = Table("links", {"id": "bigint", "of": "bigint", "at": "timestamp_ntz"})


@pytest.mark.parametrize("name", get_group_jobs("streams"))
def test_job_recovers_from_failures_before_and_after_publish(
    spark, databases, tmp_path, monkeypatch, name
):
    job = get_group_jobs("streams")[name]
    original_publish = DraftVersion.publish
    source_dir = Path(databases["awkward"])
    input_dir = tmp_path / "inbox"
    streamed_files = [f"{table}.parquet" for table in STREAMED_TABLES[name]]
    shutil.copytree(source_dir, input_dir, ignore=lambda *_: streamed_files)

    def write_input_batch(batch_id):
        for file in streamed_files:
            rows = pq.read_table(source_dir / file)
            indices = random.Random(1).sample(range(len(rows)), len(rows))
            (input_dir / file).mkdir(exist_ok=True)
            pq.write_table(
                rows.take(indices[batch_id::4]),
                input_dir / file / f"{batch_id}.parquet",
            )

    def fail_before_publish(draft):
        raise OSError("injected failure")

    def fail_after_publish(draft):
        original_publish(draft)
        raise OSError("injected failure")

    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        for batch_id, failure in enumerate(
            [None, fail_before_publish, fail_after_publish, None]
        ):
            write_input_batch(batch_id)
            if failure:
                with monkeypatch.context() as patch:
                    patch.setattr(DraftVersion, "publish", failure)
                    with pytest.raises(
                        StreamingQueryException, match="injected failure"
                    ):
                        job(spark, str(input_dir), f"{tmp_path}/out")
            result_df = job(spark, str(input_dir), f"{tmp_path}/out")
        assert_matches_sql(result_df.toArrow(), source_dir, expected_sql(job))
    assert VersionStore(spark, f"{tmp_path}/out").change_ids() == [
        f"batch-{n}" for n in range(4)
    ]


def run_monitor(spark, base_dir, monitor, batches):
    """Run ``monitor`` on a self-referencing table, with one micro-batch per item in ``batches``."""
    (base_dir / "inbox").mkdir()
    for n, rows in enumerate(batches):
        pq.write_table(
            make_arrow_table(LINKS.schema, rows), base_dir / f"inbox/{n}.parquet"
        )
        os.utime(base_dir / f"inbox/{n}.parquet", (n + 1e9, n + 1e9))
    stream = read_stream(spark, f"{base_dir}/inbox", LINKS, max_batch_bytes=1)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        return monitor.job(stream, "at", stream, "at").catch_up(
            VersionStore(spark, f"{base_dir}/out")
        )


def test_rows_scanned_per_batch_stay_bounded_over_fifty_batches(spark, tmp_path):
    # The last ten rows of each batch arrive one minute before their parent rows.
    rows = [(i, i + 10, datetime(2024, 1, 1, 0, i // 100)) for i in range(5000)]
    monitor = ForeignKeyMonitor("early", "id", {"of": "id"}, timedelta(minutes=1))
    with recorded_stages(spark, tmp_path) as stages:
        version = run_monitor(
            spark, tmp_path, monitor, (rows[i : i + 100] for i in range(0, 5000, 100))
        )

    outcome_counts_df = monitor.read(version).groupBy("outcome").count()
    assert_rows(outcome_counts_df, [("deferred", 490), ("missing", 10)])
    rows_scanned = [0] * 50
    for stage in stages:
        if batch_id := stage.properties.get("streaming.sql.batchId"):
            rows_scanned[int(batch_id)] += sum(stage.scanned)
    assert sum(rows_scanned[34:]) < 1.1 * sum(rows_scanned[2:18])
    assert all(len(version.folders(name)) < 12 for name in version.manifest)


def test_compaction_merges_late_parents_into_violations(spark, tmp_path):
    links = [(1, 2), (2, 3), (1, 2), (3, 1)]
    batches = [
        [(row_id, parent_id, datetime(2024, 1, 1, row_id))]
        for row_id, parent_id in links
    ]
    monitor = ForeignKeyMonitor(
        "early", "id", {"of": "id"}, timedelta(0), 0, min_fold_bytes=0
    )
    version = run_monitor(spark, tmp_path, monitor, batches)
    assert list(version.manifest) == ["early"]
    assert_rows(
        monitor.read(version).select("id", "outcome"),
        [(1, "too_late"), (2, "too_late")],
    )


def test_deduplicating_hot_key_avoids_shuffle_skew(spark, tmp_path):
    spark.range(24_000).selectExpr("if(id % 3 = 0, 0, id) AS id").write.parquet(
        f"{tmp_path}/inbox"
    )
    job = insert_stream(
        read_stream(spark, f"{tmp_path}/inbox", NUMBERS), NUMBERS, "id", {}
    )
    with recorded_stages(spark, tmp_path) as stages:
        version = job.catch_up(VersionStore(spark, f"{tmp_path}/out"))
    assert version.read("numbers").count() == 16_001
    assert max(n_rows for stage in stages for n_rows in stage.shuffled) < 5000
    assert (
        len(list(tmp_path.glob("out/_stream/state/*"))) == 1
    ), "ids are kept in several stores"


def test_keyed_table_upserts_match_dict_before_and_after_compaction(spark, tmp_path):
    rng, expected = random.Random(6), {}
    store = VersionStore(spark, str(tmp_path))
    table = KeyedTable("t", "key", fold_share=3)
    for change_id in range(5):
        changes = [
            (key, change_id, rng.random() < 0.4) for key in rng.sample(range(12), 6)
        ]
        draft = store.begin(str(change_id))
        changes_df = make_df(
            spark, "key int, value int, deleted boolean", changes
        ).coalesce(1)
        table.upsert(draft, changes_df)
        expected.update(
            {key: None if deleted else value for key, value, deleted in changes}
        )
        active_rows = [item for item in expected.items() if item[1] is not None]
        assert_rows(table.read(draft.publish()), active_rows)
    n_pending = [
        len(store.version(number).folders("t_pending")) for number in range(2, 6)
    ]
    assert max(n_pending) > 1 and min(n_pending) == 0


def test_small_upserts_do_not_rewrite_large_keyed_table(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    table = KeyedTable("t", "id")
    for change_id, n_rows in enumerate([100_000, 3, 2, 1]):
        draft = store.begin(str(change_id))
        table.upsert(draft, spark.range(n_rows).selectExpr("id", "id = 0 AS deleted"))
        draft.publish()
    assert store.version().folders("t") == store.version(1).folders("t")


def test_stream_starts_on_empty_directory_and_processes_new_files(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    store = VersionStore(spark, f"{tmp_path}/out")
    stream = read_stream(spark, f"{tmp_path}/inbox", NUMBERS, max_batch_bytes=1)
    job = StreamJob(stream, lambda batch_df, draft: draft.append("numbers", batch_df))
    assert job.catch_up(store).read("numbers").isEmpty()

    query = job.keep_running(store, every="100 milliseconds")
    try:
        spark.range(6, numPartitions=3).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(store.version().read("numbers"), spark.range(6))
    assert len(store.change_ids()) == 4
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_stream_with_missing_column_raises_schema_error(spark, tmp_path):
    spark.range(1).toDF("other").write.parquet(f"{tmp_path}/inbox")
    with pytest.raises(SchemaError):
        read_stream(spark, f"{tmp_path}/inbox", NUMBERS)


def test_insert_stream_rejects_order_dependent_unique_constraint(spark, tmp_path):
    table = Table("t", {"id": "int", "code": "int"}, [Unique("code", "code")])
    with pytest.raises(ModelError, match="watch_unique"):
        insert_stream(read_stream(spark, str(tmp_path), table), table, "id", {})
