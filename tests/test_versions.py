import pytest
from pyspark.sql.functions import count

from tablewright import (
    Delete,
    ForeignKey,
    Insert,
    Model,
    Table,
    Update,
    VersionStore,
    primary_key,
    run_script,
)
from tablewright.operators.stored_view import MaterializedView
from tests.support import assert_rows, make_df

MODEL = Model(
    Table("parent", {"id": "int", "n": "int"}, primary_key("id", "id")),
    Table(
        "child", {"id": "int"}, [ForeignKey("parent", "id", "parent", "id", "cascade")]
    ),
)


@pytest.fixture
def store(spark, tmp_path):
    return VersionStore(spark, str(tmp_path))


def test_change_is_invisible_until_published_and_old_versions_are_retained(
    spark, store
):
    for change_id, df in [("first", spark.range(2)), ("second", spark.range(2, 3))]:
        draft = store.begin(change_id)
        draft.append("t", df)
        assert change_id not in store.change_ids()
        draft.publish()
    assert store.begin("first") is None
    assert "t" not in store.version(0)
    assert_rows(store.version(1).read("t"), [(0,), (1,)])
    assert_rows(store.version().read("t"), [(0,), (1,), (2,)])


def test_publish_rejects_stale_draft(store):
    stale_draft = store.begin("slow")
    concurrent_draft = store.begin("fast")
    concurrent_draft.publish()
    with pytest.raises(RuntimeError, match="changed since"):
        stale_draft.publish()


def test_retry_does_not_reuse_output_of_failed_write(spark, store):
    failing_df = spark.range(4).selectExpr("if(id = 3, raise_error('lost'), id) AS id")
    with pytest.raises(Exception, match="lost"):
        store.begin("change").replace("t", failing_df)
    draft = store.begin("change")
    draft.replace("t", spark.range(4))
    assert draft.publish().read("t").count() == 4


@pytest.mark.parametrize("stop_after", ["parent", "child"])
def test_script_resumes_after_interruption_and_is_idempotent(
    spark, store, tmp_path, stop_after
):
    tables = {
        "parent": make_df(spark, "id int, n int", [(1, 0), (2, 9)]),
        "child": make_df(spark, "id int", [(1,), (2,), (3,)]),
    }
    script = [
        Insert("parent", make_df(spark, "id int, n int", [(3, 5), (1, 7)])),
        Insert("parent", make_df(spark, "id int, n int", [(3, 8)])),
        Update("parent", "true", {"n": "n + 1"}),
        Delete("parent", "n = 10"),
    ]

    def interrupt_after_save(table_name):
        if table_name == stop_after:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        run_script(MODEL, tables, script, store, "s", on_saved=interrupt_after_save)
    assert store.version().tables() == {}

    for _ in range(2):
        version = run_script(MODEL, tables, script, store, "s")
        assert_rows(version.read("parent"), [(1, 1), (3, 6)])
        assert_rows(version.read("child"), [(1,), (3,)])
    assert_rows(
        version.read("parent_rejected"), [(1, 7, "id_unique"), (3, 8, "id_unique")]
    )
    assert len(list(tmp_path.glob("parent/*/*"))) == 1

    next_version = run_script(
        MODEL, tables, [Update("parent", "id = 3", {"n": "n * 2"})], store, "later"
    )
    assert_rows(next_version.read("parent"), [(1, 1), (3, 12)])
    assert next_version.folders("child") == version.folders("child")


def test_materialized_view_refresh_rewrites_only_affected_partitions(spark, store):
    view = MaterializedView(
        store, "visitors", "at", "month", {"n": count("who")}, distinct="who"
    )
    ddl = "at int, month int, who string"
    view.refresh(make_df(spark, ddl, [(9, 1, "a"), (9, 2, "a"), (9, None, "a")]))
    unaffected_files = [path for path in view.read().inputFiles() if "=1/" in path]

    late_df = make_df(
        spark, ddl, [(10, 2, "a"), (10, 2, "b"), (11, None, "b"), (10, 3, None)]
    )
    for batch_df in [late_df, late_df, late_df.limit(0)]:
        view.refresh(batch_df)
    assert_rows(view.read(), [(1, 1), (2, 2), (None, 2), (3, 0)])
    assert unaffected_files and set(unaffected_files) <= set(view.read().inputFiles())
    assert len(store.change_ids()) == 2


def test_failed_publish_can_be_retried_after_another_change_takes_its_version_number(
    spark, store, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr("tablewright.sources.versions.json.dumps", None)
        store.begin("stopped").publish()
    store.begin("other").publish()
    assert VersionStore(spark, store.root).begin("stopped").publish().number == 2
    assert store.change_ids() == ["other", "stopped"]
