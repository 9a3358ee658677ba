import pytest

from tablewright import (
    ForeignKey,
    Model,
    RestrictedDelete,
    Table,
    archive_rows,
    delete_rows,
)
from tests.support import assert_rows, make_df

KEY = ["a", "b"]
PARENTS = [(1, 1, -1), (2, 2, -1), (2, 2, 1), (3, 3, None), (4, None, -1)]
CHILDREN = [(1, 1, 1), (2, 2, 2), (3, 3, 3), (4, 4, None), (5, 9, 9)]


def model(on_delete):
    return Model(
        Table("parent", {"a": "int", "b": "int", "n": "int"}),
        Table(
            "child",
            {"id": "int", "a": "int", "b": "int"},
            [ForeignKey("to_parent", KEY, "parent", KEY, on_delete)],
        ),
    )


@pytest.fixture
def tables(spark):
    return {
        "parent": make_df(spark, "a int, b int, n int", PARENTS),
        "child": make_df(spark, "id int, a int, b int", CHILDREN),
    }


def test_cascade_deletes_children_only_when_last_matching_parent_is_deleted(tables):
    deletion = delete_rows(model("cascade"), tables, "parent", "n < 0")
    assert_rows(deletion.tables["parent"], PARENTS[2:4])
    assert_rows(deletion.tables["child"], CHILDREN[1:])
    assert_rows(deletion.removed["child"], [(1, 1, 1, 1)])


def test_set_null_clears_all_foreign_key_columns(tables):
    deletion = delete_rows(model("set_null"), tables, "parent", "n < 0")
    assert_rows(deletion.tables["child"], [(1, None, None), *CHILDREN[1:]])


def test_restrict_error_reports_foreign_key_and_blocking_row_count(tables):
    with pytest.raises(RestrictedDelete, match="child.to_parent") as exc_info:
        delete_rows(model("restrict"), tables, "parent", "n < 0")
    assert exc_info.value.blocking == {"child.to_parent": 1}


def test_existing_orphans_do_not_block_delete(tables):
    deletion = delete_rows(model("restrict"), tables, "parent", "n < 0 AND a > 1")
    assert deletion.tables["child"] is tables["child"]


def test_cascade_deleted_row_does_not_trigger_restrict(spark):
    foreign_keys = [
        ForeignKey("sender", "sender", "people", "id", "cascade"),
        ForeignKey("receiver", "receiver", "people", "id", "restrict"),
    ]
    notes = Table("notes", {"sender": "int", "receiver": "int"}, foreign_keys)
    notes_model = Model(Table("people", {"id": "bigint"}), notes)
    tables = {
        "people": spark.range(3),
        "notes": make_df(spark, "sender int, receiver int", [(1, 1), (2, 0)]),
    }
    assert_rows(
        delete_rows(notes_model, tables, "people", "id = 1").tables["notes"], [(2, 0)]
    )


def test_cascade_propagates_through_self_referencing_composite_key(spark):
    foreign_keys = [
        ForeignKey("office", "office", "offices", "id", "cascade"),
        ForeignKey("boss", ["firm", "boss"], "staff", ["firm", "id"], "cascade"),
    ]
    columns = {"firm": "string", "id": "bigint", "boss": "int", "office": "int"}
    staff_model = Model(
        Table("offices", {"id": "bigint"}), Table("staff", columns, foreign_keys)
    )
    deleted = [("x", 1, 3, 0), ("x", 2, 1, 1), ("x", 3, 2, 1), ("x", None, 3, 1)]
    remaining = [("y", 2, 1, 1), (None, 4, 1, 1), ("x", 5, 5, None)]
    staff = make_df(
        spark, "firm string, id bigint, boss int, office int", deleted + remaining
    )
    tables = {"offices": spark.range(2), "staff": staff}
    deletion = delete_rows(staff_model, tables, "offices", "id = 0")
    assert_rows(deletion.tables["staff"], remaining)
    assert_rows(
        deletion.removed["staff"],
        [(*row, depth) for depth, row in enumerate(deleted, 1)],
    )


def test_archive_partitions_children_by_parent_period(tables, tmp_path):
    period_expr = "if(a = b, 'p' || a, NULL)"
    result = archive_rows(
        model("cascade"), tables, "parent", period_expr, str(tmp_path)
    )
    live, archived = result["child"]
    assert_rows(live, CHILDREN[3:])
    assert_rows(archived, [(*row, f"p{row[1]}") for row in CHILDREN[:3]])
    assert (tmp_path / "archive" / "child.parquet" / "period=p2").is_dir()
