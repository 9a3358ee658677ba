import pytest

from tablewright import ForeignKey, Model, ModelError, Table, adopt_orphans, audit
from tests.event_log import recorded_stages
from tests.support import assert_rows, make_df

MODEL = Model(
    Table("land", {"code": "string", "name": "string"}),
    Table(
        "town",
        {"land": "string", "no": "int", "twin": "int"},
        [
            ForeignKey("land", "land", "land", "code"),
            ForeignKey("twin", ["land", "twin"], "town", ["land", "no"]),
        ],
    ),
    Table(
        "shop",
        {"land": "string", "town": "int"},
        [ForeignKey("town", ["land", "town"], "town", ["land", "no"])],
    ),
)


def test_placeholder_parents_are_added_transitively_and_idempotently(spark):
    shops = [("a", 1), ("a", 2), ("b", 1), ("b", 1), ("c", None), (None, 9)]
    tables = {
        "land": make_df(spark, "code string, name string", [("a", "A")] * 2),
        "town": make_df(spark, "land string, no int, twin int", [("a", 1, 2)]),
        "shop": make_df(spark, "land string, town int", shops),
    }
    repair = adopt_orphans(
        MODEL, tables, {"land": {"name": "concat('unknown ', code)"}}
    )
    assert_rows(repair.added["town"], [("a", 2, 2), ("b", 1, 2)])
    assert_rows(repair.tables["town"], [("a", 1, 2), ("a", 2, None), ("b", 1, None)])
    assert_rows(repair.tables["land"], [("a", "A"), ("a", "A"), ("b", "unknown b")])
    assert repair.tables["shop"] is tables["shop"]
    assert audit(MODEL, repair.tables).where("violations > 0").isEmpty()
    assert all(
        added_df.isEmpty()
        for added_df in adopt_orphans(MODEL, repair.tables).added.values()
    )


def test_hot_orphan_key_is_shuffled_as_one_row_per_task(spark, spread, tmp_path):
    child_table = Table(
        "child", {"id": "bigint"}, [ForeignKey("f", "id", "parent", "id")]
    )
    child_df = spark.range(90_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, -1, id % 50) AS id"
    )
    with recorded_stages(spark, tmp_path) as stages:
        tables = {"parent": spark.range(50), "child": child_df}
        repair = adopt_orphans(
            Model(Table("parent", {"id": "bigint"}), child_table), tables
        )
    assert_rows(repair.added["parent"], [(-1, 30_000)])
    assert max(n_rows for stage in stages for n_rows in stage.shuffled) < 100


def test_references_to_different_keys_of_same_table_are_rejected(spark):
    foreign_keys = [
        ForeignKey("by_a", "a", "t", "a"),
        ForeignKey("by_b", "a", "t", "b"),
    ]
    with pytest.raises(ModelError, match="one key"):
        model = Model(Table("t", {"a": "int", "b": "int"}, foreign_keys))
        adopt_orphans(model, {"t": make_df(spark, "a int, b int")})
