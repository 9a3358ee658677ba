import pytest

from tablewright import (
    ForeignKey,
    Model,
    NotNull,
    Rule,
    Table,
    audit,
    insert_rows,
    load_tables,
    populate,
    primary_key,
    update_rows,
    upsert_rows,
)
from tablewright.plans.loading.jobs import INITIAL_LOAD_MODEL
from tests.support import assert_rows, make_df

ITEM_SCHEMA = "id int, owner int, n int"
ITEMS = Table(
    "items", {"id": "int", "owner": "int", "n": "int"}, primary_key("id", "id")
)


def test_insert_reports_all_constraint_violations_without_duplicating_rows(spark):
    model = Model(
        Table("owners", {"id": "int"}),
        ITEMS.constrained(
            Rule("positive", "n > 0"),
            NotNull("owner", "owner"),
            ForeignKey("owner", "owner", "owners", "id"),
        ),
    )
    tables = {
        "owners": make_df(spark, "id int", [(1,), (1,)]),
        "items": make_df(spark, ITEM_SCHEMA, [(1, 9, -1)]),
    }
    rejected = [
        (1, 1, 1, "id_unique"),
        (3, 1, 1, "id_unique"),
        (3, 9, 0, "id_unique,owner:foreign_key,positive"),
        (None, None, 1, "id_filled,owner:not_null"),
        (None, 1, 1, "id_filled"),
    ]
    batch_df = make_df(
        spark, ITEM_SCHEMA, [(2, 1, None), *(row[:3] for row in rejected)]
    )
    result = insert_rows(model, tables, "items", batch_df)
    assert_rows(result.rejected, rejected)
    assert_rows(result.table, [(1, 9, -1), (2, 1, None)])


def test_insert_rejection_cascades_to_descendants_in_batch(spark):
    self_fk = ForeignKey("owner", "owner", "items", "id")
    model = Model(ITEMS.constrained(Rule("positive", "n > 0"), self_fk))
    accepted = [(2, 1, 1), (3, 2, 1), (4, 5, 1), (5, 4, 1)]
    rejected = [
        (1, None, 1, "id_unique"),
        (10, 1, 0, "positive"),
        (11, 10, 0, "owner,positive"),
        *((i + 1, i, 1, "owner") for i in range(11, 20)),
        (30, 99, 1, "owner"),
        (31, 30, 1, "owner"),
    ]
    batch_df = make_df(spark, ITEM_SCHEMA, accepted + [row[:3] for row in rejected])
    result = insert_rows(
        model, {"items": make_df(spark, ITEM_SCHEMA, [(1, None, 1)])}, "items", batch_df
    )
    assert_rows(result.accepted, accepted)
    assert_rows(result.rejected, rejected)


def test_populated_database_passes_audit_without_data_loss(spark, databases, tmp_path):
    sources = load_tables(spark, databases["awkward"], INITIAL_LOAD_MODEL)
    results = populate(INITIAL_LOAD_MODEL, sources, str(tmp_path))
    loaded = load_tables(spark, str(tmp_path), INITIAL_LOAD_MODEL)
    assert audit(INITIAL_LOAD_MODEL, loaded).where("violations > 0").isEmpty()
    for name, result in results.items():
        rejected_df = result.rejected.drop("outcome", "broken")
        assert_rows(loaded[name].unionByName(rejected_df), sources[name].distinct())


def test_update_uses_original_values_and_skips_rows_with_null_predicate(spark):
    df = make_df(spark, "a int, b int", [(2, 1), (1, 2), (None, 1)])
    updated_df = update_rows(df, "a > b", {"a": "b", "b": "a + 0L"}, flag="changed")
    assert updated_df.dtypes[:2] == df.dtypes
    assert_rows(updated_df, [(1, 2, True), (1, 2, False), (None, 1, False)])


def test_struct_fields_can_be_swapped(spark):
    df = make_df(
        spark,
        "s struct<a: int, b: int, c: int>",
        [({"a": 1, "b": 2, "c": 3},), (None,)],
    )
    swapped_df = update_rows(df, "true", {"s.a": "s.b", "s.b": "s.a"})
    assert_rows(swapped_df, [((2, 1, 3),), (None,)])


def test_update_of_unknown_column_raises(spark):
    with pytest.raises(ValueError, match="absent"):
        update_rows(spark.range(1), "true", {"absent": "1"})


@pytest.mark.parametrize("highest, new_ids", [(7, [8, 9]), (2**63 - 2, [2, 3])])
def test_upsert_assigns_unused_ids_and_is_idempotent(spark, highest, new_ids):
    target_df = make_df(
        spark, "id bigint, code string, n int", [(1, "a", None), (highest, "b", 5)]
    )
    changes_df = make_df(
        spark, "code string, n int", [("a", 1), ("b", None), ("c", 3), ("d", None)]
    )
    upserted_df = upsert_rows(target_df, changes_df, "code", "n", "id")
    assert_rows(
        upserted_df,
        [
            (1, "a", 1, "updated"),
            (highest, "b", 5, "unchanged"),
            (new_ids[0], "c", 3, "inserted"),
            (new_ids[1], "d", None, "inserted"),
        ],
    )
    rerun_df = upsert_rows(upserted_df.drop("action"), changes_df, "code", "n", "id")
    assert_rows(rerun_df, upserted_df.selectExpr("id", "code", "n", "'unchanged'"))
