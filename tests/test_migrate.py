from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from tablewright import (
    ForeignKey,
    Model,
    ModelError,
    NotNull,
    Rule,
    Table,
    VersionStore,
)
from tablewright.operators.migrate import (
    Flatten,
    MigrationError,
    Rename,
    Require,
    Retype,
    SplitList,
    migrate,
    load_stored_model,
)
from tests.support import assert_rows, make_df

COLUMNS = {
    "id": "int",
    "fee": "decimal(5,2)",
    "home": "struct<city: string>",
    "tags": "array<string>",
}
RULES = [
    Rule("named", "home.city <> 'id' AND `id` > 0"),
    NotNull("placed", "home.city"),
]
MODEL = Model(
    Table("club", COLUMNS, RULES),
    Table("member", {"id": "int"}, [ForeignKey("club", "id", "club", "id")]),
)
CHANGES = [
    Rename("id", to="club_id"),
    Retype("fee", "int", to="cents", value="fee * 100"),
    Require("cents", default="0"),
    Flatten("home"),
    SplitList("tags", "tag", key="club_id", position="no", element="tag"),
]


@pytest.fixture
def tables(spark):
    rows = [
        (1, Decimal("1.25"), {"city": ""}, ["a", None, "a", ""]),
        (2, None, None, None),
    ]
    ddl = ", ".join(map(" ".join, COLUMNS.items()))
    return {
        "club": make_df(spark, ddl, rows),
        "member": make_df(spark, "id int", [(1,), (9,)]),
    }


@pytest.fixture
def store(spark, tmp_path):
    return VersionStore(spark, str(tmp_path))


def test_migrates_rows_and_constraints_idempotently(tables, store):
    migrated = migrate(MODEL, tables, "club", CHANGES, store, "second")
    assert_rows(migrated.tables["club"], [(1, 125, ""), (2, 0, None)])
    assert_rows(migrated.tables["tag"], [(1, 1, "a"), (1, 3, "a"), (1, 4, "")])
    assert {
        (name, constraint.definition)
        for name, constraint in migrated.model.constraints()
    } == {
        ("club", "CHECK (`city` <> 'id' AND `club_id` > 0)"),
        ("club", "NOT NULL (city)"),
        ("club", "NOT NULL (cents)"),
        ("member", "FOREIGN KEY (id) REFERENCES club (club_id)"),
        ("tag", "NOT NULL (club_id, no)"),
        ("tag", "UNIQUE (club_id, no)"),
        ("tag", "FOREIGN KEY (club_id) REFERENCES club (club_id)"),
    }
    assert load_stored_model(store.version(), "club") == migrated.model
    assert (
        migrate(migrated.model, migrated.tables, "club", CHANGES, store, "again")
        == migrated
    )
    assert (
        migrate(MODEL, tables, "club", CHANGES, store, "second").model == migrated.model
    )
    assert store.change_ids() == ["second"]


@pytest.mark.parametrize(
    "change, error, message",
    [
        (Retype("fee", "int"), Exception, "does not fit int: 1.25"),
        (Require("fee"), MigrationError, r"club.fee_filled \(1 times\)"),
        (Rename("fee", to="id"), ModelError, "already has"),
        (Rename("typo", to="other"), ModelError, "no column"),
        (Retype("id", "array<int>", value="array(id)"), AnalysisException, "id > 0"),
    ],
)
def test_invalid_migration_publishes_nothing(tables, store, change, error, message):
    split = SplitList("tags", "tag", key="id", position="no", element="tag")
    with pytest.raises(error, match=message):
        migrate(MODEL, tables, "club", [split, change], store, "bad")
    assert store.change_ids() == []
