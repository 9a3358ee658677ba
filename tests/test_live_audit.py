import random

import pytest

from tablewright import LiveAudit, audit
from tablewright.model import (
    Cardinality,
    ForeignKey,
    Model,
    NotNull,
    Rule,
    Table,
    Unique,
)
from tablewright.operators.changelog import ChangeLog
from tablewright.sources.versions import DraftVersion, VersionStore
from tests.event_log import recorded_stages
from tests.support import assert_rows, make_df

MODEL = Model(
    Table(
        "parents",
        {"a": "int", "b": "string", "boss": "int"},
        [
            Unique("key", ["a", "b"]),
            NotNull("filled", "b"),
            ForeignKey("boss", "boss", "parents", "a"),
            Cardinality("few", ["a", "b"], "children", ["x", "y"], 1, 3),
        ],
    ),
    Table(
        "children",
        {"x": "bigint", "y": "string", "z": "int"},
        [ForeignKey("up", ["x", "y"], "parents", ["a", "b"]), Rule("small", "z < 5")],
    ),
)

PEOPLE = Model(
    Table("people", {"id": "bigint", "email": "string"}, [Unique("email", "email")])
)
LOG = ChangeLog(
    key="id", values=["email"], at="at", sequence="no", is_delete="email = 'gone'"
)
EDIT_SCHEMA = "id long, email string, at int, no int"


def test_incremental_report_matches_full_audit_after_each_load(spark, tmp_path):
    rng = random.Random(1)

    def generate_rows(n):
        numbers = [None, *range(12)]
        return [
            tuple(map(rng.choice, [numbers, [None, "", "b"], numbers]))
            for _ in range(n)
        ]

    def to_dataframes(rows_by_table):
        return {
            name: make_df(spark, MODEL[name].schema.toDDL(), data)
            for name, data in rows_by_table.items()
        }

    rows = {"parents": generate_rows(25), "children": generate_rows(80)}
    live_audit = LiveAudit(VersionStore(spark, str(tmp_path)), MODEL)
    live_audit.start(to_dataframes(rows))
    loads = [
        ({"parents": 9, "children": 30}, {"parents": 12}),
        ({}, {"parents": 22, "children": 50}),
    ]
    for load_no, (n_added, n_removed) in enumerate(loads, 1):
        added = {name: generate_rows(n) for name, n in n_added.items()}
        removed = {name: rows[name][:n] for name, n in n_removed.items()}
        rows = {
            name: rows[name][n_removed.get(name, 0) :] + added.get(name, [])
            for name in rows
        }
        live_audit.apply(f"day{load_no}", to_dataframes(added), to_dataframes(removed))
        report_df = live_audit.reports().where(
            f"load_no = {load_no} AND load_id = 'day{load_no}'"
        )
        assert_rows(
            report_df.drop("load_no", "load_id"), audit(MODEL, to_dataframes(rows))
        )


def test_handles_failed_replayed_and_late_arriving_loads(spark, tmp_path, monkeypatch):
    def open_audit():
        return LiveAudit(VersionStore(spark, str(tmp_path)), PEOPLE, {"people": LOG})

    first_df = make_df(
        spark,
        EDIT_SCHEMA,
        [(2, "a", 5, 1), (3, "c", 5, 2), (3, "gone", 5, 3), (4, "c", 1, 4)],
    )
    with pytest.raises(ValueError, match="not been started"):
        open_audit().apply_edits("first", "people", first_df)
    open_audit().start(
        {"people": make_df(spark, "id long, email string", [(1, "a"), (2, "b")])}
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(DraftVersion, "publish", lambda draft: 1 / 0)
        open_audit().apply_edits("first", "people", first_df)
    late_df = first_df.union(
        make_df(spark, EDIT_SCHEMA, [(2, "b", 4, 5), (3, "c", 4, 6)])
    )
    for load_id, edits_df in [
        ("first", first_df),
        ("first", first_df),
        ("late", late_df),
        ("none", first_df.limit(0)),
    ]:
        open_audit().apply_edits(load_id, "people", edits_df)
    expected = [(0, "start", 0), (1, "first", 1), (2, "late", 1), (3, "none", 1)]
    assert_rows(
        open_audit().reports().select("load_no", "load_id", "violations"), expected
    )


def test_small_load_avoids_full_scan_of_stored_state(spark, tmp_path):
    live_audit = LiveAudit(
        VersionStore(spark, str(tmp_path / "audit")), PEOPLE, {"people": LOG}
    )
    live_audit.start(
        {"people": spark.range(500_000).selectExpr("id", "string(id) AS email")}
    )
    with recorded_stages(spark, tmp_path) as stages:
        live_audit.apply_edits(
            "one", "people", make_df(spark, EDIT_SCHEMA, [(5, "6", 1, 1)])
        )
    assert_rows(live_audit.reports().select("load_no", "violations"), [(0, 0), (1, 1)])
    # The load looks up one id and two emails among a million entries in 20,000-row Parquet pages.
    assert sum(sum(stage.scanned) for stage in stages) < 3 * 2 * 20_000
    assert sum(sum(stage.shuffled) for stage in stages) < 100
