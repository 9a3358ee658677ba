from decimal import Decimal

import pytest

from tablewright import (
    Cardinality,
    ForeignKey,
    Model,
    ModelError,
    NotNull,
    Rule,
    Table,
    Unique,
    audit,
    check_cardinality,
    check_foreign_key,
    check_not_null,
    check_rule,
    check_unique,
    save_audit,
)
from tablewright.operators.checks import check_sequence
from tests.support import assert_rows, make_df

KEY = ["a", "b"]
MODEL = Model(
    Table(
        "parent",
        {"a": "int", "b": "int", "amount": "decimal(10,2)"},
        [
            NotNull("key", KEY),
            Unique("key", KEY),
            Rule("amount", "amount >= 0"),
            Cardinality("children", KEY, "child", KEY, 1, 2),
        ],
    ),
    Table(
        "child",
        {"id": "int", "a": "bigint", "b": "int"},
        [ForeignKey("parent", KEY, "parent", KEY)],
    ),
)
PARENTS = [
    (1, None, None),
    (1, None, None),
    (1, 1, Decimal(-1)),
    (2, 2, None),
    (2, 2, Decimal(0)),
]
CHILDREN = [
    (1, 9, None),
    (2, 1, None),
    (3, 1, 2),
    (3, 1, 2),
    (4, 1, 1),
    *[(5, 2, 2)] * 3,
]
REPORT = [
    ("parent", "key", "not_null", 2),
    ("parent", "key", "unique", 1),
    ("parent", "amount", "rule", 1),
    ("parent", "children", "cardinality", 4),
    ("child", "parent", "foreign_key", 2),
]


@pytest.fixture
def tables(spark):
    return {
        "parent": make_df(spark, "a int, b int, amount decimal(10,2)", PARENTS),
        "child": make_df(spark, "id int, a bigint, b int", CHILDREN),
    }


def test_null_in_key_violates_not_null_but_not_unique(tables):
    assert_rows(check_not_null(tables["parent"], KEY), PARENTS[:2])
    assert_rows(check_unique(tables["parent"], KEY), [(2, 2, 2)])


def test_rule_passes_when_predicate_is_null(tables):
    assert_rows(check_rule(tables["parent"], "amount >= 0"), [PARENTS[2]])


def test_composite_foreign_key_requires_full_match_unless_any_column_is_null(tables):
    assert_rows(
        check_foreign_key(tables["child"], tables["parent"], KEY), [(3, 1, 2)] * 2
    )


def test_cardinality_checks_every_parent_row_and_null_keys_have_no_children(tables):
    violations = check_cardinality(tables["parent"], tables["child"], KEY, 1, 2)
    assert_rows(violations, [(1, None, 0)] * 2 + [(2, 2, 3)] * 2)


def test_self_referencing_foreign_key_on_struct_field(spark):
    df = make_df(
        spark,
        "id int, boss struct<id: int>",
        [(1, None), (2, {"id": 1}), (3, {"id": 9})],
    )
    assert_rows(check_foreign_key(df, df, {"boss.id": "id"}), [(3, (9,))])


def test_audit_counts_match_individual_checks(tables):
    assert_rows(audit(MODEL, tables), REPORT)


def test_audit_of_empty_tables_lists_every_constraint(tables):
    empty_tables = {name: df.limit(0) for name, df in tables.items()}
    assert_rows(audit(MODEL, empty_tables), [(*row[:3], 0) for row in REPORT])


def test_audit_rejects_model_without_constraints(tables):
    with pytest.raises(ModelError, match="no constraint"):
        audit(Model(Table("parent", {"a": "int"})), tables)


def test_save_audit_writes_report_and_violations(spark, tables, tmp_path):
    save_audit(MODEL, tables, str(tmp_path))

    def read_output(name):
        return spark.read.parquet(f"{tmp_path}/{name}.parquet")

    assert_rows(read_output("report"), REPORT)
    assert_rows(read_output("rows/child"), [(3, 1, 2, "foreign_key", "parent")] * 2)
    assert_rows(
        read_output("rows/parent"),
        [(*PARENTS[0], "not_null", "key")] * 2 + [(*PARENTS[2], "rule", "amount")],
    )
    assert_rows(read_output("keys/parent/unique/key"), [(2, 2, 2, "unique", "key")])


def test_detects_sequence_gaps_per_series(spark, spread):
    rows = [("a", n) for n in [1, 2, 2, 5, 7, None]] + [("b", 3), ("b", 4), (None, 9)]
    gaps = check_sequence(
        make_df(spark, "series string, n bigint", rows), "series", "n"
    )
    assert_rows(gaps, [("a", 3, 4, 2), ("a", 6, 6, 1)])
