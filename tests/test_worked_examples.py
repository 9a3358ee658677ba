"""Small test cases covering nulls, ties and duplicates, with hand-computed expected results."""

from pyspark.sql import functions as F

from tablewright import ForeignKey, Model, NotNull, Table, Unique, compare_audits
from tablewright.operators import checks
from tablewright.operators.dependencies import (
    discover_dependencies,
    discover_foreign_keys,
)
from tablewright.operators.profile import profile_relationships
from tablewright.operators.rekey import renumber_keys
from tablewright.plans.checking.jobs import skipped_invoice_numbers
from tablewright.plans.loading.jobs import insert_electronic_invoices
from tests import awkward
from tests.support import assert_rows, make_df

FAMILY_MODEL = Model(
    Table("parent", {"id": "bigint", "born": "int"}),
    Table(
        "child",
        {"name": "string", "of": "bigint"},
        [ForeignKey("f", "of", "parent", "id")],
    ),
)


def make_family_tables(spark):
    child_rows = [("a", 30), ("a", 30), ("b", 30), ("c", 20), ("d", None), ("e", 2)]
    return {
        "parent": make_df(
            spark, "id bigint, born int", [(30, 5), (10, 5), (20, None), (40, 1)]
        ),
        "child": make_df(spark, "name string, of bigint", child_rows),
    }


def test_renumbering_breaks_ties_by_old_key_and_nullifies_orphaned_foreign_keys(spark):
    tables, key_map_df = renumber_keys(
        FAMILY_MODEL, make_family_tables(spark), "parent", "id", "born"
    )
    assert_rows(key_map_df, [(20, 1), (40, 2), (10, 3), (30, 4)])
    assert_rows(tables["parent"], [(1, None), (2, 1), (3, 5), (4, 5)])
    assert_rows(
        tables["child"],
        [("a", 4), ("a", 4), ("b", 4), ("c", 1), ("d", None), ("e", None)],
    )


def test_relationship_profile(spark):
    profile_df = profile_relationships(FAMILY_MODEL, make_family_tables(spark))
    assert_rows(profile_df, [("child", "of", 4, 2, 0, 3, 1.0, 1, 1)])


def test_foreign_key_discovery_counts_distinct_values(spark):
    result_df = discover_foreign_keys(
        make_family_tables(spark), ["child.of", "parent.id"], min_percent=66
    )
    expected = [("child.of", "parent.id", 3, 2, True, True)]
    expected += [("parent.id", "child.of", 4, 2, False, False)]
    assert_rows(result_df, expected)


def test_cross_table_rule_ignores_null_results_and_orphans(spark):
    tables = make_family_tables(spark)
    rule = "born < 5 OR name = 'b'"
    violations_df = checks.check_cross_table_rule(
        tables["child"], tables["parent"], {"of": "id"}, rule
    )
    assert_rows(violations_df, [("a", 30, 5)] * 2)


def places(spark):
    rows = [
        (1, "y"),
        (1, "x"),
        (1, "y"),
        (1, "x"),
        (1, "z"),
        (2, "x"),
        (2, None),
        (None, "q"),
    ]
    return make_df(spark, "code int, city string", rows)


def test_functional_dependency_check_breaks_ties_by_lowest_value(spark):
    conflicts_df = checks.check_functional_dependency(places(spark), "code", "city")
    assert_rows(conflicts_df, [(1, 5, 3, "x", 3)])


def test_dependency_discovery_measures_both_directions(spark):
    expected = [("code", "city", 6, 2, 1, 3), ("city", "code", 6, 3, 1, 1)]
    assert_rows(discover_dependencies(places(spark), ["code", "city"]), expected)


def test_stored_total_check_includes_duplicates_and_skips_nulls(spark):
    parent_df = make_df(
        spark, "id int, total long", [(1, 4), (2, 2), (3, None), (4, 9), (None, 0)]
    )
    child_rows = [(1, 2), (1, 2), (2, 2), (2, 2), (2, None), (3, 1), (None, 5), (8, 1)]
    child_df = make_df(spark, "id int, amount int", child_rows)
    mismatches_df = checks.check_stored_total(
        parent_df, child_df, "id", "total", F.sum("amount")
    )
    mismatches_df = mismatches_df.select("id", "derived", "difference", "n_children")
    assert_rows(mismatches_df, [(2, 4, -2, 3), (4, 0, 9, 0)])


def test_compare_audits_classifies_violations(spark):
    constraints = [NotNull("filled", "mail"), Unique("own", "mail")]
    model = Model(Table("t", {"id": "int", "mail": "string"}, constraints))
    ddl = "id int, mail string"
    before_df = make_df(
        spark, ddl, [(1, "a"), (2, "a"), (3, None), (4, None), (5, "b")]
    )
    after_df = make_df(
        spark, ddl, [(1, "a"), (3, None), (4, "a"), (5, None), (5, None)]
    )
    diff_df = compare_audits(model, {"t": before_df}, {"t": after_df}, {"t": "id"})
    expected = [
        ("own", 1, "remaining"),
        ("own", 2, "resolved"),
        ("own", 4, "introduced"),
    ]
    expected += [
        ("filled", 3, "remaining"),
        ("filled", 4, "resolved"),
        ("filled", 5, "introduced"),
    ]
    assert_rows(diff_df.select("constraint_name", "offender_id", "effect"), expected)


def test_invoice_numbers_are_parsed_or_reported_as_unreadable(spark, tmp_path):
    large = 10**30
    numbers = [
        "A-1",
        "A-004",
        "A-4",
        "A5",
        "0",
        "2",
        f"W-{large}",
        f"W-{large + 3}",
        None,
    ]
    unparseable = ["", "none", "A-7x", "9" * 39]
    rows = [
        (1, number, *[None] * 8, awkward.TIMES[0])
        for number in numbers + unparseable * 2
    ]
    expected = [
        ("A", 2, 3, 2, "gap"),
        ("", 1, 1, 1, "gap"),
        ("W", large + 1, large + 2, 2, "gap"),
    ]
    expected += [(number, None, None, None, "unreadable") for number in unparseable]
    data_dir = awkward.write(tmp_path, {"invoices": rows})
    assert_rows(skipped_invoice_numbers(spark, str(data_dir)), expected)


def test_extreme_exponents_in_any_field_do_not_affect_other_messages(spark, tmp_path):
    # The message payloads are deliberately corrupted for the test.
    extreme_values = ["1e-999999999", "1e2147483647", "-1E+99999999999"]
    extreme_values += [f'"{number}"' for number in extreme_values]
    payloads = [
        f'{{"invoice_no": "{i}", "buyer_tax_no": {value}, "issued_on": {value}, "other": {value}, '
        f'"lines": [{{"sku": "s", "quantity": {quantity}, "unit_price": {value}}}]}}'
        for i, value in enumerate(extreme_values)
        for quantity in (1, value)
    ]
    messages = [(i, awkward.TIMES[0], payload) for i, payload in enumerate(payloads)]
    tables = {"invoice_messages": messages, "products": [(1, "s", *[None] * 7)]}
    outcomes_df = insert_electronic_invoices(
        spark, str(awkward.write(tmp_path, tables))
    )
    expected = enumerate(["accepted", "malformed"] * len(extreme_values))
    assert_rows(outcomes_df.select("message_id", "outcome"), expected)
