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
)
from tablewright.model import index_by_label
from tablewright.plans.checking.jobs import WHOLESALE_MODEL
from tablewright.sources.model_file import model_from_json, model_to_json

PLAIN_TABLE = Table("plain", {"id": "int", "other_id": "int"})


def make_child_table(name, parent, on_delete="restrict"):
    return Table(
        name,
        PLAIN_TABLE.columns,
        [ForeignKey("link", "other_id", parent, "id", on_delete)],
    )


@pytest.mark.parametrize(
    "declare, complaint",
    [
        (lambda: NotNull("a,b", "id"), "letters, digits"),
        (lambda: Table("../up", {}), "letters, digits"),
        (lambda: Unique("key", []), "non-empty"),
        (lambda: ForeignKey("key", ["a", "b"], "parent", "a"), "equally long"),
        (lambda: ForeignKey("key", "a", "parent", "a", "ignore"), "on_delete"),
        (lambda: Cardinality("size", "a", "child", "a", 2, 1), "below"),
        (
            lambda: PLAIN_TABLE.constrained(NotNull("filled", "absent")),
            "no column absent",
        ),
        (
            lambda: PLAIN_TABLE.constrained(Rule("r", "true"), Rule("r", "false")),
            "more than once",
        ),
        (lambda: Model(PLAIN_TABLE, PLAIN_TABLE), "more than once"),
        (lambda: Model(make_child_table("a", "absent")), "no table absent"),
        (
            lambda: Model(
                make_child_table("a", "b", "cascade"),
                make_child_table("b", "a", "cascade"),
            ),
            "cycle",
        ),
    ],
)
def test_invalid_declarations_are_rejected(declare, complaint):
    with pytest.raises(ModelError, match=complaint):
        declare()


def test_generations_order_parents_first_and_allow_self_references():
    model = Model(
        make_child_table("c", "b"),
        make_child_table("b", "a"),
        make_child_table("a", "a", "cascade"),
        PLAIN_TABLE,
    )
    names = [{table.name for table in generation} for generation in model.generations()]
    assert names == [{"a", "plain"}, {"b"}, {"c"}]


def test_restrict_cycle_can_be_declared_but_not_topologically_sorted():
    model = Model(make_child_table("a", "b"), make_child_table("b", "a"))
    with pytest.raises(ModelError, match="cycle"):
        model.parents_first()


def test_constraint_types_with_same_name_get_distinct_labels():
    constraints = [NotNull("id", "id"), Unique("id", "id"), Rule("positive", "id > 0")]
    assert list(index_by_label(constraints)) == ["id:not_null", "id:unique", "positive"]


def test_model_round_trips_through_json():
    assert model_from_json(model_to_json(WHOLESALE_MODEL)) == WHOLESALE_MODEL


@pytest.mark.parametrize(
    "constraint", ['{"kind": "index"}', '{"kind": "rule", "nam": "r"}', "{}"]
)
def test_model_json_with_invalid_constraint_is_rejected(constraint):
    with pytest.raises(ModelError):
        model_from_json(f'{{"t": {{"columns": {{}}, "constraints": [{constraint}]}}}}')
