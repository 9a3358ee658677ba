import itertools
import random
from collections import Counter

import pytest

from tablewright import ForeignKey, Unique, audit, load_tables
from tablewright.functions.columns import quoted
from tablewright.operators import candidate_keys, sizing
from tablewright.operators.candidate_keys import discover_keys
from tablewright.operators.profile import COLUMNS_PER_SCAN, profile_columns
from tablewright.operators.suggest import suggest_model
from tablewright.plans.checking.jobs import WHOLESALE_MODEL
from tablewright.plans.profiling.jobs import STAR_SCHEMA, suggest_wholesale_model
from tablewright.sources.model_file import model_from_json
from tests.event_log import recorded_stages
from tests.support import assert_rows, make_df, settings


def test_key_discovery_matches_brute_force(spark):
    rng = random.Random(8)
    rows = [
        (i // 16, i // 4 % 4, str(i % 4), rng.choice([None, 1, 2]), i)
        for i in range(64)
    ]
    expected, keys = [], []
    for width in range(1, 6):
        for subset in itertools.combinations(range(5), width):
            values = [tuple(row[i] for i in subset) for row in rows]
            counts = Counter(value for value in values if None not in value)
            violations = len(rows) - counts.total(), sum(n > 1 for n in counts.values())
            is_key = violations == (0, 0)
            is_minimal = is_key and not any(key < set(subset) for key in keys)
            keys += [set(subset)] * is_key
            expected.append(
                (",".join("abcde"[i] for i in subset), *violations, is_key, is_minimal)
            )
    df = make_df(spark, "a int, b int, c string, d int, e int", rows)
    assert_rows(discover_keys(df, df.columns), expected)


def test_key_discovery_scans_table_twice(spark, tmp_path):
    columns = [
        "id DIV 1000",
        "id % 1000",
        "id % 997",
        "least(id, 49998)",
        "greatest(id, 1)",
    ]
    spark.range(50_000).selectExpr(*columns).toDF(*"abcde").write.parquet(
        f"{tmp_path}/table"
    )
    df = spark.read.parquet(f"{tmp_path}/table")
    duplicate_df = make_df(spark, df.schema.toDDL(), [(0, 5, 5, 5, 5)])
    with recorded_stages(spark, tmp_path) as stages:
        discover_keys(df.union(duplicate_df), df.columns).collect()
    assert 2 * 50_000 <= sum(sum(stage.scanned) for stage in stages) < 3 * 50_000


def test_key_discovery_scales_task_count_with_table_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 4000)
    df = spark.range(20_000).selectExpr(
        "id DIV 2 AS a", "id % 997 AS b", "id % 1009 AS c"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        with recorded_stages(spark, tmp_path) as stages:
            candidates = discover_keys(df, df.columns).collect()
    assert {row.column_set for row in candidates if row.is_minimal} == {
        "a,b",
        "a,c",
        "b,c",
    }
    assert max(n_rows for stage in stages for n_rows in stage.shuffled) < 2 * 4000


@pytest.mark.parametrize("max_width", [1, 4])
def test_key_discovery_counts_are_exact_on_skewed_data(spark, monkeypatch, max_width):
    monkeypatch.setattr(candidate_keys, "MAX_ORDINARY_ROWS", 40)
    rng = random.Random(3)
    choices = [None, 0, 1, 2] * 6 + list(range(3, 20))
    rows = [tuple(rng.choices(choices, k=4)) for _ in range(600)] + [(0, 7, 1, 9)] * 5
    expected = []
    for width in range(1, max_width + 1):
        for subset in itertools.combinations(range(4), width):
            values = [tuple(row[i] for i in subset) for row in rows]
            counts = Counter(value for value in values if None not in value)
            violations = len(rows) - counts.total(), sum(n > 1 for n in counts.values())
            expected.append((",".join("abcd"[i] for i in subset), *violations))
    result_df = discover_keys(
        make_df(spark, "a int, b int, c int, d int", rows), list("abcd"), max_width
    )
    assert_rows(result_df.select("column_set", "n_null_rows", "n_repeated"), expected)


def test_profiles_all_columns_of_wide_table_with_special_character_names(spark):
    names = [f"c.{i} `x`" for i in range(1, COLUMNS_PER_SCAN + 2)]
    df = (
        spark.range(40)
        .selectExpr(*(f"least(id, {i})" for i in range(len(names))))
        .toDF(*names)
    )
    expected = [
        ("wide", name, 40, 0, i + 1, 40 - i, None) for i, name in enumerate(names)
    ]
    assert_rows(profile_columns({"wide": df}), expected)


def get_constraint_definitions(model, kind=object):
    return {
        (name, c.definition) for name, c in model.constraints() if isinstance(c, kind)
    }


def test_suggests_composite_keys_with_special_character_names_in_any_column_order(
    spark,
):
    columns = {
        "číslo": "id * 7",
        "order_no": "id DIV 8",
        "pos": "id % 8",
        "shelf.no": "id % 50",
        "_slot `x`": "id DIV 50",
        "tags": "map(1, id)",
    }
    df = spark.range(2000).selectExpr(*columns.values()).toDF(*columns)
    original, reordered = (
        suggest_model({"t": df.select(*map(quoted, names))})
        for names in (columns, reversed(columns))
    )
    assert_rows(original.evidence, reordered.evidence)
    assert {
        definition for _, definition in get_constraint_definitions(original.model)
    } >= {
        "UNIQUE (číslo)",
        "UNIQUE (order_no, pos)",
        "UNIQUE (`_slot ``x```, `shelf.no`)",
        "NOT NULL (číslo)",
        "NOT NULL (tags)",
    }


def test_suggest_model_respects_max_codes_and_min_rule_support(spark):
    tables = {"t": spark.range(300).selectExpr("id", "string(id % 30) AS code")}

    def suggest_code_constraints(**limits):
        constraints = suggest_model(tables, **limits).model["t"].constraints
        return {c.name for c in constraints if c.name.startswith("code")}

    assert suggest_code_constraints() == {"code_filled", "code_not_blank"}
    assert suggest_code_constraints(max_codes=30) == {"code_filled", "code_listed"}
    assert suggest_code_constraints(min_rule_support=301) == {"code_filled"}


@pytest.mark.parametrize(
    "model", [WHOLESALE_MODEL, STAR_SCHEMA], ids=["wholesale", "orders"]
)
def test_suggests_foreign_keys_despite_duplicate_rows(spark, databases, model):
    tables = load_tables(spark, databases["sf0.001"], model)
    suggestion = suggest_model({name: df.union(df) for name, df in tables.items()})
    assert get_constraint_definitions(
        suggestion.model, ForeignKey
    ) == get_constraint_definitions(model, ForeignKey)


def test_suggested_model_recovers_declared_constraints(spark, databases, tmp_path):
    evidence_df = suggest_wholesale_model(spark, databases["sf0.01"], str(tmp_path))
    suggested = model_from_json((tmp_path / "model.json").read_text())
    assert get_constraint_definitions(
        suggested, ForeignKey
    ) == get_constraint_definitions(WHOLESALE_MODEL, ForeignKey)
    assert get_constraint_definitions(suggested, Unique) >= get_constraint_definitions(
        WHOLESALE_MODEL, Unique
    )
    assert get_constraint_definitions(suggested) >= {
        ("invoices", "CHECK (`issued_on` <= `due_on`)"),
        ("invoices", "CHECK (`status` IN ('draft', 'open', 'paid', 'void'))"),
        ("invoice_lines", "CHECK (`discount` BETWEEN 0 AND 1)"),
        ("buyers", "NOT NULL (address.city)"),
    }
    assert ("invoices", "NOT NULL (note)") not in get_constraint_definitions(suggested)


@pytest.mark.parametrize("database", ["sf0.001", "awkward"])
def test_evidence_matches_audit_of_suggested_model(spark, databases, database):
    tables = load_tables(spark, databases[database], WHOLESALE_MODEL)
    suggestion = suggest_model(tables, tolerance=0.2, key_tolerance=0.2)
    audit_df = audit(suggestion.model, tables)
    assert_rows(
        suggestion.evidence.where("share_kept >= 0.8").select(*audit_df.columns),
        audit_df,
    )
    assert len({c.kind for _, c in suggestion.model.constraints()}) == 5
