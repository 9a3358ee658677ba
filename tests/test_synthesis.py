import pytest

from tablewright import Cardinality, ForeignKey, Model, Rule, Table, primary_key
from tablewright.operators.synthesis import GenerationError, Recipe, generate, summarize
from tablewright.plans.loading.jobs import invent_test_database
from tests.support import assert_rows, to_multiset, query_duckdb

MEASURES = [
    "SELECT country FROM buyers",
    "SELECT status FROM invoices",
    "SELECT issued_on FROM invoices",
    "SELECT quantity FROM invoice_lines",
    "SELECT unit_price FROM invoice_lines",
    "SELECT count(invoice_id) FROM buyers LEFT JOIN invoices USING (buyer_id) GROUP BY buyer_id",
    "SELECT count(l.invoice_id) FROM invoices i LEFT JOIN invoice_lines l USING (invoice_id)"
    " GROUP BY i.invoice_id",
]


def test_synthetic_database_preserves_constraints_and_distributions(
    spark, databases, tmp_path
):
    source_dir = databases["sf0.01"]
    joined_df = invent_test_database(spark, source_dir, str(tmp_path))
    for query in MEASURES:
        samples = [
            to_multiset(query_duckdb(path, query).drop_null())
            for path in (source_dir, tmp_path)
        ]
        cdf_diff = 0
        sizes = [sample.total() for sample in samples]
        for value in sorted(samples[0] | samples[1]):
            cdf_diff += samples[0][value] / sizes[0] - samples[1][value] / sizes[1]
            assert abs(cdf_diff) <= 0.05, query

    source_names, synthetic_names = (
        query_duckdb(path, "FROM buyers")["buyer_name"].to_pylist()
        for path in (source_dir, tmp_path)
    )
    quantiles = query_duckdb(
        tmp_path / "summary", 'SELECT unnest("values") FROM quantiles'
    )[0]
    assert len(synthetic_names) == 2 * len(source_names)
    assert set(filter(None, source_names)).isdisjoint(
        synthetic_names + quantiles.to_pylist()
    )
    assert joined_df.select("buyer_id").distinct().count() == len(synthetic_names)
    invalid_invoices_df = spark.sql(
        """
        SELECT invoice_id FROM {rows} WHERE invoice_id IS NOT NULL GROUP BY invoice_id, total
        HAVING total <> zeroifnull(sum(quantity * unit_price))
            OR count(line_no) <> zeroifnull(max(line_no))
        """,
        rows=joined_df,
    )
    assert invalid_invoices_df.isEmpty()


def teams(*rules):
    return Model(
        Table(
            "teams",
            {"id": "int", "name": "string", "low": "int", "high": "int"},
            [
                *primary_key("id", "id"),
                Cardinality("size", "id", "members", "team", 2, 3),
                *rules,
            ],
        ),
        Table("members", {"team": "int"}, [ForeignKey("team", "team", "teams", "id")]),
    )


def test_generate_is_deterministic_per_seed_and_enforces_cardinality_and_rules(
    spark, tmp_path
):
    tables = {
        "teams": spark.range(50).selectExpr(
            "int(id)", "'x' AS name", "int(id) AS low", "int(2 * id) AS high"
        ),
        "members": spark.range(200).selectExpr("int(sqrt(id)) AS team"),
    }
    model = teams(Rule("ordered", "low <= high"))
    recipes = {"teams": Recipe("name", {"high": "low"})}
    summary = summarize(model, tables, recipes)
    shuffled_summary = summarize(
        model, {name: df.repartition(3) for name, df in tables.items()}, recipes
    )
    baseline = generate(model, summary, recipes, f"{tmp_path}/a", factor=0.5, seed=1)
    assert (baseline["teams"].count(), 50 < baseline["members"].count() < 75) == (
        25,
        True,
    )
    assert_rows(
        generate(model, shuffled_summary, recipes, f"{tmp_path}/b", 0.5, seed=1)[
            "teams"
        ],
        baseline["teams"],
    )
    with pytest.raises(GenerationError, match="teams.narrow"):
        generate(
            teams(Rule("narrow", "high - low < 9")),
            summary,
            recipes,
            f"{tmp_path}/c",
            0.5,
            seed=2,
        )
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/c/teams.parquet")
    ) != to_multiset(baseline["teams"])
