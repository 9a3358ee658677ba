import json
from datetime import UTC, date, datetime
from decimal import Decimal

import duckdb

from tablewright import ForeignKey, Model, Rule, Table, primary_key
from tablewright.operators.nesting import as_json, nest_children
from tablewright.plans.common import expected_sql
from tablewright.plans.exporting import jobs
from tablewright.sources.sql_dump import RUN_ORDER_FILE, dump_database
from tests.event_log import recorded_stages
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    query_duckdb,
    settings,
)


def script_files(dump_dir):
    patterns = (dump_dir / RUN_ORDER_FILE).read_text().split()
    return [
        path.read_bytes().decode()
        for pattern in patterns
        for path in dump_dir.glob(pattern)
    ]


def test_sql_dump_round_trips_through_duckdb(spark, databases, tmp_path):
    statements = jobs.dump_wholesale(
        spark, databases["awkward"], str(tmp_path)
    ).collect()
    ddl, *inserts, _ = script_files(tmp_path)
    assert sum(map(len, inserts)) == sum(len(row.statement) + 1 for row in statements)
    with duckdb.connect() as conn:
        conn.execute("".join([ddl, *inserts]))
        for query in (f"FROM {table.name}" for table in jobs.DUMPED_MODEL):
            original = query_duckdb(databases["awkward"], query)
            assert_rows(conn.sql(query).to_arrow_table(), original)


def test_sql_dump_is_independent_of_session_time_zone(spark, tmp_path):
    columns = {
        "id": ("int", -1),
        "price": ("decimal(4,2)", Decimal("0.5")),
        "day": ("date", date(987, 3, 9)),
        "at": ("timestamp_ntz", datetime(2024, 3, 10, 2, 30)),
        "instant": ("timestamp", datetime(2024, 3, 10, 7, 0, 0, 120, UTC)),
        "home": ("struct<a: string, b: boolean>", {"a": None, "b": True}),
        "notes": ("array<string>", ["it's \\\n", "", "NULL", None]),
        "nothing": ("array<int>", []),
    }
    constraints = [
        ForeignKey("own", "id", "t", "id", "set_null"),
        Rule("r", "price > 0"),
    ]
    types = {name: sql_type for name, (sql_type, _) in columns.items()}
    table = Table("t", types, [*constraints, *primary_key("id", "id")])
    df = make_df(
        spark, table.schema.toDDL(), [tuple(value for _, value in columns.values())]
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        dump_database(Model(table), {"t": df}, str(tmp_path))
    _, insert_sql, alter_sql = script_files(tmp_path)
    assert insert_sql == (
        "INSERT INTO t VALUES (-1, 0.50, DATE '0987-03-09', "
        "TIMESTAMP '2024-03-10 02:30:00.000000', "
        "TIMESTAMP WITH TIME ZONE '2024-03-10 07:00:00.000120+00:00', ROW(NULL, TRUE), "
        "ARRAY['it''s \\\n', '', 'NULL', NULL], ARRAY[]);\n"
    )
    assert alter_sql.replace("ALTER TABLE t ADD CONSTRAINT ", "").splitlines() == [
        '"t_id_filled_not_null" CHECK ("id" IS NOT NULL);',
        '"t_r_rule" CHECK (price > 0);',
        '"t_id_unique_unique" UNIQUE ("id");',
        '"t_own_foreign_key" FOREIGN KEY ("id") REFERENCES t ("id") ON DELETE SET NULL;',
    ]


def test_json_escapes_only_required_characters(spark):
    df = make_df(
        spark,
        "a string, b decimal(3,2), c int",
        [('"\\/\b\n\x0b\x1f\x7f é😀', 0, None)],
    )
    expected = '{"a":"\\"\\\\/\\b\\n\\u000B\\u001F\x7f é😀","b":0.00,"c":null}'
    assert df.select(as_json("a", "b", "c")).first()[0] == expected


def test_every_invoice_line_is_exported_once_or_quarantined(spark, databases, tmp_path):
    documents_df = jobs.export_invoice_documents(
        spark, databases["awkward"], str(tmp_path)
    )
    jsonl = b"".join(
        path.read_bytes() for path in tmp_path.glob("invoices.jsonl/part-*")
    )
    assert_rows(
        documents_df.select("body"), [(line.decode(),) for line in jsonl.splitlines()]
    )
    n_nested = sum(len(json.loads(line)["lines"]) for line in jsonl.splitlines())
    orphans, source_lines = (
        query_duckdb(data_dir, "FROM invoice_lines")
        for data_dir in [tmp_path / "unattached", databases["awkward"]]
    )
    assert n_nested + len(orphans) == len(source_lines) > n_nested


def test_each_fact_matches_one_row_of_each_dimension(spark, databases, tmp_path):
    n_facts = jobs.load_invoice_warehouse(
        spark, databases["awkward"], str(tmp_path)
    ).count()
    counts_query = """
        SELECT count(*),
               count_if(recorded_at < valid_from OR recorded_at >= valid_to)::INT,
               (SELECT count(*) - count(DISTINCT buyer_key) FROM dim_buyers),
               (SELECT count(*) FROM dim_buyers WHERE buyer_id IS NULL),
               (SELECT count(*) FROM dim_depots WHERE depot_code IS NULL)
        FROM fact_invoices JOIN dim_buyers USING (buyer_key) JOIN dim_depots USING (depot_key)
    """
    assert_rows(query_duckdb(tmp_path, counts_query), [(n_facts, 0, 0, 1, 1)])


def test_orphans_are_filtered_before_collect_list(spark, spread):
    child_df = spark.range(3000).selectExpr("if(id % 3 = 0, -1, id % 50) AS key", "id")
    nested_df = nest_children(
        spark.range(50).toDF("key"), child_df, "key", "children", "id"
    )
    assert sum(len(row.children) for row in nested_df.collect()) == 2000
    plan = nested_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("collect_list") < plan.index("LeftSemi")


def test_export_shuffles_lines_once_and_writes_documents_once(
    spark, databases, outgrown, tmp_path
):
    data_dir = databases["sf0.01"]
    with recorded_stages(spark, tmp_path) as stages:
        documents = jobs.export_invoice_documents(
            spark, data_dir, f"{tmp_path}/out"
        ).toArrow()
    assert_matches_sql(documents, data_dir, expected_sql(jobs.export_invoice_documents))
    n_lines = len(query_duckdb(data_dir, "FROM invoice_lines"))
    assert sum(sum(stage.shuffled) > 0.9 * n_lines for stage in stages) == 1
    assert sum(sum(stage.saved) for stage in stages) < 1.5 * len(documents)
    for name in ["invoice_lines", "payments"]:
        orphans = query_duckdb(
            data_dir, f"FROM {name} ANTI JOIN invoices USING (invoice_id)"
        )
        assert_rows(query_duckdb(tmp_path / "out/unattached", f"FROM {name}"), orphans)


def test_hot_orphan_keys_and_duplicates_do_not_cause_task_skew(spark, spread, tmp_path):
    key_expr = (
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN 500 ELSE int(id % 500) END AS key"
    )
    child_df = spark.range(90_000).selectExpr(
        key_expr, "if(id % 3 = 1, 0, id) AS value"
    )
    parent_df = spark.range(502).toDF("key")
    with recorded_stages(spark, tmp_path) as stages:
        rows = nest_children(
            parent_df, child_df, "key", "children", "value", n_tasks=16
        ).collect()
    child_counts = {row.key: len(row.children) for row in rows}
    assert child_counts == dict.fromkeys(range(500), 60) | {500: 30_000, 501: 0}
    assert max(n_rows for stage in stages for n_rows in stage.shuffled) < 10_000
