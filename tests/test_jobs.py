"""Run each built-in job on standard, edge-case and empty tables, checking any reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tablewright.plans.catalog import get_all_jobs, writes_tables
from tablewright.plans.common import expected_sql
from tests.support import CLUSTER_LIKE_SETTINGS, assert_matches_sql

JOBS = get_all_jobs()
QUERIES = {name: expected_sql(job) for name, job in JOBS.items()}
QUERIES["close_quarter_drill"] = QUERIES["close_quarter"]

SETTINGS = {
    "sf0.001": {},
    "awkward": {
        **CLUSTER_LIKE_SETTINGS,
        "spark.sql.session.timeZone": "America/New_York",
    },
    "empty": {},
}


@pytest.fixture(scope="module")
def runs(request, spark, databases, tmp_path_factory):
    """Run the selected (job, database) cases concurrently, each in its own Spark session."""

    def run_job(name, database, out_dir):
        session = spark.newSession()
        for key, value in SETTINGS[database].items():
            session.conf.set(key, value)
        options = {"out_dir": str(out_dir)} if writes_tables(JOBS[name]) else {}
        return JOBS[name](session, databases[database], **options).toArrow()

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["database"])
        for item in request.session.items
        if item.function is test_job_returns_what_its_sql_states
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(run_job, *case, tmp_path_factory.mktemp("out"))
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("database", SETTINGS)
def test_job_returns_what_its_sql_states(runs, databases, name, database):
    result = runs[name, database].result()
    if QUERIES[name]:
        assert_matches_sql(result, databases[database], QUERIES[name])


def test_only_separately_tested_jobs_lack_reference_sql():
    assert {name for name, query in QUERIES.items() if query is None} == {
        "cluster_invoice_lines",
        "draw_test_database",
        "dump_wholesale",
        "estimate_hot_parents",
        "estimate_key_counts",
        "estimate_value_ranges",
        "fill_missing_categories",
        "invent_test_database",
        "score_buyer_pairs",
        "screen_lines_for_orphans",
        "similar_buyer_names",
        "suggest_wholesale_model",
    }
