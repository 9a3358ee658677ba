import random

import pytest

import corpus_pipeline
from tablewright.llm import jobs
from tablewright.sources.scratch import materialize
from tests.llm.support import make_corpus, make_edge_case_rows, random_text
from tests.support import query_duckdb

STAGES = dict(corpus_pipeline.PIPELINE_STAGES)


def collect_stage_outputs(spark, docs, data_dir):
    ids_by_stage = {}
    for name, stage in STAGES.items():
        result = materialize(stage(spark, docs, data_dir))
        assert name == "packing" or result.dtypes == docs.dtypes
        docs, ids_by_stage[name] = result, [
            row.doc_id for row in result.select("doc_id").collect()
        ]
    return ids_by_stage


@pytest.fixture(scope="module")
def planted(spark, databases):
    """Return each stage's output IDs for a corpus of clean, toxic, duplicate and edge-case rows."""
    query = (
        "SELECT text, toxic FROM documents JOIN labels USING (doc_id) WHERE lang = 'en'"
    )
    labelled = query_duckdb(databases["sf0.01"], f"{query} ORDER BY doc_id").to_pylist()
    rng = random.Random(15)
    long_text = random_text(rng, 3000)
    rows = [(doc_id, random_text(rng, 50)) for doc_id in range(100)]
    rows += [(200, next(row["text"] for row in labelled if row["toxic"]))]
    rows += [
        (300, long_text),
        (301, long_text + " "),
        (302, long_text + " more"),
        *make_edge_case_rows(),
    ]
    docs = make_corpus(spark, [(*row, None) for row in rows], ", source string")
    return collect_stage_outputs(spark, docs, databases["sf0.01"])


def test_filters_drop_toxic_and_duplicate_documents_and_keep_clean_ones(planted):
    def get_retained_ids(stage_name, ids):
        return sorted(doc_id for doc_id in planted[stage_name] if doc_id in ids)

    injected_ids = [200, 300, 301, 302]
    assert get_retained_ids("toxicity", injected_ids) == [300, 301, 302]
    assert get_retained_ids("exact_dedup", injected_ids) == [301, 302]
    assert get_retained_ids("simhash_near_dedup", injected_ids) == [301]
    assert get_retained_ids("simhash_near_dedup", range(100)) == list(range(100))


def test_edge_case_rows_are_deduplicated_by_text(planted):
    retained_ids = planted["simhash_near_dedup"]
    assert (retained_ids.count(999), retained_ids.count(None)) == (2, 1)
    assert [
        doc_id for doc_id in retained_ids if doc_id in (1000, 1001, 1002, 2**63 - 1)
    ] == [1002]


def test_mixing_samples_deduplicated_documents_and_packing_keeps_the_whole_sample(
    planted,
):
    assert set() < set(planted["mixing"]) < set(planted["simhash_near_dedup"])
    assert set(planted["packing"]) == set(planted["mixing"])


def test_every_stage_handles_empty_table(spark, databases):
    ids_by_stage = collect_stage_outputs(
        spark, make_corpus(spark, [], ", source string"), databases["sf0.001"]
    )
    assert not any(ids_by_stage.values())


def test_run_packs_approximately_the_token_budget(spark, databases):
    segments = corpus_pipeline.run(spark, databases["sf0.001"])
    n_packed = segments.groupBy().sum("length").first()[0]
    n_tokens = (
        jobs.token_counts(spark, databases["sf0.001"])
        .groupBy()
        .sum("n_tokens")
        .first()[0]
    )
    assert 0.5 < n_packed / n_tokens < 0.8
    assert segments.groupBy().max("sequence_id").first()[0] == (n_packed - 1) // 4096
