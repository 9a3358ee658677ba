from dataclasses import replace

import numpy as np
import pytest

from tablewright.llm import jobs
from tablewright.llm.cross_polytope import HashTable, hadamard_transform
from tablewright.llm.neighbours import build_index, nearest_neighbours
from tests.event_log import recorded_stages
from tests.llm.support import embeddings, make_invalid_vectors
from tests.support import assert_rows, query_duckdb


def random_unit_vectors(rng, n, dimensions):
    vectors = rng.normal(size=(n, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cosine_similarity(a, b):
    return np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b))


def reference_nearest_neighbours(vectors, query_ids, k):
    for query_id in query_ids:
        candidates = [
            (-cosine_similarity(vectors[query_id], v), i)
            for i, v in vectors.items()
            if i != query_id
        ]
        yield from (
            (query_id, rank, i) for rank, (_, i) in enumerate(sorted(candidates)[:k], 1)
        )


def test_hadamard_transform_matches_matrix_product():
    matrix = np.array(
        [[(-1) ** (i & j).bit_count() for j in range(32)] for i in range(32)]
    )
    columns = np.random.default_rng(0).normal(size=(32, 5))
    assert np.allclose(hadamard_transform(columns), matrix @ columns)


def test_hash_bucket_is_nearest_signed_axis_after_rotation():
    rng = np.random.default_rng(1)
    hash_table = HashTable.drawn(16, 5, rng)
    unit_vectors = random_unit_vectors(rng, 200, 16)
    rotation = np.linalg.multi_dot(
        [hadamard_transform(np.diag(s.ravel())) / 4 for s in hash_table.signs[0][::-1]]
    )
    assert np.allclose(rotation @ rotation.T, np.eye(16))
    axes = np.vstack([np.eye(16), -np.eye(16)])
    nearest_axes = np.linalg.norm(
        (unit_vectors @ rotation.T)[:, None] - axes, axis=2
    ).argmin(axis=1)
    assert hash_table.buckets(unit_vectors).tolist() == nearest_axes.tolist()


@pytest.mark.parametrize("budget", [0, 7.5, np.inf])
def test_probes_are_exactly_the_buckets_within_the_budget(budget):
    rng = np.random.default_rng(2)
    hash_table = HashTable.drawn(10, 11, rng)
    queries = random_unit_vectors(rng, 6, 10)
    query_indices, buckets = np.divmod(np.arange(6 * 2**11), 2**11)
    within_budget = hash_table.budgets_needed(queries[query_indices], buckets) <= budget
    expected = sorted(zip(query_indices[within_budget], buckets[within_budget]))
    probes_by_cell = [
        zip(*hash_table.probes(queries, budget, 11, cell, 6)) for cell in range(2**6)
    ]
    assert sorted(probe for probes in probes_by_cell for probe in probes) == expected
    assert set(zip(*hash_table.probes(queries, budget, 6))) == {
        (i, bucket >> 5) for i, bucket in expected
    }


@pytest.mark.parametrize("database", ["sf0.01", "sf0.1"])
def test_job_reaches_90_percent_recall_with_exact_scores(spark, databases, database):
    table = query_duckdb(
        databases[database], "SELECT vec_id, embedding FROM embeddings"
    )
    vectors = {i: np.array(vector) for i, vector in zip(*table.to_pydict().values())}
    expected = list(
        reference_nearest_neighbours(vectors, [i for i in vectors if i % 50 == 0], 5)
    )
    actual = sorted(jobs.nearest_embeddings(spark, databases[database]).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row.query_id, -row.score))
    scores = [
        cosine_similarity(vectors[row.query_id], vectors[row.vec_id]) for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(scores, abs=1e-14)
    assert len(
        {row[:3:2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def test_clustered_vectors_need_few_probes(spark):
    rng = np.random.default_rng(3)
    points = (
        random_unit_vectors(rng, 400, 32).repeat(10, axis=0)
        + random_unit_vectors(rng, 4000, 32) / 3
    )
    vectors_df = embeddings(spark, enumerate(points), "double")
    index = build_index(vectors_df, 5)
    actual = nearest_neighbours(index, vectors_df.where("vec_id % 200 = 0")).collect()
    expected = {
        row[::2]
        for row in reference_nearest_neighbours(
            dict(enumerate(points)), range(0, 4000, 200), 5
        )
    }
    assert len(expected & {row[:3:2] for row in actual}) >= 90
    assert np.exp(index.layout.budget) < 0.2 * 2 ** index.layout.tables[0].n_bits


def test_tiling_a_hot_cell_limits_skew_and_preserves_neighbours(
    spark, spread, tmp_path
):
    rng = np.random.default_rng(4)
    points = np.vstack(
        [1 + random_unit_vectors(rng, 600, 8) / 999, random_unit_vectors(rng, 300, 8)]
    )
    vectors_df = embeddings(spark, enumerate(points), "double")
    index = build_index(vectors_df, 3, n_tables=1, tile_bytes=100 * 8 * 8)
    with recorded_stages(spark, tmp_path) as stages:
        actual = nearest_neighbours(index, vectors_df.where("vec_id < 600"))
    assert_rows(
        actual.drop("score"),
        reference_nearest_neighbours(dict(enumerate(points[:600])), range(600), 3),
    )
    assert all(
        max(s.shuffled) < 0.35 * sum(s.shuffled)
        for s in stages
        if sum(s.shuffled) > 5000
    )


def test_handles_edge_cases_ties_and_too_few_candidates(spark):
    vectors = {1: [1, 0], 2: [3, 4], 3: [-1, 0], -(2**63): [0, -2], 2**63 - 1: [6, 8]}
    vectors |= {i: [3, 4] for i in range(10, 30)}
    extreme_vectors = {1: [1e-300, 0], 3: [-1e300, 0]}
    rows = [
        *(vectors | extreme_vectors).items(),
        (2, [3, 4]),
        (None, [1, 1]),
        (7, [0, -0.0]),
    ]
    vectors_df = embeddings(spark, rows + make_invalid_vectors(2), "double")
    exhaustive_index = build_index(vectors_df, 3, n_tables=1)
    exhaustive_index = replace(
        exhaustive_index, layout=replace(exhaustive_index.layout, budget=np.inf)
    )
    assert exhaustive_index.entries.count() == 8
    for index in [
        exhaustive_index,
        build_index(vectors_df, 40, n_tables=1, recall=0.1),
    ]:
        actual = nearest_neighbours(index, vectors_df).drop("score")
        assert_rows(
            actual, reference_nearest_neighbours(vectors, vectors, index.layout.k)
        )


def test_empty_table_has_no_neighbours(spark):
    empty_df = embeddings(spark, [])
    assert (
        nearest_neighbours(build_index(empty_df, 5, n_tables=1), empty_df).collect()
        == []
    )
