import hashlib

import numpy as np
import pytest

from tablewright.llm import jobs
from tablewright.llm.clustering import MAX_VECTOR_NORM, cluster_vectors
from tablewright.llm.shallot import Centroids, reassign, init_bounds
from tests.event_log import recorded_stages
from tests.llm.support import embeddings, make_invalid_vectors
from tests.support import assert_rows, query_duckdb, settings


def find_nearest_centroids(points, centroids):
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return squared_distances.argmin(axis=1), squared_distances.min(axis=1)


def update_centroids(points, labels, centroids):
    members = (points[labels == cluster_id] for cluster_id in range(len(centroids)))
    return np.array(
        [m.sum(axis=0) // len(m) if len(m) else c for m, c in zip(members, centroids)]
    )


def reference_kmeans(rows, n_clusters, n_rounds, seed):
    def seeded_sort_key(row):
        return (
            hashlib.sha256(
                f"{seed}:{'' if row[0] is None else row[0]}".encode()
            ).digest(),
            row[1],
        )

    rows = sorted(rows, key=seeded_sort_key)
    points = np.floor(1024 * np.array([vector for _, vector in rows])).astype(np.int64)
    centroids = points[:n_clusters]
    for _ in range(n_rounds):
        centroids = update_centroids(
            points, find_nearest_centroids(points, centroids)[0], centroids
        )
    labels, distances = find_nearest_centroids(points, centroids)
    return centroids, list(
        zip([row[0] for row in rows], labels.tolist(), distances.tolist())
    )


@pytest.mark.parametrize("dimensions, extent", [(1, 9), (2, 3), (3, 50), (64, 10**8)])
@pytest.mark.parametrize("n_clusters", [1, 2, 30])
def test_reassign_matches_brute_force_with_ties_and_duplicate_centroids(
    n_clusters, dimensions, extent
):
    rng = np.random.default_rng(n_clusters)
    points = rng.integers(-extent, extent, (2000, dimensions))
    prev_centroids = centroids = points[:n_clusters]
    bounds = init_bounds(len(points), n_clusters)
    for _ in range(15):
        reassign(points, bounds, Centroids.at(centroids, prev_centroids))
        assert (
            bounds["nearest"].tolist()
            == find_nearest_centroids(points, centroids)[0].tolist()
        )
        prev_centroids = centroids
        centroids = update_centroids(points, bounds["nearest"], centroids)


@pytest.mark.parametrize(
    "n_rows, n_clusters, n_rounds", [(300, 7, 4), (300, 3, 0), (1, 9, 3)]
)
def test_clustering_matches_reference_on_edge_cases(
    spark, spread, n_rows, n_clusters, n_rounds
):
    rng = np.random.default_rng(1)
    rows = list(enumerate((rng.integers(-9, 9, (n_rows, 3)) / 2048).tolist()))
    rows += [rows[0]] * (n_rows // 2) + [
        (0, [0.0] * 3),
        (None, [40.0, 0, 0]),
        (-1, [-1e6, 0, 1]),
    ]
    vectors = embeddings(spark, rows + make_invalid_vectors(3))
    clustering = cluster_vectors(vectors, n_clusters, 3, n_rounds=n_rounds, seed=4)
    centroids, assignments = reference_kmeans(rows, n_clusters, n_rounds, seed=4)
    assert clustering.centroids.tolist() == centroids.tolist()
    assert_rows(clustering.assignments, assignments)


def test_job_matches_reference_kmeans(spark, databases):
    table = query_duckdb(databases["sf0.1"], "SELECT vec_id, embedding FROM embeddings")
    centroids, assignments = reference_kmeans(
        zip(*table.to_pydict().values()), 8, 10, seed=3
    )
    inertias = [
        sum(row[2] for row in assignments if row[1] == cluster_id)
        for cluster_id in range(8)
    ]
    digests = [
        hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids
    ]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in assignments
    ]
    assert_rows(jobs.embedding_clusters(spark, databases["sf0.1"]), expected)


def test_iterations_prune_distance_computations_and_do_not_reshuffle_blocks(
    spark, tmp_path
):
    rng = np.random.default_rng(2)
    points = (
        rng.normal(size=(20, 2)).repeat(200, axis=0) + rng.normal(size=(4000, 2)) / 9
    )
    with (
        settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}),
        recorded_stages(spark, tmp_path) as stages,
    ):
        clustering = cluster_vectors(
            embeddings(spark, enumerate(points)), 20, 2, n_rounds=4
        )
    n_brute_force_distances = 20 * 4000
    assert sum(clustering.n_distances) < n_brute_force_distances
    assert clustering.n_distances[-1] < n_brute_force_distances / 10
    assert sum(sum(stage.shuffled) >= 2000 for stage in stages) == 1


def test_no_valid_vectors_yield_no_clusters_and_large_norms_are_clipped(
    spark, tmp_path
):
    embeddings(spark, make_invalid_vectors(64)).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert jobs.embedding_clusters(spark, str(tmp_path)).collect() == []
    large_vectors = embeddings(spark, [(1, [1e308]), (2, [-1e308])], "double")
    distances = cluster_vectors(large_vectors, 1, 1, n_rounds=0).assignments.toArrow()[
        "distance"
    ]
    assert sorted(distances.to_pylist()) == pytest.approx(
        [0, (2 * MAX_VECTOR_NORM) ** 2]
    )
