"""Exact k-means clustering of embeddings, using integer arithmetic for deterministic results.

Vectors are packed into blocks and written once. Each round joins the blocks with the bounds from
the previous Shallot search, then writes new bounds along with the deltas that reassigned vectors
contribute to the cluster sums. Both tables are bucketed by block, so vectors are never reshuffled
or rewritten, and only the sums, one per centroid component, are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, size

from tablewright.llm.corpus import id_digest, eager_shuffle_cleanup
from tablewright.llm.shallot import (
    BOUNDS,
    Centroids,
    reassign,
    squared_distances,
    init_bounds,
)
from tablewright.llm.tasks import list_array, map_batches, run_bounds
from tablewright.llm.vectors import as_matrix, filter_finite_vectors, rescale_rows
from tablewright.operators.bags import literal_rows
from tablewright.sources.scratch import (
    materialize,
    materialize_bucketed,
    delete_materialized,
)

# Cap on the norm of scaled vectors, so that squared distances fit in 64 bits.
MAX_VECTOR_NORM = 1.5e9

# Target number of vector components per block and per task.
BLOCK_COMPONENTS = 2**18
TASK_COMPONENTS = 2**26

_BLOCKS_SCHEMA = "ids array<long>, vectors binary"
_SEARCH_RESULTS_SCHEMA = "block long, bounds binary, changes map<long, long>"
_ASSIGNMENTS_SCHEMA = "vec_id long, cluster int, distance long"

# Reserved key in the ``changes`` map that holds the number of distance computations.
_DISTANCE_COUNT_SLOT = -1


@dataclass(frozen=True)
class Clustering:
    """The result of k-means clustering.

    ``centroids`` holds the final centroids, indexed by cluster. ``assignments`` gives the
    ``cluster`` and ``distance`` for each ``vec_id``. ``n_distances`` is the number of distance
    computations in each round.
    """

    centroids: np.ndarray
    assignments: DataFrame
    n_distances: list[int]


def cluster_vectors(
    vectors: DataFrame,
    n_clusters: int,
    dimensions: int,
    *,
    n_rounds: int = 10,
    scale: int = 1024,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> Clustering:
    """Run Lloyd's k-means on ``floor(scale * component)``, using squared Euclidean distance.

    Centroids are initialized to the vectors with the lowest hashes of ``seed`` and id. Each round
    assigns every vector to its nearest centroid, breaking ties by lowest index, and updates each
    non-empty cluster's centroid to the floor of its mean. A final assignment pass follows up to
    ``n_rounds`` rounds. Broadcast size is quadratic in ``n_clusters`` and independent of row count.

    Only vectors with exactly ``dimensions`` components, all finite, are clustered. Norms are
    clipped to ``MAX_VECTOR_NORM`` after scaling. Duplicate rows count separately, null ids are
    hashed as empty strings, and other columns are not read. With fewer vectors than clusters, each
    vector initializes one centroid. Empty input produces no centroids and no assignments.
    """
    if min(n_clusters, dimensions, scale) < 1:
        raise ValueError("n_clusters, dimensions and scale must be positive")
    spark = vectors.sparkSession
    valid_vectors = filter_finite_vectors(vectors, id_column, vector_column).where(
        size("vector") == dimensions
    )
    quantize = partial(_quantize_vectors, dimensions=dimensions, scale=scale)
    seed_rows = (
        valid_vectors.orderBy(id_digest(seed, "vec_id"), "vector")
        .limit(n_clusters)
        .collect()
    )
    if not seed_rows:
        return Clustering(
            np.zeros((0, dimensions), int),
            literal_rows(spark, _ASSIGNMENTS_SCHEMA, []),
            [],
        )
    previous_centroids = centroids = quantize(
        pa.array([row.vector for row in seed_rows])
    )

    n_buckets = spark.sparkContext.defaultParallelism
    n_buckets = max(n_buckets, vectors.count() * dimensions // TASK_COMPONENTS)
    packed_blocks = map_batches(
        valid_vectors,
        partial(_pack_blocks, dimensions=dimensions, scale=scale),
        _BLOCKS_SCHEMA,
    )
    with eager_shuffle_cleanup(spark):
        blocks_with_ids = packed_blocks.withColumn(
            "block", monotonically_increasing_id()
        )
        blocks = materialize_bucketed(blocks_with_ids, "block", n_buckets)

    # One row per cluster: the component-wise sums of its vectors, followed by the vector count.
    cluster_sums = np.zeros((len(centroids), dimensions + 1), object)
    blocks_with_bounds = bounds = blocks.withColumn("bounds", lit(None).cast("binary"))
    n_distances = []
    for _ in range(n_rounds):
        broadcast_centroids = spark.sparkContext.broadcast(
            Centroids.at(centroids, previous_centroids)
        )
        search_results = map_batches(
            blocks_with_bounds,
            partial(_search_blocks, centroids=broadcast_centroids),
            _SEARCH_RESULTS_SCHEMA,
        )
        previous_bounds = bounds
        bounds = materialize_bucketed(search_results, "block", n_buckets, in_place=True)
        delete_materialized(previous_bounds)
        broadcast_centroids.destroy()
        # The hint preserves the bucketed join even when one side is small enough to broadcast.
        blocks_with_bounds = blocks.join(
            bounds.select("block", "bounds").hint("shuffle_hash"), "block"
        )

        deltas = _aggregate_sum_deltas(bounds)
        n_distances.append(deltas.pop(_DISTANCE_COUNT_SLOT))
        cluster_sums.flat[list(deltas)] += np.array(list(deltas.values()), object)
        cluster_sizes = cluster_sums[:, -1:]
        means = (cluster_sums[:, :-1] // np.maximum(cluster_sizes, 1)).astype(np.int64)
        previous_centroids = centroids
        centroids = np.where(cluster_sizes > 0, means, centroids)
        if np.array_equal(centroids, previous_centroids):
            break

    broadcast_centroids = spark.sparkContext.broadcast(
        Centroids.at(centroids, previous_centroids)
    )
    assignments = materialize(
        map_batches(
            blocks_with_bounds,
            partial(_assign_clusters, centroids=broadcast_centroids),
            _ASSIGNMENTS_SCHEMA,
        )
    )
    delete_materialized(blocks, bounds)
    return Clustering(centroids, assignments, n_distances)


def _quantize_vectors(vectors: pa.Array, dimensions: int, scale: int) -> np.ndarray:
    matrix = as_matrix(vectors, dimensions).astype(np.float64)
    max_norm = MAX_VECTOR_NORM / scale
    exceeds_max_norm = (
        np.linalg.norm(np.clip(matrix, -2 * max_norm, 2 * max_norm), axis=1) > max_norm
    )
    directions, norms = rescale_rows(matrix[exceeds_max_norm])
    matrix[exceeds_max_norm] = directions * (max_norm / norms[:, None])
    return np.floor(scale * matrix).astype(np.int64)


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], dimensions: int, scale: int
) -> Iterator[pa.RecordBatch]:
    """Pack quantized vectors into one row per block, using the smallest integer dtype that fits."""
    block_size = max(BLOCK_COMPONENTS // dimensions, 1)
    for batch in batches:
        for block in (
            batch.slice(start, block_size) for start in range(0, len(batch), block_size)
        ):
            matrix = _quantize_vectors(block["vector"], dimensions, scale)
            downcast_matrix = matrix.astype(
                np.min_scalar_type(-1 - np.abs(matrix).max())
            )
            ids = list_array(block["vec_id"], np.array([0, len(block)]))
            yield pa.record_batch({"ids": ids, "vectors": [downcast_matrix.tobytes()]})


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch], centroids: Centroids
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield ``(row, vectors, bounds)`` for each block, initializing the bounds if they are null."""
    n_clusters, dimensions = centroids.points.shape
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        buffer = row["vectors"][0].as_buffer()
        n_vectors = len(row["ids"][0])
        itemsize = len(buffer) // (n_vectors * dimensions)
        vectors = np.frombuffer(buffer, f"<i{itemsize}").reshape(n_vectors, dimensions)
        if row["bounds"][0].is_valid:
            yield row, vectors, np.frombuffer(
                row["bounds"][0].as_buffer(), BOUNDS
            ).copy()
        else:
            yield row, vectors, init_bounds(n_vectors, n_clusters)


def _search_blocks(
    batches: Iterator[pa.RecordBatch], centroids: Broadcast[Centroids]
) -> Iterator[pa.RecordBatch]:
    for row, vectors, bounds in _unpack_blocks(batches, centroids.value):
        old_clusters = np.where(row["bounds"][0].is_valid, bounds["nearest"], -1)
        n_distances = reassign(vectors, bounds, centroids.value)
        slots, deltas = _compute_sum_deltas(vectors, old_clusters, bounds["nearest"])
        slots = np.append(slots, _DISTANCE_COUNT_SLOT)
        deltas = np.append(deltas, n_distances)
        changes = pa.MapArray.from_arrays([0, len(slots)], slots, deltas)
        yield pa.record_batch(
            {"block": row["block"], "bounds": [bounds.tobytes()], "changes": changes}
        )


def _compute_sum_deltas(
    vectors: np.ndarray, old_clusters: np.ndarray, new_clusters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return flat indices into the cluster sums and the deltas caused by reassigning vectors.

    A value of -1 in ``old_clusters`` marks a previously unassigned vector.
    """
    reassigned = np.flatnonzero(old_clusters != new_clusters)
    vectors_with_counts = np.column_stack(
        [vectors[reassigned], np.ones(len(reassigned), np.int64)]
    )
    clusters = np.append(new_clusters[reassigned], old_clusters[reassigned])
    deltas = np.vstack([vectors_with_counts, -vectors_with_counts])
    order = np.argsort(clusters)[np.sum(clusters < 0) :]
    group_starts = run_bounds(clusters[order])[:-1]
    slots = clusters[order[group_starts], None].astype(np.int64) * deltas.shape[
        1
    ] + range(deltas.shape[1])
    return slots.ravel(), np.add.reduceat(deltas[order], group_starts).ravel()


def _aggregate_sum_deltas(bounds: DataFrame) -> dict[int, int]:
    deltas = bounds.selectExpr("explode(changes) AS (slot, amount)")
    totals = (
        deltas.groupBy("slot").agg(F.sum(col("amount").cast("decimal(20,0)"))).collect()
    )
    return {slot: int(total) for slot, total in totals}


def _assign_clusters(
    batches: Iterator[pa.RecordBatch], centroids: Broadcast[Centroids]
) -> Iterator[pa.RecordBatch]:
    for row, vectors, bounds in _unpack_blocks(batches, centroids.value):
        reassign(vectors, bounds, centroids.value)
        clusters = bounds["nearest"].copy()
        distances = squared_distances(vectors, centroids.value.points[clusters])
        yield pa.record_batch(
            {"vec_id": row["ids"].flatten(), "cluster": clusters, "distance": distances}
        )
