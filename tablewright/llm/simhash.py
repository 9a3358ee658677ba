"""SimHash near-duplicate detection using a table of Hamming distances to pivot fingerprints.

By the triangle inequality, the distance between two fingerprints is at least the difference of
their distances to any pivot. A pair is pruned if that lower bound is too large for any pivot, and
the exact Hamming distance is computed only for the remaining pairs.

The table also generates the candidate pairs. Pivots are grouped into *families*, each of which
differs from a base pivot only within its own block of bits. Relative to the base, a family's
coordinates depend only on the bits in that block. Fingerprints ``d`` bits apart therefore differ
in at most ``d`` families, and share a *cell*: a bucket keyed by the other families' coordinates.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    when,
    xxhash64,
    zip_with,
)

from tablewright.llm.corpus import constant_array, select_id_and_text, row_hash
from tablewright.llm.tasks import map_batches, ranges, make_text_udf
from tablewright.llm.words import ASCII_LOWERCASE_TABLE, split_words
from tablewright.operators.duplicates import connected_components
from tablewright.operators.joins import lookup
from tablewright.sources.scratch import (
    materialize,
    materialize_with_metrics,
    delete_materialized,
)

SHINGLE_SEED = 42
MAX_DISTANCE = 4
LINKS_PER_TASK = 500_000

_LINKS_SCHEMA = "a long, b long"
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


@dataclass(frozen=True)
class Pivots:
    """A ``base`` pivot, ``families`` that each vary one of its bit blocks, and random ``free`` pivots."""

    base: int
    families: list[list[int]]
    free: list[int]

    @classmethod
    def draw(cls, n_families: int, per_family: int = 10, n_free: int = 13) -> Pivots:
        random_bits = random.Random(0).getrandbits
        base = random_bits(64)
        masks = [
            sum(1 << bit for bit in range(i, 64, n_families)) for i in range(n_families)
        ]
        families = [
            [base ^ random_bits(64) & mask for _ in range(per_family)] for mask in masks
        ]
        return cls(base, families, [random_bits(64) for _ in range(n_free)])

    def distances(self) -> Column:
        """Return an array of Hamming distances from the ``fingerprint`` column to each pivot."""
        pivots = [
            self.base,
            *(pivot for family in self.families for pivot in family),
            *self.free,
        ]
        return expr(f"array({', '.join(map(_hamming_distance_sql, pivots))})")

    def family_coordinates(self) -> list[Column]:
        """Return a hash of each family's pivot distances, each minus the distance to the base."""
        relative_distances = [
            [
                f"{_hamming_distance_sql(pivot)} - {_hamming_distance_sql(self.base)}"
                for pivot in family
            ]
            for family in self.families
        ]
        return [
            expr(f"xxhash64({', '.join(coordinates)})")
            for coordinates in relative_distances
        ]


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``group`` and ``row_hash`` per row.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    smallest id in the connected component, and ``group`` is its representative fingerprint.
    Fingerprints are deduplicated before the search.

    Null texts and texts without words get fingerprint zero, which is matched like any other.
    Duplicate rows are preserved. ``component_id`` is null only if all ids in the component are
    null. Long texts are read in full, other columns are not read, and empty input produces no rows.
    """
    simhash_fn = partial(simhashes, shingle_words=shingle_words)
    fingerprint_col = make_text_udf(docs.sparkSession, simhash_fn, "long")(
        "text"
    ).alias("fingerprint")
    texts = select_id_and_text(docs, id_column, text_column)
    fingerprints = materialize(texts.select("doc_id", fingerprint_col, row_hash()))
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )

    edges = link_fingerprints(distinct.select("fingerprint"), max_distance)
    edges, metrics = materialize_with_metrics(edges, links=count("*"))
    # Contract edges within each partition first, so the global passes have fewer to process.
    stars = map_batches(
        edges.coalesce(metrics["links"] // LINKS_PER_TASK + 1),
        _contract_to_stars,
        _LINKS_SCHEMA,
    )
    nodes = connected_components(stars).withColumnRenamed("node", "fingerprint")
    members = distinct.join(nodes, "fingerprint", "left")
    members = materialize(
        members.withColumn("component", coalesce("component", "fingerprint"))
    )
    delete_materialized(distinct, edges)
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = lookup(members, component_ids, "component").withColumnRenamed(
        "component", "group"
    )
    clustered = lookup(fingerprints, assignments, "fingerprint")
    return clustered.select(
        "doc_id", "fingerprint", "component_id", "group", "row_hash"
    )


def simhashes(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash: the bits set in more than half of its word shingle hashes.

    ASCII letters are lower-cased. A text shorter than one shingle is treated as a single shingle.
    """
    words = split_words(texts, ASCII_LOWERCASE_TABLE)
    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = ranges(words.first[:-1], n_shingles)
    hashes = words.run_hashes(
        starts, starts + np.repeat(widths, n_shingles), SHINGLE_SEED
    )

    row_offsets = np.repeat(256 * np.arange(len(texts)), n_shingles)
    bit_counts = [
        np.bincount(row_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    cell_families: int = 3,
    crowded_cell: int = 32,
) -> DataFrame:
    """Return edges ``a``, ``b`` connecting distinct ``fingerprint`` values within ``max_distance``.

    Each cell is keyed by ``cell_families`` families; higher values give more, smaller cells. The
    defaults assign each fingerprint to ten cells, each from a key space of about 2**37. Cells with
    more than ``crowded_cell`` members skip the self-join and are connected through shared
    midpoints instead, which is also exact.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    pivots = Pivots.draw(max_distance + cell_families)
    family_cols = {
        f"family_{i}": column for i, column in enumerate(pivots.family_coordinates())
    }
    cell_keys = [
        xxhash64(lit(i), *key_cols)
        for i, key_cols in enumerate(combinations(family_cols, cell_families))
    ]
    assignments = fingerprints.withColumns(family_cols).select(
        "fingerprint", explode(array(*cell_keys)).alias("cell")
    )
    shared_cells = (
        assignments.groupBy("cell").agg(count("*").alias("size")).where("size > 1")
    )
    members = materialize(lookup(assignments, shared_cells, "cell", "inner"))

    is_skewed = col("size") > crowded_cell
    distance_table = members.where(~is_skewed).withColumn(
        "distances", pivots.distances()
    )
    skewed_members = members.where(is_skewed).select("fingerprint").distinct()
    edges = _find_verified_pairs(distance_table, max_distance).union(
        _link_by_midpoint(skewed_members, max_distance)
    )
    return edges.distinct()


def _find_verified_pairs(distance_table: DataFrame, max_distance: int) -> DataFrame:
    left = distance_table.selectExpr("cell", "fingerprint AS a", "distances AS from_a")
    right = distance_table.selectExpr("cell", "fingerprint AS b", "distances AS from_b")
    lower_bound = array_max(zip_with("from_a", "from_b", lambda x, y: F.abs(x - y)))
    candidates = (
        left.join(right, "cell").where("a < b").where(lower_bound <= max_distance)
    )
    return candidates.where(expr("bit_count(a ^ b)") <= max_distance).select("a", "b")


def _link_by_midpoint(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect fingerprints within ``max_distance`` by grouping on shared midpoints.

    Two fingerprints are within that distance if and only if some point is within half of it from
    both. Each group is linked to a single hub member, so the work is linear. Group size is bounded
    by the size of the midpoint's Hamming ball: 65 at the default distance.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    flip_masks = [
        _signed(sum(1 << bit for bit in bits))
        for n_bits in range(outer_radius + 1)
        for bits in combinations(range(64), n_bits)
    ]
    hub = F.min(when(bit_count("flip") <= inner_radius, col("fingerprint")))
    return (
        fingerprints.withColumn("flip", explode(constant_array(flip_masks, "long")))
        .groupBy(expr("fingerprint ^ flip"))
        .agg(hub.alias("a"), collect_list("fingerprint").alias("around"))
        .selectExpr("a", "explode(around) AS b")
        .where("a <> b")
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each node to its component's smallest node, preserving connectivity."""
    edges = np.hstack(
        [np.zeros((2, 0), np.int64), *(np.array(batch.columns) for batch in batches)]
    )
    nodes = np.unique(edges)
    edges = np.searchsorted(nodes, edges)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch({"a": nodes, "b": nodes[roots]})


def _hamming_distance_sql(pivot: int) -> str:
    return f"bit_count(fingerprint ^ {_signed(pivot)}L)"


def _signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)
