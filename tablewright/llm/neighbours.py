"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH.

Each hash table has about as many buckets as there are vectors, and buckets with the same leading
bits form a *cell*. Vectors are partitioned by cell, and each query is replicated to the cells it
probes, where the candidates in its buckets are ranked exactly. Only the local top k are emitted, so
the full set of candidate pairs is never shuffled, and neither input is collected to the driver. A
skewed cell is split into tiles with bounded numbers of vectors and queries, losing no candidates.

The probe budget is calibrated on a bounded sample of pilot vectors. A full scan finds their exact
neighbours, and the smallest budget that achieves the target recall on them is used.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    mode,
    row_number,
    shiftright,
    size,
)

from tablewright.llm.corpus import sample_rows, eager_shuffle_cleanup
from tablewright.llm.cross_polytope import HashTable
from tablewright.llm.tasks import (
    binary_array,
    flat_bytes,
    list_array,
    map_batches,
    offsets_of,
    ranges,
    iter_row_blocks,
    run_bounds,
)
from tablewright.llm.vectors import (
    as_matrix,
    component_type,
    filter_finite_vectors,
    rescale_rows,
    row_dot_products,
)
from tablewright.operators.bags import union_all
from tablewright.operators.joins import lookup
from tablewright.sources.scratch import (
    materialize,
    materialize_with_metrics,
    delete_materialized,
)

# Extra probe budget per attempt. Queries with too few candidates are retried, finally with no limit.
EXTRA_BUDGETS = (0, 3, math.inf)

_MIN_CELL_BITS = 3
_PAIRS_PER_BATCH = 2**21
_CACHED_COMPONENTS = 2**16

_INDEX_ENTRIES_SCHEMA = (
    "vec_id long, vector binary, places array<struct<table: int, bucket: long>>"
)
_HITS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class IndexLayout:
    """Index metadata needed by every task: hash tables, vector encoding and probe settings."""

    tables: Sequence[HashTable]
    cell_bits: int
    dimensions: int
    component: np.dtype
    k: int
    budget: float = math.inf

    @property
    def bits_within_cell(self) -> int:
        return self.tables[0].n_bits - self.cell_bits

    def unpack(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Decode packed vectors into a rescaled double-precision matrix and its row norms."""
        components = flat_bytes(vectors)[0].view(self.component)
        return rescale_rows(components.reshape(-1, self.dimensions))

    def units(self, vectors: pa.Array) -> np.ndarray:
        matrix, norms = self.unpack(vectors)
        return matrix / norms[:, None]


@dataclass(frozen=True)
class NeighbourIndex:
    """An LSH index of materialized ``entries``: ``vec_id``, packed ``vector`` and buckets (``places``)."""

    layout: IndexLayout
    entries: DataFrame
    tile_rows: int


def build_index(
    vectors: DataFrame,
    k: int,
    *,
    recall: float = 0.97,
    n_tables: int = 6,
    n_pilots: int = 200,
    tile_bytes: int = 32 * 2**20,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> NeighbourIndex:
    """Index all ``vectors`` for ``k``-nearest-neighbour search at approximately the given ``recall``.

    Only the probe budget is fitted on a sample, of ``n_pilots`` vectors. A task holds up to about
    ``tile_bytes`` of indexed vectors and the same amount of queries.

    Rows are dropped if the id is null, or if the vector is null, is zero, contains a null or
    non-finite component, or differs from the most common length. Duplicate rows count once. Among
    identical vectors only the ``k + 1`` smallest ids are indexed, since the rest can never rank in
    the top ``k``. Other columns are not read, and empty input yields an empty index.
    """
    if min(k, n_tables, n_pilots) < 1 or not 0 < recall <= 1:
        raise ValueError(
            "k, n_tables and n_pilots must be positive, and recall in (0, 1]"
        )
    valid_df = _filter_nonzero_vectors(vectors, id_column, vector_column)
    n_rows, dimensions = valid_df.agg(count("*"), mode(size("vector"), True)).first()
    dimensions, dtype = dimensions or 1, component_type(valid_df)

    tile_rows = max(tile_bytes // (dimensions * dtype.itemsize), 1)
    cell_bits = max((2 * n_rows // tile_rows).bit_length(), _MIN_CELL_BITS)
    n_bits = max(n_rows.bit_length() - 1, cell_bits)
    rng = np.random.default_rng(seed)
    tables = [HashTable.drawn(dimensions, n_bits, rng) for _ in range(n_tables)]
    layout = IndexLayout(tables, cell_bits, dimensions, dtype, k)

    # Both distinct() and the row number limit prune duplicate vectors map-side, before the shuffle.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    ranked_df = (
        valid_df.where(size("vector") == dimensions)
        .distinct()
        .withColumn("n", duplicate_rank)
    )
    with eager_shuffle_cleanup(vectors.sparkSession):
        entries = materialize(
            _assign_buckets(ranked_df.where(col("n") <= k + 1), layout, probing=False)
        )
    budget = _fit_probe_budget(recall, entries, layout, n_pilots, seed)
    return NeighbourIndex(replace(layout, budget=budget), entries, tile_rows)


def nearest_neighbours(
    index: NeighbourIndex,
    queries: DataFrame,
    *,
    tables_per_pass: int = 2,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and exact ``score``.

    Ties are broken by the smaller id, and a query never matches its own id. It gets fewer than ``k``
    rows only if the index has no more. Each pass shuffles ``tables_per_pass`` copies of the vectors.

    Queries that would be invalid for indexing return no rows. Queries sharing an id are ranked together.
    """
    layout = index.layout
    pending_df = _filter_nonzero_vectors(queries, id_column, vector_column)
    pending_df = pending_df.where(size("vector") == layout.dimensions)
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    results = []
    with eager_shuffle_cleanup(queries.sparkSession):
        for extra_budget in EXTRA_BUDGETS:
            attempt_index = replace(
                index, layout=replace(layout, budget=layout.budget + extra_budget)
            )
            probes_df = materialize(
                _assign_buckets(pending_df, attempt_index.layout, probing=True)
            )
            hits = _search_index(attempt_index, probes_df, tables_per_pass)
            ranked_df = (
                union_all(hits)
                .distinct()
                .withColumn("rank", row_number().over(rank_window))
            )
            top_k_df = ranked_df.where(col("rank") <= layout.k)
            if extra_budget < math.inf:
                n_found = count("*").over(Window.partitionBy("query_id"))
                top_k_df = top_k_df.withColumn("n", n_found).where(col("n") == layout.k)
            results.append(
                materialize(top_k_df.select("query_id", "rank", "vec_id", "score"))
            )

            completed_ids = (
                results[-1].where("rank = 1").selectExpr("query_id AS vec_id")
            )
            all_completed = lookup(
                probes_df.select("vec_id"), completed_ids, "vec_id", "anti"
            ).isEmpty()
            delete_materialized(probes_df, *hits)
            if all_completed:
                break
            pending_df = lookup(pending_df, completed_ids, "vec_id", "anti")
    return union_all(results)


def _filter_nonzero_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    is_nonzero = (array_min("vector") != 0) | (array_max("vector") != 0)
    return filter_finite_vectors(vectors, id_column, vector_column).where(
        isnotnull("vec_id") & is_nonzero
    )


def _assign_buckets(
    vectors: DataFrame, layout: IndexLayout, probing: bool
) -> DataFrame:
    """Pack vectors and assign their buckets or, if ``probing``, each probed cell's first bucket."""

    def hash_vectors(table_idx: int, unit_vectors: np.ndarray) -> np.ndarray:
        table = layout.tables[table_idx]
        if probing:
            rows, cells = table.probes(unit_vectors, layout.budget, layout.cell_bits)
            rows, cells = divmod(
                np.unique(rows << layout.cell_bits | cells), 2**layout.cell_bits
            )
            buckets = cells << layout.bits_within_cell
        else:
            rows = np.arange(len(unit_vectors))
            buckets = table.buckets(unit_vectors)
        return np.array([rows, np.full(len(rows), table_idx), buckets])

    def build_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        max_probes = math.exp(min(layout.budget, layout.tables[0].n_bits * math.log(2)))
        chunk_size = math.ceil(
            _PAIRS_PER_BATCH / max(probing * max_probes, layout.dimensions)
        )
        for batch in batches:
            for chunk in (
                batch.slice(start, chunk_size)
                for start in range(0, len(batch), chunk_size)
            ):
                matrix = as_matrix(chunk["vector"], layout.dimensions).astype(
                    layout.component
                )
                packed = binary_array(
                    matrix.ravel(), layout.dimensions * np.arange(len(chunk) + 1)
                )
                unit_vectors = layout.units(packed)
                assignments = np.hstack(
                    [hash_vectors(i, unit_vectors) for i in range(len(layout.tables))]
                )
                rows, tables, buckets = assignments[
                    :, np.argsort(assignments[0], kind="stable")
                ]
                bucket_keys = pa.StructArray.from_arrays(
                    [np.int32(tables), buckets], ["table", "bucket"]
                )
                bucket_keys = list_array(bucket_keys, run_bounds(rows))
                yield pa.record_batch(
                    {"vec_id": chunk["vec_id"], "vector": packed, "places": bucket_keys}
                )

    if component_type(vectors).itemsize > layout.component.itemsize:
        raise TypeError(
            "queries must not be more precise than the indexed vectors; cast them"
        )
    return map_batches(
        vectors.select("vec_id", "vector"), build_entries, _INDEX_ENTRIES_SCHEMA
    )


def _fit_probe_budget(
    recall: float, entries: DataFrame, layout: IndexLayout, n_pilots: int, seed: int
) -> float:
    """Return the smallest probe budget that achieves ``recall`` on a sample of pilot vectors."""
    vectors = entries.select("vec_id", "vector")
    pilots = sample_rows(vectors, n_pilots, seed).toArrow()
    pilot_ids = pilots[0].to_numpy()
    pilot_vectors = layout.units(pilots[1].combine_chunks())

    def find_top_k_per_block(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_row_blocks(batches, "vector", 2**22):
            scores = pilot_vectors @ layout.units(block["vector"]).T
            query_rows, entry_rows = np.nonzero(
                pilot_ids[:, None] != block["vec_id"].to_numpy()
            )
            top_k = _select_top_k(
                query_rows, scores[query_rows, entry_rows], entry_rows, layout.k
            )
            query_rows = query_rows[top_k]
            entry_rows = entry_rows[top_k]
            yield pa.record_batch(
                {
                    "pilot": query_rows,
                    "score": scores[query_rows, entry_rows],
                    "vector": block["vector"].take(entry_rows),
                }
            )

    candidates_df = map_batches(
        vectors, find_top_k_per_block, "pilot long, score double, vector binary"
    )
    rank = row_number().over(
        Window.partitionBy("pilot").orderBy(desc("score"), "vector")
    )
    ground_truth = (
        candidates_df.withColumn("rank", rank).where(col("rank") <= layout.k).toArrow()
    )
    if not len(ground_truth):
        return math.inf
    query_vectors = pilot_vectors[ground_truth["pilot"].to_numpy()]
    neighbours = layout.units(ground_truth["vector"].combine_chunks())
    required_budgets = [
        table.budgets_needed(query_vectors, table.buckets(neighbours))
        for table in layout.tables
    ]
    return float(np.quantile(np.min(required_budgets, axis=0), recall, method="higher"))


def _search_index(
    index: NeighbourIndex, probes_df: DataFrame, tables_per_pass: int
) -> list[DataFrame]:
    """Return each query's top candidates per tile, as one materialized DataFrame per pass."""
    layout = index.layout
    cell_keys = ["table", "cell"]
    bucketed_df = union_all(
        df.select("vec_id", "vector", lit(is_query).alias("is_query"), inline("places"))
        for df, is_query in [(index.entries, False), (probes_df, True)]
    ).withColumn("cell", shiftright("bucket", layout.bits_within_cell))
    grid_sizes = bucketed_df.groupBy(*cell_keys).agg(
        ceil(count_if(~col("is_query")) / index.tile_rows).alias("high"),
        ceil(count_if("is_query") / index.tile_rows).alias("wide"),
    )
    grid_sizes, metrics = materialize_with_metrics(
        grid_sizes.where("high * wide <> 1"), cells=count("*")
    )

    tiled_df = bucketed_df.withColumn("tile", lit(0))
    if metrics["cells"]:
        # Replicate each entry across one row of its cell's tile grid, and each query across one column.
        query_tiles = "sequence(pmod(hash(vec_id), wide), high * wide - 1, wide)"
        entry_tiles = "transform(sequence(0, wide - 1), x -> pmod(hash(vec_id, vector), high) * wide + x)"
        tiled_df = (
            lookup(bucketed_df, grid_sizes, cell_keys)
            .fillna(1, ["high", "wide"])
            .where("high * wide > 0")
            .withColumn(
                "tile", explode(expr(f"if(is_query, {query_tiles}, {entry_tiles})"))
            )
            .drop("high", "wide")
        )
    search = partial(_search_tile, layout=layout)
    hits = [
        materialize(
            tiled_df.where(
                col("table").between(first_table, first_table + tables_per_pass - 1)
            )
            .groupBy(*cell_keys, "tile")
            .applyInArrow(lambda tile: search(tile), _HITS_SCHEMA)
        )
        for first_table in range(0, len(layout.tables), tables_per_pass)
    ]
    delete_materialized(grid_sizes)
    return hits


def _search_tile(tile: pa.Table, layout: IndexLayout) -> pa.Table:
    table = layout.tables[tile["table"][0].as_py()]
    cell = tile["cell"][0].as_py()
    entries = tile.filter(~pc.field("is_query")).sort_by("bucket")
    queries = tile.filter(pc.field("is_query"))
    entry_ids = entries["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    entry_vectors, entry_norms = layout.unpack(entries["vector"].combine_chunks())
    query_vectors, query_norms = layout.unpack(queries["vector"].combine_chunks())
    n_buckets = 2**layout.bits_within_cell
    sizes = np.bincount(entries["bucket"].to_numpy() % n_buckets, minlength=n_buckets)
    offsets = offsets_of(sizes)

    hits = [(query_ids[:0], entry_ids[:0], np.zeros(0))]
    chunk_size = max(_PAIRS_PER_BATCH // max(len(entries), n_buckets), 1)
    for start in range(0, len(queries), chunk_size):
        unit_vectors = (
            query_vectors[start : start + chunk_size]
            / query_norms[start : start + chunk_size, None]
        )
        query_rows, buckets = table.probes(
            unit_vectors, layout.budget, table.n_bits, cell, layout.cell_bits
        )
        buckets &= n_buckets - 1
        query_rows = np.repeat(query_rows + start, sizes[buckets])
        entry_rows = ranges(offsets[buckets], sizes[buckets])
        non_self_mask = query_ids[query_rows] != entry_ids[entry_rows]
        query_rows = query_rows[non_self_mask]
        entry_rows = entry_rows[non_self_mask]
        scores = _gather_dot_products(
            query_vectors, query_rows, entry_vectors, entry_rows
        ) / (query_norms[query_rows] * entry_norms[entry_rows])
        top_k = _select_top_k(query_rows, scores, entry_ids[entry_rows], layout.k)
        hits.append(
            (query_ids[query_rows[top_k]], entry_ids[entry_rows[top_k]], scores[top_k])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*hits)],
        ["query_id", "vec_id", "score"],
    )


def _gather_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    products = np.empty(len(left_rows))
    chunk_size = max(_CACHED_COMPONENTS // left.shape[1], 1)
    for chunk in (
        slice(start, start + chunk_size)
        for start in range(0, len(products), chunk_size)
    ):
        products[chunk] = row_dot_products(
            left.take(left_rows[chunk], 0), right.take(right_rows[chunk], 0)
        )
    return products


def _select_top_k(
    query_rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top ``k`` pairs by score. A query's pairs must be contiguous."""
    bounds = run_bounds(query_rows)
    remaining = scores.copy()
    # Masking each query's maximum k times is much cheaper than sorting all scores.
    for _ in range(k):
        remaining[
            remaining
            == np.repeat(np.maximum.reduceat(remaining, bounds[:-1]), np.diff(bounds))
        ] = -np.inf
    candidates = np.flatnonzero(remaining == -np.inf)
    candidates = candidates[
        np.lexsort([ids[candidates], -scores[candidates], query_rows[candidates]])
    ]
    bounds = run_bounds(query_rows[candidates])
    return candidates[ranges(bounds[:-1], np.minimum(np.diff(bounds), k))]
