"""Entity resolution: merge duplicate records and remap the foreign keys that reference them."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, posexplode, struct, xxhash64

from tablewright.functions.columns import Names, as_names
from tablewright.model import Model
from tablewright.operators.joins import lookup
from tablewright.operators.rekey import remap_foreign_keys
from tablewright.sources.scratch import (
    materialize,
    materialize_with_metrics,
    delete_materialized,
)


@dataclass(frozen=True)
class MergeResult:
    """All ``tables`` after a merge, and the ``groups`` that were merged.

    ``groups`` has one row per member of a group of two or more: its key, ``survivor_id`` and
    ``group_size``.
    """

    tables: dict[str, DataFrame]
    groups: DataFrame


def merge_duplicates(
    model: Model,
    tables: Mapping[str, DataFrame],
    table_name: str,
    key: str,
    identifiers: Sequence[Column],
    prefer: Names = (),
) -> MergeResult:
    """Merge the rows of ``table_name`` that are transitively linked by shared identifiers.

    Two rows are linked if any of ``identifiers`` is equal and non-null in both. The survivor of
    each connected component is the row that sorts first by ``prefer``, then by the unique ``key``.
    Every foreign key in the model that references ``key`` is remapped to the survivors.
    """
    df = tables[table_name]
    members = lookup(
        connected_components(_build_identifier_edges(df, key, identifiers)),
        df.select(
            col(key).alias("node"), struct(*as_names(prefer), key).alias("standing")
        ),
        "node",
    )
    members = materialize(members)
    component_summary = members.groupBy("component").agg(
        F.min("standing")[key].alias("survivor_id"), count("*").alias("group_size")
    )
    groups = lookup(members, component_summary, "component")
    groups = materialize(
        groups.select(col("node").alias(key), "survivor_id", "group_size")
    )

    key_mapping = groups.where(col(key) != col("survivor_id")).select(
        key, "survivor_id"
    )
    survivors = lookup(df, key_mapping, key, "anti")
    return MergeResult(
        remap_foreign_keys(
            model, {**tables, table_name: survivors}, table_name, key, key_mapping
        ),
        groups,
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in the undirected ``edges`` (columns ``a``, ``b``).

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration relabels every node with the lowest-hash node among itself and
    its neighbours, then removes self-loops. The graph shrinks by a constant factor per iteration
    regardless of topology, and fully contracted components need no further work.
    """
    edges = materialize(edges)
    label_mappings = []
    for iteration in itertools.count():
        # Use each seed twice, so star subgraphs left by one iteration contract in the next.
        label_mapping = materialize(
            _find_min_hash_neighbours(edges, seed=iteration // 2)
        )
        label_mappings.append(label_mapping)
        previous_edges = edges
        for endpoint in ["a", "b"]:
            edges = lookup(
                edges, label_mapping, {endpoint: "node"}, keys_like=previous_edges
            )
            edges = edges.withColumn(endpoint, col("component")).drop("component")
        edges, metrics = materialize_with_metrics(
            edges.where("a <> b").distinct(), edges=count("*")
        )
        delete_materialized(previous_edges)
        if not metrics["edges"]:
            break

    components = label_mappings.pop()
    for label_mapping in reversed(label_mappings):
        final_labels = components.withColumnRenamed("component", "final")
        components = lookup(
            label_mapping, final_labels, {"component": "node"}
        ).selectExpr("node", "coalesce(final, component) AS component")
    return components


def _build_identifier_edges(
    df: DataFrame, key: str, identifiers: Sequence[Column]
) -> DataFrame:
    """Link rows that share an identifier to one representative, giving n - 1 edges for n rows."""
    values = array(*(identifier.cast("string") for identifier in identifiers))
    exploded = df.select(col(key).alias("a"), posexplode(values).alias("kind", "value"))
    exploded = exploded.where("value IS NOT NULL")
    representatives = (
        exploded.groupBy("kind", "value")
        .agg(_min_by_hash("a", seed=0).alias("b"), count("*").alias("holders"))
        .where("holders > 1")
    )
    return (
        lookup(exploded, representatives, ["kind", "value"], "inner")
        .where("a <> b")
        .select("a", "b")
    )


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, offer)")
    return candidates.groupBy("node").agg(
        _min_by_hash("offer", seed).alias("component")
    )


def _min_by_hash(column: str, seed: int) -> Column:
    return F.min(struct(xxhash64(lit(seed), column).alias("hash"), column))[column]
