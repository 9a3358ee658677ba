"""Traverse a self-referencing hierarchy to any depth.

Every public function takes ``edges``: one row per ``node`` with its ``parent``, which may be null
or reference a missing node. Traversal uses pointer jumping: each pass extends a node's walk up the
hierarchy with the walks already computed for its ancestors, quadrupling its length. A chain of a
million nodes therefore takes ten passes, and no row ever stores a full list of its ancestors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    struct,
    zeroifnull,
)

from tablewright.operators.bags import union_all
from tablewright.operators.joins import lookup, mark_matched
from tablewright.sources.scratch import (
    materialize,
    materialize_with_metrics,
    delete_materialized,
)

# Pointer jumps per pass. They all reuse one shuffle of the known walks, the main cost of a pass.
HOPS_PER_PASS = 3


def find_roots(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``depth`` for every node that is not on or below a cycle.

    A root is a node whose parent is null or unknown; its depth is 0.
    """
    return _completed_walks(_traverse_ancestors(edges)).selectExpr(
        "node", "reached AS root", "steps AS depth"
    )


def find_descendants(edges: DataFrame) -> DataFrame:
    """Find the nodes where ``marked`` is true and all their descendants. Cycles are allowed.

    Returns ``node``, the nearest marked ``ancestor``, the ``depth`` below it (0 for a marked node
    itself) and the ancestor's values for any additional columns of ``edges``.
    """
    pruned_edges = edges.selectExpr("node", "if(marked, NULL, parent) AS parent")
    marked = edges.where("marked").drop("parent", "marked")
    descendants = lookup(find_roots(pruned_edges), marked, {"root": "node"}, "inner")
    return descendants.withColumnRenamed("root", "ancestor")


def roll_up(edges: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Like ``find_roots``, with each column in ``measures`` summed over the node's subtree."""
    passes = _traverse_ancestors(materialize(edges), measures)
    subtotals = union_all(
        [
            passes[0].select("node", *measures),
            *(_propagate_subtotals(walks, measures) for walks in passes),
        ]
    )
    return (
        subtotals.unionByName(
            _completed_walks(passes).select("node", "reached", "steps"), True
        )
        .groupBy("node")
        .agg(
            F.max("reached").alias("root"),
            F.max("steps").alias("depth"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .where("depth IS NOT NULL")
    )


def find_cycles(edges: DataFrame) -> DataFrame:
    """Find the nodes that are on a cycle or descend from one.

    Returns ``node``, ``cycle_id`` (the minimum node id on the cycle it reaches),
    ``cycle_length`` and ``steps_to_cycle``, which is 0 for members of the cycle.
    """
    cyclic_walks = _active_walks(_traverse_ancestors(edges, keep=["parent"])[-1])
    members = _find_cycle_members(cyclic_walks)
    cycle_lengths = members.groupBy("cycle_id").agg(count("*").alias("cycle_length"))
    affected = lookup(cyclic_walks.select("node", "parent"), members, "node")
    descendants = find_descendants(
        affected.withColumn("marked", col("cycle_id").isNotNull())
    )
    return lookup(descendants, cycle_lengths, "cycle_id").selectExpr(
        "node", "cycle_id", "cycle_length", "depth AS steps_to_cycle"
    )


def _traverse_ancestors(
    edges: DataFrame, measures: Sequence[str] = (), keep: Sequence[str] = ()
) -> list[DataFrame]:
    """Return one DataFrame per pass with the walks it updated. The first covers all nodes.

    Each walk records the node ``reached`` after ``steps`` steps, the minimum node id visited
    (``lowest``) and the next node (``ahead``), which is null once the walk is complete. Traversal
    stops when a pass completes no walks, since any longer finite chain would contain a node whose
    walk completes in that pass. The ``keep`` columns are passed through, and ``measures``
    accumulate the subtotals propagated from descendants.
    """
    keep = [*measures, *keep]
    walks = known_walks = edges.selectExpr(
        "node",
        "node AS reached",
        "0L AS steps",
        "node AS lowest",
        "parent AS ahead",
        *keep,
    )
    passes, n_active = [], edges.count()
    while True:
        advanced, metrics = materialize_with_metrics(
            _advance_walks(walks, known_walks, keep),
            walks=count("*"),
            under_way=count("ahead"),
        )
        if metrics["walks"] != n_active:
            raise ValueError(
                "a hierarchy needs a unique key, but a parent occurs in several rows"
            )
        passes.append(advanced)
        if metrics["under_way"] in (0, metrics["walks"]):
            return passes
        walks = _active_walks(advanced)
        n_active = metrics["under_way"]
        known_walks = _completed_walks(passes).unionByName(walks)
        if measures:
            walks = _add_propagated_subtotals(
                walks, _propagate_subtotals(advanced, measures), measures
            )


def _completed_walks(passes: Sequence[DataFrame]) -> DataFrame:
    return union_all(passes).where("ahead IS NULL")


def _active_walks(walks: DataFrame) -> DataFrame:
    return walks.where("ahead IS NOT NULL")


def _advance_walks(
    walks: DataFrame, known_walks: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Extend each walk by appending the known walk of its next node, once per hop.

    A walk is complete when there is no such node. ``stop_<i>`` records the start node of hop *i*.
    """
    continuations = known_walks.selectExpr(
        "node", "struct(reached, steps, lowest, ahead) AS onward"
    )
    for hop in range(HOPS_PER_PASS):
        # Completed walks use their own node as the join key to avoid skew on null.
        keyed = walks.withColumn("route", coalesce("ahead", "node"))
        joined = lookup(
            keyed, continuations, {"route": "node"}, where=expr("ahead IS NOT NULL")
        )
        walks = joined.selectExpr(
            "node",
            "coalesce(onward.reached, reached) AS reached",
            "steps + coalesce(onward.steps + 1, 0) AS steps",
            "least(lowest, onward.lowest) AS lowest",
            "onward.ahead AS ahead",
            *keep,
            *(f"stop_{previous_hop}" for previous_hop in range(hop)),
            f"ahead AS stop_{hop}",
        )
    return walks


def _propagate_subtotals(walks: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Emit each walk's subtotals once for each ancestor in its ``stop_<i>`` columns.

    The number of levels covered by a walk's subtotals equals the length of one hop, so each
    ancestor receives only the levels it does not yet cover, each exactly once.
    """
    ancestors = array(*(f"stop_{hop}" for hop in range(HOPS_PER_PASS)))
    return walks.select(explode(ancestors).alias("node"), *measures).where(
        "node IS NOT NULL"
    )


def _add_propagated_subtotals(
    walks: DataFrame, subtotals: DataFrame, measures: Sequence[str]
) -> DataFrame:
    sums = struct(*(F.sum(name).alias(name) for name in measures))
    node_subtotals = subtotals.groupBy("node").agg(sums.alias("received"))
    totals = {
        name: zeroifnull(name) + zeroifnull(col("received")[name]) for name in measures
    }
    return walks.join(node_subtotals, "node", "left").withColumns(totals)


def _find_cycle_members(cyclic_walks: DataFrame) -> DataFrame:
    """Return ``node`` and ``cycle_id`` for the walks that start on a cycle.

    Each pass keeps only nodes that are the next node of some walk, which prunes the paths leading
    into cycles. Once no node is removed and no walk finds a lower node id, only complete cycles
    remain, each labelled with its minimum node id.
    """
    walks, superseded = cyclic_walks, []
    while True:
        flagged = mark_matched(walks, walks, {"node": "ahead"}, "targeted")
        advanced, metrics = materialize_with_metrics(
            _advance_walks(
                flagged.selectExpr("*", "lowest AS was"), walks, ["targeted", "was"]
            ),
            changed=expr("count_if(NOT targeted OR lowest <> was)"),
        )
        delete_materialized(*superseded)
        walks = advanced.where("targeted").drop("targeted", "was")
        superseded = [advanced]
        if not metrics["changed"]:
            return walks.selectExpr("node", "lowest AS cycle_id")
