"""Test hierarchy and connected-component operators against pure-Python implementations."""

import random
from collections import Counter, defaultdict

import pytest

from tablewright.operators import hierarchy
from tablewright.operators.duplicates import connected_components
from tests.support import assert_rows, make_df


@pytest.fixture(scope="module")
def parents():
    """Parent map: a deep chain, a long cycle with a tail, a star, a self-loop and random edges."""
    rng = random.Random(3)
    edges = {i: i - 1 for i in range(1, 300)}
    edges |= {1000 + i: 1000 + (i + 1) % 280 for i in range(280)}
    edges |= {2000 + i: 2001 + i for i in range(1100)} | {3100: 1005}
    edges |= {4000 + i: 4000 for i in range(1, 200)} | {4000: None, -7: -7, -8: -7}
    edges |= {5000 + i: rng.choice([None, 1, *range(5000, 5100)]) for i in range(100)}
    return edges


def walk_ancestors(parents, node):
    """Return the path up from ``node`` and the index where it enters a cycle (None if acyclic)."""
    path = {}
    while node in parents and node not in path:
        path[node] = len(path)
        node = parents[node]
    return list(path), path.get(node)


def test_roll_up_computes_root_depth_and_subtree_sum_for_acyclic_nodes(spark, parents):
    paths = {node: walk_ancestors(parents, node) for node in parents}
    paths = {
        node: path for node, (path, cycle_start) in paths.items() if cycle_start is None
    }
    sums = Counter()
    for node, path in paths.items():
        sums.update(dict.fromkeys(path, node))
    edges_df = make_df(spark, "node int, parent int", parents.items()).selectExpr(
        "*", "node AS weight"
    )
    expected = [
        (node, path[-1], len(path) - 1, sums[node]) for node, path in paths.items()
    ]
    assert_rows(hierarchy.roll_up(edges_df, ["weight"]), expected)


@pytest.mark.parametrize("lowest, highest", [(-9, 9999), (1000, 3999)])
def test_detects_cycles_with_or_without_acyclic_components(
    spark, parents, lowest, highest
):
    parents = {
        node: parent for node, parent in parents.items() if lowest <= node <= highest
    }
    expected = []
    for node in parents:
        path, cycle_start = walk_ancestors(parents, node)
        if cycle_start is not None:
            expected.append(
                (node, min(path[cycle_start:]), len(path) - cycle_start, cycle_start)
            )
    edges_df = make_df(spark, "node int, parent int", parents.items())
    assert_rows(hierarchy.find_cycles(edges_df), expected)


def test_find_descendants_returns_nearest_marked_ancestor(spark, parents):
    marked = {20, 200, 1100, -7, 4100, 5050}
    expected = []
    for node in parents:
        path, _ = walk_ancestors(parents, node)
        matches = [
            (ancestor, depth)
            for depth, ancestor in enumerate(path)
            if ancestor in marked
        ]
        expected += [(node, *nearest) for nearest in matches[:1]]
    rows = [(node, parent, node in marked) for node, parent in parents.items()]
    edges_df = make_df(spark, "node int, parent int, marked boolean", rows)
    assert_rows(hierarchy.find_descendants(edges_df), expected)


def test_duplicate_parent_key_raises(spark):
    with pytest.raises(ValueError, match="unique key"):
        hierarchy.find_roots(
            make_df(spark, "node int, parent int", [(1, None), (1, 3), (2, 1)])
        )


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(150)] + [(500, 500 + i) for i in range(100)]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(110)
    ]
    groups = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = groups[a] | groups[b]
        groups.update(dict.fromkeys(merged, merged))

    actual = defaultdict(list)
    for node, component in connected_components(
        make_df(spark, "a int, b int", edges)
    ).collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(groups.values()))
    )
