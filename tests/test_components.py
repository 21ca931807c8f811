"""Components of chains, stars and random graphs against a union-find."""

from __future__ import annotations

import random

from larder.operators.components import component_labels, connected_components


def _expected(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {x: find(x) for x in parent}


def test_a_long_chain_is_one_group(spark):
    chain = [(k, k + 1) for k in range(1000)]
    got = component_labels(spark.createDataFrame(chain, "src long, dst long")).collect()
    assert len(got) == 1001
    assert {r.component for r in got} == {0}


def test_random_graph_matches_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(7, 7)]
    got = component_labels(spark.createDataFrame(edges, "src long, dst long")).collect()
    expected = _expected([e for e in edges if e[0] != e[1]])
    assert {r.node: r.component for r in got} == expected


def test_nodes_without_edges_are_their_own_component(spark):
    nodes = spark.createDataFrame([("a",), ("b",), ("b",), ("c",)], "node string")
    edges = spark.createDataFrame([("c", "b")], "src string, dst string")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "b", "c": "b"}
    empty = connected_components(nodes, edges.limit(0)).collect()
    assert {r.node: r.component for r in empty} == {"a": "a", "b": "b", "c": "c"}
