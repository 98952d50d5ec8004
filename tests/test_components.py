"""Connected components agree with a brute-force union-find."""

from __future__ import annotations

import random

import pytest

from slotscope.operators.components import component_labels


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        if u == v:
            continue
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    nodes = {n for e in edges if e[0] != e[1] for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_graphs(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(250)]
    edges += [(i, i + 1) for i in range(1000, 1060)]  # a long chain
    edges += [(2000, 2000 + i) for i in range(1, 80)]  # a hub
    edges += [(5, 5)]  # a self loop only
    df = spark.createDataFrame(edges, "u long, v long")
    got = {r["node"]: r["label"] for r in component_labels(df).collect()}
    assert got == _union_find(edges)
