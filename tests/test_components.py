"""Connected components against a plain union-find."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from wayside.operators.components import connected_components


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def run(spark, edges):
    df = spark.createDataFrame(edges, "src string, dst string")
    return {r["vertex"]: r["component"] for r in connected_components(df).collect()}


def test_long_chain_and_star(spark):
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]
    star = [("s000", f"s{i:03d}") for i in range(1, 30)]
    edges = chain + star + [("x1", "x2")]
    assert run(spark, edges) == union_find(edges)


@settings(max_examples=6, deadline=None)
@given(seed=st.integers(0, 1000))
def test_random_graphs(spark, seed):
    rng = random.Random(seed)
    names = [f"v{i:02d}" for i in range(40)]
    edges = [(rng.choice(names), rng.choice(names)) for _ in range(35)]
    edges = [(a, b) for a, b in edges if a != b] or [("v00", "v01")]
    assert run(spark, edges) == union_find(edges)
