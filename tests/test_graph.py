"""Connected components on made-up link graphs, against union-find."""

import random

from netlens.operators.graph import connected_components


def _union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for scope, node, value in edges:
        a, b = find(("n", scope, node)), find(("v", scope, value))
        if a != b:
            parent[a] = b
    groups = {}
    for scope, node, _ in edges:
        groups.setdefault(find(("n", scope, node)), set()).add((scope, node))
    return {member: min(n for _, n in members) for members in groups.values() for member in members}


def test_long_chain_and_random_graph(spark):
    # A chain n00 - v0 - n01 - v1 - ... (one component, 60 hops) in scope "a",
    # plus a random sparse graph in scope "b".
    chain = [("a", f"n{i:02d}", f"v{i}") for i in range(60)] + [("a", f"n{i + 1:02d}", f"v{i}") for i in range(60)]
    rng = random.Random(3)
    other = [("b", f"m{rng.randint(0, 80):02d}", f"w{rng.randint(0, 60)}") for _ in range(120)]
    edges = chain + other
    df = spark.createDataFrame(edges, "scope string, node string, value string")
    got = {(r.scope, r.node): r.component for r in connected_components(df, ["scope"], "node", "value").collect()}
    assert got == _union_find(edges)
    assert {got[("a", f"n{i:02d}")] for i in range(61)} == {"n00"}
