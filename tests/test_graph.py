"""Call-graph components agree with a union-find over the same edges."""

import random

from callgrid.operators.graph import connected_components


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(11)
    nodes = list(range(1, 301))
    # A hub linked to many nodes, a long chain, random edges and isolated nodes.
    edges = [(1, rng.randint(2, 120)) for _ in range(150)]
    edges += [(i, i + 1) for i in range(150, 220)]
    edges += [(rng.randint(121, 280), rng.randint(121, 280)) for _ in range(60)]
    edges += [(5, 5)]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "id bigint"),
        spark.createDataFrame(edges, "src bigint, dst bigint"),
    ).collect()
    expected = _union_find(nodes, [(a, b) for a, b in edges if a != b])
    assert {r["user_id"]: r["component"] for r in got} == {n: min(k for k in nodes if expected[k] == expected[n]) for n in nodes}
