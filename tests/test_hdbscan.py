"""Density clusters against a sequential version that walks one tree at a time."""

from __future__ import annotations

import random

import pytest

from headway.operators import hdbscan


def sequential(edges: list[tuple], least: int) -> set[frozenset]:
    """Clusters of a spanning forest ``(a, b, w)``, chosen by excess of mass."""
    root, members, parts = {}, {}, {}
    for a, b, _ in edges:
        for v in (a, b):
            root[v], members[v] = v, [v]

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b, w in sorted(edges, key=lambda e: (e[2], e[0], e[1])):
        ra, rb = find(a), find(b)
        parts[ra] = (w, parts.get(ra), parts.get(rb), members[ra], members[rb])
        members[ra] = members[ra] + members[rb]
        root[rb] = ra
    tops = [v for v in root if root[v] == v and len(members[v]) >= least]

    def best(node, inside, birth, may) -> tuple[float, list]:
        """Stability and clusters of the best choice for a cluster of points that begins at density ``birth``."""
        stability, held, within, chosen = 0.0, set(inside), 0.0, []
        while node:
            w, *kids = node
            density, kids = 1 / w, list(zip(kids[:2], kids[2:]))
            large = [kid for kid in kids if len(kid[1]) >= least]
            if len(large) == 2:
                stability += len(held) * (density - birth)
                for kid in large:
                    more, found = best(*kid, density, True)
                    within, chosen = within + more, chosen + found
                break
            gone = held - set(large[0][1]) if large else held
            stability += len(gone) * (density - birth)
            held = held - gone
            node = large[0][0] if large else None
        return (stability, [frozenset(inside)]) if may and stability >= within else (within, chosen)

    return {cluster for top in tops for cluster in best(parts[top], members[top], 0.0, len(tops) > 1)[1]}


@pytest.mark.parametrize("trees, size, least, block", [(1, 150, 5, 1024), (3, 90, 4, 16), (1, 300, 3, 32), (6, 4, 5, 1024), (2, 60, 2, 8)])
def test_clusters_of_a_forest(spark, monkeypatch, trees, size, least, block):
    monkeypatch.setattr(hdbscan, "BLOCK", block)
    monkeypatch.setattr(hdbscan.math, "isqrt", lambda n: 0)
    rng = random.Random(trees * size)
    # weights repeat, and dense groups of points stand apart
    edges = [(f"{t}_{rng.randrange(max(0, i - 9), i):03d}", f"{t}_{i:03d}", float(rng.choice([1, 2, 3, 5, 8, 13]) * (9 if i % 14 == 0 else 1)))
             for t in range(trees) for i in range(1, size)]
    tree = hdbscan.merge_tree(spark.createDataFrame(edges, "a string, b string, w double"))
    assert tree.count() == 2 * len(edges)
    clusters, members = hdbscan.condensed_clusters(tree, least)
    found: dict = {}
    for row in members.join(hdbscan.chosen_clusters(clusters), "cluster").where("chosen is not null").collect():
        found.setdefault(row.chosen, set()).add(row.vertex)
    assert {frozenset(group) for group in found.values()} == sequential(edges, least)


def test_no_points(spark):
    none = spark.createDataFrame([("a", None, None)], "stop_id string, latitude double, longitude double")
    assert [(r.stop_id, r.cluster_id) for r in hdbscan.hdbscan(none).collect()] == [("a", -1)]
    assert hdbscan.hdbscan(none.limit(0)).count() == 0
