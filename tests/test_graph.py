"""Stop graph, components and community detection."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from headway.operators import graph
from headway.operators.hdbscan import hdbscan

EDGES = "src string, dst string, weight double"


def two_triangles(spark):
    e = [("a", "b"), ("b", "c"), ("a", "c"), ("d", "e"), ("e", "f"), ("d", "f"), ("c", "d")]
    return spark.createDataFrame([(s, d, 1.0) for s, d in e], EDGES)


def groups(assignment, label="community_id"):
    out = {}
    for r in assignment.collect():
        out.setdefault(r[label], set()).add(r.stop_id)
    return sorted(sorted(g) for g in out.values())


def test_stop_graph_weights(spark):
    sr = spark.createDataFrame([("1", "A"), ("2", "A"), ("3", "A"), ("1", "B"), ("2", "B"), ("2", "B")],
                               "stop_id string, route_id string")
    got = {(r.src, r.dst): r.weight for r in graph.stop_graph(sr).collect()}
    assert got == {("1", "2"): 2.0, ("1", "3"): 1.0, ("2", "3"): 1.0}


def test_components_match_union_find(spark):
    rng = random.Random(11)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    on_edges = {n for e in edges for n in e if e[0] != e[1]}
    expected = {}
    for n in on_edges:
        expected.setdefault(find(n), set()).add(n)
    expected = {min(g): g for g in expected.values()}
    df = spark.createDataFrame([(a, b, 1.0) for a, b in edges], EDGES)
    got = {}
    for r in graph.connected_components(df).collect():
        got.setdefault(r.component, set()).add(r.node)
    assert got == expected


@pytest.mark.parametrize("method", [graph.louvain, graph.leiden])
def test_two_triangles(spark, method):
    edges = two_triangles(spark)
    assignment = method(edges)
    assert groups(assignment) == [["a", "b", "c"], ["d", "e", "f"]]
    q = graph.partition_modularity(edges, assignment).first()
    assert q.modularity == pytest.approx(5 / 14)
    assert q.communities == 2 and q.coverage == 1.0


def test_leiden_communities_are_connected(spark):
    rng = random.Random(5)
    edges = []
    for block in range(4):
        members = [f"b{block}_{i}" for i in range(8)]
        edges += [(a, b, 1.0) for i, a in enumerate(members) for b in members[i + 1:] if rng.random() < 0.6]
    edges += [("b0_0", "b1_0", 1.0), ("b1_1", "b2_1", 1.0), ("b2_2", "b3_2", 1.0), ("b3_3", "b0_3", 1.0)]
    df = spark.createDataFrame(edges, EDGES)
    assignment = graph.leiden(df)
    labels = {r.stop_id: r.community_id for r in assignment.collect()}
    for members in groups(assignment):
        inner = [(a, b) for a, b, _ in edges if a in members and b in members]
        seen, stack = {members[0]}, [members[0]]
        while stack:
            x = stack.pop()
            for a, b in inner:
                for u, v in ((a, b), (b, a)):
                    if u == x and v not in seen:
                        seen.add(v)
                        stack.append(v)
        assert seen == set(members)
    louvain_q = graph.partition_modularity(df, graph.louvain(df)).first().modularity
    leiden_q = graph.partition_modularity(df, assignment).first().modularity
    assert leiden_q > 0.4 and louvain_q > 0.4
    assert len(set(labels.values())) >= 3


def random_graph(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    pairs = {tuple(sorted(rng.sample(range(60), 2))) for _ in range(110)} | {(a, a + 1) for a in range(0, 59, 3)}
    return [(f"n{a:02d}", f"n{b:02d}", float(rng.randint(1, 4))) for a, b in sorted(pairs)]


@pytest.mark.parametrize("method, seed", [(graph.louvain, 1), (graph.leiden, 2)])
def test_no_community_gains_by_joining_another(spark, method, seed):
    edges = random_graph(seed)
    community = {r.stop_id: r.community_id for r in method(spark.createDataFrame(edges, EDGES)).collect()}

    def modularity(of: dict) -> float:
        m, inside, degree = sum(w for _, _, w in edges), 0.0, {}
        for a, b, w in edges:
            inside += w * (of[a] == of[b])
            for v in (a, b):
                degree[of[v]] = degree.get(of[v], 0.0) + w
        return inside / m - sum((d / (2 * m)) ** 2 for d in degree.values())

    reached = modularity(community)
    for a in set(community.values()):
        for b in set(community.values()) - {a}:
            assert modularity({v: b if c == a else c for v, c in community.items()}) <= reached + 1e-9


def test_local_moves_end_where_no_node_gains(spark):
    g = graph._Graph.from_edges(spark.createDataFrame(random_graph(3), EDGES))
    comm, moved = graph.local_moves(g, g.alone(), 1.0)
    assert moved and g.wishes(comm, None, 1.0).where("target is not null").count() == 0


def test_stops_of_the_same_routes_move_as_one(spark):
    # three routes in a row, each sharing two stops with the next one
    served = {f"s{i:02d}": {r for r in range(3) if 8 * r <= i < 8 * r + 10} for i in range(26)}
    edges = graph.stop_graph(spark.createDataFrame([(s, str(r)) for s, rs in served.items() for r in rs], "stop_id string, route_id string"))
    twins, g, comm = graph.first_level(edges)
    assert {r.node: r.c for r in twins.collect()} == {s: min(t for t in served if served[t] == served[s]) for s in served}
    assert g.nodes.count() == 5 and g.links.count() == 10
    # no single stop would rather be elsewhere
    stops = twins.withColumnRenamed("c", "first").join(comm.withColumnRenamed("node", "first"), "first").select("node", "c")
    assert graph._Graph.from_edges(edges).wishes(stops, None, 1.0).where("target is not null").count() == 0


def test_twins_stay_apart_where_chance_links_them_more(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("a", "c", 1.0), ("b", "c", 1.0), ("a", "d", 1.0), ("b", "d", 1.0)], EDGES)
    assert {r.node: r.c for r in graph._Graph.from_edges(edges).twins(1.0).collect()} == {"a": "a", "b": "a", "c": "c", "d": "d"}
    assert {r.node: r.c for r in graph._Graph.from_edges(edges).twins(1.2).collect()} == {n: n for n in "abcd"}


def test_badly_joined_community_is_taken_apart(spark):
    cliques = [[f"{c}{i}" for i in range(5)] for c in "xy"]
    edges = [(a, b, 1.0) for members in cliques for i, a in enumerate(members) for b in members[i + 1:]]
    edges += [("x0", "y0", 1.0), ("z0", "z1", 100.0), ("y1", "z0", 1.0)]  # one link holds the cliques together
    g = graph._Graph.from_edges(spark.createDataFrame(edges, EDGES))
    joined = g.nodes.select("node", F.when(F.col("node").startswith("z"), "z").otherwise("xy").alias("c"))
    parts = groups(graph.refined(g, joined, 1.0).withColumnRenamed("node", "stop_id"), "c")
    assert parts == [*cliques, ["z0", "z1"]]


def test_partition_quality_picks_one_primary(spark):
    edges = two_triangles(spark)
    good = graph.louvain(edges)
    single = good.withColumn("community_id", F.lit(1).cast("bigint"))
    rows = {r.method: r for r in graph.partition_quality(edges, {"louvain": single, "leiden": good}).collect()}
    assert rows["leiden"].primary and not rows["louvain"].primary
    assert sum(r.primary for r in rows.values()) == 1


def test_cluster_summary_tiers(spark):
    assignment = spark.createDataFrame([("1", 1), ("2", 1), ("3", 2), ("4", 3)],
                                       "stop_id string, community_id long")
    freq = spark.createDataFrame([("1", 1.0), ("2", 3.0), ("3", 0.5)], "stop_id string, frequency double")
    got = {r.cluster_id: (r.stop_count, r.mean_frequency, r.service_quality_tier)
           for r in graph.cluster_summary(assignment, freq).collect()}
    assert got == {1: (2, 2.0, "High"), 2: (1, 0.5, "Medium"), 3: (1, 0.0, "Low")}


def test_hdbscan_recovers_planted_groups(spark):
    rng = random.Random(2)
    rows = []
    centres = [(40.70, -73.90), (40.75, -73.80), (40.65, -73.85)]
    for g, (la, lo) in enumerate(centres):
        rows += [(f"g{g}_{i:02d}", la + rng.uniform(-0.0015, 0.0015), lo + rng.uniform(-0.0015, 0.0015))
                 for i in range(12)]
    rows += [(f"x{i}", 40.5 + 0.05 * i, -74.2) for i in range(4)]
    rows += [("nocoord", None, None)]
    pts = spark.createDataFrame(rows, "stop_id string, latitude double, longitude double")
    got = {r.stop_id: r.cluster_id for r in hdbscan(pts, min_cluster_size=5, min_samples=3,
                                                     max_radius_m=800.0).collect()}
    for g in range(3):
        labels = {got[f"g{g}_{i:02d}"] for i in range(12)}
        assert len(labels) == 1 and labels != {-1}
    assert len({got[f"g{g}_00"] for g in range(3)}) == 3
    assert all(got[f"x{i}"] == -1 for i in range(4)) and got["nocoord"] == -1


def test_spanning_forest_matches_kruskal(spark):
    from headway.operators.hdbscan import spanning_forest

    rng = random.Random(9)
    nodes = [f"n{i:02d}" for i in range(60)]
    edges = {}
    for _ in range(150):
        a, b = sorted(rng.sample(nodes, 2))
        edges[(a, b)] = float(rng.randint(1, 20))  # repeated weights on purpose
    rows = [(a, b, w) for (a, b), w in edges.items()]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    expected = set()
    for a, b, w in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
            expected.add((a, b))
    df = spark.createDataFrame(rows, "a string, b string, w double")
    got = {(r.a, r.b) for r in spanning_forest(df).collect()}
    assert got == expected
