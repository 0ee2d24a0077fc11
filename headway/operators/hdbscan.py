"""HDBSCAN density clusters of stop locations (Campello, Moulavi and Sander 2013).

Every step is a Spark join or aggregation. The neighbour search is the grid radius
join, core distances come from each stop's sorted neighbour distances, and
the minimum spanning forest of the mutual-reachability graph is grown by
Borůvka rounds (each component takes its lightest outgoing edge). The order in which the
forest's edges join its parts is worked out in blocks of edges, side by side. The condensed tree
follows from part sizes and pointers to the parts above; clusters are chosen by excess of mass from the inside out.

The mutual-reachability graph only holds pairs within ``max_radius_m``: results equal
HDBSCAN's with all longer distances taken as infinite. Stops whose ``min_samples``-th neighbour
is further away are noise.
"""

from __future__ import annotations

import functools
import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.operators.graph import connected_components
from headway.operators.spatial import self_radius_pairs
from headway.session import cut_lineage, materialize, tidy


# Blocks of edges are merged in Python workers; ship this module's code with the
# task so workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Fewest edges to a block of merges; a power of two.
BLOCK = 256


def core_distances(pairs: DataFrame, points: DataFrame, min_samples: int) -> DataFrame:
    """Distance from each point to its ``min_samples``-th nearest point, itself
    included (null when fewer lie within the search radius)."""
    both = (pairs.select(F.col("a").alias("id"), "distance_m")
            .unionByName(pairs.select(F.col("b").alias("id"), "distance_m")))
    dists = both.groupBy("id").agg(F.sort_array(F.collect_list("distance_m")).alias("d"))
    k = min_samples - 1  # the point itself is the nearest, at distance 0
    core = F.lit(0.0) if k <= 0 else F.get(F.col("d"), k - 1)
    return points.select("id").join(dists, "id", "left").select(
        "id", F.when(F.lit(k <= 0), F.lit(0.0)).otherwise(core).alias("core"))


def _root_pointers(ptr: DataFrame) -> DataFrame:
    """Follow ``(c, p)`` pointers to their roots by pointer jumping.

    Each component points at the component across its lightest edge, so the
    pointers form trees whose roots are mutual pairs; the smaller member of
    each pair becomes the root.
    """
    other = ptr.select(F.col("c").alias("p"), F.col("p").alias("pp"))
    rooted = ptr.join(other, "p", "left").select(
        "c", F.when((F.col("pp") == F.col("c")) & (F.col("c") < F.col("p")), F.col("c"))
        .otherwise(F.col("p")).alias("p"))
    return _followed(rooted)


@tidy
def spanning_forest(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Minimum spanning forest ``(a, b, w)`` of an undirected weighted graph by Borůvka rounds.

    Each round every component picks its lightest outgoing edge (ties broken
    by ``(w, a, b)``, so weights act as distinct and the forest is unique);
    components joined by picked edges merge under one label found by
    pointer jumping.
    """
    e = cut_lineage(edges.select("a", "b", "w"))
    nodes = e.select(F.col("a").alias("node")).unionByName(e.select(F.col("b").alias("node"))).distinct()
    label = cut_lineage(nodes.select("node", F.col("node").alias("comp")))
    chosen = []
    for _ in range(max_rounds):
        la = label.select(F.col("node").alias("a"), F.col("comp").alias("ca"))
        lb = label.select(F.col("node").alias("b"), F.col("comp").alias("cb"))
        crossing = e.join(la, "a").join(lb, "b").where(F.col("ca") != F.col("cb"))
        sides = (crossing.select(F.col("ca").alias("comp"), "a", "b", "w", "ca", "cb")
                 .unionByName(crossing.select(F.col("cb").alias("comp"), "a", "b", "w", "ca", "cb")))
        best = sides.groupBy("comp").agg(F.min_by(F.struct("a", "b", "w", "ca", "cb"),
                                                  F.struct("w", "a", "b")).alias("e"))
        picked, stats = materialize(best.select(
            F.col("comp").alias("c"),
            F.when(F.col("comp") == F.col("e.ca"), F.col("e.cb")).otherwise(F.col("e.ca")).alias("p"),
            "e.a", "e.b", "e.w"), picks=F.count(F.lit(1)))
        if not stats["picks"]:
            break
        chosen.append(picked.select("a", "b", "w").distinct())
        roots = _root_pointers(picked.select("c", "p"))
        label = cut_lineage(label.join(roots, label["comp"] == roots["c"], "left").select(
            label["node"], F.coalesce(roots["p"], label["comp"]).alias("comp")))
    return functools.reduce(DataFrame.unionByName, chosen, e.where(F.lit(False)))


def merge_tree(forest: DataFrame) -> DataFrame:
    """How the trees of a spanning forest grow together, edge by edge in order of ``(w, a, b)``.

    Each row is a part that merges into a larger one: ``vertex`` (a single point) or ``merge`` (what an
    earlier edge made), its number of points ``size``, and the edge that takes it up: ``parent`` and its weight ``w``.

    Edges are numbered in order and cut into blocks. The points joined before a block begins are found
    for all blocks at once, as connected components. Every block then starts from them, apart from the others.
    """
    e, seen = materialize(forest.orderBy("w", "a", "b").withColumn("edge", F.monotonically_increasing_id()), edges=F.count(F.lit(1)))
    # the copies of edges for all blocks grow with edges / BLOCK, so blocks grow too
    block = max(BLOCK, 1 << (8 * math.isqrt(seen["edges"])).bit_length())
    e = e.withColumn("block", F.floor(F.col("edge") / block))
    blocks = [row[0] for row in e.select("block").distinct().orderBy("block").collect()]
    earlier = e.select("a", "b", "edge", F.explode(F.filter(F.lit(blocks).cast("array<long>"), lambda x: x > F.col("block"))).alias("block"))
    joined = connected_components(earlier.select(F.struct("block", F.col("a").alias("v")).alias("src"), F.struct("block", F.col("b").alias("v")).alias("dst")))
    joined = joined.select("node.block", "node.v", F.col("component.v").alias("part"))
    last = (earlier.join(joined, (earlier["block"] == joined["block"]) & (earlier["a"] == joined["v"]))
            .groupBy(joined["block"], "part").agg(F.max("edge").alias("merge")))
    parts = joined.groupBy("block", "part").agg(F.count(F.lit(1)).alias("size")).join(last, ["block", "part"])
    parts = joined.join(parts, ["block", "part"])
    for side in ("a", "b"):
        known = parts.select("block", F.col("v").alias(side), F.struct("part", "merge", "size").alias(f"in_{side}"))
        alone = F.struct(F.col(side).alias("part"), F.lit(None).cast("long").alias("merge"), F.lit(1).cast("long").alias("size"))
        e = e.join(known, ["block", side], "left").withColumn(f"in_{side}", F.coalesce(f"in_{side}", alone))
    return e.select("block", "edge", "w", "in_a", "in_b").groupBy("block").applyInPandas(
        _merge_block, "vertex string, merge long, size long, parent long, w double")


def _merge_block(edges: pd.DataFrame) -> pd.DataFrame:
    """Merges of one block of edges, starting from the parts that earlier edges made."""
    joined, held, out = {}, {}, []

    def find(part: str) -> str:
        while joined.get(part, part) != part:
            joined[part] = part = joined.get(joined[part], joined[part])
        return part

    for edge, w, a, b in edges.sort_values("edge")[["edge", "w", "in_a", "in_b"]].itertuples(index=False):
        roots = [find(side["part"]) for side in (a, b)]
        sizes = []
        for root, side in zip(roots, (a, b)):
            merge, size = held.get(root, (side["merge"], side["size"]))
            out.append((root if merge is None else None, merge, size, edge, w))
            sizes.append(size)
        joined[roots[1]] = roots[0]
        held[roots[0]] = edge, sum(sizes)
    return pd.DataFrame(out, columns=["vertex", "merge", "size", "parent", "w"]).astype({"merge": "Int64"})


def _followed(pointers: DataFrame) -> DataFrame:
    """``(c, p)`` with each ``p`` replaced by the end of its chain, where a row points to itself."""
    ptr = pointers
    while True:
        then = ptr.select(F.col("c").alias("p"), F.col("p").alias("pp"))
        jumped = ptr.join(then, "p", "left").select("c", F.coalesce("pp", "p").alias("p"), (F.col("pp") != F.col("p")).alias("changed"))
        ptr, stats = materialize(jumped, changed=F.count_if("changed"))
        ptr = ptr.select("c", "p")
        if not stats["changed"]:
            return ptr


def condensed_clusters(tree: DataFrame, min_cluster_size: int) -> tuple[DataFrame, DataFrame]:
    """Clusters of the condensed tree, and the points that fall out of each.

    Clusters are ``(cluster, above, size, stability)``: a cluster begins at the top of a tree, or where a merge
    joins two parts of at least ``min_cluster_size`` points; ``above`` is the cluster it was part of. Stability
    sums, over its points, how much denser they get (one over distance) before they leave it. Points are ``(vertex, cluster)``.
    """
    density = 1.0 / F.greatest("w", F.lit(1e-9))
    merges, _ = materialize(tree.groupBy("parent").agg(F.first("w").alias("w"), F.sum("size").alias("size"), F.min("size").alias("smaller"))
                            .select(F.col("parent").alias("merge"), density.alias("density"), "size", (F.col("smaller") >= min_cluster_size).alias("splits")))
    up, _ = materialize(merges.join(tree.where("merge is not null").select("merge", F.col("parent").alias("up")), "merge", "left"))
    # points leave with the first merge above them that makes a part large enough
    leaves = _followed(up.select(F.col("merge").alias("c"), F.when(F.col("size") >= min_cluster_size, F.col("merge")).otherwise(F.coalesce("up", "merge")).alias("p")))
    large = up.where(F.col("size") >= min_cluster_size)
    above = merges.select(F.col("merge").alias("up"), F.col("density").alias("birth"), F.col("splits").alias("begins"))
    large, _ = materialize(large.join(above, "up", "left"))
    begins = F.coalesce("begins", F.lit(True))
    top = _followed(large.select(F.col("merge").alias("c"), F.when(begins, F.col("merge")).otherwise(F.col("up")).alias("p")))
    own = top.select(F.col("c").alias("merge"), F.col("p").alias("cluster"))
    points = (tree.where("vertex is not null").select("vertex", F.col("parent").alias("c")).join(leaves, "c")
              .select("vertex", F.col("p").alias("merge")).join(own, "merge").join(merges.select("merge", "density"), "merge"))
    points, _ = materialize(points.select("vertex", "cluster", "density"))
    heads = large.where(begins).select(F.col("merge").alias("cluster"), "up", "size", F.coalesce("birth", F.lit(0.0)).alias("birth"))
    heads, _ = materialize(heads.join(own.select(F.col("merge").alias("up"), F.col("cluster").alias("above")), "up", "left"))
    left = (points.select("cluster", "density", F.lit(1).cast("long").alias("size"))
            .unionByName(heads.where("above is not null").select(F.col("above").alias("cluster"), F.col("birth").alias("density"), "size")))
    left = left.groupBy("cluster").agg(F.sum(F.col("density") * F.col("size")).alias("density"), F.sum("size").alias("n"))
    clusters = heads.join(left, "cluster").select("cluster", "above", "size", (F.col("density") - F.col("n") * F.col("birth")).alias("stability"))
    return materialize(clusters)[0], points.select("vertex", "cluster")


def chosen_clusters(clusters: DataFrame) -> DataFrame:
    """``(cluster, chosen)``: the cluster by excess of mass that each one is part of.

    A cluster is chosen if it is at least as stable as the best choice among the clusters within it,
    decided from the innermost outwards. A single tree's top is never chosen; with more trees, each may be.
    """
    several = clusters.where("above is null").limit(2).count() > 1
    inner = clusters.groupBy(F.col("above").alias("cluster")).agg(F.count(F.lit(1)).alias("waits"))
    state = clusters.join(inner, "cluster", "left").select(
        "cluster", "above", "stability", F.coalesce("waits", F.lit(0)).alias("waits"), F.lit(0.0).alias("within"),
        F.lit(None).cast("double").alias("best"), F.lit(False).alias("wins"))
    wins = (F.lit(several) | F.col("above").isNotNull()) & (F.col("stability") >= F.col("within"))
    ready = F.col("best").isNull() & (F.col("waits") == 0)
    state, stats = materialize(state, open=F.count_if(F.col("best").isNull()))
    while stats["open"]:
        state = state.select("cluster", "above", "stability", "waits", "within", F.when(ready, F.when(wins, F.col("stability")).otherwise(F.col("within"))).otherwise(F.col("best")).alias("best"),
                             F.when(ready, wins).otherwise(F.col("wins")).alias("wins"), ready.alias("now"))
        done = state.where("now and above is not null").groupBy(F.col("above").alias("cluster")).agg(F.count(F.lit(1)).alias("n"), F.sum("best").alias("sum"))
        state = state.join(done, "cluster", "left").select(
            "cluster", "above", "stability", (F.col("waits") - F.coalesce("n", F.lit(0))).alias("waits"),
            (F.col("within") + F.coalesce("sum", F.lit(0.0))).alias("within"), "best", "wins")
        state, stats = materialize(state, open=F.count_if(F.col("best").isNull()))
    outer = state.select("cluster", "above", F.when(F.col("wins"), F.col("cluster")).alias("chosen"))
    outer, stats = materialize(outer, open=F.count_if(F.col("above").isNotNull()))
    while stats["open"]:  # each looks twice as far outwards as before; the outermost winner stays
        then = outer.select(F.col("cluster").alias("above"), F.col("above").alias("next"), F.col("chosen").alias("further"))
        outer = outer.join(then, "above", "left").select("cluster", F.col("next").alias("above"), F.coalesce("further", "chosen").alias("chosen"))
        outer, stats = materialize(outer, open=F.count_if(F.col("above").isNotNull()))
    return outer.select("cluster", "chosen")


@tidy
def hdbscan(points: DataFrame, key: str = "stop_id", lat: str = "latitude", lon: str = "longitude",
            min_cluster_size: int = 5, min_samples: int = 3,
            max_radius_m: float = 800.0) -> DataFrame:
    """``(stop_id, cluster_id, core_distance_m)`` with ``cluster_id`` -1 for noise.

    Cluster ids are dense ``bigint`` numbers; stops without coordinates are noise.
    """
    pts = points.select(F.col(key).alias("id"), F.col(lat).alias("lat"), F.col(lon).alias("lon"))
    located = pts.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    pairs = cut_lineage(self_radius_pairs(located, "id", "lat", "lon", max_radius_m))
    core = cut_lineage(core_distances(pairs, located, min_samples))
    ca = core.select(F.col("id").alias("a"), F.col("core").alias("core_a"))
    cb = core.select(F.col("id").alias("b"), F.col("core").alias("core_b"))
    reach = (pairs.join(ca, "a").join(cb, "b")
             .where(F.col("core_a").isNotNull() & F.col("core_b").isNotNull())
             .select("a", "b", F.greatest("core_a", "core_b", "distance_m").alias("w"))
             .where(F.col("w") <= F.lit(max_radius_m)))
    clusters, members = condensed_clusters(cut_lineage(merge_tree(spanning_forest(reach))), min_cluster_size)
    chosen = members.join(chosen_clusters(clusters), "cluster").where("chosen is not null")
    numbers = chosen.groupBy("chosen").agg(F.min("vertex").alias("first")).select(
        "chosen", F.row_number().over(Window.orderBy("first")).cast("bigint").alias("cluster_id"))
    labels = chosen.join(numbers, "chosen").select(F.col("vertex").alias("id"), "cluster_id")
    return (pts.select("id").join(labels, "id", "left").join(core, "id", "left")
            .select(F.col("id").alias(key), F.coalesce("cluster_id", F.lit(-1)).cast("bigint")
                    .alias("cluster_id"), F.col("core").alias("core_distance_m")))
