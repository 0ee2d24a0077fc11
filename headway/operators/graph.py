"""Stop graph and community detection as iterated DataFrame jobs.

Every algorithm here is a loop on the Spark driver whose body is joins and
aggregations over edge and label tables; only scalars (a modularity value, a
count of changed edges) come back to the driver. Each round's labels are
materialised with ``cut_lineage`` so plans and retries stay short.

* ``stop_graph``            stops sharing routes, weight = shared routes.
* ``connected_components``  alternating large-star / small-star rounds
  (Kiveris et al. 2014), O(log² n) rounds.
* ``louvain``               local moves and aggregation (Blondel et al. 2008),
  with twins, such as stops served by the same routes, moving as one node.
* ``leiden``                Louvain with a refinement step that splits each
  community into well-connected parts before aggregation, and a final split,
  so every community is connected (Traag, Waltman and van Eck 2019, with the
  best part instead of a random one).
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.operators.service import service_tier
from headway.session import cut_lineage, materialize, tidy

# --------------------------------------------------------------------------- #
# graph
# --------------------------------------------------------------------------- #

def stop_graph(stop_routes: DataFrame) -> DataFrame:
    """Undirected edges ``(src, dst, weight)``, ``src < dst`` in byte order,
    weight = number of distinct routes serving both stops.

    The result is by definition every pair of stops on a common route, so
    its size grows with the square of stops per route. The self-join is on
    ``route_id``; AQE's skew-join handling splits a route with many stops
    across tasks.
    """
    sr = (stop_routes.select("stop_id", "route_id")
          .where(F.col("stop_id").isNotNull() & F.col("route_id").isNotNull()).distinct())
    a = sr.select(F.col("route_id"), F.col("stop_id").alias("src"))
    b = sr.select(F.col("route_id"), F.col("stop_id").alias("dst"))
    pairs = a.join(b, "route_id").where(F.col("src") < F.col("dst"))
    return pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def _undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    return e.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _large_star(e: DataFrame) -> DataFrame:
    d = _both_ways(e)
    m = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = d.where(F.col("v") > F.col("u")).join(m, "u").select(
        F.col("v").alias("x"), "m")
    # duplicates are harmless here: the small-star step that follows groups and
    # ends with a distinct
    return out.select(F.least("x", "m").alias("a"), F.greatest("x", "m").alias("b")).where(
        F.col("a") != F.col("b"))


def _small_star(e: DataFrame) -> DataFrame:
    d = _both_ways(e).where(F.col("v") < F.col("u"))
    m = d.groupBy("u").agg(F.min("v").alias("m"))
    spokes = d.join(m, "u").select(F.col("v").alias("x"), "m")
    centre = m.select(F.col("u").alias("x"), "m")
    out = spokes.unionByName(centre)
    return out.select(F.least("x", "m").alias("a"), F.greatest("x", "m").alias("b")).where(
        F.col("a") != F.col("b")).distinct()


@tidy
def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 60) -> DataFrame:
    """``(node, component)`` for every node on an edge; component = smallest
    node id (byte order) reachable from it.

    Rounds alternate large-star and small-star until the edges form stars:
    no edge's smaller end is another edge's larger end, and no node hangs off
    two centres. One small job per round checks both.
    """
    e = cut_lineage(_undirected(edges, src, dst))
    for _ in range(max_rounds):
        e = cut_lineage(_small_star(_large_star(e)))
        roles = (e.select(F.col("a").alias("node"), F.lit(0).alias("leaf"))
                 .unionByName(e.select(F.col("b").alias("node"), F.lit(1).alias("leaf"))))
        per_node = roles.groupBy("node").agg(F.sum("leaf").alias("centres"),
                                             F.count(F.lit(1)).alias("edges"))
        # a star: every leaf hangs off exactly one centre and no centre is a leaf
        if per_node.where((F.col("centres") > 1)
                          | ((F.col("centres") == 1) & (F.col("edges") > 1))).isEmpty():
            break
    else:
        raise RuntimeError("connected components did not converge")
    leaves = e.select(F.col("b").alias("node"), F.col("a").alias("component"))
    roots = e.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return leaves.unionByName(roots)


# --------------------------------------------------------------------------- #
# modularity communities
# --------------------------------------------------------------------------- #

class _Graph:
    """Weighted graph at one aggregation level: directed link copies
    ``(u, v, w)`` with u != v, and per-node ``(node, k)`` with the weight of all
    its links, those inside it counted twice. Half the sum of ``k`` is ``m``."""

    def __init__(self, links: DataFrame, nodes: DataFrame, m: float):
        self.links, self.nodes, self.m = links, nodes, m

    @staticmethod
    def from_edges(edges: DataFrame) -> "_Graph":
        e = (edges.select(F.col("src").alias("a"), F.col("dst").alias("b"),
                          F.col("weight").cast("double").alias("w"))
             .where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))))
        e = e.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "w").groupBy(
            "a", "b").agg(F.sum("w").alias("w"))
        links = cut_lineage(
            e.select(F.col("a").alias("u"), F.col("b").alias("v"), "w").unionByName(
                e.select(F.col("b").alias("u"), F.col("a").alias("v"), "w")))
        nodes, stats = materialize(links.groupBy(F.col("u").alias("node")).agg(F.sum("w").alias("k")),
                                   total=F.sum("k"))
        return _Graph(links, nodes, float(stats["total"] or 0.0) / 2.0)

    def alone(self) -> DataFrame:
        """Every node as its own community."""
        return self.nodes.select("node", F.col("node").alias("c"))

    def labelled(self, comm: DataFrame) -> DataFrame:
        """Links with the communities of both ends, ``cu`` and ``cv``."""
        return (self.links.join(comm.select(F.col("node").alias("u"), F.col("c").alias("cu")), "u")
                .join(comm.select(F.col("node").alias("v"), F.col("c").alias("cv")), "v"))

    def inside(self, comm: DataFrame, resolution: float) -> float:
        """Modularity but for the links inside nodes, which moves do not change."""
        links = self.labelled(comm).where("cu = cv").agg(F.sum("w").alias("w"))
        squares = (self.nodes.join(comm, "node").groupBy("c").agg(F.sum("k").alias("k"))
                   .agg(F.sum(F.col("k") * F.col("k")).alias("k2")))
        w, k2 = links.join(squares).first()
        return (w or 0.0) / (2 * self.m) - resolution * (k2 or 0.0) / (4 * self.m * self.m) if self.m else 0.0

    def value(self, weight: Column, k: Column, total: Column, resolution: float) -> Column:
        """Modularity that a node of degree ``k`` adds to a community it is no part of."""
        return weight / self.m - F.lit(resolution) * k * total / (2 * self.m * self.m)

    def wishes(self, comm: DataFrame, active: DataFrame | None, resolution: float) -> DataFrame:
        """``(node, c, target, gain)`` of all nodes: where each ``active`` one would rather be, if anywhere."""
        state = self.nodes.join(comm, "node")
        totals = state.groupBy("c").agg(F.sum("k").alias("total"))
        links = self.links if active is None else self.links.join(active.select(F.col("node").alias("u")), "u", "left_semi")
        near = (links.join(comm.select(F.col("node").alias("v"), F.col("c").alias("cv")), "v")
                .groupBy(F.col("u").alias("node"), "cv").agg(F.sum("w").alias("w"))
                .join(state, "node").join(totals.select(F.col("c").alias("cv"), "total"), "cv"))
        other = F.struct((-self.value(F.col("w"), F.col("k"), F.col("total"), resolution)).alias("loss"), F.col("cv").alias("target"))
        near = near.groupBy("node").agg(F.min(F.when(F.col("cv") != F.col("c"), other)).alias("best"),
                                        F.sum(F.when(F.col("cv") == F.col("c"), F.col("w"))).alias("own"))
        stay = self.value(F.coalesce("own", F.lit(0.0)), F.col("k"), F.col("total") - F.col("k"), resolution)
        gain = -F.col("best.loss") - stay
        wish = gain > 1e-12
        return state.join(totals, "c").join(near, "node", "left").select(
            "node", "c", F.when(wish, F.col("best.target")).alias("target"), F.when(wish, gain).alias("gain"))

    def twins(self, resolution: float) -> DataFrame:
        """``(node, c)``: nodes that no best communities part get the same ``c``, their smallest node.

        Twins are linked with each other by their heaviest links, and with all other nodes alike.
        Where that link weighs more than chance would give, one of two twins in different
        communities always gains by joining the other, so they can move as one from the start.
        Hashes over a node's links and a link to itself as heavy as its heaviest tell twins.
        """
        own = self.links.groupBy("u").agg(F.max("w").alias("w")).select("u", F.col("u").alias("v"), "w")
        alike = self.links.unionByName(own).groupBy(F.col("u").alias("node")).agg(
            F.bit_xor(F.xxhash64("v", "w")).alias("h1"), F.bit_xor(F.xxhash64("w", "v")).alias("h2"), F.max("w").alias("w"))
        together = F.col("w") * 2 * self.m > F.lit(resolution) * F.col("k") * F.col("k")
        first = alike.groupBy("h1", "h2").agg(F.min("node").alias("first"))
        return self.nodes.join(alike, "node").join(first, ["h1", "h2"]).select(
            "node", F.when(together, F.col("first")).otherwise(F.col("node")).alias("c"))

    def aggregate(self, comm: DataFrame) -> "_Graph":
        """The graph whose nodes are the communities."""
        links = cut_lineage(self.labelled(comm).where("cu <> cv").groupBy(
            F.col("cu").alias("u"), F.col("cv").alias("v")).agg(F.sum("w").alias("w")))
        nodes = cut_lineage(self.nodes.join(comm, "node").groupBy(F.col("c").alias("node")).agg(F.sum("k").alias("k")))
        return _Graph(links, nodes, self.m)

    def split_disconnected(self, comm: DataFrame) -> DataFrame:
        """Split each community into its connected parts; part label = smallest node."""
        parts = connected_components(self.labelled(comm).where("cu = cv and u < v"), "u", "v")
        return comm.join(parts, "node", "left").select(
            "node", F.coalesce(F.col("component"), F.col("node")).alias("c"))


def _moved(wishes: DataFrame, does: Column) -> DataFrame:
    return wishes.select("node", F.when(does, F.col("target")).otherwise(F.col("c")).alias("c"),
                         does.alias("moved"), (F.col("target").isNotNull() & ~does).alias("waits"))


def local_moves(g: _Graph, comm: DataFrame, resolution: float) -> tuple[DataFrame, bool]:
    """Move nodes to the communities they gain most from, until no node would gain: a local optimum.

    In each round half of the nodes that want to move do so at once. If that
    does not raise modularity, only those move whose gain is the largest of all
    that leave or enter either of their communities: their gains add up. So
    modularity rises every round, and the rounds end. Only neighbours of moved nodes
    look around in the next round; all do before the end.
    """
    q, active, moved_any, round_no = g.inside(comm, resolution), None, False, 0
    while True:
        wishes, stats = materialize(g.wishes(comm, active, resolution), wishes=F.count("target"))
        if not stats["wishes"]:
            if active is None:
                return comm, moved_any
            active = None
            continue
        wants = F.col("target").isNotNull()
        half = wants & (F.pmod(F.xxhash64("node", F.lit(round_no)), F.lit(2)) == 0)
        after = _moved(wishes, half)
        new = g.inside(after, resolution)
        if new <= q + 1e-12:
            rank = F.struct("gain", "node")
            touched = wishes.where(wants).select(F.explode(F.array("c", "target")).alias("at"), rank.alias("rank"))
            first = touched.groupBy("at").agg(F.max("rank").alias("first"))
            best = (wishes.where(wants).join(first.select(F.col("at").alias("c"), F.col("first.node").alias("leaves")), "c")
                    .join(first.select(F.col("at").alias("target"), F.col("first.node").alias("enters")), "target")
                    .where("node = leaves and node = enters").select("node", F.lit(True).alias("goes")))
            after = cut_lineage(_moved(wishes.join(best, "node", "left"), F.coalesce("goes", F.lit(False))))
            new = g.inside(after, resolution)
        near = after.where("moved").select(F.col("node").alias("v"))
        active = g.links.join(near, "v", "left_semi").select(F.col("u").alias("node")).unionByName(after.where("waits").select("node"))
        comm, q, moved_any, round_no = after.select("node", "c"), new, True, round_no + 1


def refined(g: _Graph, comm: DataFrame, resolution: float) -> DataFrame:
    """Split each community into well-connected parts, grown from single nodes.

    Nodes start alone. One that is well connected to the rest of its community, and still alone,
    joins the part of it that adds most modularity, provided that part is well connected too: the links to the
    rest of the community weigh at least what chance would give. Nodes never leave a part again, so all parts are connected.
    Half of the nodes may join in a round; one whose best part is such a node itself waits. If several
    join one part and would together lower modularity, only the first does.
    """
    inner = cut_lineage(g.labelled(comm).where("cu = cv").select("u", "v", "w"))
    totals = g.nodes.join(comm, "node").groupBy("c").agg(F.sum("k").alias("k_all"))
    state = g.nodes.join(comm, "node").join(totals, "c").select("node", "k", F.col("c").alias("community"), "k_all", F.col("node").alias("c"))
    state = cut_lineage(state)
    for round_no in itertools.count():
        of = state.select(F.col("node").alias("v"), F.col("c").alias("cv"))
        outward = (inner.join(state.select(F.col("node").alias("u"), F.col("c").alias("cu")), "u").join(of, "v")
                   .where("cu <> cv").groupBy(F.col("cu").alias("c")).agg(F.sum("w").alias("out")))
        parts = state.groupBy("c").agg(F.sum("k").alias("total"), F.count(F.lit(1)).alias("n"), F.first("k_all").alias("k_all")).join(outward, "c")
        parts = parts.where(F.col("out") >= F.lit(resolution) * F.col("total") * (F.col("k_all") - F.col("total")) / (2 * g.m))
        parts = parts.withColumn("joins", (F.col("n") == 1) & (F.pmod(F.xxhash64("c", F.lit(round_no)), F.lit(2)) == 0))
        single = parts.where("n = 1").select(F.col("c").alias("u"), F.col("total").alias("k"), "joins")
        near = (inner.join(single, "u").join(of, "v").groupBy(F.col("u").alias("node"), "cv", "k", "joins").agg(F.sum("w").alias("w"))
                .join(parts.select(F.col("c").alias("cv"), "total", F.col("joins").alias("away")), "cv"))
        near = near.withColumn("gain", g.value(F.col("w"), F.col("k"), F.col("total"), resolution)).where("gain > 1e-12")
        choice = near.groupBy("node", "joins").agg(F.max(F.struct("gain", "cv", "k", "away")).alias("best")).select("node", "joins", "best.*")
        entering = F.col("joins") & ~F.col("away")
        same = Window.partitionBy("cv", entering)
        both = F.pow(F.sum("k").over(same), 2) - F.sum(F.col("k") * F.col("k")).over(same)
        joint = F.sum("gain").over(same) - F.lit(resolution) * both / (4 * g.m * g.m)
        goes = entering & ((joint > 0) | (F.max(F.struct("gain", "node")).over(same)["node"] == F.col("node")))
        state, stats = materialize(
            state.join(choice.select("node", goes.alias("goes"), "cv"), "node", "left")
            .select("node", "k", "community", "k_all", F.when(F.col("goes"), F.col("cv")).otherwise(F.col("c")).alias("c"), F.col("cv").alias("wish")),
            wishes=F.count("wish"))
        state = state.drop("wish")
        if not stats["wishes"]:
            return state.select("node", "c")


def first_level(edges: DataFrame, resolution: float = 1.0) -> tuple[DataFrame, _Graph, DataFrame]:
    """The twins of an edge list, the graph between them and its first communities, which both methods start from."""
    g = _Graph.from_edges(edges)
    twins = cut_lineage(g.twins(resolution))
    g = g.aggregate(twins)
    return twins, g, cut_lineage(local_moves(g, g.alone(), resolution)[0])


def _communities(start: tuple[DataFrame, _Graph, DataFrame], resolution: float, refine: bool) -> DataFrame:
    twins, base, comm = start
    g, membership = base, base.alone().withColumnRenamed("node", "first")
    moved = True
    while moved:
        parts = cut_lineage(refined(g, comm, resolution)) if refine else comm
        membership = cut_lineage(membership.join(parts.withColumnRenamed("c", "part"), membership["c"] == parts["node"])
                                 .select("first", F.col("part").alias("c")))
        # the parts become the next level's nodes, each starting in its community
        begins = parts.join(comm.withColumnRenamed("c", "community"), "node").select(F.col("c").alias("node"), "community").distinct()
        g = g.aggregate(parts)
        comm, moved = local_moves(g, cut_lineage(begins.select("node", F.col("community").alias("c"))), resolution)
    membership = membership.join(comm.withColumnRenamed("c", "c2"), membership["c"] == comm["node"]).select(
        "first", F.col("c2").alias("c"))
    if refine:
        membership = base.split_disconnected(membership.withColumnRenamed("first", "node")).withColumnRenamed("node", "first")
    stops = twins.select(F.col("node").alias("stop_id"), F.col("c").alias("first")).join(membership, "first").select("stop_id", "c")
    return numbered(stops, "c", "community_id")


def numbered(assignment: DataFrame, label: str, out: str) -> DataFrame:
    """Replace string community labels by dense ``bigint`` ids in label order.

    Only the distinct labels (one per community) pass through the ordered
    window.
    """
    labels = assignment.select(label).distinct()
    ids = labels.select(label, F.row_number().over(Window.orderBy(label)).cast("bigint").alias(out))
    return assignment.join(ids, label).select("stop_id", out)


@tidy
def louvain(edges: DataFrame, resolution: float = 1.0, start: tuple[DataFrame, _Graph, DataFrame] | None = None) -> DataFrame:
    """Louvain communities of an undirected weighted graph ``(src, dst, weight)``.

    Returns ``(stop_id, community_id)`` for every node on an edge. No single node, and no
    community as a whole, can move to another one and raise modularity. ``start`` is the
    result of ``first_level``, if it is there already.
    """
    return _communities(start or first_level(edges, resolution), resolution, False)


@tidy
def leiden(edges: DataFrame, resolution: float = 1.0, start: tuple[DataFrame, _Graph, DataFrame] | None = None) -> DataFrame:
    """Leiden communities: like ``louvain``, but communities are taken apart into well-connected
    parts before these are moved as wholes, and every returned community is connected."""
    return _communities(start or first_level(edges, resolution), resolution, True)


# --------------------------------------------------------------------------- #
# comparing partitions
# --------------------------------------------------------------------------- #

def partition_modularity(edges: DataFrame, assignment: DataFrame, label: str = "community_id",
                         resolution: float = 1.0) -> DataFrame:
    """One row: communities, modularity and coverage (share of assigned stops in
    communities of at least 3) of an assignment over an undirected edge list."""
    e = edges.select("src", "dst", F.col("weight").cast("double").alias("w"))
    a = assignment.select("stop_id", F.col(label).alias("c"))
    total = e.agg(F.sum("w")).first()[0]
    mm = F.lit(float(total or 0.0))
    deg = (e.select(F.col("src").alias("stop_id"), "w")
           .unionByName(e.select(F.col("dst").alias("stop_id"), "w"))
           .groupBy("stop_id").agg(F.sum("w").alias("k")))
    ca = a.select(F.col("stop_id").alias("src"), F.col("c").alias("cs"))
    cb = a.select(F.col("stop_id").alias("dst"), F.col("c").alias("cd"))
    inside = (e.join(ca, "src").join(cb, "dst").where(F.col("cs") == F.col("cd"))
              .groupBy(F.col("cs").alias("c")).agg(F.sum("w").alias("lc")))
    per = (a.join(deg, "stop_id", "left").groupBy("c")
           .agg(F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("k", F.lit(0.0))).alias("dc"))
           .join(inside, "c", "left"))
    q = (F.coalesce("lc", F.lit(0.0)) / mm
         - F.lit(resolution) * F.pow(F.col("dc") / (F.lit(2.0) * mm), 2)) if total else F.lit(0.0)
    return per.agg(
        F.count(F.lit(1)).cast("bigint").alias("communities"),
        F.sum(q).alias("modularity"),
        (F.sum(F.when(F.col("n") >= 3, F.col("n")).otherwise(0)) / F.sum("n")).alias("coverage"))


def partition_quality(edges: DataFrame, assignments: dict[str, DataFrame],
                      margin: float = 0.05) -> DataFrame:
    """Per method: communities, modularity, coverage and which one is primary.

    ``leiden`` is primary when its coverage beats ``louvain``'s by more than
    ``margin``; otherwise the higher modularity wins, ``leiden`` on ties.
    """
    rows = None
    for method, assignment in assignments.items():
        one = partition_modularity(edges, assignment).withColumn("method", F.lit(method))
        rows = one if rows is None else rows.unionByName(one)
    stats = {r["method"]: r for r in rows.collect()}
    lv, ld = stats.get("louvain"), stats.get("leiden")
    if lv is not None and ld is not None:
        if ld["coverage"] - lv["coverage"] > margin:
            primary = "leiden"
        else:
            primary = "leiden" if ld["modularity"] >= lv["modularity"] else "louvain"
    else:
        primary = next(iter(stats))
    return rows.select("method", "communities", "modularity", "coverage",
                       (F.col("method") == F.lit(primary)).alias("primary"))


def cluster_summary(assignment: DataFrame, frequency: DataFrame,
                    label: str = "community_id") -> DataFrame:
    """Per community: stops, mean stop frequency (missing counts as 0), service tier."""
    j = assignment.select("stop_id", F.col(label).alias("cluster_id")).join(
        frequency.select("stop_id", "frequency"), "stop_id", "left")
    per = j.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("stop_count"),
        F.avg(F.coalesce("frequency", F.lit(0.0))).alias("mean_frequency"))
    return service_tier(per, "mean_frequency", decimals=6).select(
        F.col("cluster_id").cast("bigint"), "stop_count", "mean_frequency", "service_quality_tier")
