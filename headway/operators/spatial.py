"""Spatial joins written as equi-joins on grid cells.

Spark has no spatial index, and a join on a geometric predicate alone plans as
a nested loop. Every join here first meets rows on a grid cell (a hash or
broadcast equi-join the optimizer can plan and AQE can split when a cell is
hot), then applies the exact predicate.

* ``polygon_lookup``  point in polygon: keys of the polygons strictly containing
  each point (even-odd ray casting; holes and on-edge points handled).
* ``radius_pairs`` / ``self_radius_pairs``  all pairs within a haversine radius.
* ``polygon_overlap``  planar intersection area of two polygon layers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.geo import EARTH_RADIUS_M, haversine_m, polygon_edges

# Default grid cell (degrees) for point-in-polygon lookups.
POLYGON_CELL_DEG = 0.01


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# --------------------------------------------------------------------------- #
# point in polygon
# --------------------------------------------------------------------------- #

def polygon_cells(polygons: DataFrame, key: str, geometry: str = "geometry",
                  cell_deg: float = POLYGON_CELL_DEG) -> DataFrame:
    """Grid cells that meet each polygon, with what a point in the cell needs to be tested.

    A cell keeps only the edges that pass through it. All others are summed up
    in one bit: take a point's eastward ray to the cell's eastern side, then
    follow that side north. The bit, ``odd``, says whether the boundary crosses
    the side an odd number of times above the cell. An edge through the cell that
    continues beyond the eastern side ends there at latitude ``beyond``. A
    boundary of any length is thus stored about once, however many cells it encloses.

    Output: ``cx, cy, candidates array<struct<key, odd, edges>>``, one row per cell.
    """
    size, pad = F.lit(cell_deg), cell_deg * 1e-6
    # each part is a polygon of its own: a point in two overlapping parts is inside
    parts = polygons.select(F.col(key).alias("key"), F.explode(geometry).alias("part")).distinct()
    edges = parts.select("key", F.xxhash64("part").alias("part"), F.explode(polygon_edges(F.array("part"))).alias("e"))
    west, east = F.least("e.x1", "e.x2"), F.greatest("e.x1", "e.x2")
    columns = edges.withColumn("cx", F.explode(F.sequence(F.floor((west - pad) / size), F.floor((east + pad) / size))))
    # sides are padded, so that a point that rounding puts outside its cell is still judged rightly
    left, right = F.col("cx") * size - pad, (F.col("cx") + 1) * size + pad
    x1, y1, x2, y2 = (F.col(f"e.{c}") for c in ("x1", "y1", "x2", "y2"))

    def height_at(x: Column) -> Column:
        """Latitude of the edge at ``x``, or at its end nearest to there."""
        share = (F.least(F.greatest(x, west), east) - x1) / (x2 - x1)
        return F.least(F.greatest(y1 + share * (y2 - y1), F.least(y1, y2)), F.greatest(y1, y2))

    enters = F.when(x1 == x2, y1).otherwise(height_at(left))
    leaves = F.when(x1 == x2, y2).otherwise(height_at(right))
    through = columns.where((west <= right) & (east >= left)).select(
        "key", "part", "cx", "e", F.floor((F.least(enters, leaves) - pad) / size).alias("low"),
        F.floor((F.greatest(enters, leaves) + pad) / size).alias("high"),
        F.when(x1 > right, y1).when(x2 > right, y2).alias("beyond"))
    # partitioned by column, which serves both the cells and the sums down each column
    listed = (through.withColumn("cy", F.explode(F.sequence("low", "high"))).repartition("key", "part", "cx")
              .groupBy("key", "part", "cx", "cy").agg(
                  F.collect_list(F.struct("e.*", "beyond")).alias("edges"),
                  F.count_if(F.col("beyond").isNotNull() & (F.col("cy") == F.col("low"))).alias("crossings")))
    down = Window.partitionBy("key", "part", "cx").orderBy(F.desc("cy"))
    below = F.sum("crossings").over(down.rowsBetween(Window.unboundedPreceding, 0))
    summed = listed.select("key", "cx", "cy", "edges", ((below - F.col("crossings")) % 2 == 1).alias("odd"),
                           (below % 2 == 1).alias("inner"), F.lead("cy").over(down).alias("next"))
    # cells that no edge passes through lie wholly inside or wholly outside
    gap = F.when(F.col("inner") & (F.col("next") < F.col("cy") - 1), F.sequence(F.col("next") + 1, F.col("cy") - 1))
    none = F.slice("edges", 1, 0)
    own = F.array(F.struct("cy", "odd", "edges"))
    inner = F.transform(F.coalesce(gap, F.array().cast("array<bigint>")),
                        lambda cy: F.struct(cy.alias("cy"), F.lit(True).alias("odd"), none.alias("edges")))
    cells = summed.select("key", "cx", F.explode(F.concat(own, inner)).alias("c")).select("key", "cx", "c.*")
    return cells.groupBy("cx", "cy").agg(F.collect_list(F.struct("key", "odd", "edges")).alias("candidates"))


def strictly_inside(candidate: Column, px: Column, py: Column) -> Column:
    """Even-odd test of a point against one candidate of its cell: inside, and not on any edge.

    Uses cross products only, so no division can fail. Summed over all rings
    of one part, the parity gives "inside the part and outside its holes".
    """
    def crosses(e: Column) -> Column:
        dy = e["y2"] - e["y1"]
        straddles = (e["y1"] > py) != (e["y2"] > py)
        d = (e["x1"] - px) * dy - (e["y1"] - py) * (e["x2"] - e["x1"])
        # an edge is met by the ray, by the way north along the cell's side, or by both
        return (straddles & (d * dy > 0)) != F.coalesce(e["beyond"] > py, F.lit(False))

    def on_edge(e: Column) -> Column:
        cross = (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])
        return ((cross == 0)
                & (px >= F.least(e["x1"], e["x2"])) & (px <= F.greatest(e["x1"], e["x2"]))
                & (py >= F.least(e["y1"], e["y2"])) & (py <= F.greatest(e["y1"], e["y2"])))

    edges = candidate["edges"]
    return ((F.size(F.filter(edges, crosses)) % 2 == 1) != candidate["odd"]) & ~F.exists(edges, on_edge)


def polygon_lookup(points: DataFrame, lon: str, lat: str, polygons: DataFrame, key: str,
                   geometry: str = "geometry", out: str = "within",
                   cell_deg: float = POLYGON_CELL_DEG) -> DataFrame:
    """Add ``out``: the keys of all polygons strictly containing each point.

    Every point row is kept once; a point outside all polygons, or with a null
    coordinate, gets an empty array. The cell table depends only on the
    polygon layer, so the optimizer broadcasts it when it is small and
    shuffles both sides otherwise.
    """
    cells = polygon_cells(polygons, key, geometry, cell_deg)
    size = F.lit(cell_deg)
    tagged = points.withColumn("_cx", F.floor(F.col(lon) / size)).withColumn(
        "_cy", F.floor(F.col(lat) / size))
    joined = tagged.join(cells, (tagged["_cx"] == cells["cx"]) & (tagged["_cy"] == cells["cy"]),
                         "left")
    px, py = F.col(lon), F.col(lat)
    hits = F.transform(
        F.filter(F.coalesce(F.col("candidates"), F.array()), lambda c: strictly_inside(c, px, py)),
        lambda c: c["key"])
    return joined.withColumn(out, F.array_distinct(hits)).drop("_cx", "_cy", "cx", "cy", "candidates")


# --------------------------------------------------------------------------- #
# radius joins
# --------------------------------------------------------------------------- #

def radius_cell_size(radius_m: float, max_abs_lat: float,
                     earth_radius_m: float = EARTH_RADIUS_M) -> tuple[float, float]:
    """Cell (width, height) in degrees such that points within ``radius_m`` lie
    in the same or adjacent cells.

    Height: a haversine distance is at least R·|Δφ|. Width: hav(d/R) ≥
    cos φ1 cos φ2 hav(Δλ), so |Δλ| ≤ 2 asin(sin(d/2R) / cos φmax), with φmax
    the largest latitude either point can have.
    """
    theta = radius_m / earth_radius_m
    height = math.degrees(theta) * 1.000001
    phi = math.radians(min(90.0, max_abs_lat + math.degrees(theta)))
    s = math.sin(theta / 2) / max(math.cos(phi), 1e-12)
    width = 360.0 if s >= 1 else math.degrees(2 * math.asin(s)) * 1.000001
    return width, height


def _columns_of(band: Column, radius_m: float, height: float) -> Column:
    """How many equal cells the latitude band is cut into around the globe.

    Each is wide enough that points of this and the adjacent bands within
    ``radius_m`` lie in the same or in adjacent cells (see ``radius_cell_size``).
    """
    furthest = F.least(F.lit(90.0), (F.greatest(F.abs(band), F.abs(band + 1)) + 1) * height)
    s = math.sin(radius_m / EARTH_RADIUS_M / 2) / F.greatest(F.cos(F.radians(furthest)), F.lit(1e-12))
    reach = F.degrees(2 * F.asin(F.least(s, F.lit(1.0)))) * 1.000001
    return F.greatest(F.lit(1), F.floor(360 / reach))


def radius_pairs(left: DataFrame, left_lat: str, left_lon: str,
                 right: DataFrame, right_lat: str, right_lon: str,
                 radius_m: float, distance_col: str = "distance_m") -> DataFrame:
    """All (left, right) row pairs whose haversine distance is at most ``radius_m``.

    Rows with a null coordinate never pair. The grid has bands of latitude, each
    with cells of its own width, and closes at 180 degrees: points near a pole
    do not widen the cells elsewhere. ``right`` is copied into the neighbouring
    cells of its own and the adjacent bands (pass the smaller side there); every pair
    within the radius then meets exactly once, in the left row's cell. Column names
    of the two sides must not clash.
    """
    left = left.where(F.col(left_lat).isNotNull() & F.col(left_lon).isNotNull())
    right = right.where(F.col(right_lat).isNotNull() & F.col(right_lon).isNotNull())
    height = math.degrees(radius_m / EARTH_RADIUS_M) * 1.000001 or 1e-6

    def cell(lon: str, columns: str) -> Column:
        return F.least(F.floor(F.pmod(F.col(lon), F.lit(360.0)) * F.col(columns) / 360), F.col(columns) - 1)

    lcell = (left.withColumn("_gy", F.floor(F.col(left_lat) / height))
             .withColumn("_gn", _columns_of(F.col("_gy"), radius_m, height))
             .withColumn("_gx", cell(left_lon, "_gn")))
    band = F.floor(F.col(right_lat) / height)
    near = F.array_distinct(F.array(*[F.pmod(F.col("_hc") + d, F.col("_hn")) for d in (-1, 0, 1)]))
    rcell = (right.withColumn("_hy", F.explode(F.array(band - 1, band, band + 1)))
             .withColumn("_hn", _columns_of(F.col("_hy"), radius_m, height))
             .withColumn("_hc", cell(right_lon, "_hn"))
             .withColumn("_hx", F.explode(near)))
    joined = lcell.join(rcell, (lcell["_gx"] == rcell["_hx"]) & (lcell["_gy"] == rcell["_hy"]))
    dist = haversine_m(F.col(left_lat), F.col(left_lon), F.col(right_lat), F.col(right_lon))
    return (joined.withColumn(distance_col, dist)
            .where(F.col(distance_col) <= F.lit(radius_m))
            .drop("_gx", "_gy", "_gn", "_hx", "_hy", "_hn", "_hc"))


def self_radius_pairs(points: DataFrame, key: str, lat: str, lon: str, radius_m: float,
                      a_col: str = "a", b_col: str = "b",
                      distance_col: str = "distance_m") -> DataFrame:
    """Unordered pairs of distinct keys within ``radius_m``, written with a < b."""
    pts = points.select(F.col(key).alias("_k"), F.col(lat).alias("_lat"), F.col(lon).alias("_lon"))
    other = pts.select(F.col("_k").alias("_k2"), F.col("_lat").alias("_lat2"),
                       F.col("_lon").alias("_lon2"))
    pairs = radius_pairs(pts, "_lat", "_lon", other, "_lat2", "_lon2", radius_m, distance_col)
    return pairs.where(F.col("_k") < F.col("_k2")).select(
        F.col("_k").alias(a_col), F.col("_k2").alias(b_col), distance_col)


# --------------------------------------------------------------------------- #
# polygon overlap
# --------------------------------------------------------------------------- #

def _edge_rows(polygons: DataFrame, key: str, geometry: str) -> DataFrame:
    return polygons.select(F.col(key).alias("key"),
                           F.explode(polygon_edges(geometry, oriented=True)).alias("e")).select(
        "key", F.col("e.x1").alias("x1"), F.col("e.y1").alias("y1"),
        F.col("e.x2").alias("x2"), F.col("e.y2").alias("y2"))


def polygon_area(polygons: DataFrame, key: str, geometry: str = "geometry",
                 area_col: str = "area") -> DataFrame:
    """Planar area of each polygon feature (holes subtracted), in squared degrees.

    Trapezoid sums use coordinates relative to the first vertex, which keeps
    the sum well conditioned far from the origin.
    """
    edges = polygon_edges(geometry, oriented=True)
    x0 = F.col("_e")[0]["x1"]
    y0 = F.col("_e")[0]["y1"]
    twice = F.aggregate(
        F.col("_e"), F.lit(0.0),
        lambda acc, e: acc + ((e["x1"] - x0) - (e["x2"] - x0)) * ((e["y1"] - y0) + (e["y2"] - y0)))
    return (polygons.select(F.col(key), edges.alias("_e"))
            .select(key, F.when(F.size("_e") > 0, twice / 2).otherwise(F.lit(0.0)).alias(area_col)))


def _min_line_integral(xa1, ya1, xa2, ya2, xb1, yb1, xb2, yb2, lo, hi) -> Column:
    """∫ min(ya(x), yb(x)) dx over [lo, hi] for two non-vertical segments' lines."""
    def at(x1, y1, x2, y2, x):
        return y1 + (x - x1) * (y2 - y1) / (x2 - x1)

    ya_l, ya_r = at(xa1, ya1, xa2, ya2, lo), at(xa1, ya1, xa2, ya2, hi)
    yb_l, yb_r = at(xb1, yb1, xb2, yb2, lo), at(xb1, yb1, xb2, yb2, hi)
    dl, dr = ya_l - yb_l, ya_r - yb_r
    min_l, min_r = F.least(ya_l, yb_l), F.least(ya_r, yb_r)
    width = hi - lo
    straight = width * (min_l + min_r) / 2
    t = dl / (dl - dr)
    xm = lo + t * width
    ym = ya_l + t * (ya_r - ya_l)
    split = (xm - lo) * (min_l + ym) / 2 + (hi - xm) * (ym + min_r) / 2
    return F.when(dl * dr >= 0, straight).otherwise(split)


def polygon_overlap(a: DataFrame, a_key: str, b: DataFrame, b_key: str,
                    geometry: str = "geometry", strip_deg: float = 0.005,
                    cell_deg: float = 0.05) -> DataFrame:
    """Planar intersection area of every overlapping (a, b) feature pair.

    With outer rings counter-clockwise and holes clockwise, the indicator of a
    polygon at (x, y) is Σ σ_e [y < y_e(x)] over its non-vertical edges, with
    σ_e = −sign(dx). Integrating the product of two indicators gives
    area(A ∩ B) = Σ_{a, b} σ_a σ_b ∫ min(y_a(x), y_b(x)) dx over the shared
    x-range of each edge pair, the terms below any common baseline cancelling.
    Candidate feature pairs meet on coarse bounding-box cells; edge pairs meet
    on narrow x-strips, so only edges sharing a strip are paired, and each
    strip integrates only its own slice of the shared range.

    Output: ``a_key, b_key, overlap_area`` (may be ~0 for touching shapes).
    """
    ea = _edge_rows(a, a_key, geometry)
    eb = _edge_rows(b, b_key, geometry)

    def boxes(edges: DataFrame) -> DataFrame:
        return edges.groupBy("key").agg(
            F.min(F.least("x1", "x2")).alias("minx"), F.max(F.greatest("x1", "x2")).alias("maxx"),
            F.min(F.least("y1", "y2")).alias("miny"), F.max(F.greatest("y1", "y2")).alias("maxy"))

    def box_cells(bx: DataFrame) -> DataFrame:
        size = F.lit(cell_deg)
        return (bx.withColumn("cx", F.explode(F.sequence(F.floor(F.col("minx") / size),
                                                         F.floor(F.col("maxx") / size))))
                .withColumn("cy", F.explode(F.sequence(F.floor(F.col("miny") / size),
                                                       F.floor(F.col("maxy") / size)))))

    ba, bb = boxes(ea), boxes(eb)
    ca = box_cells(ba).select(F.col("key").alias("ka"), "cx", "cy", F.col("minx").alias("ax0"),
                              F.col("maxx").alias("ax1"), F.col("miny").alias("ay0"),
                              F.col("maxy").alias("ay1"))
    cb = box_cells(bb).select(F.col("key").alias("kb"), "cx", "cy", F.col("minx").alias("bx0"),
                              F.col("maxx").alias("bx1"), F.col("miny").alias("by0"),
                              F.col("maxy").alias("by1"))
    pairs = (ca.join(cb, ["cx", "cy"])
             .where((F.col("ax0") < F.col("bx1")) & (F.col("bx0") < F.col("ax1"))
                    & (F.col("ay0") < F.col("by1")) & (F.col("by0") < F.col("ay1")))
             .select("ka", "kb", F.col("ax0").alias("ox"),
                     F.least("ay0", "by0").alias("oy"))
             .dropDuplicates(["ka", "kb"]))

    strip = F.lit(strip_deg)

    def striped(edges: DataFrame, prefix: str) -> DataFrame:
        nv = edges.where(F.col("x1") != F.col("x2"))
        return nv.select(
            F.col("key").alias("k" + prefix),
            F.col("x1").alias(prefix + "x1"), F.col("y1").alias(prefix + "y1"),
            F.col("x2").alias(prefix + "x2"), F.col("y2").alias(prefix + "y2"),
            F.explode(F.sequence(F.floor(F.least("x1", "x2") / strip),
                                 F.floor(F.greatest("x1", "x2") / strip))).alias("s"))

    sa, sb = striped(ea, "a"), striped(eb, "b")
    joined = sa.join(pairs, "ka").join(sb, ["kb", "s"])
    ox, oy = F.col("ox"), F.col("oy")
    xa1, xa2 = F.col("ax1") - ox, F.col("ax2") - ox
    xb1, xb2 = F.col("bx1") - ox, F.col("bx2") - ox
    ya1, ya2 = F.col("ay1") - oy, F.col("ay2") - oy
    yb1, yb2 = F.col("by1") - oy, F.col("by2") - oy
    s_lo = F.col("s") * strip - ox
    s_hi = (F.col("s") + 1) * strip - ox
    lo = F.greatest(F.least(xa1, xa2), F.least(xb1, xb2), s_lo)
    hi = F.least(F.greatest(xa1, xa2), F.greatest(xb1, xb2), s_hi)
    sign = -F.signum(xa2 - xa1) * -F.signum(xb2 - xb1)
    term = F.when(hi > lo, sign * _min_line_integral(xa1, ya1, xa2, ya2, xb1, yb1, xb2, yb2,
                                                      lo, hi)).otherwise(F.lit(0.0))
    return (joined.withColumn("_t", term)
            .groupBy(F.col("ka").alias(a_key), F.col("kb").alias(b_key))
            .agg(F.sum("_t").alias("overlap_area")))
