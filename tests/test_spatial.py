"""Grid-based spatial joins against direct computation."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from headway.functions.geo import EARTH_RADIUS_M
from headway.operators.spatial import (
    polygon_area,
    polygon_cells,
    polygon_lookup,
    polygon_overlap,
    radius_pairs,
    self_radius_pairs,
)

GEOM = "key string, geometry array<array<array<array<double>>>>"
HOLED = [[[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]],
         [[1.0, 1.0], [1.0, 2.0], [2.0, 2.0], [2.0, 1.0], [1.0, 1.0]]]


def lookup(spark, polygons, points, cell=0.5):
    pts = spark.createDataFrame(points, "id string, lon double, lat double")
    polys = spark.createDataFrame(polygons, GEOM)
    out = polygon_lookup(pts, "lon", "lat", polys, "key", cell_deg=cell)
    return {r.id: sorted(r.within) for r in out.collect()}


def test_holes_and_boundaries(spark):
    got = lookup(spark, [("sq", [HOLED])], [
        ("a", 3.0, 3.0), ("b", 3.0, 1.0), ("c", 1.5, 1.5), ("d", 1.0, 1.5), ("e", 0.0, 2.0),
        ("f", 4.0, 4.0), ("g", None, 1.0), ("h", 9.0, 9.0)])
    assert got == {"a": ["sq"], "b": ["sq"], "c": [], "d": [], "e": [], "f": [], "g": [], "h": []}


def test_multipart_and_overlapping_features(spark):
    two_parts = [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]],
                 [[[5.0, 5.0], [6.0, 5.0], [6.0, 6.0], [5.0, 6.0], [5.0, 5.0]]]]
    big = [[[[-1.0, -1.0], [7.0, -1.0], [7.0, 7.0], [-1.0, 7.0]]]]  # ring left open on purpose
    got = lookup(spark, [("parts", two_parts), ("big", big)],
                 [("a", 0.5, 0.5), ("b", 5.5, 5.5), ("c", 3.0, 3.0)])
    assert got == {"a": ["big", "parts"], "b": ["big", "parts"], "c": ["big"]}


def _inside(poly, x, y):
    crossings, on_edge = 0, False
    for ring in poly:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            if (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) == 0 and min(x1, x2) <= x <= max(x1, x2) \
                    and min(y1, y2) <= y <= max(y1, y2):
                on_edge = True
            if (y1 > y) != (y2 > y) and ((x1 - x) * (y2 - y1) - (y1 - y) * (x2 - x1)) * (y2 - y1) > 0:
                crossings += 1
    return crossings % 2 == 1 and not on_edge


def test_random_stars_match_direct_ray_casting(spark):
    rng = random.Random(7)
    polygons = []
    for k in range(6):
        cx, cy = rng.uniform(0, 3), rng.uniform(0, 3)
        n = rng.randint(5, 14)
        ring = []
        for i in range(n):
            a = 2 * math.pi * i / n
            r = rng.uniform(0.3, 1.5)
            ring.append([round(cx + r * math.cos(a), 3), round(cy + r * math.sin(a), 3)])
        ring.append(ring[0])
        polygons.append((f"p{k}", [[ring]]))
    points = [(f"q{i}", round(rng.uniform(-1, 5), 2), round(rng.uniform(-1, 5), 2)) for i in range(400)]
    points += [(f"v{k}", polygons[k][1][0][0][1][0], polygons[k][1][0][0][1][1]) for k in range(6)]
    got = lookup(spark, polygons, points, cell=0.37)
    for pid, x, y in points:
        expected = sorted(k for k, geom in polygons if _inside(geom[0], x, y))
        assert got[pid] == expected, pid


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(a, 1.0)))


def test_radius_limit_is_inclusive_in_metres(spark):
    stops = spark.createDataFrame([("s", 40.75, -73.85)], "stop_id string, slat double, slon double")
    amen = spark.createDataFrame([(1, 40.7535, -73.85), (2, 40.7536, -73.85)],
                                 "amenity_id long, alat double, alon double")
    got = {r.amenity_id: r.distance_m for r in
           radius_pairs(stops, "slat", "slon", amen, "alat", "alon", 400.0).collect()}
    assert list(got) == [1] and abs(got[1] - 389.2) < 0.1


@pytest.mark.parametrize("base_lat", [40.7, -60.0])
def test_radius_pairs_match_brute_force(spark, base_lat):
    rng = random.Random(3)
    pts = [(f"s{i:03d}", base_lat + rng.uniform(0, 0.03), -73.9 + rng.uniform(0, 0.04)) for i in range(150)]
    pts += [("dup1", pts[0][1], pts[0][2]), ("nolat", None, -73.9)]
    df = spark.createDataFrame(pts, "id string, lat double, lon double")
    got = {(r.a, r.b): r.distance_m for r in self_radius_pairs(df, "id", "lat", "lon", 400.0).collect()}
    expected = {}
    for i, (a, la, lo) in enumerate(pts):
        for b, lb, lob in pts:
            if a < b and la is not None and lb is not None:
                d = _haversine(la, lo, lb, lob)
                if d <= 400.0:
                    expected[(a, b)] = d
    assert set(got) == set(expected)
    assert all(abs(got[k] - expected[k]) < 1e-6 for k in got)
    assert got[("dup1", "s000")] == 0.0


def test_radius_pairs_near_the_poles_and_across_180_degrees(spark):
    rng = random.Random(5)
    pts = [(f"w{i:03d}", -17.0 + rng.uniform(0, 0.02), (180 + rng.uniform(-0.01, 0.01) + 180) % 360 - 180) for i in range(80)]
    for pole in (90.0, -90.0):
        pts += [(f"p{pole}{i:02d}", pole - math.copysign(rng.uniform(0, 0.01), pole), rng.uniform(-180, 180)) for i in range(50)]
    pts += [("east", -17.0, 180.0), ("west", -17.0, -180.0), ("north", 90.0, 12.0), ("city", 40.7, -73.9), ("city2", 40.701, -73.9)]
    df = spark.createDataFrame(pts, "id string, lat double, lon double")
    got = [(r.a, r.b) for r in self_radius_pairs(df, "id", "lat", "lon", 400.0).collect()]
    expected = {(a, b) for a, la, lo in pts for b, lb, lob in pts if a < b and _haversine(la, lo, lb, lob) <= 400.0}
    assert len(got) == len(set(got)) and set(got) == expected
    assert ("east", "west") in expected and ("city", "city2") in expected


def test_a_long_boundary_is_not_copied_to_every_cell(spark):
    n = 20_000
    ring = [[2 + (1 + 0.2 * (i % 2)) * math.cos(2 * math.pi * i / n), 2 + (1 + 0.2 * (i % 2)) * math.sin(2 * math.pi * i / n)] for i in range(n)]
    polys = spark.createDataFrame([("gear", [[ring]])], GEOM)
    cells = polygon_cells(polys, "key", cell_deg=0.05).select(F.explode("candidates").alias("c")).select(F.size("c.edges").alias("n")).toPandas()
    assert (cells.n == 0).sum() > 500  # the inner cells
    assert cells.n.sum() < 12 * n and cells.n.max() < n / 20
    points = [("in", 2.0, 2.0), ("inner cell", 2.51, 1.49), ("out", 3.3, 2.0), ("corner", 0.9, 0.9)]
    assert lookup(spark, [("gear", [[ring]])], points, cell=0.05) == {"in": ["gear"], "inner cell": ["gear"], "out": [], "corner": []}


def overlap(spark, a, b):
    left = spark.createDataFrame(a, GEOM).withColumnRenamed("key", "ka")
    right = spark.createDataFrame(b, GEOM).withColumnRenamed("key", "kb")
    rows = polygon_overlap(left, "ka", right, "kb", strip_deg=0.7, cell_deg=1.5).collect()
    return {r.kb: r.overlap_area for r in rows if abs(r.overlap_area) > 1e-12}


def test_overlap_areas(spark):
    square = [[[[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]]]]
    others = [
        ("triangle", [[[[0.0, 0.0], [4.0, 0.0], [0.0, 4.0], [0.0, 0.0]]]]),
        ("shifted", [[[[2.0, 2.0], [6.0, 2.0], [6.0, 6.0], [2.0, 6.0], [2.0, 2.0]]]]),
        ("holed", [HOLED]),
        ("touching", [[[[4.0, 0.0], [8.0, 0.0], [8.0, 4.0], [4.0, 4.0], [4.0, 0.0]]]]),
        # stored clockwise on purpose
        ("clockwise", [[[[0.0, 0.0], [0.0, 2.0], [2.0, 2.0], [2.0, 0.0], [0.0, 0.0]]]]),
    ]
    got = overlap(spark, [("tract", square)], others)
    assert abs(got["triangle"] / 16 - 0.5) < 1e-12
    assert abs(got["shifted"] / 16 - 0.25) < 1e-12
    assert abs(got["holed"] / 16 - 0.9375) < 1e-12
    assert abs(got["clockwise"] / 16 - 0.25) < 1e-12
    assert "touching" not in got


def test_area_of_holed_polygon(spark):
    df = spark.createDataFrame([("h", [HOLED])], GEOM)
    assert polygon_area(df, "key").first()["area"] == pytest.approx(15.0)


def test_overlap_of_crossing_shapes_matches_grid_estimate(spark):
    diamond = [[[[2.0, -1.0], [5.0, 2.0], [2.0, 5.0], [-1.0, 2.0], [2.0, -1.0]]]]
    zigzag = [[[[0.0, 0.0], [1.0, 3.0], [2.0, 0.5], [3.0, 3.5], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0],
                [0.0, 0.0]]]]
    area = overlap(spark, [("a", diamond)], [("b", zigzag)])["b"]

    def inside(poly, x, y):
        return _inside(poly[0], x, y)

    n = 400
    hits = sum(inside(diamond, -1 + 6 * (i + 0.5) / n, -1 + 6 * (j + 0.5) / n)
               and inside(zigzag, -1 + 6 * (i + 0.5) / n, -1 + 6 * (j + 0.5) / n)
               for i in range(n) for j in range(n))
    assert area == pytest.approx(hits * 36 / n / n, rel=0.01)


def test_no_python_udf_or_nested_loop_in_spatial_plans(spark, capsys):
    pts = spark.createDataFrame([("a", 1.0, 1.0)], "id string, lon double, lat double")
    polys = spark.createDataFrame([("sq", [HOLED])], GEOM)
    polygon_lookup(pts, "lon", "lat", polys, "key").explain(mode="formatted")
    self_radius_pairs(pts.withColumn("lat2", F.col("lat")), "id", "lat", "lon", 400.0).explain()
    plan = capsys.readouterr().out
    assert "EvalPython" not in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_overlapping_parts_and_odd_coordinates(spark):
    from headway.functions.geo import parse_coordinate

    def square(a, b):
        return [[[a, a], [b, a], [b, b], [a, b], [a, a]]]

    shapes = spark.createDataFrame([("k", [square(0.0, 0.02), square(0.01, 0.03)])], "key string, geometry array<array<array<array<double>>>>")
    points = spark.createDataFrame([(0.015, 0.015), (0.005, 0.005), (0.025, 0.005)], "x double, y double")
    found = {r.x: r.within for r in polygon_lookup(points, "x", "y", shapes, "key").collect()}
    assert found == {0.015: ["k"], 0.005: ["k"], 0.025: []}
    texts = spark.createDataFrame([("40.7",), ("40.7d",), ("0x1p3",), (" -73.9 ",), ("1e1",), (".",)], "t string")
    assert [r[0] for r in texts.select(parse_coordinate("t")).collect()] == [40.7, None, None, -73.9, 10.0, None]
