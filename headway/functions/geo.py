"""Geometry expressions on plain Spark types.

A point is ``struct<lon:double, lat:double>``; a polygon layer is
``array<array<array<array<double>>>>``: polygon part, ring (first ring outer,
the rest holes), vertex, ``[lon, lat]``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from headway.functions.text import strip_space

# Mean Earth radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6371008.8


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_coordinate(text: Column | str) -> Column:
    """Read a coordinate stored as text: white space around it is ignored,
    and empty, non-numeric or non-finite text gives null."""
    plain = strip_space(_c(text))
    # the cast alone would also read forms such as 40.7d and 0x1p3
    number = plain.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    value = F.when(number, plain).try_cast("double")
    finite = ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(finite, value)


def make_point(lon: Column | str, lat: Column | str) -> Column:
    """A ``struct<lon, lat>`` point, null when either coordinate is null."""
    lon_c, lat_c = _c(lon), _c(lat)
    return F.when(lon_c.isNotNull() & lat_c.isNotNull(),
                  F.struct(lon_c.alias("lon"), lat_c.alias("lat")))


def valid_coordinate(lat: Column | str, lon: Column | str) -> Column:
    """Both coordinates present, in range, and not the (0, 0) placeholder."""
    la, lo = _c(lat), _c(lon)
    return (la.isNotNull() & lo.isNotNull() & la.between(-90.0, 90.0) & lo.between(-180.0, 180.0)
            & ~((la == 0.0) & (lo == 0.0)))


def haversine_m(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str,
                radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two (lat, lon) points in degrees."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = F.radians(_c(lat2) - _c(lat1))
    dlmb = F.radians(_c(lon2) - _c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_m) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def _ring_edges(ring: Column) -> Column:
    """Edges ``struct<x1,y1,x2,y2>`` of one ring, closing it if left open."""
    n = F.size(ring)
    closed = F.when((n > 1) & (ring[0] != F.element_at(ring, -1)),
                    F.concat(ring, F.array(ring[0]))).otherwise(ring)
    m = F.size(closed) - 1
    starts = F.slice(closed, 1, F.greatest(m, F.lit(0)))
    ends = F.slice(closed, 2, F.greatest(m, F.lit(0)))
    return F.transform(
        F.arrays_zip(starts.alias("a"), ends.alias("b")),
        lambda e: F.struct(e["a"][0].alias("x1"), e["a"][1].alias("y1"),
                           e["b"][0].alias("x2"), e["b"][1].alias("y2")),
    )


def polygon_edges(geometry: Column | str, oriented: bool = False) -> Column:
    """All edges of all rings of all parts, as ``array<struct<x1,y1,x2,y2>>``.

    With ``oriented`` the edges of outer rings run counter-clockwise and those
    of holes clockwise, whatever order the vertices were stored in; area sums
    over the edges then count holes negatively.
    """
    geom = _c(geometry)

    def ring_edges(ring: Column, index: Column) -> Column:
        edges = _ring_edges(ring)
        if not oriented:
            return edges
        twice_area = F.aggregate(edges, F.lit(0.0),
                                 lambda acc, e: acc + (e["x1"] * e["y2"] - e["x2"] * e["y1"]))
        want_ccw = index == 0
        flip = (twice_area > 0) != want_ccw
        return F.when(flip, F.transform(
            edges, lambda e: F.struct(e["x2"].alias("x1"), e["y2"].alias("y1"),
                                      e["x1"].alias("x2"), e["y1"].alias("y2")))).otherwise(edges)

    per_part = F.transform(geom, lambda part: F.flatten(F.transform(part, ring_edges)))
    return F.flatten(per_part)
