"""How much of an area lies within walking distance of a stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.geo import EARTH_RADIUS_M, polygon_edges
from headway.operators.spatial import POLYGON_CELL_DEG, radius_cell_size

#: Parallels on which each area is measured; at 400 the share is right to about 0.001.
LINES = 400


def scan_lines(areas: DataFrame, key: str, geometry: str = "geometry", lines: int = LINES) -> DataFrame:
    """Where evenly spaced parallels run inside each area: ``key, y, a, b``, from ``a`` to ``b`` degrees east.

    Holes are left out.
    """
    edges = areas.select(F.col(key).alias("key"), polygon_edges(geometry).alias("edges")).where(F.size("edges") > 0)
    low = F.array_min(F.transform("edges", lambda e: F.least(e["y1"], e["y2"])))
    high = F.array_max(F.transform("edges", lambda e: F.greatest(e["y1"], e["y2"])))
    step = F.explode(F.sequence(F.lit(0), F.lit(lines - 1)))
    at = edges.select("key", "edges", low.alias("low"), high.alias("high"), step.alias("line")).where("high > low").select(
        "key", "edges", (F.col("low") + (F.col("line") + 0.5) * (F.col("high") - F.col("low")) / lines).alias("y"))
    y = F.col("y")
    crossings = F.array_sort(F.transform(
        F.filter("edges", lambda e: (e["y1"] > y) != (e["y2"] > y)),
        lambda e: e["x1"] + (y - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"])))
    crossed = at.select("key", "y", crossings.alias("x"))
    inside = crossed.where(F.size("x") > 1).select(
        "key", "y", "x", F.explode(F.sequence(F.lit(0), F.size("x") - 2, F.lit(2))).alias("i"))
    return inside.select("key", "y", F.get("x", "i").alias("a"), F.get("x", F.col("i") + 1).alias("b")).where("b > a")


def covered_share(areas: DataFrame, key: str, stops: DataFrame, radius_m: float, geometry: str = "geometry") -> DataFrame:
    """``(key, covered_share)``: the share of each area's planar size within ``radius_m`` of a stop.

    On each parallel, a stop's surroundings are an interval whose ends are known
    exactly, so only the distance between parallels limits precision. Parallels are cut into grid cells, in which they meet
    the stops nearby, and overlapping intervals count once. Stops need ``latitude`` and ``longitude``; areas without size are covered to 0.
    """
    cell = POLYGON_CELL_DEG
    spans = scan_lines(areas, key, geometry)
    pieces = spans.withColumn("cx", F.explode(F.sequence(F.floor(F.col("a") / cell), F.floor(F.col("b") / cell)))).select(
        "key", "y", "cx", F.floor(F.col("y") / cell).alias("cy"),
        F.greatest("a", F.col("cx") * cell).alias("a"), F.least("b", (F.col("cx") + 1) * cell).alias("b"))
    points = stops.select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).where("lat is not null and lon is not null").distinct()
    furthest = points.agg(F.max(F.abs("lat"))).first()[0] or 0.0
    width, height = radius_cell_size(radius_m, furthest)
    for place, at, reach in (("cx", "lon", width), ("cy", "lat", height)):
        points = points.withColumn(place, F.explode(F.sequence(F.floor((F.col(at) - reach) / cell), F.floor((F.col(at) + reach) / cell))))
    met = pieces.join(points, ["cx", "cy"])
    across = F.pow(F.sin(F.lit(radius_m / EARTH_RADIUS_M / 2)), 2) - F.pow(F.sin(F.radians(F.col("y") - F.col("lat")) / 2), 2)
    half = F.degrees(2 * F.asin(F.least(F.lit(1.0), F.sqrt(across / (F.cos(F.radians("y")) * F.cos(F.radians("lat")))))))
    near = met.where(across > 0).select("key", "y", "cx", "a", F.greatest("a", F.col("lon") - half).alias("from"), F.least("b", F.col("lon") + half).alias("to"))
    before = F.max("to").over(Window.partitionBy("key", "y", "cx", "a").orderBy("from", "to").rowsBetween(Window.unboundedPreceding, -1))
    fresh = near.where("to > from").withColumn("before", before)
    covered = fresh.groupBy("key").agg(F.sum(F.greatest(F.lit(0.0), F.col("to") - F.greatest("from", F.coalesce("before", "from")))).alias("covered"))
    whole = spans.groupBy("key").agg(F.sum(F.col("b") - F.col("a")).alias("whole"))
    share = F.when(F.col("covered").isNull(), 0.0).otherwise(F.least(F.lit(1.0), F.col("covered") / F.col("whole")))
    return (areas.select(F.col(key).alias("key")).join(whole, "key", "left").join(covered, "key", "left")
            .select(F.col("key").alias(key), share.alias("covered_share")))
