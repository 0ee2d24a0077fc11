"""Route, stop and stop-route tables from the two static GTFS feeds.

Inputs are the feeds pooled into one DataFrame per GTFS table, with the
feed's position in ``feed_rank`` (0 for the feed listed first). Joins ignore
the feed: a bare route id present in both feeds attaches its trips under both
agencies, and a trip id shared by the feeds links across them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.geo import make_point, parse_coordinate
from headway.functions.routes import SHUTTLE_ROUTES, STUDY_PREFIX, is_study_route, qualify_route_id
from headway.operators.spatial import polygon_lookup

# Boundary feature whose interior gives a stop its borough, matched exactly.
BOROUGH_PROPERTY = "boroname"
BOROUGH_NAME = "Queens"


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """UNION ALL by column name in feed order, tagging rows with ``feed_rank``.

    Columns missing from a feed become null, so feeds whose files list their
    columns in different orders or subsets still line up.
    """
    tagged = [f.withColumn("feed_rank", F.lit(i)) for i, f in enumerate(feeds)]
    out = tagged[0]
    for f in tagged[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def select_routes(routes: DataFrame, prefix: str = STUDY_PREFIX,
                  excluded: Iterable[str] = SHUTTLE_ROUTES) -> DataFrame:
    """Study routes as ``(agency_id, route_id)``, bare ids, one row per input row."""
    return routes.where(is_study_route("route_id", prefix, excluded)).select("agency_id", "route_id")


def build_routes(routes: DataFrame, prefix: str = STUDY_PREFIX,
                 excluded: Iterable[str] = SHUTTLE_ROUTES) -> DataFrame:
    """The ``routes`` dimension: live-feed id, long name, ``active`` = true.

    Not deduplicated: each selected feed line gives one row.
    """
    return routes.where(is_study_route("route_id", prefix, excluded)).select(
        qualify_route_id("agency_id", "route_id").alias("route_id"),
        F.col("route_long_name").alias("route_name"),
        F.lit(True).alias("active"),
    )


def build_stop_routes(routes: DataFrame, trips: DataFrame, stop_times: DataFrame,
                      prefix: str = STUDY_PREFIX,
                      excluded: Iterable[str] = SHUTTLE_ROUTES) -> DataFrame:
    """Distinct ``(stop_id, route_id)`` pairs served by study routes.

    Join order follows size: the small route selection meets trips first, and
    the trip-to-route map then meets stop times, the one large join. The
    optimizer broadcasts the route selection (a fixed-size table) when its
    estimate is under the broadcast threshold; AQE re-plans the stop-times
    join at runtime. ``distinct`` aggregates partially before its shuffle.
    """
    chosen = select_routes(routes, prefix, excluded).select(
        F.col("route_id").alias("bare_route_id"),
        qualify_route_id("agency_id", "route_id").alias("route_id"))
    trip_routes = (trips.select("trip_id", F.col("route_id").alias("bare_route_id"))
                   .join(chosen, "bare_route_id")
                   .select("trip_id", "route_id"))
    return (stop_times.select("trip_id", "stop_id")
            .join(trip_routes, "trip_id")
            .select("stop_id", "route_id")
            .distinct())


def first_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the one with the smallest ``order`` tuple.

    ``min_by`` is a hash aggregate with map-side partial results, so a key
    with very many rows is reduced before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*rest), F.struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, "_row.*")


def build_stops(stops: DataFrame, stop_routes: DataFrame, boundaries: DataFrame,
                borough_property: str = BOROUGH_PROPERTY,
                borough_name: str | None = BOROUGH_NAME) -> DataFrame:
    """The ``stops`` dimension for stops some study route serves.

    One row per served stop id, from the first feed that lists it (then the
    earliest line); coordinates become doubles and a point. ``borough`` is
    ``borough_name`` when the point is strictly inside a boundary feature
    with that exact name. With ``borough_name=None`` every feature is used
    and ``borough`` is the containing feature's own name.
    """
    served = stop_routes.select("stop_id")
    candidates = stops.join(served, "stop_id", "left_semi").select(
        "stop_id", "stop_name", "stop_lat", "stop_lon", "feed_rank", "line_no")
    chosen = first_per_key(candidates, "stop_id", ["feed_rank", "line_no"])
    located = chosen.select(
        "stop_id", "stop_name",
        parse_coordinate("stop_lat").alias("latitude"),
        parse_coordinate("stop_lon").alias("longitude"))
    name = F.col("properties")[borough_property]
    if borough_name is None:
        shapes = boundaries.where(name.isNotNull()).select(name.alias("_name"), "geometry")
    else:
        shapes = boundaries.where(name == borough_name).select(name.alias("_name"), "geometry")
    looked = polygon_lookup(located, "longitude", "latitude", shapes, "_name", "geometry",
                            out="_boroughs")
    return looked.select(
        "stop_id", "stop_name",
        F.get(F.array_sort("_boroughs"), 0).alias("borough"),
        "latitude", "longitude",
        make_point("longitude", "latitude").alias("geometry"),
    )


def route_stop_counts(stop_routes: DataFrame, stops: DataFrame,
                      borough_name: str = BOROUGH_NAME) -> DataFrame:
    """Per route: stops served, how many lie in the borough, how many are unknown."""
    known = stops.select("stop_id", "borough", F.lit(True).alias("_known"))
    pairs = stop_routes.select("stop_id", "route_id").distinct()
    joined = pairs.join(known, "stop_id", "left")
    return joined.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("stop_count"),
        F.count_if(F.col("borough") == borough_name).alias("queens_stop_count"),
        F.count_if(F.col("_known").isNull()).alias("missing_stop_count"),
    )


def deactivate_routes(routes: DataFrame, retired: Iterable[str]) -> DataFrame:
    """Soft delete: ``active`` false on rows whose route id is retired; every row kept."""
    ids = list(retired)
    return routes.select(
        "route_id", "route_name",
        F.when(F.col("route_id").isin(ids), F.lit(False)).otherwise(F.col("active")).alias("active"))


def active_route_ids(routes: DataFrame) -> DataFrame:
    """Distinct route ids of rows with ``active`` true (false and null drop)."""
    return routes.where(F.col("active")).select("route_id").distinct()


def network_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Routes kept, gained and lost at each stop between two stop-route sets."""
    def pairs(df: DataFrame, flag: str) -> DataFrame:
        return (df.select("stop_id", "route_id")
                .where(F.col("stop_id").isNotNull() & F.col("route_id").isNotNull())
                .distinct().withColumn(flag, F.lit(True)))

    both = pairs(before, "_b").join(pairs(after, "_a"), ["stop_id", "route_id"], "full_outer")
    return both.groupBy("stop_id").agg(
        F.count_if(F.col("_b")).alias("routes_before"),
        F.count_if(F.col("_a")).alias("routes_after"),
        F.count_if(F.col("_b") & F.col("_a")).alias("kept"),
        F.count_if(F.col("_a") & F.col("_b").isNull()).alias("gained"),
        F.count_if(F.col("_b") & F.col("_a").isNull()).alias("lost"),
    )
