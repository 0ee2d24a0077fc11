"""Jobs that build and maintain the network tables (routes, stop_routes, stops)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import network
from headway.plans.study import RETIRED_ROUTES, Study
from headway.session import cut_lineage, scoped_table_path
from headway.sinks import overwrite_table
from headway.sources import geojson_scan, gtfs_feeds


def select_routes(spark: SparkSession, root: str) -> DataFrame:
    """Study routes of both feeds as ``(agency_id, route_id)``, before qualification."""
    return network.select_routes(Study(spark, root).table("gtfs_routes"))


def build_routes(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the ``routes`` table (replaced whole); return it."""
    st = Study(spark, root)
    return overwrite_table(st.routes, scoped_table_path(spark, root, "routes"))


def build_stop_routes(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the ``stop_routes`` table (replaced whole); return it."""
    st = Study(spark, root)
    return overwrite_table(st.stop_routes, scoped_table_path(spark, root, "stop_routes"))


def build_stops(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the ``stops`` table (replaced whole); return it."""
    st = Study(spark, root)
    return overwrite_table(st.stops, scoped_table_path(spark, root, "stops"))


def refresh_network_tables(spark: SparkSession, routes: DataFrame, trips: DataFrame,
                           stop_times: DataFrame, stops: DataFrame, boundaries: DataFrame,
                           paths: dict[str, str]) -> DataFrame:
    """Rebuild the ``routes``, ``stop_routes`` and ``stops`` tables at ``paths``.

    Each table is replaced whole; ``stops`` is built from the ``stop_routes``
    just written, read back, so both loads see the same pairs. Returns
    ``(table_name, rows)`` counted from the stored tables.
    """
    overwrite_table(network.build_routes(routes), paths["routes"])
    written_pairs = overwrite_table(network.build_stop_routes(routes, trips, stop_times),
                                    paths["stop_routes"])
    overwrite_table(network.build_stops(stops, written_pairs, boundaries), paths["stops"])
    counts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(t).alias("table_name"), "rows") for t, p in paths.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def refresh_network(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the three network tables from the feeds and boundaries of ``root``."""
    st = Study(spark, root)
    paths = {t: scoped_table_path(spark, root, t) for t in ("routes", "stop_routes", "stops")}
    return refresh_network_tables(spark, st.table("gtfs_routes"), st.table("gtfs_trips"),
                                  st.table("gtfs_stop_times"), st.table("gtfs_stops"),
                                  st.table("borough_shapes"), paths)


def network_from_files(spark: SparkSession, root: str, feeds: Sequence[str], boundaries: str) -> DataFrame:
    """Rebuild the three network tables of ``root`` from published files; return every served stop with its routes.

    ``feeds`` are folders of GTFS text files, the leading feed first; ``boundaries`` is a GeoJSON file of boroughs.
    """
    paths = {t: scoped_table_path(spark, root, t) for t in ("routes", "stop_routes", "stops")}
    tables = [gtfs_feeds(spark, feeds, t) for t in ("routes", "trips", "stop_times", "stops")]
    refresh_network_tables(spark, *tables, geojson_scan(spark, boundaries), paths)
    stored = {table: spark.read.parquet(path) for table, path in paths.items()}
    names = stored["routes"].groupBy("route_id").agg(F.min("route_name").alias("route_name"))
    return (stored["stop_routes"].join(stored["stops"].drop("geometry"), "stop_id", "left").join(names, "route_id", "left")
            .select("stop_id", "route_id", "stop_name", "borough", "latitude", "longitude", "route_name"))


def route_stop_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stops per study route, those in the borough, and those unknown to ``stops``."""
    st = Study(spark, root)
    return network.route_stop_counts(st.stop_routes, st.stops)


def deactivate_routes(spark: SparkSession, root: str,
                      retired: Iterable[str] = RETIRED_ROUTES) -> DataFrame:
    """Soft-delete ``retired`` routes of the built routes and replace the stored
    ``routes`` table with the updated rows.

    The update is stored under the checkpoint folder first, so the overwrite
    never reads the folder it replaces.
    """
    st = Study(spark, root)
    updated = cut_lineage(network.deactivate_routes(st.routes, retired))
    return overwrite_table(updated, scoped_table_path(spark, root, "routes"))


def network_diff(spark: SparkSession, root: str) -> DataFrame:
    """Routes kept, gained and lost per stop between current and proposed pairs."""
    return Study(spark, root).network_diff
