"""Proximity jobs: amenities near stops, tract food access and composite scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import journeys, network, proximity
from headway.plans.study import SERVICE_DAYS, Study
from headway.session import cut_lineage, scoped_table_path
from headway.sinks import overwrite_table
from headway.sources.geojson import amenity_scan


def stop_amenity_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every stop-amenity pair within 400 m with its distance."""
    return Study(spark, root).amenity_pairs


def amenity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per stop, amenities of each service layer within 400 m."""
    return Study(spark, root).amenity_counts


def stop_tracts(spark: SparkSession, root: str) -> DataFrame:
    """The census tract(s) strictly containing each stop."""
    return Study(spark, root).stop_tracts


def stop_food_access(spark: SparkSession, root: str) -> DataFrame:
    """Each stop's tract food-access score."""
    return Study(spark, root).stop_food


def build_proximity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the ``proximity_scores`` table; return it."""
    st = Study(spark, root)
    return overwrite_table(st.scores, scoped_table_path(spark, root, "proximity_scores"))


def equal_weight_score(spark: SparkSession, root: str) -> DataFrame:
    """Equal-weight composite beside the tiered one, and the difference."""
    st = Study(spark, root)
    return proximity.equal_weight_score(st.score_base, stats=st.score_stats)


def amenity_distribution(spark: SparkSession, root: str, kind: str = "All") -> DataFrame:
    """Distribution of nearby services per layer over all stops."""
    return proximity.amenity_distribution(Study(spark, root).scores, kind)


def stop_pairs_within(spark: SparkSession, root: str, radius_m: float = 400.0) -> DataFrame:
    """Unordered pairs of distinct stops within ``radius_m``, ``stop_a < stop_b``."""
    return Study(spark, root).stop_pairs(radius_m)


def bus_access_times(spark: SparkSession, root: str, weekday: int = 0, by: float = 540.0) -> DataFrame:
    """How many minutes before ``by`` (a minute of the day, 9:00 unless given) one must board at each stop to reach each
    essential service by bus, changes and walks between stops included. ``weekday`` (0 is Monday) picks the timetable."""
    st = Study(spark, root)
    running = [service for service, days in SERVICE_DAYS.items() if weekday in days]
    trips = st.table("gtfs_trips").where(F.col("service_id").isin(running)).join(
        network.select_routes(st.table("gtfs_routes")).select("route_id").distinct(), "route_id", "left_semi")
    kinds = proximity.LAYERS
    goals = cut_lineage(st.amenity_counts.select("stop_id", *[(F.col(f"{k}_count") > 0).alias(k) for k in kinds]))
    boarding = journeys.latest_boarding(trips, st.table("gtfs_stop_times"), st.stop_pairs(), goals, kinds, by)
    return journeys.access_times(st.stops, goals, boarding, kinds, by)


def store_amenities(spark: SparkSession, root: str, files: str) -> DataFrame:
    """Load essential-service locations from GeoJSON point files and store them as a table of ``root``; return it."""
    return overwrite_table(amenity_scan(spark, files), scoped_table_path(spark, root, "amenities"))
