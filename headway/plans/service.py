"""Service-frequency jobs over the position history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.routes import qualify_route_id
from headway.operators import headways, network, service
from headway.plans.study import CITY_ZONE, SERVICE_DAYS, Study


def route_vehicle_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct vehicles per route over the whole history."""
    return Study(spark, root).route_counts


def approx_route_vehicle_counts(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct vehicles per route."""
    return service.approx_route_vehicle_counts(Study(spark, root).positions)


def route_activity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct vehicles per route and 15-minute slot."""
    return Study(spark, root).activity


def network_activity(spark: SparkSession, root: str) -> DataFrame:
    """System-wide vehicles and routes per 15-minute slot."""
    return service.network_activity(Study(spark, root).positions)


def direction_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle-slot observations per route and direction per observed slot."""
    st = Study(spark, root)
    return service.direction_frequency(st.positions, slots=st.slots)


def stop_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle-slot approaches per stop per observed hour (0 when never approached)."""
    return Study(spark, root).stop_frequency


def route_service_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle count and Low / Medium / High tier per route."""
    return Study(spark, root).route_tiers


def stop_service_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Frequency tier per stop."""
    return Study(spark, root).stop_tiers


def tier_slice(spark: SparkSession, root: str, choice: str = "High") -> DataFrame:
    """Routes of one chosen tier (``All`` keeps every route)."""
    return service.slice_results(Study(spark, root).route_tiers, "service_quality_tier", choice)


def approx_activity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of vehicles per slot, per route."""
    return service.approx_activity_quantiles(Study(spark, root).activity)


def hourly_service_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean vehicles per route by local hour of day."""
    return service.hourly_service_profile(Study(spark, root).activity)


def latest_vehicle_positions(spark: SparkSession, root: str) -> DataFrame:
    """Last known location of each vehicle."""
    return service.latest_vehicle_positions(Study(spark, root).positions)


def dedup_positions(spark: SparkSession, root: str) -> DataFrame:
    """The history with re-stored copies of an observation collapsed."""
    return service.dedup_positions(Study(spark, root).positions)


def route_headway_profile(spark: SparkSession, root: str) -> DataFrame:
    """Observed minutes between buses per route and direction."""
    return headways.route_headway_profile(Study(spark, root).positions)


def scheduled_headways(spark: SparkSession, root: str) -> DataFrame:
    """Planned calls and minutes between them per stop, route, direction and service."""
    st = Study(spark, root)
    routes = network.select_routes(st.table("gtfs_routes"))
    return headways.scheduled_headways(routes, st.table("gtfs_trips"), st.table("gtfs_stop_times"))


def redesign_stop_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Bus frequency of each stop before and after the network redesign."""
    return Study(spark, root).frequency_change


def service_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles observed on each route and day against the trips planned to be under way."""
    st = Study(spark, root)
    routes = network.select_routes(st.table("gtfs_routes")).select(
        F.col("route_id").alias("bare_route_id"), qualify_route_id("agency_id", "route_id").alias("route_id"))
    calendar = spark.createDataFrame([(s, d) for s, days in SERVICE_DAYS.items() for d in days], "service_id string, weekday int")
    return headways.service_delivery(st.positions, st.activity, routes, st.table("gtfs_trips"), st.table("gtfs_stop_times"), calendar, CITY_ZONE)
