"""Shared derived inputs of the study, built lazily from one input folder.

``Study`` names each intermediate result once (routes, stop-route pairs,
stops, stop tracts, scores ...) so jobs compose them without repeating
plans; the DataFrames stay lazy unless noted.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from headway.operators import equity, network, proximity, service
from headway.operators.spatial import self_radius_pairs
from headway.session import cut_lineage
from headway.sources.tables import read_table

# End of the 24-hour window the daily checks look at (UTC); pass ``as_of`` for another day.
DEFAULT_AS_OF = dt.datetime(2026, 3, 30, tzinfo=dt.timezone.utc)
# Area median income (dollars) for the transit-dependence income line.
DEFAULT_AMI = 100_000.0
# Composite proximity score under which a stop counts as low-access.
LOW_ACCESS_THRESHOLD = 0.5
# First day of the redesigned network (UTC).
REDESIGN_DATE = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)
# Qualified ids of routes retired by the soft-delete job by default.
RETIRED_ROUTES = ("MTA NYCT_Q12", "MTABC_QM9", "MTA NYCT_Q404")

# The city's clock, and the weekdays (0 is Monday) on which each timetable service runs.
CITY_ZONE = "America/New_York"
SERVICE_DAYS = {"QV_W26": range(5), "BC_W26": range(5), "QV_A26": [5], "BC_A26": [5], "QV_U26": [6], "BC_U26": [6]}


class Study:
    """Derived tables of one input folder."""

    def __init__(self, spark: SparkSession, root: str, ami: float = DEFAULT_AMI):
        self.spark, self.root, self.ami = spark, root.rstrip("/"), ami

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    # network ---------------------------------------------------------------
    @cached_property
    def routes(self) -> DataFrame:
        return network.build_routes(self.table("gtfs_routes"))

    @cached_property
    def active_routes(self) -> DataFrame:
        return network.active_route_ids(self.routes)

    @cached_property
    def stop_routes(self) -> DataFrame:
        """Stored once per job, as both the stops and the jobs read it and building it joins all stop times."""
        return cut_lineage(network.build_stop_routes(self.table("gtfs_routes"), self.table("gtfs_trips"),
                                                     self.table("gtfs_stop_times")))

    @cached_property
    def stops(self) -> DataFrame:
        """Stored once per job: most jobs read the stops several times, and
        building them joins all stop times."""
        return cut_lineage(network.build_stops(self.table("gtfs_stops"), self.stop_routes,
                                               self.table("borough_shapes")))

    # positions -------------------------------------------------------------
    @cached_property
    def positions(self) -> DataFrame:
        return self.table("vehicle_positions")

    @cached_property
    def slots(self) -> int:
        return service.observed_slots(self.positions)

    @cached_property
    def route_counts(self) -> DataFrame:
        return service.route_vehicle_counts(self.positions)

    @cached_property
    def route_tiers(self) -> DataFrame:
        return service.service_tier(self.route_counts, "vehicle_count")

    @cached_property
    def activity(self) -> DataFrame:
        return service.route_activity(self.positions)

    @cached_property
    def stop_frequency(self) -> DataFrame:
        return service.stop_frequency(self.positions, self.stops, slots=self.slots)

    @cached_property
    def frequency_change(self) -> DataFrame:
        return service.frequency_change(self.positions, self.stops, REDESIGN_DATE)

    @cached_property
    def stop_tiers(self) -> DataFrame:
        return service.service_tier(self.stop_frequency, "frequency", decimals=6)

    # access ----------------------------------------------------------------
    @cached_property
    def amenity_pairs(self) -> DataFrame:
        return proximity.stop_amenity_pairs(self.stops, self.table("amenities"))

    @cached_property
    def amenity_counts(self) -> DataFrame:
        return proximity.amenity_counts(self.stops, self.amenity_pairs)

    def stop_pairs(self, radius_m: float = proximity.WALK_RADIUS_M) -> DataFrame:
        """Stops within walking distance of each other, each pair once."""
        return self_radius_pairs(self.stops, "stop_id", "latitude", "longitude", radius_m, "stop_a", "stop_b")

    @cached_property
    def stop_tracts(self) -> DataFrame:
        return cut_lineage(proximity.stop_tracts(self.stops, self.table("tracts")))

    @cached_property
    def stop_food(self) -> DataFrame:
        return proximity.stop_food_access(self.stop_tracts, self.table("tract_counts"))

    @cached_property
    def score_base(self) -> DataFrame:
        """Per-stop counts and food score, materialised once: the scaling
        statistics and the scores both read it."""
        return cut_lineage(proximity.stop_scores_base(self.amenity_counts, self.stop_food))

    @cached_property
    def score_stats(self):
        return proximity.scaled_layer_stats(self.score_base)

    @cached_property
    def scores(self) -> DataFrame:
        return proximity.proximity_scores(self.score_base, stats=self.score_stats)

    # equity ----------------------------------------------------------------
    @cached_property
    def rates(self) -> DataFrame:
        return equity.acs_rates(self.table("tracts"), self.table("tract_counts"))

    @cached_property
    def census(self) -> DataFrame:
        return equity.census_tracts(self.table("tracts"), self.table("tract_counts"), self.ami)

    @cached_property
    def overlay(self) -> DataFrame:
        return equity.equity_overlay(self.stop_tracts, self.scores, self.census,
                                     LOW_ACCESS_THRESHOLD)

    @cached_property
    def tract_service(self) -> DataFrame:
        return equity.tract_stop_service(self.census, self.stop_tracts, self.stop_frequency)

    @cached_property
    def network_diff(self) -> DataFrame:
        return network.network_diff(self.stop_routes, self.table("proposed_stop_routes"))
