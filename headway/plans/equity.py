"""Equity jobs: census rates, transit dependence, neighbourhood roll-ups, overlays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import equity
from headway.operators.coverage import covered_share
from headway.operators.recommend import recommendations as rank_recommendations
from headway.plans.study import Study
from headway.session import scoped_table_path
from headway.sinks import overwrite_table


def acs_rates(spark: SparkSession, root: str) -> DataFrame:
    """Median income and zero-vehicle, cost-burden and commute percentages per tract."""
    return Study(spark, root).rates


def transit_dependent(spark: SparkSession, root: str) -> DataFrame:
    """Transit-dependence flag per tract."""
    st = Study(spark, root)
    return equity.transit_dependent(st.rates, st.ami)


def build_census_tracts(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the ``census_tracts`` table; return it."""
    st = Study(spark, root)
    return overwrite_table(st.census, scoped_table_path(spark, root, "census_tracts"))


def build_tract_nta(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the tract-to-neighbourhood overlap bridge; return it."""
    st = Study(spark, root)
    bridge = equity.tract_nta(st.table("tracts"), st.table("nta_shapes"))
    return overwrite_table(bridge, scoped_table_path(spark, root, "tract_nta"))


def nta_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Tract measures aggregated to neighbourhoods by overlap share."""
    st = Study(spark, root)
    bridge = equity.tract_nta(st.table("tracts"), st.table("nta_shapes"))
    return equity.nta_rollup(bridge, st.census, st.table("tract_counts"))


def equity_overlay(spark: SparkSession, root: str) -> DataFrame:
    """Stops that are low-access and inside a transit-dependent tract."""
    return Study(spark, root).overlay


def underserved_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Share of low-service, low-access stops per tract relative to the city."""
    st = Study(spark, root)
    return equity.underserved_concentration(st.overlay, st.stop_tiers, st.census)


def tract_stop_service(spark: SparkSession, root: str) -> DataFrame:
    """Stops per tract and their mean service frequency."""
    return Study(spark, root).tract_service


def recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` subjects in each of the five recommendation categories."""
    st = Study(spark, root)
    return rank_recommendations(st.stop_tiers, st.overlay, st.tract_service, st.network_diff, k)


def dependent_stop_service_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Service layers missing within 400 m of stops in transit-dependent tracts."""
    st = Study(spark, root)
    return equity.dependent_stop_service_gaps(st.stop_tracts, st.amenity_counts, st.census)


def redesign_equity_effect(spark: SparkSession, root: str) -> DataFrame:
    """Stop frequency before and after the redesign, in transit-dependent tracts and elsewhere."""
    st = Study(spark, root)
    return equity.redesign_effect(st.stop_tracts, st.frequency_change, st.census)


def neighbourhood_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Frequency, access and underserved stops of each neighbourhood."""
    st = Study(spark, root)
    bridge = equity.tract_nta(st.table("tracts"), st.table("nta_shapes"))
    return equity.neighbourhood_scorecard(bridge, st.overlay, st.stop_tiers)


def tract_walk_coverage(spark: SparkSession, root: str, radius_m: float = 400.0) -> DataFrame:
    """Share of each tract within walking distance of a bus stop, and the households beyond it, taken as evenly spread."""
    st = Study(spark, root)
    share = covered_share(st.table("tracts"), "tract_id", st.stops, radius_m)
    counts = st.table("tract_counts").select("tract_id", "households")
    return (share.join(st.census.select("tract_id", "transit_dependent"), "tract_id", "left").join(counts, "tract_id", "left")
            .select("tract_id", "transit_dependent", "covered_share", (F.col("households") * (1 - F.col("covered_share"))).alias("households_beyond")))
