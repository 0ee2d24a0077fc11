"""Service measures from the vehicle position history.

A slot is a 15-minute tumbling window of ``collected_at`` aligned to the
quarter hour in UTC. Distinct counts run as Spark's two-phase distinct
aggregation: rows are first reduced to distinct (group, vehicle) keys, which
hash on the vehicle as well, so a route holding a large share of all rows is
spread over many tasks before the small per-group count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.geo import valid_coordinate
from headway.functions.time import local_hour, quarter_hour_slot

TIERS = ("Low", "Medium", "High")


def _vehicles(positions: DataFrame) -> DataFrame:
    return positions.where(F.col("vehicle_id").isNotNull())


def route_vehicle_counts(positions: DataFrame) -> DataFrame:
    """Distinct non-null vehicles per route over the whole input period."""
    return _vehicles(positions).groupBy("route_id").agg(
        F.count_distinct("vehicle_id").alias("vehicle_count"))


def approx_route_vehicle_counts(positions: DataFrame, bits: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct vehicles per route (2 to the power ``bits`` registers).

    Small counts are kept exactly by the sketch.

    Mergeable sketches, so partial aggregation keeps it cheap for any route size.
    """
    return _vehicles(positions).groupBy("route_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("vehicle_id", bits)).cast("double").alias("vehicle_count_estimate"))


def route_activity(positions: DataFrame) -> DataFrame:
    """Distinct vehicles per route and slot; slots without vehicles are absent."""
    return (_vehicles(positions)
            .groupBy("route_id", quarter_hour_slot("collected_at").alias("collected_at"))
            .agg(F.count_distinct("vehicle_id").alias("vehicle_count")))


def network_activity(positions: DataFrame) -> DataFrame:
    """System-wide distinct vehicles and routes per slot."""
    return (_vehicles(positions)
            .groupBy(quarter_hour_slot("collected_at").alias("collected_at"))
            .agg(F.count_distinct("vehicle_id").alias("vehicle_count"),
                 F.count_distinct("route_id").alias("route_count")))


def observed_slots(positions: DataFrame) -> int:
    """Number of distinct slots holding any position row (a scalar)."""
    row = positions.select(quarter_hour_slot("collected_at").alias("s")).agg(
        F.count_distinct("s").alias("n")).first()
    return int(row["n"]) if row and row["n"] is not None else 0


def direction_frequency(positions: DataFrame, slots: int | None = None) -> DataFrame:
    """Distinct (vehicle, slot) observations per route and direction ÷ observed slots.

    A relative service index, not arrivals or headway. A null direction is
    its own group.
    """
    if slots is None:
        slots = observed_slots(positions)
    counted = (_vehicles(positions)
               .withColumn("_slot", quarter_hour_slot("collected_at"))
               .groupBy("route_id", "direction_ref")
               .agg(F.count_distinct("vehicle_id", "_slot").alias("_n")))
    freq = F.col("_n") / F.lit(float(slots)) if slots else F.lit(None).cast("double")
    return counted.select("route_id", "direction_ref", freq.alias("frequency"))


def stop_frequency(positions: DataFrame, stops: DataFrame, stop_ref_prefix: str = "MTA_",
                   slots: int | None = None) -> DataFrame:
    """Distinct (vehicle, slot) pairs approaching each stop per observed hour.

    A position approaches the stop its ``next_stop_ref`` names once one
    leading ``stop_ref_prefix`` is removed. Every stop of ``stops`` gets a
    row, 0 when never approached; references to unknown stops are ignored.
    """
    if slots is None:
        slots = observed_slots(positions)
    ref = F.col("next_stop_ref")
    if stop_ref_prefix:
        ref = F.when(ref.startswith(stop_ref_prefix),
                     F.substring(ref, len(stop_ref_prefix) + 1, 1 << 30)).otherwise(ref)
    approached = (_vehicles(positions)
                  .select(ref.alias("stop_id"), "vehicle_id",
                          quarter_hour_slot("collected_at").alias("_slot"))
                  .where(F.col("stop_id").isNotNull())
                  .groupBy("stop_id").agg(F.count_distinct("vehicle_id", "_slot").alias("_n")))
    hours = slots / 4.0
    freq = (F.coalesce(F.col("_n"), F.lit(0)) / F.lit(hours)) if hours else F.lit(0.0)
    return (stops.select("stop_id").join(approached, "stop_id", "left")
            .select("stop_id", freq.cast("double").alias("frequency")))


def frequency_change(positions: DataFrame, stops: DataFrame, date: dt.datetime) -> DataFrame:
    """Each stop's frequency before ``date`` and from then on, and the change.

    Every period counts its own observed slots; one without any rows gives null.
    The date filters reach the scans, so each period reads its own rows.
    """
    out = stops.select("stop_id")
    after = F.col("collected_at") >= F.lit(date)
    for name, period in (("before", positions.where(~after)), ("after", positions.where(after))):
        slots = observed_slots(period)
        frequency = stop_frequency(period, stops, slots=slots) if slots else stops.select("stop_id", F.lit(None).cast("double").alias("frequency"))
        out = out.join(frequency.withColumnRenamed("frequency", f"frequency_{name}"), "stop_id")
    return out.withColumn("change", F.round(F.col("frequency_after") - F.col("frequency_before"), 6))


def service_tier(df: DataFrame, metric: str, tier_col: str = "service_quality_tier",
                 decimals: int | None = None) -> DataFrame:
    """Add Low / Medium / High terciles: ``floor(3 · below / n)`` with ``below``
    the rows whose metric is strictly smaller, so ties share a tier.

    Ranks are taken over a histogram of distinct metric values, not over the
    rows, and joined back on the value; only the histogram passes through
    the ordered window. ``decimals`` rounds the metric before comparing.
    """
    value = F.col(metric) if decimals is None else F.round(F.col(metric), decimals)
    keyed = df.withColumn("_v", value)
    hist = keyed.groupBy("_v").agg(F.count(F.lit(1)).alias("_cnt"))
    ordered = Window.orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranked = hist.select(
        "_v",
        F.coalesce(F.sum("_cnt").over(ordered), F.lit(0)).alias("_below"),
        F.sum("_cnt").over(everything).alias("_n"))
    idx = F.floor(F.lit(3) * F.col("_below") / F.col("_n"))
    tier = F.when(idx <= 0, TIERS[0]).when(idx == 1, TIERS[1]).otherwise(TIERS[2])
    tiers = ranked.select("_v", tier.alias(tier_col))
    return keyed.join(tiers, keyed["_v"].eqNullSafe(tiers["_v"]), "left").drop("_v")


def slice_results(df: DataFrame, column: str, choice: str = "All") -> DataFrame:
    """Dashboard selector: rows whose ``column`` equals ``choice``; ``All`` keeps all."""
    if choice == "All":
        return df
    return df.where(F.col(column) == F.lit(choice))


def approx_activity_quantiles(activity: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per route: slot count and approximate median and 90th percentile of
    vehicles per slot (Greenwald-Khanna summaries, relative rank error
    1/``accuracy``; exact for small routes)."""
    q = F.percentile_approx("vehicle_count", [0.5, 0.9], accuracy)
    return activity.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("slot_count"), q.alias("_q")).select(
        "route_id", "slot_count", F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"))


def hourly_service_profile(activity: DataFrame, zone: str = "America/New_York") -> DataFrame:
    """Mean vehicles in service per route by local hour of the slot start."""
    return activity.groupBy("route_id", local_hour("collected_at", zone).alias("local_hour")).agg(
        F.count(F.lit(1)).alias("slot_count"),
        F.avg("vehicle_count").alias("mean_vehicles"))


def latest_vehicle_positions(positions: DataFrame) -> DataFrame:
    """Last located observation per vehicle (latest time; ties by route, lat, lon)."""
    located = positions.where(F.col("vehicle_id").isNotNull() & F.col("latitude").isNotNull()
                              & F.col("longitude").isNotNull())
    order = F.struct((-F.unix_micros("collected_at")).alias("t"), "route_id", "latitude",
                     "longitude")
    row = F.struct("route_id", "latitude", "longitude", "collected_at")
    return located.groupBy("vehicle_id").agg(F.min_by(row, order).alias("_r")).select(
        "vehicle_id", "_r.route_id", "_r.latitude", "_r.longitude", "_r.collected_at")


def dedup_positions(positions: DataFrame) -> DataFrame:
    """One row per observation: rows equal in everything but ``position_id``
    (nulls equal) collapse to the smallest ``position_id``.

    ``min`` aggregates map-side, so even a group of copies holding a large
    share of the table is reduced to one row per task before the shuffle.
    """
    rest = ["route_id", "vehicle_id", "latitude", "longitude", "direction_ref",
            "next_stop_ref", "bearing", "collected_at"]
    return positions.groupBy(*rest).agg(F.min("position_id").alias("position_id")).select(
        "position_id", *rest)


def reject_reason(vehicle_id: Column | str = "vehicle_id", lat: Column | str = "latitude",
                  lon: Column | str = "longitude") -> Column:
    """Why a position row is unusable, or null when it is valid."""
    v = F.col(vehicle_id) if isinstance(vehicle_id, str) else vehicle_id
    la = F.col(lat) if isinstance(lat, str) else lat
    lo = F.col(lon) if isinstance(lon, str) else lon
    return (F.when(v.isNull(), F.lit("missing_vehicle"))
            .when(la.isNull() | lo.isNull(), F.lit("missing_location"))
            .when(~valid_coordinate(la, lo), F.lit("bad_location")))
