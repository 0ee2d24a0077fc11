"""Vehicle positions from landed SIRI vehicle-monitoring responses.

A landed response row is ``(response_id, route_id, polled_at, landed_at,
status, body)``: one request for one route at one poll. Only the first
vehicle-monitoring delivery of a response counts, and every element of its
activity list is a vehicle entry that either becomes a position row or is
rejected with a reason. All of it is column expressions on the response rows
(``from_json``, ``posexplode``), so responses are never shuffled; only the
compact entries are, to drop rows that landed twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields of one vehicle journey the jobs read.
_JOURNEY = T.StructType([
    T.StructField("VehicleRef", T.StringType()),
    T.StructField("DirectionRef", T.StringType()),
    T.StructField("Bearing", T.DoubleType()),
    T.StructField("VehicleLocation", T.StructType([
        T.StructField("Latitude", T.DoubleType()),
        T.StructField("Longitude", T.DoubleType()),
    ])),
    T.StructField("MonitoredCall", T.StructType([T.StructField("StopPointRef", T.StringType())])),
])

# The part of a SIRI vehicle-monitoring response the jobs read; other fields are ignored.
SIRI_SCHEMA = T.StructType([T.StructField("Siri", T.StructType([
    T.StructField("ServiceDelivery", T.StructType([
        T.StructField("VehicleMonitoringDelivery", T.ArrayType(T.StructType([
            T.StructField("VehicleActivity", T.ArrayType(T.StructType([
                T.StructField("MonitoredVehicleJourney", _JOURNEY)]))),
        ]))),
    ])),
]))])

# Landed responses as stored.
RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

POSITION_COLUMNS = ["position_id", "route_id", "vehicle_id", "latitude", "longitude",
                    "direction_ref", "next_stop_ref", "bearing", "collected_at"]


def request_ok(status: Column | str = "status") -> Column:
    """HTTP status 200-299; a timeout (null status) fails."""
    s = F.col(status) if isinstance(status, str) else status
    return s.between(200, 299)


def vehicle_activity(body: Column | str = "body") -> Column:
    """The first delivery's activity list, null when any level is missing or the
    body is not JSON."""
    b = F.col(body) if isinstance(body, str) else body
    parsed = F.from_json(b, SIRI_SCHEMA)
    first = F.get(parsed["Siri"]["ServiceDelivery"]["VehicleMonitoringDelivery"], 0)
    return F.when(is_json_object(b), first["VehicleActivity"])


def is_json_object(body: Column | str = "body") -> Column:
    """True when the text is a JSON object (``json_object_keys`` is null otherwise)."""
    b = F.col(body) if isinstance(body, str) else body
    # as the only element of an array, so that text after the object counts too
    alone = F.json_array_length(F.concat(F.lit("["), b, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(b).isNotNull() & alone, F.lit(False))


def poll_outcomes(responses: DataFrame) -> DataFrame:
    """Classify each distinct poll: failed, unparsable, no_vehicles or vehicles.

    The outcome is computed on each landed row before rows that landed twice
    are dropped, so bodies are never shuffled.
    """
    activity = vehicle_activity("body")
    outcome = (F.when(~F.coalesce(request_ok("status"), F.lit(False)), F.lit("failed"))
               .when(~is_json_object("body"), F.lit("unparsable"))
               .when(F.coalesce(F.size(activity), F.lit(0)) <= 0, F.lit("no_vehicles"))
               .otherwise(F.lit("vehicles")))
    classified = responses.select(
        "response_id", "route_id", "polled_at", "status",
        outcome.alias("outcome"), activity.alias("_activity"))
    return classified.select(
        "response_id", "route_id", "polled_at", "status", "outcome",
        F.when(F.col("outcome") == "vehicles", F.size("_activity")).otherwise(F.lit(0))
        .cast("int").alias("vehicle_entries")).distinct()


def deterministic_uuid(*parts: Column) -> Column:
    """A UUID-shaped id from the MD5 of ``parts``: the same input always gives
    the same id, so reruns and replays do not mint new observations."""
    h = F.md5(F.concat_ws("/", *[p.cast("string") for p in parts]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def vehicle_entries(responses: DataFrame, active_routes: DataFrame,
                    random_ids: bool = False) -> DataFrame:
    """One row per vehicle entry of a successful response for an active route.

    ``active_routes`` holds the live-feed ids of active routes (one column,
    ``route_id``); it is a small dimension and meets the responses in a
    semi join. Output: response fields, ``element_index`` (0-based), the
    journey fields, ``reason`` (null for a usable entry) and ``position_id``.
    Entries of a response that landed twice appear once. ``random_ids`` mints
    a random UUID per entry instead of the deterministic one.
    """
    ok = responses.where(request_ok("status")).join(active_routes, "route_id", "left_semi")
    exploded = ok.select(
        "response_id", "route_id", "polled_at",
        F.posexplode(vehicle_activity("body")).alias("element_index", "entry"))
    j = F.col("entry")["MonitoredVehicleJourney"]
    reason = (F.when(F.col("entry").isNull() | j.isNull(), F.lit("missing_journey"))
              .when(j["VehicleRef"].isNull(), F.lit("missing_vehicle_ref"))
              .when(j["VehicleLocation"].isNull(), F.lit("missing_location")))
    flat = exploded.select(
        "response_id", "route_id", "polled_at", F.col("element_index").cast("int"),
        reason.alias("reason"),
        j["VehicleRef"].alias("vehicle_id"),
        j["VehicleLocation"]["Latitude"].alias("latitude"),
        j["VehicleLocation"]["Longitude"].alias("longitude"),
        j["DirectionRef"].alias("direction_ref"),
        j["MonitoredCall"]["StopPointRef"].alias("next_stop_ref"),
        j["Bearing"].alias("bearing"),
    )
    # copies of a response give identical entry rows: a hash distinct (map-side
    # combined) drops them without shuffling the response bodies
    once = flat.distinct()
    ids = F.expr("uuid()") if random_ids else deterministic_uuid(F.col("response_id"),
                                                                 F.col("element_index"))
    return once.withColumn("position_id", ids)


def positions_from_entries(entries: DataFrame) -> DataFrame:
    """Usable entries as ``vehicle_positions`` rows; ``collected_at`` is the poll time."""
    return entries.where(F.col("reason").isNull()).select(
        "position_id", "route_id", "vehicle_id", "latitude", "longitude", "direction_ref",
        "next_stop_ref", "bearing", F.col("polled_at").alias("collected_at"))


def rejects_from_entries(entries: DataFrame) -> DataFrame:
    """Rejected entries with their reason."""
    return entries.where(F.col("reason").isNotNull()).select(
        "response_id", "route_id", "polled_at", "element_index", "reason")
