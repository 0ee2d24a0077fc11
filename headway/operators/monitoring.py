"""Daily health checks of collection and table integrity, as log rows.

Each check returns one row per subject with ``check_type`` and ``result``;
``monitoring_log_rows`` turns any mix of them into ``monitoring_log`` rows.
The position history is filtered on ``collected_at`` first, which prunes
date partitions and pushes the range into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.geo import valid_coordinate
from headway.functions.time import SLOT_SECONDS, quarter_hour_slot, utc_date

EXPECTED_ROWS_PER_DAY = 96  # one row per 15-minute poll


def _window(as_of: dt.datetime, hours: int = 24):
    start = as_of - dt.timedelta(hours=hours)
    return F.lit(start).cast("timestamp"), F.lit(as_of).cast("timestamp")


def _in_window(positions: DataFrame, as_of: dt.datetime, hours: int = 24) -> DataFrame:
    """Rows with ``collected_at`` in the window. A history partitioned by
    ``collected_date`` is also filtered on the partition column, so only the
    window's date partitions are listed and read."""
    lo, hi = _window(as_of, hours)
    rows = positions.where((F.col("collected_at") >= lo) & (F.col("collected_at") < hi))
    if "collected_date" in positions.columns:
        start = (as_of - dt.timedelta(hours=hours)).astimezone(dt.timezone.utc).date()
        end = as_of.astimezone(dt.timezone.utc).date()
        rows = rows.where(F.col("collected_date").between(F.lit(start), F.lit(end)))
    return rows


def check_row_count(positions: DataFrame, active: DataFrame, as_of: dt.datetime,
                    expected: int = EXPECTED_ROWS_PER_DAY) -> DataFrame:
    """Rows collected per active route in ``[as_of - 24h, as_of)``; a silent route has 0."""
    counted = _in_window(positions, as_of).groupBy("route_id").agg(
        F.count(F.lit(1)).alias("rows"))
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    j = active.select("route_id").distinct().join(counted, "route_id", "left")
    return j.select(
        F.lit("row_count").alias("check_type"), "route_id", rows.alias("rows"),
        F.when(rows >= expected, "pass").otherwise("fail").alias("result"),
        F.format_string(f"Expected {expected} rows in last 24h, found %d", rows).alias("detail"))


def check_gaps(positions: DataFrame, active: DataFrame, as_of: dt.datetime,
               hours: int = 24) -> DataFrame:
    """Empty 15-minute slots per active route in the window and the longest run.

    Occupied slot indexes (distinct, at most 96 per route) plus two end markers
    are ordered per route; the longest run is the largest gap between
    neighbours, so runs touching either end of the window count.
    """
    n_slots = hours * 3600 // SLOT_SECONDS
    lo, _ = _window(as_of, hours)
    idx = ((F.unix_micros(quarter_hour_slot("collected_at")) - F.unix_micros(lo))
           / F.lit(SLOT_SECONDS * 1_000_000)).cast("bigint")
    ids = active.select("route_id").distinct()
    occupied = (_in_window(positions, as_of, hours).join(ids, "route_id", "left_semi")
                .select("route_id", idx.alias("slot")).distinct())
    markers = ids.select("route_id", F.explode(F.array(F.lit(-1).cast("bigint"),
                                                       F.lit(n_slots).cast("bigint"))).alias("slot"))
    marked = occupied.unionByName(markers)
    w = Window.partitionBy("route_id").orderBy("slot")
    gaps = marked.withColumn("_gap", F.col("slot") - F.lag("slot").over(w) - 1)
    per = gaps.groupBy("route_id").agg(
        (F.count(F.lit(1)) - 2).alias("_occupied"),
        F.coalesce(F.max("_gap"), F.lit(0)).alias("longest_gap"))
    empty = (F.lit(n_slots) - F.col("_occupied")).cast("bigint")
    return per.select(
        F.lit("gap_detection").alias("check_type"), "route_id", empty.alias("empty_slots"),
        F.col("longest_gap").cast("bigint").alias("longest_gap"),
        F.when(empty > 0, "fail").otherwise("pass").alias("result"),
        F.format_string("%d of %d slots empty in last %dh, longest gap %d slots",
                        empty, F.lit(n_slots), F.lit(hours), F.col("longest_gap")).alias("detail"))


def _rows(table: str, counts: dict[str, Column], df: DataFrame) -> DataFrame:
    """One aggregate pass over ``df`` giving a ``(table_name, violation, count)`` row per count."""
    agg = df.agg(*[c.cast("bigint").alias(name) for name, c in counts.items()])
    stacked = F.array(*[F.struct(F.lit(name).alias("violation"), F.col(name).alias("count"))
                        for name in counts])
    return agg.select(F.lit(table).alias("table_name"), F.inline(stacked))


def check_schema(routes: DataFrame, stop_routes: DataFrame, stops: DataFrame,
                 positions: DataFrame) -> DataFrame:
    """Eight integrity counts over the built tables and the position history:
    required nulls, orphan keys and bad coordinates.

    Each table is read in one pass: orphan checks are left joins against the
    distinct keys of the small parent tables, flagged and counted in the same
    aggregate as the null and range checks.
    """
    bad = ~valid_coordinate("latitude", "longitude")
    route_keys = routes.select("route_id").where(F.col("route_id").isNotNull()).distinct().withColumn(
        "_route_known", F.lit(True))
    stop_keys = stops.select("stop_id").where(F.col("stop_id").isNotNull()).distinct().withColumn(
        "_stop_known", F.lit(True))
    pairs = stop_routes.join(stop_keys, "stop_id", "left").join(route_keys, "route_id", "left")
    located = positions.select("route_id", "latitude", "longitude").join(route_keys, "route_id", "left")
    parts = [
        _rows("routes", {"required_null": F.count_if(F.col("route_id").isNull())}, routes),
        _rows("stop_routes", {
            "required_null": F.count_if(F.col("stop_id").isNull() | F.col("route_id").isNull()),
            "orphan_stop": F.count_if(F.col("_stop_known").isNull()),
            "orphan_route": F.count_if(F.col("_route_known").isNull())}, pairs),
        _rows("stops", {"required_null": F.count_if(F.col("stop_id").isNull()),
                        "bad_coordinate": F.count_if(bad)}, stops),
        _rows("vehicle_positions", {"bad_coordinate": F.count_if(bad),
                                    "orphan_route": F.count_if(F.col("_route_known").isNull())},
              located),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit("schema_violation").alias("check_type"), "table_name", "violation",
                      "count", F.when(F.col("count") == 0, "pass").otherwise("fail").alias("result"))


def monitoring_log_rows(checked_at: dt.datetime, row_count: DataFrame | None = None,
                        gaps: DataFrame | None = None,
                        schema: DataFrame | None = None) -> DataFrame:
    """Union the checks into ``monitoring_log`` rows stamped ``checked_at``.

    Dataset-wide checks (schema) carry a null ``route_id``.
    """
    at = F.lit(checked_at).cast("timestamp").alias("checked_at")
    parts = []
    if row_count is not None:
        parts.append(row_count.select(at, "check_type", "route_id", "result", "detail"))
    if gaps is not None:
        parts.append(gaps.select(at, "check_type", "route_id", "result", "detail"))
    if schema is not None:
        parts.append(schema.select(
            at, "check_type", F.lit(None).cast("string").alias("route_id"), "result",
            F.format_string("%s: %d %s rows", "table_name", "count", "violation").alias("detail")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def poll_outcome_summary(outcomes: DataFrame) -> DataFrame:
    """Per route and UTC day of the poll: how many polls failed, were unparsable,
    had no vehicles or had vehicles, and the vehicle entries received.

    Input is one row per distinct poll (``poll_outcomes``); the counts are a
    single hash aggregate with map-side partial results.
    """
    return outcomes.groupBy("route_id", utc_date("polled_at").alias("poll_date")).agg(
        F.count(F.lit(1)).alias("polls"), *_outcome_counts())


def hourly_poll_outcomes(outcomes: DataFrame) -> DataFrame:
    """The same counts per route and UTC hour of the poll."""
    return outcomes.groupBy("route_id", quarter_hour_slot("polled_at", 3600).alias("polled_hour")).agg(*_outcome_counts())


def _outcome_counts() -> list[Column]:
    o = F.col("outcome")
    return [F.count_if(o == "failed").alias("failed"),
            F.count_if(o == "unparsable").alias("unparsable"),
            F.count_if(o == "no_vehicles").alias("no_vehicles"),
            F.count_if(o == "vehicles").alias("with_vehicles"),
            F.sum("vehicle_entries").cast("bigint").alias("vehicle_entries")]
