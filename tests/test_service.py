"""Service measures, tiers and health checks on small invented histories."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from headway.operators import monitoring, service
from headway.plans import service as service_jobs
from tests.conftest import data_dir

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 3, 30, tzinfo=UTC)


def positions(spark, rows):
    return spark.createDataFrame(
        [(f"p{i}", r, v, 40.7, -73.8, "0", None, 0.0, t) for i, (r, v, t) in enumerate(rows)],
        "position_id string, route_id string, vehicle_id string, latitude double, longitude double, "
        "direction_ref string, next_stop_ref string, bearing double, collected_at timestamp")


def test_tiers_follow_strictly_smaller_counts(spark):
    df = spark.createDataFrame([("a", 12), ("b", 8), ("c", 5)], "route_id string, vehicle_count long")
    got = {r.route_id: r.service_quality_tier for r in service.service_tier(df, "vehicle_count").collect()}
    assert got == {"a": "High", "b": "Medium", "c": "Low"}
    ties = spark.createDataFrame([(str(i), v) for i, v in enumerate([1, 1, 1, 2, 3, 3])],
                                 "route_id string, vehicle_count long")
    got = {r.route_id: r.service_quality_tier for r in service.service_tier(ties, "vehicle_count").collect()}
    assert got == {"0": "Low", "1": "Low", "2": "Low", "3": "Medium", "4": "High", "5": "High"}


def test_slots_and_distinct_vehicles(spark):
    t = dt.datetime(2026, 3, 2, 10, 14, 59, tzinfo=UTC)
    df = positions(spark, [("A", "v1", t), ("A", "v1", t), ("A", "v2", t + dt.timedelta(seconds=1)),
                           ("A", None, t), ("B", "v1", t)])
    act = {(r.route_id, r.collected_at): r.vehicle_count for r in service.route_activity(df).collect()}
    assert act == {("A", dt.datetime(2026, 3, 2, 10, 0)): 1, ("A", dt.datetime(2026, 3, 2, 10, 15)): 1,
                   ("B", dt.datetime(2026, 3, 2, 10, 0)): 1}
    net = {r.collected_at: (r.vehicle_count, r.route_count) for r in service.network_activity(df).collect()}
    assert net[dt.datetime(2026, 3, 2, 10, 0)] == (1, 2)


def test_row_count_and_gaps(spark):
    day = AS_OF - dt.timedelta(days=1)
    rows = [("A", "v", day + dt.timedelta(minutes=15 * k)) for k in (0, 1, 5, 95)]
    rows += [("A", "v", AS_OF), ("A", "v", day - dt.timedelta(seconds=1))]
    rows += [("B", "v", day + dt.timedelta(minutes=15 * k, seconds=7)) for k in range(96)]
    df = positions(spark, rows)
    active = spark.createDataFrame([("A",), ("B",), ("C",)], "route_id string")
    counts = {r.route_id: (r.rows, r.result, r.detail)
              for r in monitoring.check_row_count(df, active, AS_OF).collect()}
    assert counts["A"] == (4, "fail", "Expected 96 rows in last 24h, found 4")
    assert counts["B"][:2] == (96, "pass") and counts["C"][:2] == (0, "fail")
    gaps = {r.route_id: (r.empty_slots, r.longest_gap, r.result)
            for r in monitoring.check_gaps(df, active, AS_OF).collect()}
    assert gaps == {"A": (92, 89, "fail"), "B": (0, 0, "pass"), "C": (96, 96, "fail")}


def test_latest_and_dedup(spark):
    t = dt.datetime(2026, 3, 2, 10, 0, tzinfo=UTC)
    df = positions(spark, [("B", "v1", t), ("A", "v1", t), ("A", "v1", t - dt.timedelta(hours=1))])
    latest = service.latest_vehicle_positions(df).collect()
    assert [(r.vehicle_id, r.route_id) for r in latest] == [("v1", "A")]
    dup = positions(spark, [("A", "v1", t), ("A", "v1", t), ("A", None, t), ("A", None, t)])
    kept = sorted(r.position_id for r in service.dedup_positions(dup).collect())
    assert kept == ["p0", "p2"]


def test_approximate_counts_are_close(spark):
    root = data_dir("sf0.01")
    exact = {r.route_id: r.vehicle_count for r in service_jobs.route_vehicle_counts(spark, root).collect()}
    approx = {r.route_id: r.vehicle_count_estimate
              for r in service_jobs.approx_route_vehicle_counts(spark, root).collect()}
    assert set(exact) == set(approx)
    for route, n in exact.items():
        if n <= 10:
            assert round(approx[route]) == n
        else:
            assert abs(approx[route] - n) <= 0.1 * n


def test_activity_quantiles_are_within_rank_tolerance(spark):
    root = data_dir("sf0.01")
    act = service_jobs.route_activity(spark, root)
    values = {}
    for r in act.collect():
        values.setdefault(r.route_id, []).append(r.vehicle_count)
    for r in service_jobs.approx_activity_quantiles(spark, root).collect():
        xs = sorted(values[r.route_id])
        n = len(xs)
        assert r.slot_count == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            positions_of = [i + 1 for i, x in enumerate(xs) if x == got]
            assert any(abs(p - q * n) <= 0.01 * n + 1 for p in positions_of)
            if n < 50:
                assert got == xs[-(-int(q * 10) * n // 10) - 1]


def test_hourly_profile_uses_local_time(spark):
    act = spark.createDataFrame([("A", dt.datetime(2026, 3, 9, 12, 0, tzinfo=UTC), 2),
                                 ("A", dt.datetime(2026, 3, 7, 13, 0, tzinfo=UTC), 4)],
                                "route_id string, collected_at timestamp, vehicle_count long")
    got = {r.local_hour: (r.slot_count, r.mean_vehicles)
           for r in service.hourly_service_profile(act).collect()}
    assert got == {8: (2, 3.0)}


def test_direction_frequency_null_group(spark):
    t = dt.datetime(2026, 3, 2, 10, 0, tzinfo=UTC)
    df = positions(spark, [("A", "v1", t), ("A", "v2", t + dt.timedelta(minutes=20))]).withColumn(
        "direction_ref", F.when(F.col("vehicle_id") == "v2", None).otherwise(F.lit("0")))
    got = {(r.route_id, r.direction_ref): r.frequency
           for r in service.direction_frequency(df).collect()}
    assert got == {("A", "0"): pytest.approx(0.5), ("A", None): pytest.approx(0.5)}


def test_checks_prune_date_partitions(spark, tmp_path, capsys):
    t = AS_OF - dt.timedelta(hours=2)
    df = positions(spark, [("A", "v", t), ("A", "v", t - dt.timedelta(days=3))]).withColumn(
        "collected_date", F.to_date("collected_at"))
    df.write.partitionBy("collected_date").parquet(str(tmp_path / "history"))
    stored = spark.read.parquet(str(tmp_path / "history"))
    active = spark.createDataFrame([("A",)], "route_id string")
    checked = monitoring.check_row_count(stored, active, AS_OF)
    assert checked.first().rows == 1
    checked.explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(collected_date" in plan


def test_small_approximate_counts_are_exact(spark):
    rows = spark.range(200_000).selectExpr("'r' || (id div 10) as route_id", "'v' || id as vehicle_id", "timestamp'2026-03-02' as collected_at")
    estimates = service.approx_route_vehicle_counts(rows)
    assert estimates.where("round(vehicle_count_estimate) <> 10").count() == 0 and estimates.count() == 20_000


def test_hours_and_dates_do_not_follow_the_session_zone(spark):
    from headway.functions.time import local_hour, utc_date

    at = spark.createDataFrame([(1774872000,)], "s long").select(F.timestamp_seconds("s").alias("t"))  # 2026-03-30 12:00 UTC
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for session in ("UTC", "America/New_York", "Pacific/Kiritimati"):
            spark.conf.set("spark.sql.session.timeZone", session)
            row = at.select(local_hour("t", "America/New_York"), utc_date("t").cast("string")).first()
            assert tuple(row) == (8, "2026-03-30")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
