"""Stored-table jobs: whole replacements, idempotent appends and readers."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from headway.operators import monitoring
from headway.plans.health import write_monitoring_log
from headway.plans.network import refresh_network_tables
from headway.schemas import conform_table
from headway.sources import response_scan


def test_refresh_network_twice_gives_identical_tables(spark, feeds, tmp_path):
    paths = {t: str(tmp_path / t) for t in ("routes", "stop_routes", "stops")}
    args = (feeds["routes"], feeds["trips"], feeds["stop_times"], feeds["stops"], feeds["boundaries"])
    first = {r.table_name: r.rows for r in refresh_network_tables(spark, *args, paths).collect()}
    snapshot = {t: sorted(spark.read.parquet(p).collect()) for t, p in paths.items()}
    again = {r.table_name: r.rows for r in refresh_network_tables(spark, *args, paths).collect()}
    assert first == again == {"routes": 4, "stop_routes": 6, "stops": 3}
    assert snapshot == {t: sorted(spark.read.parquet(p).collect()) for t, p in paths.items()}


def test_monitoring_log_rerun_adds_nothing(spark, tmp_path):
    as_of = dt.datetime(2026, 3, 30, tzinfo=dt.timezone.utc)
    positions = spark.createDataFrame(
        [("p1", "A", "v", 40.7, -73.8, "0", None, 0.0, as_of - dt.timedelta(hours=1))],
        "position_id string, route_id string, vehicle_id string, latitude double, longitude double, "
        "direction_ref string, next_stop_ref string, bearing double, collected_at timestamp")
    active = spark.createDataFrame([("A",), ("B",)], "route_id string")
    rows = monitoring.monitoring_log_rows(as_of, monitoring.check_row_count(positions, active, as_of),
                                          monitoring.check_gaps(positions, active, as_of))
    path = str(tmp_path / "log")
    write_monitoring_log(rows, path, as_of)
    stored = write_monitoring_log(rows, path, as_of)
    assert stored.count() == 4 and spark.read.parquet(path).count() == 4
    later = as_of + dt.timedelta(hours=12)
    write_monitoring_log(monitoring.monitoring_log_rows(
        later, monitoring.check_row_count(positions, active, later)), path, later)
    assert spark.read.parquet(path).count() == 6
    assert {r.route_id for r in stored.where(F.col("check_type") == "row_count").collect()} == {"A", "B"}


def test_response_scan_reads_json_lines_with_declared_schema(spark, tmp_path):
    # made-up landed responses for the test
    lines = [{"response_id": 7, "route_id": "MTABC_Q1", "polled_at": "2026-03-30T00:15:00Z",
              "landed_at": "2026-03-30T00:15:02Z", "status": 200, "body": "{}", "extra": 1},
             {"response_id": 8, "route_id": "MTABC_Q1", "status": None}]
    (tmp_path / "landed.json").write_text("\n".join(json.dumps(x) for x in lines))
    df = response_scan(spark, str(tmp_path / "landed.json"), fmt="json")
    assert df.columns == ["response_id", "route_id", "polled_at", "landed_at", "status", "body"]
    rows = {r.response_id: r for r in df.collect()}
    assert rows[7].polled_at == dt.datetime(2026, 3, 30, 0, 15) and rows[8].status is None


def test_conform_table_splits_required_nulls(spark):
    df = spark.createDataFrame([("s1", "r1", 1), (None, "r1", 2), ("s2", None, 3)],
                               "stop_id string, route_id string, junk int")
    valid, rejected = conform_table(df, "stop_routes")
    assert valid.columns == ["stop_id", "route_id"]
    assert valid.count() == 1 and rejected.count() == 2
