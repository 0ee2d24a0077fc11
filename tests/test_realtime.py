"""Landed vehicle-monitoring responses to positions, rejects and poll outcomes."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from headway.operators import realtime
from headway.plans.collection import collect_batch, collected_positions

T0 = dt.datetime(2026, 3, 30, 8, 0, tzinfo=dt.timezone.utc)


def body(*deliveries):
    return json.dumps({"Siri": {"ServiceDelivery": {"VehicleMonitoringDelivery": list(deliveries)}}})


def vehicle(ref="V1", **extra):
    j = {"VehicleRef": ref, "DirectionRef": "0", "Bearing": 90.5,
         "VehicleLocation": {"Latitude": 40.75, "Longitude": -73.85},
         "MonitoredCall": {"StopPointRef": "MTA_001"}}
    j.update(extra)
    return {"MonitoredVehicleJourney": j}


# Invented responses covering the failure and edge cases of a live feed.
RESPONSES = [
    (1, "R_A", 200, body({"VehicleActivity": [
        vehicle(), {"MonitoredVehicleJourney": {"VehicleRef": "V2", "VehicleLocation": {}}}]})),
    (2, "R_A", 503, "<html>503</html>"),
    (3, "R_A", None, None),
    (4, "R_A", 200, "<html><body>Gateway timeout</body></html>"),
    (5, "R_A", 200, "{}"),
    (6, "R_A", 200, body({"VehicleActivity": []})),
    (7, "R_A", 200, body()),
    (8, "R_A", 200, body({"VehicleActivity": [vehicle("V3")]}, {"VehicleActivity": [vehicle("V4")]})),
    (9, "R_OFF", 200, body({"VehicleActivity": [vehicle("V5")]})),
    (10, "R_A", 200, body({"VehicleActivity": [
        {"MonitoredVehicleJourney": {"VehicleLocation": {"Latitude": 1.0}}},
        vehicle(None),
        {"MonitoredVehicleJourney": {"VehicleRef": "V6"}},
        {"Other": 1},
        vehicle("V7", MonitoredCall=None),
        vehicle("V8", MonitoredCall={}, Bearing=None),
    ]})),
    (1, "R_A", 200, body({"VehicleActivity": [
        vehicle(), {"MonitoredVehicleJourney": {"VehicleRef": "V2", "VehicleLocation": {}}}]})),
]


@pytest.fixture(scope="module")
def responses(spark):
    rows = [(rid, route, T0 + dt.timedelta(minutes=rid), T0 + dt.timedelta(minutes=rid, seconds=3),
             status, text) for rid, route, status, text in RESPONSES]
    return spark.createDataFrame(rows, realtime.RESPONSE_SCHEMA)


@pytest.fixture(scope="module")
def active(spark):
    return spark.createDataFrame([("R_A",)], "route_id string")


def test_positions(responses, active):
    entries = realtime.vehicle_entries(responses, active)
    pos = {r.vehicle_id: r for r in realtime.positions_from_entries(entries).collect()}
    assert set(pos) == {"V1", "V2", "V3", "V7", "V8"}
    v1 = pos["V1"]
    assert (v1.latitude, v1.longitude, v1.direction_ref, v1.next_stop_ref, v1.bearing) == (
        40.75, -73.85, "0", "MTA_001", 90.5)
    v2 = pos["V2"]
    assert (v2.latitude, v2.longitude, v2.direction_ref, v2.next_stop_ref, v2.bearing) == (
        None, None, None, None, None)
    assert pos["V7"].next_stop_ref is None and pos["V8"].bearing is None
    assert pos["V1"].collected_at == (T0 + dt.timedelta(minutes=1)).replace(tzinfo=None)
    assert len({r.position_id for r in pos.values()}) == 5


def test_rejects(responses, active):
    entries = realtime.vehicle_entries(responses, active)
    got = {(r.response_id, r.element_index): r.reason
           for r in realtime.rejects_from_entries(entries).collect()}
    assert got == {(10, 0): "missing_vehicle_ref", (10, 1): "missing_vehicle_ref",
                   (10, 2): "missing_location", (10, 3): "missing_journey"}


def test_ids_are_stable(responses, active):
    first = realtime.positions_from_entries(realtime.vehicle_entries(responses, active))
    again = realtime.positions_from_entries(realtime.vehicle_entries(responses.repartition(3), active))
    key = ["position_id", "vehicle_id"]
    assert sorted(first.select(key).collect()) == sorted(again.select(key).collect())


def test_poll_outcomes(responses):
    got = {r.response_id: (r.outcome, r.vehicle_entries) for r in realtime.poll_outcomes(responses).collect()}
    assert got == {1: ("vehicles", 2), 2: ("failed", 0), 3: ("failed", 0), 4: ("unparsable", 0),
                   5: ("no_vehicles", 0), 6: ("no_vehicles", 0), 7: ("no_vehicles", 0),
                   8: ("vehicles", 1), 9: ("vehicles", 1), 10: ("vehicles", 6)}


def test_collect_batch_is_idempotent_and_skips_empty(spark, responses, active, tmp_path):
    pos, rej = str(tmp_path / "pos"), str(tmp_path / "rej")
    first = collect_batch(responses, active, pos, rej)
    again = collect_batch(responses, active, pos, rej)
    assert (first.positions_written, again.positions_written) == (5, 0)
    assert spark.read.parquet(pos).count() == 5
    assert spark.read.parquet(rej).count() == 4
    empty = collect_batch(responses.where(F.lit(False)), active, str(tmp_path / "p2"),
                          str(tmp_path / "r2"))
    assert empty.positions_written == 0 and not (tmp_path / "p2").exists()


def test_landings_of_one_day_add_up(spark, responses, active, tmp_path):
    pos, rej = str(tmp_path / "pos"), str(tmp_path / "rej")
    early, late = responses.where("response_id <= 1"), responses.where("response_id > 1")
    added = [collect_batch(part, active, pos, rej).positions_written for part in (late, early, responses)]
    assert sum(added) == 5 and min(added[:2]) > 0 and added[2] == 0
    assert spark.read.parquet(pos).count() == 5
    assert collected_positions(spark, pos, early, active).count() == added[1]
    assert collected_positions(spark, pos, responses.where(F.lit(False)), active).count() == 0


def test_text_after_the_object_is_not_json(spark):
    bodies = spark.createDataFrame([("{}",), ('{"a": 1} x',), ("{} {}",), ("[]",), (None,)], "body string")
    assert [r[0] for r in bodies.select(realtime.is_json_object("body")).collect()] == [True, False, False, False, False]
