"""Hand cases of observed and planned headways, redesign periods, neighbourhoods and point files."""

from __future__ import annotations

import datetime as dt
import json

from headway.operators.equity import neighbourhood_scorecard
from headway.operators.service import frequency_change
from headway.sources import amenity_scan

DAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def seen(vehicle, minutes, stop="MTA_1", direction="0"):
    return [("Q1", direction, vehicle, stop, DAY + dt.timedelta(minutes=m)) for m in minutes]


def positions(spark, rows):
    return spark.createDataFrame(rows, "route_id string, direction_ref string, vehicle_id string, next_stop_ref string, collected_at timestamp")


def test_a_period_without_rows_has_no_frequency(spark):
    stops = spark.createDataFrame([("1",), ("2",)], "stop_id string")
    rows = positions(spark, seen("a", [0, 15]))
    later = frequency_change(rows, stops, DAY - dt.timedelta(days=1)).collect()
    assert {tuple(r) for r in later} == {("1", None, 4.0, None), ("2", None, 0.0, None)}
    split = frequency_change(rows, stops, DAY + dt.timedelta(minutes=15)).where("stop_id = '1'").first()
    assert tuple(split) == ("1", 4.0, 4.0, 0.0)


def test_stops_count_in_neighbourhoods_by_the_share_of_their_tract(spark):
    bridge = spark.createDataFrame([("t1", "A", "a", 0.25), ("t1", "B", "b", 0.75), ("t2", "B", "b", 1.0), ("t3", "C", "c", 1.0)],
                                   "tract_id string, nta_code string, nta_name string, overlap_pct double")
    overlay = spark.createDataFrame([("1", "t1", 0.2, True), ("2", "t2", None, False), ("3", None, 0.1, False)],
                                    "stop_id string, tract_id string, composite_score double, flagged boolean")
    tiers = spark.createDataFrame([("1", 2.0, "Low"), ("2", 9.0, "High"), ("3", 1.0, "Low")],
                                  "stop_id string, frequency double, service_quality_tier string")
    got = {r.nta_code: tuple(r)[2:] for r in neighbourhood_scorecard(bridge, overlay, tiers).collect()}
    assert got["A"] == (0.25, 2.0, 0.2, 1.0, 2.0)
    assert [round(x, 9) for x in got["B"]] == [1.75, 6.0, 0.2, round(0.75 / 1.75, 9), round(1.5 / 1.75, 9)]
    assert got["C"] == (0.0, None, None, None, None)


def test_point_files_keep_every_feature(spark, tmp_path):
    def feature(i, name, geometry):
        return {"type": "Feature", "properties": {"amenity_id": i, "kind": " Park", "name": name, "source": None}, "geometry": geometry}

    (tmp_path / "places.geojson").write_text(json.dumps({"type": "FeatureCollection", "features": [
        feature(1, "", {"type": "Point", "coordinates": [-73.123456789012345, 40]}), feature(2, 'two "lines"\nÉ', None)]}))
    got = sorted(tuple(r) for r in amenity_scan(spark, str(tmp_path)).collect())
    assert got == [(1, " Park", "", 40.0, -73.123456789012345, None), (2, " Park", 'two "lines"\nÉ', None, None, None)]
