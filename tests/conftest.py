"""Shared fixtures: one local Spark session and the sample-data folders."""

from __future__ import annotations

import json
import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_dir(name: str) -> str:
    """A sample folder (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from headway.session import build_session

    warehouse = tmp_path_factory.mktemp("warehouse")
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = build_session(
        "headway-tests", master="local[*]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.sql.warehouse.dir": str(warehouse),
              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(checkpoints))
    yield session
    session.stop()


# Two invented feeds; the second lists its columns in another order on purpose.
FEEDS = {
    "feed0": {
        "routes": "route_id,agency_id,route_long_name\nQ44+,MTA NYCT,Select\nQ46,MTA NYCT,Local\n"
                  "Q92,MTA NYCT,Shuttle\nB57,MTA NYCT,Elsewhere\n",
        "trips": "route_id,trip_id\nQ44+,t1\nQ44+,t2\nQ46,t3\nQ92,t4\n",
        "stop_times": "trip_id,stop_id\nt1,001\nt1,002\nt2,001\nt3,002\nt4,009\nt9,001\n",
        "stops": "stop_id,stop_name,stop_lat,stop_lon\n001,Inside,40.75,-73.85\n002,On edge,40.75,-73.9\n"
                 "009,Shuttle only,40.76,-73.86\n",
    },
    "feed1": {
        "routes": 'agency_id,route_id,route_long_name\nMTABC,Q06,"North, ""Loop"""\n,QM1,Express\n'
                  "MTABC,q7,Lower case\n",
        "trips": "trip_id,route_id\nt5,Q06\n",
        "stop_times": "stop_id,trip_id\n002,t5\n003,t5\n404,t5\n",
        "stops": "stop_id,stop_name,stop_lon,stop_lat\n002,Loses to feed 0,-73.85,40.75\n"
                 "003,Outside,-73.95,40.75\n",
    },
}


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    from headway.sources import geojson_scan, gtfs_feeds

    root = tmp_path_factory.mktemp("gtfs")
    dirs = []
    for feed, files in FEEDS.items():
        d = root / feed
        d.mkdir()
        for table, text in files.items():
            (d / f"{table}.txt").write_text(text)
        dirs.append(str(d))
    square = [[[-73.9, 40.7], [-73.8, 40.7], [-73.8, 40.8], [-73.9, 40.8], [-73.9, 40.7]]]
    other = [[[[-74.0, 40.7], [-73.9, 40.7], [-73.9, 40.8], [-74.0, 40.8], [-74.0, 40.7]]]]
    gj = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"boroname": "Queens", "borocode": 4},
         "geometry": {"type": "Polygon", "coordinates": square}},
        {"type": "Feature", "properties": {"boroname": "Elsewhere"},
         "geometry": {"type": "MultiPolygon", "coordinates": other}},
    ]}
    (root / "boroughs.geojson").write_text(json.dumps(gj))
    tables = {t: gtfs_feeds(spark, dirs, t) for t in ("routes", "trips", "stop_times", "stops")}
    tables["boundaries"] = geojson_scan(spark, str(root / "boroughs.geojson"))
    return tables
