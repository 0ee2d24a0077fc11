"""Large text files are read by many tasks, in file order; awkward ones whole."""

from __future__ import annotations

import json

import pytest

from headway.sources import geojson_scan, gtfs_scan


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("name, parts", [("plain", 10), ("two\nlines", 1)])
def test_timetable_file(spark, tmp_path, small_splits, name, parts):
    rows = [(f"{i:05d}", name if i == 700 else f' "x" {i}, ') for i in range(1500)]
    text = "".join(f'{a},"{b.replace(chr(34), chr(34) * 2)}"\n' for a, b in rows)
    (tmp_path / "stops.txt").write_text(f"stop_id,stop_name\n{text}")
    df = gtfs_scan(spark, str(tmp_path), "stops")
    assert df.rdd.getNumPartitions() >= parts
    assert [tuple(r) for r in df.orderBy("line_no").select("stop_id", "stop_name").collect()] == rows


@pytest.mark.parametrize("joint, parts", [(",\n", 3), (",", 1)])
def test_boundary_file(spark, tmp_path, small_splits, joint, parts):
    square = [[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]
    features = [{"type": "Feature", "properties": {"name": f'"Feature" {i}'}, "geometry": {"type": "Polygon", "coordinates": square}} for i in range(60)]
    text = joint.join(map(json.dumps, features))
    (tmp_path / "areas.geojson").write_text('{"type": "FeatureCollection", "features": [' + joint[1:] + text + joint[1:] + "]}")
    df = geojson_scan(spark, str(tmp_path / "areas.geojson"))
    assert df.rdd.getNumPartitions() >= parts
    assert {(r.properties["name"], r.geometry_type, str(r.geometry)) for r in df.collect()} == {(f'"Feature" {i}', "Polygon", str([square])) for i in range(60)}
