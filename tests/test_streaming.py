"""Streaming collection and activity equal their batch forms, across restarts and replays."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from headway.operators import network, realtime, service
from headway.sinks import append_new
from headway.streaming import stream_positions, stream_route_activity, stored_route_activity
from headway.streaming.positions import stored_positions
from tests.conftest import data_dir


def land(df, folder, chunks):
    """Write ``df`` in ``chunks`` files, in row order, as a landing service would."""
    rows = df.withColumn("_i", F.monotonically_increasing_id())
    ids = [r._i for r in rows.select("_i").orderBy("_i").collect()]
    bounds = [ids[len(ids) * k // chunks] for k in range(chunks)] + [ids[-1] + 1]
    for k in range(chunks):
        part = rows.where((F.col("_i") >= bounds[k]) & (F.col("_i") < bounds[k + 1])).drop("_i")
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{k:03d}")


def files_of(folder):
    return sorted(os.path.join(d, f) for d, _, fs in os.walk(folder) for f in fs if f.endswith(".parquet"))


@pytest.fixture(scope="module")
def responses(spark):
    root = data_dir("sf0.01")
    landed = spark.read.parquet(f"{root}/siri_responses.parquet")
    repeated = landed.limit(5)  # the same responses landing a second time
    return landed.unionByName(repeated).cache(), root


def test_stream_equals_batch_with_restart_and_replay(spark, responses, tmp_path):
    landed, root = responses
    routes = network.build_routes(spark.read.parquet(f"{root}/gtfs_routes.parquet"))
    routes_path = str(tmp_path / "routes")
    routes.write.parquet(routes_path)
    staging = str(tmp_path / "staging")
    land(landed, staging, 6)
    landing = tmp_path / "landing"
    landing.mkdir()
    files = files_of(staging)[::-1]  # the oldest responses land last, days late
    for i, f in enumerate(files[:3]):
        os.link(f, landing / f"r{i:03d}.parquet")
    args = dict(routes_path=routes_path, positions_path=str(tmp_path / "pos"),
                rejects_path=str(tmp_path / "rej"), checkpoint=str(tmp_path / "ckpt"),
                max_files_per_trigger=1)
    stream_positions(spark, str(landing), **args).awaitTermination()
    # restart with more files landed
    for i, f in enumerate(files[3:], start=3):
        os.link(f, landing / f"r{i:03d}.parquet")
    stream_positions(spark, str(landing), **args).awaitTermination()
    # replay the last batch: forget that it was committed
    commits = sorted(int(p) for p in os.listdir(tmp_path / "ckpt" / "commits") if p.isdigit())
    for name in (str(commits[-1]), f".{commits[-1]}.crc"):
        if (tmp_path / "ckpt" / "commits" / name).exists():
            os.remove(tmp_path / "ckpt" / "commits" / name)
    stream_positions(spark, str(landing), **args).awaitTermination()

    batch = realtime.positions_from_entries(
        realtime.vehicle_entries(landed, network.active_route_ids(routes)))
    got = sorted(stored_positions(spark, str(tmp_path / "pos")).collect())
    assert got == sorted(batch.collect())
    assert len(got) == len({r.position_id for r in got})


def test_activity_stream_counts_late_and_repeated_rows(spark, tmp_path):
    root = data_dir("sf0.01")
    stored = spark.read.parquet(f"{root}/vehicle_positions.parquet")
    staging = str(tmp_path / "staging")
    land(stored.unionByName(stored.limit(50)), staging, 5)
    files = files_of(staging)
    landing = tmp_path / "landing"
    landing.mkdir()
    for i, f in enumerate(files[:2]):
        os.link(f, landing / f"p{i:03d}.parquet")
    args = dict(sightings_path=str(tmp_path / "sightings"), checkpoint=str(tmp_path / "ckpt"),
                max_files_per_trigger=1)
    stream_route_activity(spark, str(landing), **args).awaitTermination()
    for i, f in enumerate(files[2:], start=2):
        os.link(f, landing / f"p{i:03d}.parquet")
    stream_route_activity(spark, str(landing), **args).awaitTermination()
    got = sorted(stored_route_activity(spark, str(tmp_path / "sightings")).collect())
    assert got == sorted(service.route_activity(stored).collect())


def test_activity_counts_a_row_three_weeks_late_without_state(spark, tmp_path):
    def landed(name, *rows):
        columns = "position_id string, route_id string, vehicle_id string, latitude double, longitude double, direction_ref string, next_stop_ref string, bearing double, collected_at timestamp"
        data = [(f"{name}{i}", "Q1", v, 40.7, -73.9, "0", None, None, datetime.fromisoformat(t)) for i, (v, t) in enumerate(rows)]
        spark.createDataFrame(data, columns).coalesce(1).write.parquet(str(tmp_path / "landing" / name))

    args = dict(source=str(tmp_path / "landing" / "*"), sightings_path=str(tmp_path / "sightings"), checkpoint=str(tmp_path / "ckpt"))
    assert stored_route_activity(spark, args["sightings_path"]).collect() == []
    landed("a", ("v1", "2026-03-02T10:03:00"), ("v1", "2026-03-23T10:03:00"))
    stream_route_activity(spark, **args).awaitTermination()
    landed("b", ("v2", "2026-03-02T10:14:00"), ("v1", "2026-03-02T10:05:00"))
    query = stream_route_activity(spark, **args)
    query.awaitTermination()
    assert all(not p.stateOperators for p in query.recentProgress)
    got = {r.collected_at.isoformat(): r.vehicle_count for r in stored_route_activity(spark, args["sightings_path"]).collect()}
    assert got == {"2026-03-02T10:00:00": 2, "2026-03-23T10:00:00": 1}


def test_rows_are_not_appended_to_a_table_of_other_columns(spark, tmp_path):
    path = str(tmp_path / "table")
    (tmp_path / "table").mkdir()  # left by a first write that failed
    rows = spark.createDataFrame([(1, "a")], "id long, day string")
    assert append_new(rows, path, ["id"], "day") == 1
    assert append_new(rows, path, ["id"], "day") == 0
    with pytest.raises(AnalysisException):
        append_new(rows.withColumnRenamed("id", "number"), path, ["number"], "day")
