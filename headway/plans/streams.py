"""Streaming jobs run to completion over the landed files of an input folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from headway.plans.study import Study
from headway.session import checkpoint_dir, scoped_table_path
from headway.sinks import overwrite_table
from headway.streaming.activity import stored_route_activity
from headway.streaming.activity import stream_route_activity as start_activity_stream
from headway.streaming.outcomes import stored_poll_outcomes
from headway.streaming.outcomes import stream_poll_outcomes as start_outcomes_stream
from headway.streaming.positions import stored_positions
from headway.streaming.positions import stream_positions as start_positions_stream


def _single_file_glob(path: str) -> str:
    """A glob matching exactly ``path``: file stream sources take a folder or a
    glob, and a one-character class turns one file into a glob of itself."""
    return f"{path[:-1]}[{path[-1]}]"


def _run_folder(spark: SparkSession, root: str, name: str) -> str:
    """A fresh output folder per run, so a run never resumes another's checkpoint."""
    return f"{scoped_table_path(spark, root, name + '-runs')}/{uuid.uuid4().hex}"


def _checkpoint(spark: SparkSession, run: str, name: str) -> str:
    shared = checkpoint_dir(spark)
    run_id = run.rsplit("/", 1)[-1]
    return f"{shared.rstrip('/')}/{name}/{run_id}" if shared else f"{run}/_checkpoint"


def stream_positions(spark: SparkSession, root: str) -> DataFrame:
    """Process the landed responses of ``root`` as a stream, in landing order,
    into a fresh position table; return the stored rows."""
    st = Study(spark, root)
    run = _run_folder(spark, root, "stream_positions")
    routes_path = f"{run}/routes"
    overwrite_table(st.routes, routes_path)
    query = start_positions_stream(spark, _single_file_glob(f"{st.root}/siri_responses.parquet"),
                                   routes_path,
                                   f"{run}/vehicle_positions", f"{run}/rejected_vehicles",
                                   _checkpoint(spark, run, "stream_positions"))
    query.awaitTermination()
    return stored_positions(spark, f"{run}/vehicle_positions")


def stream_route_activity(spark: SparkSession, root: str) -> DataFrame:
    """Maintain vehicles per route and slot over the stored positions as a stream."""
    st = Study(spark, root)
    run = _run_folder(spark, root, "stream_route_activity")
    query = start_activity_stream(spark, _single_file_glob(f"{st.root}/vehicle_positions.parquet"),
                                  f"{run}/sightings",
                                  _checkpoint(spark, run, "stream_route_activity"))
    query.awaitTermination()
    return stored_route_activity(spark, f"{run}/sightings")


def stream_poll_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Count poll outcomes per route and hour over the landed responses as a stream."""
    run = _run_folder(spark, root, "stream_poll_outcomes")
    query = start_outcomes_stream(spark, _single_file_glob(f"{root.rstrip('/')}/siri_responses.parquet"),
                                  f"{run}/outcomes", _checkpoint(spark, run, "stream_poll_outcomes"))
    query.awaitTermination()
    return stored_poll_outcomes(spark, f"{run}/outcomes")
