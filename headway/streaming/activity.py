"""Vehicles per route and slot, maintained as position rows arrive.

The stream itself keeps no state. Each micro-batch appends the sightings (route,
slot, vehicle) that are not stored yet, reading only the dates it has rows
for. A repeated row or a replayed batch therefore never raises a count, a row stored
weeks late still lands in its own slot, and memory does not grow with the
history. Current counts are one aggregate over the stored sightings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.time import quarter_hour_slot
from headway.schemas import TABLES
from headway.sinks import append_new, stored_rows, with_collected_date

SIGHTINGS = "route_id string, collected_at timestamp, vehicle_id string, collected_date date"


def stream_route_activity(spark: SparkSession, source: str, sightings_path: str, checkpoint: str,
                          available_now: bool = True, processing_time: str = "15 minutes",
                          max_files_per_trigger: int | None = None, fmt: str = "parquet",
                          base_path: str | None = None):
    """Start the activity stream over position files; returns the ``StreamingQuery``."""
    reader = spark.readStream.schema(TABLES["vehicle_positions"])
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.format(fmt).load(source).where(F.col("vehicle_id").isNotNull())
    sightings = with_collected_date(rows.select("route_id", quarter_hour_slot("collected_at").alias("collected_at"), "vehicle_id"))

    def process(batch: DataFrame, batch_id: int) -> None:
        append_new(batch.distinct(), sightings_path, ["route_id", "collected_at", "vehicle_id"], "collected_date")

    writer = sightings.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time)
    return writer.start()


def stored_route_activity(spark: SparkSession, sightings_path: str) -> DataFrame:
    """Current vehicles per route and slot, from all sightings stored so far."""
    stored = stored_rows(spark, sightings_path)
    if stored is None:
        stored = spark.createDataFrame([], SIGHTINGS)
    return stored.groupBy("route_id", "collected_at").agg(F.count("vehicle_id").alias("vehicle_count"))
