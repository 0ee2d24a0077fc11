"""Collect vehicle positions continuously as responses land.

The stream reads landed response files in landing order. Each micro-batch
re-reads the routes table (so a deactivated route stops being collected at
the next batch), turns its responses into positions and rejects, and appends
those that are not stored yet. A response that lands twice, lands days late, or
is replayed after a failure is thus stored exactly once, without any state
that would have to forget old responses.

Progress lives in the checkpoint folder, so a stopped job restarts where it left off.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators.network import active_route_ids
from headway.operators.realtime import RESPONSE_SCHEMA
from headway.plans.collection import collect_batch
from headway.schemas import TABLES


def stream_positions(spark: SparkSession, landing: str, routes_path: str, positions_path: str,
                     rejects_path: str, checkpoint: str, available_now: bool = True,
                     processing_time: str = "15 minutes", max_files_per_trigger: int | None = None,
                     fmt: str = "parquet", base_path: str | None = None):
    """Start the collection stream; returns the ``StreamingQuery``.

    ``available_now`` processes everything landed so far and stops; otherwise
    a batch runs every ``processing_time``.
    """
    reader = spark.readStream.schema(RESPONSE_SCHEMA)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    src = reader.format(fmt).load(landing)

    def process(batch: DataFrame, batch_id: int) -> None:
        routes = batch.sparkSession.read.parquet(routes_path)
        collect_batch(batch, active_route_ids(routes), positions_path, rejects_path)

    writer = src.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time)
    return writer.start()


def stored_positions(spark: SparkSession, positions_path: str) -> DataFrame:
    """The position rows written by the stream, without partition columns."""
    try:
        stored = spark.read.parquet(positions_path)
    except AnalysisException:  # the stream wrote no rows
        return spark.createDataFrame([], TABLES["vehicle_positions"])
    return stored.select(*[F.col(f.name) for f in TABLES["vehicle_positions"].fields])
