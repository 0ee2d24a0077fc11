"""Keep poll outcomes up to date as responses land.

Each micro-batch appends the outcomes of responses that are not stored yet, so
one that lands twice, lands late or is replayed counts once. The hourly
table is a small aggregate over the stored outcomes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.functions.time import utc_date
from headway.operators.monitoring import hourly_poll_outcomes
from headway.operators.realtime import RESPONSE_SCHEMA, poll_outcomes
from headway.sinks import append_new, stored_rows

OUTCOMES = "response_id bigint, route_id string, polled_at timestamp, status int, outcome string, vehicle_entries int"


def stream_poll_outcomes(spark: SparkSession, landing: str, outcomes_path: str, checkpoint: str,
                         available_now: bool = True, processing_time: str = "15 minutes"):
    """Start the stream; returns the ``StreamingQuery``. ``available_now`` stops after all that has landed."""

    def process(batch: DataFrame, batch_id: int) -> None:
        append_new(poll_outcomes(batch).withColumn("polled_date", utc_date("polled_at")),
                   outcomes_path, ["response_id"], "polled_date")

    writer = (spark.readStream.schema(RESPONSE_SCHEMA).parquet(landing)
              .writeStream.foreachBatch(process).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def stored_poll_outcomes(spark: SparkSession, outcomes_path: str) -> DataFrame:
    """Poll outcomes per route and hour, from all responses stored so far."""
    stored = stored_rows(spark, outcomes_path)
    if stored is None:
        stored = spark.createDataFrame([], OUTCOMES)
    return hourly_poll_outcomes(stored)
