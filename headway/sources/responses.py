"""Landed vehicle-monitoring responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.operators.realtime import RESPONSE_SCHEMA


def response_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed responses with their declared schema (no inference).

    ``fmt`` is ``parquet`` or ``json`` (JSON lines, one response per line).
    """
    reader = spark.read.schema(RESPONSE_SCHEMA)
    return reader.parquet(path) if fmt == "parquet" else reader.json(path)
