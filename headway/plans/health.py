"""Daily health-check jobs and the monitoring log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import monitoring
from headway.plans.study import DEFAULT_AS_OF, Study
from headway.session import scoped_table_path
from headway.sinks import write_partitions


def check_row_count(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows collected per active route in the 24 hours before ``as_of``."""
    st = Study(spark, root)
    return monitoring.check_row_count(st.positions, st.active_routes, as_of)


def check_gaps(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Empty 15-minute slots per active route in the 24 hours before ``as_of``."""
    st = Study(spark, root)
    return monitoring.check_gaps(st.positions, st.active_routes, as_of)


def check_schema(spark: SparkSession, root: str) -> DataFrame:
    """Integrity violations in the network tables and the position history."""
    st = Study(spark, root)
    return monitoring.check_schema(st.routes, st.stop_routes, st.stops, st.positions)


def write_monitoring_log(rows: DataFrame, path: str, as_of: dt.datetime) -> DataFrame:
    """Append the log rows of one check; rerunning it for the same time replaces its rows."""
    run = as_of.astimezone(dt.timezone.utc).strftime("at-%Y-%m-%dT%H%M%S")
    write_partitions(rows.withColumn("check_run", F.lit(run)), path, ["check_run"])
    spark = rows.sparkSession
    return spark.read.parquet(path).where(F.col("check_run") == run).drop("check_run")


def monitoring_log(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Run the three checks for ``as_of`` and append their outcomes to the log."""
    st = Study(spark, root)
    rows = monitoring.monitoring_log_rows(
        as_of,
        monitoring.check_row_count(st.positions, st.active_routes, as_of),
        monitoring.check_gaps(st.positions, st.active_routes, as_of),
        monitoring.check_schema(st.routes, st.stop_routes, st.stops, st.positions))
    return write_monitoring_log(rows, scoped_table_path(spark, root, "monitoring_log"), as_of)
