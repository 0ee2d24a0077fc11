"""Writers for the stored tables.

Whole-table replacements overwrite the folder. Histories only grow: rows are
appended unless one with their id is stored, so a rerun, a replayed batch or a
response that lands again adds nothing. Results that belong to one run
replace that run's partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from headway.functions.time import utc_date


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored table.

    An empty ``df`` leaves a table without rows.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> int:
    """Write ``df`` into ``path`` partitioned by ``partition_by``, replacing
    exactly the partitions present in ``df``; other partitions are untouched.

    An empty frame writes nothing. Returns the number of rows written,
    measured during the write itself.
    """
    obs = Observation("rows_written")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if df.isEmpty():
        return 0
    (observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    return int(obs.get["rows"])


def stored_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if no rows are stored there yet, as after a first write that failed.

    Any other fault is raised.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def append_new(df: DataFrame, path: str, ids: list[str], date: str) -> int:
    """Append the rows of ``df`` whose ``ids`` are not stored at ``path`` yet.

    The table is partitioned by ``date``; only the dates that ``df`` has are read.
    Returns the number of rows added.
    """
    dates = [r[0] for r in df.select(date).where(F.col(date).isNotNull()).distinct().collect()]
    if not dates:
        return 0
    stored = stored_rows(df.sparkSession, path)
    if stored is not None:
        df = df.join(stored.where(F.col(date).isin(dates)).select(date, *ids), [date, *ids], "left_anti")
    added = Observation("rows_added")
    df.observe(added, F.count(F.lit(1)).alias("rows")).write.mode("append").partitionBy(date).parquet(path)
    return int(added.get["rows"])


def with_collected_date(df: DataFrame, ts: str = "collected_at") -> DataFrame:
    """Add the UTC calendar date of ``ts`` as ``collected_date`` (partition key)."""
    return df.withColumn("collected_date", utc_date(ts))
