"""GTFS static feeds: header CSV files, every field read as text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators.network import union_feeds


def gtfs_scan(spark: SparkSession, feed_dir: str, table: str,
              columns: Sequence[str] | None = None) -> DataFrame:
    """Read ``<feed_dir>/<table>.txt`` by header name.

    Every field stays a string so ids keep leading zeros; only an empty field
    is null ("NA" stays text); doubled quotes inside quoted fields are read
    as one quote. ``columns`` picks columns by name, absent ones are null.
    ``line_no`` increases in file order, for "earliest line wins" rules.
    A large file is read by many tasks, unless some field holds a line break.
    """
    path = f"{feed_dir.rstrip('/')}/{table}.txt"
    # a line break inside quotes leaves an odd number of quotes on a line; such a file cannot be cut anywhere
    quotes = F.length("value") - F.length(F.replace(F.col("value"), F.lit('"'), F.lit("")))
    whole = not spark.read.text(path).where(quotes % 2 == 1).isEmpty()
    df = (spark.read.option("header", True).option("inferSchema", False)
          .option("quote", '"').option("escape", '"').option("multiLine", whole).csv(path))
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    df = df.select("*", (F.shiftleft(F.col("_metadata.file_block_start"), 20) + row).alias("line_no"))
    if columns is None:
        return df
    picked = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in columns]
    return df.select(*picked, "line_no")


def gtfs_feeds(spark: SparkSession, feed_dirs: Sequence[str], table: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """One table from several feeds, pooled by column name with ``feed_rank``.

    Each feed is read separately: reading several files in one call would map
    columns by position and mix up feeds whose headers differ.
    """
    return union_feeds(*[gtfs_scan(spark, d, table, columns) for d in feed_dirs])
