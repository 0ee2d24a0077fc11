"""Joining to rows what is known about their key, however many rows share it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys with more than this share of all rows go to every task: there are fewer than the share's inverse.
SENT_KEYS = 10_000


def attach(rows: DataFrame, values: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``values``, one row per ``key``, matching nulls with nulls.

    ``size`` is the column of ``values`` with the number of rows that have the key, and
    ``total`` the number of all rows. Frequent keys are sent to the rows; only the
    rows of other keys are shuffled, so no task gets more than ``total / SENT_KEYS`` rows of one key.
    ``rows`` is read twice.
    """
    frequent = F.col(size) * SENT_KEYS > total
    sent = F.broadcast(values.where(frequent).withColumnRenamed(key, "_key"))
    other = values.where(~frequent).withColumnRenamed(key, "_key")
    same = F.col(key).eqNullSafe(F.col("_key"))
    rest = rows.join(sent.select("_key"), same, "left_anti")
    return rows.join(sent, same).drop("_key").unionByName(rest.join(other, same).drop("_key"))
