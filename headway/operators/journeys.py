"""Latest departures by bus: when one must board at each stop to arrive somewhere in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.operators.headways import planned_calls
from headway.session import materialize, release, tidy

WALK_M_PER_MINUTE = 80.0
#: Minutes are compared to so many decimals, as calls without a time lie on fractions of a minute.
DECIMALS = 6


@tidy
def latest_boarding(trips: DataFrame, stop_times: DataFrame, walks: DataFrame, goals: DataFrame,
                    kinds: tuple[str, ...], by: float) -> DataFrame:
    """Latest minute at which one can board at each stop and reach each kind of goal by minute ``by``.

    ``trips`` names the trips that run, ``walks`` the stops within walking distance of each other
    (``stop_a, stop_b, distance_m``, each pair once) and ``goals`` has ``stop_id`` and one boolean per kind.
    Any number of rides may follow each other. Returns ``stop_id`` and one column per kind, null
    where no ride leads there in time; stops without any such ride are left out.

    The search runs backwards, one ride more per round. Each round knows how late one may get off at
    each stop, and finds in one pass over the calls how late one may get on. Rounds end when nothing gets later,
    so there are as many as the longest useful journey has rides.
    """
    minute = F.round("minute", DECIMALS)
    calls, _ = materialize(
        planned_calls(stop_times.join(trips.select("trip_id").distinct(), "trip_id", "left_semi"))
        .select("trip_id", "sequence", "stop_id", minute.alias("minute")).where(F.col("stop_id").isNotNull() & (F.col("minute") <= by)))
    ways = walks.select("stop_a", "stop_b", "distance_m")
    ways, _ = materialize(ways.unionByName(ways.select(F.col("stop_b").alias("stop_a"), F.col("stop_a").alias("stop_b"), "distance_m"))
                          .select(F.col("stop_a").alias("stop_id"), F.col("stop_b").alias("to"), (F.col("distance_m") / WALK_M_PER_MINUTE).alias("walk")))
    arrive, _ = materialize(goals.select("stop_id", *[F.when(F.col(k), F.lit(float(by))).alias(k) for k in kinds]))
    later_calls = Window.partitionBy("trip_id").orderBy("sequence").rowsBetween(1, Window.unboundedFollowing)
    board = None
    while True:
        off = calls.join(arrive, "stop_id", "left").select(
            "trip_id", "sequence", "stop_id", "minute", *[F.when(F.col("minute") <= F.col(k), F.col("minute")).alias(k) for k in kinds])
        on = off.select("stop_id", "minute", *[F.max(k).over(later_calls).alias(k) for k in kinds])
        found = on.groupBy("stop_id").agg(*[F.max(F.when(F.col("minute") <= F.col(k), F.col("minute"))).alias(k) for k in kinds])
        found = found.where(F.coalesce(*kinds).isNotNull())
        if board is not None:
            known = board.select("stop_id", *[F.col(k).alias(f"old_{k}") for k in kinds])
            found = found.join(known, "stop_id", "left")
            later = [(F.col(k) > F.col(f"old_{k}")) | (F.col(k).isNotNull() & F.col(f"old_{k}").isNull()) for k in kinds]
            found = found.select("stop_id", *kinds, F.greatest(*[F.coalesce(x, F.lit(False)).cast("int") for x in later]).alias("later"))
        else:
            found = found.withColumn("later", F.lit(1))
        after, stats = materialize(found, later=F.sum("later"))
        release(board)
        board = after
        if not stats["later"]:
            return board.select("stop_id", *kinds)
        # one may get off wherever a goal is, or a later ride can be boarded, there or after a walk
        walked = board.join(ways, "stop_id").select(F.col("to").alias("stop_id"), *[F.round(F.col(k) - F.col("walk"), DECIMALS).alias(k) for k in kinds])
        ends = goals.select("stop_id", *[F.when(F.col(k), F.lit(float(by))).alias(k) for k in kinds])
        reach, _ = materialize(ends.unionByName(board.select("stop_id", *kinds)).unionByName(walked)
                               .groupBy("stop_id").agg(*[F.max(k).alias(k) for k in kinds]))
        release(arrive)
        arrive = reach


def access_times(stops: DataFrame, goals: DataFrame, boarding: DataFrame, kinds: tuple[str, ...], by: float) -> DataFrame:
    """Per stop and kind of goal, the minutes before ``by`` at which one must board: ``stop_id, layer, minutes_needed``.

    0 where the goal is at the stop itself, null where no ride leads to one in time.
    """
    at, need = goals.select("stop_id", *[F.col(k).alias(f"at_{k}") for k in kinds]), boarding.select("stop_id", *kinds)
    wide = stops.select("stop_id").join(at, "stop_id", "left").join(need, "stop_id", "left")
    return wide.select("stop_id", F.inline(F.array(*[
        F.struct(F.lit(k).alias("layer"), F.when(F.col(f"at_{k}"), F.lit(0.0)).otherwise(F.lit(float(by)) - F.col(k)).alias("minutes_needed"))
        for k in kinds])))
