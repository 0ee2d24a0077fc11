"""Ranked recommendations from the service, access, equity and redesign results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.operators.equity import median_of

# Category numbers and what they recommend.
CATEGORIES = {
    1: "Frequency improvements",
    2: "Coverage gaps",
    3: "Network redesign evaluation",
    4: "Essential service access",
    5: "Inter-borough connectivity",
}


def _candidates(category: int, df: DataFrame, subject: str, score, ascending: bool) -> DataFrame:
    return df.select(F.lit(category).alias("category"), F.col(subject).alias("subject_id"),
                     score.cast("double").alias("score"),
                     (score if ascending else -score).cast("double").alias("_order"))


def recommendations(stop_tiers: DataFrame, overlay: DataFrame, tract_service: DataFrame,
                    diff: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` subjects per category, ties to the smaller id.

    The ``row_number() <= k`` filter lets Spark keep only each partition's
    top ``k`` per category before the shuffle.
    """
    dependent_stops = overlay.where(F.col("transit_dependent")).select("stop_id").distinct()
    freq = stop_tiers.where(F.col("service_quality_tier") == "Low").join(
        dependent_stops, "stop_id", "left_semi")
    cover = tract_service.where(F.col("transit_dependent"))
    redesign = diff.where(F.col("lost") > F.col("gained"))
    access = overlay.where(F.col("flagged")).groupBy("stop_id").agg(
        F.min("composite_score").alias("composite_score"))
    line = median_of(tract_service, "interborough_commute_pct")
    inter = tract_service.where(F.col("mean_frequency").isNotNull())
    inter = inter.where(F.col("interborough_commute_pct") > F.lit(line) if line is not None
                        else F.lit(False))
    parts = [
        _candidates(1, freq, "stop_id", F.col("frequency"), True),
        _candidates(2, cover, "tract_id", F.col("stop_count"), True),
        _candidates(3, redesign, "stop_id", F.col("lost") - F.col("gained"), False),
        _candidates(4, access, "stop_id", F.col("composite_score"), True),
        _candidates(5, inter, "tract_id", F.col("mean_frequency"), True),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.partitionBy("category").orderBy(F.col("_order").asc_nulls_last(), "subject_id")
    ranked = out.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(F.col("category").cast("int"), "subject_id", "score",
                         F.col("rank").cast("int"))
