"""Walking access from stops to essential services.

Stops meet amenities in a radius join on grid cells (see ``spatial``);
counts, tract food scores and the weighted composite follow as aggregates
and joins keyed by stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.text import strip_space
from headway.operators.spatial import polygon_lookup, radius_pairs

# Service layers counted near each stop, in output order.
LAYERS = ("subway", "school", "fqhc", "library", "park", "social_services")

# Weights of the tiered composite score, by layer (food is the tract food-access score).
COMPOSITE_WEIGHTS = {"subway": 3, "fqhc": 3, "food": 3, "school": 2, "social_services": 2,
                     "library": 1, "park": 1}

WALK_RADIUS_M = 400.0

_SCORE_LAYERS = [f"{layer}_count" for layer in LAYERS] + ["food_access_score"]


def stop_amenity_pairs(stops: DataFrame, amenities: DataFrame,
                       radius_m: float = WALK_RADIUS_M) -> DataFrame:
    """Every (stop, amenity) pair within ``radius_m`` (haversine, inclusive)."""
    s = stops.select("stop_id", F.col("latitude").alias("_slat"), F.col("longitude").alias("_slon"))
    a = amenities.select("amenity_id", "kind", F.col("latitude").alias("_alat"),
                         F.col("longitude").alias("_alon"))
    pairs = radius_pairs(s, "_slat", "_slon", a, "_alat", "_alon", radius_m)
    return pairs.select("stop_id", "amenity_id", "kind", "distance_m")


def amenity_counts(stops: DataFrame, pairs: DataFrame, layers=LAYERS) -> DataFrame:
    """Per stop, the number of nearby amenities of each layer; 0 when none.

    A kind matches a layer after trimming and lower-casing; other kinds count
    nowhere. Duplicate listings count separately.
    """
    kind = F.lower(strip_space("kind"))
    counted = pairs.withColumn("_layer", kind).groupBy("stop_id").agg(
        *[F.count_if(F.col("_layer") == layer).alias(f"{layer}_count") for layer in layers])
    return stops.select("stop_id").join(counted, "stop_id", "left").select(
        "stop_id", *[F.coalesce(F.col(f"{layer}_count"), F.lit(0)).cast("bigint")
                     .alias(f"{layer}_count") for layer in layers])


def stop_tracts(stops: DataFrame, tracts: DataFrame) -> DataFrame:
    """``(stop_id, tract_id)`` for each tract strictly containing the stop; a stop
    in none (or without coordinates) keeps one row with a null tract."""
    looked = polygon_lookup(stops.select("stop_id", "latitude", "longitude"), "longitude",
                            "latitude", tracts.select("tract_id", "geometry"), "tract_id",
                            out="_tracts")
    return looked.select("stop_id", F.explode_outer("_tracts").alias("tract_id"))


def stop_food_access(located: DataFrame, tract_counts: DataFrame) -> DataFrame:
    """Copy each tract's food-access score to its stops (a tract value, not a count)."""
    food = tract_counts.select("tract_id", "food_access_score")
    return located.join(food, "tract_id", "left").select("stop_id", "tract_id",
                                                         "food_access_score")


def scaled_layer_stats(scores: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """Min and max of each score layer over all stops (one small aggregate)."""
    aggs = []
    for c in _SCORE_LAYERS:
        aggs += [F.min(c).cast("double").alias(f"min_{c}"), F.max(c).cast("double").alias(f"max_{c}")]
    row = scores.agg(*aggs).first()
    return {c: (row[f"min_{c}"], row[f"max_{c}"]) for c in _SCORE_LAYERS}


def _scaled(c: str, stats) -> F.Column:
    lo, hi = stats[c]
    x = F.col(c).cast("double")
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(lo)) / F.lit(hi - lo)


def weighted_score(stats, weights: dict[str, float]) -> F.Column:
    """Weighted mean of min-max scaled non-null layers; null when all are null."""
    num, den = F.lit(0.0), F.lit(0.0)
    for c in _SCORE_LAYERS:
        layer = "food" if c == "food_access_score" else c[: -len("_count")]
        w = float(weights.get(layer, 0.0))
        s = _scaled(c, stats)
        num = num + F.coalesce(s * F.lit(w), F.lit(0.0))
        den = den + F.when(s.isNotNull(), F.lit(w)).otherwise(F.lit(0.0))
    return F.when(den > 0, num / den)


def stop_scores_base(counts: DataFrame, food: DataFrame) -> DataFrame:
    """Counts plus the largest non-null food score among the stop's tracts."""
    best = food.groupBy("stop_id").agg(F.max("food_access_score").alias("food_access_score"))
    return counts.join(best, "stop_id", "left")


def proximity_scores(base: DataFrame, weights: dict[str, float] = COMPOSITE_WEIGHTS,
                     stats=None) -> DataFrame:
    """The ``proximity_scores`` table: counts, food score and tiered composite."""
    stats = stats or scaled_layer_stats(base)
    return base.select("stop_id", *_SCORE_LAYERS,
                       weighted_score(stats, weights).alias("composite_score"))


def equal_weight_score(base: DataFrame, stats=None) -> DataFrame:
    """Equal-weight composite beside the tiered one, and their difference."""
    stats = stats or scaled_layer_stats(base)
    ones = {("food" if c == "food_access_score" else c[: -len("_count")]): 1.0
            for c in _SCORE_LAYERS}
    tiered = weighted_score(stats, COMPOSITE_WEIGHTS)
    equal = weighted_score(stats, ones)
    return base.select("stop_id", tiered.alias("composite_score"),
                       equal.alias("equal_weight_score")).withColumn(
        "score_difference", F.col("equal_weight_score") - F.col("composite_score"))


def amenity_distribution(scores: DataFrame, kind: str = "All", layers=LAYERS) -> DataFrame:
    """Per layer over all stops: stops, share with none, mean, median, max count."""
    stacked = scores.select("stop_id", F.explode(F.array(*[
        F.struct(F.lit(layer).alias("layer"), F.col(f"{layer}_count").alias("n"))
        for layer in layers])).alias("_l")).select("_l.layer", "_l.n")
    out = stacked.groupBy("layer").agg(
        F.count(F.lit(1)).alias("stop_count"),
        F.avg(F.when(F.col("n") == 0, 1.0).otherwise(0.0)).alias("share_with_none"),
        F.avg("n").alias("mean_count"),
        F.median("n").cast("double").alias("median_count"),
        F.max("n").cast("bigint").alias("max_count"))
    return out if kind == "All" else out.where(F.col("layer") == kind)
