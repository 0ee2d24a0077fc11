"""Census-tract equity measures and their overlay on stop access and service."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.operators.spatial import polygon_area, polygon_overlap

# Income line for transit dependence: tracts under this share of area median income.
INCOME_SHARE = 0.8
# Housing cost burden line, in percent of households.
COST_BURDEN_PCT = 30.0
# Overlap shares below this are treated as touching, not overlapping.
MIN_OVERLAP = 1e-9


def _pct(num: str, den: str) -> F.Column:
    return F.lit(100.0) * F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def acs_rates(tracts: DataFrame, counts: DataFrame) -> DataFrame:
    """Median income and the three percentages (0-100) per tract; a zero
    denominator or a missing counts row gives null."""
    c = counts.select("tract_id", "median_income", "households", "zero_vehicle",
                      "cost_burdened", "workers", "interborough")
    return tracts.select("tract_id").join(c, "tract_id", "left").select(
        "tract_id", F.col("median_income").cast("double"),
        _pct("zero_vehicle", "households").alias("zero_vehicle_pct"),
        _pct("cost_burdened", "households").alias("housing_cost_burden_pct"),
        _pct("interborough", "workers").alias("interborough_commute_pct"))


def median_of(df: DataFrame, column: str) -> float | None:
    """Exact median of the non-null values (mean of the middle two for an even count)."""
    row = df.agg(F.median(column).alias("m")).first()
    return None if row is None or row["m"] is None else float(row["m"])


def transit_dependent_flag(rates: DataFrame, ami: float, zero_vehicle_min: float | None = None,
                           income_share: float = INCOME_SHARE,
                           burden_pct: float = COST_BURDEN_PCT) -> F.Column:
    """Elevated zero-vehicle share AND income under ``income_share`` × ``ami`` AND
    cost burden over ``burden_pct``, with SQL three-valued logic. "Elevated"
    defaults to above the median tract share."""
    if zero_vehicle_min is None:
        zero_vehicle_min = median_of(rates, "zero_vehicle_pct")
    elevated = (F.col("zero_vehicle_pct") > F.lit(zero_vehicle_min)) if zero_vehicle_min is not None \
        else F.lit(None).cast("boolean")
    return (elevated & (F.col("median_income") < F.lit(income_share * ami))
            & (F.col("housing_cost_burden_pct") > F.lit(burden_pct)))


def transit_dependent(rates: DataFrame, ami: float, zero_vehicle_min: float | None = None) -> DataFrame:
    return rates.select("tract_id", transit_dependent_flag(rates, ami, zero_vehicle_min)
                        .alias("transit_dependent"))


def census_tracts(tracts: DataFrame, counts: DataFrame, ami: float) -> DataFrame:
    """The ``census_tracts`` table: rates, transit-dependence flag and polygon."""
    rates = acs_rates(tracts, counts)
    flag = transit_dependent_flag(rates, ami)
    shapes = tracts.select("tract_id", "geometry")
    return rates.withColumn("transit_dependent", flag).join(shapes, "tract_id", "left").select(
        "tract_id", "median_income", "zero_vehicle_pct", "housing_cost_burden_pct",
        "interborough_commute_pct", "transit_dependent", "geometry")


def tract_nta(tracts: DataFrame, ntas: DataFrame, min_share: float = MIN_OVERLAP) -> DataFrame:
    """Share of each tract's planar area (holes excluded) inside each neighbourhood."""
    overlap = polygon_overlap(tracts.select("tract_id", "geometry"), "tract_id",
                              ntas.select("nta_code", "geometry"), "nta_code")
    area = polygon_area(tracts.select("tract_id", "geometry"), "tract_id", area_col="_area")
    names = ntas.select("nta_code", "nta_name")
    shares = (overlap.join(area, "tract_id")
              .withColumn("overlap_pct", F.when(F.col("_area") > 0,
                                                F.col("overlap_area") / F.col("_area")))
              .where(F.col("overlap_pct") >= F.lit(min_share)))
    return shares.join(names, "nta_code").select("tract_id", "nta_code", "nta_name",
                                                 F.least(F.col("overlap_pct"), F.lit(1.0))
                                                 .alias("overlap_pct"))


def nta_rollup(bridge: DataFrame, tracts: DataFrame, counts: DataFrame) -> DataFrame:
    """Tract measures rolled up to neighbourhoods, weighted by overlap share.

    Rates: Σ w·x / Σ w over tracts with a value. Counts: Σ w·count over
    tracts with a counts row, 0 when none.
    """
    rates = ["median_income", "zero_vehicle_pct", "housing_cost_burden_pct",
             "interborough_commute_pct"]
    c = counts.select("tract_id", F.col("households").alias("_hh"),
                      F.col("workers").alias("_wk"), F.lit(True).alias("_has_counts"))
    j = (bridge.select("tract_id", "nta_code", "nta_name", F.col("overlap_pct").alias("_w"))
         .join(tracts.select("tract_id", *rates), "tract_id", "left")
         .join(c, "tract_id", "left"))
    w = F.col("_w")

    def wmean(x: str) -> F.Column:
        return F.try_divide(F.sum(F.when(F.col(x).isNotNull(), w * F.col(x))),
                            F.sum(F.when(F.col(x).isNotNull(), w))).alias(x)

    def wsum(x: str, name: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("_has_counts"), w * F.col(x).cast("double"))),
                          F.lit(0.0)).alias(name)

    return j.groupBy("nta_code").agg(
        F.first("nta_name").alias("nta_name"), wsum("_hh", "households"), wsum("_wk", "workers"),
        *[wmean(x) for x in rates])


def equity_overlay(located: DataFrame, scores: DataFrame, tracts: DataFrame,
                   threshold: float = 0.5) -> DataFrame:
    """Per stop-tract row: composite score, tract transit dependence, and
    ``flagged`` when the score (rounded to 6 places) is under ``threshold`` in a
    transit-dependent tract."""
    j = (located.join(scores.select("stop_id", "composite_score"), "stop_id", "left")
         .join(tracts.select("tract_id", "transit_dependent"), "tract_id", "left"))
    flagged = F.coalesce((F.round("composite_score", 6) < F.lit(threshold))
                         & F.col("transit_dependent"), F.lit(False))
    return j.select("stop_id", "tract_id", "composite_score", "transit_dependent",
                    flagged.alias("flagged"))


def underserved_concentration(overlay: DataFrame, stop_tiers: DataFrame,
                              tracts: DataFrame) -> DataFrame:
    """Share of flagged, Low-service stops per tract and its ratio to the city share."""
    tiers = stop_tiers.select("stop_id", "service_quality_tier")
    j = overlay.where(F.col("tract_id").isNotNull()).join(tiers, "stop_id", "left")
    under = F.col("flagged") & (F.col("service_quality_tier") == "Low")
    per = j.groupBy("tract_id").agg(F.count(F.lit(1)).alias("stop_count"),
                                    F.count_if(under).alias("underserved_count"))
    totals = per.agg(F.sum("stop_count").alias("s"), F.sum("underserved_count").alias("u")).first()
    overall = (totals["u"] / totals["s"]) if totals and totals["s"] else None
    share = F.col("underserved_count") / F.col("stop_count")
    ratio = (share / F.lit(overall)) if overall else F.lit(None).cast("double")
    return per.join(tracts.select("tract_id", "transit_dependent"), "tract_id", "left").select(
        "tract_id", "transit_dependent", "stop_count", "underserved_count",
        share.alias("share"), ratio.alias("ratio"))


def tract_stop_service(tracts: DataFrame, located: DataFrame, frequency: DataFrame) -> DataFrame:
    """Per tract: stops inside it and their mean service frequency."""
    per = (located.where(F.col("tract_id").isNotNull())
           .join(frequency.select("stop_id", "frequency"), "stop_id", "left")
           .groupBy("tract_id").agg(F.count(F.lit(1)).alias("stop_count"),
                                    F.avg("frequency").alias("mean_frequency")))
    return tracts.select("tract_id", "transit_dependent", "interborough_commute_pct").join(
        per, "tract_id", "left").select(
        "tract_id", "transit_dependent", "interborough_commute_pct",
        F.coalesce("stop_count", F.lit(0)).cast("bigint").alias("stop_count"), "mean_frequency")


def dependent_stop_service_gaps(located: DataFrame, counts: DataFrame, tracts: DataFrame,
                                layers=("subway", "school", "fqhc", "library", "park",
                                        "social_services")) -> DataFrame:
    """``(stop_id, tract_id, layer)`` for each stop in a transit-dependent tract and
    each service layer it has none of within walking distance.

    The per-stop counts are unpivoted with an array of structs (no join per
    layer); the tract flag comes from a join on the tract key.
    """
    dependent = tracts.where(F.col("transit_dependent")).select("tract_id")
    stops_in = located.join(dependent, "tract_id").select("stop_id", "tract_id")
    stacked = counts.select("stop_id", F.inline(F.array(*[
        F.struct(F.lit(layer).alias("layer"), F.col(f"{layer}_count").alias("n")) for layer in layers])))
    return stops_in.join(stacked.where(F.col("n") == 0), "stop_id").select("stop_id", "tract_id",
                                                                         "layer")


def redesign_effect(located: DataFrame, change: DataFrame, tracts: DataFrame) -> DataFrame:
    """Stop frequency before and after a redesign, by the transit dependence of the stop's tract.

    Stops outside all tracts, and in tracts without a flag, form the group null.
    """
    j = (located.join(change, "stop_id", "left")
         .join(tracts.select("tract_id", "transit_dependent"), "tract_id", "left"))
    per = j.groupBy("transit_dependent").agg(
        F.count(F.lit(1)).alias("stop_count"),
        F.avg("frequency_before").alias("mean_before"), F.avg("frequency_after").alias("mean_after"),
        F.count_if(F.col("change") > 0).alias("improved"), F.count_if(F.col("change") < 0).alias("worsened"))
    return per.select("transit_dependent", "stop_count", "mean_before", "mean_after",
                      F.round(F.col("mean_after") - F.col("mean_before"), 6).alias("mean_change"),
                      "improved", "worsened")


def neighbourhood_scorecard(bridge: DataFrame, overlay: DataFrame, stop_tiers: DataFrame) -> DataFrame:
    """Stops, mean frequency, mean access score and underserved share per neighbourhood.

    A stop counts in each neighbourhood by the share of its tract that lies there. Underserved stops
    are flagged and of the Low tier; ``ratio`` sets their share against that of all neighbourhoods.
    """
    stops = (overlay.where(F.col("tract_id").isNotNull())
             .join(stop_tiers.select("stop_id", "frequency", "service_quality_tier"), "stop_id", "left"))
    j = bridge.select("tract_id", "nta_code", "nta_name", "overlap_pct").join(stops, "tract_id", "left")
    w = F.when(F.col("stop_id").isNotNull(), F.col("overlap_pct"))

    def mean(x: str) -> F.Column:
        return F.try_divide(F.sum(w * F.col(x)), F.sum(F.when(F.col(x).isNotNull(), w))).alias(f"mean_{x}")

    under = F.col("flagged") & (F.col("service_quality_tier") == "Low")
    per = j.groupBy("nta_code").agg(
        F.first("nta_name").alias("nta_name"), F.coalesce(F.sum(w), F.lit(0.0)).alias("stop_count"),
        mean("frequency"), mean("composite_score"), F.coalesce(F.sum(F.when(under, w)), F.lit(0.0)).alias("_under"))
    # one row per neighbourhood: a few hundred at most
    city = Window.partitionBy()
    share = F.try_divide("_under", "stop_count")
    overall = F.try_divide(F.sum("_under").over(city), F.sum("stop_count").over(city))
    return per.select("nta_code", "nta_name", "stop_count", "mean_frequency", "mean_composite_score",
                      share.alias("underserved_share"), F.try_divide(share, overall).alias("ratio"))
