"""The tables a dashboard of the study shows, computed and stored in one run."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators.recommend import recommendations
from headway.plans.communities import Comparison
from headway.plans.study import Study
from headway.session import scoped_table_path
from headway.sinks import overwrite_table


def publish_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Compute and replace all dashboard tables of ``root``; return ``(table_name, rows)`` of what is stored.

    Inputs that several tables need are derived once, and the cluster summary
    describes the very communities that the method comparison rates.
    """
    st = Study(spark, root)
    communities = Comparison.of(st.stop_routes)
    tables = {
        "transit_overview": st.route_tiers,
        "bus_activity": st.activity,
        "method_comparison": communities.quality,
        "clustering_results": communities.summary(st.stop_frequency),
        "census_tracts": st.census,
        "proximity_scores": st.scores,
        "equity_overlay": st.overlay,
        "recommendations": recommendations(st.stop_tiers, st.overlay, st.tract_service, st.network_diff),
    }
    counts = [overwrite_table(rows, scoped_table_path(spark, root, f"dashboard/{name}")).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table_name"), "rows") for name, rows in tables.items()]
    return functools.reduce(DataFrame.unionByName, counts)
