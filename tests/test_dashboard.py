"""One run stores every dashboard table, and its parts agree with each other."""

from __future__ import annotations

from headway.plans import communities, service
from headway.plans.dashboard import publish_dashboard
from headway.session import scoped_table_path
from tests.conftest import data_dir


def test_dashboard_tables(spark):
    root = data_dir("sf0.001")
    rows = {r.table_name: r.rows for r in publish_dashboard(spark, root).collect()}

    def stored(name):
        return spark.read.parquet(scoped_table_path(spark, root, f"dashboard/{name}"))

    assert len(rows) == 8 and rows["method_comparison"] == 2
    primary = stored("method_comparison").where("primary").collect()
    assert len(primary) == 1 and primary[0].communities == rows["clustering_results"]
    graph = communities.stop_graph(spark, root)
    stops = graph.select("src").union(graph.select("dst")).distinct().count()
    assert stored("clustering_results").agg({"stop_count": "sum"}).first()[0] == stops
    assert rows["bus_activity"] == service.route_activity(spark, root).count()
