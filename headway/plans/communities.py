"""Stop graph, communities and their comparison."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from headway.operators import graph
from headway.operators.hdbscan import hdbscan
from headway.plans.study import Study
from headway.session import cut_lineage, tidy


def stop_graph(spark: SparkSession, root: str) -> DataFrame:
    """Stops linked by shared routes, weighted by the number of shared routes."""
    return graph.stop_graph(Study(spark, root).stop_routes)


def stop_graph_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the stop graph, labelled by their smallest stop id."""
    edges = cut_lineage(graph.stop_graph(Study(spark, root).stop_routes))
    return graph.connected_components(edges).withColumnRenamed("node", "stop_id").withColumnRenamed(
        "component", "component_id")


def louvain_communities(spark: SparkSession, root: str) -> DataFrame:
    """Louvain communities of the stop graph: ``(stop_id, community_id)``."""
    edges = cut_lineage(graph.stop_graph(Study(spark, root).stop_routes))
    return graph.louvain(edges)


def leiden_communities(spark: SparkSession, root: str) -> DataFrame:
    """Leiden-style (connected) communities of the stop graph."""
    edges = cut_lineage(graph.stop_graph(Study(spark, root).stop_routes))
    return graph.leiden(edges)


@dataclass
class Comparison:
    """The communities of both methods and their quality, computed once from one first level."""

    assignments: dict[str, DataFrame]
    quality: DataFrame

    @staticmethod
    def of(stop_routes: DataFrame) -> "Comparison":
        edges = cut_lineage(graph.stop_graph(stop_routes))
        start = graph.first_level(edges)
        assignments = {"louvain": graph.louvain(edges, start=start), "leiden": graph.leiden(edges, start=start)}
        return Comparison(assignments, cut_lineage(graph.partition_quality(edges, assignments)))

    def summary(self, frequency: DataFrame) -> DataFrame:
        """The communities of the primary method, with their stops' service."""
        return graph.cluster_summary(self.assignments[self.quality.where("primary").first()["method"]], frequency)


@tidy
def partition_quality(spark: SparkSession, root: str) -> DataFrame:
    """Modularity and coverage of both methods, and which is primary."""
    return Comparison.of(Study(spark, root).stop_routes).quality


@tidy
def cluster_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per community of the primary method: stops, mean frequency and tier."""
    study = Study(spark, root)
    return Comparison.of(study.stop_routes).summary(study.stop_frequency)


def hdbscan_clusters(spark: SparkSession, root: str, min_cluster_size: int = 5,
                     min_samples: int = 3, max_radius_m: float = 800.0) -> DataFrame:
    """Density clusters of stop locations; ``cluster_id`` -1 marks noise."""
    return hdbscan(Study(spark, root).stops, min_cluster_size=min_cluster_size,
                   min_samples=min_samples, max_radius_m=max_radius_m)
