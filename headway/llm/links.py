"""Connected components of links between documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.session import materialize, release


def forest(ids: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """Links ``(id, smallest id)`` that join what a symmetric matrix of links joins."""
    out, open_ = [], np.ones(len(ids), bool)
    for root in np.argsort(ids):
        if open_[root]:
            open_[root] = False
            reach = [root]
            while reach:
                near = np.flatnonzero(linked[reach].any(axis=0) & open_)
                open_[near] = False
                out += [(int(ids[i]), int(ids[root])) for i in near]
                reach = near.tolist()
    return out


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: ``(id, component)``.

    ``links`` has the id columns ``a`` and ``b``; ids without a link to another
    id are absent from the result. Every round points each id, and what it is
    linked with, at the smallest of its neighbours: first larger ones, then
    smaller ones. All steps are minima and joins, so an id with very many links
    is never gathered. Links are kept as ``a`` > ``b``; at the end all hang on
    the smallest id.
    """
    edges, _ = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        after, sums = materialize(small.where("a <> b").distinct(), links=F.count(F.lit(1)), check=F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
        release(edges)
        edges = after
        if sums == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = sums
