"""Exact nearest vectors by inner product, with a KD-tree per shard.

Each shard of vectors becomes a tree of median splits whose nodes have tight
bounding boxes. A query's largest possible product with a box bounds what the
box can hold. Queries visit leaves best bound first and stop where the bound
falls below their k-th best score so far, which they carry from shard to
shard. Queries that visit the same leaf are scored together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.session import materialize

SHARD_ROWS = 16384
QUERY_ROWS = 4096
LEAF_ROWS = 256
CHAIN = 8


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of integer rows: in floating point where every sum stays exact."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if most < 2**53 else a @ b.T


def kd_order(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of rows by leaf, and where each leaf begins and the last ends."""
    order, todo, cuts = np.arange(len(rows)), [(0, len(rows))], [len(rows)]
    while todo:
        a, b = todo.pop()
        if b - a <= LEAF_ROWS:
            cuts.append(a)
            continue
        part = order[a:b]
        widest = np.ptp(rows[part], axis=0).argmax()
        middle = (b - a) // 2
        order[a:b] = part[np.argpartition(rows[part, widest], middle)]
        todo += [(a, a + middle), (a + middle, b)]
    return order, np.unique(cuts)


class Best:
    """The ``k`` best of each query so far: higher scores first, ties to smaller ids."""

    def __init__(self, queries: int, k: int, least: float = np.iinfo(np.int64).min):
        """``least`` is what no score falls below."""
        self.k = k
        self.query, self.id = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.least = np.full(queries, least)
        self.score = self.least[:0]

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        query, score, ids = (np.concatenate(x) for x in ((self.query, query), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[rank < self.k]
        self.query, self.score, self.id = query[rank < self.k], score[kept], ids[kept]
        full = rank == self.k - 1
        self.least[query[full]] = score[order[full]]


def visit_best_first(best: Best, bound: np.ndarray, scored: Callable) -> None:
    """Take groups of candidates into ``best``, each query its most promising group first.

    ``bound`` limits the scores by query and group; ``scored(queries, group)`` gives
    the candidates' scores by query, their ids, and which of them count.
    """
    groups = np.argsort(-bound, axis=1, kind="stable")
    for step in range(groups.shape[1]):
        group = groups[:, step]
        active = np.flatnonzero(bound[np.arange(len(bound)), group] >= best.least)
        if not len(active):
            return
        active = active[np.argsort(group[active], kind="stable")]
        found = []
        for queries in np.split(active, np.flatnonzero(np.diff(group[active])) + 1):
            score, ids, counts = scored(queries, group[queries[0]])
            q, i = np.nonzero((score >= best.least[queries][:, None]) & counts)
            found.append((queries[q], score[q, i], ids[i]))
        best.add(*(np.concatenate(x) for x in zip(*found)))


def search(best: Best, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, rows: np.ndarray, cuts: np.ndarray) -> None:
    """Take a shard's vectors, in order of leaf, into the best of each query; ``own`` ids are no result of their query."""
    low = np.minimum.reduceat(rows, cuts[:-1])
    high = np.maximum.reduceat(rows, cuts[:-1])
    bound = product(np.maximum(queries, 0), high) + product(np.minimum(queries, 0), low)

    def scored(group: np.ndarray, leaf: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        part = slice(cuts[leaf], cuts[leaf + 1])
        return product(queries[group], rows[part]), ids[part], own[group][:, None] != ids[part][None, :]

    visit_best_first(best, bound, scored)


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    out = np.zeros((len(column), width), np.int64)
    for i, row in enumerate(column):
        values = row.values.to_numpy()
        out[i, : len(values)] = values
    return out


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner products with each query: ``query_id, rank, vec_id, score``.

    Both inputs have a unique integer ``vec_id`` and ``vector``, an array of integers; shorter
    arrays count as ending in zeros, and null arrays take no part. A query's own id is no
    result of it; ties go to the smaller id. Fewer rows than ``k`` are all returned.
    """
    vectors, queries = (x.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"))
                        .where("vector is not null") for x in (vectors, queries))
    count, width = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    asked, wide = queries.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = max(width or 0, wide or 0, 1)
    shards, blocks = -(-count // SHARD_ROWS) or 1, -(-asked // QUERY_ROWS) or 1

    def tree(key: tuple, rows: pa.Table) -> pa.Table:
        matrix = _matrix(rows.column("vector"), width)
        order, cuts = kd_order(matrix)
        ids = rows.column("vec_id").to_numpy()[order]
        kind = np.min_scalar_type(-1 - int(np.abs(matrix).max(initial=0)))
        return pa.table({"shard": [key[0].as_py()], "ids": [ids.tobytes()], "rows": [matrix[order].astype(kind).tobytes()],
                         "cuts": [cuts.astype(np.int64).tobytes()], "kind": [kind.str]})

    def read(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (np.frombuffer(row["ids"], np.int64), np.frombuffer(row["rows"], row["kind"]).reshape(-1, width).astype(np.int64),
                np.frombuffer(row["cuts"], np.int64))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                if best is None:
                    own, asking, _ = read(row["query"])
                    best = Best(len(own), k)
                search(best, asking, own, *read(row))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (own[best.query], best.id, best.score)], ["query_id", "vec_id", "score"])

    form = "shard long, ids binary, rows binary, cuts binary, kind string"
    trees, _ = materialize(vectors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard")).applyInArrow(tree, form))
    asking = queries.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("shard")).applyInArrow(tree, form)
    asking = asking.select(F.col("shard").alias("block"), F.struct("ids", "rows", "cuts", "kind").alias("query"))
    # every block of queries meets every shard; a chain of shards runs in one task, one after the other
    meets = trees.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))).join(asking, "block")
    found = meets.groupBy("block", F.floor(F.col("shard") / CHAIN).alias("chain")).applyInArrow(visit, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
