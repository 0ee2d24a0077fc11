"""Toxicity scores from the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF weights over words that are
told apart by the labels. Examples stand in blocks, sorted so that alike ones
are together, and each block keeps posting lists of its words and the largest
weight of each. These maxima bound a text's similarity to any example of a
block, so most blocks are never scored and the nearest examples are still
exact. They vote by similarity, against a few votes at the usual rate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.llm.columns import with_results
from headway.llm.nearest import Best, visit_best_first
from headway.llm.words import ALPHANUMERIC, Words, scan, text_chunks

NEIGHBOURS = 20
USUAL_VOTES = 3.0
BLOCK = 64
#: Deviations from chance, and labelled texts, that a telling word needs.
TELLING, SEEN = 6, 5


@dataclass(frozen=True)
class ToxicExamples:
    """``words``: sorted hashes of telling words, with ``weight`` each; ``ids`` and ``toxic`` of the
    examples; ``blocks``: (word numbers, their weights by example); ``most``: largest weight by block and word."""

    rate: float
    words: np.ndarray
    weight: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    blocks: list[tuple[np.ndarray, np.ndarray]]
    most: np.ndarray

    def weights(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Texts with telling words, and their TF-IDF weights; other words count one each in a text's length."""
        at = np.searchsorted(self.words, words.key)
        at[at == len(self.words)] = 0
        known = np.flatnonzero(self.words[at] == words.key) if len(self.words) else np.zeros(0, int)
        rows = np.unique(words.row[known])
        out = np.zeros((len(rows), len(self.words)))
        out[np.searchsorted(rows, words.row[known]), at[known]] = self.weight[at[known]]
        others = [len(np.unique(words.key[words.first[r] : words.first[r + 1]])) for r in rows.tolist()]
        return rows, out / np.sqrt((out**2).sum(axis=1) + others)[:, None]

    def score(self, texts: np.ndarray) -> tuple[np.ndarray, Best]:
        """Scores of texts, given by their weights, and the nearest examples."""
        best = Best(len(texts), NEIGHBOURS, least=0.0)

        def scored(group: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            listed, weights = self.blocks[block]
            score = texts[np.ix_(group, listed)] @ weights
            return score, np.arange(block * BLOCK, block * BLOCK + score.shape[1]), score > 0

        # sums are rounded: a bound may fall short of what it bounds by very little
        visit_best_first(best, texts @ self.most.T + 1e-9, scored)
        votes = np.bincount(best.query, best.score, len(texts))
        toxic = np.bincount(best.query, best.score * self.toxic[best.id], len(texts))
        return (toxic + USUAL_VOTES * self.rate) / (votes + USUAL_VOTES), best


def learn(ids: np.ndarray, toxic: np.ndarray, texts: list[np.ndarray]) -> ToxicExamples:
    """Index labelled texts, given as sorted hashes of their distinct words."""
    count, bad = len(texts), int(toxic.sum())
    words, seen = np.unique(np.concatenate(texts), return_counts=True)
    in_bad = np.bincount(np.searchsorted(words, np.concatenate([np.zeros(0, np.uint64), *(t for t, x in zip(texts, toxic) if x)])), minlength=len(words))
    share = seen / count
    with np.errstate(divide="ignore", invalid="ignore"):
        apart = (in_bad / bad - (seen - in_bad) / (count - bad)) / np.sqrt(share * (1 - share) * (1 / bad + 1 / (count - bad)))
    told = (apart > TELLING) & (in_bad >= SEEN)
    words, weight = words[told], np.log((1 + count) / (1 + seen[told]))
    vectors = np.zeros((count, len(words)))
    for i, text in enumerate(texts):
        has = np.isin(words, text, assume_unique=True)
        vectors[i, has] = weight[has] / np.sqrt((weight[has] ** 2).sum() + len(text))
    near = np.flatnonzero(vectors.any(axis=1))
    near = near[np.argsort(vectors[near].argmax(axis=1), kind="stable")] if len(words) else near
    parts = [vectors[near[a : a + BLOCK]] for a in range(0, len(near), BLOCK)]
    blocks = [(listed := np.flatnonzero(p.any(axis=0)), p[:, listed].T) for p in parts]
    most = np.stack([p.max(axis=0) for p in parts]) if parts else np.zeros((0, len(words)))
    return ToxicExamples(bad / count, words, weight, ids[near], toxic[near], blocks, most)


@F.arrow_udf(T.ArrayType(T.LongType()))
def _distinct_words(texts: pa.Array) -> pa.Array:
    out = []
    for _, data, offsets in text_chunks(texts):
        words = scan(data, offsets, ALPHANUMERIC, lower=True)
        out += [np.unique(words.key[a:b]).view(np.int64) for a, b in zip(words.first[:-1], words.first[1:])]
    return pa.array(out, pa.list_(pa.int64()))


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 8000) -> ToxicExamples | None:
    """Learn from ``text`` of documents and ``toxic`` (0 or 1) of labels, joined by ``doc_id``.

    About ``sample`` labelled documents are used, chosen by a hash of their id.
    Null labels are left out; without any labelled document the result is None.
    """
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic"))
    share = sample / max(sample, labels.count())
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # bounded by the sample, so small enough to send to every task
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", _distinct_words("text").alias("words")).orderBy("doc_id").collect()
    if not rows:
        return None
    return learn(np.array([r.doc_id for r in rows]), np.array([r.toxic for r in rows]), [np.array(r.words, np.int64).view(np.uint64) for r in rows])


def score_toxicity(docs: DataFrame, examples: ToxicExamples | None) -> DataFrame:
    """Add ``score`` (0 to 1) of the whole of every ``text``, and ``evidence``.

    ``evidence`` lists the ids of up to three toxic examples nearest to the text. Null and empty texts, and
    those without telling words, get the usual rate of toxic texts and no evidence; without examples
    all score 0. Input columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(examples)

    @F.arrow_udf(T.StructType([T.StructField("score", T.DoubleType()), T.StructField("evidence", T.ArrayType(T.LongType()))]))
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for batch in batches:
            score = np.full(len(batch), known.rate if known else 0.0)
            evidence: list[list[int]] = [[] for _ in range(len(batch))]
            for at, data, offsets in text_chunks(batch) if known and len(known.ids) else ():
                rows, weights = known.weights(scan(data, offsets, ALPHANUMERIC, lower=True))
                if len(rows):
                    score[at + rows], best = known.score(weights)
                    for q, i in zip(best.query.tolist(), best.id.tolist()):
                        if known.toxic[i] and len(evidence[at + rows[q]]) < 3:
                            evidence[at + rows[q]].append(int(known.ids[i]))
            yield pa.StructArray.from_arrays([pa.array(score), pa.array(evidence, pa.list_(pa.int64()))], ["score", "evidence"])

    return with_results(docs, scored("text"), ["score", "evidence"])
