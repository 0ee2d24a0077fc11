"""Benchmark decontamination: finding test passages in training documents.

The benchmark's word windows are broadcast as a hash set, and every window of
every document is looked up in it. Equal hashes are verified word by word. A
benchmark too large to broadcast is handled in slices of bounded size, each
with its own pass over the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.llm.columns import quoted
from headway.llm.words import ALPHANUMERIC, Words, rolled, scan, text_chunks
from headway.session import materialize

WINDOW = 10
SLICE_BYTES = 16 << 20
_FOUND = ["n_words", "hits", "items"]


class WindowIndex:
    """All windows of some benchmark texts, by length and hash."""

    def __init__(self, texts: list[str]):
        _, data, offsets = next(text_chunks(pa.array(texts, pa.large_string()), 1 << 62))
        self.words = scan(data, offsets, ALPHANUMERIC, lower=True)
        sizes = np.diff(self.words.first)
        self.windows = {}
        for length in np.unique(np.minimum(sizes[sizes > 0], WINDOW)).tolist():
            usable = sizes >= WINDOW if length == WINDOW else sizes == length
            keys = rolled(self.words.key, length)
            at = np.flatnonzero(self.words.row[: len(keys)] == self.words.row[length - 1 :])
            at = at[usable[self.words.row[at]]]
            at = at[np.argsort(keys[at], kind="stable")]
            seen = np.zeros(1 << 20, bool)
            seen[(keys[at] >> np.uint64(44)).astype(np.int64)] = True
            self.windows[length] = (keys[at], at, seen)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which words lie in a benchmark window; and texts paired with the benchmark texts they share one with."""
        hit = np.zeros(len(words) + 1, np.int64)
        texts, found = [], []  # a text and a window in it
        known: dict[tuple[bytes, ...], int] = {}
        holders: list[np.ndarray] = []  # by window, the benchmark texts that hold it
        for length, (keys, at, seen) in self.windows.items():
            if len(words) < length:
                continue
            key = rolled(words.key, length)
            near = np.flatnonzero(seen[(key >> np.uint64(44)).astype(np.int64)] & (words.row[: len(key)] == words.row[length - 1 :]))
            low, high = np.searchsorted(keys, key[near], "left"), np.searchsorted(keys, key[near], "right")
            for i, a, b in zip(near[high > low].tolist(), low[high > low], high[high > low]):
                own = tuple(_spelled(words, i, length))
                if (window := known.setdefault(own, len(holders))) == len(holders):
                    same = [j for j in at[a:b].tolist() if tuple(_spelled(self.words, j, length)) == own]
                    holders.append(np.unique(self.words.row[same]))
                if len(holders[window]):
                    hit[i] += 1
                    hit[i + length] -= 1
                    texts.append(words.row[i])
                    found.append(window)
        texts, found = np.unique(np.array([texts, found], np.int64).reshape(2, -1), axis=1)
        items = np.concatenate([np.zeros(0, np.int64), *(holders[w] for w in found)])
        texts = np.repeat(texts, [len(holders[w]) for w in found])
        pairs = np.unique(np.array([texts, items], np.int64).reshape(2, -1), axis=1)
        return np.cumsum(hit)[:-1] > 0, pairs[0], pairs[1]


def _spelled(words: Words, at: int, length: int) -> list[bytes]:
    return [words.data[a:b].tobytes() for a, b in zip(words.start[at : at + length], words.end[at : at + length])]


def _lists(counts: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)


def _finders(benchmark: DataFrame, slice_bytes: int) -> Iterator[Callable]:
    """An Arrow function for each slice of the benchmark."""
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = -(-size // slice_bytes) or 1
    for k in range(slices):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == k).distinct().orderBy("item_id", "text")
        yield _finder(benchmark.sparkSession.sparkContext.broadcast([tuple(r) for r in part.collect()]))


def _finder(shared: Broadcast) -> Callable:
    place = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])

    @F.arrow_udf(T.StructType([T.StructField("n_words", T.LongType()), T.StructField("hits", T.ArrayType(place)),
                               T.StructField("items", T.ArrayType(T.StringType()))]))
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.array([name for name, _ in shared.value], pa.string())
        index = WindowIndex([text for _, text in shared.value]) if len(names) else None
        for batch in batches:
            parts = [_found(index, names, data, offsets) for _, data, offsets in text_chunks(batch)]
            yield pa.concat_arrays(parts) if parts else _found(None, names, np.zeros(0, np.uint8), np.zeros(1, np.int64))

    return found


def _found(index: WindowIndex | None, names: pa.Array, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    words = scan(data, offsets, ALPHANUMERIC, lower=True)
    texts = len(offsets) - 1
    none = np.zeros(0, np.int64)
    hit, text, item = index.find(words) if index else (np.zeros(len(words), bool), none, none)
    at = np.flatnonzero(hit)
    # bytes that begin a character, before each position: from byte to character offsets
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)]) if len(at) else none
    base = chars[offsets[words.row[at]]] if len(at) else none
    places = pa.StructArray.from_arrays([pa.array((chars[x[at]] - base) if len(at) else none, pa.int32()) for x in (words.start, words.end)], ["start", "end"])
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(words.first), pa.int64()), _lists(np.bincount(words.row[at], minlength=texts), places),
         _lists(np.bincount(text, minlength=texts), names.take(pa.array(item)))], _FOUND)


def _searched(docs: DataFrame, benchmark: DataFrame, slice_bytes: int) -> DataFrame:
    """Every document, whole in ``_row``, with what is found in it: ``n_words, hits, items``.

    With several slices, rows are told apart by a number of their own, as ids may be missing or repeated.
    """
    held = docs.select(F.struct(*[quoted(c) for c in docs.columns]).alias("_row"))
    finders = list(_finders(benchmark, slice_bytes))
    if len(finders) == 1:
        found = held.select("_row", finders[0]("_row.text").alias("_found")).select("_row", "_found.*")
    else:
        numbered, _ = materialize(held.withColumn("_number", F.monotonically_increasing_id()))
        passes = [numbered.select("_number", find("_row.text").alias("_found")).select("_number", "_found.*") for find in finders]
        every = reduce(DataFrame.unionByName, passes).groupBy("_number").agg(
            F.max("n_words").alias("n_words"), F.flatten(F.collect_list("hits")).alias("hits"), F.flatten(F.collect_list("items")).alias("items"))
        found = numbered.join(every, "_number").drop("_number")
    return found.withColumn("hits", F.array_sort(F.array_distinct("hits"))).withColumn("items", F.array_compact(F.array_distinct("items")))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Find words of ``docs`` that lie in passages of ``benchmark``: ``doc_id, n_words, hits, items``.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    A passage is ten consecutive words of an item's ``text``, or all words of a
    shorter one. ``hits`` has the character places of every word inside a passage,
    in order; ``items`` the distinct ``item_id`` found, as strings. Null texts have no
    words. Items with a null ``item_id`` still hit, but are not named.
    """
    return _searched(docs.select("doc_id", "text"), benchmark, slice_bytes).select("_row.doc_id", *_FOUND)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    for found in _finders(benchmark, slice_bytes):
        docs = docs.where(F.size(found("text")["hits"]) == 0)
    return docs


def remove_passages(docs: DataFrame, benchmark: DataFrame, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """The documents with the words of benchmark passages cut out of ``text``; every row and the other columns stay."""
    ends = F.concat(F.transform("hits", lambda h: h["start"]), F.array(F.length("_row.text")))
    begins = F.concat(F.array(F.lit(0)), F.transform("hits", lambda h: h["end"]))
    pieces = F.transform(F.arrays_zip(begins.alias("a"), ends.alias("b")), lambda p: F.substring(F.col("_row.text"), p["a"] + 1, p["b"] - p["a"]))
    cut = F.when(F.size("hits") > 0, F.array_join(pieces, "")).otherwise(F.col("_row.text"))
    return _searched(docs, benchmark, slice_bytes).select(*[cut.alias("text") if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns])
