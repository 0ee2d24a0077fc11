"""Removing passages that repeat across documents.

A passage is a node at depth 50 of the suffix tree over words: two suffixes
share it if their first 50 words are the same. Suffixes are split into groups
that fit in memory by their paths, which are named by hash, and only suffixes
that can share a deep node enter a group at all. For that, each window of 50
words is represented by the smallest hash of any 25 words in it: equal windows
have equal representatives, and those found in one document alone are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.words import BY_SPACE, Words, mixed, rolled, scan, text_chunks
from headway.session import materialize, release

DEPTH = 50
_PART = DEPTH // 2


def windows(words: Words) -> np.ndarray:
    """Index of the first word of every window of 50 words inside one text."""
    n = max(0, len(words) - DEPTH + 1)
    return np.flatnonzero(words.row[:n] == words.row[len(words) - n :])


def representatives(words: Words) -> np.ndarray:
    """For each run of 50 words, the smallest hash of 25 consecutive words in it."""
    least, width = rolled(words.key, _PART), 1
    while width * 2 <= DEPTH - _PART + 1:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    rest = DEPTH - _PART + 1 - width
    return np.minimum(least[: len(least) - rest], least[rest:])


def _dealt(buckets: int, keys: np.ndarray, rows: np.ndarray, ids: np.ndarray, at: np.ndarray | None = None) -> pa.RecordBatch:
    """Hashes with the document and place of each, packed by bucket."""
    to = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(to, kind="stable")
    cut = np.searchsorted(to[order], np.arange(buckets + 1))
    columns = {"keys": keys[order], "docs": ids[rows[order]], "places": (np.zeros(len(keys), int) if at is None else at)[order].astype(np.int32)}
    if at is None:
        columns["places"] = columns["places"][:0]
    spans = [(a, b) for a, b in zip(cut[:-1], cut[1:])]
    return pa.RecordBatch.from_arrays([pa.array(range(buckets), pa.int32()), *(pa.array([c[a:b].tobytes() for a, b in spans], pa.binary()) for c in columns.values())],
                                      ["bucket", *columns])


_PACKED = "bucket int, keys binary, docs binary, places binary"
_RETURNED = "home int, docs binary, found binary"


def _represented(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, data, offsets in text_chunks(batch.column(1), 8 << 20):
                words = scan(data, offsets, BY_SPACE)
                at = windows(words)
                if len(at):
                    least = representatives(words)[at]
                    # neighbouring windows mostly have the same one
                    new = np.concatenate([[True], (least[1:] != least[:-1]) | (words.row[at[1:]] != words.row[at[:-1]])])
                    yield _dealt(buckets, least[new], words.row[at[new]] + first, ids)

    return run


def _read(rows: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in rows.column(column)])


def _returned(buckets: int, docs: np.ndarray, values: np.ndarray) -> pa.Table:
    """Values on their way back to their documents, packed by bucket of documents."""
    to = (mixed(docs.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(to, kind="stable")
    to, start = np.unique(to[order], return_index=True)
    spans = list(zip(start, np.append(start[1:], len(docs))))
    return pa.table({"home": pa.array(to, pa.int32()), "docs": pa.array([docs[order][a:b].tobytes() for a, b in spans], pa.binary()),
                     "found": pa.array([values[order][a:b].tobytes() for a, b in spans], pa.binary())})


def _by_document(kind: type):
    """One row a document, with all its values."""

    def run(rows: pa.Table) -> pa.Table:
        docs, values = _read(rows, "docs", np.int64), _read(rows, "found", kind)
        order = np.argsort(docs, kind="stable")
        ids, start = np.unique(docs[order], return_index=True)
        parts = [values[order[a:b]].tobytes() for a, b in zip(start, np.append(start[1:], len(docs)))]
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "found": pa.array(parts, pa.binary())})

    return run


def _first_documents(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by hash, and the smallest and largest document with each one's hash."""
    order = np.argsort(keys)
    keys, docs = keys[order], docs[order]
    start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    length = np.diff(np.append(start, len(keys)))
    least, most = ((np.repeat(f.reduceat(docs, start), length) if len(keys) else docs) for f in (np.minimum, np.maximum))
    return order, least, most


def _in_several(buckets: int):
    """Representatives that more than one document has."""

    def run(rows: pa.Table) -> pa.Table:
        keys, docs = _read(rows, "keys", np.uint64), _read(rows, "docs", np.int64)
        order, least, most = _first_documents(keys, docs)
        order = order[least != most]
        return _returned(buckets, docs[order], keys[order])

    return run


def _suffixes(buckets: int):
    """Suffixes that may share a deep node, named by the hash of their first 50 words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, data, offsets in text_chunks(batch.column(1), 8 << 20):
                words = scan(data, offsets, BY_SPACE)
                shared = np.unique(np.frombuffer(b"".join(batch.column(2)[first : first + len(offsets) - 1].to_pylist()), np.uint64))
                at = windows(words)
                at = at[np.isin(representatives(words)[at], shared)] if len(at) else at
                if len(at):
                    yield _dealt(buckets, rolled(words.key, DEPTH)[at], words.row[at] + first, ids, at - words.first[words.row[at]])

    return run


def _repeated(buckets: int):
    """Places of suffixes whose deep node a document with a smaller id also has."""

    def run(rows: pa.Table) -> pa.Table:
        keys, docs, places = (_read(rows, *x) for x in (("keys", np.uint64), ("docs", np.int64), ("places", np.int32)))
        order, least, _ = _first_documents(keys, docs)
        order = order[least < docs[order]]
        return _returned(buckets, docs[order], places[order])

    return run


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts, and the text of the words that no repeated window covers."""
    for batch in batches:
        for first, data, offsets in text_chunks(batch.column(1)):
            words = scan(data, offsets, BY_SPACE)
            counts, removed, texts = np.diff(words.first), [], []
            marks = batch.column(2)[first : first + len(counts)].to_pylist() if batch.num_columns > 2 else [None] * len(counts)
            raw = data.tobytes()
            for i, places in enumerate(marks):
                own = raw[offsets[i] : offsets[i + 1]].split()
                if places:
                    cover = np.zeros(len(own) + 1, int)
                    at = np.frombuffer(places, np.int32)
                    np.add.at(cover, at, 1)
                    np.add.at(cover, at + DEPTH, -1)
                    own = [own[k] for k in np.flatnonzero(np.cumsum(cover)[:-1] == 0)]
                removed.append(int(counts[i]) - len(own))
                texts.append(b" ".join(own))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[first : first + len(counts)], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array([hashlib.sha256(t).hexdigest() for t in texts]), pa.array([t.decode() if r else None for t, r in zip(texts, removed)], pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut out what an earlier document also says: ``doc_id, n_words, n_removed, kept_sha256, kept``.

    Words are what white space parts. A word is removed if it lies in 50 consecutive
    words that also stand in a document with a smaller ``doc_id``, judged on the texts as
    given. ``kept`` has the other words, joined by one space, where any were removed, and is null where none were;
    ``kept_sha256`` is the digest of the kept words either way. Null texts have no words. ``doc_id`` must be a unique
    integer; documents where it is null are neither earlier nor later than others and stay whole. Other columns are ignored.
    """
    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = given.where("doc_id is not null")
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def by_document(found: DataFrame, kind: type) -> DataFrame:
        return found.groupBy("home").applyInArrow(_by_document(kind), "doc_id long, found binary")

    shared = docs.mapInArrow(_represented(buckets), _PACKED).groupBy("bucket").applyInArrow(_in_several(buckets), _RETURNED)
    marked, _ = materialize(docs.join(by_document(shared, np.uint64), "doc_id"))
    repeated = marked.mapInArrow(_suffixes(buckets), _PACKED).groupBy("bucket").applyInArrow(_repeated(buckets), _RETURNED)
    places = by_document(repeated, np.int32)
    form = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"
    cut, _ = materialize(marked.select("doc_id", "text").join(places, "doc_id").mapInArrow(_kept, form))
    release(marked)
    # most documents repeat nothing: their texts are read in place, not shuffled
    whole = given.mapInArrow(_kept, form).join(cut.select("doc_id"), "doc_id", "left_anti")
    return whole.unionByName(cut)
