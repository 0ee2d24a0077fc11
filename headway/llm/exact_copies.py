"""Exact copies of texts, found with an index of live digests behind cuckoo filters.

The index is cut into buckets by digest. Each bucket has a cuckoo filter, whose
slots hold short marks of digests and the numbers of the stored entries they
stand for. A digest without a matching mark is new; one with a match is compared
with the stored digest. Entries can be taken out again. A filter that overflows is built
anew at twice the size from the stored digests.

White space does not count when texts are compared. A text is stood for by the SHA-256 digest of what is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.skew import attach
from headway.llm.words import SPACES, mixed
from headway.session import materialize

BUCKET_ENTRIES = 1 << 16
PENDING_ROWS = 1 << 20
SLOTS = 4
MOVES = 200

#: What the index keeps about each live text: its copies, and the one that stays.
ENTRY = np.dtype([("digest", np.uint64, 4), ("copies", np.int64), ("chars", np.int64), ("missing", np.int64), ("doc_id", np.int64), ("row", np.int64)])
_FOUND = "digest binary, copies long, chars long, doc_id long, row long"
_INDEX = "bucket long, buckets long, marks binary, places binary, entries binary"


class DigestFilter:
    """A cuckoo filter over an array of entries: finds, adds and removes whole batches of digests."""

    def __init__(self, entries: np.ndarray, marks: np.ndarray | None = None, places: np.ndarray | None = None):
        self.entries = entries
        if marks is None:
            self._rebuild()
        else:
            self.marks, self.places = marks.reshape(-1, SLOTS).copy(), places.reshape(-1, SLOTS).copy()

    def _spots(self, digest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Mark and first slot group of each digest."""
        mark = np.maximum(digest[:, 1] >> np.uint64(48), np.uint64(1)).astype(np.uint16)
        return mark, (digest[:, 0] & np.uint64(len(self.marks) - 1)).astype(np.int64)

    def _other(self, mark: np.ndarray, at: np.ndarray) -> np.ndarray:
        return at ^ (mixed(mark.astype(np.uint64)) & np.uint64(len(self.marks) - 1)).astype(np.int64)

    def _locate(self, digest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the digests that are stored: their indices, slot groups and slots."""
        mark, first = self._spots(digest)
        found = []
        for at in (first, self._other(mark, first)):
            asked, slot = np.nonzero(self.marks[at] == mark[:, None])
            same = (self.entries["digest"][self.places[at[asked], slot]] == digest[asked]).all(axis=1)
            found.append(np.stack([asked[same], at[asked[same]], slot[same]]))
        asked, at, slot = np.concatenate(found, axis=1)
        _, one = np.unique(asked, return_index=True)  # both groups of a digest may be the same
        return asked[one], at[one], slot[one]

    def find(self, digest: np.ndarray) -> np.ndarray:
        """Number of the entry of each digest, -1 where there is none."""
        out = np.full(len(digest), -1)
        asked, at, slot = self._locate(digest)
        out[asked] = self.places[at, slot]
        return out

    def add(self, entries: np.ndarray) -> None:
        """Add entries with distinct digests that are not stored yet."""
        new = np.arange(len(self.entries), len(self.entries) + len(entries))
        self.entries = np.concatenate([self.entries, entries])
        if len(self.entries) > self.marks.size or not self._place(new):
            self._rebuild()

    def remove(self, digest: np.ndarray) -> None:
        """Take digests out; ones that are not stored change nothing."""
        _, at, slot = self._locate(digest)
        self.marks[at, slot] = 0
        self.entries["copies"][self.places[at, slot]] = 0

    def _rebuild(self) -> None:
        """Make a new filter with room for the live entries."""
        self.entries = self.entries[self.entries["copies"] > 0]
        bits = (len(self.entries) // (SLOTS - 1)).bit_length()
        while True:
            self.marks = np.zeros((1 << bits, SLOTS), np.uint16)
            self.places = np.zeros((1 << bits, SLOTS), np.int32)
            if self._place(np.arange(len(self.entries))):
                return
            bits += 1

    def _place(self, entry: np.ndarray) -> bool:
        """Give each entry a slot, moving others to their second group; false if some find none."""
        mark, at = self._spots(self.entries["digest"][entry])
        for move in range(MOVES):
            order = np.argsort(at, kind="stable")
            mark, at, entry = mark[order], at[order], entry[order]
            turn = np.arange(len(at)) - np.searchsorted(at, at)
            free = self.marks[at] == 0
            fits = turn < free.sum(axis=1)
            slot = (free & (np.cumsum(free, axis=1) == turn[:, None] + 1)).argmax(axis=1)
            self.marks[at[fits], slot[fits]], self.places[at[fits], slot[fits]] = mark[fits], entry[fits]
            mark, at, entry = mark[~fits], at[~fits], entry[~fits]
            if not len(at):
                return True
            if move:  # each full group trades one of its entries for a waiting one
                group, one = np.unique(at, return_index=True)
                slot = (group + move) % SLOTS
                mark[one], self.marks[group, slot] = self.marks[group, slot], mark[one]
                entry[one], self.places[group, slot] = self.places[group, slot], entry[one]
            at = self._other(mark, at)
        return False


def combined(entries: np.ndarray) -> np.ndarray:
    """One entry per digest: copies added up, and the longest text's row, ties to smaller ids, missing ones last."""
    if not len(entries):
        return entries
    digest = entries["digest"]
    order = np.lexsort((entries["row"], entries["doc_id"], entries["missing"], -entries["chars"], *digest.T[::-1]))
    entries, digest = entries[order], digest[order]
    start = np.flatnonzero(np.concatenate([[True], (digest[1:] != digest[:-1]).any(axis=1)]))
    out = entries[start]
    out["copies"] = np.add.reduceat(entries["copies"], start)
    return out


def changed(index: DigestFilter, entries: np.ndarray) -> DigestFilter:
    """Take rows into an index, after those with negative ``copies`` have left it.

    A text leaves with the row that stands for it; others were no part of the collection.
    """
    leaving = entries[entries["copies"] < 0]
    at = index.find(leaving["digest"])
    stood = (at >= 0) & (index.entries["doc_id"][at] == leaving["doc_id"]) & (index.entries["missing"][at] == leaving["missing"]) if len(index.entries) else at >= 0
    index.remove(leaving["digest"][stood])
    entries = combined(entries[entries["copies"] > 0])
    at = index.find(entries["digest"])
    known = at >= 0
    index.entries[at[known]] = combined(np.concatenate([index.entries[at[known]], entries[known]]))[_by_digest(index.entries["digest"][at[known]])]
    index.add(entries[~known])
    return index


def _by_digest(digest: np.ndarray) -> np.ndarray:
    """Rank of each digest, which undoes sorting by it."""
    return np.argsort(np.lexsort(digest.T[::-1]))


def _entries(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    out = np.zeros(rows.num_rows, ENTRY)
    if rows.num_rows:
        digest = pa.chunked_array([rows.column("digest")]) if isinstance(rows, pa.RecordBatch) else rows.column("digest")
        out["digest"] = np.frombuffer(b"".join(digest.to_pylist()), np.uint64).reshape(-1, 4)
        for name in ("copies", "chars", "row"):
            out[name] = rows.column(name).to_numpy()
        out["missing"] = rows.column("doc_id").is_null().to_numpy(zero_copy_only=False) if isinstance(rows, pa.RecordBatch) else rows.column("doc_id").is_null().to_numpy()
        out["doc_id"] = rows.column("doc_id").fill_null(0).to_numpy()
    return out


def _columns(entries: np.ndarray) -> list[pa.Array]:
    digest = pa.array([x.tobytes() for x in entries["digest"]], pa.binary())
    ids = pa.array(entries["doc_id"], pa.int64(), mask=entries["missing"] > 0)
    return [digest, pa.array(entries["copies"]), pa.array(entries["chars"]), ids, pa.array(entries["row"])]


def _precombined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal texts of one task as one row, so that no text has more rows than there are tasks."""
    names = ["digest", "copies", "chars", "doc_id", "row"]
    held, rows = [], 0
    for batch in batches:
        held.append(_entries(batch))
        rows += batch.num_rows
        if rows >= PENDING_ROWS:
            held = [combined(np.concatenate(held))]
            rows = len(held[0])
            if rows > PENDING_ROWS // 2:
                yield pa.RecordBatch.from_arrays(_columns(held[0]), names)
                held, rows = [], 0
    if held:
        yield pa.RecordBatch.from_arrays(_columns(combined(np.concatenate(held))), names)


def _packed(bucket: int, buckets: int, index: DigestFilter) -> pa.Table:
    return pa.table({"bucket": [bucket], "buckets": [buckets], "marks": [index.marks.tobytes()], "places": [index.places.tobytes()],
                     "entries": [index.entries.tobytes()]})


def _opened(row: dict) -> DigestFilter:
    return DigestFilter(np.frombuffer(row["entries"], ENTRY).copy(), np.frombuffer(row["marks"], np.uint16), np.frombuffer(row["places"], np.int32))


def text_digests(docs: DataFrame) -> DataFrame:
    """``digest, copies, chars, doc_id, row`` of each document; ``row`` tells rows apart, null texts are empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.unhex(F.sha2(F.translate(text, SPACES.decode(), "").cast("binary"), 256)).alias("digest"), F.lit(1).cast("long").alias("copies"),
                       F.length(text).cast("long").alias("chars"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.monotonically_increasing_id().alias("row"))


def build_index(digests: DataFrame, rows: int) -> DataFrame:
    """An index of the live texts among ``rows`` rows of ``text_digests``: one row per bucket."""
    buckets = -(-rows // BUCKET_ENTRIES) or 1

    def build(key: tuple, found: pa.Table) -> pa.Table:
        return _packed(key[0].as_py(), buckets, changed(DigestFilter(np.zeros(0, ENTRY)), _entries(found)))

    return _dealt(digests.mapInArrow(_precombined, _FOUND), buckets).groupBy("bucket").applyInArrow(build, _INDEX)


def update_index(index: DataFrame, added: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """The index after documents came and went, both given as documents.

    Removing the document that stands for a text frees the text: it counts as
    new when it comes again. Removing another copy changes nothing.
    """
    buckets = index.agg(F.max("buckets")).first()[0] or 1
    dealt = [] if added is None else [_dealt(text_digests(added).mapInArrow(_precombined, _FOUND), buckets)]
    if removed is not None:
        dealt.append(_dealt(text_digests(removed).withColumn("copies", F.lit(-1).cast("long")), buckets))
    if not dealt:
        return index

    def change(key: tuple, old: pa.Table, found: pa.Table) -> pa.Table:
        stored = old.to_pylist()
        known = _opened(stored[0]) if stored else DigestFilter(np.zeros(0, ENTRY))
        return _packed(key[0].as_py(), buckets, changed(known, _entries(found)))

    every = dealt[0] if len(dealt) == 1 else dealt[0].unionByName(dealt[1])
    return index.groupBy("bucket").cogroup(every.groupBy("bucket")).applyInArrow(change, _INDEX)


def _dealt(digests: DataFrame, buckets: int) -> DataFrame:
    return digests.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)))


def live_texts(index: DataFrame) -> DataFrame:
    """The entries of an index: ``digest, copies, chars, doc_id, row`` of the row that stands for each text."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column("entries"):
                entries = np.frombuffer(packed.as_buffer(), ENTRY)
                yield pa.RecordBatch.from_arrays(_columns(entries[entries["copies"] > 0]), ["digest", "copies", "chars", "doc_id", "row"])

    return index.select("entries").mapInArrow(unpack, _FOUND)


def exact_copies(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal but for white space, and name the one of each group that stays.

    Adds ``keep_id`` (the ``doc_id`` of the row that stays), ``group_size``, ``kept`` and
    ``text_sha256`` to ``doc_id``. The longest text stays, white space included; then the smallest
    ``doc_id``, missing ones last; then the first row. Exactly one row of each group is kept, even among repeated rows.
    Null and empty texts are equal. Other columns are ignored.
    """
    digests, seen = materialize(text_digests(docs), rows=F.count(F.lit(1)))
    index, _ = materialize(build_index(digests, seen["rows"]))
    groups, _ = materialize(live_texts(index).select("digest", F.col("copies").alias("group_size"), F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row")))
    return attach(digests.select("doc_id", "row", "digest"), groups, "digest", "group_size", seen["rows"]).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
