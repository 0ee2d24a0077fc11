"""Packing tokenised documents into training sequences of one length.

Documents are cut into pieces of at most a sequence's length. A histogram of
piece lengths, which is small however many documents there are, is packed
shortest pack first: lengths are placed longest first, each into the emptiest
sequences if it fits there. All sequences filled alike are handled as one
pattern with a count. Pieces then find their sequence by their rank among the
pieces of their length.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from headway.llm.words import BY_SPACE, Words, scan, text_chunks
from headway.session import materialize

SALTS = 256
_KNOWN_WORDS = 1 << 21


def _kinds() -> np.ndarray:
    kinds = np.zeros(256, np.uint8)
    for b in range(0x21, 0x80):
        kinds[b] = _LETTER if chr(b).isalpha() else _DIGIT if chr(b).isdigit() else _SIGN
    return kinds


_LETTER, _DIGIT, _SIGN = 1, 2, 3
_KINDS = _kinds()


def part_cuts(data: np.ndarray) -> np.ndarray:
    """Bytes before which letters, digits and signs part; not where an apostrophe may belong to letters after it."""
    kind = _KINDS[data]
    # the two bytes of accented Latin letters, U+00C0 to U+027F but for the signs × and ÷,
    # and for İ, whose lower case ends in a mark
    lead = np.flatnonzero((data[:-1] >= 0xC3) & (data[:-1] <= 0xC9))
    lead = lead[((data[lead] != 0xC3) | (data[lead + 1] & 0xDF != 0x97)) & ((data[lead] != 0xC4) | (data[lead + 1] != 0xB0))]
    kind[lead] = kind[lead + 1] = _LETTER
    cuts = np.zeros(len(data), bool)
    cuts[1:] = (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0) & ((data[:-1] != 0x27) | (kind[1:] != _LETTER))
    return cuts


class WordEncoder:
    """Token ids of texts, encoding each distinct run of letters, digits or signs once.

    For tokenizers that lower-case, drop white space and never join letters,
    digits and signs: a text's ids are those of its runs in turn. Texts that
    hold one of the tokenizer's own marks are encoded whole.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.marks = [t.content.lower().encode() for t in tokenizer.get_added_tokens_decoder().values()]
        whole, parts = (tokenizer.encode(x, is_pretokenized=isinstance(x, list), add_special_tokens=False).ids
                        for x in ("Ab1, it's \u00e9\n2c.", ["ab", "1", ",", "it", "'s", "\u00e9", "2", "c", "."]))
        if whole != parts:
            raise ValueError("the tokenizer looks across words, or at capitals")
        self._forget()

    def _forget(self) -> None:
        self.slots = np.full(2 * _KNOWN_WORDS, -1, np.int32)
        self.known = 0
        self.keys = np.zeros(_KNOWN_WORDS, np.uint64)
        self.first, self.count = np.zeros(_KNOWN_WORDS, np.int64), np.zeros(_KNOWN_WORDS, np.int32)
        self.ids, self.used = np.zeros(4 * _KNOWN_WORDS, np.uint32), 0

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of known words, -1 for others: each is in the first free slot from its hash on."""
        at = (keys % np.uint64(len(self.slots))).astype(np.int64)
        found = self.slots[at]
        open_ = np.flatnonzero((found >= 0) & (self.keys[found] != keys))
        while len(open_):
            at[open_] = (at[open_] + 1) % len(self.slots)
            found[open_] = self.slots[at[open_]]
            open_ = open_[(found[open_] >= 0) & (self.keys[found[open_]] != keys[open_])]
        return found

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        numbers = np.arange(self.known, self.known + len(keys), dtype=np.int32)
        for at in range(0, len(words), 4096):
            coded = self.tokenizer.encode(words[at : at + 4096], is_pretokenized=True, add_special_tokens=False)
            ids = np.array(coded.ids, np.uint32)
            count = np.bincount(np.array(coded.word_ids, np.int64), minlength=len(words[at : at + 4096]))
            if self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros(len(self.ids) // 2 + len(ids), np.uint32)])
            self.ids[self.used : self.used + len(ids)] = ids
            own = numbers[at : at + 4096]
            self.count[own] = count
            self.first[own] = self.used + np.cumsum(count) - count
            self.used += len(ids)
        self.keys[numbers] = keys
        self.known += len(keys)
        at = (keys % np.uint64(len(self.slots))).astype(np.int64)
        while len(numbers):
            free = self.slots[at] < 0
            self.slots[at[free]] = numbers[free]
            left = self.slots[at] != numbers
            numbers, at = numbers[left], (at[left] + 1) % len(self.slots)

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and for each text, and one past the last, where its ids begin."""
        found = self._find(words.key)
        if (found < 0).any():
            missing = np.flatnonzero(found < 0)
            keys, index = np.unique(words.key[missing], return_index=True)
            if self.known + len(keys) > _KNOWN_WORDS:
                self._forget()
                missing = np.arange(len(words))
                keys, index = np.unique(words.key, return_index=True)
            data = words.data.tobytes()
            self._learn(keys, [data[words.start[i] : words.end[i]].decode() for i in missing[index]])
            found[missing] = self._find(words.key[missing])
        count = self.count[found]
        stop = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(self.first[found] - stop[:-1], count) + np.arange(stop[-1])]
        return ids, stop[words.first]

    def texts(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """The ids of each text in turn."""
        ids, cut = self.encode(scan(data, offsets, BY_SPACE, lower=True, cuts=part_cuts(data)))
        low = data.tobytes().lower()
        marked = any(mark in low for mark in self.marks)
        for k, (a, b) in enumerate(zip(cut[:-1], cut[1:])):
            own = low[offsets[k] : offsets[k + 1]] if marked else b""
            if any(mark in own for mark in self.marks):
                text = data[offsets[k] : offsets[k + 1]].tobytes().decode()
                yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
            else:
                yield ids[a:b]


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    """One encoder for all tasks that a worker process runs."""
    return WordEncoder(Tokenizer.from_str(tokenizer))


def _pieces(tokenizer: Broadcast, length: int, end_id: int, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        for batch in batches:
            for at, data, offsets in text_chunks(batch.column(1)):
                rows = []
                for doc, ids in zip(batch.column(0)[at : at + len(offsets) - 1].to_pylist(), encoder.texts(data, offsets)):
                    own = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for start in range(0, len(own), length):
                        piece = own[start : start + length].tobytes()
                        rows.append((doc, start, len(piece) // 4, zlib.crc32(piece), len(own), piece if keep_ids else None))
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (*[pa.int64()] * 5, pa.binary()))],
                                                 ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    return run


def place(histogram: dict[int, int], length: int) -> np.ndarray:
    """Pack a histogram of lengths: rows ``(length, rank, count, sequence, offset)``.

    The ``count`` pieces of a length from ``rank`` on go to as many sequences from
    ``sequence`` on, each at ``offset``. Rows are in order of length and rank.
    """
    rows, sequences = [], 0
    patterns: list[tuple[int, int, int]] = []  # tokens in each sequence, first sequence, how many
    for size in sorted(histogram, reverse=True):
        rank, left = 0, histogram[size]
        while left:
            if patterns and patterns[0][0] + size <= length:
                filled, first, count = heapq.heappop(patterns)
            else:
                filled, first, count = 0, sequences, left
                sequences += left
            used = min(left, count)
            rows.append((size, rank, used, first, filled))
            if filled + size < length:
                heapq.heappush(patterns, (filled + size, first, used))
            if used < count:
                heapq.heappush(patterns, (filled, first + used, count - used))
            rank, left = rank + used, left - used
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 2, keep_ids: bool = False) -> DataFrame:
    """Where each piece of each document goes: one row a piece.

    A document's ids are those of its ``text`` (none if null or empty) and then
    ``end_id``. Columns: ``doc_id``; ``start``, the document's ids before the piece;
    ``length``; ``ids_crc32`` of the ids as little-endian 32-bit numbers; ``doc_tokens``;
    ``sequence_id``; ``offset`` in the sequence, whose pieces follow each other without gaps; and with
    ``keep_ids``, ``ids``, the numbers themselves. Every row of ``docs`` is packed, repeated ones too; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    tokenizer = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())
    pieces, _ = materialize(docs.mapInArrow(_pieces(tokenizer, length, end_id, keep_ids),
                                            "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"))
    pieces = pieces if keep_ids else pieces.drop("ids")
    # pieces of one length may be very many: they are ranked in shares, each behind the shares before it
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "start"), F.lit(SALTS)))
    shares = salted.groupBy("length", "salt").count()
    before = shares.select("length", "salt", (F.sum("count").over(Window.partitionBy("length").orderBy("salt")) - F.col("count")).alias("before"))
    histogram = {r["length"]: r["count"] for r in shares.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    placed = docs.sparkSession.sparkContext.broadcast(place(histogram, length))

    @F.arrow_udf(T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]))
    def found(size: pa.Array, rank: pa.Array) -> pa.Array:
        rows = placed.value
        size, rank = size.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        # ranks stay below the number of pieces, so length and rank make one ordered number
        most = int(rows[:, 1].max(initial=0) + rows[:, 2].max(initial=0)) + 1
        row = rows[np.searchsorted(rows[:, 0] * most + rows[:, 1], size * most + rank, side="right") - 1]
        return pa.StructArray.from_arrays([pa.array(row[:, 3] + rank - row[:, 1]), pa.array(row[:, 4])], ["sequence_id", "offset"])

    rank = F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "start")) - 1
    ranked = salted.withColumn("rank", rank).join(before, ["length", "salt"]).withColumn("place", found("length", F.col("rank") + F.col("before")))
    return ranked.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "place.sequence_id", "place.offset", *["ids"] * keep_ids)


def sequences(pieces: DataFrame) -> DataFrame:
    """Join packed pieces that keep their ``ids`` into ``sequence_id, ids``: little-endian 32-bit numbers, not padded."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return pieces.groupBy("sequence_id").agg(joined.alias("ids"))
