"""Phrases whose words occur together more often than chance explains.

Frequent phrases are mined as Toivonen does. A sample proposes phrases. A full pass
then counts every proposed phrase and the border around them: phrases that are not
proposed though both phrases of one word less inside them are. If a phrase of the border turns out to be
frequent, longer ones may have been missed, and a further pass counts all that
could still be frequent. A last pass spells out the frequent phrases.

Until then phrases are known by 64-bit hashes, and each by one text that holds it, which alone spells it. Sets of hashes reach the tasks as
tables of bits of bounded size. A full table lets through more phrases to be
counted, and hides none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.words import mixed, rolled, scan, separators, text_chunks
from headway.session import materialize, release

LONGEST = 5
SAMPLE = 0.1
HELD_KEYS = 1 << 20
MOST_BITS = 29
_SLICE_BITS = 16
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_INSIDE = separators(b" \t" + _BREAKS)
_BREAK = np.isin(np.arange(256), list(_BREAKS))


class Windows:
    """All runs of 1 to ``LONGEST`` words of some texts; ``key[k][i]`` is that of the ``k`` words from word ``i``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lang: np.ndarray, place: np.ndarray):
        self.words = scan(data, offsets, _INSIDE, lower=True)
        piece = np.cumsum(_BREAK[self.words.data])[self.words.start] + self.words.row
        lang = mixed(lang.view(np.uint64))[self.words.row]
        self.place = place[self.words.row]
        self.key, self.whole = {}, {}
        for k in range(1, min(LONGEST, len(self.words)) + 1):
            key = mixed(rolled(self.words.key, k) ^ lang[: len(piece) - k + 1])
            self.key[k] = key & ~np.uint64(7) | np.uint64(k)
            self.whole[k] = piece[: len(key)] == piece[k - 1 :]

    def within(self, bits: np.ndarray, k: int) -> np.ndarray:
        return self.whole[k] & has(bits, self.key[k])

    def counted(self, proposed: np.ndarray) -> dict[int, np.ndarray]:
        """Which runs the first full pass counts: words, and runs whose two shorter runs are proposed."""
        out = {}
        for k in self.key:
            shorter = self.within(proposed, k - 1) if k > 1 else None
            out[k] = self.whole[k] if k == 1 else self.whole[k] & shorter[:-1] & shorter[1:]
        return out

    def frequent(self, bits: np.ndarray) -> dict[int, np.ndarray]:
        """Runs in a table, all runs inside which are in it too: what shares a bit by chance seldom passes."""
        out = {}
        for k in self.key:
            out[k] = self.within(bits, k)
            if k > 1:
                out[k] &= out[k - 1][:-1] & out[k - 1][1:]
        return out

    def missed(self, proposed: np.ndarray, frequent: np.ndarray) -> dict[int, np.ndarray]:
        """Runs that were not counted though no run inside them was found to be rare."""
        before, out, open_ = self.counted(proposed), {}, None
        for k in self.key:
            could = self.whole[k] if k == 1 else self.whole[k] & open_[:-1] & open_[1:]
            out[k] = could & ~before[k]
            open_ = out[k] | (before[k] & self.within(frequent, k))
        return out


def has(bits: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Whether the table of bits may hold each key."""
    at = key >> np.uint64(64 - (len(bits) * 8).bit_length() + 1)
    return bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 > 0


def bit_table(keys: DataFrame, members: int) -> np.ndarray:
    """A table with the bit of every key set: 64 bits a member or more, but at most 64 MB."""
    size = min(max((64 * members).bit_length(), _SLICE_BITS), MOST_BITS)

    def fill(key: tuple, rows: pa.Table) -> pa.Table:
        at = rows.column("key").to_numpy().view(np.uint64) >> np.uint64(64 - size) & np.uint64((1 << _SLICE_BITS) - 1)
        bits = np.zeros(1 << _SLICE_BITS, np.uint8)
        bits[at] = 1
        return pa.table({"slice": [key[0].as_py()], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    place = F.shiftrightunsigned("key", 64 - size + _SLICE_BITS) if size > _SLICE_BITS else F.lit(0).cast("long")
    out = np.zeros((1 << size - _SLICE_BITS, (1 << _SLICE_BITS) // 8), np.uint8)
    for row in keys.select("key", place.alias("slice")).groupBy("slice").applyInArrow(fill, "slice long, bits binary").toLocalIterator():
        out[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def spot(key: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Hash of a phrase together with the text that spells it."""
    return mixed(key ^ mixed(place.view(np.uint64)))


def _summed(keys: np.ndarray, counts: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts, places = keys[order], counts[order], places[order]
    start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[start], np.add.reduceat(counts, start) if len(keys) else counts, places[start]


def _windows(batch: pa.RecordBatch) -> Iterator[tuple[int, Windows]]:
    lang, place = batch.column("lang_key").to_numpy(), batch.column("place").to_numpy()
    for at, data, offsets in text_chunks(batch.column("text")):
        rows = slice(at, at + len(offsets) - 1)
        yield at, Windows(data, offsets, lang[rows], place[rows])


def _count(chosen: Callable[[Windows], dict[int, np.ndarray]], least: int = 1):
    """Count the chosen runs of a task's texts; ones seen fewer than ``least`` times in it are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)

        def rows(keys: np.ndarray, counts: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
            kept = counts >= least
            return pa.RecordBatch.from_arrays([pa.array(x[kept].view(np.int64)) for x in (keys, counts, places)], ["key", "n", "place"])

        held, size = [none], 0
        for batch in batches:
            for _, windows in _windows(batch):
                found = [(windows.key[k][which], windows.place[: len(which)][which]) for k, which in chosen(windows).items()]
                keys, places = map(np.concatenate, zip(*found)) if found else none[:2]
                keys, first, counts = np.unique(keys, return_index=True, return_counts=True)
                held.append((keys, counts, places[first]))
                size += len(keys)
                if size > HELD_KEYS:
                    held = [_summed(*map(np.concatenate, zip(*held)))]
                    size = len(held[0][0])
                    if size > HELD_KEYS // 2:
                        yield rows(*held[0])
                        held, size = [none], 0
        yield rows(*_summed(*map(np.concatenate, zip(*held))))

    return run


def _spots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = spot(batch.column("key").to_numpy().view(np.uint64), batch.column("place").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["key"])


def _spelled(frequent, spots):
    """Spell frequent runs in the texts chosen for them, and count all words of each language as the empty phrase."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, int] = {}
        for batch in batches:
            langs, found = batch.column("lang").to_pylist(), {}
            for at, windows in _windows(batch):
                words = windows.words
                for row in np.flatnonzero(np.diff(words.first)):
                    total[langs[at + row]] = total.get(langs[at + row], 0) + int(words.first[row + 1] - words.first[row])
                for k, which in windows.frequent(frequent.value).items():
                    place = np.flatnonzero(which & has(spots.value, spot(windows.key[k], windows.place[: len(which)])))
                    keys, first = np.unique(windows.key[k][place].view(np.int64), return_index=True)
                    for key, i in zip(keys.tolist(), place[first].tolist()):
                        if key not in found:
                            text = b" ".join(words.data[a:b].tobytes() for a, b in zip(words.start[i : i + k], words.end[i : i + k]))
                            found[key] = langs[at + words.row[i]], text.decode(errors="replace")
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array([x for x, _ in found.values()], pa.string()),
                                              pa.array([x for _, x in found.values()], pa.string()), pa.nulls(len(found), pa.int64())], ["key", "lang", "phrase", "words"])
        yield pa.RecordBatch.from_arrays([pa.nulls(len(total), pa.int64()), pa.array(list(total), pa.string()), pa.array([""] * len(total), pa.string()),
                                          pa.array(list(total.values()), pa.int64())], ["key", "lang", "phrase", "words"])

    return run


def frequent_phrases(docs: DataFrame, least: int = 100) -> DataFrame:
    """``lang, phrase, n``: every run of 1 to 5 words that a language's texts hold at least ``least`` times.

    The empty phrase has the number of all words of the language. Words are lower-cased (A-Z) and parted by blanks; runs do
    not go beyond punctuation or line ends. Texts without a language count as ``und``; null texts are empty.
    """
    context = docs.sparkSession.sparkContext
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = docs.select(F.col("text"), lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), F.xxhash64("text").alias("place"))

    def passed(texts: DataFrame, count, least: float) -> tuple[DataFrame, int]:
        found = texts.mapInArrow(count, "key long, n long, place long").groupBy("key").agg(F.sum("n").alias("n"), F.min("place").alias("place"))
        stored, seen = materialize(found.where(F.col("n") >= least), members=F.count(F.lit(1)))
        return stored, seen["members"]

    keys, members = passed(texts.sample(SAMPLE, 1), _count(lambda windows: windows.whole, 2), SAMPLE * least / 2)
    proposed = context.broadcast(bit_table(keys, members))
    release(keys)
    keys, members = passed(texts, _count(lambda windows: windows.counted(proposed.value)), least)
    frequent = context.broadcast(bit_table(keys, members))
    if border_failed(keys, proposed):
        # whatever is frequent holds no run that was found rare, so this pass leaves nothing out
        more, further = passed(texts, _count(lambda windows: windows.missed(proposed.value, frequent.value)), least)
        keys, members = keys.unionByName(more), members + further
        frequent = context.broadcast(bit_table(keys, members))
    spots = context.broadcast(bit_table(keys.mapInArrow(_spots, "key long"), members))
    spelled, _ = materialize(texts.mapInArrow(_spelled(frequent, spots), "key long, lang string, phrase string, words long"))
    phrases = spelled.where("key is not null").groupBy("key").agg(F.min(F.struct("lang", "phrase")).alias("p")).join(keys, "key")
    totals = spelled.where("key is null").groupBy("lang", "phrase").agg(F.sum("words").alias("n"))
    return materialize(phrases.select("p.lang", "p.phrase", "n").unionByName(totals))[0]


def border_failed(keys: DataFrame, proposed) -> bool:
    """Whether some frequent phrase that longer ones could hold was not proposed."""

    def failed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column("key").to_numpy().view(np.uint64)
            out = ~has(proposed.value, key) & (key & np.uint64(7) < LONGEST)
            yield pa.RecordBatch.from_arrays([pa.array(key[out].view(np.int64))], ["key"])

    return not keys.mapInArrow(failed, "key long").isEmpty()


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """Each language's strongest phrases of 2 to 5 words: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase counts if it occurs at least ``least`` times (``a``). ``score`` compares that with what chance
    would give its two parts, with ``l`` and ``r`` occurrences among ``n`` words, in thousandths, for the cut
    where they explain it best. A phrase that never occurs outside a longer one of up to 5 words is left out.
    The ``top`` highest scores are kept, ties to more frequent phrases, then in byte order. Texts are read as by ``frequent_phrases``.
    """
    counts = frequent_phrases(docs, least)
    known = counts.where("phrase <> ''").withColumn("words", F.split("phrase", " "))
    found = known.where(F.size("words") > 1)
    inner = [F.array_join(F.slice("words", F.lit(first), F.size("words") - 1), " ") for first in (1, 2)]
    longer = found.where(F.size("words") > 2).select("lang", F.explode(F.array(*inner)).alias("phrase"), F.col("n").alias("outer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("outer").alias("outer"))
    own = found.join(longer, ["lang", "phrase"], "left").where(F.coalesce("outer", F.lit(0)) < F.col("n"))
    cut = own.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cut = cut.select("lang", "phrase", "a", "cut", F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("left"),
                     F.array_join(F.slice("words", F.col("cut") + 1, F.size("words") - F.col("cut")), " ").alias("right"))
    parts = counts.select("lang", F.col("phrase"), "n")
    cut = (cut.join(parts.withColumnsRenamed({"phrase": "left", "n": "l"}), ["lang", "left"])
           .join(parts.withColumnsRenamed({"phrase": "right", "n": "r"}), ["lang", "right"])
           .join(F.broadcast(parts.where("phrase = ''").drop("phrase")), "lang"))
    a, l, r, n = (f"cast({c} as decimal(16, 0))" for c in "alrn")
    score = F.expr(f"(cast(1000 as decimal(4, 0)) * {a} * {n}) div ({l} * {r})")
    scored = cut.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    scored = scored.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # each language is first ranked in parts, so that no task sorts all its phrases
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    leading = scored.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("place") <= top)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
