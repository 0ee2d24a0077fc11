"""Near-duplicate documents: an exact Jaccard join of word shingles.

Candidates come from PartEnum signatures. Sets are dealt into bands of sizes
within which, or between neighbours of which, the threshold can be reached.
For a band it bounds how many shingles two linked sets can differ in, say
``k``. The domain of shingle hashes is cut into ``k // 2 + 1`` groups of three
parts. Some group then holds at most one difference, so two of its three parts
are equal: every subset of two parts gives a signature, and linked sets share
one. Further groups make up for parts that are empty in both sets.

Signatures are shuffled packed, eight bytes each, and leave their task only as
pairs of a document with the smallest document that shares a signature with it.
Among documents with the same smallest one, counts of shingles by hash range
show which differ too much to be linked. The texts of the others are compared exactly, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.links import components, forest
from headway.llm.words import BY_SPACE, mixed, scan, sequence_key, text_chunks, window_keys
from headway.session import materialize, release

SHINGLE = 5
PERCENT = 80
BLOCK = 1024
_INDEX_BITS = np.uint64(20)
_INDEX = np.uint64((1 << 20) - 1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    words = scan(data, offsets, BY_SPACE, lower=True)
    at, keys = window_keys(words, SHINGLE)
    cut = np.searchsorted(words.row[at], np.arange(len(offsets)))
    sets = [np.unique(keys[a:b]) for a, b in zip(cut[:-1], cut[1:])]
    for i in np.flatnonzero((np.diff(words.first) > 0) & (np.diff(words.first) < SHINGLE)):
        sets[i] = np.array([sequence_key(words.key[words.first[i] : words.first[i + 1]])])
    return sets


def band_ends(most: int) -> np.ndarray:
    """Largest size of each band: linked sets lie in one band or in neighbouring ones."""
    ends = [0]
    while ends[-1] < most:
        ends.append((ends[-1] + 1) * 100 // PERCENT)
    return np.array(ends)


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of non-empty sets, and the index of each signature's set."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values = np.concatenate(sets)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(values))])
    ends = band_ends(int(sizes.max()) * 2)
    own = np.searchsorted(ends, sizes)
    found, of = [], []
    for band in (own, own + 1):
        differ = 2 * ends[band] * (100 - PERCENT) // (100 + PERCENT)
        spare = np.where(differ < 8, 0, 2 + differ // 40)
        groups = differ // 2 + 1 + spare
        first = np.concatenate([[0], np.cumsum(groups * 3)])
        part = (values >> np.uint64(32)) * (groups * 3).astype(np.uint64)[owner] >> np.uint64(32)
        counts = np.bincount(first[owner] + part.astype(np.int64), minlength=first[-1])
        stop = np.cumsum(counts)
        sums = (total[stop] - total[stop - counts]).reshape(-1, 3)
        counts = counts.reshape(-1, 3)
        of_group = np.repeat(np.arange(len(sets)), groups)
        number = np.arange(len(of_group)) - (first[:-1] // 3)[of_group]
        tag = mixed((band[of_group].astype(np.uint64) << np.uint64(40)) + number.astype(np.uint64))
        subsets = ((0, 1), (1, 2), (0, 2))
        empty = np.stack([counts[:, a] + counts[:, b] == 0 for a, b in subsets], axis=1)
        # only a set with more hollow groups than spare ones can meet another in empty parts alone
        hollow = np.bincount(of_group, weights=empty.any(axis=1), minlength=len(sets)) > spare
        for k, (a, b) in enumerate(subsets):
            kept = ~empty[:, k] | hollow[of_group]
            found.append(mixed(mixed(sums[kept, a] + tag[kept]) + sums[kept, b] + np.uint64(k)))
            of.append(of_group[kept])
    return np.concatenate(found), np.concatenate(of)


def ranges(size: int) -> int:
    """Hash ranges to count a set's shingles in: a power of two, so many that unlike sets show."""
    return 1 << max(7, (size // 8).bit_length())


def range_counts(values: np.ndarray) -> np.ndarray:
    """Shingles in each range of hashes, up to 255. Sets differ at least by the sum of the differences."""
    bits = ranges(len(values)).bit_length() - 1
    return np.minimum(np.bincount((values >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits), 255).astype(np.uint8)


def _packed(buckets: int):
    """Per batch of documents and bucket, its signatures and whole-set hashes as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for at, data, offsets in text_chunks(batch.column(1), 8 << 20):
                ids = every[at : at + len(offsets) - 1]
                sets = [s for cut, part, inner in text_chunks(_strings(data, offsets)) for s in shingle_sets(part, inner)]
                sizes = np.array([len(s) for s in sets])
                whole = np.array([(s.sum(dtype=np.uint64), mixed(s).sum(dtype=np.uint64)) for s in sets], np.uint64).reshape(-1, 2)
                # documents without words are alone: each is its own set
                whole[sizes == 0, 0] = mixed(ids[sizes == 0].astype(np.uint64))
                records = np.stack([ids.astype(np.uint64), sizes.astype(np.uint64), whole[:, 0], whole[:, 1]], axis=1)
                counts = [range_counts(s).tobytes() for s in sets]
                full = np.flatnonzero(sizes)
                keys, of = signatures([sets[i] for i in full]) if len(full) else (np.zeros(0, np.uint64), np.zeros(0, int))
                entries = keys >> _INDEX_BITS << _INDEX_BITS | full[of].astype(np.uint64) if len(full) else keys
                yield _dealt(buckets, entries, (keys & _INDEX) * np.uint64(buckets) >> _INDEX_BITS, ids, records, counts)

    return run


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def _dealt(buckets: int, entries: np.ndarray, to: np.ndarray, ids: np.ndarray, records: np.ndarray, counts: list[bytes]) -> pa.RecordBatch:
    order = np.argsort(to.astype(np.uint32), kind="stable")
    cut = np.searchsorted(to[order], np.arange(buckets + 1))
    entries = entries[order]
    shares = []
    for a, b in zip(cut[:-1], cut[1:]):
        # each bucket gets the ids of its own documents only, and entries number those
        own, number = np.unique(entries[a:b] & _INDEX, return_inverse=True)
        entries[a:b] = entries[a:b] >> _INDEX_BITS << _INDEX_BITS | number.astype(np.uint64)
        shares.append(ids[own.astype(np.int64)].tobytes())
    goes = (records[:, 2] % np.uint64(buckets)).astype(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(range(buckets), pa.int32()), pa.array([entries[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:])], pa.binary()),
         pa.array(shares, pa.binary()), pa.array([records[goes == k].tobytes() for k in range(buckets)], pa.binary()),
         pa.array([b"".join(counts[i] for i in np.flatnonzero(goes == k)) for k in range(buckets)], pa.binary())],
        ["bucket", "entries", "ids", "records", "counts"])


def _met(rows: pa.Table) -> pa.Table:
    """Of one bucket: each document with the first one of the same set, and with the first one of each shared signature."""
    keys, docs = [], []
    for entries, ids in zip(rows.column("entries"), rows.column("ids")):
        entry = np.frombuffer(entries.as_buffer(), np.uint64)
        keys.append(entry >> _INDEX_BITS)
        docs.append(np.frombuffer(ids.as_buffer(), np.int64)[(entry & _INDEX).astype(np.int64)])
    key, doc = np.concatenate(keys), np.concatenate(docs)
    del keys, docs
    order = np.argsort(key)
    key, doc = key[order], doc[order]
    start = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, int)
    length = np.diff(np.concatenate([start, [len(key)]]))
    pivot = np.repeat(np.minimum.reduceat(doc, start), length) if len(key) else doc
    shared = np.repeat(length > 1, length) & (pivot != doc)
    pairs = np.unique(np.stack([doc[shared], pivot[shared]], axis=1), axis=0)
    records = np.frombuffer(b"".join(x.as_py() for x in rows.column("records")), np.uint64).reshape(-1, 4)
    counts = b"".join(x.as_py() for x in rows.column("counts"))
    stop = np.cumsum([ranges(int(size)) for size in records[:, 1]])
    order = np.lexsort((records[:, 0].astype(np.int64), records[:, 3], records[:, 2], records[:, 1]))
    records, counts = records[order], [counts[stop[i] - ranges(int(records[i, 1])) : stop[i]] for i in order]
    begins = np.ones(len(records), bool)
    begins[1:] = (records[1:, 1:] != records[:-1, 1:]).any(axis=1)
    first = records[:, 0].astype(np.int64)[begins][np.cumsum(begins) - 1] if len(records) else np.zeros(0, np.int64)
    return pa.table({
        "doc_id": np.concatenate([records[:, 0].astype(np.int64), pairs[:, 0]]),
        "first": np.concatenate([first, pairs[:, 1]]),
        "n_shingles": pa.array(np.concatenate([records[:, 1].astype(np.int64), np.zeros(len(pairs), np.int64)]),
                               mask=np.arange(len(records) + len(pairs)) >= len(records)),
        "counts": pa.array(counts + [None] * len(pairs), pa.binary())})


def _near(rows: pa.Table) -> pa.Table:
    """Of one block, the documents that may be linked with another one, under the first of those they may be linked with."""
    ids, sizes = rows.column("doc_id").to_numpy(), rows.column("n_shingles").to_numpy()
    counts = [np.frombuffer(x.as_py(), np.uint8) for x in rows.column("counts")]
    fewest = min(map(len, counts))
    counts = np.stack([np.minimum(c.reshape(fewest, -1).sum(axis=1), 255) for c in counts]).astype(np.int16)
    most = (sizes[:, None] + sizes[None, :]) * (100 - PERCENT) // (100 + PERCENT)
    near = np.stack([np.abs(counts - own).sum(axis=1) for own in counts]) <= most
    links = forest(ids, near)
    found = links + [(root, root) for root in sorted({root for _, root in links})]
    first = rows.column("first")[0].as_py()
    return pa.table({"doc_id": pa.array([x[0] for x in found], pa.int64()), "root": pa.array([x[1] for x in found], pa.int64()),
                     "first": pa.array([first] * len(found), pa.int64()), "low": pa.array([rows.column("low")[0].as_py()] * len(found), pa.int64()),
                     "high": pa.array([rows.column("high")[0].as_py()] * len(found), pa.int64())})


def _linked(rows: pa.Table) -> pa.Table:
    """Exact links among the documents of one block, as a forest."""
    ids = rows.column("doc_id").to_numpy()
    sets = [s for _, data, offsets in text_chunks(rows.column("text").combine_chunks()) for s in shingle_sets(data, offsets)]
    sizes = np.array([len(s) for s in sets])
    value, inverse, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)[count[inverse] > 1]
    column = (np.cumsum(count > 1) - 1)[inverse[count[inverse] > 1]]
    both = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for at in range(0, int((count > 1).sum()), 8192):
        a, b = np.searchsorted(column, [at, at + 8192])
        has = np.zeros((len(sets), 8192), np.float32)
        has[owner[a:b], column[a:b] - at] = 1
        both += has @ has.T
    links = forest(ids, 100 * both >= PERCENT * (sizes[:, None] + sizes[None, :] - both))
    return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})


def near_copies(docs: DataFrame) -> DataFrame:
    """Group documents whose shingle sets are alike: ``doc_id, n_shingles, component_id``.

    Words are what white space parts, A-Z lower-cased. Two documents link when
    their sets of distinct 5-word shingles have a Jaccard similarity of at least
    0.8; ``component_id`` is the smallest ``doc_id`` reachable by links. Documents of fewer
    words have one shingle; null texts and texts without words have none and
    link with nothing. ``doc_id`` must be a non-null, unique integer; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = docs.mapInArrow(_packed(buckets), "bucket int, entries binary, ids binary, records binary, counts binary")
    met, _ = materialize(packed.groupBy("bucket").applyInArrow(_met, "doc_id long, first long, n_shingles long, counts binary"))
    members = met.where("n_shingles is not null")
    # copies of one set share all signatures, so the first of them stands for all
    firsts = members.where("doc_id = first").drop("first")
    pairs = met.where("n_shingles is null").select("doc_id", "first").distinct().join(firsts.select("doc_id"), "doc_id", "left_semi")
    heads = pairs.groupBy("first").agg(F.ceil((F.count(F.lit(1)) + 1) / BLOCK).alias("blocks"))
    # a large group is compared block against block, in as many tasks
    own = F.pmod(F.xxhash64("doc_id"), "blocks")
    cells = (pairs.unionByName(heads.select(F.col("first").alias("doc_id"), "first")).join(heads, "first")
             .select("doc_id", "first", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
             .select("doc_id", "first", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    near = cells.join(firsts, "doc_id").groupBy("first", "low", "high").applyInArrow(_near, "doc_id long, root long, first long, low long, high long")
    links = near.join(docs, "doc_id").groupBy("first", "low", "high", "root").applyInArrow(_linked, "a long, b long")
    reached = components(links)
    result, _ = materialize(members.join(reached, members["first"] == reached["id"], "left")
                            .select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")))
    release(met, reached)
    return result
