"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Codebooks are fitted by rounds of assigning all parts and averaging them, in
whole numbers throughout. Parts are assigned through a trie over the distinct parts in
lexicographic order, one dimension a level. A node holds the squared distances
of its prefix to all entries, summed up so far; its children add one dimension
to them, so parts with a common prefix share that work. Leaves take the nearest entry, and count
for as many vectors as have the part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.skew import attach
from headway.session import materialize, release

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
BLOCK_ROWS = 8192
SUBTREE_LEAVES = 256
_TRIES = "vec_id binary, missing binary, label binary, unlabelled binary, " + ", ".join(f"parts{p} binary, shared{p} binary, leaf{p} binary" for p in range(PARTS))


def trie(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct parts in lexicographic order, the length of the prefix that each shares with the one before, and each part's leaf."""
    order = np.lexsort(parts.T[::-1])
    rows = parts[order]
    differs = rows[1:] != rows[:-1]
    new = np.concatenate([[True], differs.any(axis=1)])[: len(rows)]
    leaf = np.empty(len(parts), np.int64)
    leaf[order] = np.cumsum(new) - 1
    shared = np.concatenate([[0], differs.argmax(axis=1)[new[1:]]])[: new.sum()]
    return rows[new], shared, leaf


def nearest_entries(parts: np.ndarray, shared: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest codebook entry of every leaf of a trie, ties to the lower index, and the squared distance.

    Subtrees are visited depth first. One of few leaves is finished level by
    level, all its nodes of a level at once; a larger one is left to its children, which start from its sums.
    """
    n, width = parts.shape
    most = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    if 4 * width * int(most) ** 2 < 1 << 31:  # narrower numbers are as exact, and faster
        parts, entries = parts.astype(np.int32), entries.astype(np.int32)
    code, error = np.zeros(n, np.int64), np.zeros(n, np.int64)
    todo = [(0, n, 0, np.zeros(len(entries), parts.dtype))] if n else []
    while todo:
        a, b, depth, total = todo.pop()
        if b - a > SUBTREE_LEAVES and depth < width:
            cuts = [a, *(np.flatnonzero(shared[a + 1 : b] <= depth) + a + 1), b]
            values = parts[cuts[:-1], depth]
            below = total + (values[:, None] - entries[:, depth]) ** 2
            # neighbours with few leaves go on together, each from its own sums
            for start, stop in _runs(np.diff(cuts)):
                if stop - start == 1:
                    todo.append((cuts[start], cuts[stop], depth + 1, below[start]))
                else:
                    first = np.repeat(np.arange(start, stop), np.diff(cuts[start : stop + 1]))
                    _finish(parts, shared, entries, cuts[start], cuts[stop], depth + 1, below[start:stop], first - start, code, error)
        else:
            _finish(parts, shared, entries, a, b, depth, total[None], np.zeros(b - a, np.int64), code, error)
    return code, error


def _runs(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of neighbouring children with few leaves in all; a large child is a run of its own."""
    start, held = 0, 0
    for k, size in enumerate(sizes):
        if k > start and held + size > SUBTREE_LEAVES:
            yield start, k
            start, held = k, 0
        held += size
    yield start, len(sizes)


def _finish(parts, shared, entries, a, b, depth, sums, node, code, error) -> None:
    """Take leaves ``a`` to ``b`` from their nodes' ``sums`` at ``depth`` down to their nearest entries."""
    for level in range(depth, parts.shape[1]):
        new = shared[a:b] <= level
        new[0] = True
        new[1:] |= node[1:] != node[:-1]
        first = np.flatnonzero(new)
        sums = sums[node[first]] + (parts[a + first, level][:, None] - entries[:, level]) ** 2
        node = np.cumsum(new) - 1
    best = sums.argmin(axis=1)
    code[a:b], error[a:b] = best[node], sums[np.arange(len(best)), best][node]


def _pack(width: int):
    """Blocks of vectors as rows: ids, labels, and a trie for each part position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                rows = batch.slice(at, BLOCK_ROWS)
                out = {}
                for name, missing in (("vec_id", "missing"), ("label", "unlabelled")):
                    column = rows.column(name)
                    out[name] = column.fill_null(0).to_numpy().tobytes()
                    out[missing] = column.is_null().to_numpy(zero_copy_only=False).tobytes()
                vectors = np.zeros((rows.num_rows, width * PARTS), np.int64)
                lists = rows.column("vector")
                sizes = np.diff(lists.offsets.to_numpy())
                inside = np.arange(width * PARTS) < sizes[:, None]
                vectors[inside] = lists.flatten().to_numpy()
                for p in range(PARTS):
                    parts, shared, leaf = trie(vectors[:, p * width : (p + 1) * width])
                    out |= {f"parts{p}": parts.tobytes(), f"shared{p}": shared.tobytes(), f"leaf{p}": leaf.tobytes()}
                yield pa.RecordBatch.from_pylist([out])

    return run


def _tries(row: dict, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for p in range(PARTS):
        yield np.frombuffer(row[f"parts{p}"], np.int64).reshape(-1, width), np.frombuffer(row[f"shared{p}"], np.int64), np.frombuffer(row[f"leaf{p}"], np.int64)


def _sums(books: list[np.ndarray], width: int):
    """Per codebook entry, the number of this task's parts it is nearest to, and their sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros((len(book), width + 1), np.int64) for book in books]
        for batch in batches:
            for row in batch.to_pylist():
                for p, (parts, shared, leaf) in enumerate(_tries(row, width)):
                    code, _ = nearest_entries(parts, shared, books[p])
                    weight = np.bincount(leaf, minlength=len(parts))
                    np.add.at(total[p], code, np.column_stack([weight, parts * weight[:, None]]))
        for p, sums in enumerate(total):
            used = np.flatnonzero(sums[:, 0])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), p)), pa.array(used), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["part", "entry", "sums"])

    return run


def _codes(books: list[np.ndarray], width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digits = np.array([f"{k:02x}" for k in range(ENTRIES)])
        for batch in batches:
            for row in batch.to_pylist():
                code, error = "", 0
                for p, (parts, shared, leaf) in enumerate(_tries(row, width)):
                    nearest, distance = nearest_entries(parts, shared, books[p])
                    code = np.char.add(code, digits[nearest[leaf]])
                    error = error + distance[leaf]
                ids, labels = (pa.array(np.frombuffer(row[name], np.int64), mask=np.frombuffer(row[missing], bool))
                               for name, missing in (("vec_id", "missing"), ("label", "unlabelled")))
                yield pa.RecordBatch.from_arrays([ids, labels, pa.array(code.tolist(), pa.string()), pa.array(error)], ["vec_id", "label", "code", "error"])

    return run


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` of the rows whose ``embedding`` holds finite numbers only, scaled and rounded down."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.col("label") if "label" in vectors.columns else F.lit(None)
    return vectors.where(finite).select(F.col("vec_id").cast("long").alias("vec_id"), label.cast("long").alias("label"),
                                        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))


def fit_codebooks(tries: DataFrame, first: list[np.ndarray], width: int) -> list[np.ndarray]:
    """Codebooks after all rounds: entries become the rounded-down means of their parts; unused ones stay."""
    books = [book.copy() for book in first]
    for _ in range(ROUNDS):
        sums = tries.mapInArrow(_sums(books, width), "part long, entry long, sums array<long>")
        added = [F.sum(F.get("sums", F.lit(k))).alias(f"s{k}") for k in range(width + 1)]
        for row in sums.groupBy("part", "entry").agg(*added).collect():  # at most one row per codebook entry
            books[row[0]][row[1]] = np.array(row[3:], np.int64) // row[2]
    return books


def encode_vectors(vectors: DataFrame) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of vectors, ``vec_id, label, code, error, label_error``, and the four codebooks they refer to.

    ``vectors`` has ``vec_id``, ``embedding`` and perhaps a whole-number ``label``. Rows whose embedding is null, or
    holds a null or a number that is not finite, are left out. Shorter vectors count as ending in zeros, up to the
    longest length and a multiple of four. ``code`` has two hexadecimal digits for each quarter, ``error`` is the
    squared distance to what the code stands for, and ``label_error`` its sum over the label. Codebooks start from the
    256 smallest ``vec_id``, or all if fewer. Vectors so large that a squared distance may pass 64 bits are an error.
    """
    whole = whole_vectors(vectors)
    size, most, rows = whole.agg(F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", lambda x: F.abs(x)))), F.count(F.lit(1))).first()
    width = max(-(-(size or 0) // PARTS), 1)
    if 4 * width * PARTS * (most or 0) ** 2 >= 1 << 63 or (most or 0) * rows >= 1 << 63:
        raise ValueError(f"components up to {most / SCALE:g} are too large for exact sums")
    start = np.zeros((0, PARTS * width), np.int64)
    for row in whole.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).collect():
        start = np.vstack([start, np.pad(np.array(row["vector"], np.int64), (0, PARTS * width - len(row["vector"])))])
    tries, _ = materialize(whole.mapInArrow(_pack(width), _TRIES))
    books = fit_codebooks(tries, np.split(start, PARTS, axis=1), width)
    coded, _ = materialize(tries.mapInArrow(_codes(books, width), "vec_id long, label long, code string, error long"))
    release(tries)
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("_size"))
    return attach(coded, labels, "label", "_size", rows).drop("_size"), books


def decode_vectors(codes: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """Adds ``decoded``, the approximate vector that each ``code`` stands for."""
    entries = [F.lit([[x / SCALE for x in entry] for entry in book.tolist()]) for book in books]
    part = [F.get(entry, F.conv(F.substring("code", 2 * p + 1, 2), 16, 10).cast("int")) for p, entry in enumerate(entries)]
    return codes.withColumn("decoded", F.flatten(F.array(*part)))
