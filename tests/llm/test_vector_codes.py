"""Vector codes against plain clustering by whole numbers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from headway.llm import vector_codes
from headway.llm.vector_codes import decode_vectors, encode_vectors, nearest_entries, trie


def expected(rows: list[tuple], width: int) -> tuple[dict, list]:
    kept = [(i, label, [math.floor(1024 * x) for x in v] + [0] * (4 * width - len(v))) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda row: (row[0] is None, row[0], row[2]))
    parts = [np.array([row[2][p * width : (p + 1) * width] for row in kept], dtype=object) for p in range(4)]
    books = [part[:256].copy() for part in parts]

    def assign(part, book):
        distance = ((part[:, None] - book[None]) ** 2).sum(axis=2).astype(np.int64)
        return distance.argmin(axis=1), distance.min(axis=1)

    for _ in range(4):
        for part, book in zip(parts, books):
            code, _ = assign(part, book)
            for entry in set(code.tolist()):
                book[entry] = [sum(column) // len(column) for column in part[code == entry].T.tolist()]
    found = [assign(part, book) for part, book in zip(parts, books)]
    error = sum(distance for _, distance in found)
    labels: dict = {}
    for row, e in zip(kept, error):
        labels[row[1]] = labels.get(row[1], 0) + int(e)
    rows = [(row[0], row[1], "".join(f"{found[p][0][at]:02x}" for p in range(4)), int(error[at]), labels[row[1]]) for at, row in enumerate(kept)]
    return rows, [book.tolist() for book in books]


@pytest.mark.parametrize("spread, lengths", [(0.002, [8]), (0.3, [8, 5, 0]), (1000.0, [8])])
def test_codes(spark, monkeypatch, spread, lengths):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=lengths[i % len(lengths)]) * spread).tolist(), [None, 1, 2][i % 3]) for i in range(700)]
    rows += [(700 + i, rows[300][1], 1) for i in range(300)]  # one vector that many rows share
    rows += [(2000, None, 1), (2001, [0.5, None], 1), (2002, [float("nan")] * 8, 1), (2003, [float("-inf")] * 8, None)]
    table = spark.createDataFrame([(*row, "x") for row in rows[::-1]], "vec_id long, embedding array<double>, label int, code string")
    coded, books = encode_vectors(table)
    want, want_books = expected(rows, 2)
    assert sorted(map(tuple, coded.select("vec_id", "label", "code", "error", "label_error").collect())) == sorted(want)
    assert [book.tolist() for book in books] == want_books
    decoded = decode_vectors(coded, books).where("vec_id = 5").first()
    assert decoded["decoded"] == [x / 1024 for p in range(4) for x in want_books[p][int(decoded["code"][2 * p : 2 * p + 2], 16)]]


def test_few_rows_and_none(spark):
    table = spark.createDataFrame([(1, [1.0] * 4), (None, [1.0] * 4), (1, [1.0] * 4)], "vec_id long, embedding array<float>")
    coded, _ = encode_vectors(table)
    assert sorted(map(str, coded.collect())) == sorted(map(str, coded.collect())) and {r.error for r in coded.collect()} == {0} and coded.count() == 3
    assert encode_vectors(table.limit(0))[0].count() == 0
    with pytest.raises(ValueError, match="too large"):
        encode_vectors(spark.createDataFrame([(1, [1e9] * 4)], "vec_id long, embedding array<double>"))


@pytest.mark.parametrize("most, rows, width", [(2, 5000, 6), (300, 3000, 16), (1 << 28, 500, 3), (1, 50, 1)])
def test_trie_gives_the_nearest_entry(most, rows, width):
    rng = np.random.default_rng(most)
    parts, entries = rng.integers(-most, most + 1, (rows, width)), rng.integers(-most, most + 1, (40, width))
    distinct, shared, leaf = trie(parts)
    assert (distinct[leaf] == parts).all() and len(distinct) == len(np.unique(parts, axis=0))
    code, error = nearest_entries(distinct, shared, entries)
    distance = ((distinct[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (code == distance.argmin(axis=1)).all() and (error == distance.min(axis=1)).all()
