"""Exact copies against brute force, and the index as documents come and go."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from headway.llm.exact_copies import ENTRY, DigestFilter, build_index, exact_copies, live_texts, text_digests, update_index
from headway.llm.skew import attach

FORM = "doc_id long, text string, digest string, `row` int"  # the last two clash with names used inside


def expected(rows: list[tuple]) -> list[tuple]:
    groups: dict[str, list[int]] = {}
    for at, (_, text) in enumerate(rows):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append(at)
    out = []
    for plain, members in groups.items():
        best = min(members, key=lambda at: (-len(rows[at][1] or ""), rows[at][0] is None, rows[at][0] or 0, at))
        digest = hashlib.sha256(plain.encode()).hexdigest()
        out += [(rows[at][0], rows[best][0], len(members), at == best, digest) for at in members]
    return sorted(out, key=str)


def test_equal_texts(spark):
    rng = random.Random(1)
    words = ["a", "b", "é", "\U0001F600", " "]
    rows = [(i, rng.choice([" ", "\t", "\n", "\x0b", ""]).join(rng.choices(words, k=rng.randrange(5)))) for i in range(600)]
    rows += [(i, "same text") for i in range(600, 1000)]  # one text that a third of the rows share
    rows += [(None, "same  text"), (3, None), (3, None), (None, None), (None, "x" * 100_000), (2, ""), (2, " ")]
    docs = spark.createDataFrame([(*row, "d", 1) for row in rows], FORM).coalesce(1)
    assert sorted(map(tuple, exact_copies(docs).collect()), key=str) == expected(rows)
    assert exact_copies(docs.limit(0)).count() == 0


def test_filter_grows_and_forgets():
    rng = np.random.default_rng(2)
    entries = np.zeros(5000, ENTRY)
    entries["digest"], entries["copies"] = rng.integers(0, 2**63, (5000, 4)), 1
    entries["digest"][:6, :2] = entries["digest"][0, :2]  # equal marks and places: only the stored digests tell them apart
    index = DigestFilter(np.zeros(0, ENTRY))
    for at in range(0, 5000, 700):
        index.add(entries[at : at + 700])
    every = entries["digest"]
    assert (index.entries["digest"][index.find(every)] == every).all()
    index.remove(every[:3000])
    assert (index.find(every[:3000]) < 0).all() and (index.find(every[3000:]) >= 0).all()


def test_documents_come_and_go(spark):
    def table(*rows):
        return spark.createDataFrame(list(rows), "doc_id long, text string")

    def live(index):
        return {(r.doc_id, r.copies) for r in live_texts(index).collect()}

    index = build_index(text_digests(table((1, "a b"), (2, "ab"), (3, "c"))), 3)
    assert live(index) == {(1, 2), (3, 1)}
    index = update_index(index, added=table((4, "a  b"), (5, "d")), removed=table((2, "ab"), (3, "c"), (9, "never there")))
    assert live(index) == {(4, 3), (5, 1)}
    assert live(update_index(index, added=table((6, "c")))) == {(4, 3), (5, 1), (6, 1)}
    assert live(update_index(index)) == live(index)


def test_rows_of_frequent_and_rare_keys(spark, monkeypatch):
    monkeypatch.setattr("headway.llm.skew.SENT_KEYS", 4)
    rows = spark.createDataFrame([(i, None if i % 2 else i % 20) for i in range(100)], "id int, k int")
    values = rows.groupBy("k").count()
    assert {(r.id, r["count"]) for r in attach(rows, values, "k", "count", 100).collect()} == {(i, 50 if i % 2 else 5) for i in range(100)}
