"""The jobs over a folder of tables, against plain versions of what they report."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest

import corpus_pipeline
from headway.llm import queries

DOCS = "doc_id long, text string, lang string, source string, row long"
WINDOW = 10


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def invented_texts() -> list[str | None]:
    """Texts with invented credentials and personal data, whole and broken off."""
    rng = random.Random(3)
    parts = ["password: hunter22", "API_KEY='abc.def-123'", "token=", "secret = ab1", "AKIA" + "Q7" * 9, "AKIA12", "0f" * 13, "é", " ", "\n", "the cat",
             "jo@example.com", "a.b@x", "10.0.0.1", "10.0.0.256", "1.2.3.4.5", "4111 1111 1111 1111", "4111 1111 1111 1112", "+49 (30) 1234-5678", "+1 23", ":", "\"", "7"]
    return [None, "", " \t\n", *["".join(rng.choices(parts, k=rng.randrange(1, 9))) for _ in range(300)]]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("texts"))
    rng = random.Random(4)
    words = [f"w{i}" for i in range(9)]
    said = [" ".join(rng.choices(words, k=60)) for _ in range(3)]
    texts = invented_texts() + said + ["Und " + said[0], said[1].upper() + " end", " ".join(said)]
    rows = [(i, t, ["en", "de", None][i % 3], "site", i) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    items = [("b", said[0][30:90]), ("a", said[1]), ("none", None), ("short", "the cat"), ("empty", "")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, i % 7 == 0) for i in range(0, len(rows), 2)], "doc_id long, toxic boolean").selectExpr(
        "doc_id", "cast(toxic as int) as toxic").write.parquet(f"{folder}/labels.parquet")
    return folder


def texts_of(spark, root):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}


def luhn(digits: str) -> bool:
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in twice) % 10 == 0


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


SECRETS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}
PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m[0])) <= 15),
}


@pytest.mark.parametrize("job, kinds", [(queries.document_secrets, SECRETS), (queries.document_personal_data, PERSONAL)])
def test_plain_spans_and_their_digest(spark, root, job, kinds):
    texts, seen = texts_of(spark, root), 0
    rows = job(spark, root).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        found = [(m.start(), k, name, m.end()) for k, (name, (form, holds)) in enumerate(kinds.items())
                 for m in re.finditer(form, texts[r.doc_id]) if holds(m)]
        spans = [f"{name}:{start}:{end}" for start, _, name, end in sorted(found)]
        assert [r[f"n_{name}"] for name in kinds] == [sum(x[2] == name for x in found) for name in kinds]
        assert r.base_sha256 == sha(",".join(spans))
        assert set(spans) <= set(r.spans.split(","))
        seen += len(spans)
    assert seen > 100


def test_benchmark_overlap(spark, root):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item, text in spark.read.parquet(f"{root}/benchmark.parquet").collect():
        own = words(text)
        for i in range(max(1, len(own) - WINDOW + 1) if own else 0):
            windows.setdefault(tuple(own[i : i + WINDOW]), set()).add(item)
    texts = texts_of(spark, root)
    rows = queries.benchmark_overlap(spark, root).collect()
    for r in rows:
        own, hit, items = words(texts[r.doc_id]), set(), set()
        for window, of in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    items |= of
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(own), len(hit), len(items), bool(hit))
        assert r.items_sha256 == sha(",".join(sorted(items)))
    assert sum(r.contaminated for r in rows) >= 5 and len(rows) == len(texts)


def test_models_hold_out_a_fold(spark, root):
    texts = texts_of(spark, root)
    languages = queries.document_languages(spark, root).collect()
    toxicity = queries.document_toxicity(spark, root).collect()
    assert len(languages) == len(toxicity) == len(texts)
    for r in languages:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert r.lang_pred in ("en", "de", "und") and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in texts[r.doc_id]))
    for r in toxicity:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)


def test_each_stage_keeps_the_columns_and_clean_documents(spark, root):
    texts = texts_of(spark, root)
    clean = "a clean text that no other document holds and that is not in any benchmark at all"
    odd = [(None, clean, None, None, -1), (5, "another " + clean[8:], "en", None, -2), (5, None, None, None, -3), (5, "", "en", "x", -3)]
    docs = spark.read.parquet(f"{root}/documents.parquet").unionByName(spark.createDataFrame(odd, DOCS))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns, name
        rows = {r.row: r.text for r in kept.collect()}
        # the two clean texts differ in two of many words, too few to be near copies
        assert {-1, -2} <= set(rows), name
        if name == "language":
            assert set(rows) - {-1, -2} == {i for i, t in texts.items() if any(c.isalpha() for c in t)}
        if name == "secrets":
            form, holds = SECRETS["assign"]
            assert len(rows) == len(texts) + 3
            for i, text in texts.items():
                others = re.sub(form, lambda m: "" if holds(m) else m[0], text)
                assert (rows[i] or "").count("hunter22") <= others.count("hunter22")
        empty = stage(spark, docs.limit(0), root)
        assert empty.columns == docs.columns and empty.count() == 0, name
