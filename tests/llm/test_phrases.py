"""Phrases against a plain count of all of them."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from headway.llm.phrases import collocations, frequent_phrases


def expected(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts: Counter = Counter()
    total: Counter = Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    candidates = {p: n for p, n in counts.items() if len(p) > 2 and n >= least}
    found: dict[str, list] = {}
    for (lang, *words), a in candidates.items():
        inside = (p for p in candidates if p[0] == lang and len(p) > len(words) + 1 and candidates[p] >= a)
        if any(list(p[i : i + len(words)]) == words for p in inside for i in range(1, len(p) - len(words) + 1)):
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
            cuts.append((1000 * a * total[lang] // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return sorted((lang, rank, phrase.decode(), -a, left, right, total[lang], -score) for lang, phrases in found.items()
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(phrases)[:top], 1))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(4)
    words = ["ka", "Lo", "mi", "é", "\U0001F600", "￮", "nu\r", "ter,", "van.", "\x00", "it's", "x y"]
    out = [("  ".join(rng.choices(words, weights=range(12, 0, -1), k=rng.randrange(60))), rng.choice(["x", "y", None, "und"])) for _ in range(400)]
    # made-up notices: one in many texts, one often in a single text that the sample may miss
    out += [(f"{w} this notice must stay with every copy {w}", "x") for w in rng.choices(words, k=60)]
    out += [("only here do these six words stand \t" * 45, "y")]
    return out + [(None, "x"), ("", None), (" . ", "z"), ("lonely", "z")]


@pytest.mark.parametrize("least, top", [(40, 25), (3, 2000)])
def test_collocations(spark, rows, least, top):
    docs = spark.createDataFrame([(*row, 1, "p") for row in rows], "text string, lang string, n int, phrase string")
    got = sorted(map(tuple, collocations(docs, least, top).collect()))
    assert got == expected(rows, least, top)


def test_no_texts(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert frequent_phrases(docs).count() == collocations(docs).count() == 0
