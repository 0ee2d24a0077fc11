"""Language identification with string kernels.

Two texts are as similar as the letter sequences they share: the blended
spectrum presence kernel counts the distinct sequences of one, two and three
characters found in both, over the geometric mean of how many each has. A
kernel ridge regression, one language against the rest, is fitted on Nyström
features, that is, on a text's kernel values with a set of landmark texts.
Scoring a batch is then two matrix products: presence of sequences by landmark,
and kernel values by language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.llm.columns import with_results

UNDETERMINED = "und"
_PIECE = 1 << 20


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_sequences(text: str) -> np.ndarray:
    """Sorted codes of the distinct sequences of one to three characters of a text.

    Case is ignored, and everything between letters counts as one space. A text
    without letters has none.
    """
    found = []
    for at in range(0, len(text), _PIECE):
        code = np.frombuffer(text[max(0, at - 2) : at + _PIECE].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        code = np.where(_letters()[code], code, 32).astype(np.uint64)
        code = np.concatenate([[32], code, [32]]).astype(np.uint64)
        code = code[np.concatenate([[True], (code[1:] != 32) | (code[:-1] != 32)])]
        if len(code) > 2:
            found.append(np.unique(code[:-2] << np.uint64(42) | code[1:-1] << np.uint64(21) | code[2:]))
    if not found:
        return np.zeros(0, np.uint64)
    threes = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
    # every sequence of two begins one of three, but for the closing letter and space
    twos = np.unique(np.concatenate([threes >> np.uint64(21), threes & np.uint64((1 << 42) - 1)]))
    ones = np.unique(twos >> np.uint64(21))
    return np.concatenate([ones, twos, threes])


@dataclass(frozen=True)
class LanguageModel:
    """``grams``: sorted sequences of the landmarks; ``present``: which landmark has which;
    ``sizes``: how many each landmark has; ``weights``: landmark by language."""

    languages: list[str]
    grams: np.ndarray
    present: np.ndarray
    sizes: np.ndarray
    weights: np.ndarray

    def kernel(self, texts: list[np.ndarray]) -> np.ndarray:
        """Kernel values of texts, given as letter sequences, with all landmarks."""
        has = np.zeros((len(texts), len(self.grams)), np.float32)
        for i, codes in enumerate(texts):
            at = np.searchsorted(self.grams, codes)
            at[at == len(self.grams)] = 0
            has[i, at[self.grams[at] == codes]] = 1
        sizes = np.array([max(1, len(codes)) for codes in texts])
        return (has @ self.present) / np.sqrt(np.outer(sizes, self.sizes))

    def predict(self, texts: list[np.ndarray]) -> tuple[list[str], np.ndarray]:
        """Best language and its share of the softmax over all languages' scores."""
        out = self.kernel(texts) @ self.weights
        odds = np.exp(5 * (out - out.max(axis=1, keepdims=True)))
        best = out.argmax(axis=1)
        return [self.languages[i] for i in best], odds[np.arange(len(texts)), best] / odds.sum(axis=1)


def _landmarks(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    grams = np.unique(np.concatenate(texts))
    present = np.zeros((len(grams), len(texts)), np.float32)
    for i, codes in enumerate(texts):
        present[np.searchsorted(grams, codes), i] = 1
    return grams, present, np.array([len(codes) for codes in texts], float)


def fit(texts: list[np.ndarray], labels: list[str], landmarks: int = 128, ridge: float = 0.1) -> LanguageModel:
    """Fit on letter sequences of labelled texts; the first texts of each language become landmarks."""
    languages = sorted(set(labels))
    label = np.array([languages.index(x) for x in labels])
    each = max(4, landmarks // len(languages))
    chosen = np.concatenate([np.flatnonzero(label == k)[:each] for k in range(len(languages))])
    grams, present, sizes = _landmarks([texts[i] for i in chosen])
    model = LanguageModel(languages, grams, present, sizes, np.zeros((len(chosen), len(languages))))
    kernel = np.concatenate([model.kernel(texts[i : i + 128]) for i in range(0, len(texts), 128)]).astype(float)
    values, vectors = np.linalg.eigh(kernel[chosen])
    kept = values > 1e-6 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    features = kernel @ whiten
    target = np.where(label[:, None] == np.arange(len(languages)), 1.0, -1.0)
    # all languages weigh the same, however many texts each has
    weight = (len(label) / len(languages) / np.bincount(label))[label][:, None]
    solved = np.linalg.solve(features.T @ (features * weight) + ridge * np.eye(features.shape[1]), features.T @ (target * weight))
    return LanguageModel(languages, grams, present, sizes, (whiten @ solved).astype(np.float32))


@F.arrow_udf(T.ArrayType(T.LongType()))
def _sequences(texts: pa.Array) -> pa.Array:
    return pa.array([letter_sequences(x or "").astype(np.int64) for x in texts.to_pylist()], pa.list_(pa.int64()))


def fit_languages(labelled: DataFrame, sample: int = 2000, landmarks: int = 128) -> LanguageModel | None:
    """Learn languages from ``text`` and ``lang`` of rows with a ``doc_id``.

    At most about ``sample`` texts, as many of each language as there are, are
    fitted on; they are chosen by a hash of ``doc_id``. Null labels and texts without letters
    teach nothing; without any usable row the result is None.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").count()
    each = max(8, sample // max(1, sizes.count()))
    order = F.xxhash64("doc_id")
    # twice as many as needed by chance, then the first of them: no language is gathered whole
    near = F.pmod(order, F.lit(1 << 30)) * F.col("count") < F.lit(2 * each * (1 << 30)).cast("double")
    # a row a language: without the hint all texts would be shuffled by language
    few = labelled.join(F.broadcast(sizes), "lang").where(near).withColumn("_order", order).drop("count")
    first = few.withColumn("_n", F.row_number().over(Window.partitionBy("lang").orderBy("_order", "doc_id"))).where(F.col("_n") <= each)
    rows = [(r.lang, np.array(r.grams, np.uint64)) for r in first.select("lang", "_n", _sequences("text").alias("grams")).orderBy("lang", "_n").collect()]
    rows = [r for r in rows if len(r[1])]
    return fit([r[1] for r in rows], [r[0] for r in rows], landmarks) if rows else None


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) for the whole of every ``text``.

    A null text, one without letters, or any text when there is no model, is
    ``und`` with score 0. Input columns named like the added ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for batch in batches:
            langs, scores = [], []
            for at in range(0, len(batch), 256):
                texts = [letter_sequences(x or "") for x in batch[at : at + 256].to_pylist()]
                known = [i for i, codes in enumerate(texts) if len(codes)] if model else []
                lang, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
                if known:
                    best, score[known] = model.predict([texts[i] for i in known])
                    for i, x in zip(known, best):
                        lang[i] = x
                langs += lang
                scores.append(score)
            score = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(score, pa.float64())], ["lang_pred", "score"])

    return with_results(docs, predicted("text"), ["lang_pred", "score"])
