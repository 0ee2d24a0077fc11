"""Marked places in texts: their Arrow form, listing, masking and offset maps."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: (start, end, kind, how): characters ``start`` to before ``end``; ``how`` is empty if found in the plain text.
Span = tuple[int, int, str, str]

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                                  T.StructField("kind", T.StringType()), T.StructField("how", T.StringType())]))
_ARROW = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("how", pa.string())]))


def span_finder(find: Callable[[str], list[Span]]):
    """An Arrow function that gives the spans of each text; a null text is empty."""

    @F.arrow_udf(SPANS)
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("start", "end", "kind", "how"), s)) for s in find(x or "")] for x in texts.to_pylist()], _ARROW)

    return found


def plain(spans: str) -> Column:
    """Those spans of a column that were found in the plain text."""
    return F.filter(spans, lambda s: s["how"] == "")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def masking(find: Callable[[str], list[Span]]):
    """An Arrow function that puts ``[KIND]`` in the place of every span; overlapping spans become one."""

    def masked(text: str | None) -> str | None:
        spans = sorted(find(text)) if text else []
        if not spans:
            return text
        out, at = [], 0
        for start, end, kind, _ in spans:
            if start >= at:
                out += [text[at:start], f"[{kind.upper()}]"]
            at = max(at, end)
        return "".join(out) + text[at:]

    @F.arrow_udf(T.StringType())
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([masked(x) for x in texts.to_pylist()], pa.string())

    return run


class Mapped:
    """A text rewritten from a source, with the source place of every character."""

    def __init__(self, text: str, start: np.ndarray | None = None, end: np.ndarray | None = None, new: np.ndarray | None = None):
        self.text = text
        self.start = np.arange(len(text)) if start is None else start
        self.end = np.arange(1, len(text) + 1) if end is None else end
        #: before each character, how many of the characters so far are rewritten
        self.new = np.zeros(len(text) + 1, int) if new is None else np.concatenate([[0], np.cumsum(new)])

    def replaced(self, pattern: re.Pattern, by: Callable[[re.Match], str | None], within: re.Pattern | None = None) -> Mapped | None:
        """Rewrite matches, or only those inside matches of ``within``; each new character
        stands for its whole match. None where nothing changes."""
        text, start, end, changed, at = [], [], [], [], 0
        was = np.diff(self.new) > 0
        places = [m.span() for m in within.finditer(self.text)] if within else [(0, len(self.text))]
        for m in (m for place in places for m in pattern.finditer(self.text, *place)):
            new = by(m)
            if new is None or new == m[0]:
                continue
            a, b = m.span()
            text += [self.text[at:a], new]
            start += [self.start[at:a], np.full(len(new), self.start[a])]
            end += [self.end[at:a], np.full(len(new), self.end[b - 1])]
            changed += [was[at:a], np.ones(len(new), bool)]
            at = b
        if not text:
            return None
        return Mapped("".join(text) + self.text[at:], *(np.concatenate([*x, rest[at:]]) for x, rest in
                                                        ((start, self.start), (end, self.end), (changed, was))))

    def source(self, start: int, end: int) -> tuple[int, int, bool]:
        """Source place of characters ``start`` to ``end``, and whether any of it was rewritten or left out."""
        a, b = int(self.start[start]), int(self.end[end - 1])
        return a, b, b - a != end - start or bool(self.new[end] > self.new[start])


def added(base: list[Span], more: list[Span]) -> list[Span]:
    """``base`` with those further spans that no span of the same kind covers."""
    out, reach = list(base), {}
    # by start, the longest first: a span is covered if one before it reaches as far
    for (start, _, further, how), end, kind in sorted([((s[0], -s[1], f, s[3]), s[1], s[2]) for f, spans in ((False, base), (True, set(more))) for s in spans]):
        if further and end > reach.get(kind, -1):
            out.append((start, end, kind, how))
        reach[kind] = max(end, reach.get(kind, -1))
    return out
