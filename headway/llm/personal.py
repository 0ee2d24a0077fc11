"""Personal data: e-mail and IP addresses, payment cards and phone numbers.

Identifiers are found in the plain text, and again after small transducers have
undone common disguises: look-alike and full-width characters, invisible
characters, spelled-out digits, and "at" and "dot" in place of signs. Every
rewritten character knows its source characters, so a disguised find is
reported where it stands in the source.
"""

from __future__ import annotations

import re
import unicodedata
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.columns import quoted, with_results
from headway.llm.spans import Mapped, Span, added, masking, span_finder

KINDS = ["email", "ip", "card", "phone"]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# a match can only begin where a run of digits does, as matches take whole runs
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"(?<![0-9])[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_ASCII = re.compile(r"[^\x00-\x7F]")
_DIGIT = re.compile(r"[0-9]")

DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
          "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
# Cyrillic and Greek letters that look like Latin ones, and the ones they look like
LOOKALIKES = dict(zip("аеорсухіјѕԁһкмтвнАЕОРСУХІЈЅКМТВНαοινρυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                      "aeopcyxijsdhkmtbhAEOPCYXIJSKMTBHaoivpuABEZHIKMNOPTYX"))

_NUMBER = "(?:[0-9]|zero|oh|one|two|three|four|five|six|seven|eight|nine)"
_SPELLED = re.compile(rf"(?<![A-Za-z0-9])\+?{_NUMBER}(?:[\x20,.-]{{0,2}}{_NUMBER}){{6,}}(?![A-Za-z])", re.IGNORECASE)
_NUMBERS = re.compile(rf"{_NUMBER}(?:[\x20,.-]{{0,2}}{_NUMBER}){{6}}")
_WORD = re.compile("|".join(DIGITS), re.IGNORECASE)
_OPEN, _CLOSE = r"\s{0,3}[\[({<]\s?", r"\s?[\])}>]\s{0,3}"
_BRACKETED = re.compile(rf"{_OPEN}(at|dot)\b{_CLOSE}", re.IGNORECASE)
# written-out signs also stand in plain sentences, so the name must end in a country code or a common ending
_SPOKEN = re.compile(r"(?<![\w.%+-])\w(?:[\w.%+-]{0,62}\w)?(?:\x20at\x20|@)[\w-]{1,63}(?:(?:\x20dot\x20|\.)[\w-]{1,63}){0,8}"
                     r"(?:\x20dot\x20|\.)(?:com|org|net|edu|gov|mil|int|info|biz|name|app|dev|[a-z]{2})(?!\w)", re.IGNORECASE)
_SIGN = re.compile(r"\x20(at|dot)\x20", re.IGNORECASE)
_SIGN_WORD = re.compile(r"(?<![a-z0-9])(?:at|dot)(?![a-z0-9])")
# four numbers joined by dots, which may be written out, as may the digits
_SAID = rf"{_NUMBER}(?:[\x20-]?{_NUMBER}){{0,2}}"
_ADDRESS = re.compile(rf"(?<![A-Za-z0-9.+])(?:{_SAID}(?:\x20dot\x20{_SAID}){{3}}|{_NUMBER}{{1,3}}(?:(?:\x20dot\x20|\.){_NUMBER}{{1,3}}){{3}})(?![A-Za-z0-9]|\.[0-9])", re.IGNORECASE)
_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_JOINT = re.compile(rf"[\x20,-]*(?<![0-9.+]){_OCTET}(?:\.{_OCTET}){{3}}(?![0-9]|\.[0-9])[\x20,-]*|(?<=[0-9])[\x20,.-]+(?=[0-9])")


def luhn(digits: str) -> bool:
    """Whether a digit string has a valid check digit."""
    total = sum(int(d) if i % 2 == 0 else (int(d) * 2 - 9 * (int(d) > 4)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses, each found from its sign: linear however long the runs are."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            free = m.end()
            found.append((start, free))
        at = text.find("@", max(at + 1, free))
    return found


def scan_plain(text: str) -> list[Span]:
    """Identifiers in a text as it stands, in order of start and kind."""
    found = [(a, b, 0) for a, b in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in m[0].split("."))):
                found.append((*m.span(), 1))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((*m.span(), 2))
        if "+" in text:
            found += [(*m.span(), 3) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return [(a, b, KINDS[k], "") for a, b, k in sorted(found, key=lambda f: (f[0], f[2]))]


@cache
def _disguised() -> tuple[dict[str, str], np.ndarray]:
    """Characters that stand for an ASCII one, or for nothing, and what they stand for."""
    to = {c: "" for c in "­​‌‍⁠﻿"} | LOOKALIKES
    for c in map(chr, range(0x80, 0x20000)):
        plain = unicodedata.normalize("NFKC", c)
        if len(plain) == 1 and "!" <= plain <= "~" and plain != c:
            to[c] = plain
        elif (digit := unicodedata.decimal(c, None)) is not None:
            to[c] = str(digit)
    to.pop("ª", None), to.pop("º", None)
    known = np.zeros(0x110000, bool)
    known[[ord(c) for c in to]] = True
    return to, known


def _numerals(text: str) -> str:
    return _WORD.sub(lambda w: DIGITS[w[0].lower()], text)


def _digits(m: re.Match) -> str:
    """A number with its digits together; IP addresses in it stay apart and keep their dots."""
    return _JOINT.sub(lambda x: x[0] if _DIGIT.search(x[0]) else "", _numerals(m[0])) if _WORD.search(m[0]) else m[0]


def _address(m: re.Match) -> str:
    parts = re.split(r"\x20dot\x20|\.", m[0], flags=re.IGNORECASE)
    return ".".join(re.sub(r"[\x20-]", "", _numerals(part)) for part in parts)


def _sign(m: re.Match) -> str:
    return "@" if m[1].lower() == "at" else "."


def undisguised(text: str) -> Mapped | None:
    """The text without disguises, mapped to its source; None if it has none."""
    layer = Mapped(text)
    low = text.lower()
    if not text.isascii():
        to, known = _disguised()
        at = known[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
        if at.any():
            layer = layer.replaced(_NOT_ASCII, lambda m: to.get(m[0])) or layer
            low = layer.text.lower()
    layer = layer.replaced(_ADDRESS, _address) or layer
    if _NUMBERS.search(low):
        layer = layer.replaced(_SPELLED, _digits) or layer
    if _SIGN_WORD.search(low):
        layer = layer.replaced(_BRACKETED, _sign) or layer
        layer = layer.replaced(_SIGN, _sign, within=_SPOKEN) or layer
    return layer if layer.text != text else None


def scan_disguised(text: str) -> list[Span]:
    """Identifiers in a text, disguised ones too, in order of start and kind.

    What the plain text shows is always listed, with an empty ``how``; a
    ``disguised`` find is added unless one of its kind covers it.
    """
    base = scan_plain(text)
    layer = undisguised(text)
    if layer is None:
        return base
    found = []
    for start, end, kind, _ in scan_plain(layer.text):
        a, b, rewritten = layer.source(start, end)
        if rewritten:
            found.append((a, b, kind, "disguised"))
    return sorted(added(base, found), key=lambda s: (s[0], KINDS.index(s[2]), s[1])) if found else base


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``personal``, the identifiers in the whole of every ``text``, to the documents.

    Each has ``start`` and ``end`` (characters, end exclusive), ``kind`` (``email``,
    ``ip``, ``card`` or ``phone``) and ``how``, empty for plain text. A null or empty
    text has none. An input column named ``personal`` is replaced.
    """
    return with_results(docs, F.struct(span_finder(scan_disguised)("text").alias("personal")), ["personal"])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with each identifier in ``text`` replaced by its kind in brackets."""
    return docs.select(*[masking(scan_disguised)("text").alias("text") if c == "text" else quoted(c) for c in docs.columns])
