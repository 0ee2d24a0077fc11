"""Secret scans through nested encodings.

Credentials are searched for in the plain text, then in everything that it
encodes. A worklist takes each layer in turn, scans it, and unwraps the URL
escapes, Unicode escapes, base64 runs and compressed data in it, until no new
layer appears. Every find is mapped to the characters of the source that hold it.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.columns import quoted, with_results
from headway.llm.spans import Mapped, Span, added, masking, span_finder

KINDS = ["assign", "access", "hex"]
#: Compressed data is read and unpacked in pieces, whose texts overlap. A base64 run in it that is cut is read again
#: from its start, up to a length that fits in memory; of a longer one, the rest is read as text.
PART_BYTES, PIECE_BYTES, OVERLAP_BYTES, LONGEST_RUN = 64 << 10, 4 << 20, 64 << 10, 16 << 20
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPE = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|\\u\{[0-9A-Fa-f]{1,6}\}|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};)+")
_CODE = re.compile(r"[0-9A-Fa-f]+")
# lines may be indented or quoted; words of a sentence below the last line are no part of it
_WRAPPED = r"[A-Za-z0-9+/_-]{16,}+(?:[\x20\t]*\r?\n[\x20\t>#*]*[A-Za-z0-9+/_-]++(?![\x20\t]+[^\s]))*+={0,2}"
_BASE64, _RUN_BYTES = re.compile(_WRAPPED), re.compile(_WRAPPED.encode())
_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
#: What a decoded text has if it shows or encodes a credential.
_TELLING = re.compile(r"[A-Za-z0-9+/_-]{16}|%[0-9A-Fa-f]{2}|\\[ux]|&#|passw|secret|token|api_?key", re.IGNORECASE)


def scan_plain(text: str) -> list[Span]:
    """Credentials in a text as it stands, in order of start and kind."""
    found = []
    low = text.lower()
    if any(k in low for k in _KEYWORDS):
        found += [(*m.span(), 0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), 1) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(*m.span(), 2) for m in _HEX.finditer(text)]
    return [(a, b, KINDS[k], "") for a, b, k in sorted(found, key=lambda f: (f[0], f[2]))]


def _unescaped(m: re.Match) -> str:
    return bytes.fromhex(m[0].replace("%", "")).decode("utf-8", "surrogateescape")


def _characters(m: re.Match) -> str | None:
    codes = []
    for part in re.findall(r"\\u\{[^}]*\}|\\.[0-9A-Fa-f]+|&#[^;]*;", m[0]):
        decimal = part.startswith("&#") and part[2] not in "xX"
        codes.append(int(part[2:-1]) if decimal else int(_CODE.search(part, 3 if part[1] == "#" else 2)[0], 16))
    if max(codes) > 0x10FFFF:
        return None
    # two escapes may stand for one character beyond the first 65,536
    text = "".join(map(chr, codes)).encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")
    return text


def _unpacker(data: bytes):
    """What unpacks data that begins as gzip, zlib, bzip2 or xz do; None for other data."""
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and len(data) > 2 and int.from_bytes(data[:2]) % 31 == 0:
        return zlib.decompressobj(47)
    if data[:3] == b"BZh":
        return bz2.BZ2Decompressor()
    return lzma.LZMADecompressor() if data[:6] == b"\xfd7zXZ\0" else None


class Unpacked:
    """The content of compressed data, in pieces, through all streams joined in it; damaged data ends where the damage is."""

    def __init__(self, parts: Iterable[bytes]):
        self.parts = parts
        #: bytes unpacked so far, whether they were intact, and where joined streams begin whose content begins with plain text
        self.used, self.intact, self.joints = 0, True, []

    def __iter__(self) -> Iterator[bytes]:
        opened, given, read, begins, fresh = None, b"", 0, 0, True
        for part in self.parts:
            given, read = given + part, read + len(part)
            while given:
                if opened is None:
                    given = given.lstrip(b"\0")  # streams may be padded
                    if len(given) < 6:
                        break
                    if (opened := _unpacker(given)) is None:
                        return
                    begins, fresh = read - len(given), True
                more = True
                while more and not opened.eof:
                    try:
                        piece = opened.decompress(given, PIECE_BYTES)
                    except (zlib.error, OSError, lzma.LZMAError):
                        self.intact = False
                        return
                    given = getattr(opened, "unconsumed_tail", b"")
                    more = bool(given) or len(piece) == PIECE_BYTES or not getattr(opened, "needs_input", True)
                    self.used = read
                    if piece:
                        if fresh and (opened.eof or len(piece) >= 16) and not (_unpacker(piece) or _RUN_BYTES.match(piece)):
                            self.joints.append(begins)
                        fresh = False
                        yield piece
                if opened.eof:
                    given, opened = opened.unused_data, None
                    self.used = read - len(given)


def _parts(data: bytes, at: int) -> Iterator[bytes]:
    """The data from ``at`` on; the first parts are small, as most compressed records are."""
    size = 1 << 10
    while at < len(data):
        yield data[at : at + size]
        at, size = at + size, min(2 * size, PART_BYTES // 4)


def _content(pieces: Iterator[bytes]) -> tuple[Iterator[bytes], int]:
    """Unpacked data, unpacked further while it is compressed itself, and how often it was."""
    seen = set()
    while True:
        first = b""
        for piece in pieces:
            first += piece
            if len(first) >= PART_BYTES:
                break
        pieces = chain([first], pieces)
        trial = Unpacked([first[:PART_BYTES]])
        shown = any([len(x) > 0 for x in trial]) or first.startswith((b"BZh", b"\xfd7zXZ\0"))  # these unpack whole blocks only
        if first in seen or not shown or not trial.intact:
            return pieces, len(seen)
        seen.add(first)
        pieces = iter(Unpacked(pieces))


def _texts(pieces: Iterator[bytes]) -> Iterator[str]:
    """Unpacked data as texts that overlap, so that what the end of one cuts is whole in the next."""
    held, fresh = b"", 0
    for piece in pieces:
        held, fresh = held + piece, fresh + len(piece)
        if fresh < max(PIECE_BYTES, len(held) // 2):
            continue
        yield held.decode("utf-8", "surrogateescape")
        cut = max(0, len(held) - OVERLAP_BYTES)
        for run in _RUN_BYTES.finditer(held):
            if run.start() < cut and run.end() == len(held):
                cut = run.start() if len(held) - run.start() <= LONGEST_RUN else cut - (cut - run.start()) % 4
        held, fresh = held[cut:], 0
    if fresh:
        yield held.decode("utf-8", "surrogateescape")


def _bytes(run: str) -> bytes:
    """What base64 characters stand for; a single last one stands for nothing."""
    run = run.replace("-", "+").replace("_", "/")
    return base64.b64decode(run[: len(run) - (len(run) % 4 == 1)] + "=" * (-len(run) % 4 % 3))


def _blocks(text: str, start: int, end: int) -> Iterator[list[tuple[int, int]]]:
    """The lines of wrapped base64: no line reaches further than the one before."""
    block, reach = [], 0
    for m in _LINE.finditer(text, start, end):
        width = m.end() - text.rfind("\n", 0, m.start())
        if block and (width > reach or m[0].startswith(("H4sI", "QlpoOT", "/Td6WFo"))):
            yield block
            block = []
        block.append(m.span())
        reach = width
    yield block


@dataclass(eq=False)
class Run:
    """Joined lines of base64, with the source places of each line and where it ends in ``text``."""

    text: str
    starts: np.ndarray
    ends: np.ndarray
    stops: np.ndarray
    decoded: dict[int, bytes] = field(default_factory=dict)

    def data(self, at: int) -> tuple[bytes, int]:
        """Bytes, and the place in them from which they are what the characters from ``at`` on stand for."""
        if at % 4 not in self.decoded:
            self.decoded[at % 4] = _bytes(self.text[at % 4 :])
        return self.decoded[at % 4], at // 4 * 3


@dataclass(frozen=True)
class Packed:
    """Compressed data in a run: the line that it begins with, the place of that line in the run's text, and how it is encoded."""

    run: Run
    line: int
    at: int
    how: str

    @property
    def key(self) -> tuple[str, int]:
        """Equal for equal data, wherever it stands."""
        return self.run.text, self.at

    def source(self, used: int) -> tuple[int, int]:
        """The source place of the lines that hold the first ``used`` bytes."""
        last = int(np.searchsorted(self.run.stops, self.at - (-4 * used // 3)))
        return int(self.run.starts[self.line]), int(self.run.ends[min(max(last, self.line), len(self.run.ends) - 1)])


def _unwrapped(layer: Mapped, block: list[tuple[int, int]], how: str) -> Iterator[Mapped | Packed]:
    """What lines of base64 hold: texts, each character standing for the lines it comes from, and compressed data."""
    joined = "".join(layer.text[a:b] for a, b in block).rstrip("=")
    if len(joined) < 16:
        return
    starts, ends = layer.start[[a for a, _ in block]], layer.end[[b - 1 for _, b in block]]
    stops = np.cumsum([b - a for a, b in block])
    run, begun = Run(joined, starts, ends, stops), set()
    for k, at in enumerate([0, *stops[:-1].tolist()]):
        if _unpacker(_bytes(joined[at : at + 8])):
            yield Packed(run, k, at, how)
        # a word before the first line shifts what follows it, so each shift is read once
        if at % 4 in begun:
            continue
        begun.add(at % 4)
        data, first = run.data(at)
        text = data[first:].decode("utf-8", "surrogateescape")
        if _TELLING.search(text):
            code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
            # bytes that are no text stand as one surrogate each
            size = np.where((code >> 10) == 0x37, 1, 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000))
            after = np.cumsum(size)
            first, last = (np.searchsorted(stops, at + x, side="right") for x in ((after - size) * 4 // 3, (after - 1) * 4 // 3 + 1))
            yield Mapped(text, starts[first], ends[last], np.ones(len(text), bool))


def _encoded(text: str) -> tuple[list[Span], list[Packed]]:
    """Credentials in all that a text encodes, and the compressed data in it, which is not opened."""
    found: list[Span] = []
    packed: list[Packed] = []
    layers, seen = [(Mapped(text), "")], {(0, len(text), text)}
    while layers:
        layer, how = layers.pop()
        if how:
            for start, end, kind, _ in scan_plain(layer.text):
                a, b, rewritten = layer.source(start, end)
                if rewritten:
                    found.append((a, b, kind, how))
        inner = []
        for mark, pattern, by, name in (("%", _PERCENT, _unescaped, "url"), (("\\", "&#"), _ESCAPE, _characters, "unicode")):
            if any(m in layer.text for m in mark) and (new := layer.replaced(pattern, by)):
                inner.append((new, f"{how}>{name}" if how else name))
        name = f"{how}>base64" if how else "base64"
        for m in _BASE64.finditer(layer.text):
            for block in _blocks(layer.text, *m.span()):
                for new in _unwrapped(layer, block, name):
                    packed.append(new) if isinstance(new, Packed) else inner.append((new, name))
        for new, name in inner:
            place = (int(new.start[0]), int(new.end[-1]), new.text) if new.text else (0, 0, "")
            if place not in seen:
                seen.add(place)
                layers.append((new, name))
    return found, packed


def scan_layers(text: str) -> list[Span]:
    """Credentials in a text and in all that it encodes, in order of start and kind.

    ``how`` names the encodings around a find. What the plain text shows is
    always listed; an encoded find is added unless one of its kind covers it.
    """
    base = scan_plain(text)
    found, packed = _encoded(text)
    # by compressed data: kinds found in it and how, compressed data in it, its length, and the streams joined to it
    shown: dict[tuple[str, int], tuple[set[tuple[str, str]], dict[tuple[str, int], str], int, list[int]]] = {}
    # what was read as the continuation of earlier data is not read again
    joined: set[tuple[Run, int]] = set()
    todo = packed[::-1]
    while todo:
        p = todo.pop()
        if (p.run, p.at) in joined:
            continue
        if p.key not in shown:
            unpacked, finds, inner = Unpacked(_parts(*p.run.data(p.at))), set(), []
            pieces, further = _content(iter(unpacked))
            way = "compressed" + ">compressed" * further
            for piece in _texts(pieces):
                more, deeper = _encoded(piece)
                finds |= {(kind, ">".join(filter(None, [way, how]))) for _, _, kind, how in scan_plain(piece) + more}
                inner += deeper
            joints = [] if further else [x for x in unpacked.joints if x]
            shown[p.key] = finds, {x.key: f"{way}>{x.how}" for x in inner}, unpacked.used, joints
            todo += inner[::-1]
        joined |= {(p.run, p.at + x // 3 * 4) for x in shown[p.key][3] if x % 3 == 0}
    for p in packed:
        if (p.run, p.at) in joined:
            continue
        reached, near = {p.key: p.how}, [p.key]
        while near:
            at = near.pop()
            for data, how in shown[at][1].items():
                if data not in reached and data in shown:
                    reached[data] = f"{reached[at]}>{how}"
                    near.append(data)
        start, end = p.source(shown[p.key][2])
        found += [(start, end, kind, f"{way}>{how}") for data, way in reached.items() for kind, how in shown[data][0]]
    if not found:
        return base
    return sorted(added(base, found), key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``, the credentials in the whole of every ``text``, to the documents.

    Each has ``start`` and ``end`` (characters, end exclusive), ``kind``
    (``assign``, ``access`` or ``hex``) and ``how`` it was encoded, empty for plain text.
    A null or empty text has none. An input column named ``secrets`` is replaced.
    """
    return with_results(docs, F.struct(span_finder(scan_layers)("text").alias("secrets")), ["secrets"])


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The documents with each credential in ``text`` replaced by its kind in brackets."""
    return docs.select(*[masking(scan_layers)("text").alias("text") if c == "text" else quoted(c) for c in docs.columns])
