"""Vectorised word scanning of Arrow text columns.

Texts are cut into words by byte class on their UTF-8 bytes, and every word
gets a 64-bit hash, all with NumPy on a few megabytes at a time. Word classes
never split a multi-byte character, as they treat all bytes from 0x80 alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1

SPACES = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(b for b in range(0x80) if not chr(b).isalnum()) + bytes(range(0x41, 0x5B))


def separators(chars: bytes) -> np.ndarray:
    """Lookup table over byte values: true for bytes inside words."""
    inside = np.ones(256, dtype=bool)
    inside[list(chars)] = False
    return inside


#: Words between white space.
BY_SPACE = separators(SPACES)
#: Words of lower-case letters, digits and non-ASCII characters.
ALPHANUMERIC = separators(NOT_ALPHANUMERIC)


@dataclass
class Words:
    """The words of a run of texts.

    ``data`` holds the texts' bytes; word ``i`` is ``data[start[i]:end[i]]``,
    belongs to text ``row[i]`` and hashes to ``key[i]``. ``first`` has, for
    each text and one past the last, the index of its first word.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    key: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.start)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, up to exponent ``n``."""
    if len(_powers[0]) <= n:
        size = max(n + 1, CHUNK_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def text_chunks(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, offsets)`` for runs of texts of about ``most`` bytes; nulls are empty.

    A longer text makes a run of its own, so no text is ever cut.
    """
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        yield at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def scan(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, lower: bool = False, cuts: np.ndarray | None = None) -> Words:
    """Cut texts into words; with ``lower``, A-Z count as a-z; ``cuts`` marks bytes before which words also part."""
    rows = len(offsets) - 1
    if lower:
        data = np.where((data >= 65) & (data <= 90), data | 32, data)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, none, none.astype(np.uint64), np.zeros(rows + 1, np.int64))
    within = inside[data]
    begins, ends = within.copy(), within.copy()
    begins[1:] &= ~within[:-1]
    ends[:-1] &= ~within[1:]
    if cuts is not None:
        begins |= cuts & within
        ends[:-1] |= cuts[1:] & within[:-1]
    # a text's last and first words are apart even where no separator stands between two texts
    edge = offsets[:-1][np.diff(offsets) > 0]
    begins[edge] = within[edge]
    ends[edge[1:] - 1] = within[edge[1:] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    power, inverse = _power_tables(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=total[1:])
    key = mixed((total[end] - total[start]) * inverse[start])
    first = np.searchsorted(start, offsets)
    return Words(data, start, end, np.repeat(np.arange(rows), np.diff(first)), key, first)


def window_keys(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts (word indices) and hashes of all windows of ``size`` words that lie in one text."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    key = rolled(words.key, size)
    at = np.flatnonzero(words.row[:n] == words.row[size - 1 :])
    return at, key[at]


def rolled(key: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive word hashes."""
    n = len(key) - size + 1
    if size <= 8:
        total = np.zeros(n, np.uint64)
        for k in range(size):
            total = total * np.uint64(_BASE) + key[k : k + n]
        return mixed(total)
    power, inverse = _power_tables(len(key))
    total = np.zeros(len(key) + 1, np.uint64)
    np.cumsum(key * power[: len(key)], out=total[1:])
    return mixed((total[size:] - total[:-size]) * inverse[:n])


def sequence_key(key: np.ndarray) -> np.uint64:
    """Hash of a whole, possibly short, sequence of word hashes, apart from those of full windows."""
    total = np.uint64(len(key))
    with np.errstate(over="ignore"):
        for k in key:
            total = total * np.uint64(_BASE) + k
    return mixed(np.array([total ^ np.uint64(0x5851F42D4C957F2D)]))[0]
