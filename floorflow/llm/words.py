"""Word hashes of whole Arrow text columns, computed on their UTF-8 bytes.

A batch of texts is one long byte buffer.  A polynomial prefix sum over that
buffer gives the 64-bit hash of every word in a few numpy passes, so the cost per
byte is small and the same for short and very long texts.  Buffers are cut between
documents into pieces of about ``PIECE_BYTES``, which bounds the working memory of a
task; a longer document forms a piece of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

_SPACE = [0x20, *range(0x09, 0x0E)]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: Byte classes: 0 separates words; runs of one other class form a word.
BLANK_SEPARATED = np.ones(256, np.uint8)
BLANK_SEPARATED[_SPACE] = 0
#: Letters, digits and non-ASCII bytes (1) apart from runs of ASCII punctuation (2).
WORDS_AND_MARKS = np.full(256, 2, np.uint8)
WORDS_AND_MARKS[_SPACE] = 0
WORDS_AND_MARKS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
#: Only letters, digits and non-ASCII bytes; punctuation separates.
WORDS_ONLY = np.where(WORDS_AND_MARKS == 1, 1, 0).astype(np.uint8)

#: One random 64-bit value per byte.
EXACT = np.random.default_rng(20_011).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: The same, but upper-case ASCII letters share the value of their lower case.
CASELESS = EXACT.copy()
CASELESS[0x41:0x5B] = EXACT[0x61:0x7B]

_powers: dict[str, np.ndarray] = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for ``n`` positions."""
    if len(_powers.get("up", ())) < n:
        size = max(n, PIECE_BYTES + 1)
        with np.errstate(over="ignore"):
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection), so that any of them can be used."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Piece(NamedTuple):
    """The words of some consecutive rows of a batch."""

    first_row: int
    bytes: np.ndarray  # uint8, the rows' texts one after another
    row_bytes: np.ndarray  # where each row's text starts in ``bytes``, and the end
    hashes: np.ndarray  # uint64 per word
    starts: np.ndarray  # the word's first byte
    ends: np.ndarray  # one past its last byte
    row_words: np.ndarray  # index of each row's first word, and the number of words

    @property
    def rows(self) -> int:
        return len(self.row_bytes) - 1


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


def hash_words(
    data: np.ndarray, bounds: np.ndarray, classes: np.ndarray | Callable, values: np.ndarray = CASELESS
) -> tuple[np.ndarray, ...]:
    """Hashes, starts, ends and per-row first indexes of the words in ``data``.

    ``bounds`` holds the start of each row and the end; no word crosses them.
    ``classes`` has the class of each byte value, or gives that of each byte of a buffer.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    kind = classes(data) if callable(classes) else classes[data]
    edge = np.empty(n + 1, bool)
    edge[0] = edge[n] = True
    np.not_equal(kind[1:], kind[:-1], out=edge[1:n])
    edge[bounds] = True
    cuts = np.flatnonzero(edge)
    keep = kind[cuts[:-1]] > 0
    starts, ends = cuts[:-1][keep], cuts[1:][keep]
    up, down = _power_table(n)
    with np.errstate(over="ignore"):
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(values[data] * up, out=total[1:])
        hashes = mix((total[ends] - total[starts]) * down[starts])
    return hashes, starts, ends, np.searchsorted(starts, bounds)


def pieces(
    column: pa.Array,
    classes: np.ndarray | Callable = BLANK_SEPARATED,
    values: np.ndarray = CASELESS,
    size: int = PIECE_BYTES,
) -> Iterator[Piece]:
    """Hash the words of a text column, piece by piece; every row is in one piece."""
    data, offsets = text_buffer(column)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        bounds = offsets[row : end + 1] - offsets[row]
        part = data[offsets[row] : offsets[end]]
        yield Piece(row, part, bounds, *hash_words(part, bounds, classes, values))
        row = end


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive hashes, in order."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    with np.errstate(over="ignore"):
        total = np.zeros(n, np.uint64)
        for k in range(size):
            total *= np.uint64(0xC6A4A7935BD1E995)
            total += hashes[k : k + n]
        return mix(total)
