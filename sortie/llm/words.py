"""Vectorised word splitting and hashing of Arrow text columns.

A batch of texts is one byte buffer.  Words are found by a table of word bytes, and
64-bit hashes of words and of runs of words come from prefix sums, so the cost is a
few numpy passes over the buffer and no Python object is made for a word.

Equal words always have equal hashes.  Two different words or runs share a hash with
a chance of about 2**-64 for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; a longer document makes a chunk of its own.
# Each takes several 64-bit numbers, and a Python worker keeps the memory that it once had.
CHUNK_BYTES = 1 << 18

_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xC2B2AE3D27D4EB4F)

# Words split at white space: every byte but space and tab to carriage return.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

# Words of digits, lower-case letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown as needed."""

    def __init__(self, base: np.uint64) -> None:
        self.bases = (int(base), pow(int(base), -1, 1 << 64))
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            steps = np.ones((2, max(n, 2 * len(self.up))), dtype=np.uint64)
            steps[:, 1:] = np.array(self.bases, dtype=np.uint64)[:, None]
            self.up, self.down = np.cumprod(steps, axis=1, dtype=np.uint64)
        return self.up[:n], self.down[:n]


_BYTE_POWERS, _WORD_POWERS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair, equal for equal contents."""
    up, down = powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[1:], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of a few whole documents.

    ``first[i]:first[i + 1]`` are the words of document ``i``; ``start`` and ``end`` are
    byte positions in ``data``, of which ``bounds[i]:bounds[i + 1]`` are document ``i``'s;
    ``capitals`` counts the letters A-Z of each document before they were lower-cased, and
    ``rows`` are the documents' positions in the batch.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    capitals: np.ndarray
    rows: range

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """For each word, the document (from 0) that it belongs to."""
        return np.repeat(np.arange(len(self.rows)), self.counts)

    def beginnings(self, size: int) -> np.ndarray:
        """Hashes of the first ``size`` bytes of all words; a shorter word counts whole."""
        return _range_hashes(self.data.astype(np.uint64) + np.uint64(1), self.start, np.minimum(self.end, self.start + size), _BYTE_POWERS)

    def run_hashes(self, n: int) -> np.ndarray:
        """For each word, the hash of the ``n`` words from there (wrong where a document ends sooner)."""
        at = np.arange(max(0, len(self.hashes) - n + 1))
        return _range_hashes(self.hashes, at, at + n, _WORD_POWERS)

    def run_starts(self, n: int) -> np.ndarray:
        """The words from which ``n`` words of the same document follow."""
        last = np.repeat(self.first[1:], self.counts)
        at = np.arange(len(self.hashes))
        return at[at + n <= last]

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the word ranges ``starts[i]:ends[i]``."""
        return _range_hashes(self.hashes, starts, ends, _WORD_POWERS)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text begins (one more at the end); null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, word_bytes: np.ndarray = SPACED, lower: bool = False) -> Iterator[Words]:
    """The words of a text column, a chunk of whole documents at a time."""
    data, offsets = text_bytes(column)
    begin = 0
    while begin < len(column):
        stop = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + CHUNK_BYTES, side="right")) - 1)
        part, bounds = data[offsets[begin] : offsets[stop]], offsets[begin : stop + 1] - offsets[begin]
        capital = np.concatenate([[0], np.cumsum((part >= 0x41) & (part <= 0x5A))])
        capitals = capital[bounds[1:]] - capital[bounds[:-1]]
        part = _LOWER[part] if lower else part
        inside = np.zeros(len(part) + 2, dtype=bool)
        inside[1:-1] = word_bytes[part]
        edge = np.zeros(len(part) + 1, dtype=bool)
        edge[bounds] = True
        start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
        end = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
        hashes = _range_hashes(part.astype(np.uint64) + np.uint64(1), start, end, _BYTE_POWERS)
        yield Words(part, start, end, np.searchsorted(start, bounds), hashes, bounds, capitals, range(begin, stop))
        begin = stop
