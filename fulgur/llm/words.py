"""Finding and hashing the words of a batch of texts, vectorised over the UTF-8 bytes.

A word is a maximal run of bytes outside a set of ASCII separators, so multi-byte characters are
never split. Word hashes are 64-bit polynomial hashes from one running sum over the bytes, mixed
at the end; memory stays proportional to the batch, and hashing works through it in small blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
CHUNK_BYTES = 4 << 20

_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)

SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII byte that is neither a digit nor a lower-case letter (texts are lower-cased first).
NOT_ALPHANUMERIC = bytes(b for b in range(0x80) if not (0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A))


@dataclass
class Words:
    """Words of several texts: text ``i`` has the words ``first[i]`` up to ``first[i + 1]``."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


class WordHasher:
    """Splits texts at ``separators`` and hashes their words, lower-casing A-Z if ``lower``."""

    def __init__(self, separators: bytes = SPACES, lower: bool = True):
        self.fold = np.arange(256, dtype=np.uint8)
        if lower:
            self.fold[0x41:0x5B] += 0x20
        inside = np.ones(256, dtype=bool)
        inside[np.frombuffer(separators, dtype=np.uint8)] = False
        self.inside = inside[self.fold]
        self._powers = np.ones(1, dtype=np.uint64)
        self._inverses = np.ones(1, dtype=np.uint64)

    def _grow(self, n: int) -> None:
        if len(self._powers) < n:
            size = max(n, BLOCK_BYTES + 1)
            for name, base in (("_powers", _BASE), ("_inverses", _INVERSE)):
                factors = np.full(size, base, dtype=np.uint64)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors, dtype=np.uint64))

    def words(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        """Words of the texts ``data[offsets[i]:offsets[i + 1]]``."""
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True
        inside = self.inside[data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= edge[1:-1] | ~inside[:-1]
        closes[:-1] &= edge[1:-1] | ~inside[1:]
        start = np.flatnonzero(opens)
        end = np.flatnonzero(closes) + 1
        return Words(np.searchsorted(start, offsets), start, end, self._hashes(data, start, end))

    def _hashes(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        out = np.empty(len(start), dtype=np.uint64)
        i = 0
        while i < len(start):
            base = start[i]
            j = max(i + 1, int(np.searchsorted(end, base + BLOCK_BYTES, side="right")))
            block = self.fold[data[base : end[j - 1]]].astype(np.uint64)
            self._grow(len(block) + 1)
            block += np.uint64(1)
            block *= self._powers[: len(block)]
            sums = np.empty(len(block) + 1, dtype=np.uint64)
            sums[0] = 0
            np.cumsum(block, out=sums[1:])
            out[i:j] = (sums[end[i:j] - base] - sums[start[i:j] - base]) * self._inverses[start[i:j] - base]
            i = j
        return mix(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective 64-bit mixing, so every bit of the result depends on every bit of ``x``."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive word hashes (``len(hashes) - n + 1`` of them)."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.empty(0, dtype=np.uint64)
    out = hashes[:size].copy()
    for k in range(1, n):
        out *= np.uint64(_BASE)
        out += hashes[k : k + size]
    return mix(out + np.uint64(n))


def text_chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cuts a string column into row ranges of at most ``max_bytes`` (or one longer text).

    Yields ``(first row, end row, bytes, offsets)``; a null text counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    rows = len(column)
    if not rows:
        return
    ends = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + rows + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.empty(0, dtype=np.uint8)
    i = 0
    while i < rows:
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + max_bytes, side="right")) - 1)
        j = min(j, rows)
        yield i, j, data[ends[i] : ends[j]], ends[i : j + 1] - ends[i]
        i = j
