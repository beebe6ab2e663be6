"""Words of many texts at once, as numpy arrays over the Arrow text buffer.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return. Words are located and hashed without making a Python
string for each, which is what lets whole corpora pass through Python workers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
_M = np.uint64

_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[[9, 10, 11, 12, 13, 32]] = False
_LETTER, _MARK = np.zeros((2, 256), bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK[list(b'.,;:!?*#$%&()"')] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> _M(30)
    x *= _M(0xBF58476D1CE4E5B9)
    x ^= x >> _M(27)
    x *= _M(0x94D049BB133111EB)
    x ^= x >> _M(31)
    return x


_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * _M(_BASE))
_LOWER = _EXACT.copy()
_LOWER[65:91] = _EXACT[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_cache: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_cache.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        _cache["up"], _cache["down"] = _powers(_BASE, size), _powers(_INVERSE, size)
    return _cache["up"], _cache["down"]


class Words:
    """The words of consecutive texts.

    ``data`` holds the texts' bytes, ``offsets`` where each text begins, ``start`` and ``end`` each word's byte
    range, ``first`` the index of each text's first word (one more entry than
    texts), ``row`` the position of the first text in its Arrow batch. With
    ``punctuation``, words also end where an ASCII letter meets one of the marks
    ``.,;:!?*#$%&()"``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, row: int, punctuation: bool = False):
        self.data, self.offsets, self.row, self.texts = data, offsets, row, len(offsets) - 1
        self.totals: dict[bool, np.ndarray] = {}
        inside = _WORD_BYTE[data]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        edges = offsets[:-1][offsets[:-1] < len(data)]
        opens[edges] = inside[edges]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        last = offsets[1:][offsets[1:] > 0] - 1
        closes[last] = inside[last]
        if punctuation:
            letter, mark = _LETTER[data], _MARK[data]
            border = letter[:-1] & mark[1:] | mark[:-1] & letter[1:]
            closes[:-1] |= border
            opens[1:] |= border
        self.start, self.end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, offsets)

    def hashes(self, lower: bool = True, first: int | None = None) -> np.ndarray:
        """One 64-bit hash for each word; ``lower`` treats A-Z as a-z. With
        ``first``, only that many bytes of a word count."""
        up, down = _power_tables(len(self.data) + 1)
        if lower not in self.totals:
            total = self.totals[lower] = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum((_LOWER if lower else _EXACT)[self.data] * up[: len(self.data)], out=total[1:])
        total = self.totals[lower]
        end = self.end if first is None else np.minimum(self.end, self.start + first)
        return mix((total[end] - total[self.start]) * down[self.start])

    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    def text(self, k: int) -> str:
        return self.data[self.start[k] : self.end[k]].tobytes().decode("utf-8", "replace")


def slices(column: pa.Array, limit: int = SLICE_BYTES, punctuation: bool = False) -> Iterator[Words]:
    """Cut a text column (null: empty) into runs of whole texts of about
    ``limit`` bytes, so that working memory doesn't depend on the batch. A
    longer text makes a run of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    body = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1)
        stop = min(stop, n)
        yield Words(body[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row], row, punctuation)
        row = stop
