"""Words of many texts at once, as positions in one byte buffer.

Every function here works on the UTF-8 bytes of a whole Arrow column, so a batch
of texts costs a few array operations instead of a Python call for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = 32


def byte_table(separators: np.ndarray) -> np.ndarray:
    """Byte -> lower-cased byte (A-Z only), or 0 for the given separators."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[separators] = 0
    return table


#: Words are runs of 0-9, A-Z, a-z and everything outside ASCII.
ALNUM_WORDS = byte_table(np.r_[0x00:0x30, 0x3A:0x41, 0x5B:0x61, 0x7B:0x80])
#: Words are runs of anything but white space. A NUL, which may be part of them, becomes
#: 0xFF, a byte that UTF-8 never uses.
SPACED_WORDS = byte_table(np.r_[0x09:0x0E, 0x20])
SPACED_WORDS[0] = 0xFF


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and the offsets of its rows (null: empty)."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text; a longer text has a batch of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(at, at[first] + most, side="right")) - 1)
            yield batch.slice(first, last - first)
            first = last


@dataclass
class Words:
    """Words of many texts: ``text[start[i]:end[i]]`` is word i, and one space stands
    between neighbours, so ``text[start[i]:end[j]]`` is words i to j joined by spaces.
    Row r has the words ``row[r]`` to ``row[r + 1]``."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray


def words(column: pa.Array, table: np.ndarray) -> Words:
    data, at = text_bytes(column)
    low = table[data]
    inside = low != 0
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = at[1:-1]
    before[edges[edges < len(data)]] = False
    after[edges[edges > 0] - 1] = False
    start, last = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after)
    keep = inside.copy()
    gap = last[~np.isin(last + 1, at)] + 1
    keep[gap] = True
    low[gap] = SPACE
    place = np.cumsum(keep)
    first = place[start] - 1
    return Words(low[keep], first, first + last + 1 - start, np.searchsorted(start, at))


_POWERS = np.ones(1, np.uint64)
_INVERSES = np.ones(1, np.uint64)
_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers can be undone modulo 2**64


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _POWERS, _INVERSES
    if len(_POWERS) < n:
        steps = np.full(n, _BASE, np.uint64)
        back = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
        steps[0] = back[0] = 1
        _POWERS, _INVERSES = np.cumprod(steps, dtype=np.uint64), np.cumprod(back, dtype=np.uint64)
    return _POWERS[:n], _INVERSES[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


class SpanHashes:
    """64-bit hashes of any stretches of some bytes; equal stretches have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray) -> None:
        up, self.down = _powers(len(data) + 1)
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=self.total[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.total[end] - self.total[start]) * self.down[start] + (end - start).astype(np.uint64))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return SpanHashes(data).of(start, end)
