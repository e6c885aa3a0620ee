"""Tools for finding strings that occur more than once in a corpus."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 31


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` values, the place of its smallest one, the first of equals.

    Only the upper bits of 64-bit hashes are compared, which windows with the same
    contents do alike. There are at most 2**31 values."""
    place = np.arange(len(values), dtype=np.uint64)
    low = (values >> np.uint64(BLOCK_BITS) << np.uint64(BLOCK_BITS)) | place
    span = 1
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if span < width:
        low = np.minimum(low[: len(low) - (width - span)], low[width - span :])
    return (low & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64)


def starts_within(at: np.ndarray, length: int) -> np.ndarray:
    """Places from which ``length`` elements lie in one row; row r has the elements ``at[r]`` to ``at[r + 1]``."""
    change = np.zeros(at[-1] + 1, np.int64)
    long = np.diff(at) >= length
    np.add.at(change, at[:-1][long], 1)
    np.add.at(change, at[1:][long] - length + 1, -1)
    return np.flatnonzero(np.cumsum(change[:-1]))


class BitTable:
    """A set of hashes in a table of fixed size: members are always found, others
    sometimes too. It only saves work; what it lets through is checked again."""

    def __init__(self, hashes: DataFrame, bits: int = 27) -> None:
        (name,) = hashes.columns
        self.shift = 64 - bits + 6
        word = F.shiftrightunsigned(name, self.shift)
        bit = F.expr(f"shiftleft(1L, cast(`{name}` & 63 as int))")
        found = hashes.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
        self.words = np.zeros(1 << (bits - 6), np.int64)
        self.words[found.column("word").to_numpy()] = found.column("bits").to_numpy()

    def has(self, hashes: np.ndarray) -> np.ndarray:
        word = self.words[(hashes >> np.uint64(self.shift)).astype(np.int64)]
        return (word >> (hashes & np.uint64(63)).astype(np.int64)) & 1 == 1
