"""Filters of fixed size by which tasks know most hashes that a table doesn't hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_of(hashes: DataFrame, column: str, bits: int) -> np.ndarray:
    """A filter of `bits` (a power of two) that holds all hashes in `column`, however many they are."""
    bit = F.pmod(F.col(column), F.lit(bits))
    words = (hashes.groupBy(F.floor(bit / 64).alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod({column}, {bits}) % 64 as int))")).alias("bits")).toArrow())
    known = np.zeros(bits // 64, np.uint64)
    known[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return known


def may_hold(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False where the filter surely doesn't hold a hash; the fuller the filter, the more often true for others."""
    bits = hashes & np.uint64(64 * len(known) - 1)
    return ((known[bits >> np.uint64(6)] >> (bits & np.uint64(63))) & np.uint64(1)).astype(bool)
