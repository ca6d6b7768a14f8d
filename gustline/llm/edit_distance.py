"""Banded bit-parallel edit distance of many pairs of strings at once."""

from __future__ import annotations

import numpy as np


def _padded(strings: list[np.ndarray], before: int, width: int, filler: int) -> np.ndarray:
    table = np.full((len(strings), before + width), filler, np.uint32)
    for row, s in zip(table, strings):
        row[before:before + len(s)] = s
    return table


def within_distance(left: list[np.ndarray], right: list[np.ndarray], limit: int) -> np.ndarray:
    """Whether each pair of code point arrays is at most `limit` edits apart.

    Per column of the dynamic program the 2 * limit + 1 cells around the diagonal are bits
    of one integer; all pairs advance together. The cost on the diagonal that ends in the
    last cell never falls, so a pair is given up as soon as it exceeds the limit there.
    """
    m, n = np.array([len(s) for s in left]), np.array([len(s) for s in right])
    result = np.zeros(len(left), bool)
    live = np.flatnonzero(abs(m - n) <= limit)
    if not len(live):
        return result
    width, one = int(max(m[live].max(), n[live].max())), np.uint64(1)
    a = _padded([left[i] for i in live], limit, width + limit, 0xFFFFFFFF)
    b = _padded([right[i] for i in live], 0, width, 0xFFFFFFFE)
    m, n = m[live], n[live]
    diagonal = (m - n + limit).astype(np.uint64)
    cost = abs(m - n)
    result[live[n == 0]] = True  # all of these have at most `limit` characters to drop
    rises, falls = np.full(len(live), (1 << 64) - (1 << limit), np.uint64), np.zeros(len(live), np.uint64)
    for column in range(width):
        match = np.zeros(len(live), np.uint64)
        for bit in range(2 * limit + 1):
            match |= (a[:, column + bit] == b[:, column]).astype(np.uint64) << np.uint64(bit)
        level = (((match & rises) + rises) ^ rises) | match | falls  # bit set: no dearer than the cell diagonally before
        right_up, right_down = falls | ~(level | rises), level & rises
        level_next = level >> one
        rises, falls = right_down | ~(level_next | right_up), level_next & right_up
        # the last diagonal starts in column n - m where the right string is longer
        counts = (column < n) & (column >= n - m)
        cost = cost + (counts & ((level >> diagonal) & one == 0))
        if column % 16 == 15 or column == width - 1:
            done = column + 1 >= n
            result[live[done & (cost <= limit)]] = True
            keep = ~done & (cost <= limit)
            if not keep.all():
                live, a, b, m, n, diagonal, cost, rises, falls = (x[keep] for x in (live, a, b, m, n, diagonal, cost, rises, falls))
            if not len(live):
                break
    return result
