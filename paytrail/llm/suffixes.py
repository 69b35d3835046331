"""Suffix arrays of any sequence, built by prefix doubling in vectorised sorts."""

from __future__ import annotations

import numpy as np


def suffix_order(value: np.ndarray, width: int, size: int, depth: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Suffixes in order of their first ``depth`` symbols at least, and each step's ranks by prefix length.

    ``value`` orders the suffixes by their first ``size`` symbols and fits in ``width`` bits. Each step sorts
    by (rank, rank of what follows) and so doubles the prefix.
    """
    n = len(value)
    bits = np.uint64(n.bit_length())
    ranks = []
    while True:
        if width + int(bits) <= 64:  # value and place fit in one integer, which sorts fastest
            value = np.sort((value << bits) | np.arange(n, dtype=np.uint64))
            order = (value & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.uint32)
            value >>= bits
        else:
            order = np.argsort(value, kind="stable").astype(np.uint32)
            value = value[order]
        new = np.append(False, value[1:] != value[:-1])
        rank = np.empty(n, np.uint32)
        rank[order] = np.cumsum(new, dtype=np.uint32)
        ranks.append((size, rank))
        if size >= depth or new.sum() == n - 1:
            return order.astype(np.int64), ranks
        value = rank.astype(np.uint64) << bits
        value[:max(0, n - size)] |= rank[size:] + np.uint64(1)
        width, size = 2 * int(bits), size * 2
