"""Filters of exact set-similarity joins on tokens ordered from rare to common.

Tokens are counted in a table of fixed size whose slots several tokens share;
any fixed order gives the same result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkfunnel.llm.tokens import gather

SLOT_BITS = 17
LINE_BITS = 24


def prefix_size(size: np.ndarray, percent: int) -> np.ndarray:
    """How many of a set's first tokens must be looked at to find every similar set."""
    return size + (-percent * size) // 100 + 1


def new_shingles(line: np.ndarray, word: np.ndarray, n: int, width: int) -> np.ndarray:
    """How many shingles that a line lacks must follow wherever another text leaves its word order.

    ``line`` and ``word`` are the words of ``n`` lines in text order, ``width``
    the words of a shingle. Where no run of k words occurs twice in a line, a
    text that stops following it needs ``width - k`` other shingles before it
    can go on at another place of the line, and those differ from place to place.
    """
    found = np.zeros(n, np.int64)
    left = np.ones(n, bool)
    run = word
    for k in range(1, width):
        whole = line[k - 1 :] == line[: len(line) - k + 1]
        key = np.sort(line[: len(run)][whole].astype(np.uint64) << np.uint64(64 - LINE_BITS) | run[whole] >> np.uint64(LINE_BITS))
        # Lines that share their last bits, and runs that share a hash, only make the number smaller.
        twice = np.zeros(1 << LINE_BITS if n >> LINE_BITS else n, bool)
        twice[(key[1:][key[1:] == key[:-1]] >> np.uint64(64 - LINE_BITS)).astype(np.int64)] = True
        again = twice[np.arange(n) & ((1 << LINE_BITS) - 1)] & left
        found[left & ~again] = width - k
        left = again
        here = left[line]
        line, word, run = line[here], word[here], run[here[: len(run)]]
        if len(line) <= k:
            break
        run = run[: len(line) - k] * np.uint64(0x9E3779B97F4A7C15) + word[k:]
    return found


def text_prefix_size(place: np.ndarray, offsets: np.ndarray, new: np.ndarray, percent: int) -> np.ndarray:
    """How many of a line's first shingles must be looked at to find every similar line.

    ``place`` tells where each shingle, ordered from rare to common, stands in
    its line; ``new`` comes from ``new_shingles``. A similar line that lacks all
    of the first m shingles leaves the word order at each of them, and each time
    adds new shingles of its own. Once these would make the two too different,
    one of the m is shared. This takes far fewer than ``prefix_size``, which
    holds for any sets.
    """
    size = np.diff(offsets)
    high = prefix_size(size, percent)
    low = np.where(new > 0, 1, high)
    while len(rows := np.flatnonzero(low < high)):
        m = (low[rows] + high[rows]) // 2
        row, first = np.repeat(np.arange(len(rows)), m), np.cumsum(m) - m
        span = int(size[rows].max())
        at = np.sort(row * span + place[gather(offsets[rows], m)]) - row * span
        between = np.diff(at, prepend=0) - 1
        between[first] = at[first]
        # Between two missing shingles, the others are missing too or a shared run is left and entered anew.
        entry = percent * new[rows]
        least = np.add.reduceat(np.minimum(100 * between, entry[row]), first)
        least += np.minimum(100 * (size[rows] - 1 - at[first + m - 1]), entry) - entry
        enough = 100 * m + np.maximum(least, 0) > (100 - percent) * size[rows]
        high[rows[enough]] = m[enough]
        low[rows[~enough]] = m[~enough] + 1
    return high


def slot(h: np.ndarray) -> np.ndarray:
    """The place of each 64-bit hash in the table of counts."""
    return (h >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def slot_totals(counted: DataFrame) -> np.ndarray:
    """The table of counts, summed over rows ``slot, n``."""
    # One row per slot at most, whatever the number of texts.
    found = counted.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


def may_be_similar(percent: int) -> Column:
    """The length and positional filters for sets ``a`` and ``b`` that meet in a token."""
    common = F.least(F.col("a.size") - F.col("a.at"), F.col("b.size") - F.col("b.at"))
    return 100 * common >= percent * (F.col("a.size") + F.col("b.size") - common)
