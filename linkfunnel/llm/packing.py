"""Packing of documents into as few fixed-length training sequences as possible.

Only the histogram of piece lengths matters for how many sequences are needed,
and it has at most ``capacity`` entries however many documents there are. The
configuration linear program over it (how often to use each way of filling a
sequence) is solved by multiplicative weights: each step prices lengths by
their weight and finds the most valuable filling with a knapsack dynamic
program, until every piece is covered. The solution is rounded down, and the
few pieces that rounding leaves are a smaller program of the same kind.
Pieces are then dealt to the fillings by their rank within their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkfunnel.llm.storage import stored
from linkfunnel.llm.tokens import encoder, gather, with_end
from linkfunnel.llm.words import chunks

CAPACITY = 2048
# How fast a length's price falls while its pieces are covered.
RATE = 1e-3
# What a further piece costs, as a share of one token.
PIECE_COST = 0.02
# Lengths that one step considers.
PRICED = 512
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED_SCHEMA = PIECE_SCHEMA + ", sequence_id long, offset long"

Filling = tuple[tuple[int, ...], int]


def best_filling(value: np.ndarray, count: np.ndarray, capacity: int) -> dict[int, int]:
    """The most valuable multiset of lengths within ``capacity``, by dynamic programming.

    ``value[l]`` is what a piece of length l is worth; at most ``count[l]``
    pieces of a length are used (in binary bundles).
    """
    best = np.zeros(capacity + 1)
    bundles, taken = [], []
    for length in np.flatnonzero((value > 0) & (count > 0)):
        left, size = min(int(count[length]), capacity // int(length)), 1
        while left > 0:
            n = min(size, left)
            weight = n * int(length)
            gain = best[: capacity + 1 - weight] + n * value[length]
            better = gain > best[weight:] + 1e-12
            best[weight:] = np.where(better, gain, best[weight:])
            bundles.append((int(length), n, weight))
            taken.append(better)
            left, size = left - n, size * 2
    at, filling = capacity, {}
    for (length, n, weight), better in zip(reversed(bundles), reversed(taken), strict=True):
        if at >= weight and better[at - weight]:
            filling[length] = filling.get(length, 0) + n
            at -= weight
    return filling


def fractional_fillings(count: np.ndarray, capacity: int, rate: float = RATE) -> dict[tuple, float]:
    """How often to use each filling so that every piece is covered exactly once, near the fewest sequences.

    A length's price starts at its size, which is its price in the dual program
    when no space is wasted, and falls with the share of its pieces covered.
    Each step fills up the longest length still open, so that no long piece is
    left without short ones, and uses the filling until one of its lengths is
    covered. There are hence at most as many steps as lengths.
    """
    size = np.arange(len(count)) / capacity
    weight = np.ones(len(count))
    left = count.astype(float)
    used: dict[tuple, float] = {}
    while left.any():
        opened = np.flatnonzero(left)
        longest = int(opened[-1])
        # Half of the priced lengths are the longest, half are spread over all.
        spread = opened[np.linspace(0, len(opened) - 1, min(len(opened), PRICED // 2)).astype(int)]
        priced = np.union1d(opened[-PRICED // 2 :], spread)
        value = np.zeros(len(count))
        # Of equally good fillings, the one with fewer pieces keeps short ones for later.
        value[priced] = weight[priced] * size[priced] - PIECE_COST / capacity
        most = np.ceil(left).astype(np.int64)
        most[longest] -= 1
        filling = best_filling(value, most, capacity - longest)
        filling[longest] = filling.get(longest, 0) + 1
        key = tuple(sorted(filling.items(), reverse=True))
        at, n = np.array(key).T
        amount = (left[at] / n).min()
        used[key] = used.get(key, 0.0) + amount
        left[at] -= amount * n
        left[left < 1e-9] = 0
        weight[at] *= np.exp(-rate * amount * n / count[at])
    return used


def pack_histogram(count: np.ndarray, capacity: int = CAPACITY) -> list[Filling]:
    """Ways to fill a sequence, each with how many sequences use it, that take every piece exactly once."""
    left = count.astype(np.int64).copy()
    plan: list[Filling] = []
    # The first filling of a program is used at least once, so every program leaves fewer pieces.
    while left.any():
        found = fractional_fillings(left, capacity)
        for key, amount in sorted(found.items(), key=lambda item: -item[1]):
            # The small addition keeps whole amounts whole.
            times = min(int(amount + 1e-6), *(int(left[length]) // n for length, n in key))
            if times > 0:
                for length, n in key:
                    left[length] -= times * n
                plan.append((tuple(length for length, n in key for _ in range(n)), times))
    return plan


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut each document's ids (with end id 0) into pieces that fit a sequence; the first may be shorter."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in chunks(batches, size=1 << 20):
            ids, offsets = with_end(*encode(batch.column("text")))
            size = np.diff(offsets)
            n = -(-size // capacity)
            row = np.repeat(np.arange(len(size)), n)
            piece = gather(np.zeros(len(size), np.int64), n)
            first = size - (n - 1) * capacity
            length = np.where(piece == 0, first[row], capacity)
            start = np.where(piece == 0, 0, first[row] + (piece - 1) * capacity)
            raw = memoryview(ids.astype("<u4").tobytes())
            begin = 4 * (offsets[row] + start)
            crc = [zlib.crc32(raw[b : b + 4 * k]) for b, k in zip(begin.tolist(), length.tolist(), strict=True)]
            columns = [batch.column("doc_id").take(pa.array(row)), piece.astype(np.int32), start, length, crc]
            names = [part.split()[0] for part in PIECE_SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c) if not isinstance(c, pa.Array) else c for c in columns], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECE_SCHEMA)


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Place all documents in as few sequences of at most ``capacity`` ids as the program finds.

    Returns one row per piece: where it starts in its document, its length,
    the checksum of its ids, its sequence and its offset there. Sequences have
    no gaps. A null text is a document of the end id alone; rows with equal
    ``doc_id`` are packed each on their own.
    """
    # Sorted by length, a partition holds few lengths, so the counts below stay short.
    cut = stored(pieces(docs, tokenizer, capacity), "pieces")
    ranged = cut.repartitionByRange("length", F.xxhash64("doc_id", "piece")).withColumn("part", F.spark_partition_id())
    ranged = stored(ranged, "pieces-by-length")
    counts = ranged.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    # At most one row per partition and length boundary: partitions + capacity rows.
    known = counts.collect()
    histogram = np.zeros(capacity + 1, np.int64)
    for row in known:
        histogram[row["length"]] += row["count"]
    slots = _slots(pack_histogram(histogram, capacity), capacity)
    first = {(row["part"], row["length"]): row["before"] for row in known}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("rank").to_numpy() - 1
            part = batch.column("part").to_numpy()
            pairs, inverse = np.unique(part.astype(np.int64) * (capacity + 1) + length, return_inverse=True)
            rank = rank + np.array([first[int(p) // (capacity + 1), int(p) % (capacity + 1)] for p in pairs], np.int64)[inverse]
            sequence, offset = np.empty(len(length), np.int64), np.empty(len(length), np.int64)
            for size in np.unique(length):
                mine = length == size
                begin, base, place_in = slots[int(size)]
                slot = np.searchsorted(begin, rank[mine], "right") - 1
                sequence[mine] = base[slot] + rank[mine] - begin[slot]
                offset[mine] = place_in[slot]
            kept = [batch.column(part.split()[0]) for part in PIECE_SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sequence), pa.array(offset)], [part.split()[0] for part in PLACED_SCHEMA.split(", ")]
            )

    rank = F.row_number().over(Window.partitionBy("part", "length").orderBy("doc_id", "piece"))
    return ranged.withColumn("rank", rank).mapInArrow(place, PLACED_SCHEMA)


def _slots(plan: list[Filling], capacity: int) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: the first rank, first sequence and offset of each slot that takes pieces of it."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    taken = np.zeros(capacity + 1, np.int64)
    sequence = 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            found.setdefault(length, []).append((int(taken[length]), sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return {length: tuple(np.array(c, np.int64) for c in zip(*rows, strict=True)) for length, rows in found.items()}
