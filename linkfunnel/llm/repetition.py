"""Quality rules on repetition, from a suffix array over each text's words.

The suffix array orders all word suffixes of a text; the longest common
prefixes of neighbours in that order delimit the maximal repeated substrings.
Their spans are united, and a text fails when they cover too much of it or
when a single repeat is too long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linkfunnel.llm.words import HASH_BITS, chunks, hash_runs, text_bytes, words

WINDOW = 5
SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " covered_fraction double, longest_repeat long, repeats array<struct<first_word:long,end_word:long>>,"
    " base_failed boolean, kept boolean"
)
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_ANY_BYTE = np.arange(1, 257, dtype=np.uint64)


def longest_matches(row: np.ndarray, h: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest word run from there that occurs elsewhere in its text.

    ``row`` numbers the texts (below 4096) and ``h`` the words' hashes, in text
    order. The suffix array is built by prefix doubling: each step sorts only
    the suffixes that are still tied.
    """
    n = len(h)
    best = np.zeros(n, np.int64)
    if n < 2:
        return best
    key = (row.astype(np.uint64) << np.uint64(HASH_BITS)) | (h >> np.uint64(64 - HASH_BITS))
    slots, order_key, suffix = np.arange(n), key, np.arange(n)
    array = np.empty(n, np.int64)
    rank = np.empty(n, np.int64)
    levels = []
    while len(slots):
        order = np.argsort(order_key)
        suffix, order_key = suffix[order], order_key[order]
        array[slots] = suffix
        new = np.ones(len(slots), bool)
        new[1:] = order_key[1:] != order_key[:-1]
        rank[suffix] = np.maximum.accumulate(np.where(new, slots, 0))
        levels.append(rank.astype(np.int32 if n < 2**31 else np.int64))
        tied = ~new
        tied[:-1] |= ~new[1:]
        slots, suffix = slots[tied], suffix[tied]
        step = 1 << (len(levels) - 1)
        after = np.minimum(suffix + step, n - 1)
        inside = (suffix + step < n) & (row[after] == row[suffix])
        order_key = rank[suffix] * (n + 1) + np.where(inside, rank[after] + 1, 0)
    left, right = array[:-1], array[1:]
    pair = np.flatnonzero(levels[0][left] == levels[0][right])
    a, b = left[pair], right[pair]
    common = np.zeros(len(pair), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        # A position past the end of the whole array can't match; one in the next text has another rank.
        i, j = a + common, b + common
        valid = (i < n) & (j < n)
        common += (valid & (levels[k][np.minimum(i, n - 1)] == levels[k][np.minimum(j, n - 1)])).astype(np.int64) << k
    np.maximum.at(best, a, common)
    np.maximum.at(best, b, common)
    return best


def covered(matches: np.ndarray, least: int) -> np.ndarray:
    """Marks the words inside the union of all repeats of at least ``least`` words."""
    start = np.flatnonzero(matches >= least)
    depth = np.bincount(start, minlength=len(matches) + 1) - np.bincount(
        start + matches[start], minlength=len(matches) + 1
    )
    return np.cumsum(depth[:-1]) > 0


def repeated_lines(data: np.ndarray, offsets: np.ndarray, word_start: np.ndarray) -> np.ndarray:
    """Per text, how many lines with a word equal an earlier line."""
    n = len(offsets) - 1
    begins = np.zeros(len(data) + 1, bool)
    begins[1:] = data == 10
    begins[offsets] = True
    start = np.flatnonzero(begins[:-1])
    end = np.append(start[1:], len(data))
    end = end - (data[end - 1] == 10)
    full = np.searchsorted(word_start, end) > np.searchsorted(word_start, start)
    start, end = start[full], end[full]
    row = np.searchsorted(offsets, start, "right") - 1
    h = hash_runs(data, start, end, _ANY_BYTE)
    order = np.lexsort((h, row))
    same = (row[order][1:] == row[order][:-1]) & (h[order][1:] == h[order][:-1])
    return np.bincount(row[order][1:][same], minlength=n)


def repetition_rules(
    docs: DataFrame, min_repeat: int = 10, max_covered: float = 0.2, max_repeat: int = 50
) -> DataFrame:
    """Measure repetition in every text and say which texts to keep.

    Returns one row per input row: word, symbol and duplicate-line counts,
    ``n_repeat_words`` (words inside 5-word windows that occur twice or more),
    the share of words covered by repeats of ``min_repeat`` words or more, the
    longest repeat, and the united spans as word positions. ``base_failed``
    marks texts under 10 words or with over 20 % of words in repeated windows.
    ``kept`` is false for those, for texts covered beyond ``max_covered`` and
    for texts with a repeat longer than ``max_repeat`` words.

    A null text counts as empty (and fails); a null ``doc_id`` stays null;
    repeated rows are measured each on their own; other columns are ignored.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            data, offsets = text_bytes(batch.column("text"))
            found = words(data, offsets)
            n = batch.num_rows
            matches = longest_matches(found.row, found.hash)
            count = np.bincount(found.row, minlength=n)
            per_row = lambda marked: np.bincount(found.row[marked], minlength=n)
            windows = per_row(covered(matches, WINDOW))
            inside = covered(matches, min_repeat)
            share = per_row(inside) / np.maximum(count, 1)
            longest = np.zeros(n, np.int64)
            np.maximum.at(longest, found.row, matches)
            longest[longest < min_repeat] = 0
            points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
            chars = np.bincount(found.row, points[found.end] - points[found.start], n).astype(np.int64)
            symbols = np.concatenate(([0], np.cumsum(_SYMBOL[data])))
            edge = np.ones(len(inside), bool)
            edge[1:] = (inside[1:] != inside[:-1]) | (found.row[1:] != found.row[:-1])
            begin = np.flatnonzero(edge)
            stop = np.append(begin[1:], len(inside))[inside[begin]] if len(begin) else begin
            begin = begin[inside[begin]]
            first_word = np.cumsum(count) - count
            span_row = found.row[begin]
            spans = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(span_row, np.arange(n + 1)), pa.int32()),
                pa.StructArray.from_arrays(
                    [pa.array(begin - first_word[span_row]), pa.array(stop - first_word[span_row])],
                    ["first_word", "end_word"],
                ),
            )
            failed = (count < 10) | (100 * windows > 20 * count)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(count),
                    pa.array(chars),
                    pa.array(symbols[offsets[1:]] - symbols[offsets[:-1]]),
                    pa.array(repeated_lines(data, offsets, found.start)),
                    pa.array(windows),
                    pa.array(share),
                    pa.array(longest),
                    spans,
                    pa.array(failed),
                    pa.array(~failed & (share <= max_covered) & (longest <= max_repeat)),
                ],
                names=[part.split()[0] for part in SCHEMA.replace("struct<first_word:long,end_word:long>", "s").split(", ")],
            )

    return docs.select("doc_id", "text").mapInArrow(measure, SCHEMA)
