"""A quality classifier that can be read: lookup tables per text feature, added up.

The model is a generalised additive model with pairwise interactions. Each
feature (share of capitals, of repeated words, of symbols and so on) is cut
into bins. Boosting goes round the features in turn, each time fitting a
shallow tree on that feature alone to what is left to explain; the trees of a
feature add up to its lookup table. The pairs of features that explain most of
the rest get tables of two dimensions in the same way. A text's score is the
sum of its bins' entries, as a calibrated chance.

Only the features of a bounded sample of labelled texts reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkfunnel.llm.words import chunks, mix, shingles, text_bytes, words

FEATURES = [
    "words",
    "word_bytes",
    "distinct_words",
    "commonest_word",
    "repeated_neighbours",
    "repeated_windows",
    "repeated_lines",
    "line_words",
    "capitals",
    "capital_words",
    "digits",
    "symbols",
    "symbol_words",
    "bare_symbols",
    "stops",
    "spaces",
]
BINS, PAIR_BINS = 32, 8
ROUNDS, PAIR_ROUNDS, PAIRS = 200, 60, 6
RATE = 0.1
LEAVES, LEAST_IN_LEAF = 3, 5
SCHEMA = "doc_id long, score double"

_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _CAPITAL | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_STOP = np.isin(_BYTES, np.frombuffer(b".,;:?'\"-()", np.uint8))
_SPACE = ((_BYTES >= 9) & (_BYTES <= 13)) | (_BYTES == 32)
_SYMBOL = ~(_LETTER | _DIGIT | _STOP | _SPACE)


class Model(NamedTuple):
    """Inner bin edges and a table per feature, coarse edges and tables for pairs of features, and the constant."""

    edges: list[np.ndarray]
    tables: np.ndarray
    coarse: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray
    base: float


def _repeats(row: np.ndarray, h: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the distinct items and the count of the commonest one."""
    order = np.lexsort((h, row))
    row, h = row[order], h[order]
    new = np.ones(len(h), bool)
    new[1:] = (row[1:] != row[:-1]) | (h[1:] != h[:-1])
    begin = np.flatnonzero(new)
    most = np.zeros(n, np.int64)
    np.maximum.at(most, row[begin], np.diff(np.append(begin, len(h))))
    return np.bincount(row[begin], minlength=n), most


def features(column: pa.Array) -> np.ndarray:
    """One row of FEATURES per text; null texts count as empty, and empty ones give zeros."""
    data, offsets = text_bytes(column)
    n = len(offsets) - 1
    found = words(data, offsets)
    row, h = found.row, found.hash

    def per_text(mark: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(mark[data])))
        return total[offsets[1:]] - total[offsets[:-1]]

    def per_word(mark: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(mark[data])))
        return total[found.end] - total[found.start]

    def count(marked: np.ndarray) -> np.ndarray:
        return np.bincount(row[marked], minlength=n)

    length, n_words = np.diff(offsets), np.bincount(row, minlength=n)
    size = found.end - found.start
    letters, capitals, symbols = per_word(_LETTER), per_word(_CAPITAL), per_word(_SYMBOL)
    distinct, most = _repeats(row, h, n)
    neighbour = np.zeros(len(row), bool)
    neighbour[1:] = (row[1:] == row[:-1]) & (h[1:] == h[:-1])
    window_row, window = shingles(found, 5)
    windows = np.bincount(window_row, minlength=n)
    # A line is known by its words: their hashes, scrambled by place in the line, add up.
    breaks = np.concatenate(([0], np.cumsum(data == 10)))[found.start]
    first = np.ones(len(row), bool)
    first[1:] = (row[1:] != row[:-1]) | (breaks[1:] != breaks[:-1])
    begin = np.flatnonzero(first)
    place = np.arange(len(row)) - np.repeat(begin, np.diff(np.append(begin, len(row))))
    lines = np.add.reduceat(mix(h + place.astype(np.uint64)), begin) if len(begin) else h
    line_row = row[begin]
    n_lines = np.bincount(line_row, minlength=n)
    some = lambda total: np.maximum(total, 1)
    return np.column_stack(
        [
            np.log1p(n_words),
            np.bincount(row, size, n) / some(n_words),
            distinct / some(n_words),
            most / some(n_words),
            count(neighbour) / some(n_words),
            1 - _repeats(window_row, window, n)[0] / some(windows) - (windows == 0),
            1 - _repeats(line_row, lines, n)[0] / some(n_lines) - (n_lines == 0),
            np.log1p(n_words / some(n_lines)),
            per_text(_CAPITAL) / some(per_text(_LETTER)),
            count((capitals == letters) & (letters > 1)) / some(n_words),
            per_text(_DIGIT) / some(length),
            per_text(_SYMBOL) / some(length),
            count((symbols > 0) & (letters > 0)) / some(n_words),
            count(symbols == size) / some(n_words),
            per_text(_STOP) / some(length),
            per_text(_SPACE) / some(length),
        ]
    )


def _binned(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, values[:, i], "right") for i, e in enumerate(edges)])


def _edges(values: np.ndarray, bins: int) -> list[np.ndarray]:
    return [np.unique(np.quantile(column, np.arange(1, bins) / bins)) for column in values.T]


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope**2 / (weight + 1)


def _tree(slope: np.ndarray, weight: np.ndarray, number: np.ndarray) -> np.ndarray:
    """A tree of up to LEAVES leaves over bins in order: the value for each bin, from sums of slopes and weights."""
    cuts = [0, len(slope)]
    totals = [np.concatenate(([0.0], np.cumsum(x))) for x in (slope, weight, number)]
    between = lambda x, a, b: x[b] - x[a]
    while len(cuts) <= LEAVES:
        best, at = 1e-9, None
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            middle = np.arange(a + 1, b)
            enough = np.minimum(between(totals[2], a, middle), between(totals[2], middle, b)) >= LEAST_IN_LEAF
            middle = middle[enough]
            if len(middle):
                s, w = totals[:2]
                gain = _gain(between(s, a, middle), between(w, a, middle)) + _gain(between(s, middle, b), between(w, middle, b))
                gain = gain - _gain(between(s, a, b), between(w, a, b))
                if gain.max() > best:
                    best, at = gain.max(), int(middle[gain.argmax()])
        if at is None:
            break
        cuts = sorted([*cuts, at])
    values = [between(totals[0], a, b) / (between(totals[1], a, b) + 1) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return np.repeat(values, np.diff(cuts))


def _pair_tree(slope: np.ndarray, weight: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, float]:
    """A tree over a grid of two features, split by one and then by the other: its table and its gain."""
    best, table = 0.0, np.zeros_like(slope)
    for turned in (False, True):
        s, w, m = (x.T if turned else x for x in (slope, weight, number))
        for cut in range(1, len(s)):
            value, gain = np.zeros_like(s), 0.0
            for side in (slice(0, cut), slice(cut, None)):
                sums = [x[side].sum(axis=0) for x in (s, w, m)]
                leaf = _tree(*sums)
                value[side] = leaf
                gain += float((leaf * sums[0] - leaf**2 * (sums[1] + 1e-9) / 2).sum())
            if gain > best:
                best, table = gain, value.T if turned else value
    return table, best


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit(values: np.ndarray, label: np.ndarray) -> Model:
    """Learn from features and labels (0 or 1). With labels of one kind only, every score is close to it."""
    base = float(np.log((label.sum() + 1) / (len(label) - label.sum() + 1)))
    edges, coarse = _edges(values, BINS), _edges(values, PAIR_BINS)
    tables = np.zeros((values.shape[1], BINS))
    model = Model(edges, tables, coarse, [], np.zeros((0, PAIR_BINS, PAIR_BINS)), base)
    if label.min() == label.max():
        return model
    bins, cells = _binned(values, edges), _binned(values, coarse)
    score = np.full(len(label), base)

    def sums(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        p = _chance(score)
        return np.bincount(at, label - p, size), np.bincount(at, p * (1 - p), size), np.bincount(at, minlength=size)

    for _ in range(ROUNDS):
        for i in range(len(tables)):
            step = RATE * _tree(*sums(bins[:, i], BINS))
            tables[i] += step
            score += step[bins[:, i]]
    grid = lambda i, j: [x.reshape(PAIR_BINS, PAIR_BINS) for x in sums(cells[:, i] * PAIR_BINS + cells[:, j], PAIR_BINS**2)]
    gains = {pair: _pair_tree(*grid(*pair))[1] for pair in combinations(range(len(tables)), 2)}
    pairs = sorted(gains, key=lambda pair: (-gains[pair], pair))[:PAIRS]
    pair_tables = np.zeros((len(pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(PAIR_ROUNDS):
        for k, (i, j) in enumerate(pairs):
            step = RATE * _pair_tree(*grid(i, j))[0]
            pair_tables[k] += step
            score += step[cells[:, i], cells[:, j]]
    return model._replace(pairs=pairs, pair_tables=pair_tables)


def margin(model: Model, values: np.ndarray) -> np.ndarray:
    """The sum of the tables' entries for each row of features."""
    bins, cells = _binned(values, model.edges), _binned(values, model.coarse)
    total = model.base + model.tables[np.arange(len(model.tables)), bins].sum(axis=1)
    for (i, j), table in zip(model.pairs, model.pair_tables, strict=True):
        total = total + table[cells[:, i], cells[:, j]]
    return total


def calibrated(values: np.ndarray, label: np.ndarray) -> Model:
    """The model of all rows, with its margins stretched so that chances are right on rows it didn't learn from.

    A model of four fifths of the rows is judged on the others to find the stretch.
    """
    model = fit(values, label)
    held = np.arange(len(label)) % 5 == 0
    if held.sum() < 10 or label[~held].min() == label[~held].max():
        return model
    score = margin(fit(values[~held], label[~held]), values[held])
    stretches = np.array([0.25, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0, 1.2])
    loss = [np.logaddexp(0, np.where(label[held] == 1, -s, s) * 1.0).mean() for s in stretches[:, None] * score]
    stretch = float(stretches[int(np.argmin(loss))])
    return model._replace(tables=model.tables * stretch, pair_tables=model.pair_tables * stretch, base=model.base * stretch)


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the features of every text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            values = features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(list(values), pa.list_(pa.float64()))], ["doc_id", "features"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(measure, "doc_id long, features array<double>")


def learn(docs: DataFrame, labels: DataFrame, train: Column, max_texts: int = 20_000) -> Model | None:
    """Fit the model to at most ``max_texts`` labelled texts where ``train`` (of ``doc_id``) holds, drawn by id hash.

    None when there are no such texts. Documents labelled more than once count
    by their lowest label.
    """
    usable = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    usable = usable.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1) & train)
    drawn = usable.groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
    # At most max_texts ids, so every task can hold them; the texts stay where they are.
    some = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(drawn.select("doc_id")), "doc_id", "left_semi")
    rows = measured(some).join(F.broadcast(drawn), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "features").limit(max_texts).collect()
    if not rows:
        return None
    return calibrated(np.array([row["features"] for row in rows]), np.array([row["quality"] for row in rows], float))


def score(docs: DataFrame, labels: DataFrame, train: Column, max_texts: int = 20_000) -> DataFrame:
    """Score every text from 0 to 1: the chance that it would be labelled as good.

    Labels are learned only where ``train`` holds; see :func:`learn`. A null
    text counts as empty, an empty one is scored like any other, repeated rows
    each get their score, and without any label all scores are 0.5. Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn(docs, labels, train, max_texts))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            known = model.value
            chance = _chance(margin(known, features(batch.column("text")))) if known else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chance)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(judge, SCHEMA)
