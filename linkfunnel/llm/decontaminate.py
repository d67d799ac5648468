"""Benchmark decontamination with a BM25 index of the test items.

Every passage of every training text is a query. An item can only reach the
threshold with enough of its weightiest terms, so passages without those are
skipped. For the others, items lie in blocks, and the index keeps each term's
largest weight per block, so that, as in block-max WAND, blocks that can't
reach the threshold are skipped without scoring an item. What is retrieved is then verified: the text must
hold the item's question and its answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfunnel.llm.tokens import gather
from linkfunnel.llm.words import Words, chunks, shingles, text_bytes, words

WIDTH = 5
BLOCK = 16
SHARD_ITEMS = 20_000
K1, B = 1.2, 0.75
PARTS = 4
SCHEMA = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
_BYTE = np.arange(256)
_LETTER = ((_BYTE | 32) >= 97) & ((_BYTE | 32) <= 122)
# Marks count as spaces, so that punctuation around a passage doesn't hide it.
_PLAIN = np.where((_BYTE < 128) & ~_LETTER & ~((_BYTE >= 48) & (_BYTE <= 57)), 32, _BYTE).astype(np.uint8)


class Index(NamedTuple):
    """Postings by term; weights are shares of the item's own full score."""

    terms: np.ndarray
    key_first: np.ndarray
    key_item: np.ndarray
    key_weight: np.ndarray
    key_least: np.ndarray
    first: np.ndarray
    item: np.ndarray
    weight: np.ndarray
    block_first: np.ndarray
    block: np.ndarray
    block_most: np.ndarray
    ids: list[int]
    questions: list[np.ndarray]
    answers: list[np.ndarray]
    longest: int


def plain_words(column: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of letters and digits in lower case, and the texts' bytes and offsets."""
    data, offsets = text_bytes(pc.utf8_lower(column))
    return words(_PLAIN[data], offsets, lower=True), data, offsets


def run_hashes(h: np.ndarray) -> np.ndarray:
    """Distinct shingles of one word sequence."""
    return np.unique(shingles(Words(np.zeros(len(h), int), h, h, h), WIDTH)[1])


def build(items: list[tuple[int, str]], threshold: float) -> Index | None:
    """Index test items ``(id, text)``. An item's last line, or half of a single line, is its answer;

    a part under WIDTH words is read with the words next to it.
    """
    found, data, offsets = plain_words(pa.array([text for _, text in items], pa.string()))
    n = len(items)
    size = np.bincount(found.row, minlength=n)
    if not size.any():
        return None
    pair, tf = np.unique(np.stack((found.row.astype(np.uint64), found.hash), axis=1), axis=0, return_counts=True)
    row = pair[:, 0].astype(np.int64)
    terms, at, df = np.unique(pair[:, 1], return_inverse=True, return_counts=True)
    idf = np.log(1 + (n - df + 0.5) / (df + 0.5))
    weight = idf[at] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * size[row] / size[size > 0].mean()))
    weight = weight / np.bincount(row, weight, n)[row]
    order = np.lexsort((row, at))
    at, row, weight = at[order], row[order], weight[order]
    edge = np.flatnonzero(np.concatenate(([True], (np.diff(at) != 0) | (np.diff(row // BLOCK) != 0))))
    first = np.searchsorted(at, np.arange(len(terms) + 1))
    # An item's lightest terms, up to half the threshold in all, can't make it a hit without the others.
    by_weight = np.lexsort((weight, row))
    so_far = np.cumsum(weight[by_weight])
    so_far -= np.concatenate(([0.0], so_far))[np.searchsorted(row[by_weight], row[by_weight])]
    key = np.zeros(len(row), bool)
    key[by_weight] = so_far > threshold / 2
    least = threshold - np.bincount(row[~key], weight[~key], n)
    questions, answers = [], []
    for k in range(n):
        mine = found.row == k
        h, start = found.hash[mine], found.start[mine]
        breaks = np.flatnonzero(data[offsets[k] : offsets[k + 1]] == 10)
        cut = int(np.searchsorted(start, offsets[k] + breaks[-1])) if len(breaks) else len(h) // 2
        cut = cut if 0 < cut < len(h) else len(h) // 2
        questions.append(run_hashes(h[: max(cut, WIDTH)]))
        answers.append(run_hashes(h[min(cut, max(len(h) - WIDTH, 0)) :]))
    return Index(
        terms, np.searchsorted(at[key], np.arange(len(terms) + 1)), row[key], weight[key], least, first, row, weight,
        np.searchsorted(at[edge], np.arange(len(terms) + 1)), row[edge] // BLOCK, np.maximum.reduceat(weight, edge),
        [i for i, _ in items], questions, answers, int(size.max()),
    )


def retrieve(index: Index, terms: np.ndarray, threshold: float) -> list[tuple[int, float]]:
    """All items whose score for a passage, given by its distinct terms, reaches the threshold."""
    lists = [slice(index.block_first[t], index.block_first[t + 1]) for t in terms]
    n_blocks = -(-len(index.ids) // BLOCK)
    bound = np.bincount(
        np.concatenate([index.block[s] for s in lists]), np.concatenate([index.block_most[s] for s in lists]), n_blocks
    )
    open_blocks = bound >= threshold - 1e-9
    if not open_blocks.any():
        return []
    item = np.concatenate([index.item[index.first[t] : index.first[t + 1]] for t in terms])
    weight = np.concatenate([index.weight[index.first[t] : index.first[t + 1]] for t in terms])
    keep = open_blocks[item // BLOCK]
    score = np.bincount(item[keep], weight[keep], len(index.ids))
    return [(int(i), float(score[i])) for i in np.flatnonzero(score >= threshold - 1e-9)]


def promising(index: Index, place: np.ndarray, term: np.ndarray, step: int) -> np.ndarray:
    """Passages that hold enough of some item's weightiest terms.

    Passage i covers the words of steps i to i + PARTS, so each item lies whole in one of them.
    """
    count = index.key_first[term + 1] - index.key_first[term]
    posting = gather(index.key_first[term], count)
    item = np.repeat(index.key_item[posting], PARTS + 1)
    passage = (np.repeat(place, count) // step)[:, None] - np.arange(PARTS + 1)
    pair, inverse = np.unique((passage.ravel() + PARTS) * len(index.ids) + item, return_inverse=True)
    total = np.bincount(inverse, np.repeat(index.key_weight[posting], PARTS + 1), len(pair))
    good = total >= index.key_least[pair % len(index.ids)] - 1e-9
    return np.unique(pair[good] // len(index.ids)) - PARTS


def leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.7, overlap: float = 0.8) -> DataFrame:
    """Find the test items that each text contains.

    ``items`` has ``item_id`` and ``text``. A passage's BM25 score for an item
    is given as a share of the score that the item's own text has; items at
    ``threshold`` or more are retrieved, and returned when ``overlap`` of the
    5-word shingles of both their question and their answer stand in the text
    around the passage. Returns one row per document and item.

    Null texts on either side contain nothing and match nothing, and items
    under five words are too short to be told from chance. Items or
    documents with equal ids are reported once. Other columns are ignored. A
    benchmark above SHARD_ITEMS items is handled in shards of about that size,
    with one pass over the documents for each.
    """
    wanted = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    shards = max(1, -(-wanted.count() // SHARD_ITEMS))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for shard in range(shards):
        some = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard).orderBy("item_id", "text")
        matched = _search(texts, build([tuple(row) for row in some.collect()], threshold), threshold, overlap)
        found = matched if found is None else found.union(matched)
    return found.groupBy("doc_id", "item_id").agg(
        *(F.max(name).alias(name) for name in ("score", "question_overlap", "answer_overlap"))
    )


def _search(texts: DataFrame, index: Index | None, threshold: float, overlap: float) -> DataFrame:
    held = texts.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = held.value
        for batch in chunks(batches):
            if index is None:
                continue
            found, _, _ = plain_words(batch.column("text"))
            ids, rows = batch.column("doc_id").to_pylist(), []
            at = np.minimum(np.searchsorted(index.terms, found.hash), len(index.terms) - 1)
            known = index.terms[at] == found.hash
            step = -(-index.longest // PARTS)
            for passage in promising(index, np.flatnonzero(known), at[known], step):
                a, b = max(0, passage * step), min((passage + PARTS + 1) * step, len(at))
                terms = np.unique(at[a:b][known[a:b]])
                for item, score in retrieve(index, terms, threshold):
                    near = slice(max(0, a - index.longest), b + index.longest)
                    for row in np.unique(found.row[a:b]):
                        here = run_hashes(found.hash[near][found.row[near] == row])
                        shares = [np.isin(part[item], here).mean() for part in (index.questions, index.answers)]
                        if min(shares) >= overlap:
                            rows.append((ids[row], index.ids[item], score, *map(float, shares)))
            if rows:
                types = [pa.int64()] * 2 + [pa.float64()] * 3
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in SCHEMA.split(", ")])

    return texts.mapInArrow(search, SCHEMA)
