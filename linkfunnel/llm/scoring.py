"""Language-model scoring of texts by context-tree weighting over bytes.

Each byte is eight binary decisions. A decision's context is the bits already
known of its byte and up to DEPTH bytes before it. Every context keeps a
Krichevsky-Trofimov estimate, and the estimates of all depths are mixed with
the weights that context-tree weighting gives them after the training texts.

Counts and weights live in Spark tables. Texts are dealt to blocks, and each
block receives only the part of the model that its own texts ask for, so no
task holds the whole model.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkfunnel.llm.storage import stored
from linkfunnel.llm.words import CHUNK_BYTES, chunks, text_bytes, words

DEPTH = 4
# Each block gets its own copy of the model's entries, so blocks are as large as a task's memory easily holds.
BLOCK_BYTES = 16 << 20
END_WORD = np.int64(-1)
SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, bits_per_byte double"
)


def byte_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte and the end byte 0 of every text with the DEPTH bytes before it, as one integer; and its text."""
    n = len(offsets) - 1
    step = DEPTH + 1
    padded = np.zeros(len(data) + step * n + DEPTH, np.int64)
    row = np.repeat(np.arange(n), np.diff(offsets))
    padded[np.arange(len(data)) + DEPTH + step * row] = data
    total = len(data) + step * n
    run = np.zeros(total, np.int64)
    for j in range(step):
        run = (run << 8) | padded[j : j + total]
    # Of the DEPTH + 1 zeros between texts only the first ends a text.
    size = np.diff(offsets) + 1
    first = np.cumsum(size + DEPTH) - size - DEPTH
    at = np.arange(int(size.sum())) + np.repeat(first - np.cumsum(size) + size, size)
    return run[at], np.repeat(np.arange(n), size)


def word_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words in lower case and of one end per text, all negative, and their text."""
    found = words(data, offsets, lower=True)
    n = len(offsets) - 1
    keys = found.hash.view(np.int64) | np.int64(-(2**63))
    return np.concatenate((keys, np.full(n, END_WORD))), np.concatenate((found.row, np.arange(n)))


def log_gamma(x: Column) -> Column:
    """Natural logarithm of the gamma function for x >= 1/2, by Stirling's series after a shift by seven."""
    product = x
    for i in range(1, 7):
        product = product * (x + i)
    z = x + 7
    series = 1 / (12 * z) - 1 / (360 * z * z * z) + 1 / (1260 * z * z * z * z * z)
    return (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + series - F.log(product)


def run_scores(runs: DataFrame) -> DataFrame:
    """``(key, value)``: each run's natural log probability of its last byte, from ``(key, n)`` training counts."""
    bits = F.explode(F.sequence(F.lit(0), F.lit(7)))
    steps = runs.select("key", "n", bits.alias("j")).select(
        "key",
        "n",
        F.expr("shiftright(key, 8)").alias("context"),
        F.expr(f"cast((1 << j) | ((key & 255) >> (8 - j)) as int)").alias("node"),
        F.expr("((key & 255) >> (7 - j)) & 1").alias("bit"),
    )
    estimate = log_gamma(F.col("n0") + 0.5) + log_gamma(F.col("n1") + 0.5) - math.log(math.pi) - log_gamma(F.col("n0") + F.col("n1") + 1)
    level = steps.groupBy("context", "node").agg(
        F.sum(F.expr("n * (1 - bit)")).cast("double").alias("n0"), F.sum(F.expr("n * bit")).cast("double").alias("n1")
    )
    level = stored(level.withColumn("weighted", estimate).withColumn("stop", F.lit(1.0)), "contexts")
    levels = [level]
    for depth in range(DEPTH - 1, -1, -1):
        shorter = F.expr(f"context & {256**depth - 1}L").alias("context")
        level = level.groupBy(shorter, "node").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"), F.sum("weighted").alias("deeper"))
        level = level.withColumn("own", estimate)
        high = F.greatest("own", "deeper")
        both = high + F.log(F.exp(F.col("own") - high) + F.exp(F.col("deeper") - high))
        level = level.select(
            "context", "node", "n0", "n1", (both - math.log(2)).alias("weighted"), F.exp(F.col("own") - both).alias("stop")
        )
        level = stored(level, "contexts")
        levels.append(level)
    one = (F.col("n1") + 0.5) / (F.col("n0") + F.col("n1") + 1)
    mixed = None
    for depth, level in enumerate(reversed(levels)):
        if mixed is None:
            mixed = level.withColumns({"p": F.col("stop") * one, "rest": 1 - F.col("stop")})
        else:
            above = mixed.select(F.col("context").alias("parent"), "node", F.col("p").alias("p0"), F.col("rest").alias("rest0"))
            level = level.withColumn("parent", F.expr(f"context & {256 ** (depth - 1) - 1}L"))
            mixed = level.join(above, ["parent", "node"]).withColumns(
                {"p": F.col("p0") + F.col("rest0") * F.col("stop") * one, "rest": F.col("rest0") * (1 - F.col("stop"))}
            )
        mixed = mixed.select("context", "node", "p", "rest")
    chance = F.when(F.col("bit") == 1, F.col("p")).otherwise(1 - F.col("p"))
    return steps.join(mixed, ["context", "node"]).groupBy("key").agg(F.sum(F.log(chance)).alias("value"))


def score(docs: DataFrame, train: Column) -> DataFrame:
    """Log10 probability of every text under a model learned from the texts where ``train`` holds.

    Returns one row per document: ``held_out``, ``n_tokens`` (words and one
    end), ``n_known`` (those seen in training), ``train_tokens``,
    ``base_score`` (a word model with add-one smoothing), ``score`` (context-tree
    weighting over all bytes and the text's end) and ``bits_per_byte``.
    A null text counts as empty: it has the end alone. A null ``train``
    condition means held out. Repeated rows are scored and counted each on
    their own; other columns are ignored.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = n_bytes // BLOCK_BYTES + 1
    held_out = ~F.coalesce(train, F.lit(False))
    dealt = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
        held_out.alias("held_out"),
        F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)).cast("int").alias("block"),
    )

    def gather_keys(table: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in chunks(table.to_batches(), size=CHUNK_BYTES):
            data, offsets = text_bytes(batch.column("text"))
            learn = ~batch.column("held_out").to_numpy(zero_copy_only=False)
            for keys, row in (byte_runs(data, offsets), word_keys(data, offsets)):
                found.append(_summed([(keys[learn[row]], None), (keys[~learn[row]], 0)]))
            if len(found) > 16:
                found = [_summed(found)]
        keys, n = _summed(found)
        return pa.table({"block": pa.array(np.full(len(keys), table["block"][0].as_py(), np.int32)), "key": keys, "n": n})

    asked = stored(dealt.groupBy("block").applyInArrow(gather_keys, "block int, key long, n long"), "asked")
    totals = stored(asked.groupBy("key").agg(F.sum("n").alias("n")), "counts")
    vocabulary = totals.where("key < 0")
    size = vocabulary.agg(F.sum("n").alias("tokens"), F.count(F.when(F.col("n") > 0, 1)).alias("distinct")).first()
    tokens, distinct = size["tokens"] or 0, size["distinct"]
    values = run_scores(totals.where("key >= 0")).union(vocabulary.select("key", F.col("n").cast("double")))
    model = asked.select("block", "key").join(values, "key").select("block", "key", "value")

    def apply(texts: pa.Table, entries: pa.Table) -> pa.Table:
        keys, value = entries["key"].to_numpy(), entries["value"].to_numpy()
        order = np.argsort(keys)
        keys, value = keys[order], value[order]
        out = []
        for batch in chunks(texts.to_batches()):
            data, offsets = text_bytes(batch.column("text"))
            n = batch.num_rows
            runs, row = byte_runs(data, offsets)
            nats = np.bincount(row, _looked_up(keys, value, runs), n)
            asked_for, row = word_keys(data, offsets)
            count = _looked_up(keys, value, asked_for)
            base = np.bincount(row, np.log10((count + 1) / (tokens + distinct + 1)), n)
            out.append(
                pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        batch.column("held_out"),
                        pa.array(np.bincount(row, minlength=n)),
                        pa.array(np.bincount(row[count > 0], minlength=n)),
                        pa.array(base),
                        pa.array(nats / math.log(10)),
                        pa.array(-nats / math.log(2) / (np.diff(offsets) + 1)),
                    ],
                    [part.split()[0] for part in SCHEMA.split(", ")],
                )
            )
        return pa.Table.from_batches(out) if out else _EMPTY

    scored = dealt.groupBy("block").cogroup(model.groupBy("block")).applyInArrow(apply, SCHEMA)
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))


_EMPTY = pa.table(
    [pa.array([], t) for t in (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())],
    [part.split()[0] for part in SCHEMA.split(", ")],
)


def _summed(parts: list[tuple[np.ndarray, np.ndarray | int | None]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with their summed counts; a count of None means one for each occurrence."""
    counted = []
    for keys, n in parts:
        if not isinstance(n, np.ndarray):
            keys = np.sort(keys)
            first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, np.int64)
            n = np.diff(np.append(first, len(keys))) * (0 if n == 0 else 1)
            keys = keys[first]
        counted.append((keys, n))
    keys, n = np.concatenate([k for k, _ in counted]), np.concatenate([c for _, c in counted])
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(n, first) if len(first) else n


def _looked_up(keys: np.ndarray, value: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Values of the wanted keys, all of which are present; sorted queries keep the search local."""
    order = np.argsort(wanted)
    out = np.empty(len(wanted))
    out[order] = value[np.searchsorted(keys, wanted[order])]
    return out
