"""Language identification with interpolated Kneser-Ney character models.

One model per language over the last three characters, learned from a bounded
sample of labelled texts. All models share sorted arrays of n-gram hashes,
with one column of probabilities per language. A text gets the language with
the lowest cross-entropy per character; texts that no model explains about as
well as its own language are rejected. The limit lies between the held texts'
cross-entropy under their own language's model and under the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkfunnel.llm.membership import numbered
from linkfunnel.llm.words import chunks, mix, position_weights

ORDER = 4
DISCOUNT = 0.75
UNKNOWN = "und"
SCHEMA = "doc_id long, lang_pred string, score double, cross_entropy double, accepted boolean"


class Model(NamedTuple):
    """Per order: sorted gram hashes and their probabilities, sorted context hashes and what is left for shorter ones."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    floor: float
    sharpness: float
    limit: float


def characters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of the texts as code points, runs of anything else as one space; and each one's text.

    Every text starts with ORDER - 1 spaces. Texts without letters give only those.
    """
    joined = "\0".join(["", *((text or "").replace("\0", " ").lower() for text in texts)])
    code = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    distinct = np.flatnonzero(np.bincount(code))
    letter = np.zeros(int(distinct[-1]) + 1 if len(distinct) else 1, bool)
    letter[[c for c in distinct if chr(c).isalpha()]] = True
    row = np.cumsum(code == 0) - 1
    code = np.where(letter[code] | (code == 0), code, 32)
    keep = np.ones(len(code), bool)
    keep[1:] = (code[1:] != 32) | ((code[:-1] != 32) & (code[:-1] != 0))
    code, row = code[keep], row[keep]
    times = np.where(code == 0, ORDER - 1, 1)
    return np.repeat(np.where(code == 0, 32, code), times).astype(np.uint64), np.repeat(row, times)


def gram_hash(letters: np.ndarray, order: int) -> np.ndarray:
    """Hashes of rows of ``letters`` (each the ``order`` characters of a gram)."""
    return mix(letters[:, -order:] @ position_weights(order) + np.uint64(order)) if order else np.zeros(len(letters), np.uint64)


def windows(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All runs of ORDER characters within a text, and their text."""
    code, row = characters(texts)
    view = np.lib.stride_tricks.sliding_window_view(code, ORDER) if len(code) >= ORDER else np.empty((0, ORDER), np.uint64)
    same = row[: len(view)] == row[len(row) - len(view) :]
    return view[same], row[: len(view)][same]


def fit(samples: dict[str, list[str]]) -> Model:
    """Learn the models from sample texts by language; a fifth of them sets the score and the rejection limit."""
    languages = sorted(samples)
    counts = {}
    for i, name in enumerate(languages):
        learned = [text for k, text in enumerate(samples[name]) if k % 5 or len(samples[name]) < 5]
        grams, n = np.unique(windows(learned)[0], axis=0, return_counts=True)
        for order in range(ORDER, 0, -1):
            counts[i, order] = grams[:, -order:], n
            # A shorter gram counts once for each different character before it.
            grams, n = np.unique(grams[:, -(order - 1) :] if order > 1 else grams[:, :0], axis=0, return_counts=True)
    grams, contexts = [], []
    for order in range(1, ORDER + 1):
        tables = []
        for i in range(len(languages)):
            found, n = counts[i, order]
            key, before = gram_hash(found, order), gram_hash(found[:, :-1], order - 1)
            context, inverse = np.unique(before, return_inverse=True)
            total = np.bincount(inverse, n, len(context))
            kinds = np.bincount(inverse, minlength=len(context))
            tables.append((key, (n - DISCOUNT) / total[inverse], context, DISCOUNT * kinds / total))
        for out, at, missing in ((grams, 0, 0.0), (contexts, 2, 1.0)):
            keys = np.unique(np.concatenate([t[at] for t in tables]))
            values = np.full((len(keys) + 1, len(languages)), missing)
            for i, t in enumerate(tables):
                values[np.searchsorted(keys, t[at]), i] = t[at + 1]
            out.append((keys, values))
    model = Model(languages, grams, contexts, 1 / 2000, 1.0, np.inf)
    held = [(i, text) for i, name in enumerate(languages) for k, text in enumerate(samples[name]) if k % 5 == 0]
    if not held:
        return model
    entropy, n = cross_entropy(model, [text for _, text in held])
    truth = np.array([i for i, _ in held])
    own = entropy[np.arange(len(held)), truth][n > 20]
    # The score's sharpness is the one under which the held texts' own languages are most likely.
    choices = [0.5, 1, 2, 4, 8, 16, 32]
    likely = [np.log(np.maximum(posterior(entropy, a)[np.arange(len(held)), truth], 1e-12)).mean() for a in choices]
    # Without the model of its own language, a held text is one in a language that was never learned.
    others = entropy.copy()
    others[np.arange(len(held)), truth] = np.inf
    limit = rejection_limit(own, others.min(axis=1)[n > 20] if len(languages) > 1 else own[:0])
    return model._replace(sharpness=float(choices[int(np.argmax(likely))]), limit=limit)


def rejection_limit(own: np.ndarray, foreign: np.ndarray) -> float:
    """The highest cross-entropy to accept, from texts in a learned language (``own``) and other texts (``foreign``).

    It is little above that of any text in a learned language, as a new
    language may be closer to those than they are to each other, and at most
    midway to the other texts.
    """
    if not len(own):
        return np.inf
    middle, most, nearly_all = np.quantile(own, [0.5, 0.9, 0.99])
    limit = own.max() + most - middle
    return float(min(limit, (nearly_all + np.quantile(foreign, 0.01)) / 2) if len(foreign) else limit)


def posterior(entropy: np.ndarray, sharpness: float) -> np.ndarray:
    """Each language's share of belief, from the differences in cross-entropy."""
    weight = np.exp(-sharpness * (entropy - entropy.min(axis=1, keepdims=True)))
    return weight / weight.sum(axis=1, keepdims=True)


def _rows(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> np.ndarray:
    known, values = table
    at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
    return values[np.where(known[at] == keys, at, len(known))] if len(known) else values[np.zeros(len(keys), int)]


def cross_entropy(model: Model, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Nats per character of each text under each language, and the number of characters."""
    letters, row = windows(texts)
    _, example, inverse = np.unique(gram_hash(letters, ORDER), return_index=True, return_inverse=True)
    some = letters[example]
    p = np.full((len(some), len(model.languages)), model.floor)
    for order in range(1, ORDER + 1):
        left = _rows(model.contexts[order - 1], gram_hash(some[:, :-1], order - 1))
        p = _rows(model.grams[order - 1], gram_hash(some, order)) + left * p
    cost = -np.log(p)
    n = np.bincount(row, minlength=len(texts))
    total = np.stack([np.bincount(row, cost[inverse, i], len(texts)) for i in range(len(model.languages))], axis=1)
    return total / np.maximum(n, 1)[:, None], n


def judge(model: Model | None, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Language names, and per text the number of its name, the score, the cross-entropy and whether it is accepted."""
    n = len(texts)
    if model is None:
        return [UNKNOWN], np.zeros(n, int), np.zeros(n), np.zeros(n), np.zeros(n, bool)
    found, _ = cross_entropy(model, texts)
    code, row = characters(texts)
    known = np.bincount(row[code != 32], minlength=n) > 0
    best = np.where(known, found.argmin(axis=1), len(model.languages))
    score = np.where(known, posterior(found, model.sharpness).max(axis=1), 0.0)
    entropy = found.min(axis=1)
    return [*model.languages, UNKNOWN], best, score, entropy, known & (entropy <= model.limit)


def sample(docs: DataFrame, train: Column, per_language: int, max_chars: int) -> dict[str, list[str]]:
    """Up to ``per_language`` training texts of each language, of at most ``max_chars`` characters, drawn by id hash."""
    fit_for = train & F.col("lang").isNotNull() & F.col("text").isNotNull() & (F.length("text") <= max_chars)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    drawn = docs.where(fit_for).select("doc_id", "lang").withColumn("rank", F.row_number().over(order))
    ids = [row["doc_id"] for row in drawn.where(F.col("rank") <= per_language).select("doc_id").collect()]
    found: dict[str, list[str]] = {}
    for row in docs.where(fit_for & F.col("doc_id").isin(ids)).select("lang", "text").orderBy("doc_id", "text").collect():
        found.setdefault(row["lang"], []).append(row["text"])
    return found


def identify(docs: DataFrame, train: Column, per_language: int = 200, max_chars: int = 10_000) -> DataFrame:
    """Predict every text's language from its characters alone.

    The models are learned from at most ``per_language`` labelled texts per
    language among the rows where ``train`` holds. Returns per row the
    language, a score from 0 to 1 (the calibrated share of belief), the
    cross-entropy per character and ``accepted``. A text that is null or has
    no letter, and any text when nothing is labelled, gets ``und``, score 0
    and is not accepted. Equal scores go to the first language by name.
    Columns other than ``doc_id``, ``text`` and ``lang`` are ignored.
    """
    samples = sample(docs, train, per_language, max_chars)
    model = docs.sparkSession.sparkContext.broadcast(fit(samples) if samples else None)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, size=1 << 20):
            names, best, score, entropy, accepted = judge(model.value, batch.column("text").to_pylist())
            columns = [pa.array(np.array(names, object)[best], pa.string()), pa.array(score), pa.array(entropy), pa.array(accepted)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *columns], ["doc_id", "lang_pred", "score", "cross_entropy", "accepted"]
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(predict, SCHEMA)


def in_known_language(docs: DataFrame, train: Column, per_language: int = 200, max_chars: int = 10_000) -> DataFrame:
    """The rows, with all their columns, whose text :func:`identify` accepts; all rows when nothing is labelled."""
    samples = sample(docs, train, per_language, max_chars)
    if not samples:
        return docs
    model = docs.sparkSession.sparkContext.broadcast(fit(samples))

    names = docs.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, size=1 << 20):
            kept = batch.filter(pa.array(judge(model.value, batch.column("text").to_pylist())[-1]))
            yield pa.RecordBatch.from_arrays(kept.columns, names)

    return numbered(docs).mapInArrow(keep, docs.schema)
