"""How filters of a corpus interact: what each removes alone, after others, and in fairness.

Every document gets one bit per filter that it fails. Counts per combination
of bits are all that is needed: from them follow the removals of each set of
filters (a coalition), the figures of every step in every order as differences
of two coalitions, and each filter's Shapley share, which solves a weighted
least squares problem over the coalitions exactly, in rational numbers.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkfunnel.llm.storage import stored

SPACES = r"[\x20\x09-\x0D]+"
STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: Column) -> dict[str, Column]:
    """Filters on a text alone, each true where it fails; a null text counts as empty.

    A: under 100 words. B: under 80 % of the words are distinct. C: over 10 %
    of the characters are capitals A-Z. D: holds a symbol such as ``#``.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACES, -1), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)).cast("long") < 80 * F.size(words).cast("long"),
        "C": 100 * capitals.cast("long") > 10 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }


def failures(docs: DataFrame) -> DataFrame:
    """``doc_id, part, failed``: the filters that each document fails, as bits A (1) to E (16).

    E fails where a document with a smaller id has the same text. ``part`` is
    the language, empty when null. Rows without an id are copies of none, and
    repeated rows with one id don't count as each other's copies.
    """
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(F.col("text")).values())]
    failed = bits[0] + bits[1] + bits[2] + bits[3]
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    part = F.coalesce(F.col("lang").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), part.alias("part"), failed.alias("failed"), digest.alias("digest"))
    rows = stored(rows, "failures")
    # The first document of each text; joined by id too, so a text with very many copies is spread over all tasks.
    first = rows.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    joined = rows.join(first, ["digest", "doc_id"], "left")
    return joined.select("doc_id", "part", (F.col("failed") + F.when(copy, 16).otherwise(0)).alias("failed"))


def combinations(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones per ``part`` and combination of failed filters.

    A document is good (toxic) if any of its labels says so; unlabelled ones are neither.
    """
    marks = labels.select(F.col("doc_id").cast("long").alias("doc_id"), (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    marks = marks.groupBy("doc_id").agg(F.max("good").alias("good"), F.max("toxic").alias("toxic"))
    return failed.join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )


def shapley(removals: list[int]) -> list[Fraction]:
    """Each filter's Shapley share of ``removals``, which holds what every coalition removes, by its bits.

    Minimises the squared differences between a coalition's removals and its
    members' shares, weighted by the Shapley kernel, with shares that add up to
    the removals of all filters. The normal equations with that condition are
    solved by elimination in rational numbers.
    """
    n = len(removals).bit_length() - 1
    if n == 1:
        return [Fraction(removals[1])]
    rows = [[Fraction(0)] * (n + 2) for _ in range(n + 1)]
    for coalition in range(1, 2**n - 1):
        members = [i for i in range(n) if coalition >> i & 1]
        weight = Fraction(n - 1, comb(n, len(members)) * len(members) * (n - len(members)))
        for i in members:
            for j in members:
                rows[i][j] += weight
            rows[i][-1] += weight * removals[coalition]
    for i in range(n):
        rows[i][n] = rows[n][i] = Fraction(1)
    rows[n][-1] = Fraction(removals[-1])
    for i in range(n + 1):
        pivot = next(k for k in range(i, n + 1) if rows[k][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [value / rows[i][i] for value in rows[i]]
        for k in range(n + 1):
            if k != i and rows[k][i]:
                rows[k] = [a - rows[k][i] * b for a, b in zip(rows[k], rows[i], strict=True)]
    return [row[-1] for row in rows[:n]]


def step_rows(counts: pd.DataFrame, filters: str) -> pd.DataFrame:
    """The figures of every step in every order of the filters, for one part's ``combinations``."""
    n = len(filters)
    held = np.zeros((3, 2**n), np.int64)
    for column, name in enumerate(("documents", "good", "toxic")):
        np.add.at(held[column], counts["failed"].to_numpy(), counts[name].to_numpy())
    coalitions = np.arange(2**n)
    removes = (coalitions[:, None] & coalitions) != 0
    removals, good, toxic = (removes @ column for column in held)
    # Summed over all orders, a share is a whole number.
    shares = [int(share * factorial(n)) for share in shapley([int(x) for x in removals])]
    total, part, rows = int(held[0].sum()), counts["part"].iloc[0], []
    for order in permutations(range(n)):
        name, before = "".join(filters[i] for i in order), 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            removed = removals[after] - removals[before]
            lost = good[after] - good[before], toxic[after] - toxic[before]
            rows.append((part, name, step, total - removals[after], removed, removals[1 << i] - removed, held[0][1 << i], *lost, shares[i]))
            before = after
    return pd.DataFrame(rows, columns=[field.split()[0] for field in STEPS.split(", ")])


def interactions(counts: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """One row per part, order of the filters and step, from the ``combinations`` table.

    ``kept`` documents are left after the step, ``removed`` fall in it,
    ``redundant`` fail its filter but fell earlier, ``unique_fails`` fail no
    other filter. ``good_lost`` and ``toxic_lost`` are the labelled ones among
    the removed. ``shapley`` is what the filter removes, summed over all
    orders. A part has at most one row of counts per combination, so the work
    per part is small and fixed. No documents give no rows.
    """
    return counts.groupBy("part").applyInPandas(lambda rows: step_rows(rows, filters), STEPS)
