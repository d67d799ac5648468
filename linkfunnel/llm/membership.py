"""Joins of a wide table with a few of its keys that don't shuffle the other rows.

The keys are first marked in a bitmap of fixed size, which every task gets.
Rows without a mark are surely not among the keys and skip the join. The
bitmap has SLOTS bits, so it never outgrows 2 MB; were it full, all rows would
take the join, with the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 23


def _slot() -> Column:
    return F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(SLOTS)).cast("int")


def own(df: DataFrame) -> list[Column]:
    """All columns of ``df``, whatever their names hold."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def unused(df: DataFrame, name: str) -> str:
    """A column name that ``df`` doesn't have, ``name`` if possible."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with plain numbers as column names, but for ``text``: batch functions take no names with dots."""
    return df.toDF(*(name if name == "text" else str(i) for i, name in enumerate(df.columns)))


def split_by_keys(docs: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``docs`` that may have their ``doc_id`` among ``keys``, and rows that surely don't (null ids included)."""
    slots = keys.where("doc_id is not null").select(_slot().alias("slot"))
    word, bits = unused(docs, "word"), unused(docs, "bits")
    marks = slots.groupBy(F.expr("slot div 64").alias(word)).agg(F.bit_or(F.expr("shiftleft(1L, slot % 64)")).alias(bits))
    marked = docs.join(F.broadcast(marks), (_slot() / 64).cast("int") == F.col(word), "left")
    here = F.coalesce(F.getbit(bits, _slot() % 64) == 1, F.lit(False)) & F.col("doc_id").isNotNull()
    return marked.where(here).select(own(docs)), marked.where(~here).select(own(docs))


def with_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows whose ``doc_id`` is among ``keys``."""
    return split_by_keys(docs, keys)[0].join(keys.select("doc_id").distinct(), "doc_id", "left_semi").select(own(docs))


def without_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows whose ``doc_id`` is not among ``keys``; null ids stay."""
    maybe, others = split_by_keys(docs, keys)
    return others.union(maybe.join(keys.select("doc_id").distinct(), "doc_id", "left_anti").select(own(docs)))
