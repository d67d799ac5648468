"""Tables that jobs write to the shared folder to cut lineage and to be read more than once."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from linkfunnel.session import shared_root
from linkfunnel.sources.textfiles import delete_folder

_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def new_folder(spark: SparkSession, name: str) -> str:
    """An unused folder below the shared folder."""
    return f"{shared_root(spark).rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so a lost executor never recomputes it."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    if (passing := _passing.get()) is not None:
        passing.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def settled(name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Store what ``build`` returns, then delete the tables that it stored on the way.

    Nothing else may read those tables.
    """
    passing: list[str] = []
    outer = _passing.set(passing)
    try:
        df = build()
        spark = df.sparkSession
        path = new_folder(spark, name)
        df.write.parquet(path)
    finally:
        _passing.reset(outer)
    for made in passing:
        delete_folder(spark, made)
    if (around := _passing.get()) is not None:
        around.append(path)
    return spark.read.schema(df.schema).parquet(path)
