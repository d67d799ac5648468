"""Exact running counts, including distinct counts, over merged batches.

Plain counts add up across batches, distinct counts do not: an id seen in
an earlier batch must not be counted again. So each batch keeps, per
distinct measure, the (group, value) keys it saw, and counts only the keys
that no earlier batch holds. What each batch adds is written as its own
delta; the current totals are the sum of all deltas per group.

Layout under the root folder::

    keys/measure=<m>/batch_id=<b>/   (group columns, value) seen in batch b
    deltas/batch_id=<b>/             what batch b added, per group

A batch's keys are dealt to at least ``buckets`` tasks, and to more the larger
the batch is, so that a task's share, and its memory, stay bounded.
A batch's new keys are found against batches with a
smaller id only, so merging a batch again, after a stop at any point,
writes the same keys and the same delta: reruns and stream restarts neither
lose nor double count.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfunnel.sources.events import CODEC

DEFAULT_BUCKETS = 64

# Tasks that share the keys of one input split. A split is at most 128 MB by
# Spark's default, which can hold ten million ids.
TASKS_PER_SPLIT = 4


def _without_near_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of rows without its repeats, so that a very frequent row is dealt out only once a batch.

    Removing all repeats of a split at once would hold all its ids in memory.
    """
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        yield from rows.group_by(rows.column_names).aggregate([]).to_batches()


@dataclass(frozen=True)
class CountSpec:
    """What to count per group.

    ``group_schema`` declares the group columns (DDL, e.g. ``"table_name
    string, hour timestamp_ntz"``). ``additive`` maps an output name to an
    aggregate whose per-batch values add up (``F.count(...)``, ``F.sum(...)``).
    ``distinct`` maps an output name to (value column, row condition or None):
    the number of distinct non-NULL values among the rows meeting the
    condition.
    """

    group_schema: str
    additive: dict[str, Column] = field(default_factory=dict)
    distinct: dict[str, tuple[str, Column | None]] = field(default_factory=dict)

    @property
    def group(self) -> list[str]:
        return [part.strip().split()[0] for part in self.group_schema.split(",")]

    @property
    def measures(self) -> list[str]:
        return [*self.additive, *self.distinct]


@dataclass(frozen=True)
class RunningCounts:
    """Running totals of a :class:`CountSpec` under ``root``."""

    spark: SparkSession
    root: str
    spec: CountSpec
    buckets: int = DEFAULT_BUCKETS

    @property
    def _keys_path(self) -> str:
        return os.path.join(self.root, "keys")

    @property
    def _deltas_path(self) -> str:
        return os.path.join(self.root, "deltas")

    def _keys_schema(self) -> str:
        return f"{self.spec.group_schema}, value string, measure string, batch_id bigint"

    def _deltas_schema(self) -> str:
        measures = ", ".join(f"{m} bigint" for m in self.spec.measures)
        return f"{self.spec.group_schema}, {measures}, batch_id bigint"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)

    def merge(self, batch_id: int, rows: DataFrame) -> None:
        """Count one batch of rows that carry the group columns and the counted values."""
        group = self.spec.group
        zero = F.lit(0).cast("long")
        delta = rows.groupBy(*group).agg(
            *[agg.cast("long").alias(name) for name, agg in self.spec.additive.items()],
            *[zero.alias(name) for name in self.spec.distinct],
        )
        tasks = max(self.buckets, TASKS_PER_SPLIT * rows.rdd.getNumPartitions())
        for name, (value, cond) in self.spec.distinct.items():
            kept = rows.where(F.col(value).isNotNull() if cond is None else (cond & F.col(value).isNotNull()))
            values = kept.select(*group, F.col(value).cast("string").alias("value"))
            keys = values.mapInArrow(_without_near_repeats, values.schema).repartition(tasks, *group, "value").distinct()
            place = os.path.join(self._keys_path, f"measure={name}", f"batch_id={batch_id}")
            keys.write.mode("overwrite").options(**CODEC).parquet(place)
            stored = self.spark.read.schema(self._keys_schema()).parquet(self._keys_path).where(F.col("measure") == F.lit(name))
            fresh = stored.where(F.col("batch_id") == F.lit(batch_id))
            earlier = stored.where(F.col("batch_id") < F.lit(batch_id)).select(*group, "value")
            if not earlier.isEmpty():
                by_key = [*group, "value"]
                fresh = fresh.repartition(tasks, *by_key).join(earlier.repartition(tasks, *by_key), by_key, "left_anti")
            counted = fresh.groupBy(*group).agg(F.count(F.lit(1)).alias(name))
            delta = delta.join(counted.withColumnRenamed(name, f"_{name}"), group, "left").select(
                *group,
                *[c for c in self.spec.measures if c != name],
                F.coalesce(F.col(f"_{name}"), zero).alias(name),
            )
        delta.select(*group, *self.spec.measures).write.mode("overwrite").parquet(
            os.path.join(self._deltas_path, f"batch_id={batch_id}")
        )

    def totals(self) -> DataFrame:
        """Current totals: one row per group seen so far."""
        group = self.spec.group
        if self._exists(self._deltas_path):
            deltas = self.spark.read.schema(self._deltas_schema()).parquet(self._deltas_path)
        else:
            deltas = self.spark.createDataFrame([], self._deltas_schema())
        return deltas.groupBy(*group).agg(*[F.sum(m).cast("long").alias(m) for m in self.spec.measures])
