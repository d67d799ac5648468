"""Forward the event streams with repeated event ids removed.

For each table and non-NULL ``event_id`` only the first arrival is kept:
the first in stream order, which is batch order, then file order (file
modification time, then path), then the row's position in its file. Rows
with a NULL ``event_id`` are all kept.

Within a micro-batch the first row per id is a ``min_by`` aggregate over
the arrival position, combined map-side, so an id repeated on a third of
all rows still spreads over many tasks. Across micro-batches each batch
stores the ids it forwarded by hash bucket, and a row is dropped when an
earlier batch already holds its id. The seen-id table lives in storage, not
in stream state memory.

Layout under the root folder::

    seen/part=<p>/batch_id=<b>/                 (table_name, event_id) forwarded in batch b
    events/table_name=<t>/batch_id=<b>/         the forwarded rows, one table per event type

Each batch only compares against batches with a smaller id and overwrites
its own partitions, so merging a batch again after a stop writes the same
rows: nothing is lost or forwarded twice.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfunnel.sources.events import EVENT_COLUMNS

DEFAULT_BUCKETS = 64

# Stream position columns a micro-batch must carry.
POSITION_COLUMNS = ["file_modification_time", "file_path", "row_index"]

SEEN_SCHEMA = "table_name string, event_id string, part int, batch_id bigint"
FORWARDED_SCHEMA = ", ".join(f"{c} string" for c in EVENT_COLUMNS) + ", table_name string, batch_id bigint"


@dataclass(frozen=True)
class FirstArrivals:
    """First arrival per (table, event_id) of a stream of tagged event rows, under ``root``."""

    spark: SparkSession
    root: str
    buckets: int = DEFAULT_BUCKETS

    @property
    def _seen_path(self) -> str:
        return os.path.join(self.root, "seen")

    @property
    def _events_path(self) -> str:
        return os.path.join(self.root, "events")

    def _part(self):
        return F.pmod(F.xxhash64("table_name", "event_id"), F.lit(self.buckets)).cast("int")

    def merge(self, batch_id: int, batch: DataFrame) -> None:
        """Forward one micro-batch: tagged event rows with their stream position."""
        position = F.struct(*[F.col(c) for c in POSITION_COLUMNS])
        row = F.struct(*[F.col(c) for c in EVENT_COLUMNS])
        keyed = batch.where(F.col("event_id").isNotNull())
        firsts = (
            keyed.groupBy("table_name", "event_id")
            .agg(F.min_by(row, position).alias("row"))
            .select("table_name", "row.*")
            .withColumn("part", self._part())
        )
        if self._exists(self._seen_path):
            earlier = (
                self.spark.read.schema(SEEN_SCHEMA)
                .parquet(self._seen_path)
                .where(F.col("batch_id") < F.lit(batch_id))
                .select("table_name", "event_id", "part")
            )
            firsts = firsts.join(earlier, ["table_name", "event_id", "part"], "left_anti")
        firsts = firsts.checkpoint()
        unkeyed = batch.where(F.col("event_id").isNull()).select("table_name", *EVENT_COLUMNS)
        forwarded = firsts.select("table_name", *EVENT_COLUMNS).unionByName(unkeyed)
        stamped = F.lit(batch_id).cast("long")
        (
            forwarded.withColumn("batch_id", stamped)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("table_name", "batch_id")
            .parquet(self._events_path)
        )
        (
            firsts.select("table_name", "event_id", "part")
            .withColumn("batch_id", stamped)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("part", "batch_id")
            .parquet(self._seen_path)
        )

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)

    def forwarded(self) -> DataFrame:
        """Every forwarded row: ``table_name`` and the eight event columns."""
        if self._exists(self._events_path):
            df = self.spark.read.schema(FORWARDED_SCHEMA).parquet(self._events_path)
        else:
            df = self.spark.createDataFrame([], FORWARDED_SCHEMA)
        return df.select("table_name", *EVENT_COLUMNS)
