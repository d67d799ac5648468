"""A record of which stored rows have been dealt to which merge batch.

The record is written before a batch is merged, and a batch's number decides
what the store keeps of it, so a stop at any point neither loses nor repeats
rows. Records are small: one row per file and batch.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = (
    "generation int, batch int, table_name string, path string, size long, modified string, first_row long, end_row long"
)


def stored_files(spark: SparkSession, path: str) -> list[dict]:
    """The Parquet files of a table with their size, modification time and number of rows."""
    parts = F.col("_metadata")
    rows = spark.read.parquet(path).select(
        parts["file_path"].alias("path"),
        parts["file_size"].alias("size"),
        parts["file_modification_time"].cast("string").alias("modified"),
        parts["row_index"].alias("row"),
    )
    # One row per file reaches the caller.
    return [r.asDict() for r in rows.groupBy("path", "size", "modified").agg((F.max("row") + 1).alias("rows")).orderBy("path").collect()]


def doubling_ranges(rows: int, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of ``size``, twice, four times ... ``size`` rows that cover ``rows`` rows; the last one may end beyond them."""
    first = 0
    while first < rows:
        yield first, first + size
        first, size = first + size, 2 * size


@dataclass
class MergeLog:
    """The merge record under ``root``; each rebuild starts a new generation with its own store."""

    spark: SparkSession
    root: str

    @property
    def _path(self) -> str:
        return os.path.join(self.root, "merge-log")

    def _rows(self) -> list[dict]:
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(self._path)
        if not folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            return []
        return [r.asDict() for r in self.spark.read.schema(SCHEMA).parquet(self._path).collect()]

    def _current(self) -> tuple[int, list[dict]]:
        rows = self._rows()
        generation = max((r["generation"] for r in rows), default=0)
        return generation, [r for r in rows if r["generation"] == generation]

    @property
    def store_root(self) -> str:
        return os.path.join(self.root, f"generation-{self._current()[0]}")

    def plan(self, files: dict[str, list[dict]], rows_per_batch: int) -> None:
        """Deal the rows of files that no batch has yet to new batches.

        The first new batch takes ``rows_per_batch`` rows of each file, and each
        further one twice as many as the one before. A merge's work grows with
        what is stored, so batches of one size would cost the square of the rows.
        """
        generation, known = self._current()
        stamp = lambda f: (f["path"], f["size"], f["modified"])
        here = {stamp(f) for found in files.values() for f in found}
        if any(stamp(r) not in here for r in known):
            generation, known = generation + 1, []
        dealt = {r["path"] for r in known}
        begin = max((r["batch"] for r in known), default=-1) + 1
        new = [
            (generation, begin + k, table, *stamp(f), first, min(end, f["rows"]))
            for table, found in files.items()
            for f in found
            if f["path"] not in dealt
            for k, (first, end) in enumerate(doubling_ranges(f["rows"], rows_per_batch))
        ]
        if new:
            self.spark.createDataFrame(new, SCHEMA).coalesce(1).write.mode("append").parquet(self._path)

    def batches(self) -> Iterator[tuple[int, list[dict]]]:
        """Every batch of this generation with its row ranges, in order."""
        _, rows = self._current()
        for batch in sorted({r["batch"] for r in rows}):
            yield batch, [r for r in rows if r["batch"] == batch]


def union_all(frames: list[DataFrame]) -> DataFrame:
    """All frames' rows, by column name."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
