"""Text files with exact line numbers, and the listing of a folder's files.

Spark reads a large text file in splits, side by side, so no task knows how
many lines precede its own. The lines are therefore staged together with the
split that they come from; a line's number is its place in its split plus the
lines of the file's earlier splits.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _hadoop_path(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any storage that Spark reads."""
    store, found = _hadoop_path(spark, path)
    return store.exists(found)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in the same run."""
    store, found = _hadoop_path(spark, path)
    store.delete(found, True)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's files: ``file_name, path, length, modified``. Their content is not read."""
    found = spark.read.format("binaryFile").load(folder)
    name = F.substring_index("path", "/", -1)
    return found.select(name.alias("file_name"), "path", "length", F.col("modificationTime").alias("modified"))


def numbered_lines(spark: SparkSession, paths: list[str], staging: str) -> DataFrame:
    """All lines of the files as ``file_name, line_no, raw_data``; numbers start at 0 in each file.

    Only a line feed ends a line, so carriage returns stay in the text. The
    lines are written to ``staging`` (an unused folder) and read from there:
    the numbers hold even when a lost task is run again.
    """
    # The reader takes patterns, so characters with a meaning there are escaped.
    exact = [re.sub(r"([\\\[\]{}*?])", r"\\\1", path) for path in paths]
    read = spark.read.option("lineSep", "\n").text(exact)
    read.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("raw_data"),
    ).write.parquet(staging)
    lines = spark.read.parquet(staging)
    splits = lines.groupBy("file_name", "split").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")
    placed = lines.join(splits.select("file_name", "split", shift.alias("shift")), ["file_name", "split"])
    return placed.select("file_name", (F.col("row") + F.col("shift")).alias("line_no"), "raw_data")
