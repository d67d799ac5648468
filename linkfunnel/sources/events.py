"""The three event tables: attempts, creations and drops.

All eight columns are nullable strings as exported. Tables are read with an
explicit schema (never inferred) and get a parsed ``event_time`` column.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkfunnel.functions.time import with_parsed_time

# The exported column names, in export order.
EVENT_COLUMNS = [
    "event_id",
    "user_id",
    "timestamp",
    "institution_name",
    "data_provider",
    "type",
    "source",
    "credential_id",
]

EVENT_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in EVENT_COLUMNS])

# Writer options of stored events and facts: ids are most of a row and hardly get smaller with the default codec.
CODEC = {"compression": "zstd"}

# Short table name -> stored table name.
TABLE_FILES = {
    "selected": "selected_events",
    "created": "created_events",
    "disconnected": "disconnected_events",
}

# The event type each table is meant to hold.
OWN_TYPES = {"selected": "connect", "created": "created", "disconnected": "disconnected"}

# Key that links an attempt to the creation it led to.
ATTEMPT_KEY = ["user_id", "institution_name", "data_provider"]


@dataclass(frozen=True)
class EventTables:
    """The three parsed event tables."""

    selected: DataFrame
    created: DataFrame
    disconnected: DataFrame

    def items(self):
        return [("selected", self.selected), ("created", self.created), ("disconnected", self.disconnected)]


def read_raw_table(spark: SparkSession, path: str) -> DataFrame:
    """Read one event table with the declared all-string schema."""
    return spark.read.schema(EVENT_SCHEMA).parquet(path)


def with_event_time(df: DataFrame) -> DataFrame:
    """Add the parsed ``event_time``; rows with unreadable stamps are kept."""
    return with_parsed_time(df)


def table_path(data_dir: str, short_name: str) -> str:
    return os.path.join(data_dir, TABLE_FILES[short_name] + ".parquet")


def read_events(spark: SparkSession, data_dir: str) -> EventTables:
    """Read and parse the three event tables stored under ``data_dir``."""
    frames = {name: with_event_time(read_raw_table(spark, table_path(data_dir, name))) for name in TABLE_FILES}
    return EventTables(**frames)


def from_frames(selected: DataFrame, created: DataFrame, disconnected: DataFrame) -> EventTables:
    """Parse three already loaded eight-column frames."""
    return EventTables(
        selected=with_event_time(selected.select(*EVENT_COLUMNS)),
        created=with_event_time(created.select(*EVENT_COLUMNS)),
        disconnected=with_event_time(disconnected.select(*EVENT_COLUMNS)),
    )


def stacked(events: EventTables) -> DataFrame:
    """All three tables in one frame with a ``table_name`` column."""
    parts = [df.select(F.lit(name).alias("table_name"), *EVENT_COLUMNS, "event_time") for name, df in events.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_with_position(spark: SparkSession, *paths: str) -> DataFrame:
    """Read one event table, or some of its files, with each row's stored position.

    ``file_path`` and ``row_index`` come from the Parquet reader's hidden
    metadata, so stored order survives any later shuffle.
    """
    scan = spark.read.schema(EVENT_SCHEMA).parquet(*paths)
    positioned = scan.select(
        *EVENT_COLUMNS, F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.row_index").alias("row_index")
    )
    return with_event_time(positioned)
