"""Structured Streaming jobs over the three event tables.

The tables are read as file streams; each micro-batch of attempts,
creations and drops is merged into a :class:`FactStore` from
``foreachBatch``. The stream's checkpoint records which files were read, and
the store's commit markers record which micro-batches were applied, so a
stopped job resumes where it left off without losing or repeating rows.

No watermark is set: facts are rebuilt from all stored events of the
credentials a batch touches, so a row that arrives days late still counts,
and the stream keeps no unbounded in-memory state.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfunnel.plans import export
from linkfunnel.sources.events import EVENT_COLUMNS, EVENT_SCHEMA, EventTables
from linkfunnel.sources.export import EXPORT_SCHEMA
from linkfunnel.streaming.counts import CountSpec, RunningCounts
from linkfunnel.streaming.dedupe import FirstArrivals
from linkfunnel.streaming.factstore import DEFAULT_BUCKETS, FactStore


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def event_stream(
    spark: SparkSession,
    paths: dict[str, str],
    max_files_per_trigger: int | None = None,
    with_position: bool = False,
) -> DataFrame:
    """The event tables at ``paths`` (short name -> path) as one stream of tagged rows.

    ``with_position`` adds each row's file modification time, file path and
    row index, from the file reader's hidden metadata.
    """
    parts = []
    for name, path in paths.items():
        reader = spark.readStream.schema(EVENT_SCHEMA)
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if not _is_directory(spark, path):
            # A file stream watches a folder: watch the file's folder for that one name.
            reader = reader.option("pathGlobFilter", os.path.basename(path))
            path = os.path.dirname(path)
        extra = (
            [
                F.col("_metadata.file_modification_time").alias("file_modification_time"),
                F.col("_metadata.file_path").alias("file_path"),
                F.col("_metadata.row_index").alias("row_index"),
            ]
            if with_position
            else []
        )
        parts.append(reader.parquet(path).select(F.lit(name).alias("table_name"), *EVENT_COLUMNS, *extra))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def report_path(store_root: str, name: str) -> str:
    return os.path.join(store_root, "reports", name)


def read_report(store: FactStore, name: str, report: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A fact report kept by :func:`run_fact_stream`; computed from the facts if no batch has run yet."""
    return _read_kept(store, name, lambda: report(store.facts()))


def read_event_report(store: FactStore, name: str, report: Callable[[EventTables], DataFrame]) -> DataFrame:
    """An event report kept by :func:`run_fact_stream`; computed from the stored events if no batch has run yet."""
    return _read_kept(store, name, lambda: report(store.stored_events()))


def _read_kept(store: FactStore, name: str, fallback: Callable[[], DataFrame]) -> DataFrame:
    path = report_path(store.root, name)
    jvm = store.spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_SUCCESS"))
    if hpath.getFileSystem(store.spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
        return store.spark.read.parquet(path)
    return fallback()


def run_fact_stream(
    spark: SparkSession,
    paths: dict[str, str],
    store_root: str,
    max_files_per_trigger: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
    reports: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
    event_reports: dict[str, Callable[[EventTables], DataFrame]] | None = None,
) -> FactStore:
    """Merge everything the event streams hold now into the store at ``store_root``.

    Runs with the available-now trigger: it processes all files present when
    it starts, in as many micro-batches as the file limit asks for, and
    stops. Calling it again later picks up only files added since.

    ``reports`` maps a name to a function of the fact table; each is
    recomputed from the stored facts after every micro-batch and written to
    ``reports/<name>`` under the root, so the reports stay current too.
    ``event_reports`` do the same from all stored events (for audits whose
    result changes when a late predecessor arrives).
    """
    store = FactStore(spark, store_root, buckets)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch_id, batch)
        for name, report in (reports or {}).items():
            report(store.facts()).write.mode("overwrite").parquet(report_path(store_root, name))
        for name, event_report in (event_reports or {}).items():
            event_report(store.stored_events()).write.mode("overwrite").parquet(report_path(store_root, name))

    run_available_now(event_stream(spark, paths, max_files_per_trigger), store_root, merge)
    return store


def run_available_now(stream: DataFrame, root: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Run ``handle`` on every micro-batch of what ``stream`` holds now, then stop.

    Progress is kept in ``stream_checkpoint`` under ``root``, so a later run
    starts after the last completed micro-batch.
    """
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", os.path.join(root, "stream_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_count_stream(
    spark: SparkSession,
    paths: dict[str, str],
    root: str,
    spec: CountSpec,
    prepare: Callable[[DataFrame], DataFrame],
    max_files_per_trigger: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> RunningCounts:
    """Keep exact running counts over the event streams.

    ``prepare`` turns a micro-batch of tagged event rows into the rows that
    ``spec`` counts (its group columns and counted values).
    """
    counts = RunningCounts(spark, root, spec, buckets)

    def merge(batch: DataFrame, batch_id: int) -> None:
        counts.merge(batch_id, prepare(batch))

    run_available_now(event_stream(spark, paths, max_files_per_trigger), root, merge)
    return counts


def run_dedupe_stream(
    spark: SparkSession,
    paths: dict[str, str],
    root: str,
    max_files_per_trigger: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> FirstArrivals:
    """Forward the event streams with repeated event ids removed, first arrival kept."""
    firsts = FirstArrivals(spark, root, buckets)

    def merge(batch: DataFrame, batch_id: int) -> None:
        firsts.merge(batch_id, batch)

    run_available_now(event_stream(spark, paths, max_files_per_trigger, with_position=True), root, merge)
    return firsts


def _file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not _is_directory(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def repaired_stream_paths(root: str) -> dict[str, str]:
    return export.repair_paths(root)


def run_export_repair_stream(
    spark: SparkSession, lines_path: str, root: str, max_files_per_trigger: int | None = None
) -> dict[str, str]:
    """Repair export lines as their files land; returns the output folders.

    Each micro-batch's repaired records, rejects and per-file summary are
    written as comma CSV under its own ``batch_id`` partition, each export
    file in its own folder. A rerun of a batch after a stop replaces exactly
    that partition, so every landed file is repaired once.
    """
    paths = repaired_stream_paths(root)

    def repair(batch: DataFrame, batch_id: int) -> None:
        classified = export.classify_lines(batch)
        stamp = F.lit(batch_id).cast("long")
        (
            export.repaired_records(classified)
            .withColumns({"export_file": F.col("file_name"), "batch_id": stamp})
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("export_file", "batch_id")
            .options(**export.CSV_OPTIONS)
            .csv(paths["repaired"])
        )
        for name, frame in (
            ("rejects", export.rejected_records(classified)),
            ("summary", export.file_summary(classified)),
        ):
            frame.withColumn("export_file", F.col("file_name")).write.mode("overwrite").partitionBy("export_file").options(
                **export.CSV_OPTIONS
            ).csv(os.path.join(paths[name], f"batch_id={batch_id}"))

    run_available_now(_file_stream(spark, lines_path, EXPORT_SCHEMA, max_files_per_trigger), root, repair)
    return paths


def read_stream_repaired(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """All records repaired so far by :func:`run_export_repair_stream`."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in export.REPAIRED_SCHEMA.fields)
    full = f"{schema}, export_file string, batch_id bigint"
    if not _is_directory(spark, paths["repaired"]):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(full).options(**export.CSV_OPTIONS).csv(paths["repaired"])
    return df.select(*export.REPAIRED_SCHEMA.fieldNames())
