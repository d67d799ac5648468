"""A stored connection fact table that new events are merged into.

Each merged batch of events only recomputes the facts it can change. A
credential's fact depends on three things: its own creation rows, the
attempts on the (user, institution, provider) of those creations, and its
own drops. So a batch touches

* every credential named by a new creation or drop, and
* every credential created on a (user, institution, provider) that a new
  attempt names,

and only those credentials are rebuilt, from all events stored so far, with
the same plan as the full fact table. The first batch touches them all. Late rows need no special handling:
they are simply part of the stored events when their credentials are
rebuilt, so nothing is dropped for lateness.

Layout under the store's root folder (shared storage on a cluster)::

    layout/                                        the number of hash buckets
    events/batch_id=<b>/                           every merged row, as read, with its table_name
    facts/part=<p>/                                the fact table
    alerts/batch_id=<b>/                           raised and withdrawn quick-drop alerts
    staging/batch_id=<b>/{facts,alerts}/           a later batch's new content, before it is applied
    commits/batch_id=<b>/                          written once the batch is applied

``part`` is a hash bucket of ``credential_id``. A batch rewrites only the fact
buckets it touches (dynamic partition overwrite). Events are stored as they
come: dealing them to buckets would sort every row of a large batch, which
spills, and a batch of any size needs rows of nearly all buckets.

A batch runs in three steps, each safe to repeat: store its events
(overwriting its own ``batch_id`` folder), stage the new content of the
touched fact buckets, then apply the staged content and write the commit
marker. A stop at any point is resumed by merging the same batch again: a
committed batch is skipped, a fully staged one is applied from its staging
folder, and anything earlier is redone from the stored events. A new store's
first batch has no facts to keep, so it writes its own in place and commits.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfunnel.plans.facts import FACT_COLUMNS, connection_facts
from linkfunnel.sources.events import ATTEMPT_KEY, CODEC, EVENT_COLUMNS, EventTables, with_event_time
from linkfunnel.sources.textfiles import delete_folder

# Number of hash buckets of the stored tables. A batch rewrites the fact
# buckets it touches, so more buckets mean smaller rewrites for small batches.
DEFAULT_BUCKETS = 64

# Columns of one alert: a connection that dropped within its first day.
ALERT_COLUMNS = [
    "credential_id",
    "user_id",
    "institution_name",
    "data_provider",
    "source",
    "created_at",
    "disconnected_at",
    "hrs_diff",
]

# Stored layouts, given explicitly so that empty folders read as empty tables.
EVENT_STORE_SCHEMA = "table_name string, " + ", ".join(f"{c} string" for c in EVENT_COLUMNS) + ", batch_id bigint"
FACT_STORE_SCHEMA = (
    "user_id string, created_at timestamp_ntz, created_date date, source string, institution_name string, "
    "data_provider string, event_id string, credential_id string, disconnected_at timestamp_ntz, "
    "hrs_diff bigint, successful_connection int, part int"
)
ALERT_SCHEMA = (
    "credential_id string, user_id string, institution_name string, data_provider string, source string, "
    "created_at timestamp_ntz, disconnected_at timestamp_ntz, hrs_diff bigint, alert_state string"
)
ALERT_LOG_SCHEMA = ALERT_SCHEMA + ", batch_id bigint"

# Alert log states.
RAISED = "raised"
WITHDRAWN = "withdrawn"


def _bucket(cols: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _collect_buckets(df: DataFrame) -> list[int]:
    # At most ``buckets`` distinct values, so the list has a fixed bound.
    return sorted(r[0] for r in df.distinct().collect())


def _null_safe_semi(df: DataFrame, keys: DataFrame, col: str = "credential_id") -> DataFrame:
    other = keys.select(F.col(col).alias("_key"))
    return df.join(other, df[col].eqNullSafe(other["_key"]), "left_semi")


def _null_safe_anti(df: DataFrame, keys: DataFrame, col: str = "credential_id") -> DataFrame:
    other = keys.select(F.col(col).alias("_key"))
    return df.join(other, df[col].eqNullSafe(other["_key"]), "left_anti")


@dataclass(frozen=True)
class FactStore:
    """The fact table, the events behind it and the merge progress, under ``root``."""

    spark: SparkSession
    root: str
    buckets: int = DEFAULT_BUCKETS

    def __post_init__(self) -> None:
        # A store keeps the number of buckets that it was begun with.
        if _path_exists(self.spark, os.path.join(self.layout_path, "_SUCCESS")):
            saved = self.spark.read.schema("buckets int").parquet(self.layout_path).first()["buckets"]
            object.__setattr__(self, "buckets", saved)

    # Paths ------------------------------------------------------------------

    @property
    def layout_path(self) -> str:
        return os.path.join(self.root, "layout")

    @property
    def events_path(self) -> str:
        return os.path.join(self.root, "events")

    @property
    def facts_path(self) -> str:
        return os.path.join(self.root, "facts")

    @property
    def alerts_path(self) -> str:
        return os.path.join(self.root, "alerts")

    def staging_path(self, batch_id: int, what: str) -> str:
        return os.path.join(self.root, "staging", f"batch_id={batch_id}", what)

    def commit_path(self, batch_id: int) -> str:
        return os.path.join(self.root, "commits", f"batch_id={batch_id}")

    # State ------------------------------------------------------------------

    def is_committed(self, batch_id: int) -> bool:
        return _path_exists(self.spark, os.path.join(self.commit_path(batch_id), "_SUCCESS"))

    def _is_staged(self, batch_id: int) -> bool:
        return all(
            _path_exists(self.spark, os.path.join(self.staging_path(batch_id, what), "_SUCCESS"))
            for what in ("facts", "alerts")
        )

    def _has_facts(self) -> bool:
        return _path_exists(self.spark, self.facts_path)

    def stored_facts(self) -> DataFrame:
        """The fact table with its bucket column; empty before the first merge."""
        if self._has_facts():
            return self.spark.read.schema(FACT_STORE_SCHEMA).parquet(self.facts_path)
        return self.spark.createDataFrame([], FACT_STORE_SCHEMA)

    def facts(self) -> DataFrame:
        """The fact table in the columns of the full fact table."""
        return self.stored_facts().select(*FACT_COLUMNS)

    def alert_log(self) -> DataFrame:
        """Every alert change: one row per (batch, credential) whose alert changed."""
        if _path_exists(self.spark, self.alerts_path):
            return self.spark.read.schema(ALERT_LOG_SCHEMA).parquet(self.alerts_path)
        return self.spark.createDataFrame([], ALERT_LOG_SCHEMA)

    def alerts(self) -> DataFrame:
        """Alerts still standing: the latest change per credential, if it raised one."""
        latest = (
            self.alert_log()
            .groupBy("credential_id")
            .agg(F.max_by(F.struct(*ALERT_COLUMNS, "alert_state"), F.col("batch_id")).alias("last"))
        )
        return latest.where(F.col("last.alert_state") == F.lit(RAISED)).select(
            *[F.col(f"last.{c}").alias(c) for c in ALERT_COLUMNS]
        )

    def events(self, where: Column | None = None) -> DataFrame:
        """Stored events, optionally filtered; each file holds few tables, so a filter on ``table_name`` skips most others."""
        df = self.spark.read.schema(EVENT_STORE_SCHEMA).parquet(self.events_path)
        return df if where is None else df.where(where)

    # Merge ------------------------------------------------------------------

    def merge(self, batch_id: int, batch: DataFrame) -> None:
        """Merge one batch of tagged event rows (``table_name`` plus the eight columns).

        Safe to call again with the same batch: a committed batch is skipped,
        and an interrupted one finishes with the same result.
        """
        if self.is_committed(batch_id):
            return
        if not _path_exists(self.spark, os.path.join(self.layout_path, "_SUCCESS")):
            self.spark.createDataFrame([(self.buckets,)], "buckets int").write.mode("overwrite").parquet(self.layout_path)
        if self._is_staged(batch_id):
            self._apply(batch_id)
            return
        self._store_events(batch_id, batch)
        if not _path_exists(self.spark, os.path.join(self.root, "commits")):
            self._begin(batch_id)
            return
        self._stage(batch_id)
        self._apply(batch_id)
        delete_folder(self.spark, os.path.dirname(self.staging_path(batch_id, "facts")))

    def _store_events(self, batch_id: int, batch: DataFrame) -> None:
        place = os.path.join(self.events_path, f"batch_id={batch_id}")
        batch.select("table_name", *EVENT_COLUMNS).write.mode("overwrite").options(**CODEC).parquet(place)

    def stored_events(self) -> EventTables:
        """All merged events, parsed, as the three event tables."""
        return EventTables(*(self._table(name) for name in ("selected", "created", "disconnected")))

    def _table(self, name: str, where: Column | None = None) -> DataFrame:
        """One stored event table, parsed, optionally filtered."""
        scan = self.events(F.col("table_name") == F.lit(name))
        if where is not None:
            scan = scan.where(where)
        return with_event_time(scan.select(*EVENT_COLUMNS))

    def _stage(self, batch_id: int) -> None:
        spark = self.spark
        this_batch = F.col("batch_id") == F.lit(batch_id)
        new = EventTables(*(self._table(name, this_batch) for name in ("selected", "created", "disconnected")))

        # Attempt keys named by the new attempts, and the credentials they reach.
        keyed = F.lit(True)
        for k in ATTEMPT_KEY:
            keyed = keyed & F.col(k).isNotNull()
        new_triples = new.selected.where(keyed & F.col("event_time").isNotNull()).select(*ATTEMPT_KEY).distinct()
        reached = self._table("created").join(new_triples, ATTEMPT_KEY, "left_semi").select("credential_id")
        touched = (
            new.created.select("credential_id")
            .unionByName(new.disconnected.where(F.col("credential_id").isNotNull()).select("credential_id"))
            .unionByName(reached)
            .distinct()
            .withColumn("part", _bucket(["credential_id"], self.buckets))
            .checkpoint()
        )
        fact_parts = _collect_buckets(touched.select("part"))

        # Every event the touched credentials' facts depend on.
        created = _null_safe_semi(self._table("created"), touched).checkpoint()
        triples = created.where(keyed).select(*ATTEMPT_KEY).distinct()
        attempts = self._table("selected").join(triples, ATTEMPT_KEY, "left_semi")
        drops = self._table("disconnected").join(touched.select("credential_id"), "credential_id", "left_semi")
        rebuilt = connection_facts(EventTables(attempts, created, drops)).withColumn(
            "part", _bucket(["credential_id"], self.buckets)
        )

        # New content of the touched buckets: untouched facts kept, touched ones rebuilt.
        old = self.stored_facts().where(F.col("part").isin(fact_parts))
        kept = _null_safe_anti(old, touched)
        staged_facts = kept.unionByName(rebuilt.select(*old.columns))
        staged_facts.write.mode("overwrite").options(**CODEC).parquet(self.staging_path(batch_id, "facts"))

        # Alert changes: raised where a quick drop is new or changed, withdrawn where it is gone.
        before = _null_safe_semi(old, touched).where(F.col("successful_connection") == 0)
        after = spark.read.schema(FACT_STORE_SCHEMA).parquet(self.staging_path(batch_id, "facts")).where(
            (F.col("successful_connection") == 0) & F.col("part").isin(fact_parts)
        )
        after = after.join(touched.select("credential_id"), "credential_id", "left_semi")
        raised = after.select(*ALERT_COLUMNS).exceptAll(before.select(*ALERT_COLUMNS)).withColumn(
            "alert_state", F.lit(RAISED)
        )
        withdrawn = (
            before.select(*ALERT_COLUMNS)
            .join(after.select("credential_id"), "credential_id", "left_anti")
            .withColumn("alert_state", F.lit(WITHDRAWN))
        )
        changes = raised.unionByName(withdrawn).withColumn("batch_id", F.lit(batch_id).cast("long"))
        changes.write.mode("overwrite").parquet(self.staging_path(batch_id, "alerts"))

    def _begin(self, batch_id: int) -> None:
        """Merge a new store's first batch: it touches every credential and replaces nothing, so its facts are written once."""
        facts = connection_facts(self.stored_events()).withColumn("part", _bucket(["credential_id"], self.buckets))
        facts.write.mode("overwrite").options(**CODEC).partitionBy("part").parquet(self.facts_path)
        quick = self.stored_facts().where(F.col("successful_connection") == 0)
        self._log_alerts(batch_id, quick.select(*ALERT_COLUMNS, F.lit(RAISED).alias("alert_state")))
        self._commit(batch_id)

    def _apply(self, batch_id: int) -> None:
        staged = self.spark.read.schema(FACT_STORE_SCHEMA).parquet(self.staging_path(batch_id, "facts"))
        (
            staged.write.mode("overwrite")
            .options(**CODEC)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("part")
            .parquet(self.facts_path)
        )
        changes = self.spark.read.schema(ALERT_LOG_SCHEMA).parquet(self.staging_path(batch_id, "alerts"))
        self._log_alerts(batch_id, changes.drop("batch_id"))
        self._commit(batch_id)

    def _log_alerts(self, batch_id: int, changes: DataFrame) -> None:
        changes.write.mode("overwrite").options(**CODEC).parquet(os.path.join(self.alerts_path, f"batch_id={batch_id}"))

    def _commit(self, batch_id: int) -> None:
        self.spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("overwrite").parquet(
            self.commit_path(batch_id)
        )


def tag_tables(events: dict[str, DataFrame]) -> DataFrame:
    """One frame of raw event rows with their ``table_name``."""
    parts = [df.select(F.lit(name).alias("table_name"), *EVENT_COLUMNS) for name, df in events.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
