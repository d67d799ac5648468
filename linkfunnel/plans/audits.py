"""Data-quality audits of the event tables.

Each audit is an aggregation whose state combines map-side; existence tests
against another table first reduce that table to one row per key (its
earliest typed time), so a left join never fans out.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfunnel.sources.events import ATTEMPT_KEY, EVENT_COLUMNS, OWN_TYPES, EventTables, stacked

# Value of the ``type`` column naming each table in the audits.
AUDIT_TYPE_NAMES = {"selected": "connect", "created": "created", "disconnected": "disconnected"}

# Only white space: space, tab, newline, carriage return, form feed, vertical tab.
BLANK_PATTERN = r"^[ \t\n\r\f\x0B]*$"


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_type_audit(events: EventTables) -> DataFrame:
    """Per non-empty table: non-NULL ids, distinct ids, distinct ids with a NULL type."""

    def one(name: str, df: DataFrame) -> DataFrame:
        per_id = df.groupBy("event_id").agg(
            F.count(F.lit(1)).alias("n"), F.max(F.col("type").isNull().cast("int")).alias("null_type")
        )
        return per_id.groupBy(F.lit(AUDIT_TYPE_NAMES[name]).alias("type")).agg(
            F.coalesce(F.sum(F.when(F.col("event_id").isNotNull(), F.col("n"))), F.lit(0)).cast("long").alias("events"),
            F.count("event_id").alias("distinct_events"),
            F.count(F.when(F.col("null_type") == 1, F.col("event_id"))).alias("null_rows"),
        )

    return _union(one(n, df) for n, df in events.items())


def _typed(df: DataFrame, short_name: str) -> DataFrame:
    return df.where(F.col("type") == OWN_TYPES[short_name])


def marked_creations(events: EventTables) -> DataFrame:
    """Typed creation rows; ``orphan`` marks those with no typed attempt on the same key strictly earlier."""
    first_attempt = (
        _typed(events.selected, "selected")
        .where(F.col("event_time").isNotNull())
        .groupBy(*ATTEMPT_KEY)
        .agg(F.min("event_time").alias("first_attempt_at"))
    )
    joined = _typed(events.created, "created").join(first_attempt, ATTEMPT_KEY, "left")
    has_earlier = F.coalesce(F.col("event_time") > F.col("first_attempt_at"), F.lit(False))
    return joined.withColumn("orphan", ~has_earlier)


def marked_disconnects(events: EventTables) -> DataFrame:
    """Typed drop rows; ``orphan`` marks those with no typed creation of the credential strictly earlier."""
    first_creation = (
        _typed(events.created, "created")
        .where(F.col("event_time").isNotNull())
        .groupBy("credential_id")
        .agg(F.min("event_time").alias("first_created_at"))
    )
    joined = _typed(events.disconnected, "disconnected").join(first_creation, "credential_id", "left")
    has_earlier = F.coalesce(F.col("event_time") > F.col("first_created_at"), F.lit(False))
    return joined.withColumn("orphan", ~has_earlier)


def orphan_creation_events(events: EventTables) -> DataFrame:
    return marked_creations(events).where("orphan").select(*EVENT_COLUMNS)


def orphan_disconnect_events(events: EventTables) -> DataFrame:
    return marked_disconnects(events).where("orphan").select(*EVENT_COLUMNS)


def orphan_audit(events: EventTables) -> DataFrame:
    """Distinct typed ids and distinct orphan ids, for creations and for drops."""

    def one(label: str, marked: DataFrame) -> DataFrame:
        per_id = marked.groupBy("event_id").agg(F.max("orphan").alias("orphan"))
        return per_id.groupBy(F.lit(label).alias("type")).agg(
            F.count("event_id").alias("events"),
            F.count(F.when(F.col("orphan"), F.col("event_id"))).alias("disregard_events"),
        )

    created = one("created", marked_creations(events))
    dropped = one("disconnected", marked_disconnects(events))
    return created.unionByName(dropped)


def duplicate_event_ids(events: EventTables) -> DataFrame:
    """Ids found on two or more rows of a table, and whether those rows are identical."""
    rows = stacked(events).where(F.col("event_id").isNotNull())
    versions = rows.groupBy("table_name", *EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("table_name", "event_id").agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_id.where(F.col("rows") >= 2).withColumn("exact_copies", F.col("versions") == 1)


def bad_timestamp_audit(events: EventTables) -> DataFrame:
    """Timestamp texts (NULL included) that do not read as a valid minute time."""
    return (
        stacked(events)
        .where(F.col("event_time").isNull())
        .groupBy("table_name", "timestamp")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def event_type_mismatch_audit(events: EventTables) -> DataFrame:
    """Non-NULL type values other than the table's own, with row and id counts."""

    def one(name: str, df: DataFrame) -> DataFrame:
        other = df.where(F.col("type").isNotNull() & (F.col("type") != OWN_TYPES[name]))
        return other.groupBy(F.lit(name).alias("table_name"), "type").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("event_id").alias("distinct_events")
        )

    return _union(one(n, df) for n, df in events.items())


def column_null_profile(events: EventTables) -> DataFrame:
    """NULL and blank counts for each of the eight columns of each table: 24 rows."""

    def one(name: str, df: DataFrame) -> DataFrame:
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c in EVENT_COLUMNS:
            aggs.append(F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"{c}__nulls"))
            aggs.append(F.count(F.when(F.col(c).rlike(BLANK_PATTERN), F.lit(1))).alias(f"{c}__blanks"))
        profile = df.agg(*aggs)
        cells = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"), F.col(f"{c}__nulls").alias("nulls"), F.col(f"{c}__blanks").alias("blanks")
                )
                for c in EVENT_COLUMNS
            ]
        )
        return profile.select(F.lit(name).alias("table_name"), "rows", F.inline(cells)).select(
            "table_name", "column_name", "rows", "nulls", "blanks"
        )

    return _union(one(n, df) for n, df in events.items())


def dedupe_events(events: EventTables) -> DataFrame:
    """Each table without exact repeated rows (NULLs compare equal)."""
    return _union(df.select(F.lit(n).alias("table_name"), *EVENT_COLUMNS).distinct() for n, df in events.items())


def with_time_check(table: DataFrame) -> DataFrame:
    """Add ``time_ok``: false where a time is given but can't be read."""
    return table.withColumn("time_ok", ~(F.col("timestamp").isNotNull() & F.col("event_time").isNull()))


def busiest_users(selected: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` users with the most attempts (ties to the smaller id)."""
    counts = selected.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("user_id").asc()).limit(k).select("user_id")


def _users_filter(df: DataFrame, user_ids: list[str] | DataFrame) -> DataFrame:
    if isinstance(user_ids, DataFrame):
        return df.join(user_ids.select("user_id").distinct(), "user_id", "left_semi")
    return df.where(F.col("user_id").isin(list(user_ids)))


def user_event_lookup(selected: DataFrame, user_ids: list[str] | DataFrame) -> DataFrame:
    """Every attempt row of the listed users, unchanged."""
    return _users_filter(selected, user_ids).select(*EVENT_COLUMNS)


def user_event_timeline(events: EventTables, user_ids: list[str] | DataFrame) -> DataFrame:
    """All events of the listed users from the three tables, in time order."""
    rows = _users_filter(stacked(events), user_ids).select("table_name", *EVENT_COLUMNS, "event_time")
    return rows.orderBy(F.col("user_id").asc(), F.col("event_time").asc_nulls_last(), F.col("table_name").asc())
