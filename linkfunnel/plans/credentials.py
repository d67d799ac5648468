"""Per-credential histories: repeated creations and drops, re-authentication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkfunnel.sources.events import ATTEMPT_KEY, EVENT_COLUMNS, EventTables


def _repeated(df: DataFrame, first: str, last: str) -> DataFrame:
    # Two stages: rows collapse per (credential, id, minute) map-side, so a
    # credential seen on many rows never needs its rows gathered in one task.
    keyed = df.where(F.col("credential_id").isNotNull())
    per_version = keyed.groupBy("credential_id", "event_id", "event_time").agg(F.count(F.lit(1)).alias("n"))
    per_id = per_version.groupBy("credential_id", "event_id").agg(
        F.sum("n").alias("n"), F.min("event_time").alias("lo"), F.max("event_time").alias("hi")
    )
    per_time = per_version.where(F.col("event_time").isNotNull()).select("credential_id", "event_time").distinct()
    times = per_time.groupBy("credential_id").agg(F.count(F.lit(1)).alias("times"))
    out = per_id.groupBy("credential_id").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count("event_id").alias("distinct_events"),
        F.min("lo").alias(first),
        F.max("hi").alias(last),
    )
    return (
        out.where(F.col("rows") >= 2)
        .join(times, "credential_id", "left")
        .select(
            "credential_id",
            "rows",
            "distinct_events",
            F.coalesce(F.col("times"), F.lit(0)).cast("long").alias("times"),
            first,
            last,
        )
    )


def repeated_creations(created: DataFrame) -> DataFrame:
    """Credentials with two or more creation rows."""
    return _repeated(created, "first_created_at", "last_created_at")


def repeated_disconnects(disconnected: DataFrame) -> DataFrame:
    """Credentials with two or more drop rows."""
    return _repeated(disconnected, "first_disconnected_at", "last_disconnected_at")


def credential_lifecycle(events: EventTables) -> DataFrame:
    """One row per credential: creations, drops, first and last times, still connected."""
    made = (
        events.created.where(F.col("credential_id").isNotNull())
        .groupBy("credential_id")
        .agg(F.count(F.lit(1)).alias("creations"), F.min("event_time").alias("first_created_at"))
    )
    dropped = (
        events.disconnected.where(F.col("credential_id").isNotNull())
        .groupBy("credential_id")
        .agg(
            F.count(F.lit(1)).alias("drops"),
            F.min("event_time").alias("first_disconnected_at"),
            F.max("event_time").alias("last_disconnected_at"),
        )
    )
    both = made.join(dropped, "credential_id", "full")
    creations = F.coalesce(F.col("creations"), F.lit(0)).cast("long")
    still = F.col("first_created_at").isNotNull() & F.coalesce(
        F.col("last_disconnected_at") < F.col("first_created_at"), F.col("last_disconnected_at").isNull()
    )
    return both.select(
        "credential_id",
        creations.alias("creations"),
        F.coalesce(F.col("drops"), F.lit(0)).cast("long").alias("drops"),
        "first_created_at",
        "first_disconnected_at",
        "last_disconnected_at",
        (creations == 0).alias("never_created"),
        still.alias("connected_at_end"),
    )


def credential_reauth_attempts(selected: DataFrame, created: DataFrame) -> DataFrame:
    """Attempts naming a credential: is it known, and was it created after the attempt?"""
    known = (
        created.where(F.col("credential_id").isNotNull())
        .groupBy("credential_id")
        .agg(F.max("event_time").alias("last_created_at"))
        .withColumn("known", F.lit(1))
    )
    reauth = selected.where(F.col("credential_id").isNotNull()).join(known, "credential_id", "left")
    return reauth.select(
        *EVENT_COLUMNS,
        F.coalesce(F.col("known"), F.lit(0)).cast("int").alias("credential_known"),
        F.when(F.col("last_created_at") > F.col("event_time"), 1).otherwise(0).cast("int").alias("created_after"),
    )


def attempts_before_creation(selected: DataFrame, created: DataFrame) -> DataFrame:
    """For every creation row: attempts strictly before it on its key, and their first and last times.

    Attempts reduce to counts per (key, minute); a running count, minimum
    and latest time over each key's minutes answer every creation minute at
    once, bounded per key by the number of minutes.
    """
    keyed = F.col("event_time").isNotNull()
    for k in ATTEMPT_KEY:
        keyed = keyed & F.col(k).isNotNull()
    minutes = selected.where(keyed).groupBy(*ATTEMPT_KEY, "event_time").agg(F.count(F.lit(1)).alias("n"))
    probes = created.where(keyed).select(*ATTEMPT_KEY, "event_time").distinct()
    stacked = probes.select(*ATTEMPT_KEY, "event_time", F.lit(0).alias("side"), F.lit(0).cast("long").alias("n")).unionByName(
        minutes.select(*ATTEMPT_KEY, "event_time", F.lit(1).alias("side"), "n")
    )
    frame = (
        Window.partitionBy(*ATTEMPT_KEY)
        .orderBy(F.col("event_time").asc(), F.col("side").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    attempt_time = F.when(F.col("side") == 1, F.col("event_time"))
    running = stacked.select(
        *ATTEMPT_KEY,
        "event_time",
        "side",
        F.sum("n").over(frame).alias("attempts"),
        F.min(attempt_time).over(frame).alias("first_attempt_at"),
        F.max(attempt_time).over(frame).alias("last_attempt_at"),
    ).where(F.col("side") == 0).drop("side")
    out = created.join(running, [*ATTEMPT_KEY, "event_time"], "left")
    return out.select(
        *EVENT_COLUMNS,
        F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
        F.when(F.col("attempts") > 0, F.col("first_attempt_at")).alias("first_attempt_at"),
        F.when(F.col("attempts") > 0, F.col("last_attempt_at")).alias("last_attempt_at"),
    )

