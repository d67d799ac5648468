"""Connection facts: attribution, first drop and the success flag.

A creation is attributed to the latest attempt strictly before it on the
same (user, institution, provider). A credential created several times
keeps the pair with the latest attempt. Its first drop strictly after the
creation decides success: a connection succeeds when it never dropped or
lasted more than 24 whole hours.

Plan shape at scale: attempts and creations are shuffled once, by their
(user, institution, provider), and matched in a single sorted window pass,
which spills to disk if one key has very many rows. The per-credential
choice is a ``min`` over a preference struct, combined map-side so the NULL
credential group never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfunnel.functions.flags import success_flag
from linkfunnel.functions.time import minute_number, whole_hours
from linkfunnel.operators.asof import asof_match
from linkfunnel.operators.ordering import nulls_last
from linkfunnel.sources.events import ATTEMPT_KEY, EventTables

ATTRIBUTED_COLUMNS = [
    "credential_id",
    "user_id",
    "institution_name",
    "data_provider",
    "event_id",
    "created_at",
    "attempt_event_id",
    "connected_at",
    "source",
]

FACT_COLUMNS = [
    "user_id",
    "created_at",
    "created_date",
    "source",
    "institution_name",
    "data_provider",
    "event_id",
    "credential_id",
    "disconnected_at",
    "hrs_diff",
    "successful_connection",
]


def _keyed(df: DataFrame) -> DataFrame:
    cond = F.col("event_time").isNotNull()
    for k in ATTEMPT_KEY:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def creation_pairs(selected: DataFrame, created: DataFrame) -> DataFrame:
    """Each keyed creation row with its latest strictly earlier attempt.

    Of several attempts in that minute the smallest event_id counts, NULL last,
    and of its copies the smallest source. Creation rows without an earlier
    attempt are left out.
    """
    attempts = _keyed(selected).withColumnRenamed("event_id", "attempt_event_id")
    matched = asof_match(
        _keyed(created),
        attempts,
        ATTEMPT_KEY,
        "event_time",
        ["attempt_event_id", "source"],
        direction="backward",
        out="attempt",
        match_time="connected_at",
        carry=["credential_id", "event_id"],
        prefer=["attempt_event_id", "source"],
    )
    return matched.where(F.col("attempt").isNotNull()).select(
        "credential_id",
        "user_id",
        "institution_name",
        "data_provider",
        "event_id",
        F.col("event_time").alias("created_at"),
        F.col("attempt.attempt_event_id").alias("attempt_event_id"),
        F.col("attempt.connected_at").alias("connected_at"),
        F.col("attempt.source").alias("source"),
    )


def attribute_last_attempt(events: EventTables) -> DataFrame:
    """One row per credential (NULL ids form one group) from its best pair.

    Preference: latest attempt, then earliest creation, then smallest
    creation event_id, then smallest attempt event_id (NULL last).
    """
    pairs = creation_pairs(events.selected, events.created)
    choice = F.min(
        F.struct(
            (-minute_number(F.col("connected_at"))).alias("latest_attempt"),
            F.col("created_at"),
            *nulls_last("event_id", "event_id"),
            *nulls_last("attempt_event_id", "attempt_event_id"),
            F.col("connected_at"),
            F.col("user_id"),
            F.col("institution_name"),
            F.col("data_provider"),
            F.col("source"),
        )
    ).alias("best")
    return pairs.groupBy("credential_id").agg(choice).select(
        "credential_id",
        "best.user_id",
        "best.institution_name",
        "best.data_provider",
        "best.event_id",
        "best.created_at",
        "best.attempt_event_id",
        "best.connected_at",
        "best.source",
    )


def drop_minutes(disconnected: DataFrame) -> DataFrame:
    """Drop rows counted per (credential_id, minute); NULL ids and times match nothing."""
    return (
        disconnected.where(F.col("credential_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("credential_id", "event_time")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def first_disconnect_after(attributed: DataFrame, disconnected: DataFrame) -> DataFrame:
    """Earliest drop strictly after each attributed credential's creation, with the drop count."""
    return (
        attributed.where(F.col("credential_id").isNotNull())
        .select("credential_id", "created_at")
        .join(drop_minutes(disconnected), "credential_id", "inner")
        .where(F.col("event_time") > F.col("created_at"))
        .groupBy("credential_id")
        .agg(F.min("event_time").alias("disconnected_at"), F.sum("rows").cast("long").alias("drops"))
    )


def connection_facts(events: EventTables, quick_hours: int = 24) -> DataFrame:
    """The connection fact table: one row per credential, at most one with a NULL id.

    The first drop is found by one left join of the attributed credentials
    to the drops and a regrouping on the credential. The
    attribution output is already partitioned by credential_id, so neither
    the join's attributed side nor the regrouping shuffles again, and the
    attribution is computed once. Drops pack into small files but unpack to
    many times that size, so they are never broadcast.
    """
    attributed = attribute_last_attempt(events)
    known = F.col("credential_id").isNotNull() & F.col("event_time").isNotNull()
    drops = events.disconnected.where(known).select(
        F.col("credential_id").alias("drop_credential_id"), F.col("event_time").alias("drop_time")
    )
    cond = (F.col("credential_id") == F.col("drop_credential_id")) & (F.col("drop_time") > F.col("created_at"))
    first = attributed.join(drops.hint("merge"), cond, "left").groupBy(*ATTRIBUTED_COLUMNS).agg(
        F.min("drop_time").alias("disconnected_at")
    )
    hours = whole_hours(F.col("created_at"), F.col("disconnected_at"))
    return first.select(
        "user_id",
        "created_at",
        F.col("created_at").cast("date").alias("created_date"),
        "source",
        "institution_name",
        "data_provider",
        "event_id",
        "credential_id",
        "disconnected_at",
        hours.alias("hrs_diff"),
        success_flag(F.col("disconnected_at"), hours, quick_hours).alias("successful_connection"),
    )
