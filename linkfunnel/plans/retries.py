"""What users do after a quick disconnection.

A retry is the user's first attempt, at any institution, strictly after the
drop. It is a forward as-of match on the user alone, run over attempts
reduced to one row per (user, minute) so a busy automated account stays
bounded by the number of minutes in the data. Reconnection asks whether the
original cell has any creation after the retry, which only needs the latest
creation time per attempt key: one row per key, no fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkfunnel.functions.flags import ratio, retry_delay_bucket
from linkfunnel.functions.time import calendar_days, whole_hours
from linkfunnel.operators.asof import asof_match
from linkfunnel.session import shared_root
from linkfunnel.sources.events import ATTEMPT_KEY

FAILURE_COLUMNS = [
    "user_id",
    "created_at",
    "source",
    "institution_name",
    "data_provider",
    "credential_id",
    "disconnected_at",
]


def _failures(facts: DataFrame) -> DataFrame:
    # Failed facts all carry a drop, hence a non-NULL credential_id, and facts
    # are unique per credential, so these rows are already distinct.
    return facts.where(F.col("successful_connection") == 0).select(*FAILURE_COLUMNS)


def _attempt_minutes(selected: DataFrame) -> DataFrame:
    return (
        selected.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("user_id", "event_time")
        .agg(F.count(F.lit(1)).alias("attempts"))
    )


def retries_after(failures: DataFrame, selected: DataFrame) -> DataFrame:
    """Each failure with ``retry_at``: the user's first attempt strictly after the drop."""
    probes = failures.select("user_id", F.col("disconnected_at").alias("event_time")).distinct()
    matched = asof_match(
        probes,
        _attempt_minutes(selected),
        ["user_id"],
        "event_time",
        [],
        direction="forward",
        out="retry",
        match_time="retry_at",
    ).select("user_id", F.col("event_time").alias("disconnected_at"), F.col("retry.retry_at").alias("retry_at"))
    return failures.join(matched, ["user_id", "disconnected_at"], "left")


def retry_outcomes(facts: DataFrame, selected: DataFrame, created: DataFrame) -> DataFrame:
    """Per quick drop: retry time, delay bucket and whether the cell reconnected."""
    retried = retries_after(_failures(facts), selected)
    last_creation = (
        created.where(F.col("event_time").isNotNull())
        .groupBy(*ATTEMPT_KEY)
        .agg(F.max("event_time").alias("last_created_at"))
    )
    hours = whole_hours(F.col("disconnected_at"), F.col("retry_at"))
    out = retried.join(last_creation, ATTEMPT_KEY, "left").select(
        *FAILURE_COLUMNS,
        "retry_at",
        F.when(F.col("retry_at").isNotNull(), 1).otherwise(0).cast("int").alias("retry_after_qd"),
        calendar_days(F.col("retry_at"), F.col("disconnected_at")).alias("days_btwn_qd_retry"),
        retry_delay_bucket(hours).alias("hrs_btwn_qd_retry"),
        F.when(F.col("last_created_at") > F.col("retry_at"), 1).otherwise(0).cast("int").alias("connection_after_retry"),
    )
    return out.orderBy("user_id", "institution_name", "data_provider")


def retry_delay_distribution(outcomes: DataFrame) -> DataFrame:
    """Failures per retry-delay bucket (NULL: no retry), with reconnections."""
    buckets = outcomes.groupBy("hrs_btwn_qd_retry").agg(
        F.count(F.lit(1)).alias("failures"),
        F.sum("retry_after_qd").cast("long").alias("retried"),
        F.sum("connection_after_retry").cast("long").alias("reconnected"),
    )
    return buckets.withColumn("share", ratio(F.col("failures"), F.sum("failures").over(Window.partitionBy())))


def retry_institution_switch(outcomes: DataFrame, selected: DataFrame) -> DataFrame:
    """Whether each retry went back to the same cell or institution.

    Attempts are first reduced to (user, minute, institution, provider)
    counts, then matched on (user, minute) to the retries: an equi-join on a
    key that spreads a busy user over its minutes.
    """
    retried = outcomes.where(F.col("retry_after_qd") == 1).select(*FAILURE_COLUMNS, "retry_at")
    at_minute = (
        selected.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("user_id", "event_time", "institution_name", "data_provider")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            "user_id",
            F.col("event_time").alias("retry_at"),
            F.col("institution_name").alias("retry_institution"),
            F.col("data_provider").alias("retry_provider"),
            "n",
        )
    )
    joined = retried.join(at_minute, ["user_id", "retry_at"], "inner")
    same_inst = F.col("retry_institution") == F.col("institution_name")
    same_cell = same_inst & (F.col("retry_provider") == F.col("data_provider"))
    return joined.groupBy(*FAILURE_COLUMNS, "retry_at").agg(
        F.max(F.when(same_cell, 1).otherwise(0)).cast("int").alias("same_cell"),
        F.max(F.when(same_inst, 1).otherwise(0)).cast("int").alias("same_institution"),
        F.sum("n").cast("long").alias("retry_attempts"),
    )


def retry_chain_resolution(facts: DataFrame) -> DataFrame:
    """Follow each failed connection through the user's next connections until one succeeds.

    The next fact of a failure is the same user's earliest fact created
    strictly after the drop (ties to the smallest credential id): a forward
    as-of on the user over facts reduced to their first credential per
    (user, minute). Chains are then resolved by pointer doubling: each round
    joins every failure's current end to that end's own next step, so a
    chain of length n needs about log2(n) joins, each a shuffle on the
    credential id; no chain is walked inside one task.
    """
    linked = facts.where(F.col("user_id").isNotNull() & F.col("credential_id").isNotNull())
    firsts = linked.groupBy("user_id", F.col("created_at").alias("event_time")).agg(
        F.min(F.struct(F.col("credential_id"), F.col("successful_connection"))).alias("first")
    ).select("user_id", "event_time", "first.credential_id", "first.successful_connection")
    failed = linked.where(F.col("successful_connection") == 0)
    probes = failed.select("user_id", F.col("disconnected_at").alias("event_time")).distinct()
    nxt = asof_match(
        probes,
        firsts.select(
            "user_id", "event_time", F.col("credential_id").alias("next_id"), F.col("successful_connection").alias("next_ok")
        ),
        ["user_id"],
        "event_time",
        ["next_id", "next_ok"],
        direction="forward",
        out="nxt",
    ).select("user_id", F.col("event_time").alias("disconnected_at"), "nxt.next_id", "nxt.next_ok")
    # One step from every failed fact: where it leads and whether that step fails again.
    step = failed.select("credential_id", "user_id", "disconnected_at").join(nxt, ["user_id", "disconnected_at"], "left")
    step = step.select(
        "credential_id",
        "user_id",
        F.when(F.col("next_id").isNotNull(), 1).otherwise(0).alias("hops"),
        F.coalesce(F.col("next_id"), F.col("credential_id")).alias("end_id"),
        # The chain continues from the end only while the end is itself a failure.
        (F.col("next_id").isNotNull() & (F.col("next_ok") == 0)).alias("open"),
    )
    links = step.select(
        F.col("credential_id").alias("end_id"),
        F.col("hops").alias("more_hops"),
        F.col("end_id").alias("further_id"),
        F.col("open").alias("further_open"),
    )
    shared_root(facts.sparkSession)
    chain = step
    while True:
        joined = chain.join(links, "end_id", "left")
        chain = joined.select(
            "credential_id",
            "user_id",
            F.when(F.col("open"), F.col("hops") + F.col("more_hops")).otherwise(F.col("hops")).alias("hops"),
            F.when(F.col("open"), F.col("further_id")).otherwise(F.col("end_id")).alias("end_id"),
            F.when(F.col("open"), F.col("further_open")).otherwise(F.lit(False)).alias("open"),
        )
        # Cut the lineage each round so a lost executor recomputes one round, not all.
        chain = chain.checkpoint(eager=True)
        if chain.where(F.col("open")).limit(1).count() == 0:
            break
        links = chain.select(
            F.col("credential_id").alias("end_id"),
            F.col("hops").alias("more_hops"),
            F.col("end_id").alias("further_id"),
            F.col("open").alias("further_open"),
        )
    ok = linked.select(F.col("credential_id").alias("end_id"), F.col("successful_connection").alias("end_ok"))
    return chain.join(ok, "end_id", "left").select(
        "credential_id",
        "user_id",
        F.col("hops").cast("int").alias("hops"),
        F.col("end_id").alias("end_credential_id"),
        F.when(F.col("end_ok") == 1, 1).otherwise(0).cast("int").alias("resolved"),
    )
