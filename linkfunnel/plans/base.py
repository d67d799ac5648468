"""The connected base: how many credentials and users are connected at the end of each day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkfunnel.operators.asof import asof_match
from linkfunnel.operators.ordering import nulls_last
from linkfunnel.sources.events import EventTables


def connected_base_by_day(events: EventTables, first_day: date = date(2024, 8, 1), last_day: date = date(2024, 8, 31)) -> DataFrame:
    """Connected credentials and their users per day and data provider.

    A creation connects its credential until the next drop after it; a later
    creation connects it again. Each creation gives one span of days, and the
    days are counted per span, not per credential. A user with very many
    credentials has at most one span per pair of days.
    """
    keyed = "credential_id is not null and event_time is not null"
    best = F.min(F.struct(*nulls_last("event_id", "event_id"), *nulls_last("data_provider", "data_provider"), *nulls_last("user_id", "user_id")))
    created = events.created.where(keyed).groupBy("credential_id", "event_time").agg(best.alias("row"))
    drops = events.disconnected.where(keyed).select("credential_id", "event_time").distinct()
    until = asof_match(created.select("credential_id", "event_time"), drops, ["credential_id"], "event_time", [], "forward", "drop", "dropped_at")
    spans = created.join(until, ["credential_id", "event_time"]).withColumn(
        "next", F.lead("event_time").over(Window.partitionBy("credential_id").orderBy("event_time"))
    )
    # Connected at each midnight after the creation, up to the one at or before the drop or the next creation.
    whole = F.date_sub(F.least("drop.dropped_at", "next").cast("date"), 1)
    spans = spans.select(
        "row.data_provider",
        "row.user_id",
        F.greatest(F.col("event_time").cast("date"), F.lit(first_day)).alias("first"),
        F.least(F.coalesce(whole, F.lit(last_day)), F.lit(last_day)).alias("last"),
    ).where("first <= last")
    day = F.explode(F.sequence("first", "last")).alias("day")
    counts = spans.groupBy("data_provider", "first", "last").agg(F.count("*").alias("n"))
    credentials = counts.select("data_provider", day, "n").groupBy("day", "data_provider").agg(F.sum("n").alias("credentials"))
    own = spans.where("user_id is not null").groupBy("data_provider", "user_id").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    days = F.array_distinct(F.flatten(F.transform("spans", lambda span: F.sequence(span["first"], span["last"]))))
    users = own.select(F.col("data_provider").alias("provider"), F.explode(days).alias("at")).groupBy("at", "provider").agg(F.count("*").alias("users"))
    same = (F.col("day") == F.col("at")) & F.col("data_provider").eqNullSafe(F.col("provider"))
    return credentials.join(users, same, "left").select("day", "data_provider", "credentials", F.coalesce("users", F.lit(0).cast("long")).alias("users"))
