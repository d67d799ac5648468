"""Event volumes over time, provider mix, name variants, sessions and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkfunnel.functions.flags import ratio
from linkfunnel.functions.text import folded_name
from linkfunnel.operators.asof import asof_match
from linkfunnel.sources.events import EventTables, stacked


def _union(frames):
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def hourly_attempt_volume(events: EventTables) -> DataFrame:
    """Rows, distinct ids and users per table and clock hour of event time."""
    timed = stacked(events).where(F.col("event_time").isNotNull())
    return timed.groupBy("table_name", F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("event_id").alias("distinct_events"),
        F.count_distinct("user_id").alias("users"),
    )


def funnel_by_day(events: EventTables) -> DataFrame:
    """Distinct attempts, creations and drops with distinct users, per event date."""
    zero = F.lit(0).cast("long")

    def day(df: DataFrame) -> DataFrame:
        return df.where(F.col("event_time").isNotNull()).withColumn("event_date", F.col("event_time").cast("date"))

    attempts = day(events.selected).groupBy("event_date").agg(
        F.count_distinct("event_id").alias("attempts"), F.count_distinct("user_id").alias("attempt_users")
    )
    creations = day(events.created).groupBy("event_date").agg(
        F.count_distinct("event_id").alias("creations"), F.count_distinct("user_id").alias("creating_users")
    )
    drops = day(events.disconnected).groupBy("event_date").agg(F.count_distinct("event_id").alias("drops"))
    cols = ["attempts", "creations", "drops", "attempt_users", "creating_users"]
    parts = [
        attempts.select("event_date", *[F.col(c) if c in attempts.columns else zero.alias(c) for c in cols]),
        creations.select("event_date", *[F.col(c) if c in creations.columns else zero.alias(c) for c in cols]),
        drops.select("event_date", *[F.col(c) if c in drops.columns else zero.alias(c) for c in cols]),
    ]
    return _union(parts).groupBy("event_date").agg(*[F.sum(c).cast("long").alias(c) for c in cols])


def events_outside_period(events: EventTables, month: str = "2024-08") -> DataFrame:
    """Rows and distinct ids per table and month for months other than ``month``."""
    timed = stacked(events).where(F.col("event_time").isNotNull())
    per_month = timed.withColumn("month_of_event", F.date_format("event_time", "yyyy-MM"))
    return (
        per_month.where(F.col("month_of_event") != month)
        .groupBy("table_name", "month_of_event")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("event_id").alias("distinct_events"))
    )


def provider_mix_per_institution(selected: DataFrame) -> DataFrame:
    """Share of each institution's attempts that go through each provider."""
    cells = selected.groupBy("institution_name", "data_provider").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_distinct("user_id").alias("users")
    )
    per_inst = Window.partitionBy("institution_name")
    return cells.select(
        "institution_name",
        "data_provider",
        "attempts",
        ratio(F.col("attempts"), F.sum("attempts").over(per_inst)).alias("share"),
        "users",
    )


def institution_name_variants(events: EventTables) -> DataFrame:
    """Spellings of one institution that differ only in case, spacing or Unicode form.

    Names are counted first, so the folding UDF sees each distinct spelling
    once however many rows carry it.
    """
    names = stacked(events).where(F.col("institution_name").isNotNull())
    counts = names.groupBy("institution_name").agg(F.count(F.lit(1)).alias("rows"))
    folded = counts.withColumn("folded_name", folded_name(F.col("institution_name")))
    per_fold = Window.partitionBy("folded_name")
    out = folded.withColumn("spellings", F.count(F.lit(1)).over(per_fold))
    return out.where(F.col("spellings") >= 2).select("folded_name", "institution_name", "rows", "spellings")


def attempt_sessions(selected: DataFrame, created: DataFrame, gap_minutes: int) -> DataFrame:
    """Each user's attempts cut into sessions at idle gaps longer than ``gap_minutes``.

    Attempts are first gathered in fixed spans of time no longer than the gap,
    so all of a user's attempts in one span belong to one session. Only spans
    are put in order, one row each, however busy the user is. A session led to
    a creation if one of its spans did, that is if the next creation after the
    span's first attempt came at most the gap after its last.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    known = F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
    # Times are whole minutes, so the first and last of this many minutes are just the gap apart.
    minute = (F.col("event_time") - F.expr("TIMESTAMP_NTZ '2000-01-01'")).cast("interval minute").cast("long")
    span = F.floor(minute / max(int(gap_minutes) + 1, 1))
    timed = selected.where(known).select("user_id", span.alias("span"), "event_time", "institution_name")
    spans = timed.groupBy("user_id", "span").agg(F.min("event_time").alias("event_time"), F.max("event_time").alias("last_at"))
    creations = created.where(known).select("user_id", "event_time").distinct()
    placed = asof_match(
        spans, creations, ["user_id"], "event_time", [], "forward", "creation", "created_at", carry=["span", "last_at"]
    )
    order = Window.partitionBy("user_id").orderBy("event_time")
    idle = F.coalesce(F.col("event_time") > F.lag("last_at").over(order) + gap, F.lit(True))
    numbered = placed.withColumn("new_session", idle.cast("int")).select(
        "user_id",
        "span",
        F.sum("new_session").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int").alias("session_no"),
        F.coalesce(F.col("creation.created_at") <= F.col("last_at") + gap, F.lit(False)).cast("int").alias("created"),
    )
    return (
        timed.join(numbered, ["user_id", "span"])
        .groupBy("user_id", "session_no")
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.count(F.lit(1)).alias("attempts"),
            F.count_distinct("institution_name").alias("institutions"),
            F.max("created").alias("created"),
        )
    )


def lateness(positioned: DataFrame, chunk_rows: int = 1 << 20) -> DataFrame:
    """Whole minutes by which each row trails the latest earlier-stored time.

    ``positioned`` carries ``file_path``, ``row_index`` and ``event_time``.
    The running maximum over stored order is computed in two levels: within
    fixed-size chunks of stored rows, and across chunk maxima, so no window
    ever holds more than ``chunk_rows`` rows or one row per chunk.
    """
    timed = positioned.where(F.col("event_time").isNotNull()).withColumn(
        "chunk", F.floor(F.col("row_index") / F.lit(chunk_rows)).cast("long")
    )
    chunk_max = timed.groupBy("file_path", "chunk").agg(F.max("event_time").alias("chunk_max"))
    before_chunk = Window.orderBy("file_path", "chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_max.select("file_path", "chunk", F.max("chunk_max").over(before_chunk).alias("carry"))
    in_chunk = Window.partitionBy("file_path", "chunk").orderBy("row_index").rowsBetween(Window.unboundedPreceding, -1)
    local = timed.withColumn("local_max", F.max("event_time").over(in_chunk))
    joined = local.join(carry, ["file_path", "chunk"], "left")
    prior = F.greatest(F.col("local_max"), F.col("carry"))
    late = F.greatest(F.coalesce(F.timestamp_diff("MINUTE", F.col("event_time"), prior), F.lit(0)), F.lit(0))
    return joined.withColumn("late_minutes", late.cast("long"))


def lateness_profile(positioned: dict[str, DataFrame], chunk_rows: int = 1 << 20) -> DataFrame:
    """Rows and maximum lateness per table and whole hour of lateness."""
    parts = []
    for name, df in positioned.items():
        late = lateness(df, chunk_rows)
        parts.append(
            late.groupBy(F.lit(name).alias("table_name"), F.floor(F.col("late_minutes") / 60).cast("long").alias("late_hours")).agg(
                F.count(F.lit(1)).alias("rows"), F.max("late_minutes").alias("max_late_minutes")
            )
        )
    return _union(parts)
