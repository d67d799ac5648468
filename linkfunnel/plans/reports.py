"""Reports over the connection fact table.

Facts hold one row per credential (at most one with a NULL id), so counts
of distinct credentials are plain non-NULL counts. Distinct users are
counted by grouping on the user first, which combines map-side and keeps a
busy user from landing whole in one task. Windows run only over
institution- or cell-level rows, whose number is fixed by the catalogue of
institutions rather than by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkfunnel.functions.flags import ratio
from linkfunnel.functions.time import whole_hours, whole_minutes
from linkfunnel.operators.ordering import nulls_last
from linkfunnel.sources.events import ATTEMPT_KEY, EventTables

CELL = ["institution_name", "data_provider"]


def _per_user(facts: DataFrame) -> DataFrame:
    """Per user: successes, credentials, best and worst flag."""
    return facts.groupBy("user_id").agg(
        F.sum("successful_connection").cast("long").alias("successes"),
        F.count("credential_id").alias("credentials"),
        F.max("successful_connection").alias("any_success"),
        F.min("successful_connection").alias("any_failure_is_zero"),
    )


def period_summary(facts: DataFrame, label: str = "August 2024") -> DataFrame:
    """Totals under a period label; the label filters nothing. No row without facts."""
    users = _per_user(facts)
    return users.groupBy(F.lit(label).alias("date")).agg(
        F.sum("credentials").cast("long").alias("connections"),
        F.sum("successes").cast("long").alias("successful_connections"),
        F.count("user_id").alias("users"),
        F.count(F.when(F.col("any_success") == 1, F.col("user_id"))).alias("successful_connection_users"),
    )


def user_success(facts: DataFrame) -> DataFrame:
    """First connection success rate per user (NULL user is one row)."""
    return _per_user(facts).select(
        "user_id",
        F.col("successes").alias("successful_connections"),
        F.col("credentials").alias("connections"),
        ratio(F.col("successes"), F.col("credentials")).alias("fcs"),
    )


def quick_disconnect_summary(facts: DataFrame) -> DataFrame:
    """Exactly one row: users with a success and users with a quick drop."""
    users = _per_user(facts).where(F.col("user_id").isNotNull())
    counts = users.agg(
        F.count("user_id").alias("users"),
        F.count(F.when(F.col("any_success") == 1, F.lit(1))).alias("users_success"),
        F.count(F.when(F.col("any_failure_is_zero") == 0, F.lit(1))).alias("users_quick_disconnect"),
    )
    return counts.select(
        "users",
        "users_success",
        "users_quick_disconnect",
        ratio(F.col("users_quick_disconnect"), F.col("users")).alias("pct_quick_disconnect"),
        ratio(F.col("users_success"), F.col("users")).alias("pct_success"),
    )


def institution_reach(facts: DataFrame) -> DataFrame:
    """Users, success rate, share of user counts and rank per institution."""
    inst = facts.groupBy("institution_name").agg(
        F.count_distinct("user_id").alias("users"),
        F.sum("successful_connection").alias("successes"),
        F.count("credential_id").alias("credentials"),
    )
    everything = Window.partitionBy()
    by_users = Window.orderBy(F.col("users").desc(), F.col("institution_name").asc_nulls_last())
    return inst.select(
        "institution_name",
        "users",
        ratio(F.col("successes"), F.col("credentials")).alias("fcs"),
        ratio(F.col("users"), F.sum("users").over(everything)).alias("pct_users"),
        F.row_number().over(by_users).alias("rk_user_desc"),
    ).orderBy(F.col("pct_users").desc())


def cell_metrics(facts: DataFrame) -> DataFrame:
    """Success metrics for every (institution, provider) cell, no threshold."""
    return facts.groupBy(*CELL).agg(
        F.count_distinct("event_id").alias("connections"),
        F.count("credential_id").alias("credentials"),
        F.count_distinct("user_id").alias("users"),
        F.sum("successful_connection").cast("long").alias("successful_connections"),
    ).withColumn("first_connection_success", ratio(F.col("successful_connections"), F.col("connections")))


def provider_scorecard(facts: DataFrame, min_connections: int = 100) -> DataFrame:
    """Ranked success metrics for cells with at least ``min_connections`` creation events."""
    cells = (
        facts.groupBy(*CELL)
        .agg(
            F.count_distinct("event_id").alias("connections"),
            F.count_distinct("user_id").alias("users"),
            F.sum("successful_connection").cast("long").alias("successful_connections"),
        )
        .withColumn("first_connection_success", ratio(F.col("successful_connections"), F.col("connections")))
        .where((F.col("connections") >= min_connections) & F.col("institution_name").isNotNull())
    )
    per_inst = Window.partitionBy("institution_name")
    rate, users = F.col("first_connection_success"), F.col("users")
    return cells.select(
        *CELL,
        "connections",
        "users",
        "successful_connections",
        "first_connection_success",
        F.count("data_provider").over(per_inst).alias("num_rows"),
        F.dense_rank().over(Window.orderBy(rate.desc())).alias("rk_desc"),
        F.dense_rank().over(Window.orderBy(rate.asc())).alias("rk_asc"),
        F.dense_rank().over(Window.orderBy(users.desc())).alias("rk_users_desc"),
        F.dense_rank().over(Window.orderBy(users.asc())).alias("rk_users_acc"),
    ).orderBy(F.col("institution_name").asc(), F.col("data_provider").asc())


def institution_quartiles(facts: DataFrame, min_connections: int = 100, tiles: int = 4) -> DataFrame:
    """Pooled success over each institution's high-volume cells, and its tile."""
    cells = (
        facts.groupBy(*CELL)
        .agg(
            F.count_distinct("event_id").alias("connections"),
            F.sum("successful_connection").alias("successes"),
        )
        .where(F.col("connections") >= min_connections)
    )
    inst = cells.groupBy("institution_name").agg(
        F.count(F.lit(1)).alias("cells"),
        ratio(F.sum("successes"), F.sum("connections")).alias("pct_fcs"),
    )
    order = Window.orderBy(F.col("pct_fcs").asc(), F.col("institution_name").asc_nulls_last())
    return inst.select("institution_name", "cells", "pct_fcs", F.ntile(tiles).over(order).alias("quartile"))


def success_quartiles(facts: DataFrame, min_connections: int = 100, tiles: int = 4) -> DataFrame:
    """Mean pooled success per tile of institutions; the top tile is the best."""
    return (
        institution_quartiles(facts, min_connections, tiles)
        .groupBy("quartile")
        .agg(F.avg("pct_fcs").alias("avg_fcs"), F.count_distinct("institution_name").alias("institutions"))
        .orderBy(F.col("quartile").desc())
    )


def _fcs_by(facts: DataFrame, key: str, extra: list) -> DataFrame:
    return facts.groupBy(key).agg(
        F.count("credential_id").alias("connections"),
        F.sum("successful_connection").cast("long").alias("successful_connections"),
        *extra,
    )


def provider_fcs(facts: DataFrame) -> DataFrame:
    """Success per data provider across institutions."""
    out = _fcs_by(
        facts,
        "data_provider",
        [F.count_distinct("user_id").alias("users"), F.count_distinct("institution_name").alias("institutions")],
    )
    return out.select(
        "data_provider",
        "connections",
        "successful_connections",
        ratio(F.col("successful_connections"), F.col("connections")).alias("fcs"),
        "users",
        "institutions",
    )


def source_fcs(facts: DataFrame) -> DataFrame:
    """Success per client platform of the attributed attempt."""
    out = _fcs_by(facts, "source", [F.count_distinct("user_id").alias("users")])
    return out.select(
        "source",
        "connections",
        "successful_connections",
        ratio(F.col("successful_connections"), F.col("connections")).alias("fcs"),
        "users",
    )


def daily_fcs(facts: DataFrame) -> DataFrame:
    """Connections and success by creation date."""
    out = _fcs_by(
        facts, "created_date", [F.count(F.when(F.col("successful_connection") == 0, F.lit(1))).alias("quick_disconnects")]
    )
    return out.select(
        "created_date",
        "connections",
        "successful_connections",
        ratio(F.col("successful_connections"), F.col("connections")).alias("fcs"),
        "quick_disconnects",
    )


def monthly_fcs(facts: DataFrame) -> DataFrame:
    """The period summary per calendar month of creation."""
    per_user_month = facts.groupBy(F.date_format("created_at", "yyyy-MM").alias("month"), "user_id").agg(
        F.count("credential_id").alias("credentials"),
        F.sum("successful_connection").alias("successes"),
        F.max("successful_connection").alias("any_success"),
    )
    return per_user_month.groupBy("month").agg(
        F.sum("credentials").cast("long").alias("connections"),
        F.sum("successes").cast("long").alias("successful_connections"),
        F.count("user_id").alias("users"),
        F.count(F.when(F.col("any_success") == 1, F.col("user_id"))).alias("successful_connection_users"),
    )


def hours_to_disconnect_histogram(facts: DataFrame) -> DataFrame:
    """How many dropped connections lasted each whole number of hours, per provider."""
    counts = facts.where(F.col("hrs_diff").isNotNull()).groupBy("data_provider", "hrs_diff").agg(
        F.count(F.lit(1)).alias("connections")
    )
    per_provider = Window.partitionBy("data_provider")
    return counts.select(
        "data_provider",
        "hrs_diff",
        "connections",
        ratio(F.col("connections"), F.sum("connections").over(per_provider)).alias("share"),
        (F.col("hrs_diff") <= 24).alias("quick"),
    )


def provider_gap_by_institution(facts: DataFrame, min_connections: int = 100) -> DataFrame:
    """Spread between the best and worst high-volume provider of an institution."""
    cells = provider_scorecard(facts, min_connections).select(*CELL, "first_connection_success")
    rate = F.col("first_connection_success")
    best = F.min(F.struct((-rate).alias("neg_rate"), *nulls_last("data_provider", "provider"), rate.alias("rate")))
    worst = F.min(F.struct(rate.alias("rate"), *nulls_last("data_provider", "provider")))
    out = cells.groupBy("institution_name").agg(
        F.count(F.lit(1)).alias("cells"), best.alias("best"), worst.alias("worst")
    )
    return out.where(F.col("cells") >= 2).select(
        "institution_name",
        "cells",
        F.col("best.rate").alias("best_fcs"),
        F.col("worst.rate").alias("worst_fcs"),
        (F.col("best.rate") - F.col("worst.rate")).alias("gap"),
        F.col("best.provider").alias("best_provider"),
        F.col("worst.provider").alias("worst_provider"),
    )


def user_first_connection(facts: DataFrame) -> DataFrame:
    """Each user's earliest connection fact and whether it succeeded."""
    first = F.min(
        F.struct(
            F.col("created_at").isNull().alias("no_time"),
            F.col("created_at"),
            *nulls_last("credential_id", "credential_id"),
            "institution_name",
            "data_provider",
            "source",
            "successful_connection",
        )
    )
    out = facts.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        first.alias("first"), F.count(F.lit(1)).alias("connections")
    )
    return out.select(
        "user_id",
        "first.credential_id",
        "first.created_at",
        "first.institution_name",
        "first.data_provider",
        "first.source",
        "first.successful_connection",
        "connections",
    )


def undecided_connections(facts: DataFrame, events: EventTables) -> DataFrame:
    """Successes only because the data ends before their first day is over.

    The end of the data is one global maximum, evaluated as a scalar
    subquery rather than joined in.
    """
    times = [df.select("event_time") for _, df in events.items()]
    all_times = times[0].unionByName(times[1]).unionByName(times[2])
    end = all_times.agg(F.max("event_time")).scalar()
    open_facts = facts.where(
        F.col("disconnected_at").isNull() & (F.col("created_at") > end - F.expr("INTERVAL 25 HOURS"))
    )
    return open_facts.select(
        "credential_id",
        "user_id",
        "institution_name",
        "data_provider",
        "created_at",
        whole_hours(F.col("created_at"), end).alias("hours_observed"),
    )


def users_without_connection(facts: DataFrame, selected: DataFrame) -> DataFrame:
    """Users who attempted but never got a credential attributed."""
    attempts = selected.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("institution_name").alias("institutions"),
        F.min("event_time").alias("first_attempt_at"),
        F.max("event_time").alias("last_attempt_at"),
    )
    connected = facts.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return attempts.join(connected, "user_id", "left_anti")


def time_to_create(attributed: DataFrame) -> DataFrame:
    """Whole minutes from the attributed attempt to the creation, per provider."""
    minutes = whole_minutes(F.col("connected_at"), F.col("created_at")).alias("minutes")
    return attributed.groupBy("data_provider", minutes).agg(F.count(F.lit(1)).alias("credentials"))


def creation_funnel(selected: DataFrame, created: DataFrame) -> DataFrame:
    """Attempts and converting users per (source, provider, institution), ignoring time.

    Conversion only needs to know whether the attempt key has any creation,
    so creations reduce to their distinct keys and attempts to their
    distinct (group, user) pairs before the semi join; nothing fans out.
    """
    group = ["source", "data_provider", "institution_name"]
    attempts = selected.groupBy(*group).agg(F.count_distinct("event_id").alias("selected"))
    created_keys = created.select(*ATTEMPT_KEY).distinct()
    converted = (
        selected.select(*group, "user_id")
        .where(F.col("user_id").isNotNull())
        .distinct()
        .join(created_keys, ATTEMPT_KEY, "left_semi")
        .groupBy(*group)
        .agg(F.count(F.lit(1)).alias("created"))
    )
    cond = [attempts[c].eqNullSafe(converted[c]) for c in group]
    return (
        attempts.join(converted, cond, "left")
        .select(*[attempts[c] for c in group], "selected", F.coalesce(F.col("created"), F.lit(0)).alias("created"))
        .orderBy(F.col("selected").desc())
    )


def failure_streaks(facts: DataFrame) -> DataFrame:
    """Per user: connections, failures and the longest run of consecutive failures.

    Facts are ordered by creation time, then credential id (NULL last). The
    run lengths are computed in two levels so a busy user is never sorted in
    one task: first inside each (user, creation minute) chunk, then across a
    user's chunk summaries, whose number is bounded by the minutes in the
    data.
    """
    rows = facts.where(F.col("user_id").isNotNull()).select(
        "user_id", F.col("created_at").alias("chunk"), "credential_id", (F.col("successful_connection") == 0).alias("fail")
    )
    in_chunk = (
        Window.partitionBy("user_id", "chunk")
        .orderBy(F.col("credential_id").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Successes seen so far: failures sharing this number form one run.
    runs = rows.withColumn("succ_before", F.sum(F.when(F.col("fail"), 0).otherwise(1)).over(in_chunk))
    run_len = (
        runs.where(F.col("fail"))
        .groupBy("user_id", "chunk", "succ_before")
        .agg(F.count(F.lit(1)).alias("run"))
    )
    chunk_runs = run_len.groupBy("user_id", "chunk").agg(F.max("run").alias("max_run"))
    totals = runs.groupBy("user_id", "chunk").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(~F.col("fail"), F.lit(1))).alias("succ"),
        F.count(F.when(F.col("fail") & (F.col("succ_before") == 0), F.lit(1))).alias("prefix"),
        F.max("succ_before").alias("succ_total"),
    )
    suffix = (
        runs.join(totals.select("user_id", "chunk", "succ_total"), ["user_id", "chunk"])
        .where(F.col("fail") & (F.col("succ_before") == F.col("succ_total")) & (F.col("succ_total") > 0))
        .groupBy("user_id", "chunk")
        .agg(F.count(F.lit(1)).alias("suffix"))
    )
    chunks = (
        totals.join(chunk_runs, ["user_id", "chunk"], "left")
        .join(suffix, ["user_id", "chunk"], "left")
        .select(
            "user_id",
            "chunk",
            "n",
            "succ",
            F.coalesce(F.col("max_run"), F.lit(0)).alias("max_run"),
            "prefix",
            # Trailing failures; a chunk without successes is all trailing.
            F.when(F.col("succ") == 0, F.col("n")).otherwise(F.coalesce(F.col("suffix"), F.lit(0))).alias("suffix"),
        )
    )
    before = Window.partitionBy("user_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    through = Window.partitionBy("user_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = chunks.withColumn("n_through", F.sum("n").over(through))
    last_success_chunk = F.last(
        F.when(F.col("succ") > 0, F.struct(F.col("n_through").alias("n_through"), F.col("suffix").alias("suffix"))),
        ignorenulls=True,
    ).over(before)
    carried = marked.withColumn("n_before", F.coalesce(F.sum("n").over(before), F.lit(0))).withColumn(
        "last_ok", last_success_chunk
    )
    carry_in = F.when(
        F.col("last_ok").isNull(), F.col("n_before")
    ).otherwise(F.col("last_ok.suffix") + F.col("n_before") - F.col("last_ok.n_through"))
    best_here = F.greatest(F.col("max_run"), carry_in + F.col("prefix"))
    per_chunk = carried.select("user_id", "chunk", "n", "succ", "suffix", best_here.alias("best"))
    return per_chunk.groupBy("user_id").agg(
        F.sum("n").cast("long").alias("connections"),
        F.sum(F.col("n") - F.col("succ")).cast("long").alias("failures"),
        F.max("best").cast("long").alias("longest_streak"),
        (F.max_by("suffix", "chunk") > 0).alias("ends_in_failure"),
    )
