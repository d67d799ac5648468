"""Runnable jobs: each takes a session and the folder holding the tables.

The folder holds ``selected_events.parquet``, ``created_events.parquet``,
``disconnected_events.parquet``, ``export_lines.parquet`` and
``institution_listings.parquet``. Each job reads
what it needs and returns its result as a DataFrame; jobs whose purpose is
to store tables also write them under the session's shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfunnel.plans import activity, approx, audits, base, comparisons, credentials, entities, export, outlook, reports, retries, risk
from linkfunnel.plans import facts as fact_plans
from linkfunnel.plans import suite
from linkfunnel.plans.ingest import ExportStore
from linkfunnel.session import output_dir
from linkfunnel.sources.events import (
    EVENT_COLUMNS,
    OWN_TYPES,
    TABLE_FILES,
    read_events,
    read_with_position,
    table_path,
    with_event_time,
)
from linkfunnel.sources.export import read_export_lines
from linkfunnel.streaming.mergelog import MergeLog, stored_files, union_all
from linkfunnel.streaming.factstore import FactStore
from linkfunnel.streaming.counts import CountSpec
from linkfunnel.streaming.streams import (
    read_event_report,
    read_report,
    read_stream_repaired,
    run_count_stream,
    run_dedupe_stream,
    run_export_repair_stream,
    run_fact_stream,
)


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_plans.connection_facts(read_events(spark, data_dir))


def connection_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, store it for reuse by the reports and return it."""
    path = os.path.join(output_dir(spark, "connection_facts", data_dir), "facts")
    _facts(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def attribute_last_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each credential with the latest attempt before its creation."""
    return fact_plans.attribute_last_attempt(read_events(spark, data_dir))


def first_disconnect_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each attributed credential's earliest drop after its creation."""
    events = read_events(spark, data_dir)
    return fact_plans.first_disconnect_after(fact_plans.attribute_last_attempt(events), events.disconnected)


# Reports over the fact table ------------------------------------------------


def period_summary(spark: SparkSession, data_dir: str, label: str = "August 2024") -> DataFrame:
    """Totals of connections, successes and users under a period label."""
    return reports.period_summary(_facts(spark, data_dir), label)


def user_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success rate per user."""
    return reports.user_success(_facts(spark, data_dir))


def institution_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, success and user share per institution."""
    return reports.institution_reach(_facts(spark, data_dir))


def cell_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success metrics per institution and provider cell."""
    return reports.cell_metrics(_facts(spark, data_dir))


def provider_scorecard(spark: SparkSession, data_dir: str, min_connections: int = 100) -> DataFrame:
    """Ranked metrics of high-volume cells."""
    return reports.provider_scorecard(_facts(spark, data_dir), min_connections)


def institution_quartiles(spark: SparkSession, data_dir: str, min_connections: int = 100, tiles: int = 4) -> DataFrame:
    """Pooled success and tile per institution."""
    return reports.institution_quartiles(_facts(spark, data_dir), min_connections, tiles)


def success_quartiles(spark: SparkSession, data_dir: str, min_connections: int = 100, tiles: int = 4) -> DataFrame:
    """Mean success per tile of institutions."""
    return reports.success_quartiles(_facts(spark, data_dir), min_connections, tiles)


def quick_disconnect_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of users with a success and with a quick drop."""
    return reports.quick_disconnect_summary(_facts(spark, data_dir))


def provider_fcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success per data provider."""
    return reports.provider_fcs(_facts(spark, data_dir))


def source_fcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success per client platform."""
    return reports.source_fcs(_facts(spark, data_dir))


def daily_fcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success per creation date."""
    return reports.daily_fcs(_facts(spark, data_dir))


def monthly_fcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period totals per calendar month of creation."""
    return reports.monthly_fcs(_facts(spark, data_dir))


def hours_to_disconnect_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from creation to first drop, per provider."""
    return reports.hours_to_disconnect_histogram(_facts(spark, data_dir))


def provider_gap_by_institution(spark: SparkSession, data_dir: str, min_connections: int = 100) -> DataFrame:
    """Best-to-worst provider spread per institution."""
    return reports.provider_gap_by_institution(_facts(spark, data_dir), min_connections)


def user_first_connection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's first connection and its outcome."""
    return reports.user_first_connection(_facts(spark, data_dir))


def undecided_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successes not yet observed for a full day before the data ends."""
    events = read_events(spark, data_dir)
    return reports.undecided_connections(fact_plans.connection_facts(events), events)


def users_without_connection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who attempted but never connected."""
    events = read_events(spark, data_dir)
    return reports.users_without_connection(fact_plans.connection_facts(events), events.selected)


def time_to_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes from attributed attempt to creation, per provider."""
    return reports.time_to_create(fact_plans.attribute_last_attempt(read_events(spark, data_dir)))


def creation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts and converting users per source, provider and institution."""
    events = read_events(spark, data_dir)
    return reports.creation_funnel(events.selected, events.created)


# Retries -------------------------------------------------------------------


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quick drop: retry, delay bucket and reconnection."""
    events = read_events(spark, data_dir)
    return retries.retry_outcomes(fact_plans.connection_facts(events), events.selected, events.created)


def retry_delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures per retry-delay bucket."""
    return retries.retry_delay_distribution(retry_outcomes(spark, data_dir))


def retry_institution_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether retries return to the same cell or institution."""
    events = read_events(spark, data_dir)
    outcomes = retries.retry_outcomes(fact_plans.connection_facts(events), events.selected, events.created)
    return retries.retry_institution_switch(outcomes, events.selected)


def retry_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hops from each failed connection to the user's next success."""
    return retries.retry_chain_resolution(connection_facts(spark, data_dir))


# Audits --------------------------------------------------------------------


def load_event_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three tables, store one typed table per event type and report unparsed times.

    Returns all stored rows with ``table_name``, ``event_time`` and ``time_ok``.
    """
    root = output_dir(spark, "load_event_tables", data_dir)
    tables = os.path.join(root, "events")
    # Each table goes to its own partition folder, so no task sorts its rows by table.
    for name, table in read_events(spark, data_dir).items():
        audits.with_time_check(table).write.mode("overwrite").parquet(os.path.join(tables, f"table_name={name}"))
    stored = spark.read.parquet(tables)
    report = stored.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(~F.col("time_ok"), F.lit(1))).alias("unparsed_times")
    )
    report.write.mode("overwrite").parquet(os.path.join(root, "parse_report"))
    return stored.select("table_name", *EVENT_COLUMNS, "event_time", "time_ok")


def null_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and NULL-typed ids per table."""
    return audits.null_type_audit(read_events(spark, data_dir))


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of creations and drops lacking their preceding event."""
    return audits.orphan_audit(read_events(spark, data_dir))


def orphan_creation_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed creation rows with no earlier typed attempt."""
    return audits.orphan_creation_events(read_events(spark, data_dir))


def orphan_disconnect_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed drop rows with no earlier typed creation."""
    return audits.orphan_disconnect_events(read_events(spark, data_dir))


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated event ids per table."""
    return audits.duplicate_event_ids(read_events(spark, data_dir))


def bad_timestamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable timestamp texts per table."""
    return audits.bad_timestamp_audit(read_events(spark, data_dir))


def event_type_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign or variant type values per table."""
    return audits.event_type_mismatch_audit(read_events(spark, data_dir))


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and blank counts per table and column."""
    return audits.column_null_profile(read_events(spark, data_dir))


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each table without exact repeated rows, one table per event type."""
    root = output_dir(spark, "dedupe_events", data_dir)
    path = os.path.join(root, "events")
    audits.dedupe_events(read_events(spark, data_dir)).write.mode("overwrite").partitionBy("table_name").parquet(path)
    return spark.read.parquet(path).select("table_name", *EVENT_COLUMNS)


def user_event_lookup(spark: SparkSession, data_dir: str, user_ids: list[str] | None = None) -> DataFrame:
    """Attempt rows of the listed users; by default the three busiest users."""
    events = read_events(spark, data_dir)
    users = user_ids if user_ids is not None else audits.busiest_users(events.selected)
    return audits.user_event_lookup(events.selected, users)


def user_event_timeline(spark: SparkSession, data_dir: str, user_ids: list[str] | None = None) -> DataFrame:
    """Time-ordered events of the listed users; by default the three busiest users."""
    events = read_events(spark, data_dir)
    users = user_ids if user_ids is not None else audits.busiest_users(events.selected)
    return audits.user_event_timeline(events, users)


# Credentials ---------------------------------------------------------------


def repeated_creations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials created more than once."""
    return credentials.repeated_creations(read_events(spark, data_dir).created)


def repeated_disconnects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials dropped more than once."""
    return credentials.repeated_disconnects(read_events(spark, data_dir).disconnected)


def credential_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per credential."""
    return credentials.credential_lifecycle(read_events(spark, data_dir))


def credential_reauth_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts naming an existing credential."""
    events = read_events(spark, data_dir)
    return credentials.credential_reauth_attempts(events.selected, events.created)


def attempts_before_creation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts preceding every creation row."""
    events = read_events(spark, data_dir)
    return credentials.attempts_before_creation(events.selected, events.created)


# Activity ------------------------------------------------------------------


def hourly_attempt_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, ids and users per table and hour."""
    return activity.hourly_attempt_volume(read_events(spark, data_dir))


def funnel_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily attempts, creations and drops."""
    return activity.funnel_by_day(read_events(spark, data_dir))


def events_outside_period(spark: SparkSession, data_dir: str, month: str = "2024-08") -> DataFrame:
    """Events dated outside the reporting month."""
    return activity.events_outside_period(read_events(spark, data_dir), month)


def provider_mix_per_institution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider shares of each institution's attempts."""
    return activity.provider_mix_per_institution(read_events(spark, data_dir).selected)


def institution_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Institution spellings that fold to the same name."""
    return activity.institution_name_variants(read_events(spark, data_dir))


def attempt_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Attempt sessions split at idle gaps of more than ``gap_minutes``."""
    events = read_events(spark, data_dir)
    return activity.attempt_sessions(events.selected, events.created, gap_minutes)


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late rows arrive relative to event time, per table."""
    positioned = {name: read_with_position(spark, table_path(data_dir, name)) for name in TABLE_FILES}
    return activity.lateness_profile(positioned)


# Comparisons ----------------------------------------------------------------


def connection_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of connections that outlast each hour, per data provider."""
    return comparisons.connection_survival(_facts(spark, data_dir))


def fcs_change_drivers(spark: SparkSession, data_dir: str, from_month: str = "2024-08", to_month: str = "2024-09") -> DataFrame:
    """What each institution and provider cell adds to the change in success between two months."""
    return comparisons.fcs_change_drivers(_facts(spark, data_dir), from_month, to_month)


def provider_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difference in success between each two providers at the institutions that both serve."""
    return comparisons.provider_head_to_head(_facts(spark, data_dir))


def connected_base_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected credentials and users at the end of each day, per data provider."""
    return base.connected_base_by_day(read_events(spark, data_dir))


def quick_disconnect_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later connections with the chance of a quick drop that a model of the earlier ones gives them."""
    facts = connection_facts(spark, data_dir)
    return risk.quick_disconnect_risk(facts)


def connection_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known about each connection's user, institution and provider just before it was created."""
    return outlook.connection_history_features(connection_facts(spark, data_dir), read_events(spark, data_dir))


def linking_outages(spark: SparkSession, data_dir: str, min_users: int = 5, min_minutes: int = 60) -> DataFrame:
    """Stretches in which several users tried an institution through a provider and nobody got a credential."""
    return outlook.linking_outages(read_events(spark, data_dir), min_users, min_minutes)


def provider_routing_plan(spark: SparkSession, data_dir: str, min_connections: int = 100) -> DataFrame:
    """The provider to use for each institution, tested on later connections."""
    return outlook.provider_routing_plan(connection_facts(spark, data_dir), min_connections)


# Institutions ---------------------------------------------------------------


def institution_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue listing with the institution it belongs to."""
    return entities.institution_entities(spark.read.parquet(os.path.join(data_dir, "institution_listings.parquet")))


def untried_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers that list an institution with connections but through which nobody has tried it."""
    return entities.untried_providers(institution_entity_resolution(spark, data_dir), read_events(spark, data_dir), _facts(spark, data_dir))


# Export repair -------------------------------------------------------------


def _classified_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return export.classify_lines(read_export_lines(spark, os.path.join(data_dir, "export_lines.parquet")))


def repair_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the export lines: write CSV per event type, rejects and the file summary.

    Returns the repaired rows as read back from the written CSV.
    """
    paths = export.repair_paths(output_dir(spark, "repair_export", data_dir))
    classified = _classified_export(spark, data_dir)
    export.write_repaired(export.repaired_records(classified), paths["repaired"])
    export.rejected_records(classified).write.mode("overwrite").options(**export.CSV_OPTIONS).csv(paths["rejects"])
    export.file_summary(classified).write.mode("overwrite").options(**export.CSV_OPTIONS).csv(paths["summary"])
    return export.read_repaired(spark, paths["repaired"])


def export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over-long export records, stored apart from the repaired files."""
    paths = export.repair_paths(output_dir(spark, "repair_export", data_dir))
    rejects = export.rejected_records(_classified_export(spark, data_dir))
    rejects.write.mode("overwrite").parquet(paths["rejects"] + "_table")
    return spark.read.parquet(paths["rejects"] + "_table")


def export_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file validation counts of the repair, stored next to the repaired files."""
    paths = export.repair_paths(output_dir(spark, "repair_export", data_dir))
    summary = export.file_summary(_classified_export(spark, data_dir))
    summary.write.mode("overwrite").parquet(paths["summary"] + "_table")
    return spark.read.parquet(paths["summary"] + "_table")


def ingest_export_files(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Load the new and changed files of ``folder`` into the event tables under ``store``; returns all loaded records."""
    loaded = ExportStore(spark, store)
    loaded.load(folder)
    return loaded.records()


# Approximate reports and streaks -----------------------------------------


def approx_cell_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched distinct users and credentials per cell."""
    return approx.approx_cell_users(_facts(spark, data_dir))


def approx_hours_to_disconnect_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of hours to first drop per provider."""
    return approx.approx_hours_to_disconnect_quantiles(_facts(spark, data_dir))


def approx_period_summary(spark: SparkSession, data_dir: str, label: str = "August 2024") -> DataFrame:
    """Period summary with sketched distinct counts."""
    return approx.approx_period_summary(_facts(spark, data_dir), label)


def approx_top_institutions(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The institutions with the most attempts."""
    return approx.approx_top_institutions(read_events(spark, data_dir).selected, k)


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of failed connections per user."""
    return reports.failure_streaks(_facts(spark, data_dir))


def report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the events once, build the facts once and write every report to its own table."""
    return suite.run_suite(spark, read_events(spark, data_dir), os.path.join(output_dir(spark, "report_suite", data_dir)))


# Incremental and streaming maintenance of the fact table --------------------


def _table_paths(data_dir: str) -> dict[str, str]:
    return {name: table_path(data_dir, name) for name in TABLE_FILES}


def incremental_fact_merge(spark: SparkSession, data_dir: str, rows_per_batch: int = 1_000_000) -> DataFrame:
    """Merge the events added since the last run into the stored fact table.

    What has been merged is recorded by file and row range, so a rerun merges
    only new files, in batches that begin with ``rows_per_batch`` rows of each
    file and double. A stopped run resumes with the batch that it had begun. When a
    merged file was changed or removed, the fact table is built anew. Returns
    the stored fact table.
    """
    log = MergeLog(spark, output_dir(spark, "incremental_fact_merge", data_dir))
    log.plan({name: stored_files(spark, path) for name, path in _table_paths(data_dir).items()}, rows_per_batch)
    store = FactStore(spark, log.store_root)
    for batch, ranges in log.batches():
        if store.is_committed(batch):
            continue
        frames = []
        for table in TABLE_FILES:
            parts = [part for part in ranges if part["table_name"] == table]
            if parts:
                # A batch's ranges begin alike, and one that ends early ends with its file: one scan reads them all.
                begin, end = parts[0]["first_row"], max(part["end_row"] for part in parts)
                rows = read_with_position(spark, *(part["path"] for part in parts)).where(F.col("row_index").between(begin, end - 1))
                frames.append(rows.select(F.lit(table).alias("table_name"), *EVENT_COLUMNS))
        store.merge(batch, union_all(frames))
    return store.facts()


def stream_connection_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the fact table from the three tables read as streams; returns the table."""
    store = run_fact_stream(spark, _table_paths(data_dir), output_dir(spark, "stream_connection_facts", data_dir))
    return store.facts()


def stream_quick_disconnect_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise and withdraw quick-drop alerts as the event streams are merged; returns standing alerts."""
    store = run_fact_stream(
        spark, _table_paths(data_dir), output_dir(spark, "stream_quick_disconnect_alerts", data_dir)
    )
    return store.alerts()


def _streamed_report(spark: SparkSession, data_dir: str, job: str, report) -> DataFrame:
    store = run_fact_stream(spark, _table_paths(data_dir), output_dir(spark, job, data_dir), reports={job: report})
    return read_report(store, job, report)


def stream_period_summary(spark: SparkSession, data_dir: str, label: str = "August 2024") -> DataFrame:
    """Period totals kept current as the event streams are merged into the fact table."""
    return _streamed_report(spark, data_dir, "stream_period_summary", lambda facts: reports.period_summary(facts, label))


def stream_cell_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-cell success metrics kept current as the event streams are merged into the fact table."""
    return _streamed_report(spark, data_dir, "stream_cell_metrics", reports.cell_metrics)


def _hourly_counts() -> CountSpec:
    """Rows, distinct ids and users per table and clock hour."""
    return CountSpec(
        group_schema="table_name string, hour timestamp_ntz",
        additive={"rows": F.count(F.lit(1))},
        distinct={"distinct_events": ("event_id", None), "users": ("user_id", None)},
    )


def _hourly_rows(batch: DataFrame) -> DataFrame:
    timed = with_event_time(batch).where(F.col("event_time").isNotNull())
    return timed.withColumn("hour", F.date_trunc("hour", "event_time").cast("timestamp_ntz"))


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly attempt, creation and drop counts kept current from the event streams; late rows update their hour."""
    counts = run_count_stream(
        spark, _table_paths(data_dir), output_dir(spark, "stream_hourly_volume", data_dir), _hourly_counts(), _hourly_rows
    )
    return counts.totals().select("table_name", "hour", "rows", "distinct_events", "users")


def _null_type_counts() -> CountSpec:
    """Ids, distinct ids and distinct ids of NULL-typed rows per table."""
    return CountSpec(
        group_schema="audit_type string",
        additive={"events": F.count("event_id")},
        distinct={"distinct_events": ("event_id", None), "null_rows": ("event_id", F.col("type").isNull())},
    )


def _audit_rows(batch: DataFrame) -> DataFrame:
    name = F.col("table_name")
    audit_type = F.when(name == "selected", F.lit(OWN_TYPES["selected"])).when(
        name == "created", F.lit(OWN_TYPES["created"])
    ).otherwise(F.lit(OWN_TYPES["disconnected"]))
    return batch.withColumn("audit_type", audit_type)


def stream_null_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running audit of ids and NULL-typed events per table over the event streams."""
    counts = run_count_stream(
        spark, _table_paths(data_dir), output_dir(spark, "stream_null_type_audit", data_dir), _null_type_counts(), _audit_rows
    )
    return counts.totals().select(F.col("audit_type").alias("type"), "events", "distinct_events", "null_rows")


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event table's stream with repeated event ids removed, first arrival kept; one stored table per type."""
    firsts = run_dedupe_stream(spark, _table_paths(data_dir), output_dir(spark, "stream_dedupe_events", data_dir))
    return firsts.forwarded()


def stream_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan counts kept current from the event streams; a late predecessor clears an orphan."""
    root = output_dir(spark, "stream_orphan_audit", data_dir)
    store = run_fact_stream(spark, _table_paths(data_dir), root, event_reports={"orphan_audit": audits.orphan_audit})
    return read_event_report(store, "orphan_audit", audits.orphan_audit)


def stream_repair_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair export lines as their files land, appending repaired records and rejects; returns the records."""
    root = output_dir(spark, "stream_repair_export", data_dir)
    paths = run_export_repair_stream(spark, os.path.join(data_dir, "export_lines.parquet"), root)
    return read_stream_repaired(spark, paths)
