"""The whole analysis in one run: facts built once, every report written as a table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfunnel.plans import audits, reports, retries
from linkfunnel.plans.facts import connection_facts
from linkfunnel.sources.events import CODEC, EventTables

# Reports written by a suite run, in writing order after the fact table.
SUITE_REPORTS = [
    "period_summary",
    "user_success",
    "institution_reach",
    "provider_scorecard",
    "success_quartiles",
    "quick_disconnect_summary",
    "retry_outcomes",
    "creation_funnel",
    "null_type_audit",
    "orphan_audit",
]


def _report(name: str, facts: DataFrame, events: EventTables) -> DataFrame:
    if name == "retry_outcomes":
        return retries.retry_outcomes(facts, events.selected, events.created)
    if name == "creation_funnel":
        return reports.creation_funnel(events.selected, events.created)
    if name == "null_type_audit":
        return audits.null_type_audit(events)
    if name == "orphan_audit":
        return audits.orphan_audit(events)
    return getattr(reports, name)(facts)


def run_suite(spark: SparkSession, events: EventTables, out_dir: str) -> DataFrame:
    """Write the fact table and each report under ``out_dir``; return (report, rows).

    The events are parsed once and written as typed tables, which everything
    else reads. The fact table is written next, so every report reuses
    the stored facts instead of recomputing attribution, and a lost executor
    only recomputes from the stored table. Reruns replace every table.
    """
    typed = {}
    for name, table in events.items():
        place = os.path.join(out_dir, "events", name)
        table.write.mode("overwrite").options(**CODEC).parquet(place)
        typed[name] = spark.read.parquet(place)
    events = EventTables(**typed)
    paths = {"connection_facts": os.path.join(out_dir, "connection_facts")}
    connection_facts(events).write.mode("overwrite").options(**CODEC).parquet(paths["connection_facts"])
    facts = spark.read.parquet(paths["connection_facts"])
    for name in SUITE_REPORTS:
        paths[name] = os.path.join(out_dir, name)
        _report(name, facts, events).write.mode("overwrite").parquet(paths[name])
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
        for name, path in paths.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
