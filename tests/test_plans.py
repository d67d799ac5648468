"""Plan shape: no cartesian products or row-at-a-time Python in the fact table plan."""

import os

from linkfunnel import jobs
from linkfunnel.plans.audits import orphan_audit
from linkfunnel.plans.facts import creation_pairs
from linkfunnel.sources.events import EVENT_SCHEMA, TABLE_FILES, read_events, table_path


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_has_no_cartesian_or_python(spark, data_root):
    plan = _plan(jobs._facts(spark, os.path.join(data_root, "sf0.001")))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan


def test_scan_prunes_columns(spark, data_root):
    df = jobs.provider_mix_per_institution(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<user_id:string,institution_name:string,data_provider:string>" in plan


def test_attempts_and_creations_are_shuffled_once_to_match(spark, data_root):
    events = read_events(spark, os.path.join(data_root, "sf0.001"))
    assert _plan(creation_pairs(events.selected, events.created)).count("Exchange hashpartitioning") == 1


def test_retry_chains_build_the_facts_once(spark, data_root):
    assert "selected_events" not in _plan(jobs.retry_chain_resolution(spark, os.path.join(data_root, "sf0.001")))


def test_event_tables_without_rows_load(spark, tmp_path):
    for name in TABLE_FILES:
        spark.createDataFrame([], EVENT_SCHEMA).write.parquet(table_path(str(tmp_path), name))
    assert jobs.load_event_tables(spark, str(tmp_path)).count() == 0


def test_orphan_audit_reads_each_use_of_a_table_once(spark, data_root):
    plan = _plan(orphan_audit(read_events(spark, os.path.join(data_root, "sf0.001"))))
    # Attempts; creations as rows and as predecessors; drops.
    assert plan.count("FileScan parquet") == 4


def test_sessions_read_attempts_once_to_order_and_once_to_count(spark, data_root):
    plan = _plan(jobs.attempt_sessions(spark, os.path.join(data_root, "sf0.001")))
    assert sum("FileScan parquet" in line and "selected_events" in line for line in plan.splitlines()) == 2


def test_untried_providers_read_the_events_once(spark, data_root):
    # What is counted of the events is stored, so the plan of the result starts from the counts.
    assert "selected_events" not in _plan(jobs.untried_providers(spark, os.path.join(data_root, "sf0.001")))
