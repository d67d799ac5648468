"""Incremental merging and streaming upkeep of the fact table.

After every merged batch the stored facts must equal the full fact table
over all rows merged so far, and the standing alerts must equal its
quick-drop rows.
"""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from fixtures import CREATED, DISCONNECTED, EVENT_COLUMNS, SELECTED, event_row, frame, parse_rows
from pyspark.sql import functions as F

from linkfunnel.plans.facts import connection_facts
from linkfunnel.sources.events import from_frames, read_raw_table, table_path
from linkfunnel.plans.audits import orphan_audit
from linkfunnel.plans.reports import cell_metrics, period_summary
from linkfunnel.streaming.counts import CountSpec, RunningCounts
from linkfunnel.streaming.factstore import ALERT_COLUMNS, FactStore, tag_tables
from linkfunnel.streaming.streams import read_event_report, read_report, run_count_stream, run_fact_stream

TABLES = ("selected", "created", "disconnected")


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def _expected(spark, rows: dict[str, list]):
    return connection_facts(from_frames(*(frame(spark, rows[name]) for name in TABLES)))


def _check(store, spark, rows):
    facts = _expected(spark, rows)
    _same(store.facts(), facts)
    _same(store.alerts(), facts.where(F.col("successful_connection") == 0).select(*ALERT_COLUMNS))


def _merge(store, spark, batch_id, rows):
    store.merge(batch_id, tag_tables({name: frame(spark, rows.get(name, [])) for name in TABLES}))


def _golden_rows():
    return {"selected": parse_rows(SELECTED), "created": parse_rows(CREATED), "disconnected": parse_rows(DISCONNECTED)}


def test_merge_in_stored_order_batches(spark, tmp_path):
    store = FactStore(spark, str(tmp_path / "store"), buckets=4)
    rows = _golden_rows()
    seen = {name: [] for name in TABLES}
    for batch_id, (lo, hi) in enumerate([(0, 4), (4, 9), (9, 20)]):
        part = {name: rows[name][lo:hi] for name in TABLES}
        _merge(store, spark, batch_id, part)
        for name in TABLES:
            seen[name] += part[name]
        _check(store, spark, seen)


def test_late_rows_revise_and_withdraw_an_alert(spark, tmp_path):
    store = FactStore(spark, str(tmp_path / "store"), buckets=4)
    first = {
        "selected": [event_row("s1", "u1", "8/1/24 9:00", "Alder", "p1", "connect", "web")],
        "created": [event_row("c1", "u1", "8/1/24 10:00", "Alder", "p1", "created", None, "k1")],
        "disconnected": [event_row("d1", "u1", "8/1/24 11:00", "Alder", "p1", "disconnected", None, "k1")],
    }
    _merge(store, spark, 0, first)
    _check(store, spark, first)
    assert store.alerts().count() == 1

    # A later re-creation of k1 after a later attempt: the latest attempt wins,
    # the drop came before the new creation, so the alert is withdrawn.
    second = {
        "selected": [event_row("s2", "u1", "8/3/24 9:00", "Alder", "p1", "connect", "mobile")],
        "created": [event_row("c2", "u1", "8/3/24 10:00", "Alder", "p1", "created", None, "k1")],
    }
    _merge(store, spark, 1, second)
    both = {name: first.get(name, []) + second.get(name, []) for name in TABLES}
    _check(store, spark, both)
    assert store.alerts().count() == 0
    assert store.alert_log().where(F.col("alert_state") == "withdrawn").count() == 1

    # A drop that arrives days late, dated an hour after the new creation.
    third = {"disconnected": [event_row("d2", "u1", "8/3/24 11:30", "Alder", "p1", "disconnected", None, "k1")]}
    _merge(store, spark, 2, third)
    all_rows = {name: both[name] + third.get(name, []) for name in TABLES}
    _check(store, spark, all_rows)
    assert store.alerts().count() == 1


def test_merging_a_batch_again_changes_nothing(spark, tmp_path):
    store = FactStore(spark, str(tmp_path / "store"), buckets=4)
    rows = _golden_rows()
    _merge(store, spark, 0, rows)
    before = store.facts()
    before_rows = sorted(map(tuple, before.collect()), key=str)
    _merge(store, spark, 0, rows)
    assert sorted(map(tuple, store.facts().collect()), key=str) == before_rows
    _check(store, spark, rows)


def test_a_store_keeps_its_number_of_buckets(spark, tmp_path):
    rows = _golden_rows()
    _merge(FactStore(spark, str(tmp_path / "store"), buckets=4), spark, 0, {"selected": rows["selected"], "created": rows["created"]})
    again = FactStore(spark, str(tmp_path / "store"), buckets=7)
    assert again.buckets == 4
    _merge(again, spark, 1, {"disconnected": rows["disconnected"]})
    _check(again, spark, rows)


def test_odd_tables_in_batches(spark, data_root, tmp_path):
    odd = os.path.join(data_root, "odd")
    store = FactStore(spark, str(tmp_path / "store"), buckets=8)
    raw = {name: read_raw_table(spark, table_path(odd, name)).collect() for name in TABLES}
    seen = {name: [] for name in TABLES}
    for batch_id in range(3):
        part = {name: [tuple(r) for i, r in enumerate(raw[name]) if i * 3 // max(len(raw[name]), 1) == batch_id] for name in TABLES}
        _merge(store, spark, batch_id, part)
        for name in TABLES:
            seen[name] += part[name]
    _check(store, spark, seen)


def test_stream_resumes_with_new_files(spark, tmp_path):
    rows = _golden_rows()
    folders = {name: str(tmp_path / "in" / name) for name in TABLES}

    def land(index, part):
        for name in TABLES:
            os.makedirs(folders[name], exist_ok=True)
            columns = {c: [r[i] for r in part[name]] for i, c in enumerate(EVENT_COLUMNS)}
            table = pa.table(columns, schema=pa.schema([(c, pa.string()) for c in EVENT_COLUMNS]))
            pq.write_table(table, os.path.join(folders[name], f"file{index}.parquet"))

    first = {name: rows[name][: len(rows[name]) // 2] for name in TABLES}
    second = {name: rows[name][len(rows[name]) // 2 :] for name in TABLES}
    land(0, first)
    store_root = str(tmp_path / "store")
    kept = {"period": period_summary, "cells": cell_metrics}
    for seen, part in [(first, None), (rows, second)]:
        if part is not None:
            land(1, part)
        store = run_fact_stream(
            spark, folders, store_root, max_files_per_trigger=1, buckets=4, reports=kept,
            event_reports={"orphans": orphan_audit},
        )
        _check(store, spark, seen)
        for name, report in kept.items():
            _same(read_report(store, name, report), report(_expected(spark, seen)))
        events_so_far = from_frames(*(frame(spark, seen[name]) for name in TABLES))
        _same(read_event_report(store, "orphans", orphan_audit), orphan_audit(events_so_far))


def test_running_counts_across_files_match_full_counts(spark, tmp_path):
    from linkfunnel import jobs
    from linkfunnel.plans.activity import hourly_attempt_volume
    from linkfunnel.plans.audits import null_type_audit

    rows = _golden_rows()
    # Repeats across files: the same ids arrive again in the second file,
    # one of them with a NULL type, and one row arrives days late.
    second = {
        "selected": rows["selected"][:3] + [event_row("s01", "u1", "8/1/24 9:00", "Alder", "p1", None, "web")],
        "created": rows["created"][5:],
        "disconnected": rows["disconnected"][:2] + [event_row("d99", "u9", "7/30/24 8:15", "Elm", "p1", "disconnected")],
    }
    first = {
        "selected": rows["selected"],
        "created": rows["created"][:5],
        "disconnected": rows["disconnected"],
    }
    folders = {name: str(tmp_path / "in" / name) for name in TABLES}
    for index, part in enumerate([first, second]):
        for name in TABLES:
            os.makedirs(folders[name], exist_ok=True)
            columns = {c: [r[i] for r in part[name]] for i, c in enumerate(EVENT_COLUMNS)}
            table = pa.table(columns, schema=pa.schema([(c, pa.string()) for c in EVENT_COLUMNS]))
            pq.write_table(table, os.path.join(folders[name], f"file{index}.parquet"))
    everything = from_frames(*(frame(spark, first[name] + second[name]) for name in TABLES))

    hourly_root = str(tmp_path / "hourly")
    for _ in range(2):
        counts = run_count_stream(
            spark, folders, hourly_root, jobs._hourly_counts(), jobs._hourly_rows, max_files_per_trigger=1, buckets=4
        )
        got = counts.totals().select("table_name", "hour", "rows", "distinct_events", "users")
        _same(got, hourly_attempt_volume(everything))

    audit_root = str(tmp_path / "audit")
    counts = run_count_stream(
        spark, folders, audit_root, jobs._null_type_counts(), jobs._audit_rows, max_files_per_trigger=1, buckets=4
    )
    got = counts.totals().select(F.col("audit_type").alias("type"), "events", "distinct_events", "null_rows")
    _same(got, null_type_audit(everything))


def test_dedupe_stream_keeps_first_arrival(spark, tmp_path):
    from linkfunnel.streaming.streams import run_dedupe_stream

    # Made-up rows: id a1 repeats inside the first file with different fields
    # and again in the second file; NULL ids are all kept.
    files = [
        {
            "selected": [
                event_row("a1", "u1", "8/1/24 9:00", "Alder", "p1", "connect", "web"),
                event_row("a2", "u2", "8/1/24 9:05", "Birch", "p1", "connect", "web"),
                event_row("a1", "u9", "8/1/24 9:10", "Alder", "p1", "connect", "mobile"),
                event_row(None, "u3", "8/1/24 9:20", "Cedar", "p2", "connect", "web"),
            ],
            "created": [event_row("c1", "u1", "8/1/24 10:00", "Alder", "p1", "created", None, "k1")],
            "disconnected": [],
        },
        {
            "selected": [
                event_row("a1", "u7", "8/2/24 9:00", "Elm", "p2", None, "web"),
                event_row(None, "u3", "8/1/24 9:20", "Cedar", "p2", "connect", "web"),
                event_row("a3", "u4", "8/2/24 9:30", "Elm", "p1", "connect", "web"),
            ],
            "created": [event_row("c1", "u1", "8/1/24 10:00", "Alder", "p1", "created", None, "k1")],
            "disconnected": [event_row("d1", "u1", "8/1/24 11:00", "Alder", "p1", "disconnected", None, "k1")],
        },
    ]
    folders = {name: str(tmp_path / "in" / name) for name in TABLES}
    for index, part in enumerate(files):
        for name in TABLES:
            os.makedirs(folders[name], exist_ok=True)
            columns = {c: [r[i] for r in part[name]] for i, c in enumerate(EVENT_COLUMNS)}
            table = pa.table(columns, schema=pa.schema([(c, pa.string()) for c in EVENT_COLUMNS]))
            pq.write_table(table, os.path.join(folders[name], f"file{index}.parquet"))

    expected, seen = [], set()
    for part in files:
        for name in TABLES:
            for r in part[name]:
                if r[0] is None or (name, r[0]) not in seen:
                    expected.append((name, *r))
                    if r[0] is not None:
                        seen.add((name, r[0]))
    root = str(tmp_path / "dedupe")
    for _ in range(2):
        firsts = run_dedupe_stream(spark, folders, root, max_files_per_trigger=1, buckets=4)
        got = [tuple(r) for r in firsts.forwarded().collect()]
        assert sorted(got, key=str) == sorted(expected, key=str)


def test_a_new_store_looks_nothing_up(spark, tmp_path, monkeypatch):
    def fail(*_):
        raise AssertionError("looked for touched credentials")

    monkeypatch.setattr("linkfunnel.streaming.factstore._null_safe_semi", fail)
    rows = _golden_rows()
    store = FactStore(spark, str(tmp_path / "store"), buckets=4)
    _merge(store, spark, 0, rows)
    _check(store, spark, rows)


def test_a_batch_is_stored_without_being_dealt_to_buckets(spark, tmp_path):
    rows = _golden_rows()
    store = FactStore(spark, str(tmp_path / "store"), buckets=4)
    _merge(store, spark, 0, rows)
    assert [p for p in os.listdir(store.events_path) if not p.startswith((".", "_"))] == ["batch_id=0"]
    assert not [p for p in os.listdir(os.path.join(store.events_path, "batch_id=0")) if "=" in p]
    assert not os.path.exists(os.path.join(store.root, "staging"))


def test_keys_of_a_large_batch_go_to_more_tasks(spark, tmp_path):
    spec = CountSpec("kind string", {"rows": F.count(F.lit(1))}, {"ids": ("id", None)})
    counts = RunningCounts(spark, str(tmp_path / "counts"), spec, buckets=2)
    # Ids come twice, and one of them very often.
    ids = F.when(F.col("id") % 3 == 0, 0).otherwise(F.floor(F.col("id") / 2)).cast("string")
    for batch_id, splits in enumerate((1, 5)):
        batch = spark.range(0, 3000, 1, splits).select(F.lit("a").alias("kind"), ids.alias("id"))
        counts.merge(batch_id, batch)
        files = os.listdir(tmp_path / "counts" / "keys" / "measure=ids" / f"batch_id={batch_id}")
        assert sum(f.endswith(".parquet") for f in files) == 4 * splits
    distinct = batch.distinct().count()
    assert [tuple(r) for r in counts.totals().collect()] == [("a", 6000, distinct)]
