"""Smaller reports over the connection facts, worked out in plain Python."""

import os
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from linkfunnel import jobs
from plain_events import Events, last
from test_comparisons import same


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, data_root):
    folder = os.path.join(data_root, request.param)
    events = Events(folder)
    return folder, events, events.facts()


def parts(facts, key):
    out = defaultdict(list)
    for fact in facts:
        out[key(fact)].append(fact)
    return out.items()


def distinct(rows, name):
    return len({row[name] for row in rows} - {None})


def success(own):
    n, won = distinct(own, "credential_id"), sum(f["successful_connection"] for f in own)
    return n, won, won / n if n else None


def hours(start, end):
    return int((end - start).total_seconds() // 3600)


def test_success_by_provider_platform_and_time(spark, data):
    folder, _, facts = data
    by = lambda name: parts(facts, lambda f: f[name])
    want = [(p, *success(own), distinct(own, "user_id"), distinct(own, "institution_name")) for p, own in by("data_provider")]
    same(jobs.provider_fcs(spark, folder), want)
    same(jobs.source_fcs(spark, folder), [(s, *success(own), distinct(own, "user_id")) for s, own in by("source")])
    quick = lambda own: sum(not f["successful_connection"] for f in own)
    same(jobs.daily_fcs(spark, folder), [(day, *success(own), quick(own)) for day, own in by("created_date")])
    months = parts(facts, lambda f: f["created_at"].strftime("%Y-%m"))
    won = lambda own: distinct([f for f in own if f["successful_connection"]], "user_id")
    same(jobs.monthly_fcs(spark, folder), [(m, *success(own)[:2], distinct(own, "user_id"), won(own)) for m, own in months])


def test_hours_to_disconnect(spark, data):
    folder, _, facts = data
    dropped = [f for f in facts if f["hrs_diff"] is not None]
    total = Counter(f["data_provider"] for f in dropped)
    cells = parts(dropped, lambda f: (f["data_provider"], f["hrs_diff"]))
    same(jobs.hours_to_disconnect_histogram(spark, folder), [(p, h, len(own), len(own) / total[p], h <= 24) for (p, h), own in cells])


def test_users(spark, data):
    folder, events, facts = data
    names = ("credential_id", "created_at", "institution_name", "data_provider", "source", "successful_connection")
    want = []
    for user, own in parts(facts, lambda f: f["user_id"]):
        first = min(own, key=lambda f: (f["created_at"], last(f["credential_id"])))
        want.append((user, *(first[n] for n in names), len(own)))
    same(jobs.user_first_connection(spark, folder), want)
    connected, want = {f["user_id"] for f in facts}, []
    for user, own in parts(events.selected, lambda r: r["user_id"]):
        if user is not None and user not in connected:
            times = [r["time"] for r in own if r["time"]]
            want.append((user, len(own), distinct(own, "institution_name"), min(times, default=None), max(times, default=None)))
    same(jobs.users_without_connection(spark, folder), want)


def test_undecided_connections(spark, data):
    folder, events, facts = data
    end = max(r["time"] for r in (*events.selected, *events.created, *events.dropped) if r["time"])
    names = ("credential_id", "user_id", "institution_name", "data_provider", "created_at")
    late = [f for f in facts if f["disconnected_at"] is None and f["created_at"] > end - timedelta(hours=25)]
    same(jobs.undecided_connections(spark, folder), [(*(f[n] for n in names), hours(f["created_at"], end)) for f in late])


def test_minutes_to_create_and_retry_delays(spark, data):
    folder, _, _ = data
    attributed = [row.asDict() for row in jobs.attribute_last_attempt(spark, folder).collect()]
    minutes = Counter((r["data_provider"], int((r["created_at"] - r["connected_at"]).total_seconds() // 60)) for r in attributed)
    assert min(m for _, m in minutes) >= 1
    same(jobs.time_to_create(spark, folder), [(*key, n) for key, n in minutes.items()])
    retried = [row.asDict() for row in jobs.retry_outcomes(spark, folder).collect()]
    want = []
    for bucket, own in parts(retried, lambda r: r["hrs_btwn_qd_retry"]):
        sums = [sum(r[n] for r in own) for n in ("retry_after_qd", "connection_after_retry")]
        want.append((bucket, len(own), *sums, len(own) / len(retried)))
    same(jobs.retry_delay_distribution(spark, folder), want)


def test_null_types(spark, data):
    folder, events, _ = data
    want = []
    for kind, table in (("connect", events.selected), ("created", events.created), ("disconnected", events.dropped)):
        if table:
            ids = [r["event_id"] for r in table if r["event_id"] is not None]
            want.append((kind, len(ids), len(set(ids)), distinct([r for r in table if r["type"] is None], "event_id")))
    same(jobs.null_type_audit(spark, folder), want)


def test_creation_funnel(spark, data):
    folder, events, _ = data
    converted = {events.cell(row) for row in events.created} - {None}
    want = []
    for group, own in parts(events.selected, lambda r: (r["source"], r["data_provider"], r["institution_name"])):
        users = {r["user_id"] for r in own if events.cell(r) in converted}
        want.append((*group, distinct(own, "event_id"), len(users)))
    same(jobs.creation_funnel(spark, folder), want)
