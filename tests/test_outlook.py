"""History features, outages and routing against the same results worked out in plain Python."""

import os
from collections import defaultdict
from datetime import timedelta

import pytest

from linkfunnel import jobs
from linkfunnel.plans.risk import HELD_FROM, OBSERVED_UNTIL
from plain_events import Events
from test_comparisons import same

DAY = timedelta(hours=25)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, data_root):
    folder = os.path.join(data_root, request.param)
    events = Events(folder)
    return folder, events, events.facts()


def test_history_features(spark, data):
    folder, events, facts = data
    once = lambda table: [dict(row) for row in {tuple(row.items()) for row in table if row["time"]}]
    tables = [once(table) for table in (events.selected, events.created, events.dropped)]
    users, cells, drops = [defaultdict(list) for _ in tables], defaultdict(list), defaultdict(list)
    for own, table in zip(users, tables, strict=True):
        for row in table:
            own[row["user_id"]].append(row["time"])
    for row in tables[2]:
        drops[row["credential_id"]].append(row["time"])
    for row in tables[1]:
        quick = row["credential_id"] is not None and any(row["time"] < t < row["time"] + DAY for t in drops[row["credential_id"]])
        cells[row["institution_name"], row["data_provider"]].append((row["time"], quick))
    want = []
    for fact in facts:
        at = fact["created_at"]
        before = [[t for t in own[fact["user_id"]] if t < at] for own in users]
        known = [quick for t, quick in cells[fact["institution_name"], fact["data_provider"]] if t + DAY <= at]
        since = int((at - max(before[2])).total_seconds() // 3600) if before[2] else None
        want.append((fact["credential_id"], at, fact["successful_connection"], *map(len, before), since, len(known), sum(known)))
    same(jobs.connection_history_features(spark, folder), want)


def test_outages(spark, data):
    folder, events, _ = data
    made, runs = defaultdict(set), defaultdict(list)
    cell = lambda row: (row["institution_name"], row["data_provider"])
    for row in events.created:
        if row["time"]:
            made[cell(row)].add(row["time"])
    for row in events.selected:
        if row["time"] and None not in cell(row):
            runs[(*cell(row), min((t for t in made[cell(row)] if t > row["time"]), default=None))].append(row)
    want = []
    for (name, provider, resumed), rows in runs.items():
        times = [row["time"] for row in rows]
        ids, users = ({row[n] for row in rows} - {None} for n in ("event_id", "user_id"))
        if len(users) >= 2 and max(times) - min(times) >= timedelta(minutes=30):
            want.append((name, provider, min(times), max(times), resumed, len(ids), len(users)))
    assert want
    same(jobs.linking_outages(spark, folder, min_users=2, min_minutes=30), want)


def test_routing(spark, data):
    folder, _, facts = data
    past, later = defaultdict(list), defaultdict(list)
    for fact in facts:
        if fact["created_at"] + DAY <= HELD_FROM:
            past[fact["institution_name"], fact["data_provider"]].append(fact)
        elif HELD_FROM <= fact["created_at"] <= OBSERVED_UNTIL - DAY:
            later[fact["institution_name"]].append(fact)
    cells = defaultdict(list)
    for (name, provider), own in past.items():
        n = len({f["event_id"] for f in own} - {None})
        if n >= 2:
            cells[name].append((-sum(f["successful_connection"] for f in own) / n, -n, provider))
    want = []
    for name, own in cells.items():
        if len(own) > 1:
            rate, n, provider = min(own)
            parts = [[f["successful_connection"] for f in later[name] if (f["data_provider"] == provider) == chosen] for chosen in (True, False)]
            want.append((name, provider, -n, -rate, *(x for p in parts for x in (len(p), sum(p) / len(p) if p else None))))
    assert want
    same(jobs.provider_routing_plan(spark, folder, min_connections=2), want)
