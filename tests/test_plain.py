"""Jobs against the same results worked out in plain Python, on the smallest sample and the copy with odd rows."""

import os
from collections import defaultdict

import pytest

from linkfunnel import jobs
from plain_events import Events, last


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, data_root):
    folder = os.path.join(data_root, request.param)
    events = Events(folder)
    return folder, events, events.facts()


def rows(df, *names):
    return sorted((tuple(r[n] for n in names or df.columns) for r in df.collect()), key=str)


def expected(found, *names):
    return sorted((tuple(r[n] for n in names) for r in found), key=str)


def grouped(facts, *names):
    out = defaultdict(list)
    for fact in facts:
        out[tuple(fact[n] for n in names)].append(fact)
    return out


def distinct(facts, name):
    return len({f[name] for f in facts} - {None})


def wins(facts):
    return sum(f["successful_connection"] for f in facts)


def test_connection_facts(spark, data):
    df = jobs.connection_facts(spark, data[0])
    assert rows(df) == expected(data[2], *df.columns)


def test_totals_and_users(spark, data):
    folder, _, facts = data
    users = distinct([f for f in facts if f["successful_connection"]], "user_id")
    total = ("August 2024", distinct(facts, "credential_id"), wins(facts), distinct(facts, "user_id"), users)
    assert rows(jobs.period_summary(spark, folder)) == [total]
    want = []
    for (user,), own in grouped(facts, "user_id").items():
        n = distinct(own, "credential_id")
        want.append((user, wins(own), n, wins(own) / n if n else None))
    assert rows(jobs.user_success(spark, folder)) == sorted(want, key=str)


def kept_cells(facts, least):
    cells = {cell: (distinct(own, "event_id"), distinct(own, "user_id"), wins(own)) for cell, own in grouped(facts, "institution_name", "data_provider").items()}
    return {cell: x for cell, x in cells.items() if x[0] >= least}


def test_scorecard_gap_and_quartiles(spark, data):
    folder, _, facts = data
    cells = {c: x for c, x in kept_cells(facts, 3).items() if c[0] is not None}
    rate = {c: x[2] / x[0] for c, x in cells.items()}
    rates, users = sorted(set(rate.values())), sorted({x[1] for x in cells.values()})
    want = []
    for c, x in cells.items():
        up, up_users = rates.index(rate[c]) + 1, users.index(x[1]) + 1
        served = sum(o[0] == c[0] and o[1] is not None for o in cells)
        want.append((*c, *x, rate[c], served, len(rates) + 1 - up, up, len(users) + 1 - up_users, up_users))
    assert rows(jobs.provider_scorecard(spark, folder, min_connections=3)) == sorted(want, key=str)
    by_name = defaultdict(list)
    for c in cells:
        by_name[c[0]].append(c)
    want = []
    for name, own in by_name.items():
        if len(own) > 1:
            best = min(own, key=lambda c: (-rate[c], last(c[1])))
            worst = min(own, key=lambda c: (rate[c], last(c[1])))
            want.append((name, len(own), rate[best], rate[worst], rate[best] - rate[worst], best[1], worst[1]))
    assert rows(jobs.provider_gap_by_institution(spark, folder, min_connections=3)) == sorted(want, key=str)


def test_retries(spark, data):
    folder, events, facts = data
    tried, made = defaultdict(list), defaultdict(list)
    for row in events.selected:
        if row["user_id"] is not None and row["time"]:
            tried[row["user_id"]].append(row)
    for row in events.created:
        if events.cell(row) and row["time"]:
            made[events.cell(row)].append(row["time"])
    names = ("user_id", "created_at", "source", "institution_name", "data_provider", "credential_id", "disconnected_at")
    outcome, switch = [], []
    for key in grouped([f for f in facts if not f["successful_connection"]], *names):
        fact = dict(zip(names, key, strict=True))
        at = min((r["time"] for r in tried[fact["user_id"]] if r["time"] > fact["disconnected_at"]), default=None)
        days = bucket = None
        if at:
            hours = int((at - fact["disconnected_at"]).total_seconds() // 3600)
            days = (at.date() - fact["disconnected_at"].date()).days
            bucket = next(b for most, b in ((0, "a) 0"), (1, "b) 1"), (12, "c) 2-12"), (24, "d) 13-24"), (9e9, "e) >24")) if hours <= most)
            here = [r for r in tried[fact["user_id"]] if r["time"] == at]
            same = [r for r in here if r["institution_name"] == fact["institution_name"] is not None]
            cell = any(r["data_provider"] == fact["data_provider"] is not None for r in same)
            switch.append((*key, at, int(cell), int(bool(same)), len(here)))
        again = bool(at) and any(t > at for t in made.get(events.cell(fact), ()))
        outcome.append((*key, at, int(bool(at)), days, bucket, int(again)))
    assert rows(jobs.retry_outcomes(spark, folder)) == sorted(outcome, key=str)
    assert rows(jobs.retry_institution_switch(spark, folder)) == sorted(switch, key=str)


def test_retry_chains(spark, data):
    folder, _, facts = data
    own = defaultdict(list)
    for fact in facts:
        if fact["user_id"] is not None and fact["credential_id"] is not None:
            own[fact["user_id"]].append(fact)
    want = []
    for start in (f for found in own.values() for f in found if not f["successful_connection"]):
        at, hops = start, 0
        while not at["successful_connection"]:
            later = [f for f in own[at["user_id"]] if f["created_at"] > at["disconnected_at"]]
            if not later:
                break
            at, hops = min(later, key=lambda f: (f["created_at"], f["credential_id"])), hops + 1
        want.append((start["credential_id"], start["user_id"], hops, at["credential_id"], at["successful_connection"]))
    assert rows(jobs.retry_chain_resolution(spark, folder)) == sorted(want, key=str)


def test_orphans_and_attempts_before(spark, data):
    folder, events, _ = data
    typed, anything = events.attempts_by_cell("connect"), events.attempts_by_cell()
    born = defaultdict(list)
    for row in events.created:
        if row["type"] == "created" and row["credential_id"] is not None and row["time"]:
            born[row["credential_id"]].append(row["time"])
    earlier = {
        "created": lambda r: any(t["time"] < r["time"] for t in typed.get(events.cell(r), ())) if r["time"] else False,
        "disconnected": lambda r: any(t < r["time"] for t in born.get(r["credential_id"], ())) if r["time"] else False,
    }
    want = []
    for kind, table in (("created", events.created), ("disconnected", events.dropped)):
        own = [r for r in table if r["type"] == kind]
        if own:
            want.append((kind, distinct(own, "event_id"), distinct([r for r in own if not earlier[kind](r)], "event_id")))
    assert rows(jobs.orphan_audit(spark, folder)) == sorted(want, key=str)
    df = jobs.attempts_before_creation(spark, folder)
    want = []
    for row in events.created:
        times = [t["time"] for t in anything.get(events.cell(row), ()) if row["time"] and t["time"] < row["time"]]
        want.append(row | {"attempts": len(times), "first_attempt_at": min(times, default=None), "last_attempt_at": max(times, default=None)})
    assert rows(df) == expected(want, *df.columns)


def test_credential_lifecycle(spark, data):
    folder, events, _ = data
    made, dropped = (grouped([r for r in t if r["credential_id"] is not None], "credential_id") for t in (events.created, events.dropped))
    want = []
    for key in {*made, *dropped}:
        first = min((r["time"] for r in made.get(key, ()) if r["time"]), default=None)
        drops = [r["time"] for r in dropped.get(key, ()) if r["time"]]
        standing = first is not None and not any(t >= first for t in drops)
        counts = len(made.get(key, ())), len(dropped.get(key, ()))
        want.append((*key, *counts, first, min(drops, default=None), max(drops, default=None), not counts[0], standing))
    assert rows(jobs.credential_lifecycle(spark, folder)) == sorted(want, key=str)
