"""Comparing reports against the same results worked out in plain Python."""

import os
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from math import isclose, log

import pytest

from linkfunnel import jobs
from linkfunnel.plans import comparisons, risk
from plain_events import Events, last

END = datetime(2024, 10, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, data_root):
    folder = os.path.join(data_root, request.param)
    events = Events(folder)
    return folder, events, events.facts()


def same(df, want):
    got = sorted((tuple(r) for r in df.collect()), key=str)
    want = sorted(want, key=str)
    assert [[v for v in r if not isinstance(v, float)] for r in got] == [[v for v in r if not isinstance(v, float)] for r in want]
    for a, b in zip(got, want, strict=True):
        assert all(isclose(x, y, rel_tol=1e-9, abs_tol=1e-12) for x, y in zip(a, b, strict=True) if isinstance(y, float)), (a, b)


def survival(facts):
    lengths = defaultdict(list)
    for fact in facts:
        if fact["created_at"] < END:
            seen = fact["disconnected_at"] is not None and fact["disconnected_at"] < END
            hours = fact["hrs_diff"] if seen else int((END - fact["created_at"]).total_seconds() // 3600)
            lengths[fact["data_provider"]].append((hours, seen))
    for provider, own in lengths.items():
        left = 1.0
        for hours in sorted({h for h, seen in own if seen}):
            drops, at_risk = own.count((hours, True)), sum(h >= hours for h, _ in own)
            left *= 1 - drops / at_risk
            yield provider, hours, drops, at_risk, left


def test_survival(spark, data):
    same(jobs.connection_survival(spark, data[0]), survival(data[2]))


def test_survival_of_made_up_connections(spark):
    # Provider a: drops after 1 and 3 hours, one watched for 2 hours only. Provider b never drops; c always at once.
    t = lambda hours: END - timedelta(hours=hours)
    rows = [("a", t(50), t(49), 1), ("a", t(50), t(47), 3), ("a", t(2), None, None), ("a", t(50), None, None)]
    rows += [("b", t(5), None, None), ("c", t(9), t(9) + timedelta(minutes=5), 0), ("a", END, None, None), ("b", t(4), t(-2), 6)]
    facts = spark.createDataFrame(rows, "data_provider string, created_at timestamp_ntz, disconnected_at timestamp_ntz, hrs_diff long")
    same(comparisons.connection_survival(facts), [("a", 1, 1, 4, 0.75), ("a", 3, 1, 2, 0.375), ("c", 0, 1, 1, 0.0)])


def test_change_drivers_add_up(spark, data):
    cells = defaultdict(lambda: ([], []))
    for fact in data[2]:
        if fact["created_at"].year == 2024 and fact["created_at"].month in (8, 9):
            cells[fact["institution_name"], fact["data_provider"]][fact["created_at"].month - 8].append(fact["successful_connection"])
    months = [[flag for own in cells.values() for flag in own[m]] for m in (0, 1)]
    overall = [sum(m) / len(m) for m in months]
    want = []
    for cell, own in cells.items():
        share = [len(own[m]) / len(months[m]) for m in (0, 1)]
        rate = [sum(own[m] or own[1 - m]) / len(own[m] or own[1 - m]) for m in (0, 1)]
        mix = (share[1] - share[0]) * (sum(rate) / 2 - sum(overall) / 2)
        want.append((*cell, len(own[0]), len(own[1]), (rate[1] - rate[0]) * sum(share) / 2, mix))
    found = jobs.fcs_change_drivers(spark, data[0])
    same(found, want)
    assert isclose(sum(r.rate_effect + r.mix_effect for r in found.collect()), overall[1] - overall[0], abs_tol=1e-9)
    assert jobs.fcs_change_drivers(spark, data[0], to_month="2031-01").count() == 0


def test_head_to_head_ignores_single_providers(spark, data):
    ids, wins = defaultdict(set), Counter()
    for fact in data[2]:
        cell = fact["institution_name"], fact["data_provider"]
        ids[cell] |= {fact["event_id"]} - {None}
        wins[cell] += fact["successful_connection"]
    ids = {cell: len(found) for cell, found in ids.items() if None not in cell and found}
    pairs = defaultdict(list)
    for (name, a), n in ids.items():
        for (other, b), m in ids.items():
            if name == other and a < b:
                pairs[a, b].append((n, m, n * m / (n + m), wins[name, a] / n - wins[name, b] / m))
    want = [
        (*pair, len(own), sum(x[0] for x in own), sum(x[1] for x in own), sum(x[2] * x[3] for x in own) / sum(x[2] for x in own))
        for pair, own in pairs.items()
    ]
    same(jobs.provider_head_to_head(spark, data[0]), want)


def test_connected_base(spark, data):
    made, dropped = defaultdict(list), defaultdict(list)
    for table, out in ((data[1].created, made), (data[1].dropped, dropped)):
        for row in table:
            if row["credential_id"] is not None and row["time"]:
                out[row["credential_id"]].append(row)
    want = []
    for day in (date(2024, 8, 1) + timedelta(days=i) for i in range(31)):
        midnight = datetime(day.year, day.month, day.day) + timedelta(days=1)
        count, users = Counter(), defaultdict(set)
        for credential, rows in made.items():
            rows = [r for r in rows if r["time"] < midnight]
            latest = max((r["time"] for r in rows), default=midnight)
            if rows and not any(latest < r["time"] < midnight for r in dropped[credential]):
                row = min((r for r in rows if r["time"] == latest), key=lambda r: [last(r[n]) for n in ("event_id", "data_provider", "user_id")])
                count[row["data_provider"]] += 1
                users[row["data_provider"]] |= {row["user_id"]} - {None}
        want += [(day, provider, n, len(users[provider])) for provider, n in count.items()]
    same(jobs.connected_base_by_day(spark, data[0]), want)


def test_risk_beats_the_rate_per_provider_on_later_connections(spark, data_root):
    facts = jobs.connection_facts(spark, os.path.join(data_root, "sf0.1"))
    past, later = risk.split_facts(facts)
    assert past.where("created_at > '2024-08-23 23:00:00'").count() == 0
    rows = risk.quick_disconnect_risk(facts).collect()
    assert len(rows) == later.count()
    loss = lambda name: -sum(log(r[name] if r["dropped"] else 1 - r[name]) for r in rows if r["provider_rate"]) / len(rows)
    assert loss("risk") < 0.99 * loss("provider_rate")
    rows.sort(key=lambda r: r["risk"])
    for i in range(5):
        part = rows[i * len(rows) // 5 : (i + 1) * len(rows) // 5]
        assert abs(sum(r["risk"] - r["dropped"] for r in part) / len(part)) < 0.03
    # Nothing that is known only afterwards has any influence.
    changed = later.withColumn("successful_connection", 1 - later["successful_connection"]).withColumn("disconnected_at", later["created_at"])
    again = {r["credential_id"]: r["risk"] for r in risk.quick_disconnect_risk(past.unionByName(changed)).collect()}
    assert all(isclose(again[r["credential_id"]], r["risk"], abs_tol=1e-6) for r in rows)
