"""Hand-made events with results worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from fixtures import golden_events
from linkfunnel.plans import audits, facts, reports, retries


def ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


def test_connection_facts(spark):
    got = {
        r.credential_id: (r.user_id, r.event_id, r.source, r.hrs_diff, r.successful_connection)
        for r in facts.connection_facts(golden_events(spark)).collect()
    }
    assert got == {
        "k1": ("u1", "c01", "mobile", None, 1),
        "k2": ("u2", "c02", "web", 24, 0),
        "k3": ("u2", "c03", "web", 25, 1),
        "k4": ("u3", "c04", "web", 13, 0),
        "k5": ("u3", "c05", "mobile", 192, 1),
        "k6": ("u4", "c06", "web", 0, 0),
        "k7": ("u5", "c07", "web", None, 1),
        None: ("u9", "c10", "web", None, 1),
    }


def test_period_and_user_reports(spark):
    f = facts.connection_facts(golden_events(spark))
    assert [tuple(r) for r in reports.period_summary(f).collect()] == [("August 2024", 7, 5, 6, 5)]
    users = {r.user_id: (r.successful_connections, r.connections, r.fcs) for r in reports.user_success(f).collect()}
    assert users == {
        "u1": (1, 1, 1.0),
        "u2": (1, 2, 0.5),
        "u3": (1, 2, 0.5),
        "u4": (0, 1, 0.0),
        "u5": (1, 1, 1.0),
        "u9": (1, 0, None),
    }
    assert [tuple(r) for r in reports.quick_disconnect_summary(f).collect()] == [(6, 5, 3, 0.5, 5 / 6)]


def test_institution_reach_order_and_ranks(spark):
    f = facts.connection_facts(golden_events(spark))
    rows = [tuple(r) for r in reports.institution_reach(f).collect()]
    assert rows[0] == ("Alder", 3, 0.5, 3 / 7, 1)
    assert sorted(rows[1:]) == [
        ("Birch", 1, 0.0, 1 / 7, 2),
        ("Cedar", 1, 1.0, 1 / 7, 3),
        ("Dogwood", 1, 1.0, 1 / 7, 4),
        ("Elm", 1, None, 1 / 7, 5),
    ]


def test_scorecard_with_low_threshold(spark):
    f = facts.connection_facts(golden_events(spark))
    rows = [tuple(r) for r in reports.provider_scorecard(f, min_connections=1).collect()]
    assert rows[:3] == [
        ("Alder", "p1", 3, 2, 2, 2 / 3, 2, 2, 2, 1, 2),
        ("Alder", "p2", 1, 1, 0, 0.0, 2, 3, 1, 2, 1),
        ("Birch", "p1", 1, 1, 0, 0.0, 1, 3, 1, 2, 1),
    ]
    assert all(r[2:] == (1, 1, 1, 1.0, 1, 1, 3, 2, 1) for r in rows[3:])
    quart = [tuple(r) for r in reports.success_quartiles(f, min_connections=1).collect()]
    assert quart == [(4, 1.0, 1), (3, 1.0, 1), (2, 1.0, 1), (1, 0.25, 2)]


def test_retry_outcomes(spark):
    ev = golden_events(spark)
    out = retries.retry_outcomes(facts.connection_facts(ev), ev.selected, ev.created)
    got = {
        r.credential_id: (r.retry_at, r.retry_after_qd, r.days_btwn_qd_retry, r.hrs_btwn_qd_retry, r.connection_after_retry)
        for r in out.collect()
    }
    assert got == {
        "k2": (ts("2024-08-02 11:58"), 1, 0, "a) 0", 1),
        "k4": (ts("2024-08-02 00:30"), 1, 1, "b) 1", 0),
        "k6": (None, 0, None, None, 0),
    }


def test_funnel_and_audits(spark):
    ev = golden_events(spark)
    funnel = {(r.source, r.data_provider, r.institution_name): (r.selected, r.created) for r in reports.creation_funnel(ev.selected, ev.created).collect()}
    assert funnel[("web", "p1", "Alder")] == (4, 2)
    assert funnel[("web", "p1", "Elm")] == (4, 3)
    assert len(funnel) == 8
    assert sorted(tuple(r) for r in audits.null_type_audit(ev).collect()) == [
        ("connect", 15, 14, 1),
        ("created", 11, 10, 1),
        ("disconnected", 8, 8, 1),
    ]
    assert sorted(tuple(r) for r in audits.orphan_audit(ev).collect()) == [("created", 9, 2), ("disconnected", 7, 2)]
    orphans = sorted(r.event_id for r in audits.orphan_creation_events(ev).collect())
    assert orphans == ["c06", "c08"]


def test_sorted_outputs(spark):
    ev = golden_events(spark)
    f = facts.connection_facts(ev)
    reach = [r.pct_users for r in reports.institution_reach(f).collect()]
    assert reach == sorted(reach, reverse=True)
    funnel = [r.selected for r in reports.creation_funnel(ev.selected, ev.created).collect()]
    assert funnel == sorted(funnel, reverse=True)
    out = [(r.user_id, r.institution_name, r.data_provider) for r in retries.retry_outcomes(f, ev.selected, ev.created).collect()]
    assert out == sorted(out)
    assert [r.quartile for r in reports.success_quartiles(f, 1).collect()] == [4, 3, 2, 1]


def test_empty_input(spark):
    ev = golden_events(spark)
    none = ev.created.where(F.lit(False))
    empty = type(ev)(selected=ev.selected.where(F.lit(False)), created=none, disconnected=ev.disconnected.where(F.lit(False)))
    f = facts.connection_facts(empty)
    assert [tuple(r) for r in reports.quick_disconnect_summary(f).collect()] == [(0, 0, 0, None, None)]
    assert reports.period_summary(f).count() == 0
    assert audits.null_type_audit(empty).count() == 0
