"""As-of matching, streaks, lateness and sessions against brute-force versions on random rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fixtures import event_row, frame
from linkfunnel.operators.asof import asof_match
from linkfunnel.plans import activity, reports
from linkfunnel.sources.events import from_frames


def test_asof_matches_brute_force(spark):
    rng = random.Random(7)
    lookups = {}
    for _ in range(300):
        k, t = rng.choice(["a", "b", "c", None]), rng.randint(0, 50)
        lookups[(k, t)] = f"v{k}{t}"
    probes = [(rng.choice(["a", "b", "c", "d", None]), rng.choice([rng.randint(0, 55), None])) for _ in range(200)]
    lk = spark.createDataFrame([(k, t, v) for (k, t), v in lookups.items()], "k string, t int, v string")
    pr = spark.createDataFrame(probes, "k string, t int")
    for direction in ("backward", "forward"):
        got = {
            (r.k, r.t): (r.m.match_time, r.m.v) if r.m else None
            for r in asof_match(pr, lk, ["k"], "t", ["v"], direction=direction, out="m").collect()
        }
        for k, t in probes:
            if k is None or t is None:
                assert (k, t) not in got
                continue
            cands = [lt for (lk_, lt) in lookups if lk_ == k and (lt < t if direction == "backward" else lt > t)]
            want = None
            if cands:
                best = max(cands) if direction == "backward" else min(cands)
                want = (best, lookups[(k, best)])
            assert got[(k, t)] == want, (direction, k, t)


def _facts_frame(spark, rows):
    schema = "user_id string, created_at timestamp_ntz, credential_id string, successful_connection int"
    return spark.createDataFrame(rows, schema)


def test_failure_streaks_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2024, 8, 1)
    rows = []
    for i in range(400):
        user = rng.choice(["u1", "u2", "u3", "u4"])
        rows.append((user, base + dt.timedelta(minutes=rng.randint(0, 30)), rng.choice([f"k{i}", None]) if i % 17 == 0 else f"k{i:03d}", rng.choice([0, 0, 1])))
    got = {r.user_id: (r.connections, r.failures, r.longest_streak, r.ends_in_failure) for r in reports.failure_streaks(_facts_frame(spark, rows)).collect()}
    for user in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == user), key=lambda r: (r[1], r[2] is None, r[2] or ""))
        best = run = 0
        for r in mine:
            run = run + 1 if r[3] == 0 else 0
            best = max(best, run)
        assert got[user] == (len(mine), sum(1 for r in mine if r[3] == 0), best, mine[-1][3] == 0), user


def test_lateness_brute_force(spark):
    rng = random.Random(5)
    times = [rng.choice([None, rng.randint(0, 5000)]) for _ in range(500)]
    base = dt.datetime(2024, 8, 1)
    rows = [("f", i, base + dt.timedelta(minutes=t) if t is not None else None) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "file_path string, row_index long, event_time timestamp_ntz")
    got = {r.row_index: r.late_minutes for r in activity.lateness(df, chunk_rows=37).collect()}
    latest = None
    for i, t in enumerate(times):
        if t is None:
            assert i not in got
            continue
        want = max(0, latest - t) if latest is not None else 0
        assert got[i] == want
        latest = t if latest is None else max(latest, t)


def test_sessions_on_small_input(spark):
    # Made-up attempts of one user: gaps of 10, 45 and 5 minutes with a 30-minute limit.
    sel = [
        event_row("a1", "u1", "8/1/24 9:00", "Alder", "p1", "connect"),
        event_row("a2", "u1", "8/1/24 9:10", "Birch", "p1", "connect"),
        event_row("a3", "u1", "8/1/24 9:55", "Alder", "p1", "connect"),
        event_row("a4", "u1", "8/1/24 10:00", "Alder", "p1", "connect"),
        event_row("a4", "u1", "8/1/24 10:00", "Alder", "p1", "connect"),
    ]
    cre = [event_row("c1", "u1", "8/1/24 10:25", "Alder", "p1", "created", None, "k1")]
    ev = from_frames(frame(spark, sel), frame(spark, cre), frame(spark, []))
    got = [tuple(r)[1:] for r in activity.attempt_sessions(ev.selected, ev.created, 30).orderBy("session_no").collect()]
    assert got == [
        (1, dt.datetime(2024, 8, 1, 9, 0), dt.datetime(2024, 8, 1, 9, 10), 2, 2, 0),
        (2, dt.datetime(2024, 8, 1, 9, 55), dt.datetime(2024, 8, 1, 10, 0), 3, 1, 1),
    ]


@pytest.mark.parametrize("gap", [0, 7, 30])
def test_sessions_match_a_walk_through_each_users_attempts(spark, gap):
    # Made-up attempts and creations, some of them repeated or without a user, time or institution.
    rng = random.Random(gap)
    start, limit = dt.datetime(2024, 8, 1, 22), dt.timedelta(minutes=gap)

    def made_up(n, kind):
        rows = []
        for i in range(n):
            at = start + dt.timedelta(minutes=rng.randrange(600))
            stamp = rng.choice([f"{at.month}/{at.day}/24 {at.hour}:{at.minute:02}"] * 9 + [None, "soon"])
            rows.append(event_row(f"{kind}{i}", rng.choice(["u1", "u2", "u3", None]), stamp, rng.choice(["Alder", "Birch", None]), "p1", kind))
        return rows + rows[:5]

    ev = from_frames(frame(spark, made_up(90, "connect")), frame(spark, made_up(40, "created")), frame(spark, []))
    known = "user_id is not null and event_time is not null"
    tried, born = ([(r.user_id, r.event_time, r.institution_name) for r in table.where(known).collect()] for table in (ev.selected, ev.created))
    want = []
    for user in sorted({t[0] for t in tried}):
        sessions = []
        for _, at, name in sorted((t for t in tried if t[0] == user), key=lambda t: t[1]):
            if not sessions or at > sessions[-1][-1][0] + limit:
                sessions.append([])
            sessions[-1].append((at, name))
        for no, own in enumerate(sessions, 1):
            first, last = own[0][0], own[-1][0]
            created = any(u == user and first < at <= last + limit for u, at, _ in born)
            want.append((user, no, first, last, len(own), len({name for _, name in own} - {None}), int(created)))
    got = activity.attempt_sessions(ev.selected, ev.created, gap).orderBy("user_id", "session_no").collect()
    assert [tuple(r) for r in got] == want


def test_input_order_and_partitions_do_not_matter(spark):
    from fixtures import golden_events
    from linkfunnel.plans import facts

    ev = golden_events(spark)
    base = sorted(tuple(r) for r in facts.connection_facts(ev).collect())
    shuffled = type(ev)(
        selected=ev.selected.repartition(5).orderBy(F.rand(1)),
        created=ev.created.repartition(3).orderBy(F.rand(2)),
        disconnected=ev.disconnected.repartition(7),
    )
    assert sorted(tuple(r) for r in facts.connection_facts(shuffled).collect()) == base
