"""Subscriber reports against plain Python, on made-up calls with one very busy user and tower."""

import contextlib
import io
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import groupby

import numpy as np
import pytest

from callgrid import schemas
from callgrid.operators import calling, clashes, movement, network
from callgrid.operators.timeline import add_running

DAY = datetime(2026, 2, 27, 21)


def made_up_calls(count: int, users: int, towers: int, hours: int, seed: int) -> list[tuple]:
    """Calls within some hours; user 1 and tower 1 take part in about a third of them."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        start = DAY + timedelta(minutes=rng.randrange(hours * 60))
        end = rng.choice([None, start, start - timedelta(minutes=1), *[start + timedelta(minutes=rng.choice([1, 5, 30, 200]))] * 5])
        who = [1 if rng.random() < 0.3 else rng.randint(1, users) for _ in range(2)]
        where = [1 if rng.random() < 0.3 else rng.randint(1, towers) for _ in range(2)]
        rows.append((i, *who, where[0], rng.choice([None, where[1], where[1]]), start, end, "incoming"))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.CALLS).repartition(5).checkpoint()


def seen_places(rows) -> dict:
    """Each user's distinct (time, tower), in order."""
    found = defaultdict(set)
    for _, caller, callee, caller_tower, callee_tower, start, _, _ in rows:
        found[caller].add((start, caller_tower))
        if callee_tower is not None:
            found[callee].add((start, callee_tower))
    return {u: sorted(places) for u, places in found.items()}


@pytest.fixture(scope="module", params=[(400, 12, 6, 40, 1), (300, 5, 3, 400, 2)], ids=["dense", "sparse"])
def some(request, spark):
    from callgrid.session import work_root

    work_root(spark)
    rows = made_up_calls(*request.param)
    return rows, frame(spark, rows)


def test_peak_concurrency(some):
    rows, calls = some
    expected = {}
    for tower in {r[3] for r in rows}:
        spans = [(r[5], r[6]) for r in rows if r[3] == tower and r[6] and r[6] > r[5]]
        if spans:
            load = {s: sum(a <= s < b for a, b in spans) for s, _ in spans}
            expected[tower] = max(load.values()), min(s for s in load if load[s] == max(load.values()))
    assert {r[0]: (r[1], r[2]) for r in calling.peak_concurrency(calls).collect()} == expected


def test_tower_clashes(some):
    rows, calls = some
    placed = defaultdict(set)
    for call, caller, callee, caller_tower, callee_tower, start, end, _ in rows:
        if end and end > start:
            placed[caller].add((call, caller_tower, start, end))
            if callee_tower is not None:
                placed[callee].add((call, callee_tower, start, end))
    expected = {}
    for user, own in placed.items():
        pairs = [(a[0], max(a[2], b[2])) for a in own for b in own if a[0] != b[0] and a[1] != b[1] and a[2] < b[3] and b[2] < a[3]]
        if pairs:
            expected[user] = len({call for call, _ in pairs}), min(at for _, at in pairs)
    assert expected and {r[0]: (r[1], r[2]) for r in clashes.tower_clashes(calls).collect()} == expected


def test_calls_that_only_touch_or_are_one_call_do_not_clash(some, spark):
    def at(minute):
        return DAY + timedelta(minutes=minute)

    touching = [(1, 5, 6, 1, None, at(0), at(9), "x"), (2, 5, 6, 2, None, at(9), at(12), "x")]
    to_oneself = [(3, 7, 7, 1, 2, at(0), at(9), "x")]
    same_start = [(4, 8, 9, 1, 1, at(3), at(4), "x"), (5, 8, 9, 2, 1, at(3), at(5), "x")]
    found = clashes.tower_clashes(frame(spark, touching + to_oneself + same_start)).collect()
    assert [tuple(r) for r in found] == [(8, 2, at(3))]


def test_movement_flows(some):
    rows, calls = some
    moves, users = Counter(), defaultdict(set)
    for user, places in seen_places(rows).items():
        for (_, a), (_, b) in zip(places, places[1:]):
            if a != b:
                moves[a, b] += 1
                users[a, b].add(user)
    found = movement.movement_flows(movement.sightings(calls).checkpoint()).collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in found} == {k: (n, len(users[k])) for k, n in moves.items()}


def test_last_seen_before_call(some):
    rows, calls = some
    places = seen_places(rows)
    expected = set()
    for i, _, callee, _, tower, start, _, _ in rows:
        last = max(((t, w) for t, w in places.get(callee, []) if t < start), default=(None, None))
        expected.add((i, callee, tower, last[1], last[0]))
    assert {tuple(r) for r in movement.last_seen_before_call(calls, movement.sightings(calls).checkpoint()).collect()} == expected


def test_sessions(some):
    rows, calls = some
    expected = []
    for caller in {r[1] for r in rows}:
        session, busy = [], None
        own = sorted((r[5], max(r[5], r[6] or r[5]), r[2]) for r in rows if r[1] == caller)
        for call in [*own, None]:
            if session and (call is None or call[0] > busy + timedelta(minutes=30)):
                seconds = sum(int((e - s).total_seconds()) for s, e, _ in session)
                expected.append((caller, session[0][0], busy, len(session), len({c for *_, c in session}), seconds))
                session, busy = [], None
            if call:
                session.append(call)
                busy = max(busy or call[1], call[1])
    assert sorted(map(tuple, calling.calling_sessions(calls).collect())) == sorted(expected)


def follows(day: list, path: tuple) -> bool:
    rest = iter(day)
    return all(tower in rest for tower in path)


def test_frequent_paths(some):
    rows, calls = some
    days = defaultdict(list)
    for user, places in seen_places(rows).items():
        for day, stops in groupby(places, key=lambda p: p[0].date()):
            days[user].append([tower for _, tower in stops])
    towers, level, expected = sorted({t for d in days.values() for s in d for t in s}), [()], {}
    least = 5 if len(days) > 5 else 4  # keeps the number of paths small
    while level:
        longer = [(*p, t) for p in level for t in towers if not p or t != p[-1]]
        level = [p for p in longer if sum(any(follows(d, p) for d in own) for own in days.values()) >= least]
        expected |= {p: sum(any(follows(d, p) for d in own) for own in days.values()) for p in level if len(p) > 1}
        if level and len(level[0]) == 4:
            break
    found = {tuple(r.path): r.users for r in movement.frequent_paths(movement.sightings(calls), least).collect()}
    assert {p: n for p, n in found.items() if len(p) <= 4} == expected


@pytest.mark.parametrize("switchboards", [1, 2])
def test_paths_of_a_switchboard_are_not_all_formed(some, spark, monkeypatch, switchboards):
    towers, busy = range(1, 61), range(switchboards)
    rows = [(u, t, DAY + timedelta(days=u, minutes=t)) for u in busy for t in towers]
    rows += [(u, t, DAY + timedelta(days=10 * t)) for u in range(10, 14) for t in towers]  # one tower a day
    rows += [(u, t, DAY + timedelta(minutes=t)) for u in range(20, 23 - switchboards) for t in (5, 7, 9)]
    rows += [(30, t, DAY + timedelta(minutes=-t)) for t in (5, 7)]  # in an order of its own
    sizes, keep = [], type(spark.range(1)).checkpoint

    def counted(df, *args):
        kept = keep(df, *args)
        sizes.append(kept.count())
        return kept

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", counted)
    seen = spark.createDataFrame(rows, "user_id bigint, tower_id bigint, seen_at timestamp_ntz")
    found = {tuple(r.path): r.users for r in movement.frequent_paths(seen).collect()}
    assert found == {p: 3 for p in [(5, 7), (5, 9), (7, 9), (5, 7, 9)]}
    assert max(sizes) < 60 * 59 / 2


def test_triangles_and_influence(some):
    rows, calls = some
    links = {(r[1], r[2]) for r in rows if r[1] != r[2]}
    contacts = defaultdict(set)
    for a, b in links:
        contacts[a].add(b)
        contacts[b].add(a)
    expected = {}
    for user, known in contacts.items():
        n = sum(b in contacts[a] for a in known for b in known if a < b)
        expected[user] = len(known), n, 2 * n / (len(known) * (len(known) - 1)) if len(known) > 1 else None
    assert {r[0]: (r[1], r[2], r[3]) for r in network.contact_triangles(calls).collect()} == expected
    members = sorted({u for r in rows for u in r[1:3]})
    passed = np.zeros((len(members), len(members)))
    for column, member in enumerate(members):
        to = [members.index(b) for a, b in links if a == member]
        passed[to if to else slice(None), column] = 1 / (len(to) or len(members))
    solution = np.linalg.solve(np.eye(len(members)) - 0.85 * passed, np.full(len(members), 0.15 / len(members)))
    found = dict(map(tuple, network.influence(calls).collect()))
    assert [found[m] for m in members] == pytest.approx(solution, rel=1e-7)


def test_influence_with_members_that_call_nobody(spark):
    rows = [(i, a, b, 1, 1, DAY, None, None) for i, (a, b) in enumerate([(1, 2), (1, 2), (3, 2), (4, 4), (2, 5)])]
    found = dict(map(tuple, network.influence(frame(spark, rows)).collect()))
    assert sum(found.values()) == pytest.approx(1)
    assert found[1] == found[3] == found[4] < found[2]
    only_self = frame(spark, [(1, 7, 7, 1, 1, DAY, None, None)])
    assert network.influence(only_self).collect() == [(7, 1.0)]


def plan_of(df) -> list[str]:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue().splitlines()


def test_influence_moves_no_links_between_rounds(some, spark, monkeypatch):
    plans, keep = [], type(spark.range(1)).checkpoint

    def noted(df, *args):
        plans.append(plan_of(df))
        return keep(df, *args)

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", noted)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        network.influence(some[1])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    rounds = [(above, line) for plan in plans for above, line in zip(plan, plan[1:]) if "InMemoryTableScan" in line]
    assert rounds and not any("Exchange" in above for above, _ in rounds)


def test_profiles_deal_pairs_over_all_partitions(some, spark):
    users = spark.createDataFrame([(1, None, "a", None)], schemas.USERS)
    dealt = [line for line in plan_of(calling.subscriber_profiles(users, some[1])) if "REPARTITION_BY_NUM" in line]
    assert len(dealt) == 2


def test_retention_over_a_turn_of_the_year(spark):
    months = {1: ["2025-11", "2025-12", "2026-01"], 2: ["2025-11", "2026-01"], 3: ["2026-01"], 4: ["2025-12"], 5: ["2026-05"]}
    rows = [(i, u, 9, 1, 1, datetime.fromisoformat(f"{m}-28T23:59:59"), None, None) for u, ms in months.items() for i, m in enumerate(ms * 2)]
    found = {r[0]: tuple(r)[1:] for r in calling.monthly_retention(frame(spark, rows)).collect()}
    assert found == {"2025-11": (2, 2, 0, 0, 0), "2025-12": (2, 1, 1, 0, 1), "2026-01": (3, 1, 1, 1, 1), "2026-05": (1, 1, 0, 0, 0)}


def test_profiles(spark):
    at = [DAY + timedelta(hours=h) for h in range(5)]
    rows = [
        (1, 1, 2, 8, 7, at[0], at[0] + timedelta(seconds=61), None),
        (2, 1, 1, 7, 8, at[1], at[1] - timedelta(seconds=5), None),  # a self-call with an end before its start
        (3, 3, 1, 9, None, at[2], None, None),
        (4, 99, 1, 9, 7, at[3], at[3] + timedelta(milliseconds=1900), None),
    ]
    users = spark.createDataFrame([(1, None, "a", None), (2, None, "b", None), (4, None, "d", None)], schemas.USERS)
    found = {r[0]: tuple(r)[1:] for r in calling.subscriber_profiles(users, frame(spark, rows)).collect()}
    assert found == {1: ("a", 2, 3, 61, 1, 3, 7, at[0], at[3]), 2: ("b", 0, 1, 0, 61, 1, 7, at[0], at[0]), 4: ("d", 0, 0, 0, 0, 0, None, None, None)}


def test_reports_of_no_calls(spark):
    none = frame(spark, [])
    seen = movement.sightings(none).checkpoint()
    for report in (calling.peak_concurrency(none), calling.calling_sessions(none), calling.monthly_retention(none), movement.movement_flows(seen), movement.frequent_paths(seen), network.contact_triangles(none), network.influence(none)):
        assert report.collect() == []


def test_no_window_holds_all_rows_of_a_busy_key(some):
    from pyspark.sql import functions as F

    _, calls = some
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        add_running(calls, ["caller_user_id"], "call_start_date_time", "id", "n", F.sum).explain()
    windows = [line for line in text.getvalue().splitlines() if "Window [" in line]
    assert len(windows) == 2
    assert sum("__hour" in line.split("windowspecdefinition")[-1].split("specifiedwindowframe")[0] for line in windows) == 2
