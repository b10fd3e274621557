"""Order-dependent replays equal a one-by-one replay, however the events are partitioned."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mandiflow.operators.likes import apply_like_events
from mandiflow.operators.registrations import admit_registrations
from mandiflow.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 1, 1)
POSTS = SCHEMAS["posts"]
EVENTS = SCHEMAS["site_events"]


def sequential(start: int, actions: list[str]) -> tuple[int, int | None]:
    count, last = start, None
    for i, a in actions:
        if a == "like":
            count += 1
            last = i
        elif a == "unlike" and count > 0:
            count -= 1
            last = i
    return count, last


events_strategy = st.lists(
    st.tuples(st.integers(1, 3), st.sampled_from(["like", "unlike", "LIKE", "share"]), st.integers(0, 40)),
    min_size=1, max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=events_strategy, starts=st.tuples(st.integers(0, 3), st.integers(0, 3), st.none()),
       partitions=st.integers(1, 7))
def test_chunked_replay_equals_sequential(spark, events, starts, partitions):
    posts = spark.createDataFrame(
        [(p, 1, "t", "c", None, starts[p - 1], T0, T0) for p in (1, 2, 3)], POSTS
    )
    rows = [(i + 1, T0 + dt.timedelta(seconds=sec), 1, action, post, None) for i, (post, action, sec) in enumerate(events)]
    # A repeated delivery of the first event must count once.
    rows.append(rows[0])
    got = {r.post_id: (r.likes, r.updated_at) for r in apply_like_events(
        posts, spark.createDataFrame(rows, EVENTS), partitions=partitions).collect()}
    expected = {}
    for p in (1, 2, 3):
        mine = sorted({(r[1], r[0], r[3]) for r in rows if r[4] == p and r[3] in ("like", "unlike")})
        if not mine:
            continue
        count, last = sequential(starts[p - 1] or 0, [((ts, eid), a) for ts, eid, a in mine])
        expected[p] = (count, last[0] if last else T0)
    assert got == expected


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(forms=st.lists(st.tuples(st.integers(0, 4), st.integers(0, 4)), min_size=1, max_size=25))
def test_admission_equals_one_by_one(spark, forms):
    users = spark.createDataFrame([(100, "x", "e0", "p0", "farmer", None, None, None, None, None, None, True)],
                                  SCHEMAS["users"])
    regs = spark.createDataFrame(
        [(i + 1, T0, "n", f"e{e}", f"p{p}", "farmer", None, None, None, None) for i, (e, p) in enumerate(forms)],
        SCHEMAS["registrations"],
    )
    got = {r.seq: r.admitted for r in admit_registrations(users, regs).collect()}
    emails, phones, expected = {"e0"}, {"p0"}, {}
    for i, (e, p) in enumerate(forms):
        ok = f"e{e}" not in emails and f"p{p}" not in phones
        expected[i + 1] = ok
        if ok:
            emails.add(f"e{e}")
            phones.add(f"p{p}")
    assert got == expected
