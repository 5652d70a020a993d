"""Reports on small rows made for the test, each compared with a plain Python account of what it should say."""

import datetime as dt
import random
import statistics

import pytest

from geomarts.operators import activity, events, mobility, reactions, social
from geomarts.schemas import STORE_SCHEMA
from tests.test_operators import GEO_SCHEMA, hav

START = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def rows():
    """Geocoded rows of three users, with equal times, untimed rows and far jumps."""
    rnd = random.Random(3)
    out = set()
    for user in (1, 2, 3):
        at = START
        for i in range(120 if user == 1 else 25):
            at += dt.timedelta(minutes=rnd.choice([0, 5, 90, 1440, 1441, 3000]))
            city, lat = rnd.choice([("A", 0.0), ("A", 0.1), ("B", 9.0)])
            ts = None if rnd.random() < 0.1 else at
            effective = ts or dt.datetime.combine(at.date(), dt.time())
            out.add((user, i if rnd.random() < 0.9 else None, at.date(), ts, effective, lat, 0.0, city, "UTC"))
    return sorted(out, key=order)


def order(r):
    return r[0], r[4], r[1] is not None, r[1] or 0, r[2], r[5], r[6]


def test_visit_sessions(spark, rows):
    want, last = [], None
    for r in rows:
        if last and last[0] == r[0] and last[7] == r[7] and r[4] - last[4] < dt.timedelta(hours=24):
            want[-1][4:] = [r[4], want[-1][5] + 1]
        else:
            number = want[-1][1] + 1 if want and want[-1][0] == r[0] else 1
            want.append([r[0], number, r[7], r[4], r[4], 1])
        last = r
    got = mobility.zone_visit_sessions(spark.createDataFrame(rows, GEO_SCHEMA)).collect()
    assert sorted(map(list, got)) == want


def test_impossible_travel_and_moves(spark, rows):
    geo = spark.createDataFrame(rows, GEO_SCHEMA)
    timed = [r for r in rows if r[3]]
    want = []
    for a, b in zip(timed, timed[1:], strict=False):
        km = hav((a[5], a[6]), (b[5], b[6]))
        if a[0] == b[0] and km > 50 and km > 1000 * (b[3] - a[3]).total_seconds() / 3600:
            want.append((a[0], a[1], b[1], a[3], b[3], a[7], b[7]))
    got = [tuple(r)[:-1] for r in mobility.impossible_travel(geo).collect()]
    assert want and sorted(got, key=str) == sorted(want, key=str)
    moves = [(a[0], a[7], b[7]) for a, b in zip(rows, rows[1:], strict=False) if a[0] == b[0] and a[7] != b[7]]
    assert sorted(map(tuple, mobility.town_moves(geo).collect())) == sorted(moves)


def test_home_history_orders_stays_and_breaks_ties(spark):
    day = dt.date(2024, 3, 1)
    streaks = [(1, "A", day, day + dt.timedelta(29), 30), (1, "B", day, day + dt.timedelta(29), 30)]
    streaks += [(1, "C", day, day, 1), (1, "A", day, day + dt.timedelta(60), 61), (2, "A", day, day, 26)]
    schema = "user_id bigint, city string, first_date date, last_date date, days int"
    got = mobility.home_city_history(spark.createDataFrame(streaks, schema)).orderBy("stay_no").collect()
    assert [(r.stay_no, r.home_city, r.previous_home_city, r.days) for r in got] == [
        (1, "B", None, 30),
        (2, "A", "B", 30),
        (3, "A", "A", 61),
    ]


FLAT = "event_type string, user_id bigint, channel_id bigint, message_id bigint, event_ts timestamp_ntz, date date"


def test_reaction_latency_is_the_exact_median(spark):
    rnd = random.Random(6)
    sent = {i: START + dt.timedelta(seconds=rnd.randrange(1000), microseconds=i) for i in range(9)}
    geo = [(1, i, t.date(), t, t, 0.0, 0.0, "AB"[i % 2], "UTC") for i, t in sent.items()]
    geo += [(2, 0, START.date(), sent[0] + dt.timedelta(hours=1), sent[0] + dt.timedelta(hours=1), 0.0, 0.0, "C", "UTC")]
    late = [(rnd.randrange(11), rnd.choice([-3, 5, 5, 61, 200, 9000])) for _ in range(60)]
    flat = [("reaction", 5, None, m, sent.get(m, START) + dt.timedelta(seconds=s), START.date()) for m, s in late]
    flat += [("reaction", 5, None, 1, None, START.date()), ("message", 5, None, 1, START, START.date())]
    got = reactions.reaction_latency(spark.createDataFrame(flat, FLAT), spark.createDataFrame(geo, GEO_SCHEMA)).collect()
    want = {c: [s for m, s in late if m < 9 and "AB"[m % 2] == c] for c in "AB"}
    assert {r.zone_id: (r.reactions, r.median_seconds) for r in got} == {
        c: (len(v), statistics.median(v)) for c, v in want.items()
    }


def test_channel_growth_and_recommendations(spark):
    monday = dt.date(2024, 1, 1)
    joined = [(1, 10, 0), (1, 10, 9), (2, 10, 6), (3, 10, 7), (3, 11, 20), (None, 10, 0), (4, None, 0)]
    flat = [("subscription", u, c, None, None, monday + dt.timedelta(d)) for u, c, d in joined]
    got = social.channel_growth_weekly(spark.createDataFrame(flat, FLAT)).orderBy("channel_id", "week").collect()
    assert [tuple(r) for r in got] == [
        (10, monday, 2, 2),
        (10, monday + dt.timedelta(7), 1, 3),
        (11, monday + dt.timedelta(14), 1, 1),
    ]
    contacts = spark.createDataFrame([(1, 2), (1, 3), (2, 9)], "user_left bigint, user_right bigint")
    members = spark.createDataFrame([(2, 7), (3, 7), (2, 5), (3, 4), (1, 4), (9, 5)], "user_id bigint, channel_id bigint")
    got = social.channel_recommendations(contacts, members, k=2).orderBy("user_id", "rank").collect()
    assert [tuple(r) for r in got] == [(1, 1, 7, 2), (1, 2, 5, 1), (2, 1, 4, 1), (9, 1, 7, 1)]


def test_channels_are_counted_without_shuffling_pairs_of_user_and_channel(spark):
    contacts = spark.range(1, 200).selectExpr("0L AS user_left", "id AS user_right")
    members = spark.range(300).selectExpr("0L AS user_id", "id AS channel_id").union(spark.sql("SELECT 7L, 0L"))
    results = []
    for told in (1, 256):
        found = social.channel_recommendations(contacts, members, k=2, told=told)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert not [line for line in plan.split("\n") if "hashpartitioning" in line and "channel_id" in line]
        results.append({tuple(r) for r in found.collect()})
    want = {(u, r, r - 1 + (u == 7), 1) for u in range(1, 200) for r in (1, 2)}
    assert results == [want, want]


def test_resent_day_changes_counts_each_row_once(spark):
    day = dt.date(2024, 1, 1)

    def row(message, lat, kind="message", date=day):
        return (None, message, *[None] * 9, kind, lat, None, date)

    first = [row("a", 1.0), row("a", 1.0), row("b", 2.0), row("c", None), row("x", 1.0, None), row("z", 1.0, date=day + dt.timedelta(1))]
    resent = [row("a", 1.0), row("a", 5.0), row("b", 3.0), row("b", 3.0), row("d", None)]
    got = events.resent_day_changes(spark.createDataFrame(first, STORE_SCHEMA), spark.createDataFrame(resent, STORE_SCHEMA))
    assert sorted(map(tuple, got.collect()), key=str) == [(day, "message", 4, 5, 1, 2, 1, 2), (day, None, 1, 0, 0, 0, 1, 0)]


def test_late_arrivals_count_days_between_event_and_delivery(spark):
    day = dt.date(2024, 1, 10)
    times = [dt.datetime(2024, 1, 10, 23), dt.datetime(2024, 1, 9, 23, 59), dt.datetime(2024, 1, 3), None, dt.datetime(2024, 1, 11)]
    flat = [("message", 1, None, None, t, day) for t in times] + [("reaction", 1, None, None, None, day)]
    got = events.late_arrivals(spark.createDataFrame(flat, FLAT)).collect()
    assert sorted(map(tuple, got)) == [(day, "message", 5, 2, 7), (day, "reaction", 1, 0, None)]


def test_dormant_users_are_idle_for_more_than_the_limit(spark):
    last = dt.date(2024, 3, 31)

    def seen(user, days, timed=True):
        day = last - dt.timedelta(days)
        return ("message", user, None, None, dt.datetime.combine(day, dt.time(5)) if timed else None, day)

    late = ("reaction", 4, None, None, dt.datetime(2024, 1, 1), last)  # delivered late: the event's own day counts
    flat = [seen(1, 0), seen(2, 30), seen(3, 31, timed=False), seen(3, 80), late, seen(None, 90)]
    got = events.dormant_users(spark.createDataFrame(flat, FLAT)).collect()
    assert sorted(map(tuple, got)) == [(3, last - dt.timedelta(31), 31), (4, dt.date(2024, 1, 1), 90)]


def test_group_chats_break_ties_by_name_and_keep_unlocated_groups(spark):
    rows = [("message", 7, 1, "B", 1), ("message", 7, 1, "A", 3), ("message", 7, None, None, None), ("message", 8, 2, None, 2)]
    rows += [("reaction", 7, 5, "B", 9), ("message", None, 5, "B", 9)]
    near = [(t, g, u, c, None if m is None else START + dt.timedelta(minutes=m)) for t, g, u, c, m in rows]
    schema = "event_type string, group_id bigint, user_id bigint, city string, event_ts timestamp_ntz"
    got = activity.group_chat_activity(spark.createDataFrame(near, schema)).collect()
    at = lambda m: START + dt.timedelta(minutes=m)
    assert sorted(map(tuple, got)) == [(7, 3, 1, at(1), at(3), "A"), (8, 1, 1, at(2), at(2), None)]
