"""Operators on small rows built by the tests, including odd rows."""

import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import Row

from geomarts.functions.geo import EARTH_RADIUS_KM
from geomarts.operators import mobility, social, zones

ZONES_SCHEMA = "zone_key int, city string, lat double, lon double, timezone string"
GEO_SCHEMA = (
    "user_id bigint, message_id bigint, date date, event_ts timestamp_ntz, effective_ts timestamp_ntz, "
    "lat double, lon double, city string, timezone string"
)


def hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


def flat_rows(spark, points):
    rows = [("message", dt.date(2024, 1, 1), i, None, i, None, None, None, la, lo) for i, (la, lo) in enumerate(points)]
    return spark.createDataFrame(
        rows,
        "event_type string, date date, user_id bigint, event_ts timestamp_ntz, message_id bigint, "
        "peer_id bigint, group_id bigint, channel_id bigint, lat double, lon double",
    )


def test_nearest_zone_tie_goes_to_smaller_name_and_unlocated_rows_stay(spark):
    z = spark.createDataFrame([(1, "B", 0.0, 1.0, "UTC"), (2, "A", 0.0, -1.0, "UTC")], ZONES_SCHEMA)
    out = zones.nearest_zone(flat_rows(spark, [(0.0, 0.0), (None, 1.0), (95.0, 0.0), (0.0, 0.9)]), z)
    got = {r["user_id"]: (r["city"], r["distance_km"]) for r in out.collect()}
    assert got[0][0] == "A" and got[0][1] == pytest.approx(111.194927, abs=1e-6)
    assert got[1] == (None, None) and got[2] == (None, None)
    assert got[3][0] == "B"


@pytest.mark.parametrize("count", [0, 1, 60, 5000])
def test_nearest_zone_matches_brute_force(spark, count):
    rnd = random.Random(count)
    towns = [(i, f"T{rnd.random():.9f}", rnd.uniform(-90, 90), rnd.uniform(-180, 180), "UTC") for i in range(count)]
    pts = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(150)]
    pts += [(90.0, 180.0), (-90.0, -180.0), (0.0, 180.0), (0.0, -180.0), (90.0, 0.0)]
    if count == 60:  # mirrored towns: every point between them is equally far from both
        towns = [(i, f"T{rnd.random():.9f}", -18.0 + i // 10, 146.0 + 4 * (i % 10), "UTC") for i in range(60)]
        pts += [(rnd.uniform(-40, 10), 148.0 + 4 * rnd.randrange(9)) for _ in range(200)]
    out = zones.nearest_zone(flat_rows(spark, pts), spark.createDataFrame(towns, ZONES_SCHEMA)).collect()
    got = {r["user_id"]: r["city"] for r in out}
    for i, p in enumerate(pts):
        assert got[i] == min(((round(hav(p, (t[2], t[3])), 9), t[1]) for t in towns), default=(0, None))[1]


def geo(spark, rows):
    """rows: (user, message_id, date, ts or None, lat, lon, city)."""
    full = []
    for u, m, d, ts, la, lo, c in rows:
        eff = ts if ts is not None else dt.datetime.combine(d, dt.time())
        full.append((u, m, d, ts, eff, la, lo, c, "UTC"))
    return spark.createDataFrame(full, GEO_SCHEMA)


def days(n, start=dt.date(2024, 1, 1)):
    return [start + dt.timedelta(days=i) for i in range(n)]


def daily(user, city, ds, mid0=0):
    return [(user, mid0 + i, d, dt.datetime.combine(d, dt.time(12)), 0.0, 0.0, city) for i, d in enumerate(ds)]


def home_of(spark, rows, min_days=27):
    g = geo(spark, rows)
    h = mobility.home_city(mobility.presence_streaks(mobility.presence_days(g)), min_days).collect()
    return {r["user_id"]: r["home_city"] for r in h}


def test_home_needs_27_consecutive_days(spark):
    assert home_of(spark, daily(1, "A", days(26))) == {}
    assert home_of(spark, daily(1, "A", days(27))) == {1: "A"}


def test_silent_day_breaks_a_streak(spark):
    ds = days(29)
    assert home_of(spark, daily(1, "A", ds[:14] + ds[15:])) == {}


def test_other_town_same_day_does_not_break_streak(spark):
    ds = days(27)
    rows = daily(1, "A", ds) + [(1, 999, ds[9], dt.datetime.combine(ds[9], dt.time(18)), 1.0, 1.0, "B")]
    assert home_of(spark, rows) == {1: "A"}


def test_home_is_latest_ended_not_longest(spark):
    ds = days(67)
    assert home_of(spark, daily(1, "A", ds[:40]) + daily(1, "B", ds[40:], 100)) == {1: "B"}


def test_home_tie_goes_to_smaller_name(spark):
    ds = days(27)
    assert home_of(spark, daily(1, "B", ds) + daily(1, "A", ds, 100)) == {1: "A"}


def test_streak_rows(spark):
    ds = days(10)
    g = geo(spark, daily(1, "A", ds[:3] + ds[5:7]) + daily(1, "A", ds[:1], 50))
    got = sorted(tuple(r) for r in mobility.presence_streaks(mobility.presence_days(g)).collect())
    assert got == [(1, "A", ds[0], ds[2], 3), (1, "A", ds[5], ds[6], 2)]


def route_rows(spark, cities, hours_apart=5):
    t0 = dt.datetime(2024, 1, 1, 22)
    rows = []
    for i, c in enumerate(cities):
        ts = t0 + dt.timedelta(hours=hours_apart * i)
        rows.append((1, i, ts.date(), ts, float(i), 0.0, c))
    random.Random(3).shuffle(rows)
    return geo(spark, rows).repartition(5)


@pytest.mark.parametrize("hours_apart", [0, 1, 5, 30])
def test_route_merges_repeats_in_event_order(spark, hours_apart):
    g = route_rows(spark, ["A", "A", "B", "B", "A"], hours_apart)
    r = mobility.travel_route(g).first()
    assert (r["travel_count"], r["travel_array"]) == (3, ["A", "B", "A"])


def test_route_orders_untimed_rows_at_midnight_of_their_day(spark):
    # A timed message from A on Jan 1 and an untimed one from B delivered Jan 2.
    g = geo(spark, [(1, 1, dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 9), 0.0, 0.0, "A"),
                    (1, 2, dt.date(2024, 1, 2), None, 1.0, 1.0, "B")])
    r = mobility.travel_route(g).first()
    assert r["travel_array"] == ["A", "B"]
    assert mobility.current_city(g).first()["act_city"] == "B"
    assert mobility.current_city(g).first()["time_utc"] is None


def test_travel_distance_matches_brute_force(spark):
    rnd = random.Random(11)
    rows, expect = [], {}
    for u in range(1, 6):
        pts = []
        t = dt.datetime(2024, 1, 1)
        for i in range(40):
            t += dt.timedelta(minutes=rnd.choice([1, 30, 90, 600]))
            la, lo, c = rnd.uniform(-40, -10), rnd.uniform(110, 150), rnd.choice("AB")
            rows.append((u, i, t.date(), t, la, lo, c))
            pts.append((la, lo, c))
        km = sum(hav(a[:2], b[:2]) for a, b in zip(pts, pts[1:]))
        changes = sum(a[2] != b[2] for a, b in zip(pts, pts[1:]))
        expect[u] = (40, km, changes)
    got = {r["user_id"]: (r["messages"], r["travel_km"], r["town_changes"])
           for r in mobility.user_travel_distance(geo(spark, rows)).collect()}
    for u, (n, km, ch) in expect.items():
        assert got[u][0] == n and got[u][2] == ch and got[u][1] == pytest.approx(km, rel=1e-9)


def test_blocked_join_equals_plain_join(spark):
    rnd = random.Random(5)
    members = {(rnd.choice([1, 1, 1, 2, 3]), u) for u in range(60) for _ in range(2)}
    m = spark.createDataFrame([(u, c) for c, u in members], "user_id bigint, channel_id bigint")
    small = {tuple(r) for r in social.co_subscriber_pairs(m, block_rows=3).collect()}
    plain = {tuple(r) for r in social.co_subscriber_pairs(m, block_rows=10**9).collect()}
    by_channel = {}
    for c, u in members:
        by_channel.setdefault(c, set()).add(u)
    want = {}
    for us in by_channel.values():
        for a, b in itertools.combinations(sorted(us), 2):
            want[(a, b)] = want.get((a, b), 0) + 1
    assert small == plain == {(a, b, n) for (a, b), n in want.items()}


def test_nearby_pairs_match_brute_force_including_pole_and_date_line(spark):
    rnd = random.Random(1)
    pts = []
    for i in range(400):
        kind = i % 4
        if kind == 0:
            la, lo = 89.999 + rnd.uniform(-0.0009, 0.0009), rnd.uniform(-180, 180)
        elif kind == 1:
            la, lo = rnd.uniform(-0.01, 0.01), 180 - rnd.uniform(0, 0.01) if rnd.random() < 0.5 else -180 + rnd.uniform(0, 0.01)
        else:
            la, lo = -33.86 + rnd.uniform(-0.01, 0.01), 151.2 + rnd.uniform(-0.01, 0.01)
        pts.append((i, la, lo, "X" if i % 3 else "Y"))
    p = spark.createDataFrame(pts, "user_id bigint, lat double, lon double, city string")
    for same_zone in (True, False):
        for block in (2, 4096):
            got = {(r["user_left"], r["user_right"]) for r in social.nearby_pairs(p, 1.0, same_zone, block).collect()}
            want = {(a[0], b[0]) for a, b in itertools.combinations(pts, 2)
                    if hav(a[1:3], b[1:3]) <= 1.0 and (not same_zone or a[3] == b[3])}
            assert got == want


def test_same_spot_users_pair_at_distance_zero(spark):
    p = spark.createDataFrame([(1, -30.0, 150.0, "A"), (2, -30.0, 150.0, "A")], "user_id bigint, lat double, lon double, city string")
    r = social.nearby_pairs(p).first()
    assert (r["user_left"], r["user_right"], r["distance_km"]) == (1, 2, 0.0)


def test_connected_components_match_union_find(spark):
    rnd = random.Random(9)
    edges = set()
    for _ in range(120):
        a, b = rnd.randrange(200), rnd.randrange(200)
        if a != b:
            edges.add((min(a, b), max(a, b)))
    edges |= {(1000 + i, 1001 + i) for i in range(40)}
    falling = [5000] + [4999 - i for i in range(300)]  # ids fall towards the far end
    edges |= {(min(a, b), max(a, b)) for a, b in zip(falling, falling[1:], strict=False)}
    e = spark.createDataFrame(sorted(edges), "user_left bigint, user_right bigint")
    got = {r["user_id"]: (r["component_id"], r["component_size"]) for r in social.connected_components(e).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for v in list(parent):
        comps.setdefault(find(v), []).append(v)
    want = {v: (min(vs), len(vs)) for vs in comps.values() for v in vs}
    assert got == want


def test_friend_recommendations_respect_every_condition(spark):
    # Users 9 and 10 share a channel at one spot, but 10 has written to 9.
    last = spark.createDataFrame(
        [Row(user_id=9, event_ts=dt.datetime(2024, 1, 1, 1), lat=-30.0, lon=150.0, city="A", timezone="Australia/Sydney"),
         Row(user_id=10, event_ts=None, lat=-30.0, lon=150.001, city="A", timezone="Australia/Sydney"),
         Row(user_id=11, event_ts=dt.datetime(2024, 1, 1, 2), lat=-30.0, lon=150.002, city="A", timezone="Australia/Sydney"),
         Row(user_id=12, event_ts=dt.datetime(2024, 1, 1, 2), lat=-30.0, lon=150.002, city="A", timezone="Australia/Sydney")]
    )
    members = spark.createDataFrame([(9, 5), (10, 5), (11, 5), (12, 6), (13, 5)], "user_id bigint, channel_id bigint")
    contacts = spark.createDataFrame([(9, 10)], "user_left bigint, user_right bigint")
    stamp = dt.datetime(2024, 2, 1)
    got = {(r["user_left"], r["user_right"]): r for r in
           social.friend_recommendations(last, contacts, members, stamp).collect()}
    assert set(got) == {(9, 11), (10, 11)}
    assert got[(9, 11)]["local_time"] == dt.datetime(2024, 1, 1, 12)
    assert got[(10, 11)]["local_time"] is None
    assert {r["processed_dttm"] for r in got.values()} == {stamp}


@pytest.mark.parametrize("same_zone", [True, False])
def test_friends_are_nearby_co_subscribers_without_contact(spark, data_dir, same_zone):
    from geomarts.plans.lake import Lake

    lake = Lake(spark, f"{data_dir}/sf0.001")
    args = (lake.last_location, lake.contacts, lake.members, dt.datetime(2022, 7, 1))
    got = [tuple(r)[:2] for r in social.friend_recommendations(*args, same_zone=same_zone, block_rows=7).collect()]
    near = {tuple(r)[:2] for r in social.nearby_pairs(lake.last_location, same_zone=same_zone).collect()}
    strangers = social.uncontacted_pairs(social.co_subscriber_pairs(lake.members), lake.contacts)
    assert sorted(got) == sorted(near & {tuple(r)[:2] for r in strangers.collect()}) and got


@pytest.mark.parametrize("block_rows", [2, 5, 1024])
def test_friends_in_a_crowd_come_once_whatever_they_share(spark, block_rows):
    # Users stand 0.2 km apart in a row across several grid cells, follow up to three channels, and some write repeatedly.
    stamp = dt.datetime(2024, 2, 1)
    last = spark.range(60).selectExpr(
        "id AS user_id", "timestamp_ntz'2024-01-01 01:00:00' AS event_ts", "-30.0D + id * 0.0018D AS lat", "150.0D AS lon",
        "if(id < 40, 'A', 'B') AS city", "'Australia/Sydney' AS timezone"
    )
    channels = {u: {u % 2, 2 + u % 3, 9} if u % 5 else {u % 2} for u in range(60)}
    members = spark.createDataFrame([(u, c) for u in channels for c in channels[u]], "user_id bigint, channel_id bigint")
    wrote = [(u, u + 3) for u in range(0, 50, 4)]
    contacts = spark.createDataFrame(wrote * 2 + [(0, 59)], "user_left bigint, user_right bigint")
    got = social.friend_recommendations(last, contacts, members, stamp, block_rows=block_rows).collect()
    want = [
        (a, b) for a in range(60) for b in range(a + 1, min(a + 5, 60))
        if (a < 40) == (b < 40) and channels[a] & channels[b] and (a, b) not in wrote
    ]
    assert sorted((r["user_left"], r["user_right"]) for r in got) == want
    assert all(r["zone_id"] == ("A" if r["user_left"] < 40 else "B") for r in got)


@pytest.mark.parametrize("hours_apart", [0, 1, 5, 30])
def test_city_change_flags_follow_event_order(spark, hours_apart):
    g = route_rows(spark, ["A", "A", "B", "B", "A", "C", "C"], hours_apart)
    flags = [r["city_change"] for r in mobility.city_changes(g).orderBy("effective_ts", "message_id").collect()]
    assert flags == [1, 0, 1, 0, 1, 1, 0]


@pytest.mark.parametrize("block_rows", [3, 1024])
def test_contacts_are_left_out_where_pairs_arise(spark, block_rows):
    members = spark.range(120).selectExpr("id % 40 AS user_id", "id % 7 AS channel_id").distinct()
    members = members.unionByName(spark.createDataFrame([(1, None), (2, None), (None, 3)], members.schema))
    # Some contacts share no channel, and some subscribe to none.
    contacts = spark.range(60).selectExpr("id % 11 AS user_left", "id % 11 + 1 + id % 5 * 9 AS user_right").distinct()
    channels = {}
    for user, channel in members.dropna().collect():
        channels.setdefault(user, set()).add(channel)
    wrote = {tuple(r) for r in contacts.collect()}
    want = {(a, b, len(channels[a] & channels[b])) for a in channels for b in channels if a < b and channels[a] & channels[b]}
    pairs = social.co_subscriber_pairs(members, block_rows)
    assert sorted(map(tuple, pairs.collect())) == sorted(want)
    want = sorted(r for r in want if r[:2] not in wrote)
    assert sorted(map(tuple, social.co_subscriber_pairs(members, block_rows, contacts).collect())) == want
    assert sorted(map(tuple, social.uncontacted_pairs(members, contacts).collect())) == want
    assert sorted(map(tuple, social.uncontacted_pairs(pairs, contacts).collect())) == want
