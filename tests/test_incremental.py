"""Incremental marts on small hand-made deliveries, against a full rebuild."""

import datetime as dt

import pytest

from geomarts.operators import events as ev
from geomarts.operators import zones as zn
from geomarts.plans import incremental, marts
from geomarts.schemas import STORE_SCHEMA
from tests.compare import assert_same

ZONES = [(1, "A", -30.0, 150.0, "Australia/Sydney"), (2, "B", -31.0, 151.0, "Australia/Sydney")]


def msg(day, sender, ts, lat, lon, mid):
    return (None, "hi", sender, None, mid, 99, ts, None, None, None, None, "message", lat, lon, day)


def sub(day, user, ts, channel):
    return (ts, None, None, None, None, None, None, None, None, channel, user, "subscription", None, None, day)


def deliveries():
    d1, d2, d3 = dt.date(2022, 5, 30), dt.date(2022, 6, 1), dt.date(2022, 6, 2)
    first = {
        d1: [msg(d1, 1, "2022-05-30 10:00:00.000000000", -30.0, 150.0, 1), sub(d1, "2", "2022-05-30 11:00:00", 7),
             msg(d1, 5, "2022-05-30 13:00:00.000000000", -30.0, 150.0, 6)],
        d2: [msg(d2, 1, "2022-06-01 10:00:00.000000000", -31.0, 151.0, 2),
             msg(d2, 5, "2022-06-01 13:00:00.000000000", -31.0, 151.0, 7),
             msg(d2, 3, "2022-06-01 12:00:00.000000000", -31.0, 151.0, 3),
             msg(d2, 3, "2022-06-01 12:00:00.000000000", -31.0, 151.0, 3)],
        # A late message of user 4 dated in May arrives on a June day.
        d3: [msg(d3, 4, "2022-06-02 09:00:00.000000000", -30.0, 150.0, 5),
             msg(d3, 4, "2022-05-20 09:00:00.000000000", -31.0, 151.0, 4)],
    }
    # Day 1 is re-sent without user 5's May message, which moves the user's
    # registration to June; day 2 is re-sent without user 3's only message.
    resent = {
        d1: [msg(d1, 1, "2022-05-30 10:00:00.000000000", -30.0, 150.0, 1), sub(d1, "2", "2022-05-30 11:00:00", 7)],
        d2: [msg(d2, 1, "2022-06-01 10:00:00.000000000", -31.0, 151.0, 2),
             msg(d2, 5, "2022-06-01 13:00:00.000000000", -31.0, 151.0, 7)],
    }
    runs = []
    for d in sorted(first):
        runs.append((d, first[d]))
        if d in resent:
            runs.append((d, resent[d]))
    current = [r for d in sorted(first) for r in resent.get(d, first[d])]
    return runs, current


def test_incremental_marts_equal_a_rebuild_after_every_day(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "WHOLE_EVERY", 3)
    zones = spark.createDataFrame(ZONES, "zone_key int, city string, lat double, lon double, timezone string")
    runs, _ = deliveries()
    current = {}
    kinds = {"user": incremental.IncrementalUserMart, "zone": incremental.IncrementalZoneMart}
    for run, (day, rows) in enumerate(runs):
        current[day] = rows
        df = spark.createDataFrame(rows, STORE_SCHEMA)
        held = spark.createDataFrame([r for day_rows in current.values() for r in day_rows], STORE_SCHEMA)
        near = zn.nearest_zone(ev.flatten(ev.dedupe(held)), zones)
        want = {"user": marts.user_geo_mart(zn.geocoded_messages(near), 2), "zone": marts.zone_geo_mart(near)}
        for name, kind in kinds.items():
            # Every day meets a new session's object, as in production.
            args = [2] if name == "user" else []
            mart = kind(spark, str(tmp_path / name), zones, *args)
            assert mart.apply(df, {day: f"delivery-{run}"}) == [day]
            assert_same(mart.read(), want[name].collect())
            assert mart.apply(df.limit(0), {day: f"delivery-{run}"}) == [], "applied before"


def test_stopped_run_is_done_again(spark, tmp_path, monkeypatch):
    zones = spark.createDataFrame(ZONES, "zone_key int, city string, lat double, lon double, timezone string")
    runs, _ = deliveries()
    (day, rows), (next_day, next_rows) = runs[:2]
    for name, kind in (("user", incremental.IncrementalUserMart), ("zone", incremental.IncrementalZoneMart)):
        mart = kind(spark, str(tmp_path / name), zones)
        mart.apply(spark.createDataFrame(rows, STORE_SCHEMA), {day: "a"})
        following = spark.createDataFrame(next_rows, STORE_SCHEMA)
        with monkeypatch.context() as patch:
            patch.setattr(mart.mart, "write", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                mart.apply(following, {next_day: "b"})
        again = kind(spark, str(tmp_path / name), zones)
        assert len(again.manifest.entries) == 1
        again.apply(following, {next_day: "b"})
        fresh = kind(spark, str(tmp_path / f"{name}-fresh"), zones)
        fresh.apply(spark.createDataFrame(rows, STORE_SCHEMA), {day: "a"})
        fresh.apply(following, {next_day: "b"})
        assert_same(again.read(), fresh.read().collect())


def test_waiting_days_are_taken_in_one_run(spark, tmp_path):
    zones = spark.createDataFrame(ZONES, "zone_key int, city string, lat double, lon double, timezone string")
    runs, current = deliveries()
    first = {day: rows for day, rows in reversed(runs)}
    again = {day: rows for day, rows in runs if rows != first[day]}
    near = zn.nearest_zone(ev.flatten(ev.dedupe(spark.createDataFrame(current, STORE_SCHEMA))), zones)
    want = {"user": marts.user_geo_mart(zn.geocoded_messages(near), 2), "zone": marts.zone_geo_mart(near)}
    marts_of = {
        "user": incremental.IncrementalUserMart(spark, str(tmp_path / "user"), zones, 2),
        "zone": incremental.IncrementalZoneMart(spark, str(tmp_path / "zone"), zones),
    }
    for name, mart in marts_of.items():
        for delivered in (first, again):
            rows = spark.createDataFrame([r for day_rows in delivered.values() for r in day_rows], STORE_SCHEMA)
            assert mart.apply(rows, {day: str(len(day_rows)) for day, day_rows in delivered.items()}) == sorted(delivered)
        assert mart.manifest.runs == 2
        assert_same(mart.read(), want[name].collect())


def test_kept_rows_of_a_user_are_shuffled_once(spark, tmp_path):
    log = incremental._Log(spark, str(tmp_path / "log"), "user_id bigint, day date", "user_id", "day")
    for run in range(2):
        log.write(spark.range(5).selectExpr("id AS user_id", "DATE'2022-04-01' AS day"), run)
    users = log.latest(1).groupBy("user_id").count()
    assert users._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(map(tuple, users.collect())) == [(user, 1) for user in range(5)]
