"""Users leave the event store for good, and only the days that name them are rewritten."""

import datetime as dt

from geomarts.plans import erasure
from geomarts.schemas import STORE_COLUMNS, STORE_SCHEMA
from geomarts.sources.store import EventStore

DAYS = [dt.date(2024, 1, d) for d in (1, 2, 3)]


def event(day, **fields):
    return tuple({"date": day, **fields}.get(c) for c in STORE_COLUMNS)


def test_only_days_that_name_the_users_are_rewritten(spark, tmp_path):
    rows = [
        event(DAYS[0], event_type="message", message_from=7, message_id=1),
        event(DAYS[0], event_type="reaction", reaction_from=" 7", message_id=2),
        event(DAYS[0], event_type="reaction", reaction_from="70", message_id=1),
        event(DAYS[0], user="7"),
        event(DAYS[0]),
        event(DAYS[1], event_type="message", message_from=8, message_to=7),
        event(DAYS[1], event_type="message", message_from=8, message_to=7),
        event(DAYS[2], event_type="subscription", user="8", subscription_channel=7),
    ]
    store = EventStore(spark, str(tmp_path / "store"))
    names = {day: f"first+{day.day}" for day in DAYS}
    store.load(spark.createDataFrame(rows, STORE_SCHEMA), deliveries=names)
    assert erasure.erase_users(store, [99], str(tmp_path / "none")) == []
    assert erasure.erase_users(store, [7, 99], str(tmp_path / "work")) == DAYS[:2]
    left = [rows[2], rows[4], *[event(DAYS[1], event_type="message", message_from=8)] * 2, rows[7]]
    assert sorted(map(tuple, store.read().collect()), key=str) == sorted(left, key=str)
    assert all(store.holds(day, name) for day, name in names.items())
    assert erasure.erase_users(store, [7, 99], str(tmp_path / "again")) == []


def test_a_day_of_one_user_is_left_empty(spark, tmp_path):
    store = EventStore(spark, str(tmp_path / "store"))
    rows = [event(DAYS[0], event_type="message", message_from=7), event(DAYS[1], event_type="message", message_from=8)]
    store.load(spark.createDataFrame(rows, STORE_SCHEMA))
    erasure.erase_users(store, {7}, str(tmp_path / "work"))
    assert [tuple(r) for r in store.read().collect()] == rows[1:]
    assert store.is_committed(DAYS[0])


def test_stored_days_are_rewritten_without_a_shuffle(spark, tmp_path, monkeypatch):
    store = EventStore(spark, str(tmp_path / "store"))
    rows = [event(day, event_type="message", message_from=user) for day in DAYS for user in (7, 8)]
    store.load(spark.createDataFrame(rows, STORE_SCHEMA))
    hinted, hint = [], type(store.read()).hint
    monkeypatch.setattr(type(store.read()), "hint", lambda self, name, *by: (hinted.append(name), hint(self, name, *by))[1])
    assert erasure.erase_users(store, [7], str(tmp_path / "work")) == DAYS
    assert not hinted and {r["message_from"] for r in store.read().collect()} == {8}
