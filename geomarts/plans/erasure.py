"""Forgetting users: their rows leave the event store and the marts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.functions.parse import parse_user_id
from geomarts.plans import refresh
from geomarts.sources.store import EventStore, distinct_days


def _is_one_of(user: Column, user_ids: Collection[int]) -> Column:
    return F.coalesce(user.isin(*user_ids), F.lit(False))


def without_users(events: DataFrame, user_ids: Collection[int]) -> DataFrame:
    """Stored events without the rows that name one of the users as author; messages to them lose their recipient.

    Every user field counts whatever the event type, and text ids are read as numbers.  Reactions of others to a
    removed message stay.
    """
    authors = [F.col("message_from"), parse_user_id("reaction_from"), parse_user_id("user")]
    kept = events
    for author in authors:
        kept = kept.where(~_is_one_of(author, user_ids))
    return kept.withColumn("message_to", F.when(~_is_one_of(F.col("message_to"), user_ids), F.col("message_to")))


def erase_users(store: EventStore, user_ids: Collection[int], work_root: str) -> list[dt.date]:
    """Rewrite the stored days that name one of the users; returns them.

    The clean days are staged under ``work_root`` before they replace the stored ones.  A day keeps the name of its delivery.  If
    the run stops while a day is replaced, the day has no name and the next load brings it again, to be erased anew.
    """
    if not user_ids:
        return []
    events = store.read()
    named = [F.col("message_from"), F.col("message_to"), parse_user_id("reaction_from"), parse_user_id("user")]
    touched = F.lit(False)
    for user in named:
        touched = touched | _is_one_of(user, user_ids)
    days = distinct_days(events.where(touched))
    if days:
        staged = EventStore(store.spark, f"{work_root}/without-users")
        staged.write_new_days(without_users(events, user_ids), days, arranged=True)
        store.take_days(staged, {day: store.delivery(day) for day in days})
    return days


def forget_users(
    store: EventStore,
    user_ids: Collection[int],
    zone_table: DataFrame,
    marts_root: str,
    processed_at: dt.datetime,
    work_root: str,
) -> DataFrame:
    """Erase users from the store, publish the three marts anew from what is left, and return the stored events."""
    erase_users(store, user_ids, work_root)
    refresh.publish_marts(store, zone_table, marts_root, processed_at, f"{work_root}/base")
    return store.read()
