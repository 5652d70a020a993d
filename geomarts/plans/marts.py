"""The three published marts and the user timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.geo import local_time
from geomarts.operators import activity, mobility

USER_MART_COLUMNS = [
    "user_id",
    "act_city",
    "home_city",
    "travel_count",
    "travel_array",
    "local_time",
    "time_utc",
    "timezone",
]

ZONE_MART_COLUMNS = [
    "month",
    "week",
    "zone_id",
    "week_message",
    "week_reaction",
    "week_subscription",
    "week_user",
    "month_message",
    "month_reaction",
    "month_subscription",
    "month_user",
]



def user_geo_mart(geocoded: DataFrame, min_days: int = 27) -> DataFrame:
    """One row per user: current town, home town, route, latest local and UTC time.

    Three per-user aggregates (latest row, route, home) are built from the
    same geocoded rows and joined on user_id; each is already partitioned by
    user, so the joins add no further shuffle of events.  ``geocoded`` must
    carry ``timezone``.
    """
    last = mobility.last_location(geocoded).select(
        "user_id",
        F.col("city").alias("act_city"),
        F.col("event_ts").alias("time_utc"),
        "timezone",
    )
    route = mobility.travel_route(geocoded)
    home = mobility.home_city(mobility.presence_streaks(mobility.presence_days(geocoded)), min_days)
    return (
        last.join(route, "user_id")
        .join(home.select("user_id", "home_city"), "user_id", "left")
        .withColumn("local_time", local_time("time_utc", "timezone"))
        .select(*USER_MART_COLUMNS)
    )


def user_towns(geocoded: DataFrame, min_days: int = 27) -> DataFrame:
    """Current and home town of each user, without the route."""
    home = mobility.home_city(mobility.presence_streaks(mobility.presence_days(geocoded)), min_days)
    return (
        mobility.current_city(geocoded)
        .join(home, "user_id", "left")
        .select("user_id", "act_city", "home_city")
    )


def user_timeline(geocoded: DataFrame, user_mart: DataFrame) -> DataFrame:
    """Every geocoded message with its local time and its sender's mart facts."""
    return geocoded.join(
        user_mart.select("user_id", "act_city", "home_city", "travel_count"), "user_id"
    ).select(
        "user_id",
        "message_id",
        "date",
        "event_ts",
        "city",
        local_time("event_ts", "timezone").alias("local_time"),
        "act_city",
        "home_city",
        "travel_count",
    )


def zone_geo_mart(nearest: DataFrame) -> DataFrame:
    """Messages, reactions, subscriptions and registrations per town by week and month."""
    regs = activity.registrations(nearest)
    return activity.zone_week_counts(activity.activity_feed(nearest, regs)).select(*ZONE_MART_COLUMNS)
