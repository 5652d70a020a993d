"""Activity per town: registrations, the activity feed and zone reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.calendar import effective_ts, month_start, week_start

FEED_TYPES = ["message", "reaction", "subscription", "registration"]


def first_messages(nearest: DataFrame, *keys: str) -> DataFrame:
    """user_id, keys and ``first``: each sender's first message in event order, located or not.

    A min over a struct led by the event-order keys (NULLs sort first), so
    the work is a partial aggregation per partition and a small final merge.
    """
    first = F.min(
        F.struct(
            effective_ts().alias("effective_ts"),
            "message_id",
            "date",
            "lat",
            "lon",
            "event_ts",
            "city",
        )
    )
    sent = nearest.where((F.col("event_type") == "message") & F.col("user_id").isNotNull())
    return sent.groupBy("user_id", *keys).agg(first.alias("first"))


def registrations(nearest: DataFrame) -> DataFrame:
    """Each sender's first message, taken as their registration."""
    return first_messages(nearest).select(
        "user_id",
        F.col("first.message_id").alias("message_id"),
        F.col("first.event_ts").alias("registration_ts"),
        F.col("first.date").alias("date"),
        F.col("first.city").alias("zone_id"),
    )


def activity_feed(nearest: DataFrame, regs: DataFrame) -> DataFrame:
    """Every geocoded event plus one 'registration' row per user."""
    events = nearest.select("event_type", "user_id", "date", F.col("city").alias("zone_id"))
    joined = regs.select(
        F.lit("registration").alias("event_type"), "user_id", "date", "zone_id"
    )
    return events.unionByName(joined)


def zone_week_counts(feed: DataFrame) -> DataFrame:
    """Feed rows per (month, week, zone) and type; weeks split at month ends.

    Month totals are a window over the already aggregated rows (a few per
    month and zone), so no second pass over events is needed.  Counts are 0,
    never NULL.
    """
    t = F.col("event_type")
    weekly = (
        feed.select("event_type", "zone_id", month_start("date").alias("month"), week_start("date").alias("week"))
        .groupBy("month", "week", "zone_id")
        .agg(*[F.count_if(t == k).alias(f"week_{'user' if k == 'registration' else k}") for k in FEED_TYPES])
    )
    return with_month_totals(weekly)


def with_month_totals(weekly: DataFrame) -> DataFrame:
    """Weekly counts per month and zone, with the totals of the month next to them."""
    w = Window.partitionBy("month", "zone_id")
    kinds = ["message", "reaction", "subscription", "user"]
    return weekly.select(
        "month",
        "week",
        "zone_id",
        *[F.col(f"week_{k}") for k in kinds],
        *[F.sum(f"week_{k}").over(w).cast("bigint").alias(f"month_{k}") for k in kinds],
    )


def _zone_totals(zone_mart: DataFrame) -> DataFrame:
    return zone_mart.where(F.col("zone_id").isNotNull()).groupBy("zone_id").agg(
        F.sum("week_message").alias("messages"),
        F.sum("week_reaction").alias("reactions"),
        F.sum("week_subscription").alias("subscriptions"),
        F.sum("week_user").alias("registrations"),
    )


def top_active_zones(zone_mart: DataFrame, k: int = 10) -> DataFrame:
    """Towns ranked by messages + reactions + subscriptions; top ``k``.

    The ranking window runs over one row per town (a bounded dimension).
    """
    tot = _zone_totals(zone_mart).withColumn(
        "activity", F.col("messages") + F.col("reactions") + F.col("subscriptions")
    )
    w = Window.orderBy(F.desc("activity"), F.asc("zone_id"))
    return (
        tot.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "zone_id",
            F.col("rank").cast("int"),
            *[F.col(c).cast("bigint") for c in ("activity", "messages", "reactions", "subscriptions")],
        )
    )


def top_registration_zones(zone_mart: DataFrame, k: int = 10) -> DataFrame:
    """Towns with registrations, ranked by their count; top ``k``."""
    w = Window.orderBy(F.desc("registrations"), F.asc("zone_id"))
    return (
        _zone_totals(zone_mart)
        .where(F.col("registrations") > 0)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("zone_id", F.col("rank").cast("int"), F.col("registrations").cast("bigint"))
    )


def zone_monthly_rank(zone_mart: DataFrame) -> DataFrame:
    """Towns ranked within each month by messages; ties share a rank."""
    per_month = (
        zone_mart.where(F.col("zone_id").isNotNull())
        .select("month", "zone_id", F.col("month_message").alias("messages"))
        .distinct()
    )
    w = Window.partitionBy("month").orderBy(F.desc("messages"))
    return per_month.select("month", "zone_id", "messages", F.rank().over(w).cast("int").alias("rank"))


def zone_daily_activity(nearest: DataFrame) -> DataFrame:
    """Per day and town: events of each type and distinct active users."""
    t = F.col("event_type")
    return (
        nearest.select("date", F.col("city").alias("zone_id"), "event_type", "user_id")
        .groupBy("date", "zone_id")
        .agg(
            F.count_if(t == "message").alias("messages"),
            F.count_if(t == "reaction").alias("reactions"),
            F.count_if(t == "subscription").alias("subscriptions"),
            F.count_distinct("user_id").alias("active_users"),
        )
    )


def zone_weekly_growth(nearest: DataFrame) -> DataFrame:
    """Messages per town and Monday-based week, with the previous week's count."""
    weekly = (
        nearest.where((F.col("event_type") == "message") & F.col("city").isNotNull())
        .groupBy(week_start("date").alias("week"), F.col("city").alias("zone_id"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    prev = weekly.select(
        F.date_add("week", 7).alias("week"), "zone_id", F.col("messages").alias("prev_messages")
    )
    return (
        weekly.join(prev, ["week", "zone_id"], "left")
        .select(
            "week",
            "zone_id",
            "messages",
            F.coalesce("prev_messages", F.lit(0)).cast("bigint").alias("prev_messages"),
        )
        .withColumn("change", F.col("messages") - F.col("prev_messages"))
    )


def zone_local_hour_activity(local_times: DataFrame) -> DataFrame:
    """Messages and distinct writers per town and local hour of day."""
    return local_times.groupBy("city", F.hour("local_time").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("user_id").alias("users")
    )


def zone_active_users_approx(nearest: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct writers per town and month."""
    return (
        nearest.where(
            (F.col("event_type") == "message") & F.col("user_id").isNotNull() & F.col("city").isNotNull()
        )
        .groupBy(month_start("date").alias("month"), F.col("city").alias("zone_id"))
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate"))
    )


def zone_distance_quantiles(nearest: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Exact message count and approximate median / 90th percentile distance per town."""
    q = F.percentile_approx("distance_km", [0.5, 0.9], accuracy)
    return (
        nearest.where((F.col("event_type") == "message") & F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
        .select("city", "messages", F.col("_q")[0].alias("median_km"), F.col("_q")[1].alias("p90_km"))
    )


def hotspot_points(geocoded: DataFrame, k: int = 10) -> DataFrame:
    """Per town, the ``k`` exact spots with the most distinct writers.

    Spark applies the rank limit per partition before the window's shuffle,
    so only ``k`` candidates per town and partition move.
    """
    spots = geocoded.groupBy("city", "lat", "lon").agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("messages")
    )
    w = Window.partitionBy("city").orderBy(F.desc("users"), F.desc("messages"), "lat", "lon")
    return (
        spots.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("city", F.col("rank").cast("int"), "lat", "lon", "users", "messages")
    )


def group_chat_activity(nearest: DataFrame) -> DataFrame:
    """Per group chat: messages, writers, active period and the town most written from."""
    msgs = nearest.where((F.col("event_type") == "message") & F.col("group_id").isNotNull())
    totals = msgs.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("user_id").alias("senders"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    main = (
        msgs.where(F.col("city").isNotNull())
        .groupBy("group_id", "city")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("group_id")
        .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("city"))).alias("_m"))
        .select("group_id", F.col("_m.city").alias("main_city"))
    )
    return totals.join(main, "group_id", "left").select(
        "group_id", "messages", "senders", "first_ts", "last_ts", "main_city"
    )


def registration_cohort_retention(regs: DataFrame, flat: DataFrame) -> DataFrame:
    """Weekly retention by registration week and town.

    For each cohort (registration week, town) and each week from the
    cohort's week to the data's last week: cohort size and how many of its
    users sent a message delivered in that week.
    """
    msgs = flat.where((F.col("event_type") == "message") & F.col("user_id").isNotNull())
    last_week = msgs.agg(week_start(F.max("date")).alias("last_week"))
    cohorts = regs.select("user_id", week_start("date").alias("cohort_week"), "zone_id")
    sizes = cohorts.groupBy("cohort_week", "zone_id").agg(F.count(F.lit(1)).alias("cohort_users"))
    active_weeks = msgs.select("user_id", week_start("date").alias("week")).distinct()
    active = (
        active_weeks.join(cohorts, "user_id")
        .where(F.col("week") >= F.col("cohort_week"))
        .select(
            "cohort_week",
            "zone_id",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after"),
        )
        .groupBy("cohort_week", "zone_id", "weeks_after")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    # last_week is one row, so broadcasting it is bounded by construction.
    grid = sizes.crossJoin(F.broadcast(last_week)).select(
        "cohort_week",
        "zone_id",
        "cohort_users",
        F.explode(
            F.sequence(F.lit(0), (F.datediff("last_week", "cohort_week") / 7).cast("int"))
        ).alias("weeks_after"),
    )
    a = active.select(
        F.col("cohort_week").alias("_cw"), F.col("zone_id").alias("_z"), F.col("weeks_after").alias("_wa"), "active_users"
    )
    # The town may be NULL (unlocated first message); it still forms its own cohort.
    cond = (
        (F.col("cohort_week") == F.col("_cw"))
        & F.col("zone_id").eqNullSafe(F.col("_z"))
        & (F.col("weeks_after") == F.col("_wa"))
    )
    return grid.join(a, cond, "left").select(
        "cohort_week",
        "zone_id",
        F.col("weeks_after").cast("int"),
        F.col("cohort_users").cast("bigint"),
        F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
    )
