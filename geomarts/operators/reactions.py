"""Reactions and subscriptions placed in towns, and per-message reaction stats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.schemas import EVENT_ORDER


def message_reactions(flat: DataFrame) -> DataFrame:
    """Per reacted message: reactions, reactors, most common type, and whether
    the message itself is known.  ``flat`` must carry ``reaction_type``."""
    rx = flat.where((F.col("event_type") == "reaction") & F.col("message_id").isNotNull())
    totals = rx.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("reactions"), F.count_distinct("user_id").alias("reactors")
    )
    top = (
        rx.where(F.col("reaction_type").isNotNull())
        .groupBy("message_id", "reaction_type")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("message_id")
        .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("reaction_type"))).alias("_t"))
        .select("message_id", F.col("_t.reaction_type").alias("top_type"))
    )
    known = (
        flat.where((F.col("event_type") == "message") & F.col("message_id").isNotNull())
        .select("message_id")
        .distinct()
        .withColumn("known", F.lit(True))
    )
    return (
        totals.join(top, "message_id", "left")
        .join(known, "message_id", "left")
        .select(
            "message_id",
            "reactions",
            "reactors",
            "top_type",
            F.coalesce("known", F.lit(False)).alias("known"),
        )
    )


def message_towns(geocoded: DataFrame) -> DataFrame:
    """The town of each message id's earliest geocoded row in event order."""
    return (
        geocoded.where(F.col("message_id").isNotNull())
        .groupBy("message_id")
        .agg(F.min(F.struct(*EVENT_ORDER, "city")).alias("_m"))
        .select("message_id", F.col("_m.city").alias("zone_id"))
    )


def message_reaction_zones(flat: DataFrame, geocoded: DataFrame) -> DataFrame:
    """Reactions counted in the town of the message they react to.

    Unknown, deleted or unlocated messages give a NULL town.  ``flat`` must
    carry ``reaction_type``.
    """
    rx = flat.where(F.col("event_type") == "reaction").select("message_id", "user_id", "reaction_type")
    return (
        rx.join(message_towns(geocoded), "message_id", "left")
        .groupBy("zone_id", "reaction_type")
        .agg(F.count(F.lit(1)).alias("reactions"), F.count_distinct("user_id").alias("reactors"))
    )


def zone_attribution_asof(flat: DataFrame, geocoded: DataFrame, bucket: str = "hour") -> DataFrame:
    """Each timed reaction or subscription placed in the town its author last
    wrote a located message from, at or before the event (an as-of join).

    Events and timed geocoded messages of a user are merged in time order
    inside (user, hour) buckets, where a running ``last`` carries the latest
    town forward; the town a bucket starts with comes from the previous
    buckets' last messages, a window over one summary row per active bucket.
    No window ever spans a user's whole history.
    """
    events = flat.where(
        F.col("event_type").isin("reaction", "subscription")
        & F.col("user_id").isNotNull()
        & F.col("event_ts").isNotNull()
    ).select("event_type", "user_id", "event_ts", "date", "message_id", "channel_id")
    msgs = geocoded.where(F.col("event_ts").isNotNull())

    # Kind 0 sorts messages before events at the same instant: "at or before".
    m = msgs.select(
        "user_id",
        F.col("event_ts").alias("_ts"),
        F.lit(0).alias("_kind"),
        F.col("message_id").alias("_mid"),
        F.col("date").alias("_date"),
        "lat",
        "lon",
        F.col("city").alias("_city"),
        *[F.lit(None).cast(t).alias(c) for c, t in [
            ("event_type", "string"), ("event_ts", "timestamp_ntz"), ("date", "date"),
            ("message_id", "bigint"), ("channel_id", "bigint")]],
    )
    e = events.select(
        "user_id",
        F.col("event_ts").alias("_ts"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("bigint").alias("_mid"),
        F.lit(None).cast("date").alias("_date"),
        F.lit(None).cast("double").alias("lat"),
        F.lit(None).cast("double").alias("lon"),
        F.lit(None).cast("string").alias("_city"),
        "event_type",
        "event_ts",
        "date",
        "message_id",
        "channel_id",
    )
    merged = m.unionByName(e).withColumn("_b", F.date_trunc(bucket, "_ts"))
    order = [F.asc_nulls_first(c) for c in ("_ts", "_kind", "_mid", "_date", "lat", "lon")]
    w = Window.partitionBy("user_id", "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = merged.withColumn("_here", F.last("_city", ignorenulls=True).over(w))

    # Town at the end of each bucket, carried to later buckets.
    ends = (
        m.withColumn("_b", F.date_trunc(bucket, "_ts"))
        .groupBy("user_id", "_b")
        .agg(F.max(F.struct("_ts", "_mid", "_date", "lat", "lon", "_city")).alias("_end"))
    )
    wb = Window.partitionBy("user_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    ev_rows = within.where(F.col("_kind") == 1)
    # Buckets with events but no messages still need the town carried in.
    ev_buckets = ev_rows.select("user_id", "_b").distinct()
    all_b = ends.select("user_id", "_b", F.col("_end._city").alias("_end_city")).unionByName(
        ev_buckets.withColumn("_end_city", F.lit(None).cast("string"))
    )
    carried = all_b.groupBy("user_id", "_b").agg(F.max("_end_city").alias("_end_city")).select(
        "user_id", "_b", F.last("_end_city", ignorenulls=True).over(wb).alias("_before")
    )
    return ev_rows.join(carried, ["user_id", "_b"], "left").select(
        "event_type",
        "user_id",
        "event_ts",
        "date",
        "message_id",
        "channel_id",
        F.coalesce("_here", "_before").alias("zone_id"),
    )


def reaction_latency(flat: DataFrame, geocoded: DataFrame) -> DataFrame:
    """Per town the exact median time between a message and the reactions to it.

    The median is found in two steps, so no task orders a whole town: latencies are counted by the minute, and only
    the minutes that hold the middle ranks are ordered.
    """
    order = F.struct(*EVENT_ORDER, "user_id", "event_ts", "city")
    sent = (
        geocoded.where("message_id IS NOT NULL AND event_ts IS NOT NULL")
        .groupBy("message_id")
        .agg(F.min(order).alias("m"))
        .select("message_id", F.col("m.event_ts").alias("sent"), F.col("m.city").alias("zone_id"))
    )
    reactions = flat.where("event_type = 'reaction' AND message_id IS NOT NULL AND event_ts IS NOT NULL")
    late = reactions.select("message_id", "event_ts").join(sent, "message_id")
    late = late.select("zone_id", F.expr("timestampdiff(MICROSECOND, sent, event_ts)").alias("micros"))
    late = late.withColumn("minute", F.floor(F.col("micros") / 60_000_000))

    counts = late.groupBy("zone_id", "minute").agg(F.count(F.lit(1)).alias("n"))
    up_to = Window.partitionBy("zone_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.select(
        "zone_id",
        "minute",
        (F.sum("n").over(up_to) - F.col("n")).alias("before"),
        F.col("n"),
        F.sum("n").over(Window.partitionBy("zone_id")).alias("reactions"),
    )
    low, high = F.expr("(reactions + 1) DIV 2"), F.expr("reactions DIV 2 + 1")
    middle = ranked.where((F.col("before") < high) & (F.col("before") + F.col("n") >= low))
    place = F.row_number().over(Window.partitionBy("zone_id", "minute").orderBy("micros")) + F.col("before")
    near = late.join(middle.drop("n"), ["zone_id", "minute"]).withColumn("place", place)
    chosen = near.where((F.col("place") == low) | (F.col("place") == high))
    return chosen.groupBy("zone_id").agg(
        F.max("reactions").alias("reactions"), (F.avg("micros") / 1e6).alias("median_seconds")
    )
