"""Where users are, live and travel: presence, streaks, home, current town, routes.

Per-user facts that need event order are computed without a window over a
user's whole history, because one account may hold a large share of all rows.
Rows are first split into time buckets of ``effective_ts`` (an hour by
default); event order never crosses a bucket boundary out of order, so work
inside a bucket is a small window, and only bucket summaries (bounded by the
number of hours in the data, not by row count) meet per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.geo import haversine_km
from geomarts.schemas import EVENT_ORDER, GEOCODED_COLUMNS

BUCKET = "hour"


def _order_struct(*extra: str):
    return F.struct(*EVENT_ORDER, *extra)


def presence_days(geocoded: DataFrame) -> DataFrame:
    """Distinct (user, delivery day, town) on which the user wrote from the town."""
    return geocoded.select("user_id", "date", "city").distinct()


def presence_streaks(days: DataFrame) -> DataFrame:
    """Maximal runs of consecutive days per user and town (gaps and islands).

    Days minus their rank within (user, town) is constant along a run.  The
    window holds at most one row per calendar day, so it stays small.
    """
    w = Window.partitionBy("user_id", "city").orderBy("date")
    return (
        days.withColumn("_island", F.date_sub("date", F.row_number().over(w)))
        .groupBy("user_id", "city", "_island")
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("days"))
        .select("user_id", "city", "first_date", "last_date", F.col("days").cast("int").alias("days"))
    )


def home_city(streaks: DataFrame, min_days: int = 27) -> DataFrame:
    """Town of the qualifying streak that ended last; ties go to the smaller name."""
    pick = F.min(
        F.struct(
            F.datediff(F.lit("1970-01-01").cast("date"), "last_date").alias("neg_end"),
            F.col("city"),
            F.col("days"),
            F.col("last_date"),
        )
    )
    return (
        streaks.where(F.col("days") >= min_days)
        .groupBy("user_id")
        .agg(pick.alias("_h"))
        .select(
            "user_id",
            F.col("_h.city").alias("home_city"),
            F.col("_h.days").alias("streak_days"),
            F.col("_h.last_date").alias("streak_last_date"),
        )
    )


def last_location(geocoded: DataFrame) -> DataFrame:
    """Each user's latest geocoded row in event order, as a whole row.

    A max over a struct led by the event-order keys: partial aggregation runs
    before the shuffle, so a hot user costs one row per partition.
    """
    rest = [c for c in GEOCODED_COLUMNS if c not in EVENT_ORDER and c != "user_id"]
    extra = [c for c in ("timezone",) if c in geocoded.columns]
    return (
        geocoded.groupBy("user_id")
        .agg(F.max(_order_struct(*rest, *extra)).alias("_l"))
        .select("user_id", *[F.col(f"_l.{c}").alias(c) for c in GEOCODED_COLUMNS[1:] + extra])
    )


def current_city(geocoded: DataFrame) -> DataFrame:
    """Town of each user's latest geocoded row, with that row's event time."""
    return last_location(geocoded).select(
        "user_id", F.col("city").alias("act_city"), F.col("event_ts").alias("time_utc")
    )


def _bucketed(geocoded: DataFrame, bucket: str) -> DataFrame:
    return geocoded.withColumn("_bucket", F.date_trunc(bucket, "effective_ts"))


def _in_bucket_window(bucket_cols=("user_id", "_bucket")):
    return Window.partitionBy(*bucket_cols).orderBy(*[F.asc_nulls_first(c) for c in EVENT_ORDER])


def towns_in_order(geocoded: DataFrame, bucket: str = BUCKET) -> DataFrame:
    """user_id, ``_bucket`` and ``_towns``: the towns of each user and time bucket in event order, repeats merged."""
    starts = (
        _bucketed(geocoded, bucket)
        .withColumn("_prev", F.lag("city").over(_in_bucket_window()))
        .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("city")))
    )
    ordered = F.sort_array(F.collect_list(_order_struct("city")))
    return starts.groupBy("user_id", "_bucket").agg(F.transform(ordered, lambda r: r["city"]).alias("_towns"))


def joined_routes(buckets: DataFrame, *keys: str) -> DataFrame:
    """``_towns`` of all buckets of a key in time order, with repeats merged where buckets meet."""
    seq = buckets.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("_bucket", "_towns"))).alias("_runs"))
    cities = F.flatten(F.transform("_runs", lambda r: r["_towns"]))
    merged = F.filter("_c", lambda x, i: F.coalesce(x != F.get(F.col("_c"), i - 1), F.lit(True)))
    return seq.select(*keys, cities.alias("_c")).select(*keys, merged.alias("_towns"))


def travel_route(geocoded: DataFrame, bucket: str = BUCKET) -> DataFrame:
    """Towns in event order with consecutive repeats merged, and their count.

    Each bucket's towns are put in order first, so a user's route meets as one small entry per active bucket.
    """
    route = joined_routes(towns_in_order(geocoded, bucket), "user_id")
    return route.select("user_id", F.size("_towns").cast("bigint").alias("travel_count"), F.col("_towns").alias("travel_array"))


def user_travel_distance(geocoded: DataFrame, bucket: str = BUCKET) -> DataFrame:
    """Per user: rows, km between consecutive positions, and town changes.

    Distances and changes inside a bucket come from a bucket-local ``lag``;
    the step from one bucket's last row to the next bucket's first row is
    added from per-bucket summaries.
    """
    w = _in_bucket_window()
    b = _bucketed(geocoded, bucket)
    steps = b.select(
        "user_id",
        "_bucket",
        F.coalesce(
            haversine_km(F.lag("lat").over(w), F.lag("lon").over(w), F.col("lat"), F.col("lon")),
            F.lit(0.0),
        ).alias("_km"),
        F.coalesce((F.lag("city").over(w) != F.col("city")).cast("int"), F.lit(0)).alias("_chg"),
        _order_struct("city").alias("_o"),
    )
    per_bucket = steps.groupBy("user_id", "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_km").alias("_km"),
        F.sum("_chg").alias("_chg"),
        F.min("_o").alias("_first"),
        F.max("_o").alias("_last"),
    )
    wb = Window.partitionBy("user_id").orderBy("_bucket")
    prev_last = F.lag("_last").over(wb)
    joined = per_bucket.select(
        "user_id",
        "_n",
        "_km",
        "_chg",
        F.coalesce(
            haversine_km(prev_last["lat"], prev_last["lon"], F.col("_first.lat"), F.col("_first.lon")),
            F.lit(0.0),
        ).alias("_jkm"),
        F.coalesce((prev_last["city"] != F.col("_first.city")).cast("int"), F.lit(0)).alias("_jchg"),
    )
    return joined.groupBy("user_id").agg(
        F.sum("_n").cast("bigint").alias("messages"),
        (F.sum("_km") + F.sum("_jkm")).alias("travel_km"),
        (F.sum("_chg") + F.sum("_jchg")).cast("bigint").alias("town_changes"),
    )


def city_changes(geocoded: DataFrame, bucket: str = BUCKET) -> DataFrame:
    """Each geocoded row with ``city_change``: 1 on a user's first row in event
    order and on every row whose town differs from the previous row's, else 0.

    Inside a bucket the previous row comes from a bucket-local ``lag``; a
    bucket's first row is compared with the last town of the user's previous
    active bucket, taken from one summary row per bucket.
    """
    w = _in_bucket_window()
    b = _bucketed(geocoded, bucket).withColumn("_prev", F.lag("city").over(w))
    ends = b.groupBy("user_id", "_bucket").agg(F.max(_order_struct("city")).alias("_last"))
    wb = Window.partitionBy("user_id").orderBy("_bucket")
    carried = ends.select("user_id", "_bucket", F.lag("_last.city").over(wb).alias("_carried"))
    prev = F.coalesce(F.col("_prev"), F.col("_carried"))
    return b.join(carried, ["user_id", "_bucket"]).select(
        *GEOCODED_COLUMNS,
        F.when(prev.isNull() | (prev != F.col("city")), F.lit(1)).otherwise(F.lit(0)).alias("city_change"),
    )


def with_previous(geocoded: DataFrame, *more: str, bucket: str = BUCKET) -> DataFrame:
    """Geocoded rows with ``_previous``, the same user's row just before in event order (NULL for the first), and ``_bucket``.

    ``_previous`` holds the event order, event_ts, city and the columns named in ``more``.  Inside a bucket the row comes from a bucket-local ``lag``; a bucket's first row gets the last row of the user's
    previous active bucket, taken from one summary row per bucket.
    """
    row = _order_struct("event_ts", "city", *more)
    b = _bucketed(geocoded, bucket).withColumn("_inner", F.lag(row).over(_in_bucket_window()))
    last = b.groupBy("user_id", "_bucket").agg(F.max(row).alias("_last"))
    carried = last.select(
        "user_id", "_bucket", F.lag("_last").over(Window.partitionBy("user_id").orderBy("_bucket")).alias("_carried")
    )
    joined = b.join(carried, ["user_id", "_bucket"])
    return joined.withColumn("_previous", F.coalesce("_inner", "_carried")).drop("_inner", "_carried")


def town_moves(geocoded: DataFrame) -> DataFrame:
    """Each change of town in event order: user_id, from_city, to_city."""
    return (
        with_previous(geocoded)
        .where(F.col("_previous.city") != F.col("city"))
        .select("user_id", F.col("_previous.city").alias("from_city"), F.col("city").alias("to_city"))
    )


def commuter_pairs(geocoded: DataFrame, days: float = 7) -> DataFrame:
    """Pairs of towns between which users go there and back within ``days``, with the round trips and their users.

    A visit is a run of a user's messages from one town.  A round trip is three visits in a row of which the first and
    the third are in the same town, the third beginning at most ``days`` (to the microsecond, inclusive) after the
    last message of the first.  Only the moves between towns are compared, each with the user's move before it.
    """
    moves = with_previous(geocoded).where(F.col("_previous.city") != F.col("city")).select(
        "user_id",
        *EVENT_ORDER,
        "event_ts",
        "city",
        F.col("_previous.city").alias("from_city"),
        F.col("_previous.effective_ts").alias("left_ts"),
    )
    away = F.expr("timestampdiff(MICROSECOND, _previous.left_ts, effective_ts)")
    back = (F.col("_previous.from_city") == F.col("city")) & (away <= days * 86_400_000_000)
    return (
        with_previous(moves, "from_city", "left_ts")
        .where(back)
        .groupBy(F.least("city", "from_city").alias("city_left"), F.greatest("city", "from_city").alias("city_right"))
        .agg(F.count(F.lit(1)).alias("round_trips"), F.count_distinct("user_id").alias("users"))
    )


def impossible_travel(geocoded: DataFrame, max_kmh: float = 1000.0, min_km: float = 50.0) -> DataFrame:
    """Consecutive timed messages of a user that lie farther apart than one can travel in the time between."""
    timed = with_previous(geocoded.where(F.col("event_ts").isNotNull())).where(F.col("_previous").isNotNull())
    km = haversine_km(F.col("_previous.lat"), F.col("_previous.lon"), F.col("lat"), F.col("lon"))
    micros = F.expr("timestampdiff(MICROSECOND, _previous.event_ts, event_ts)")
    return (
        timed.withColumn("distance_km", km)
        .where((F.col("distance_km") > min_km) & (F.col("distance_km") > max_kmh * micros / 3.6e9))
        .select(
            "user_id",
            F.col("_previous.message_id").alias("prev_message_id"),
            "message_id",
            F.col("_previous.event_ts").alias("prev_event_ts"),
            "event_ts",
            F.col("_previous.city").alias("prev_city"),
            "city",
            "distance_km",
        )
    )


def zone_visit_sessions(geocoded: DataFrame, gap_hours: float = 24.0) -> DataFrame:
    """Runs of a user's messages from one town with less than ``gap_hours`` between neighbours.

    Sessions are numbered inside each bucket first; the number of sessions begun in earlier buckets is added
    from one summary row per bucket.
    """
    gap = F.expr("timestampdiff(MICROSECOND, _previous.effective_ts, effective_ts)")
    same = (F.col("_previous.city") == F.col("city")) & (gap < gap_hours * 3.6e9)
    begun = with_previous(geocoded).withColumn("_new", F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1))
    # Of rows that are equal in event order, the one that begins a session comes first.
    order = [*[F.asc_nulls_first(c) for c in EVENT_ORDER], F.desc("_new")]
    so_far = Window.partitionBy("user_id", "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    numbered = begun.withColumn("_inner", F.sum("_new").over(so_far))
    totals = begun.groupBy("user_id", "_bucket").agg(F.sum("_new").alias("_total"))
    before = Window.partitionBy("user_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select("user_id", "_bucket", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_earlier"))
    session = (F.col("_earlier") + F.col("_inner")).cast("int").alias("session_no")
    return (
        numbered.join(earlier, ["user_id", "_bucket"])
        .groupBy("user_id", session)
        .agg(
            F.min("city").alias("city"),
            F.min("effective_ts").alias("start_ts"),
            F.max("effective_ts").alias("end_ts"),
            F.count(F.lit(1)).alias("messages"),
        )
    )


def home_city_history(streaks: DataFrame, min_days: int = 27) -> DataFrame:
    """Every qualifying stay of each user in order of its end, with the home town before it.

    A user's stays are few (each lasts ``min_days``), so they are ordered in one small window.
    """
    w = Window.partitionBy("user_id").orderBy("last_date", F.desc("city"))
    return streaks.where(F.col("days") >= min_days).select(
        "user_id",
        F.row_number().over(w).alias("stay_no"),
        F.col("city").alias("home_city"),
        F.lag("city").over(w).alias("previous_home_city"),
        "first_date",
        "last_date",
        "days",
    )


def town_history(geocoded: DataFrame, min_days: int = 27) -> DataFrame:
    """Current and home town of each user as they were known on any day.

    A day's state comes from events delivered up to that day, so a late event counts from its delivery on.  Output, one row
    per user and longest run of days with the same state: user_id, valid_from, valid_to (NULL for the latest), act_city, home_city.

    Events are reduced to one row per user and day first; the windows hold at most one row per calendar day and town.
    """
    latest = geocoded.groupBy("user_id", "date").agg(F.max(_order_struct("city")).alias("_latest"))
    in_town = Window.partitionBy("user_id", "city").orderBy("date")
    stayed = F.lag("date", min_days - 1).over(in_town) == F.date_sub("date", min_days - 1)
    homes = presence_days(geocoded).withColumn("_stayed", stayed).where("_stayed").groupBy("user_id", "date").agg(F.min("city").alias("_home"))
    by_day = Window.partitionBy("user_id").orderBy("date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    known = latest.join(homes, ["user_id", "date"], "left").select(
        "user_id",
        "date",
        F.max("_latest").over(so_far)["city"].alias("act_city"),
        F.last("_home", ignorenulls=True).over(so_far).alias("home_city"),
    )
    state = F.struct("act_city", "home_city")
    changes = known.withColumn("_same", F.lag(state).over(by_day).eqNullSafe(state)).where("NOT _same")
    return changes.select(
        "user_id",
        F.col("date").alias("valid_from"),
        F.date_sub(F.lead("date").over(by_day), 1).alias("valid_to"),
        "act_city",
        "home_city",
    )
