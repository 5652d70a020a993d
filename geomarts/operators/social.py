"""The social graph: contacts, co-subscribers, nearby users and recommendations.

Two joins here explode quadratically within one key: members of one channel,
and users standing in one grid cell (a busy venue).  Their output is wanted in
full, so the work is spread instead of capped: ``blocked_join`` splits every
crowded key into hash blocks and joins block against block, so no task sees more than
``block_rows`` squared candidate pairs of a key however large the channel or crowd.
Pairs that share several keys are counted where two blocks meet (``co_subscriber_pairs``).
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.calendar import utc_stamp, week_start
from geomarts.functions.geo import chord_for_km, haversine_km, local_time, unit_xyz
from geomarts.operators.components import component_labels
from geomarts.session import settled

BLOCK_ROWS = 1024
PAIRS_PER_TASK = 4_000_000
TOLD_ACCOUNTS = 256
# Positions that are broadcast at once: about 200 MB.
TOLD_USERS = 4_000_000
CUBE = ["_cx", "_cy", "_cz"]


def blocked_join(
    left: DataFrame, right: DataFrame, keys: list[str], block_rows: int = BLOCK_ROWS, symmetric: bool = False
) -> DataFrame:
    """Inner equi-join on ``keys`` whose work per key and task is bounded.

    A key with more than ``block_rows`` rows on a side is hashed into blocks, and each block meets each block of the other
    side in one task.  Only rows of such keys are dealt out by key and block before they are copied, so no task copies
    a whole crowd; all others are shuffled once.  The number of tasks follows the number of candidate pairs.  With
    ``symmetric`` both sides are the same rows, and each unordered pair of different first columns comes once, in either
    order.  Column names of the two sides must differ except for ``keys``.
    """
    first, second = left.columns[0], right.columns[0]
    # Keys are counted by hash: a collision can only make a key look larger than it is.
    key = F.xxhash64(*keys).alias("_key")
    nl = left.groupBy(key).agg(F.count(F.lit(1)).alias("_nl"))
    nr = right.groupBy(key).agg(F.count(F.lit(1)).alias("_nr"))
    sizes = settled(nl.join(nr, "_key"), "sizes")
    large = (F.col("_nl") > block_rows) | (F.col("_nr") > block_rows)
    pairs, crowds = sizes.agg(F.sum(F.col("_nl").cast("double") * F.col("_nr")), F.count_if(large)).first()
    least = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(least, math.ceil((pairs or 0) / PAIRS_PER_TASK))
    columns = [*left.columns, *[c for c in right.columns if c not in keys]]
    if not crowds:
        joined = left.repartition(tasks, *keys).join(right.repartition(tasks, *keys), keys)
        return (joined.where(F.col(first) < F.col(second)) if symmetric else joined).select(*columns)
    # Written on its own, so that its size is known and it is sent to the tasks instead of shuffling both sides.
    blocks = [F.ceil(F.col(n) / block_rows).alias(b) for n, b in (("_nl", "_bl"), ("_nr", "_br"))]
    crowded = settled(sizes.where(large).select("_key", *blocks), "crowded")

    def dealt(side: DataFrame, own: str, count: str, others: str, partners: str) -> DataFrame:
        by = side.columns[:1] if symmetric else [c for c in side.columns if c not in keys]
        keyed = side.withColumn("_key", F.xxhash64(*keys))
        alone = keyed.join(crowded, "_key", "left_anti").select(
            *side.columns, F.lit(0).cast("long").alias(own), F.lit(0).cast("long").alias(partners)
        )
        crowd = keyed.join(crowded, "_key").select(
            *side.columns, F.pmod(F.xxhash64(*by), F.col(count)).alias(own), F.col(others).alias("_n")
        )
        low = F.col("_i") if symmetric and own == "_i" else F.lit(0).cast("long")
        high = F.col("_j") if symmetric and own == "_j" else F.col("_n") - 1
        crowd = crowd.repartition(tasks, *keys, own).withColumn(partners, F.explode(F.sequence(low, high))).drop("_n")
        return alone.unionByName(crowd).repartition(tasks, *keys, "_i", "_j")

    joined = dealt(left, "_i", "_bl", "_br", "_j").join(dealt(right, "_j", "_br", "_bl", "_i"), [*keys, "_i", "_j"])
    if symmetric:
        joined = joined.where((F.col("_i") != F.col("_j")) | (F.col(first) < F.col(second)))
    return joined.select(*columns)


def messages_between(flat: DataFrame) -> DataFrame:
    """The unordered pair of users of each message, (user_left, user_right)."""
    m = flat.where(
        (F.col("event_type") == "message")
        & F.col("user_id").isNotNull()
        & F.col("peer_id").isNotNull()
        & (F.col("user_id") != F.col("peer_id"))
    )
    return m.select(
        F.least("user_id", "peer_id").alias("user_left"),
        F.greatest("user_id", "peer_id").alias("user_right"),
    )


def contact_pairs(flat: DataFrame) -> DataFrame:
    """Distinct unordered pairs of users who exchanged a message either way."""
    return messages_between(flat).distinct()


def co_subscriber_pairs(members: DataFrame, block_rows: int = BLOCK_ROWS, contacts: DataFrame | None = None) -> DataFrame:
    """Pairs of users sharing at least one channel, with the number shared.

    ``members`` holds distinct (user_id, channel_id).  A channel of n members yields n(n-1)/2 pairs, far more than there are
    members, so pairs are counted where they arise and never shuffled: users are hashed into blocks, and all channels of two
    blocks meet in one task.  There are as many blocks as let about ``block_rows`` squared pairs arise where two
    meet, so few small channels cost few copies of their members.  Pairs in ``contacts`` (user_left, user_right) are left out.
    """
    members = members.where(F.col("user_id").isNotNull() & F.col("channel_id").isNotNull())
    sizes = members.groupBy("channel_id").agg(F.count(F.lit(1)).cast("double").alias("n"))
    met = sizes.agg(F.sum(F.col("n") * F.col("n"))).first()[0] or 0
    blocks = max(1, math.ceil(math.sqrt(met) / block_rows))
    least = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def block(user: str) -> Column:
        return F.pmod(F.xxhash64(user), F.lit(blocks))

    users = members.withColumn("_i", block("user_id")).repartition(least, "_i", "user_id")
    users = users.groupBy("_i", "user_id").agg(F.collect_list("channel_id").alias("channels"))
    meeting = users.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        F.least("_i", "_k").alias("_i"),
        F.greatest("_i", "_k").alias("_j"),
        F.when(F.col("_i") <= F.col("_k"), F.col("user_id")).alias("a"),
        F.when(F.col("_i") >= F.col("_k"), F.col("user_id")).alias("b"),
        "channels",
        F.lit(False).alias("wrote"),
    )
    if contacts is not None:
        ends = [block("user_left"), block("user_right")]
        told = contacts.select(
            F.least(*ends).alias("_i"),
            F.greatest(*ends).alias("_j"),
            F.col("user_left").alias("a"),
            F.col("user_right").alias("b"),
            F.lit(True).alias("wrote"),
        )
        meeting = meeting.unionByName(told, allowMissingColumns=True)
    meeting = meeting.repartition(max(least, math.ceil(met / 2 / PAIRS_PER_TASK)), "_i", "_j")

    # Two users who wrote to each other are a group of their own, next to the channels.
    one = [F.when(F.col("wrote"), F.col(c)).alias(f"_{c}") for c in ("a", "b")]
    groups = meeting.select("_i", "_j", "a", "b", "wrote", *one, F.explode_outer("channels").alias("channel_id"))
    groups = groups.groupBy("_i", "_j", "channel_id", "wrote", "_a", "_b").agg(F.collect_list("a").alias("a"), F.collect_list("b").alias("b"))
    pairs = groups.select("_i", "_j", "wrote", "b", F.explode("a").alias("user_left"))
    pairs = pairs.select("_i", "_j", "wrote", "user_left", F.explode("b").alias("user_right"))
    pairs = pairs.where((F.col("_i") != F.col("_j")) | (F.col("user_left") < F.col("user_right")))
    shared = pairs.groupBy("_i", "_j", *_ordered_pair()).agg(F.count(F.lit(1)).alias("shared_channels"), F.max("wrote").alias("wrote"))
    return shared.where(~F.col("wrote")).select("user_left", "user_right", "shared_channels")


def _ordered_pair() -> tuple[Column, Column]:
    return (
        F.least("user_left", "user_right").alias("user_left"),
        F.greatest("user_left", "user_right").alias("user_right"),
    )


def uncontacted_pairs(subscribers: DataFrame, contacts: DataFrame) -> DataFrame:
    """Co-subscriber pairs that never exchanged a message.

    ``subscribers`` are members of channels, as for ``co_subscriber_pairs``, or pairs made by it.  From members, contacts are
    left out where the pairs arise; pairs that exist already are shuffled to meet the contacts.
    """
    if "channel_id" in subscribers.columns:
        return co_subscriber_pairs(subscribers, contacts=contacts)
    return subscribers.join(contacts, ["user_left", "user_right"], "left_anti")


def reach_of(radius_km: float) -> float:
    """The chord of a distance on the unit sphere, with room for rounding."""
    reach = chord_for_km(radius_km) * (1.0 + 1e-9)
    if not math.isfinite(reach) or reach <= 0:
        raise ValueError("radius_km must be positive")
    return reach


def grid(side: float, names: list[str]) -> list[Column]:
    """The cube of ``side`` (on the unit sphere) that a row's position lies in."""
    return [F.floor(v / side).alias(name) for v, name in zip(unit_xyz("lat", "lon"), names, strict=True)]


def copied(rows: DataFrame, reach: float) -> DataFrame:
    """Each row in every cube of side ``4 * reach`` that lies within ``reach`` of it: two to four copies on average."""
    for name, v in zip(CUBE, unit_xyz("lat", "lon"), strict=True):
        rows = rows.withColumn(name, F.explode(F.sequence(F.floor((v - reach) / (4 * reach)), F.floor((v + reach) / (4 * reach)))))
    return rows


def nearby_pairs(
    points: DataFrame,
    radius_km: float = 1.0,
    same_zone: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Unordered pairs of users at most ``radius_km`` apart (great circle).

    ``points`` has user_id, lat, lon, city (one row per user).  Points are
    mapped to the unit sphere and meet by cube: one side is copied to the few
    cubes within the chord of the radius, the other stays in its own, and the exact distance decides.
    A chord is never longer than its arc, so no pair is lost.  With ``same_zone`` only users in the same town meet.
    Output: user_left < user_right, city_left, city_right, distance_km.
    """
    reach = reach_of(radius_km)
    shared = ["city"] * same_zone
    pts = points.select("user_id", "lat", "lon", "city")

    def named(rows: DataFrame, which: str) -> DataFrame:
        own = [c for c in ("user_id", "lat", "lon", "city") if c not in shared]
        return rows.select(*[F.col(c).alias(f"{c.removesuffix('_id')}_{which}") for c in own], *shared, *CUBE)

    left, right = named(copied(pts, reach), "left"), named(pts.select("*", *grid(4 * reach, CUBE)), "right")
    met = blocked_join(left, right, [*CUBE, *shared], block_rows).where(F.col("user_left") < F.col("user_right"))
    near = met.withColumn("distance_km", haversine_km("lat_left", "lon_left", "lat_right", "lon_right"))
    towns = [F.col("city" if same_zone else c).alias(c) for c in ("city_left", "city_right")]
    return near.where(F.col("distance_km") <= F.lit(radius_km)).select("user_left", "user_right", *towns, "distance_km")


def nearby_co_subscribers(
    users: DataFrame, radius_km: float = 1.0, same_zone: bool = True, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Pairs of ``nearby_pairs`` who share a channel: the left user's columns, user_right and distance_km.

    ``users`` has user_id, lat, lon, city and ``channels``, and is read more than once.  Users meet by place and channel, so
    neither a crowd nor a large channel is paired up on its own.  All channels of a place meet in one task, where pairs
    with several common ones are merged, so pairs are never shuffled.  A crowded place is split into blocks
    of users, as many as let about ``block_rows`` squared pairs arise where two meet.
    """
    reach = reach_of(radius_km)
    if same_zone:
        users = users.where(F.col("city").isNotNull())
    place = [*CUBE, *["city"] * same_zone]
    own = [f"{c}_own" for c in CUBE]
    at_home = F.array(*CUBE) == F.array(*own)
    copies = copied(users.select("*", *grid(4 * reach, own)), reach).withColumn("_home", at_home).drop(*own)
    # Places are counted by hash: a collision can only make a place look larger than it is.
    copies = copies.withColumn("_key", F.xxhash64(*place))
    met = copies.select("_key", "_home", F.explode("channels").alias("channel_id")).groupBy("_key", "channel_id")
    met = met.agg(F.count(F.lit(1)).cast("double").alias("l"), F.count_if("_home").cast("double").alias("r"))
    blocks = [F.ceil(F.sqrt(F.sum(F.col(n) * F.col(n))) / block_rows).alias(b) for n, b in (("l", "_bl"), ("r", "_br"))]
    sizes = settled(met.groupBy("_key").agg(*blocks, F.sum(F.col("l") * F.col("r")).alias("pairs")), "sizes")
    least = int(users.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(least, math.ceil((sizes.agg(F.sum("pairs")).first()[0] or 0) / PAIRS_PER_TASK))

    # A crowded place has about block_rows squared pairs at least, so there are few.
    crowded = F.broadcast(sizes.where("_bl > 1 OR _br > 1").select("_key", "_bl", "_br"))
    dealt = copies.join(crowded, "_key", "left").fillna(1, ["_bl", "_br"]).where("_br > 0")
    dealt = dealt.withColumn("_l", F.expr("pmod(xxhash64(user_id), _bl)")).withColumn("_r", F.expr("pmod(xxhash64(user_id), _br)"))
    as_left = F.expr("transform(sequence(0, _br - 1), j -> struct(_l AS _i, j AS _j))")
    as_right = F.expr("transform(sequence(0, _bl - 1), i -> struct(i AS _i, _r AS _j))")
    block = F.explode(F.when(F.col("_home"), F.array_union(as_left, as_right)).otherwise(as_left))
    dealt = dealt.withColumn("_block", block).select("*", "_block.*")

    user = F.struct(*[c for c in users.columns if c != "channels"])
    where = [*place, "_i", "_j"]
    meeting = dealt.select(
        *where,
        F.when(F.col("_i") == F.col("_l"), user).alias("a"),
        F.when(F.col("_home") & (F.col("_j") == F.col("_r")), F.struct("user_id", "lat", "lon")).alias("b"),
        "channels",
    ).repartition(tasks, *where)
    groups = meeting.select(*where, "a", "b", F.explode("channels").alias("channel_id")).groupBy(*where, "channel_id")
    groups = groups.agg(F.collect_list("a").alias("a"), F.collect_list("b").alias("b"))
    pairs = groups.select(*where, "b", F.explode("a").alias("a")).select(*where, "a", F.explode("b").alias("b"))
    pairs = pairs.where("a.user_id < b.user_id").withColumn("distance_km", haversine_km("a.lat", "a.lon", "b.lat", "b.lon"))
    pairs = pairs.where(F.col("distance_km") <= F.lit(radius_km)).select(*where, "a", F.col("b.user_id").alias("user_right"), "distance_km")
    return pairs.distinct().select("a.*", "user_right", "distance_km").withColumnRenamed("user_id", "user_left")


def nearby_contacts(contacts: DataFrame, users: DataFrame, radius_km: float) -> DataFrame:
    """The distinct contacts that may lie within ``radius_km`` of each other; most lie much farther apart.

    Up to ``TOLD_USERS`` positions are sent to each task, so that contacts need not be shuffled to find out.
    """
    spots = users.select("user_id", "lat", "lon")
    if spots.count() <= TOLD_USERS:
        spots = F.broadcast(spots)
    for side in ("left", "right"):
        contacts = contacts.join(spots.toDF(f"user_{side}", f"lat_{side}", f"lon_{side}"), f"user_{side}")
    near = haversine_km("lat_left", "lon_left", "lat_right", "lon_right") <= F.lit(radius_km * 1.001)
    return contacts.where(near).select("user_left", "user_right").distinct()


def friend_recommendations(
    last_loc: DataFrame,
    contacts: DataFrame,
    members: DataFrame,
    processed_at,
    radius_km: float = 1.0,
    same_zone: bool = True,
    block_rows: int = BLOCK_ROWS,
    with_distance: bool = False,
) -> DataFrame:
    """Pairs last seen within ``radius_km`` who share a channel and never wrote
    to each other.

    There can be far more pairs than users, so they are made complete where they arise, and only contacts who are near each
    other are sent there to be left out.  ``contacts`` may repeat.  ``zone_id`` is
    the left user's town; ``local_time`` is the left user's last event time
    in that town's zone.  ``last_loc`` must carry ``timezone``.
    """
    channels = members.groupBy("user_id").agg(F.collect_set("channel_id").alias("channels"))
    placed = last_loc.select("user_id", "lat", "lon", "city", local_time("event_ts", "timezone").alias("local_time"))
    users = settled(placed.join(channels, "user_id"), "subscribers")
    # Written on its own, so that its size is known and a small one is sent to the pairs.
    known = settled(nearby_contacts(contacts, users, radius_km), "nearby-contacts")
    near = nearby_co_subscribers(users, radius_km, same_zone, block_rows)
    out = near.join(known, ["user_left", "user_right"], "left_anti").select(
        "user_left",
        "user_right",
        utc_stamp(processed_at).alias("processed_dttm"),
        F.col("city").alias("zone_id"),
        "local_time",
        "distance_km",
    )
    return out if with_distance else out.drop("distance_km")


def nearest_friend_suggestions(recs_with_distance: DataFrame, k: int = 3) -> DataFrame:
    """For each user in a recommended pair, the ``k`` closest partners."""
    both = recs_with_distance.select(
        F.col("user_left").alias("user_id"), F.col("user_right").alias("partner_id"), "distance_km"
    ).unionByName(
        recs_with_distance.select(
            F.col("user_right").alias("user_id"), F.col("user_left").alias("partner_id"), "distance_km"
        )
    )
    w = Window.partitionBy("user_id").orderBy("distance_km", "partner_id")
    return (
        both.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("user_id", F.col("rank").cast("int"), "partner_id", "distance_km")
    )


def contact_degree(contacts: DataFrame) -> DataFrame:
    """Distinct contacts per user (pairs are already distinct)."""
    ends = contacts.select(F.col("user_left").alias("user_id")).union(
        contacts.select(F.col("user_right").alias("user_id"))
    )
    return ends.groupBy("user_id").agg(F.count(F.lit(1)).alias("contacts"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Circles of an undirected contact graph given as (user_left, user_right).

    Output: user_id, component_id (the smallest user id of the circle),
    component_size.
    """
    labels = settled(component_labels(edges.select("user_left", "user_right")), "labels")
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select(
        F.col("id").alias("user_id"), "component_id", "component_size"
    )


def channel_audience(flat: DataFrame) -> DataFrame:
    """Per channel: distinct subscribers, subscription rows and active period."""
    return (
        flat.where((F.col("event_type") == "subscription") & F.col("channel_id").isNotNull())
        .groupBy("channel_id")
        .agg(
            F.count_distinct("user_id").alias("subscribers"),
            F.count(F.lit(1)).alias("subscription_rows"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )


def channel_zone_reach(members: DataFrame, user_mart: DataFrame) -> DataFrame:
    """Per channel and current town of its subscribers: distinct subscribers."""
    return (
        members.join(user_mart.select("user_id", "act_city"), "user_id")
        .groupBy("channel_id", F.col("act_city").alias("zone_id"))
        .agg(F.count(F.lit(1)).alias("subscribers"))
    )


def channel_growth_weekly(flat: DataFrame) -> DataFrame:
    """New distinct subscribers per channel and week, and the audience by the end of the week."""
    joined = (
        flat.where("event_type = 'subscription' AND user_id IS NOT NULL AND channel_id IS NOT NULL")
        .groupBy("channel_id", "user_id")
        .agg(F.min("date").alias("date"))
    )
    weekly = joined.groupBy("channel_id", week_start("date").alias("week")).agg(F.count(F.lit(1)).alias("new_subscribers"))
    # One row per week and channel: the running sum is a small window.
    w = Window.partitionBy("channel_id").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    return weekly.withColumn("audience", F.sum("new_subscribers").over(w))


def channel_churn(flat: DataFrame, since: dt.date) -> DataFrame:
    """Per channel the followers without any event from ``since`` on, their last day, and both groups' sizes.

    Everyone who ever subscribed to a channel follows it.  The day of an event is that of event_ts, or the delivery day
    without one.  Channels without silent followers have no rows.
    """
    known = flat.where(F.col("user_id").isNotNull())
    last = known.groupBy("user_id").agg(F.max(F.coalesce(F.to_date("event_ts"), "date")).alias("last_day"))
    followers = known.where("event_type = 'subscription' AND channel_id IS NOT NULL").select("channel_id", "user_id").distinct()
    followers = followers.join(last, "user_id")
    silent = F.col("last_day") < F.lit(since)
    sizes = followers.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("followers"), F.count_if(silent).alias("silent_followers")
    )
    return followers.where(silent).join(sizes, "channel_id").select(
        "channel_id", "user_id", "last_day", "followers", "silent_followers"
    )


def channel_recommendations(contacts: DataFrame, members: DataFrame, k: int = 5, told: int = TOLD_ACCOUNTS) -> DataFrame:
    """For each user the ``k`` channels that most of their contacts follow and they do not.

    Every contact brings the list of their channels to the user, and channels are counted where the lists arrive, so the many
    pairs of user and channel are never shuffled.  The ``told`` accounts that would send most (in contact with everyone and
    following very many channels) send their list to each task once.  Users are their own contacts, to
    leave out what they follow.  The number of tasks follows the number of pairs.
    """
    ends = contacts.selectExpr(
        "inline(array(struct(user_left AS user_id, user_right AS contact), struct(user_right AS user_id, user_left AS contact)))"
    )
    lists = members.groupBy(F.col("user_id").alias("contact")).agg(F.collect_set("channel_id").alias("channels"))
    heard = ends.groupBy("contact").agg(F.count(F.lit(1)).alias("heard_by"))
    lists = settled(lists.join(heard, "contact", "left").withColumn("pairs", F.size("channels") * (1 + F.coalesce("heard_by", F.lit(0)))), "lists")
    most = F.broadcast(settled(lists.orderBy(F.desc("pairs"), "contact").limit(told).select("contact", F.col("channels").alias("long")), "most"))
    pairs = lists.agg(F.sum("pairs")).first()[0] or 0
    least = int(contacts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    carried = lists.join(most.select("contact"), "contact", "left_anti").select("contact", "channels")

    links = ends.unionByName(lists.select(F.col("contact").alias("user_id"), "contact")).join(carried, "contact", "left")
    links = links.repartition(max(least, math.ceil(pairs / PAIRS_PER_TASK)), "user_id").join(most, "contact", "left")
    follows = links.select("user_id", "contact", F.explode(F.coalesce("channels", "long")).alias("channel_id"))
    own = F.col("user_id") == F.col("contact")
    counted = follows.groupBy("user_id", "channel_id").agg(F.count(F.lit(1)).alias("contacts"), F.max(own).alias("own"))
    w = Window.partitionBy("user_id").orderBy(F.desc("contacts"), "channel_id")
    ranked = counted.where("NOT own").withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("user_id", "rank", "channel_id", "contacts")
