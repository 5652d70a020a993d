"""Named jobs over one landing folder: each takes (spark, folder) and returns
the job's result as a DataFrame with its published columns.

These are thin compositions of the operators over a ``Lake``; the operators
hold the logic.  The event store and the published marts have a fixed place per
landing folder, which later runs find again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.operators import activity, events, gatherings, influence, mobility, reactions, social, zones
from geomarts.plans import erasure, export, incremental, marts, refresh
from geomarts.plans.lake import Lake
from geomarts.schemas import FLAT_COLUMNS, GEOCODED_COLUMNS
from geomarts.session import checkpoint_root, lasting_dir, work_dir
from geomarts.sources.raw import scan_day
from geomarts.sources.store import EventStore, distinct_days

NEAREST_COLUMNS = FLAT_COLUMNS + ["city", "distance_km"]


def _lake(spark: SparkSession, folder: str, materialize: bool = True) -> Lake:
    return Lake.shared(spark, folder) if materialize else Lake(spark, folder, materialize=False)


def run_stamp(lake: Lake) -> dt.datetime:
    """The logical time of a rebuild over the lake: midnight after the last
    delivered day.  Reruns over the same deliveries get the same stamp."""
    return lake.run_stamp


# --- sources and the event store -------------------------------------------------


# The first day that was ever delivered.
FIRST_DAY = dt.date(2022, 4, 1)


def raw_day_scan(spark: SparkSession, folder: str, day: str | dt.date = FIRST_DAY) -> DataFrame:
    """One delivered day of raw events."""
    return scan_day(spark, _lake(spark, folder).path("raw_events"), day)


def ods_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every delivered day into a lasting event store and read it back; days that it holds in full are kept."""
    lake = _lake(spark, folder)
    store = lake.store("first-deliveries")
    store.load(lake.raw, deliveries=lake.deliveries[0])
    return store.read()


def ods_day_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Load first deliveries, then apply re-sent days as whole-day replacements."""
    lake = _lake(spark, folder)
    store = lake.store("replaced-days")
    first, again, _ = lake.deliveries
    _load_in_order(store, [(lake.raw, first), (lake.resent, again)])
    return store.read()


def _load_in_order(store: EventStore, stages: list[tuple[DataFrame, dict[dt.date, str]]]) -> None:
    """Load deliveries one after the other, each replacing whole days.  Days that hold their last delivery stay as they are."""
    last = {day: name for _, names in stages for day, name in names.items()}
    behind = {day for day, name in last.items() if not store.holds(day, name)}
    for rows, names in stages:
        store.load(rows, deliveries={day: name for day, name in names.items() if day in behind})


def raw_json_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the JSON-lines feed into a store; unreadable lines go to quarantine."""
    lake = _lake(spark, folder)
    root = work_dir(spark, "json")
    lake.quarantine.write.mode("overwrite").partitionBy("date").parquet(f"{root}/quarantine")
    store = EventStore(spark, f"{root}/store")
    store.load(lake.feed)
    return store.read()


def raw_json_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return _lake(spark, folder).quarantine


def ods_type_scan(spark: SparkSession, folder: str, event_type: str = "reaction") -> DataFrame:
    """Store the current events, then read back one event type's partitions."""
    return _current_store(_lake(spark, folder)).read(event_type)


def _current_store(lake: Lake, before: dt.date = dt.date.max, name: str = "events") -> EventStore:
    """A lasting store of the current events, brought up to date for the days before a date.

    Days are loaded as first delivered, then replaced where they were sent again.  Either delivery of a day is loaded together
    with the day's lines of the JSON feed, so a day that was sent once is written once.
    """
    store = lake.store(name)
    first, again, feed = lake.deliveries

    def with_feed(names: dict[dt.date, str], days: Collection[dt.date]) -> dict[dt.date, str]:
        return {d: f"{names.get(d, '')}+{feed[d]}" if d in feed else names[d] for d in days if d < before}

    _load_in_order(
        store,
        [
            (lake.raw.unionByName(lake.feed), with_feed(first, first.keys() | (feed.keys() - again.keys()))),
            (lake.resent.unionByName(lake.feed), with_feed(again, again.keys())),
        ],
    )
    return store


def event_store_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the lasting event store holds every delivered day in full."""
    lake = _lake(spark, folder)
    return events.store_audit(lake.current, _current_store(lake).read())


def resent_day_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each re-delivered day changes against its first delivery."""
    lake = _lake(spark, folder)
    return events.resent_day_changes(lake.raw, lake.resent)


def events_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    return _lake(spark, folder).deduped


def events_flatten(spark: SparkSession, folder: str) -> DataFrame:
    return _lake(spark, folder).flat.select(*FLAT_COLUMNS)


def cities_load(spark: SparkSession, folder: str) -> DataFrame:
    return _lake(spark, folder).zones


def raw_event_validation(spark: SparkSession, folder: str) -> DataFrame:
    lake = _lake(spark, folder)
    return events.validation_report(lake.current, lake.quarantine)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return events.late_arrivals(_lake(spark, folder).flat)


def subscription_sample(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    return events.subscription_sample(_lake(spark, folder).flat, fraction, seed)


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return events.user_activity_summary(_lake(spark, folder).flat)


def dormant_users(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    return events.dormant_users(_lake(spark, folder).flat, days)


# --- geocoding and mobility ------------------------------------------------------


def nearest_zone(spark: SparkSession, folder: str) -> DataFrame:
    return _lake(spark, folder).nearest.select(*NEAREST_COLUMNS)


def geocoded_messages(spark: SparkSession, folder: str) -> DataFrame:
    return _lake(spark, folder).geocoded.select(*GEOCODED_COLUMNS)


def message_local_time(spark: SparkSession, folder: str) -> DataFrame:
    return zones.message_local_time(_lake(spark, folder).geocoded)


def presence_days(spark: SparkSession, folder: str) -> DataFrame:
    return mobility.presence_days(_lake(spark, folder).geocoded)


def presence_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return mobility.presence_streaks(mobility.presence_days(_lake(spark, folder).geocoded))


def home_city(spark: SparkSession, folder: str, min_days: int = 27) -> DataFrame:
    geo = _lake(spark, folder).geocoded
    return mobility.home_city(mobility.presence_streaks(mobility.presence_days(geo)), min_days)


def current_city(spark: SparkSession, folder: str) -> DataFrame:
    return mobility.current_city(_lake(spark, folder).geocoded)


def last_location(spark: SparkSession, folder: str) -> DataFrame:
    return _lake(spark, folder).last_location.select(*GEOCODED_COLUMNS)


def travel_route(spark: SparkSession, folder: str) -> DataFrame:
    return mobility.travel_route(_lake(spark, folder).geocoded)


def city_changes(spark: SparkSession, folder: str) -> DataFrame:
    return mobility.city_changes(_lake(spark, folder).geocoded)


def user_travel_distance(spark: SparkSession, folder: str) -> DataFrame:
    return mobility.user_travel_distance(_lake(spark, folder).geocoded)


# --- marts ----------------------------------------------------------------------


def user_geo_mart(spark: SparkSession, folder: str, min_days: int = 27) -> DataFrame:
    """Rebuild and publish the user mart."""
    lake = _lake(spark, folder)
    return refresh.publish(marts.user_geo_mart(lake.geocoded, min_days), lake.marts_root, "user_geo_mart")


def user_mart_history(spark: SparkSession, folder: str, min_days: int = 27) -> DataFrame:
    """Which current and home town the user mart gave each user on any day, to reproduce old reports and audiences."""
    return mobility.town_history(_lake(spark, folder).geocoded, min_days)


def user_timeline(spark: SparkSession, folder: str) -> DataFrame:
    geo = _lake(spark, folder).geocoded
    return marts.user_timeline(geo, marts.user_geo_mart(geo))


def registrations(spark: SparkSession, folder: str) -> DataFrame:
    return activity.registrations(_lake(spark, folder).nearest)


def activity_feed(spark: SparkSession, folder: str) -> DataFrame:
    near = _lake(spark, folder).nearest
    return activity.activity_feed(near, activity.registrations(near))


def zone_geo_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and publish the zone mart."""
    lake = _lake(spark, folder)
    order = ["month", "week", "zone_id"]
    return refresh.publish(marts.zone_geo_mart(lake.nearest), lake.marts_root, "zone_geo_mart", order)


def mart_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the user mart and read its CSV copy back."""
    mart = user_geo_mart(spark, folder)
    path = f"{_lake(spark, folder).marts_root}/dml/user_geo_mart"
    return export.read_csv_export(spark, path, export.csv_schema(mart))


# --- zone reports ---------------------------------------------------------------


def top_active_zones(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return activity.top_active_zones(marts.zone_geo_mart(_lake(spark, folder).nearest), k)


def top_registration_zones(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return activity.top_registration_zones(marts.zone_geo_mart(_lake(spark, folder).nearest), k)


def zone_monthly_rank(spark: SparkSession, folder: str) -> DataFrame:
    return activity.zone_monthly_rank(marts.zone_geo_mart(_lake(spark, folder).nearest))


def zone_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    return activity.zone_daily_activity(_lake(spark, folder).nearest)


def zone_weekly_growth(spark: SparkSession, folder: str) -> DataFrame:
    return activity.zone_weekly_growth(_lake(spark, folder).nearest)


def zone_local_hour_activity(spark: SparkSession, folder: str) -> DataFrame:
    return activity.zone_local_hour_activity(zones.message_local_time(_lake(spark, folder).geocoded))


def zone_active_users_approx(spark: SparkSession, folder: str) -> DataFrame:
    return activity.zone_active_users_approx(_lake(spark, folder).nearest)


def zone_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return activity.zone_distance_quantiles(_lake(spark, folder).nearest)


def hotspot_points(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return activity.hotspot_points(_lake(spark, folder).geocoded, k)


def gathering_places(spark: SparkSession, folder: str, radius_km: float = 0.1, min_users: int = 10) -> DataFrame:
    """Venues, squares and stations: areas that many different users write from."""
    return gatherings.gathering_places(_lake(spark, folder).geocoded, radius_km, min_users)


def group_chat_activity(spark: SparkSession, folder: str) -> DataFrame:
    return activity.group_chat_activity(_lake(spark, folder).nearest)


def registration_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    lake = _lake(spark, folder)
    return activity.registration_cohort_retention(activity.registrations(lake.nearest), lake.flat)


def message_reactions(spark: SparkSession, folder: str) -> DataFrame:
    return reactions.message_reactions(_lake(spark, folder).flat_with_reaction_type)


def message_reaction_zones(spark: SparkSession, folder: str) -> DataFrame:
    lake = _lake(spark, folder)
    return reactions.message_reaction_zones(lake.flat_with_reaction_type, lake.geocoded)


def zone_attribution_asof(spark: SparkSession, folder: str) -> DataFrame:
    lake = _lake(spark, folder)
    return reactions.zone_attribution_asof(lake.flat, lake.geocoded)


# --- user mart reports ----------------------------------------------------------


def travel_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """How often users arrive in each town, and the share of all travellers who do."""
    moves = mobility.town_moves(_lake(spark, folder).geocoded)
    per_city = moves.groupBy(F.col("to_city").alias("city")).agg(
        F.count(F.lit(1)).alias("arrivals"), F.count_distinct("user_id").alias("travellers")
    )
    movers = moves.agg(F.count_distinct("user_id").alias("_movers"))
    # One-row side: broadcasting it is bounded by construction.
    return per_city.crossJoin(F.broadcast(movers)).select(
        "city",
        "arrivals",
        "travellers",
        (F.col("travellers") / F.col("_movers")).cast("double").alias("share_of_travellers"),
    )


def city_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Moves from town to town, and the users who made them."""
    return mobility.town_moves(_lake(spark, folder).geocoded).groupBy("from_city", "to_city").agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("user_id").alias("users")
    )


def commuter_pairs(spark: SparkSession, folder: str, days: float = 7) -> DataFrame:
    """Pairs of towns between which users go back and forth within some days."""
    return mobility.commuter_pairs(_lake(spark, folder).geocoded, days)


def zone_current_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users per town now: locals, visitors and users without a known home."""
    towns = marts.user_towns(_lake(spark, folder).geocoded)
    h, a = F.col("home_city"), F.col("act_city")
    return towns.groupBy(a.alias("zone_id")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(h == a).alias("locals"),
        F.count_if(h.isNotNull() & (h != a)).alias("visitors"),
        F.count_if(h.isNull()).alias("no_home"),
    )


def users_away_from_home(spark: SparkSession, folder: str) -> DataFrame:
    """Residents per home town, and how many of them are elsewhere now."""
    return (
        marts.user_towns(_lake(spark, folder).geocoded)
        .where(F.col("home_city").isNotNull())
        .groupBy("home_city")
        .agg(
            F.count(F.lit(1)).alias("residents"),
            F.count_if(F.col("act_city") != F.col("home_city")).alias("away"),
        )
        .withColumn("away_share", (F.col("away") / F.col("residents")).cast("double"))
    )


def home_city_history(spark: SparkSession, folder: str, min_days: int = 27) -> DataFrame:
    """Each user's home towns over time, from the archived and the current events."""
    lake = _lake(spark, folder)
    archived = zones.geocode_messages(events.flatten(events.dedupe(lake.archived)), lake.zones)
    days = mobility.presence_days(lake.geocoded.select(*GEOCODED_COLUMNS).unionByName(archived.select(*GEOCODED_COLUMNS)))
    return mobility.home_city_history(mobility.presence_streaks(days), min_days)


def zone_visit_sessions(spark: SparkSession, folder: str, gap_hours: float = 24.0) -> DataFrame:
    """Each user's visits to towns: runs of messages with short gaps."""
    return mobility.zone_visit_sessions(_lake(spark, folder).geocoded, gap_hours)


def impossible_travel(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose positions cannot both be right."""
    return mobility.impossible_travel(_lake(spark, folder).geocoded)


def reaction_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per town the median time from a message to the reactions to it."""
    lake = _lake(spark, folder)
    return reactions.reaction_latency(lake.flat, lake.geocoded)


# --- social ---------------------------------------------------------------------


def contact_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return _lake(spark, folder).contacts


def co_subscriber_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return social.co_subscriber_pairs(_lake(spark, folder).members)


def uncontacted_pairs(spark: SparkSession, folder: str) -> DataFrame:
    lake = _lake(spark, folder)
    return social.uncontacted_pairs(lake.members, lake.contacts)


def nearby_pairs(spark: SparkSession, folder: str, radius_km: float = 1.0) -> DataFrame:
    near = social.nearby_pairs(_lake(spark, folder).last_location, radius_km, same_zone=True)
    return near.select("user_left", "user_right", F.col("city_left").alias("zone_id"), "distance_km")


def nearby_pairs_any_zone(spark: SparkSession, folder: str, radius_km: float = 1.0) -> DataFrame:
    near = social.nearby_pairs(_lake(spark, folder).last_location, radius_km, same_zone=False)
    return near.select("user_left", "user_right", "city_left", "city_right", "distance_km")


def user_encounters(spark: SparkSession, folder: str, radius_km: float = 1.0, minutes: int = 15) -> DataFrame:
    """Users who were near each other at the same time, and on how many days."""
    return gatherings.user_encounters(_lake(spark, folder).geocoded, radius_km, minutes)


def _friends(spark, folder, same_zone: bool, with_distance: bool = False, radius_km: float = 1.0):
    lake = _lake(spark, folder)
    return social.friend_recommendations(
        lake.last_location,
        lake.contacts,
        lake.members,
        run_stamp(lake),
        radius_km=radius_km,
        same_zone=same_zone,
        with_distance=with_distance,
    )


def friend_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and publish the friend mart."""
    root = _lake(spark, folder).marts_root
    return refresh.publish(_friends(spark, folder, same_zone=True), root, "friend_recommendation_mart")


def friend_recommendations_any_zone(spark: SparkSession, folder: str) -> DataFrame:
    return _friends(spark, folder, same_zone=False)


def nearest_friend_suggestions(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return social.nearest_friend_suggestions(_friends(spark, folder, True, with_distance=True), k)


def contact_degree(spark: SparkSession, folder: str) -> DataFrame:
    return social.contact_degree(_lake(spark, folder).contacts)


def contact_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    return social.connected_components(_lake(spark, folder).contacts)


def contact_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Closed circles of three contacts per user, to tell circles of friends from broadcast accounts."""
    return influence.contact_triangles(_lake(spark, folder).contacts)


def contact_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Users by influence: who is written to by many users who are influential themselves."""
    return influence.contact_influence(_lake(spark, folder).flat)


def channel_churn(spark: SparkSession, folder: str, since: dt.date = dt.date(2022, 6, 15)) -> DataFrame:
    """Per channel the followers who have been silent since a date."""
    return social.channel_churn(_lake(spark, folder).flat, since)


def channel_audience(spark: SparkSession, folder: str) -> DataFrame:
    return social.channel_audience(_lake(spark, folder).flat)


def channel_zone_reach(spark: SparkSession, folder: str) -> DataFrame:
    lake = _lake(spark, folder)
    return social.channel_zone_reach(lake.members, marts.user_towns(lake.geocoded))


def channel_growth_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """New subscribers and audience per channel and week."""
    return social.channel_growth_weekly(_lake(spark, folder).flat)


def channel_recommendations(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Channels that a user's contacts follow and they do not."""
    lake = _lake(spark, folder)
    return social.channel_recommendations(lake.contacts, lake.members, k)


# --- runs that maintain the store and the marts ----------------------------------


def _feed_deliveries(lake: Lake, mart: incremental.IncrementalMart) -> None:
    """Feed the delivered days to the mart in date order, a re-sent day after its first delivery.

    Days that wait together are taken in one run, up to a day that was sent again.  Both deliveries of a day include its
    lines of the JSON feed.  Days that the mart already holds are not read again.
    """
    first, again, feed = lake.deliveries
    runs: list[dict[dt.date, bool]] = [{}]
    for day in sorted({*first, *again, *feed}):
        for resent in [False] * (day in first or day not in again) + [True] * (day in again):
            if day in runs[-1]:
                runs.append({})
            runs[-1][day] = resent
    for run in runs:
        sources = [(lake.raw, [d for d in run if not run[d]]), (lake.resent, [d for d in run if run[d]]), (lake.feed, list(run))]
        rows = reduce(DataFrame.unionByName, [rows.where(F.col("date").isin(days)) for rows, days in sources if days])
        mart.apply(rows, {d: "+".join([(again if run[d] else first).get(d, ""), feed.get(d, "")]) for d in run})


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily refresh for the last delivered day and report what was published.

    The store keeps the days loaded by earlier runs; the marts are published where the previous run put them.
    """
    lake = _lake(spark, folder)
    current = lake.current
    days = distinct_days(current)
    store = _current_store(lake, before=days[-1])
    work = work_dir(spark, "refresh")
    return refresh.daily_refresh(
        spark, current, days[-1], store.root, lake.zones, lake.marts_root, run_stamp(lake), work
    )


def user_erasure(spark: SparkSession, folder: str, user_ids: Collection[int] = (4201,)) -> DataFrame:
    """Forget users: a store of its own and the marts built from it, without them.  Returns the stored events."""
    lake = _lake(spark, folder)
    wanted = "-".join(["without", *map(str, sorted(user_ids))])
    store = _current_store(lake, name=wanted)
    root = lasting_dir(spark, f"marts-{wanted}", lake.folder)
    return erasure.forget_users(store, user_ids, lake.zones, root, run_stamp(lake), work_dir(spark, "erasure"))


def user_mart_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The user mart, kept from run to run and brought up to date with the days delivered since."""
    lake = _lake(spark, folder, materialize=False)
    mart = incremental.IncrementalUserMart(spark, lasting_dir(spark, "user-mart", lake.folder), lake.zones)
    _feed_deliveries(lake, mart)
    return mart.read()


def zone_mart_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The zone mart, kept from run to run and brought up to date with the days delivered since."""
    lake = _lake(spark, folder, materialize=False)
    mart = incremental.IncrementalZoneMart(spark, lasting_dir(spark, "zone-mart", lake.folder), lake.zones)
    _feed_deliveries(lake, mart)
    return mart.read()
