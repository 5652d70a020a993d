"""Marts kept current as days are delivered.

A run takes one delivered day, or several that have been waiting.  It reads
their rows and small summaries of earlier days, never the event history.
Summaries are made so that they can be merged:

* what a delivery says by itself (towns a user was present in, the latest row,
  the first message, counts per town) is kept per delivery day, and a re-sent
  day replaces it;
* the order of visits can change when a late event falls between earlier ones,
  so the towns of a user and *event* day are made again from the few deliveries
  that hold events of that day.

Every run writes to folders of its own and is entered in a manifest when all
of them are complete.  A stopped run is simply done again, and a delivery that
was applied is not applied twice.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomarts.functions.calendar import month_start, week_start
from geomarts.functions.geo import local_time
from geomarts.operators import activity, events as ev, mobility, zones as zn
from geomarts.plans import marts
from geomarts.schemas import EVENT_ORDER
from geomarts.sources.manifest import Entry, Manifest

# After so many runs a log is written out as a whole, so that few folders are read.
WHOLE_EVERY = 32


class _Deliveries:
    """The rows of delivered days, by the run that applied them and by date."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root, schema

    def write(self, rows: DataFrame, run: int) -> None:
        rows.write.mode("overwrite").partitionBy("date").parquet(f"{self.root}/run={run}")

    def read(self, held: dict[dt.date, int]) -> DataFrame:
        """The rows of these days as the given runs hold them."""
        runs = {run: [day for day in held if held[day] == run] for run in sorted(set(held.values()))}
        if not runs:
            return self.spark.createDataFrame([], f"{self.schema}, run int")
        rows = self.spark.read.schema(f"{self.schema}, run int").option("basePath", self.root)
        wanted = [(F.col("run") == run) & F.col("date").isin(days) for run, days in runs.items()]
        return rows.parquet(*[f"{self.root}/run={run}" for run in runs]).where(reduce(or_, wanted))


class _Log:
    """A table of which every run writes the rows of some keys anew; the newest run counts for each key.

    Rows are brought together by the first key alone, so what is then merged by that key is not shuffled again.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, *keys: str):
        self.spark, self.root, self.schema, self.keys = spark, root, f"{schema}, run int", keys

    def write(self, rows: DataFrame, run: int) -> None:
        rows.withColumn("run", F.lit(run)).write.mode("overwrite").parquet(f"{self.root}/only={run}")
        if (run + 1) % WHOLE_EVERY == 0:
            self._newest(run, run - WHOLE_EVERY).write.mode("overwrite").parquet(f"{self.root}/upto={run}")

    def of(self, run: int) -> DataFrame:
        """The rows that one run wrote."""
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/only={run}").drop("run")

    def latest(self, run: int) -> DataFrame:
        """The rows that count after ``run``."""
        return self._newest(run, (run + 1) // WHOLE_EVERY * WHOLE_EVERY - 1).drop("run")

    def _newest(self, run: int, whole: int) -> DataFrame:
        paths = [f"{self.root}/only={r}" for r in range(whole + 1, run + 1)] + [f"{self.root}/upto={whole}"] * (whole >= 0)
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*paths)
        newest = F.max("run").over(Window.partitionBy(*self.keys))
        return rows.repartition(self.keys[0]).withColumn("_newest", newest).where("run = _newest").drop("_newest")


class IncrementalMart:
    """A mart and the runs that keep it current."""

    def __init__(self, spark: SparkSession, root: str, zone_table: DataFrame):
        self.spark, self.root = spark, root.rstrip("/")
        self.zones = zn.TownList(zone_table)
        self.manifest = Manifest(spark, f"{self.root}/_runs")

    def apply(self, rows: DataFrame, deliveries: dict[dt.date, str]) -> list[dt.date]:
        """Let ``rows`` be the whole of each of these days, in one run.

        ``deliveries`` names the delivery of each day.  Deliveries applied before are left out; returns the days applied.
        """
        days = sorted(day for day, name in deliveries.items() if not self.manifest.has(day, name))
        if days:
            run = self.manifest.runs
            notes = self._run(rows.where(F.col("date").isin(days)), days, run)
            self.manifest.add([Entry(run, day, deliveries[day], notes.get(day, "")) for day in days])
        return days

    def _run(self, rows: DataFrame, days: list[dt.date], run: int) -> dict[dt.date, str]:
        """Write the tables of a run; returns notes on its days."""
        raise NotImplementedError


_ROWS = (
    "user_id bigint, message_id bigint, date date, event_ts timestamp_ntz, effective_ts timestamp_ntz, "
    "lat double, lon double, city string, timezone string"
)
_LAST = (
    "struct<effective_ts:timestamp_ntz,message_id:bigint,date:date,lat:double,lon:double,"
    "city:string,event_ts:timestamp_ntz,timezone:string>"
)
_USER_MART = (
    "user_id bigint, act_city string, home_city string, travel_count bigint, travel_array array<string>, "
    "local_time timestamp_ntz, time_utc timestamp_ntz, timezone string"
)


class IncrementalUserMart(IncrementalMart):
    """The user mart kept current by merging summaries of users and days."""

    def __init__(self, spark: SparkSession, root: str, zone_table: DataFrame, min_days: int = 27):
        super().__init__(spark, root, zone_table)
        self.min_days = min_days
        self.rows = _Deliveries(spark, f"{self.root}/rows", _ROWS)
        # route: the towns of an event day in order.  present, last: towns and latest row of a delivery day.
        days = f"user_id bigint, day date, ordered boolean, route array<string>, present array<string>, last {_LAST}"
        self.days = _Log(spark, f"{self.root}/days", days, "user_id", "day", "ordered")
        self.mart = _Log(spark, f"{self.root}/mart", _USER_MART, "user_id")

    def read(self) -> DataFrame:
        """The mart after the last run."""
        return self.mart.latest(self.manifest.runs - 1).where("travel_count IS NOT NULL").select(*marts.USER_MART_COLUMNS)

    def _run(self, rows: DataFrame, days: list[dt.date], run: int) -> dict[dt.date, str]:
        """Each day's note lists the event days of its rows, which are mostly the day itself and a few before."""
        self.rows.write(zn.geocode_messages(ev.flatten(ev.dedupe(rows)), self.zones), run)
        held = self.manifest.held()
        new = dict.fromkeys(days, run)
        changed = self.rows.read(new).unionByName(self.rows.read({day: held[day].run for day in days if day in held}))
        changed = changed.select("user_id", "date", F.to_date("effective_ts").alias("day"), "run").distinct()
        # Pairs of calendar days.
        seen = changed.select("date", "day", "run").distinct().collect()
        notes = {day: "+".join(sorted(str(r["day"]) for r in seen if (r["date"], r["run"]) == (day, run))) for day in days}
        touched = {str(r["day"]) for r in seen}
        near = {day: e.run for day, e in held.items() if day not in new and not touched.isdisjoint(e.note.split("+"))}
        self.days.write(self._summaries(changed, self.rows.read(new), self.rows.read(near | new)), run)
        self.mart.write(self._users(changed.select("user_id").distinct(), run), run)
        return notes

    def _summaries(self, changed: DataFrame, new: DataFrame, near: DataFrame) -> DataFrame:
        """Routes of all event days that a run touches, and what its deliveries say of their own days.  NULL removes an entry."""
        user_days = changed.select("user_id", "day").distinct()
        near = near.withColumn("day", F.to_date("effective_ts")).join(user_days, ["user_id", "day"], "left_semi")
        hours = mobility.towns_in_order(near.drop("day"))
        routes = mobility.joined_routes(hours.withColumn("day", F.to_date("_bucket")), "user_id", "day")
        routes = user_days.join(routes, ["user_id", "day"], "left").select(
            "user_id", "day", F.lit(True).alias("ordered"), F.col("_towns").alias("route")
        )
        last = F.struct(*EVENT_ORDER, "city", "event_ts", "timezone")
        own = new.groupBy("user_id", "date").agg(F.collect_set("city").alias("present"), F.max(last).alias("last"))
        own = changed.select("user_id", "date").distinct().join(own, ["user_id", "date"], "left")
        own = own.select("user_id", F.col("date").alias("day"), F.lit(False).alias("ordered"), "present", "last")
        return routes.unionByName(own, allowMissingColumns=True)

    def _users(self, users: DataFrame, run: int) -> DataFrame:
        """The mart's rows of these users, merged from their days; all NULL for a user without messages."""
        days = self.days.latest(run).join(users, "user_id", "left_semi")
        visits = days.where("route IS NOT NULL").select("user_id", F.col("day").alias("_bucket"), F.col("route").alias("_towns"))
        route = mobility.joined_routes(visits, "user_id")
        presence = days.select("user_id", F.col("day").alias("date"), F.explode("present").alias("city"))
        home = mobility.home_city(mobility.presence_streaks(presence), self.min_days).select("user_id", "home_city")
        last = days.where("last IS NOT NULL").groupBy("user_id").agg(F.max("last").alias("last"))
        found = users.join(last, "user_id", "left").join(route, "user_id", "left").join(home, "user_id", "left")
        return found.select(
            "user_id",
            F.col("last.city").alias("act_city"),
            "home_city",
            F.when(F.col("_towns").isNotNull(), F.size("_towns")).cast("bigint").alias("travel_count"),
            F.col("_towns").alias("travel_array"),
            local_time("last.event_ts", "last.timezone").alias("local_time"),
            F.col("last.event_ts").alias("time_utc"),
            F.col("last.timezone").alias("timezone"),
        )


_FIRST = (
    "struct<effective_ts:timestamp_ntz,message_id:bigint,date:date,lat:double,lon:double,"
    "event_ts:timestamp_ntz,city:string>"
)
_KINDS = ["message", "reaction", "subscription", "user"]
_ZONE_MART = "month date, week date, zone_id string, " + ", ".join(f"{p}_{c} bigint" for p in ("week", "month") for c in _KINDS)


class IncrementalZoneMart(IncrementalMart):
    """The zone mart kept current by replacing the months whose counts a delivery changes."""

    def __init__(self, spark: SparkSession, root: str, zone_table: DataFrame):
        super().__init__(spark, root, zone_table)
        counts = "date date, zone_id string, message bigint, reaction bigint, subscription bigint"
        self.events = _Log(spark, f"{self.root}/events", counts, "date")
        # The first message that a delivery day holds of each user; NULL if a re-sent day has none any more.
        self.firsts = _Log(spark, f"{self.root}/firsts", f"user_id bigint, date date, first {_FIRST}", "user_id", "date")
        registered = f"user_id bigint, first {_FIRST}, before {_FIRST}"
        self.registered = _Log(spark, f"{self.root}/registered", registered, "user_id")
        self.arrivals = _Log(spark, f"{self.root}/arrivals", "date date, zone_id string, user bigint", "date", "zone_id")
        self.mart = _Log(spark, f"{self.root}/mart", _ZONE_MART, "month")

    def read(self) -> DataFrame:
        """The mart after the last run."""
        return self.mart.latest(self.manifest.runs - 1).where("week IS NOT NULL").select(*marts.ZONE_MART_COLUMNS)

    def _run(self, rows: DataFrame, days: list[dt.date], run: int) -> dict[dt.date, str]:
        near = zn.nearest_zone(ev.flatten(ev.dedupe(rows)), self.zones).persist()
        types = [F.count_if(F.col("event_type") == kind).alias(kind) for kind in _KINDS[:3]]
        self.events.write(near.groupBy("date", F.col("city").alias("zone_id")).agg(*types), run)
        again = sorted(self.manifest.held().keys() & set(days))
        firsts = activity.first_messages(near, "date")
        if again:
            before = self.firsts.latest(run - 1).where(F.col("date").isin(again)).select("user_id", "date")
            firsts = before.join(firsts, ["user_id", "date"], "full")
        self.firsts.write(firsts, run)
        near.unpersist()

        self.registered.write(self._moved(run, bool(again)), run)
        moved = self.registered.of(run).selectExpr(
            "inline(array(struct(first AS at, 1L AS user), struct(before AS at, -1L AS user)))"
        )
        moved = moved.where("at IS NOT NULL").select("at.date", F.col("at.city").alias("zone_id"), "user")
        # One entry per calendar day.
        dates = [r[0] for r in moved.select("date").distinct().collect()]
        arrived = self.arrivals.latest(run - 1).where(F.col("date").isin(dates))
        self.arrivals.write(arrived.unionByName(moved).groupBy("date", "zone_id").agg(F.sum("user").alias("user")), run)
        self.mart.write(self._months(sorted({d.replace(day=1) for d in [*dates, *days]}), run), run)
        return {}

    def _moved(self, run: int, again: bool) -> DataFrame:
        """Users whose first message is another one than before the run, or none any more.

        New days can only bring earlier messages.  A re-sent day can also take the first one away; the next is then
        found among the first messages of all days.
        """
        new = self.firsts.of(run).select("user_id", "first")
        users = new.select("user_id").distinct()
        before = self.registered.latest(run - 1).select("user_id", F.col("first").alias("before"))
        before = before.join(users, "user_id", "left_semi")
        if again:
            known = self.firsts.latest(run).select("user_id", "first").join(users, "user_id", "left_semi")
        else:
            known = new.unionByName(before.select("user_id", F.col("before").alias("first")))
        after = known.groupBy("user_id").agg(F.min("first").alias("first"))
        found = after.join(before, "user_id", "left")
        return found.where(~F.col("first").eqNullSafe(F.col("before"))).select("user_id", "first", "before")

    def _months(self, months: list[dt.date], run: int) -> DataFrame:
        """The mart's rows of these months; an empty row for each month, so that it counts even without others."""
        daily = self.events.latest(run).unionByName(self.arrivals.latest(run), allowMissingColumns=True)
        until = [F.last_day(F.lit(m)) for m in months]
        daily = daily.where(reduce(or_, [F.col("date").between(F.lit(m), end) for m, end in zip(months, until, strict=True)]))
        weekly = daily.groupBy(month_start("date").alias("month"), week_start("date").alias("week"), "zone_id").agg(
            *[F.coalesce(F.sum(kind), F.lit(0)).alias(f"week_{kind}") for kind in _KINDS]
        )
        active = weekly.where(sum((F.col(f"week_{kind}") for kind in _KINDS), F.lit(0)) > 0)
        marks = self.spark.createDataFrame([(m,) for m in months], "month date")
        return activity.with_month_totals(active).unionByName(marks, allowMissingColumns=True)
