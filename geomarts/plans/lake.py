"""One landing folder of delivered tables and the shared chain built on it.

The folder holds ``raw_events``, ``resent_events``, ``event_lines`` and
``cities`` as Parquet.  Every stage is built once per ``Lake`` and reused.

The geocoded event base (every flat event with its nearest town) feeds almost
every job, often several times in one plan.  With ``materialize`` (the
default) it is computed once and written as a Parquet table under the shared
checkpoint folder; later stages read that table, which cuts the lineage (a
lost executor re-reads the table instead of re-running deduplication and
geocoding) and keeps plans small.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.operators import events as ev
from geomarts.operators import mobility, social, zones
from geomarts.schemas import EVENT_LINES_SCHEMA, FLAT_COLUMNS
from geomarts.session import COMPRESSION, lasting_dir, work_dir
from geomarts.sources import cities as city_src
from geomarts.sources import json_lines
from geomarts.sources.raw import read_raw_events, unnest_payload
from geomarts.sources.manifest import daily_deliveries
from geomarts.sources.store import EventStore

TABLES = ("raw_events", "resent_events", "event_lines", "archived_events", "cities")

_SHARED: dict[tuple, "Lake"] = {}


class Lake:
    """Delivered tables in ``folder`` and the current-event chain over them."""

    @classmethod
    def shared(cls, spark: SparkSession, folder: str) -> "Lake":
        """One materializing Lake per session and unchanged input files.

        Jobs over the same landing folder in one session then share one
        geocoded base.  The key includes each table file's size and
        modification time, so changed inputs get a fresh base.
        """
        key = (id(spark._jsparkSession), folder.rstrip("/"), _fingerprint(spark, folder))
        lake = _SHARED.get(key)
        if lake is None:
            lake = _SHARED[key] = cls(spark, folder)
        return lake

    def __init__(self, spark: SparkSession, folder: str, materialize: bool = True):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.materialize = materialize

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    # --- sources -----------------------------------------------------------
    @cached_property
    def raw(self) -> DataFrame:
        """First deliveries in event-store shape."""
        return unnest_payload(read_raw_events(self.spark, self.path("raw_events")))

    @cached_property
    def resent(self) -> DataFrame:
        """Full re-deliveries of some days, in event-store shape."""
        return unnest_payload(read_raw_events(self.spark, self.path("resent_events")))

    @cached_property
    def archived(self) -> DataFrame:
        """Messages from before the first delivery, in event-store shape."""
        return unnest_payload(read_raw_events(self.spark, self.path("archived_events")))

    @cached_property
    def lines(self) -> DataFrame:
        return self.spark.read.schema(EVENT_LINES_SCHEMA).parquet(self.path("event_lines"))

    @cached_property
    def feed(self) -> DataFrame:
        """Accepted JSON-lines events in event-store shape."""
        return json_lines.parse_lines(self.lines)

    @cached_property
    def quarantine(self) -> DataFrame:
        return json_lines.quarantined_lines(self.lines)

    @cached_property
    def zones(self) -> DataFrame:
        return city_src.zones_from_cities(city_src.read_cities_parquet(self.spark, self.path("cities")))

    @cached_property
    def run_stamp(self):
        """Midnight after the last delivered day: the logical time of a
        rebuild over these deliveries, the same for every rerun."""
        last = (
            self.raw.select("date")
            .unionByName(self.resent.select("date"))
            .unionByName(self.lines.select("date"))
            .agg(F.max("date"))
            .first()[0]
        )
        return dt.datetime.combine(last + dt.timedelta(days=1), dt.time())

    def store(self, name: str) -> EventStore:
        """The lasting event store of this folder's deliveries under a name."""
        return EventStore(self.spark, lasting_dir(self.spark, name, self.folder))

    @cached_property
    def deliveries(self) -> tuple[dict[dt.date, str], dict[dt.date, str], dict[dt.date, str]]:
        """Names of the daily deliveries of the raw events, the re-sent events and the JSON feed.

        A day of the feed is named after its lines, whose fields need not be read for that.
        """
        feed = json_lines.accepted_lines(self.lines)
        return daily_deliveries(self.raw), daily_deliveries(self.resent), daily_deliveries(feed)

    @cached_property
    def marts_root(self) -> str:
        """Where the marts of this folder are published, run after run."""
        return lasting_dir(self.spark, "marts", self.folder)

    # --- the shared chain --------------------------------------------------
    @cached_property
    def current(self) -> DataFrame:
        return ev.current_events(self.raw, self.resent, self.feed)

    @cached_property
    def deduped(self) -> DataFrame:
        return ev.dedupe(self.current)

    @cached_property
    def base(self) -> DataFrame:
        """Flat events (plus reaction_type) with city, distance_km and timezone."""
        deduped = ev.dedupe_history(self.current) if self.materialize else self.deduped
        near = zones.nearest_zone(ev.flatten(deduped, keep=("reaction_type",)), self.zones)
        return self._written(near, "base")

    def _written(self, table: DataFrame, name: str) -> DataFrame:
        """A table that several jobs or several sides of a join read, written once if the lake materializes."""
        if not self.materialize:
            return table
        path = work_dir(self.spark, name)
        table.write.parquet(path, compression=COMPRESSION)
        return self.spark.read.parquet(path)

    @cached_property
    def flat(self) -> DataFrame:
        return self.base.select(*FLAT_COLUMNS)

    @cached_property
    def flat_with_reaction_type(self) -> DataFrame:
        return self.base.select(*FLAT_COLUMNS, "reaction_type")

    @cached_property
    def nearest(self) -> DataFrame:
        """Flat events with city, distance_km and timezone."""
        return self.base.select(*FLAT_COLUMNS, "city", "distance_km", "timezone")

    @cached_property
    def geocoded(self) -> DataFrame:
        """Geocoded messages, with timezone."""
        return zones.geocoded_messages(self.nearest)

    @cached_property
    def last_location(self) -> DataFrame:
        """Each user's latest geocoded row, with timezone."""
        return self._written(mobility.last_location(self.geocoded), "last-location")

    @cached_property
    def members(self) -> DataFrame:
        return self._written(ev.memberships(self.flat), "members")

    @cached_property
    def contacts(self) -> DataFrame:
        return self._written(social.contact_pairs(self.flat), "contacts")


def _fingerprint(spark: SparkSession, folder: str) -> tuple:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for t in TABLES:
        p = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{t}.parquet")
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            out.append((t, None))
            continue
        files = fs.listFiles(p, True)
        found = []
        while files.hasNext():
            f = files.next()
            found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
        out.append((t, tuple(sorted(found))))
    return tuple(out)
