"""The event store: every delivered event, partitioned by day, then type.

Layout: ``<root>/date=YYYY-MM-DD/event_type=<type>/part-*.parquet``.  A day is
always written as a whole into its own directory with Spark's overwrite mode,
so loading a day again replaces every stored row of that day, including event
types the new delivery no longer has, and leaves every other day untouched.
(Dynamic partition overwrite would keep a stale type directory when a type
disappears from a re-delivery.)  Rows with a NULL type land in Hive's default
partition and read back as NULL.

Days not yet in the store are written together in one job partitioned by
day and type (however many days the source holds), and each
gets a ``_SUCCESS`` marker once the job has committed; a day already in the
store is rewritten on its own with overwrite mode, which also leaves the
marker.  ``load`` with ``resume=True`` skips days with a marker, so a stopped
backfill restarts at the first day that was not fully written.  The marker can
carry the name of the delivery that the day holds; ``load`` then rewrites only
days of which another delivery has arrived.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.schemas import STORE_COLUMNS, STORE_SCHEMA
from geomarts.session import COMPRESSION

FILES_PER_KIND = 4


def _as_date(day) -> dt.date:
    return dt.date.fromisoformat(day) if isinstance(day, str) else day


def distinct_days(rows: DataFrame) -> list[dt.date]:
    """The delivery days present in rows, sorted.

    The result is bounded by the calendar (one entry per day), not by the
    number of rows, so it is safe to bring to the driver.
    """
    return sorted(r[0] for r in rows.select("date").distinct().collect() if r[0] is not None)


def is_arranged(rows: DataFrame) -> bool:
    """Whether tasks that write their rows by day and type where they are make few files.

    Daily deliveries mostly follow one another in their files, so each task holds few days, or each day lies in few tasks.
    """
    pieces = rows.select(F.spark_partition_id().alias("task"), F.struct("date", "event_type").alias("kind")).distinct()
    files, tasks, kinds = pieces.agg(F.count(F.lit(1)), F.count_distinct("task"), F.count_distinct("kind")).first()
    return files <= FILES_PER_KIND * (tasks + kinds)


class EventStore:
    """A date/event_type partitioned Parquet store of raw events."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def day_path(self, day) -> str:
        return f"{self.root}/date={_as_date(day).isoformat()}"

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def is_committed(self, day) -> bool:
        """Whether the day's last write finished (its ``_SUCCESS`` marker exists)."""
        fs, p = self._fs_path(self.day_path(day) + "/_SUCCESS")
        return bool(fs.exists(p))

    def exists(self) -> bool:
        fs, p = self._fs_path(self.root)
        return bool(fs.exists(p))

    def has_day(self, day) -> bool:
        fs, p = self._fs_path(self.day_path(day))
        return bool(fs.exists(p))

    def _mark(self, day, delivery: str | None) -> None:
        for name in ["_SUCCESS", *([f"_delivery-{delivery}"] if delivery else [])]:
            fs, p = self._fs_path(f"{self.day_path(day)}/{name}")
            fs.create(p, True).close()

    def holds(self, day, delivery: str) -> bool:
        """Whether the day was last written from this delivery."""
        fs, p = self._fs_path(f"{self.day_path(day)}/_delivery-{delivery}")
        return bool(fs.exists(p))

    def delivery(self, day) -> str | None:
        """The name of the delivery that the day was last written from."""
        fs, p = self._fs_path(f"{self.day_path(day)}/_delivery-*")
        found = fs.globStatus(p)
        return found[0].getPath().getName().removeprefix("_delivery-") if found else None

    def write_new_days(
        self, rows: DataFrame, days: list[dt.date], deliveries: dict[dt.date, str] | None = None, arranged: bool = False
    ) -> None:
        """Write days absent from the store in one partitioned job, then mark them.

        Rows that are ``arranged`` by day and type already are written without a shuffle: those of a store's own files, and
        deliveries of which each day lies in few tasks.
        """
        rows = rows.where(F.col("date").isin(*days)).select(*STORE_COLUMNS)
        if not (arranged or is_arranged(rows)):
            # Rebalancing groups rows by partition (few files per day and type)
            # while adaptive execution splits any partition that is too large.
            rows = rows.hint("rebalance", "date", "event_type")
        rows.write.partitionBy("date", "event_type").mode("append").parquet(self.root, compression=COMPRESSION)
        for d in days:
            self._mark(d, (deliveries or {}).get(d))

    def write_day(self, rows: DataFrame, day, delivery: str | None = None) -> None:
        """Replace one day with the given rows' rows of that day."""
        day = _as_date(day)
        rows = rows.where(F.col("date") == F.lit(day)).select(*STORE_COLUMNS)
        self._put_day(rows.hint("rebalance", "event_type"), day, delivery)

    def _put_day(self, rows: DataFrame, day: dt.date, delivery: str | None) -> None:
        target = rows.drop("date").write.partitionBy("event_type").mode("overwrite")
        target.parquet(self.day_path(day), compression=COMPRESSION)
        self._mark(day, delivery)

    def load(
        self,
        rows: DataFrame,
        days: Iterable | None = None,
        resume: bool = False,
        deliveries: dict[dt.date, str] | None = None,
        parallelism: int = 4,
    ) -> list[dt.date]:
        """Load rows by day, each day replacing what the store held for it.

        ``days`` defaults to every day present in rows.  New days go in one
        partitioned job; days already stored are rewritten one by one,
        several at a time (Spark runs concurrent jobs from separate
        threads).  With ``resume=True`` committed days are skipped.
        ``deliveries`` names the delivery of each day instead of ``days``, and
        days already held from it are skipped.  Returns the days written.
        """
        if deliveries is not None:
            days = [d for d, name in deliveries.items() if not self.holds(d, name)]
        todo = sorted(_as_date(d) for d in days) if days is not None else distinct_days(rows)
        if resume:
            todo = [d for d in todo if not self.is_committed(d)]
        if not todo:
            return []
        fresh = [d for d in todo if not self.has_day(d)]
        again = [d for d in todo if d not in set(fresh)]
        if fresh:
            self.write_new_days(rows, fresh, deliveries)
        self.replace_days(rows, {d: (deliveries or {}).get(d) for d in again}, parallelism)
        return todo

    def replace_days(self, rows: DataFrame, deliveries: dict[dt.date, str | None], parallelism: int = 4) -> None:
        """Replace several days, each with the name of its delivery, some at a time."""
        if not deliveries:
            return
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            list(pool.map(lambda day: self.write_day(rows, day, deliveries[day]), deliveries))

    def take_days(self, source: EventStore, deliveries: dict[dt.date, str | None], parallelism: int = 4) -> None:
        """Replace several days with those of another store, whose files are arranged already, so no row is shuffled."""
        rows = source.read()
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            list(pool.map(lambda day: self._put_day(rows.where(F.col("date") == F.lit(day)), day, deliveries[day]), deliveries))

    def read(self, event_type: str | None = None) -> DataFrame:
        """All stored history, optionally of one event type only.

        The type filter is on a partition column, so only that type's
        directories are listed and read.
        """
        df = (
            self.spark.read.schema(STORE_SCHEMA)
            .option("basePath", self.root)
            .parquet(self.root)
            .select(*STORE_COLUMNS)
        )
        if event_type is not None:
            df = df.where(F.col("event_type") == F.lit(event_type))
        return df
