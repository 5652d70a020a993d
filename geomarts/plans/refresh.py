"""The daily run.

``daily_refresh`` loads one delivered day into the event store, rebuilds the
three marts from the store's full history and publishes each as Parquet
(layer ``analytics``) and as one CSV file (layer ``dml``).  One processing
stamp is taken per run and written to every copy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.functions.calendar import utc_stamp
from geomarts.operators import events as ev, mobility, social, zones as zn
from geomarts.plans import export, marts
from geomarts.session import COMPRESSION
from geomarts.sources.store import EventStore


def _as_date(day) -> dt.date:
    return dt.date.fromisoformat(day) if isinstance(day, str) else day


def geocoded_base(events: DataFrame, zone_table: DataFrame) -> DataFrame:
    """Current events -> deduplicated, flat, geocoded (with timezone)."""
    return zn.nearest_zone(ev.flatten(ev.dedupe_history(events)), zone_table)


def publish(df: DataFrame, root: str, name: str, order_by: list[str] | None = None) -> DataFrame:
    """Replace a mart's Parquet copy under analytics/ and its single CSV under dml/; returns the published rows."""
    export.write_parquet(df, f"{root}/analytics/{name}")
    written = df.sparkSession.read.parquet(f"{root}/analytics/{name}")
    export.export_csv(written, f"{root}/dml/{name}", order_by)
    return written


def publish_marts(store: EventStore, zone_table: DataFrame, marts_root: str, processed_at: dt.datetime, base_path: str) -> None:
    """Rebuild the three marts from the stored history and replace their published copies.

    The geocoded events are written to ``base_path`` on the way.
    """
    geocoded_base(store.read(), zone_table).write.mode("overwrite").parquet(base_path, compression=COMPRESSION)
    near = store.spark.read.parquet(base_path)
    geo = zn.geocoded_messages(near)
    flat = near.select(*[c for c in near.columns if c not in ("city", "distance_km", "timezone")])
    user = marts.user_geo_mart(geo)
    zone = marts.zone_geo_mart(near)
    friends = social.friend_recommendations(
        mobility.last_location(geo), social.messages_between(flat), ev.memberships(flat), processed_at
    )
    publish(user, marts_root, "user_geo_mart")
    publish(zone, marts_root, "zone_geo_mart", ["month", "week", "zone_id"])
    publish(friends, marts_root, "friend_recommendation_mart")


def daily_refresh(
    spark: SparkSession,
    day_rows: DataFrame,
    day,
    store_root: str,
    zone_table: DataFrame,
    marts_root: str,
    processed_at: dt.datetime | None = None,
    work_root: str | None = None,
) -> DataFrame:
    """Load ``day`` into the store, rebuild and publish the marts.

    Returns one row per published copy: mart, layer, rows, processed_dttm.
    """
    processed_at = processed_at or dt.datetime.now(dt.UTC).replace(tzinfo=None, microsecond=0)
    store = EventStore(spark, store_root)
    store.write_day(day_rows, _as_date(day))
    base_path = f"{work_root or marts_root + '/_work'}/base"
    publish_marts(store, zone_table, marts_root, processed_at, base_path)
    summary = None
    for name in ("user_geo_mart", "zone_geo_mart", "friend_recommendation_mart"):
        for layer in ("analytics", "dml"):
            path = f"{marts_root}/{layer}/{name}"
            df = spark.read.parquet(path) if layer == "analytics" else spark.read.option("header", True).csv(path)
            part = df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("mart"), F.lit(layer).alias("layer"), "rows"
            )
            summary = part if summary is None else summary.unionByName(part)
    return summary.withColumn("processed_dttm", utc_stamp(processed_at))
