"""Raw Parquet deliveries of the event feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.schemas import PAYLOAD_NAMES, RAW_EVENT_SCHEMA, STORE_COLUMNS


def read_raw_events(spark: SparkSession, path: str) -> DataFrame:
    """Raw deliveries with the declared schema; nothing is inferred from files."""
    return spark.read.schema(RAW_EVENT_SCHEMA).parquet(path)


def unnest_payload(raw: DataFrame) -> DataFrame:
    """Raw rows in event-store shape: one column per payload field, then
    event_type, lat, lon, date.  Values are unchanged."""
    return raw.select(
        *[F.col("event").getField(n).alias(n) for n in PAYLOAD_NAMES],
        "event_type",
        "lat",
        "lon",
        "date",
    ).select(*STORE_COLUMNS)


def scan_day(spark: SparkSession, path: str, day: dt.date | str) -> DataFrame:
    """One delivered day of raw events, in event-store shape.

    The day filter is on the scan, so Parquet statistics (or the directory
    layout, when the feed is partitioned by date) skip every other day.
    """
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return unnest_payload(read_raw_events(spark, path).where(F.col("date") == F.lit(day)))
