"""The town list: centres as decimal-comma text, and IANA time zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.functions.geo import decimal_comma
from geomarts.schemas import CITIES_SCHEMA

ZONE_COLUMNS = ["zone_key", "city", "lat", "lon", "timezone"]


def read_cities_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CITIES_SCHEMA).parquet(path)


def read_cities_csv(spark: SparkSession, path: str) -> DataFrame:
    """The town list as ``;``-separated text with a header line.

    Records end in a bare carriage return; a field that holds a separator, quote or line break is quoted, with quotes
    doubled.
    """
    options = {"sep": ";", "header": True, "quote": '"', "escape": '"', "lineSep": "\r", "multiLine": True}
    return spark.read.schema(CITIES_SCHEMA).options(**options).csv(path)


def zones_from_cities(cities: DataFrame) -> DataFrame:
    """Towns as zones: zone_key, trimmed unique name, numeric centre, time zone."""
    return cities.select(
        F.col("id").alias("zone_key"),
        F.regexp_replace("city", r"^\s+|\s+$", "").alias("city"),
        decimal_comma("geo_lat").alias("lat"),
        decimal_comma("geo_lon").alias("lon"),
        F.col("timezone"),
    )
