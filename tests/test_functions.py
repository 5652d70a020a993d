"""Column functions on hand-made values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from geomarts.functions import decimal_comma, haversine_km, local_time, parse_event_ts, parse_user_id


def one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "p, want",
    [
        ((0.0, 0.0, 0.0, 1.0), 111.194927),
        ((0.0, 179.9, 0.0, -179.9), 22.238985),
        ((0.0, 0.0, 0.0, 180.0), 20015.086796),
        ((0.0, 0.0, 0.00899, 0.0), 0.999642),
        ((0.0, 0.0, 0.009, 0.0), 1.000754),
    ],
)
def test_haversine(spark, p, want):
    got = one(spark, haversine_km("a", "b", "c", "d"), "a double, b double, c double, d double", p)
    assert got == pytest.approx(want, abs=1e-6)


def test_haversine_null_in_null_out(spark):
    assert one(spark, haversine_km("a", "b", "c", "d"), "a double, b double, c double, d double", (None, 0.0, 0.0, 1.0)) is None


@pytest.mark.parametrize(
    "text, want",
    [("-33,865", -33.865), ("121,511", 121.511), ("-1,5", -1.5), (" 7,25 ", 7.25), ("abc", None)],
)
def test_decimal_comma(spark, text, want):
    assert one(spark, decimal_comma("t"), "t string", (text,)) == want


@pytest.mark.parametrize(
    "text, want",
    [
        ("123", 123),
        (" 56011716", 56011716),
        ("\t42 ", 42),
        ("", None),
        ("deleted", None),
        ("12a", None),
        ("1234567890123456789", None),
        (None, None),
    ],
)
def test_parse_user_id(spark, text, want):
    assert one(spark, parse_user_id("t"), "t string", (text,)) == want


@pytest.mark.parametrize(
    "text, want",
    [
        ("2022-06-23 01:18:21.371432392", dt.datetime(2022, 6, 23, 1, 18, 21, 371432)),
        ("2022-06-23 01:18:21.999999999", dt.datetime(2022, 6, 23, 1, 18, 21, 999999)),
        ("2022-06-23 01:18:21", dt.datetime(2022, 6, 23, 1, 18, 21)),
        ("2022-06-23 01:18:21.5", dt.datetime(2022, 6, 23, 1, 18, 21, 500000)),
        ("0000-00-00 00:00:00.000000000", None),
        ("2022-02-30 01:00:00", None),
        ("2022-06-23T01:18:21", None),
        ("2022-06-23 01:18:21.", None),
        (" 2022-06-23 01:18:21", None),
        (None, None),
    ],
)
def test_parse_event_ts(spark, text, want):
    assert one(spark, parse_event_ts("t"), "t string", (text,)) == want


@pytest.mark.parametrize(
    "tz, want",
    [
        ("Australia/Sydney", dt.datetime(2024, 1, 15, 11, 0)),
        ("Australia/Adelaide", dt.datetime(2024, 1, 15, 10, 30)),
        ("Australia/Brisbane", dt.datetime(2024, 1, 15, 10, 0)),
        ("Australia/Darwin", dt.datetime(2024, 1, 15, 9, 30)),
        ("Australia/Perth", dt.datetime(2024, 1, 15, 8, 0)),
    ],
)
def test_local_time(spark, tz, want):
    ts = dt.datetime(2024, 1, 15, 0, 0)
    df = spark.createDataFrame([(ts, tz)], "ts timestamp_ntz, tz string")
    assert df.select(local_time("ts", "tz").alias("v")).first()["v"] == want


def test_local_time_repeats_when_summer_time_ends(spark):
    rows = [(dt.datetime(2024, 4, 6, 15, 30),), (dt.datetime(2024, 4, 6, 16, 30),)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz").withColumn("tz", F.lit("Australia/Sydney"))
    got = [r["v"] for r in df.select(local_time("ts", "tz").alias("v")).collect()]
    assert got == [dt.datetime(2024, 4, 7, 2, 30)] * 2
