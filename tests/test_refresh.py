"""The daily run publishes every mart twice with one processing stamp."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from geomarts.plans import refresh
from geomarts.plans.lake import Lake
from geomarts.sources.store import EventStore


def test_daily_refresh_publishes_with_one_stamp(spark, data_dir, tmp_path):
    lake = Lake(spark, f"{data_dir}/sf0.001", materialize=False)
    days = sorted(r[0] for r in lake.raw.select("date").distinct().collect())[:5]
    store_root = str(tmp_path / "store")
    EventStore(spark, store_root).load(lake.raw, days[:-1])
    stamp = dt.datetime(2022, 4, 6, 0, 0)
    summary = refresh.daily_refresh(
        spark, lake.raw, days[-1], store_root, lake.zones, str(tmp_path / "marts"), stamp, str(tmp_path / "work")
    ).collect()
    assert {(r["mart"], r["layer"]) for r in summary} == {
        (m, layer) for m in ("user_geo_mart", "zone_geo_mart", "friend_recommendation_mart") for layer in ("analytics", "dml")
    }
    rows = {(r["mart"], r["layer"]): r["rows"] for r in summary}
    for m in ("user_geo_mart", "zone_geo_mart", "friend_recommendation_mart"):
        assert rows[(m, "analytics")] == rows[(m, "dml")]
        csvs = list((tmp_path / "marts" / "dml" / m).glob("*.csv"))
        assert len(csvs) == 1
    assert {r["processed_dttm"] for r in summary} == {stamp}
    friends = spark.read.parquet(str(tmp_path / "marts" / "analytics" / "friend_recommendation_mart"))
    assert friends.where(F.col("processed_dttm") != F.lit(stamp)).count() == 0
    stored_days = sorted(p.name for p in Path(store_root).glob("date=*"))
    assert stored_days == [f"date={d.isoformat()}" for d in days]
    zone_csv = (tmp_path / "marts" / "dml" / "zone_geo_mart")
    lines = next(zone_csv.glob("*.csv")).read_text(encoding="utf-8").splitlines()
    assert lines[0].startswith("month,week,zone_id")
    keys = [tuple(ln.split(",")[:3]) for ln in lines[1:]]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1], (k[2] != "", k[2])))
