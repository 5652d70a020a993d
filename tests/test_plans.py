"""Physical plans: pruning reaches the scans, no Cartesian products, no Python."""

import datetime as dt

import pytest

from geomarts.operators import social, zones
from geomarts.plans import jobs
from geomarts.plans.lake import Lake
from geomarts.sources.raw import scan_day
from geomarts.sources.store import EventStore


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_scan_pushes_the_day_filter(spark, data_dir):
    p = plan(scan_day(spark, f"{data_dir}/sf0.001/raw_events.parquet", dt.date(2022, 4, 1)))
    assert "PushedFilters: [IsNotNull(date), EqualTo(date," in p


def test_type_scan_reads_only_that_type(spark, data_dir, tmp_path):
    lake = Lake(spark, f"{data_dir}/sf0.001")
    store = EventStore(spark, str(tmp_path / "store"))
    store.load(lake.raw, sorted({r[0] for r in lake.raw.select("date").distinct().collect()})[:3])
    p = plan(store.read("reaction"))
    assert "PartitionFilters: [isnotnull(event_type" in p and "(event_type#" in p


def test_geocoding_does_not_shuffle_events(spark, data_dir):
    lake = Lake(spark, f"{data_dir}/sf0.001")
    flat = spark.read.parquet(f"{data_dir}/sf0.001/raw_events.parquet").selectExpr(
        "event_type", "date", "event.message_from AS user_id", "CAST(NULL AS TIMESTAMP_NTZ) AS event_ts",
        "event.message_id", "event.message_to AS peer_id", "event.message_group AS group_id",
        "event.subscription_channel AS channel_id", "lat", "lon")
    p = plan(zones.nearest_zone(flat, lake.zones))
    assert "BroadcastHashJoin" in p and "hashpartitioning" not in p and "SortMergeJoin" not in p
    assert "ReadSchema: struct<event:struct<message_from:bigint,message_group:bigint,message_id:bigint" in p


def test_radius_join_has_no_cartesian_product(spark):
    pts = spark.createDataFrame([(1, 0.0, 0.0, "A"), (2, 0.0, 0.001, "A")], "user_id bigint, lat double, lon double, city string")
    p = plan(social.nearby_pairs(pts))
    assert "CartesianProduct" not in p and "NestedLoopJoin" not in p


@pytest.mark.parametrize(
    "name",
    ["user_geo_mart", "zone_geo_mart", "friend_recommendations", "co_subscriber_pairs", "zone_attribution_asof",
     "raw_json_quarantine", "raw_event_validation"],
)
def test_no_python_evaluation(spark, data_dir, name):
    p = plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in p


def test_crowds_are_dealt_out_before_they_are_copied(spark):
    members = spark.range(5000).selectExpr("id AS user_id", "id % 2 AS channel_id")
    nodes = plan(social.co_subscriber_pairs(members, block_rows=100)).split("\n")
    copies = [i for i, line in enumerate(nodes) if "Generate" in line and "explode" in line]
    assert copies
    for i in copies:
        exchange = next(line for line in nodes[i:] if "hashpartitioning" in line)
        assert "_i#" in exchange or "_j#" in exchange


def test_rows_of_small_groups_are_shuffled_once(spark):
    pts = spark.range(50).selectExpr("id AS user_id", "id * 0.001D AS lat", "0.0D AS lon", "'A' AS city")
    assert plan(social.nearby_pairs(pts)).count("Exchange hashpartitioning") == 2


def test_pairs_of_subscribers_are_never_shuffled(spark):
    members = spark.range(5000).selectExpr("id AS user_id", "id % 2 AS channel_id")
    contacts = spark.range(100).selectExpr("id AS user_left", "id + 2 AS user_right")
    for pairs in (social.co_subscriber_pairs(members, block_rows=100), social.uncontacted_pairs(members, contacts)):
        nodes = plan(pairs).split("\n")
        made = next(i for i, line in enumerate(nodes) if "Generate" in line)
        assert not any("Exchange" in line for line in nodes[:made])


def test_nearby_co_subscribers_are_never_shuffled_as_pairs(spark):
    users = spark.range(500).selectExpr(
        "id AS user_id", "id * 0.00001D AS lat", "0.0D AS lon", "if(id < 400, 'A', 'B') AS city", "array(id % 2, 7L) AS channels"
    )
    nodes = plan(social.nearby_co_subscribers(users, block_rows=100)).split("\n")
    made = next(i for i, line in enumerate(nodes) if "Generate" in line)
    assert not any("Exchange" in line for line in nodes[:made])
