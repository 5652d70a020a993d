"""Readers, the event store and exports on rows built by the tests."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from geomarts.operators import events as ev
from geomarts.plans import export
from geomarts.schemas import STORE_COLUMNS, STORE_SCHEMA
from geomarts.sources import json_lines
from geomarts.sources.cities import read_cities_csv, zones_from_cities
from geomarts.sources.store import EventStore

D = dt.date(2022, 6, 22)


def lines_df(spark, lines):
    return spark.createDataFrame([(D, s) for s in lines], "date date, line string")


def test_json_lines_accept_exactly_one_object(spark):
    # Made-up feed lines covering the accepted and rejected shapes.
    good = [
        '{"event":{"message_from":"12","message_id":5,"message":"caf\\u00e9","user":" 7"},"event_type":"message","lat":-30.5,"lon":150}',
        '{"event":{"message_from":12.5,"message":7,"message_id":"x"},"lat":"2","client":"web"}',
        '{"event":"not an object","event_type":"reaction"}',
        '  {"event_type":"subscription"}  ',
        "{}",
    ]
    bad = ["", "   ", '{"event":{"message_from":1}', '{"a":1} {"b":2}', '{"a":1} xyz', "[1]", '"text"', "null",
           "{'event':{}}"]
    df = lines_df(spark, good + bad)
    accepted = json_lines.parse_lines(df).collect()
    rejected = sorted(r["line"] for r in json_lines.quarantined_lines(df).collect())
    assert len(accepted) == len(good)
    assert rejected == sorted(bad)
    by_type = {r["event_type"]: r for r in accepted}
    m = by_type["message"]
    assert (m["message_from"], m["message_id"], m["message"], m["user"], m["lat"], m["lon"]) == (12, 5, "café", " 7", -30.5, 150.0)
    odd = [r for r in accepted if r["event_type"] is None and r["message_from"] is None and r["lat"] is None]
    assert any(r["message_id"] is None and r["message"] is None for r in odd)
    assert by_type["reaction"]["message"] is None


def store_rows(spark, rows):
    full = []
    for day, etype, mid in rows:
        full.append(tuple([None] * 4 + [mid] + [None] * 6 + [etype, None, None, day]))
    return spark.createDataFrame(full, STORE_SCHEMA)


@pytest.mark.parametrize("in_order", [True, False])
def test_days_that_lie_together_are_written_without_a_shuffle(spark, tmp_path, monkeypatch, in_order):
    days = [dt.date(2022, 4, 1) + dt.timedelta(days=n) for n in range(40)]
    cells = [(day, f"type {n % 3}", n) for day in days for n in range(30)]
    if not in_order:
        cells.sort(key=lambda cell: (cell[2], cell[0]))
    rows = spark.createDataFrame(spark.sparkContext.parallelize(cells, 10), "date date, event_type string, message_id bigint")
    rows = rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast(STORE_SCHEMA[c].dataType).alias(c) for c in STORE_COLUMNS])
    hints, hint = [], type(rows).hint
    monkeypatch.setattr(type(rows), "hint", lambda self, name, *by: hints.append(name) or hint(self, name, *by))
    store = EventStore(spark, str(tmp_path / "store"))
    assert store.load(rows, days) == days
    assert hints == ([] if in_order else ["rebalance"])
    assert sorted((r["date"], r["event_type"], r["message_id"]) for r in store.read().collect()) == sorted(cells)
    assert len(list((tmp_path / "store").glob("date=*/event_type=*/*.parquet"))) <= 4 * (10 + 40 * 3)


def test_store_reload_replaces_the_whole_day_only(spark, tmp_path):
    d1, d2 = dt.date(2022, 4, 1), dt.date(2022, 4, 2)
    first = store_rows(spark, [(d1, "message", 1), (d1, "reaction", 2), (d1, None, 3), (d2, "message", 4), (d2, "reaction", 5)])
    store = EventStore(spark, str(tmp_path / "store"))
    assert store.load(first) == [d1, d2]
    again = store_rows(spark, [(d1, "message", 1), (d1, "message", 6)])  # re-delivery without reactions
    store.load(again)
    got = sorted((r["date"], r["event_type"], r["message_id"]) for r in store.read().collect())
    assert got == [(d1, "message", 1), (d1, "message", 6), (d2, "message", 4), (d2, "reaction", 5)]
    assert [r["message_id"] for r in store.read("reaction").collect()] == [5]
    assert store.is_committed(d1) and store.load(again, resume=True) == []


def test_store_takes_only_deliveries_it_does_not_hold(spark, tmp_path):
    d1, d2 = D, D + dt.timedelta(days=1)
    rows = store_rows(spark, [(d1, "message", 1), (d2, "message", 2)])
    store = EventStore(spark, str(tmp_path / "store"))
    assert store.load(rows, deliveries={d1: "a", d2: "b"}) == [d1, d2]
    assert store.load(rows, deliveries={d1: "a", d2: "b"}) == []
    assert store.load(store_rows(spark, [(d1, "message", 3)]), deliveries={d1: "c", d2: "b"}) == [d1]
    assert sorted(r["message_id"] for r in store.read().collect()) == [2, 3]
    assert store.holds(d1, "c") and not store.holds(d1, "a")


def test_store_keeps_null_types_and_repeats(spark, tmp_path):
    rows = store_rows(spark, [(D, None, 1), (D, None, 1), (D, "message", 2)])
    store = EventStore(spark, str(tmp_path / "store"))
    store.load(rows)
    got = sorted((r["event_type"] or "", r["message_id"]) for r in store.read().collect())
    assert got == [("", 1), ("", 1), ("message", 2)]


def test_cities_csv_with_cr_records_and_decimal_commas(spark, tmp_path):
    p = tmp_path / "geo.csv"
    p.write_bytes("id;city;geo_lat;geo_lon;timezone\r1;Alpha ;-1,5;151,2;Australia/Sydney\r2;Rāyan;-33,865;121,511;Australia/Perth\r".encode())
    z = {r["zone_key"]: r for r in zones_from_cities(read_cities_csv(spark, str(p))).collect()}
    assert (z[1]["city"], z[1]["lat"], z[1]["lon"]) == ("Alpha", -1.5, 151.2)
    assert (z[2]["city"], z[2]["lat"]) == ("Rāyan", -33.865)


def test_csv_export_round_trip(spark, tmp_path):
    mart = spark.createDataFrame(
        [(1, "Rāyan", None, 2, ["A", "Rāyan"], dt.datetime(2022, 5, 1, 10, 0, 0, 123456)),
         (2, "B", "", 1, ["B"], None)],
        "user_id bigint, act_city string, home_city string, travel_count bigint, travel_array array<string>, t timestamp_ntz",
    )
    path = str(tmp_path / "out")
    export.export_csv(mart, path)
    export.export_csv(mart, path)  # a second export replaces the first
    files = [f for f in (tmp_path / "out").iterdir() if f.name.endswith(".csv")]
    assert len(files) == 1 and files[0].read_text(encoding="utf-8").startswith("user_id,")
    back = {r["user_id"]: r for r in export.read_csv_export(spark, path, export.csv_schema(mart)).collect()}
    assert back[1]["travel_array"] == '["A","Rāyan"]' and back[1]["home_city"] is None
    assert back[1]["t"] == dt.datetime(2022, 5, 1, 10, 0, 0, 123456)
    assert back[2]["t"] is None
    # The file keeps empty text apart from NULL: NULL is an empty field, empty text is quoted.
    lines = files[0].read_text(encoding="utf-8").splitlines()
    assert any(ln.startswith('2,B,"",') for ln in lines) and any(ln.startswith("1,Rāyan,,") for ln in lines)


def test_dedupe_keeps_later_redelivery_separate(spark):
    rows = store_rows(spark, [(D, "message", 1), (D, "message", 1), (D + dt.timedelta(days=1), "message", 1)])
    assert ev.dedupe(rows).count() == 2


def test_subscription_sample_is_repeatable_and_near_fraction(spark):
    n = 20000
    flat = spark.range(n).select(
        F.lit("subscription").alias("event_type"), F.lit(D).alias("date"), F.col("id").alias("user_id"),
        F.lit(None).cast("timestamp_ntz").alias("event_ts"), (F.col("id") % 7).alias("channel_id"),
    )
    a = {tuple(r) for r in ev.subscription_sample(flat, 0.1, 5).collect()}
    b = {tuple(r) for r in ev.subscription_sample(flat.repartition(7).orderBy(F.rand()), 0.1, 5).collect()}
    assert a == b
    assert abs(len(a) - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1
    assert a != {tuple(r) for r in ev.subscription_sample(flat, 0.1, 6).collect()}


def test_store_columns_order():
    assert STORE_COLUMNS[-4:] == ["event_type", "lat", "lon", "date"]


@pytest.mark.parametrize("name", ["zone_active_users_approx", "zone_distance_quantiles"])
def test_approximations_within_tolerance(spark, data_dir, name):
    from geomarts.plans import jobs
    from geomarts.plans.lake import Lake

    folder = f"{data_dir}/sf0.001"
    got = getattr(jobs, name)(spark, folder).collect()
    near = Lake(spark, folder).nearest.where((F.col("event_type") == "message") & F.col("city").isNotNull())
    if name == "zone_active_users_approx":
        exact = {(r[0], r[1]): r[2] for r in near.where(F.col("user_id").isNotNull()).groupBy(
            F.trunc("date", "month"), "city").agg(F.count_distinct("user_id")).collect()}
        assert len(got) == len(exact)
        for r in got:
            assert abs(r["users_estimate"] - exact[(r["month"], r["zone_id"])]) <= 0.05 * exact[(r["month"], r["zone_id"])]
    else:
        per_city = {}
        for r in near.select("city", "distance_km").collect():
            per_city.setdefault(r[0], []).append(r[1])
        assert len(got) == len(per_city)
        for r in got:
            vals = sorted(per_city[r["city"]])
            assert r["messages"] == len(vals)
            for q, est in ((0.5, r["median_km"]), (0.9, r["p90_km"])):
                exact = vals[max(0, math.ceil(q * len(vals)) - 1)]
                assert abs(est - exact) <= 0.02 * exact + 1e-12


def test_shared_base_is_rebuilt_when_inputs_change(spark, data_dir, tmp_path):
    import shutil
    import time

    from geomarts.plans.lake import TABLES, Lake

    folder = tmp_path / "landing"
    folder.mkdir()
    for t in TABLES:
        shutil.copyfile(f"{data_dir}/sf0.001/{t}.parquet", folder / f"{t}.parquet")
    first = Lake.shared(spark, str(folder))
    assert Lake.shared(spark, str(folder)) is first
    time.sleep(1.1)
    shutil.copyfile(f"{data_dir}/sf0.01/cities.parquet", folder / "cities.parquet")
    assert Lake.shared(spark, str(folder)) is not first


def test_town_file_with_quoted_fields_and_bare_carriage_returns(spark, tmp_path):
    from geomarts.sources import cities

    text = 'id;city;geo_lat;geo_lon;timezone\r1;" The ""X""; é ";-33,5;151,25;Australia/Sydney\r2;Plain;1;2;UTC\r'
    (tmp_path / "towns.csv").write_bytes(text.encode())
    got = cities.zones_from_cities(cities.read_cities_csv(spark, str(tmp_path / "towns.csv"))).collect()
    assert [tuple(r) for r in got] == [(1, 'The "X"; é', -33.5, 151.25, "Australia/Sydney"), (2, "Plain", 1.0, 2.0, "UTC")]


def test_exported_route_reads_as_json_in_standard_csv(spark, tmp_path):
    import csv
    import json

    from geomarts.plans import export

    export.export_csv(spark.createDataFrame([(1, ["A \"q\"", "B, c"], None)], "u int, r array<string>, n string"), str(tmp_path / "m"))
    (part,) = (tmp_path / "m").glob("part-*")
    with part.open(newline="") as file:
        (row,) = csv.DictReader(file)
    assert json.loads(row["r"]) == ['A "q"', "B, c"] and row["n"] == ""


def test_history_is_deduplicated_without_shuffling_whole_rows(spark):
    day = dt.date(2024, 1, 1)

    def row(message, lat, date=day):
        return (None, message, *[None] * 9, "message", lat, None, date)

    # Made-up messages; 0.0 and -0.0 are the same position.
    rows = [row("a", 1.0), row("a", 1.0), row("b", 0.0), row("b", -0.0), row("c", None), row("c", None, None), row(None, 2.0)]
    events = spark.createDataFrame(rows, STORE_SCHEMA)
    want = sorted(map(str, ev.dedupe(events).collect()))
    assert len(want) == 5
    found = ev.dedupe_history(events)
    assert sorted(str(r).replace("-0.0", "0.0") for r in found.collect()) == [w.replace("-0.0", "0.0") for w in want]
    assert sorted(map(str, ev.dedupe_history(events, most_repeated=1).collect())) == want
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    distinct = spark.createDataFrame([row(str(i), 1.0) for i in range(50)], STORE_SCHEMA)
    assert ev.dedupe_history(distinct).count() == 50


def test_days_are_written_once_with_their_lines(spark, data_dir, monkeypatch):
    from geomarts.plans import jobs
    from geomarts.plans.lake import Lake

    lake, written = Lake(spark, f"{data_dir}/sf0.001"), []
    replaced = EventStore.write_day
    monkeypatch.setattr(EventStore, "write_day", lambda self, rows, day, name=None: (written.append(day), replaced(self, rows, day, name)))
    store = jobs._current_store(lake, name="written-once")
    again = lake.deliveries[1]
    assert sorted(written) == sorted(again)
    assert store.read().exceptAll(lake.current).isEmpty() and lake.current.exceptAll(store.read()).isEmpty()
