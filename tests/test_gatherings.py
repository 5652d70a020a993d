"""Gathering places and encounters against brute force on small crowds."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from geomarts.operators.components import component_labels
from tests.test_operators import GEO_SCHEMA

DAY = dt.datetime(2024, 1, 1)
METRE = 180 / math.pi / 6_371_000


def km(a, b):
    (p1, l1), (p2, l2) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    root = math.sqrt(math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2)
    return 2 * 6371.0 * math.asin(min(1.0, root))


def geocoded(spark, rows):
    """rows: (user, seconds after midnight or None, lat, lon)"""
    full = []
    for i, (user, second, lat, lon) in enumerate(rows):
        ts = None if second is None else DAY + dt.timedelta(seconds=second)
        full.append((user, i, DAY.date(), ts, ts or DAY, lat, lon, "A", "UTC"))
    return spark.createDataFrame(full, GEO_SCHEMA)


def brute_places(rows, radius, least):
    at = {}
    for user, _, lat, lon in rows:
        at.setdefault((lat, lon), []).append(user)
    near = {s: [t for t in at if km(s, t) <= radius] for s in at}
    busy = {s for s in at if len({u for t in near[s] for u in at[t]}) >= least}
    out = []
    while busy:
        place, todo = set(), [busy.pop()]
        while todo:
            place.add(s := todo.pop())
            fresh = busy.intersection(near[s])
            busy -= fresh
            todo += fresh
        main = min(place, key=lambda s: (-len(set(at[s])), -len(at[s]), s))
        sent = [u for s in place for u in at[s]]
        out.append((*main, "A", len(place), len(set(sent)), len(sent)))
    return sorted(out)


def test_size_estimates_do_not_grow_with_the_rounds_of_a_long_chain(spark):
    chain = spark.range(3000).selectExpr("id AS a", "id + 1 AS b")
    labels = component_labels(chain)
    assert len(str(labels._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 40
    assert labels.agg(F.count("id"), F.max("component_id")).first() == (3001, 0)
