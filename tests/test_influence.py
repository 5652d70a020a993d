"""Structure of the contact graph against brute force on small graphs with a hub."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from geomarts.operators import influence, mobility
from tests.test_operators import GEO_SCHEMA


def graph():
    """A hub that writes to all, who write to a few at random; repeats, loops and missing ends."""
    rnd = random.Random(8)
    sent = [(0, i) for i in range(1, 40)] + [(rnd.randrange(1, 40), rnd.randrange(1, 40)) for _ in range(70)]
    return sent + [(3, 0), (4, 0), (4, 0), (50, 51), (7, 7)]


def test_triangles_equal_brute_force(spark):
    pairs = {tuple(sorted(p)) for p in graph() if p[0] != p[1]}
    friends = {u: {v for p in pairs if u in p for v in p} - {u} for u in {u for p in pairs for u in p}}
    want = {}
    for u, near in friends.items():
        n = sum(tuple(sorted(p)) in pairs for p in itertools.combinations(near, 2))
        want[u] = (len(near), n, n / (len(near) * (len(near) - 1) / 2) if len(near) > 1 else None)
    contacts = spark.createDataFrame(sorted(pairs), "user_left bigint, user_right bigint")
    for block_rows in (2, 1024):
        got = {r[0]: tuple(r[1:]) for r in influence.contact_triangles(contacts, block_rows).collect()}
        assert got == want
    assert influence.contact_triangles(contacts.limit(0)).count() == 0


def test_influence_solves_its_equation(spark):
    links = sorted({p for p in graph() if p[0] != p[1]})
    users = sorted({u for p in links for u in p})
    n, at = len(users), {u: i for i, u in enumerate(users)}
    flow = np.zeros((n, n))
    for s, r in links:
        flow[at[r], at[s]] = 1 / sum(p[0] == s for p in links)
    flow[:, flow.sum(axis=0) == 0] = 1 / n
    exact = np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))
    rows = [("message", s, r) for s, r in graph()] + [("message", 1, None), ("message", None, 1), ("reaction", 60, 61)]
    flat = spark.createDataFrame(rows, "event_type string, user_id bigint, peer_id bigint")
    got = influence.contact_influence(flat, links_per_part=8).collect()
    assert sorted(r.user_id for r in got) == users
    assert {r.user_id: r.senders for r in got} == {u: sum(p[1] == u for p in links) for u in users}
    assert [r.influence for r in sorted(got)] == pytest.approx(exact, rel=1e-3)
    assert influence.contact_influence(flat.limit(0)).count() == 0


def test_round_trips_end_exactly_at_the_limit(spark):
    start = dt.datetime(2024, 1, 1)

    def visits(user, *steps):
        return [
            (user, i, start.date(), None, start + dt.timedelta(hours=h, microseconds=us), 0.0, 0.0, city, "UTC")
            for i, (city, h, us) in enumerate(steps)
        ]

    rows = [
        # The stay in A ends at hour 5: back after exactly a day, and the way B, A, B is in time as well.
        *visits(1, ("A", 0, 0), ("A", 5, 0), ("B", 20, 0), ("A", 29, 0), ("B", 40, 0)),
        # A microsecond too late.
        *visits(2, ("A", 0, 0), ("B", 1, 0), ("A", 24, 1)),
        # Back through a third town, and one town only.
        *visits(3, ("A", 0, 0), ("B", 1, 0), ("C", 2, 0), ("A", 3, 0)),
        *visits(4, ("A", 0, 0), ("A", 1, 0)),
        *visits(5, ("C", 0, 0), ("A", 1, 0), ("C", 24, 0)),
    ]
    got = mobility.commuter_pairs(spark.createDataFrame(rows, GEO_SCHEMA), days=1).collect()
    assert sorted(map(tuple, got)) == [("A", "B", 2, 1), ("A", "C", 1, 1)]
