import math

import numpy as np
import pytest

from geomarts.llm import cover_tree


def brute(rows, threshold):
    units = []
    for vec, label, v in rows:
        x = None if v is None or vec is None or label is None or None in v else np.array(v, float)
        fine = x is not None and len(x) and np.isfinite(x).all() and x.any()
        units.append(x / np.linalg.norm(x) if fine else None)
    link = lambda i, j: (
        i != j and units[i] is not None and units[j] is not None and rows[i][1] == rows[j][1]
        and len(units[i]) == len(units[j]) and units[i] @ units[j] >= threshold
    )
    near = [[j for j in range(len(rows)) if link(i, j)] for i in range(len(rows))]
    out = []
    for i, (vec, _, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            fresh = set(near[todo.pop()]) - seen
            seen |= fresh
            todo += fresh
        least = min((rows[j][0] for j in seen), default=None) if vec is not None else None
        out.append((vec, len(near[i]), least, None if vec is None else vec == least))
    return sorted(out, key=str)


@pytest.mark.parametrize(("sample", "block"), [(2048, 2048), (40, 16)])
def test_links_equal_brute_force(spark, monkeypatch, sample, block):
    monkeypatch.setattr(cover_tree, "SAMPLE", sample)
    monkeypatch.setattr(cover_tree, "BLOCK", block)
    rnd = np.random.default_rng(sample)
    rows = []
    for label in (1, 2, None):
        for centre in rnd.normal(size=(12, 6)):
            for _ in range(rnd.integers(1, 12)):
                rows.append((len(rows), label, [float(x) for x in np.float32(centre + rnd.normal(size=6) * 0.25)]))
    first = rows[0][2]
    rows += [(1000 + i, 1, first) for i in range(50)] + [(2000, 1, [2 * x for x in first]), (2001, 1, first[:5])]
    rows += [(3000, 1, None), (3001, 1, []), (3002, 1, [0.0] * 6), (3003, 1, [math.nan] + first[1:]), (3004, 1, [None] + first[1:])]
    rows += [(3005, 1, [math.inf] + first[1:]), (None, 1, first), (5, 1, rows[5][2]), (3006, 2, [-x for x in first])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<float>").selectExpr("*", "'x' AS node")
    got = cover_tree.near_duplicate_vectors(vectors.repartition(4)).collect()
    assert sorted(map(tuple, got), key=str) == brute(rows, 0.93)
    assert cover_tree.near_duplicate_vectors(vectors.limit(0)).count() == 0
