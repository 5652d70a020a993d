import random

import pytest

from geomarts.llm.mixing import mix_to_targets

# Made up for the test: three "domains" with words of their own.
VOCABULARY = {d: [f"{d}{i}" for i in range(30)] for d in ("news", "code", "junk")}


def text(rnd, domain, words):
    return " ".join(rnd.choice(VOCABULARY[domain]) for _ in range(words))


def test_expected_totals_match_targets(spark):
    rnd = random.Random(5)
    labelled = [(text(rnd, d, 40), d) for d in VOCABULARY for _ in range(20)] + [(None, "news"), ("x y", None), ("x", "other")]
    kinds = ["news"] * 60 + ["code"] * 10 + ["junk"] * 30
    rows = [(i, text(rnd, d, rnd.randrange(5, 90)), d, 0.0) for i, d in enumerate(kinds)]
    rows += [(200 + i, text(rnd, "news", 20) + " " + text(rnd, "code", 20), "both", 0.0) for i in range(10)]
    rows += [(300, None, "odd", 0.0), (301, " \n", "odd", 0.0), (1, rows[1][1], "news", 0.0), (None, rows[2][1], "news", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, kind string, rate double")
    targets = {"news": 0.6, "code": 0.35, "junk": 0.05, "absent": 0.2}
    got = mix_to_targets(docs, spark.createDataFrame(labelled, "text string, domain string"), targets).collect()
    assert len(got) == len(rows) and all(r.rate >= 0 for r in got)
    total = {d: sum(r.rate * sum(w.startswith(d) for w in (r.text or "").split()) for r in got) for d in VOCABULARY}
    for d in VOCABULARY:
        assert total[d] / sum(total.values()) == pytest.approx(targets[d], abs=0.03)
    assert {r.rate for r in got if r.kind == "odd"} == {1.0}
    empty = spark.createDataFrame([], "text string, domain string")
    assert {r.rate for r in mix_to_targets(docs, empty, targets).collect()} == {1.0}
    assert mix_to_targets(docs.limit(0), spark.createDataFrame(labelled, "text string, domain string"), targets).count() == 0


def test_columns_named_like_working_columns_stay(spark):
    labelled = spark.createDataFrame([("a b", "x"), ("c d", "y")], "text string, domain string")
    rows = [(1, "a b", "p", 7, "q"), (2, "c d", "r", 8, "s")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _id string, _tie int, _rate string")
    got = mix_to_targets(docs, labelled, {"x": 0.5, "y": 0.5})
    assert got.columns == [*docs.columns, "rate"]
    assert sorted(tuple(r)[:-1] for r in got.collect()) == rows
