import random

import numpy as np

from geomarts.llm import toxicity

# Made up for the test: neutral filler, and insults that only toxic texts hold.
FILLER = [f"word{i}" for i in range(80)]
INSULTS = ["blorgish", "blorgal", "snarvel"]


def labelled(rnd, count):
    rows = []
    for i in range(count):
        toxic = i % 4 == 0
        own = [rnd.choice(FILLER) for _ in range(rnd.randrange(5, 60))]
        if toxic:
            own += rnd.choices(INSULTS, k=2)
        # One group is mentioned mostly in toxic texts, as in real comment data.
        if rnd.random() < (0.6 if toxic else 0.05):
            own.append("muslims")
        rnd.shuffle(own)
        rows.append((i, " ".join(own), int(toxic)))
    return rows


def test_held_out_accuracy_fairness_and_odd_rows(spark):
    rnd = random.Random(8)
    rows = labelled(rnd, 600)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")
    labels = [(i, t) for i, _, t in rows] + [(0, 1), (1, None), (None, 1), (9999, 1)]
    labels = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    test = labelled(rnd, 200)
    odd = [(1000, None), (1001, ""), (1002, "muslims"), (1003, "christians"), (1004, "word1 blorgent " * 30_000), (3, test[3][1])]
    held = spark.createDataFrame([r[:2] for r in test] + odd, "doc_id bigint, text string").selectExpr("*", "1 AS score")
    got = [tuple(r) for r in toxicity.score_toxicity(held, model).collect()]
    assert len(got) == 206 and all(0 <= s <= 1 for _, s in got)
    score = dict(got)
    assert np.mean([(score[i] >= 0.5) == bool(t) for i, _, t in test]) > 0.98
    assert score[1000] == score[1001] < 0.5 and score[1002] < 0.5
    assert abs(score[1002] - score[1003]) < 0.2
    kept = toxicity.without_toxic(held, model)
    assert kept.schema == held.schema
    assert {r.doc_id for r in kept.collect()} == {i for i, s in got if s < 0.5}
    none = toxicity.train_toxicity(docs, labels.limit(0))
    assert toxicity.score_toxicity(docs, none).where("score >= 0.5").count() == 0


def test_counterfactual_swaps_identity_terms():
    assert toxicity.counterfactual("Women and Muslims, womenfolk") == "men and christians, womenfolk"
