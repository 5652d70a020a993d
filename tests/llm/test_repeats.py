import random

import pytest

from geomarts.llm import repeats
from geomarts.llm.repeated_bytes import without_repeated_bytes
from geomarts.llm.repeated_passages import without_repeated_passages


def corpus(seed):
    """Texts that share passages of many lengths, with copies, runs of one letter and odd rows."""
    rnd = random.Random(seed)
    vocabulary = [f"w{i}é" for i in range(40)] + ["A", "a"]
    shared = [[rnd.choice(vocabulary) for _ in range(n)] for n in (4, 5, 6, 8, 13, 30)]
    texts = []
    for _ in range(40):
        own = []
        for _ in range(rnd.randrange(6)):
            own += [rnd.choice(vocabulary) for _ in range(rnd.randrange(12))] + rnd.choice(shared)
        texts.append(rnd.choice([" ", "\n", "  "]).join(own))
    texts += [texts[3], texts[3], None, "", "x" * 70, "x" * 90, " \t", "q r"]
    rnd.shuffle(texts)
    return list(enumerate(texts))


def brute_bytes(rows, length):
    seen, out = set(), {}
    for i, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for j in range(len(data) - length + 1):
            if data[j : j + length] in seen:
                gone[j : j + length] = [True] * length
            seen.add(data[j : j + length])
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (bytes(b for b, g in zip(data, gone, strict=True) if not g), len(data), sum(gone), runs)
    return out


def brute_words(rows, length):
    seen, out = set(), {}
    for i, text in rows:
        data = (text or "").encode().split()
        gone, own = [False] * len(data), set()
        for j in range(len(data) - length + 1):
            if tuple(data[j : j + length]) in seen:
                gone[j : j + length] = [True] * length
            own.add(tuple(data[j : j + length]))
        seen |= own
        out[i] = (b" ".join(w for w, g in zip(data, gone, strict=True) if not g).decode(), len(data), sum(gone))
    return out


@pytest.mark.parametrize("block", [2 << 20, 50])
def test_repeated_bytes_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block)
    rows = corpus(block)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'x' AS begins").repartition(5)
    got = without_repeated_bytes(docs, 30).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got} == brute_bytes(rows, 30)


@pytest.mark.parametrize("length", [6, 13])
def test_repeated_passages_equal_brute_force(spark, length):
    rows = corpus(length)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'x' AS id").repartition(5)
    got = without_repeated_passages(docs, length).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in got} == brute_words(rows, length)


def test_repeated_and_missing_ids(spark):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(None, text), (4, text), (4, text), (2, "other"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    size = len(text)
    got = sorted((str(r.doc_id), r.n_bytes, r.n_removed) for r in without_repeated_bytes(docs).collect())
    assert got == [("2", 0, 0), ("2", 5, 0), ("4", size, 0), ("4", size, 0), ("None", size, size)]
    got = sorted((str(r.doc_id), r.n_words, r.n_removed) for r in without_repeated_passages(docs).collect())
    assert got == [("2", 0, 0), ("2", 1, 0), ("4", 40, 0), ("4", 40, 0), ("None", 40, 40)]
    assert without_repeated_bytes(docs.limit(0)).count() == without_repeated_passages(docs.limit(0)).count() == 0


def test_tasks_are_told_of_the_most_frequent_parts_only(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", 2)
    monkeypatch.setattr(repeats, "SAMPLE", 1)
    monkeypatch.setattr(repeats, "MOST_PARTS", 5)
    rows = [(i, f"a b c d e f g h i j {i}" + " k l m n o p" * (i % 2)) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert len(repeats.frequent_parts(repeats.keyed(docs), repeats.Windows(6, 4, True, False))) == 5
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in without_repeated_passages(docs, 6).collect()}
    assert got == brute_words(rows, 6)


@pytest.mark.parametrize("of_words", [False, True])
def test_no_crowd_meets_around_a_frequent_line(spark, monkeypatch, of_words):
    monkeypatch.setattr(repeats, "CROWD", 20)
    monkeypatch.setattr(repeats, "SAMPLE", 1)
    rnd = random.Random(5)
    line = " ".join(f"menu{i}" for i in range(9))

    def own():
        return " ".join(str(rnd.random()) for _ in range(6))

    rows = [(i, f"{own()} {line} {own()}" + f" {line} {line}" * (i % 3)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(100)
    windows = repeats.Windows(6, 4, True, False) if of_words else repeats.Windows(30, 24, False, True)
    keyed = repeats.keyed(docs)
    ask = repeats._ask(windows, repeats.frequent_parts(keyed, windows))
    asked = keyed.mapInArrow(ask, "key bigint, text bigint, id bigint, tie int, place bigint").where("text != 0")
    texts = asked.groupBy("key").agg({"text": "approx_count_distinct"}).toDF("key", "texts")
    assert texts.agg({"texts": "max"}).first()[0] <= 25
    if of_words:
        got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in without_repeated_passages(docs, 6).collect()}
        assert got == brute_words(rows, 6)
    else:
        got = without_repeated_bytes(docs, 30).collect()
        assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got} == brute_bytes(rows, 30)
