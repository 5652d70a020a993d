import random
import re

import pytest

from geomarts.llm import decontamination

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def tokens(text):
    return WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute(text, items, window):
    own = tokens(text)
    hit, found = set(), set()
    for item, body in items:
        ws = tokens(body)
        size = min(window, len(ws))
        for i in range(len(ws) - size + 1 if ws else 0):
            for j in range(len(own) - size + 1):
                if own[j : j + size] == ws[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


@pytest.fixture(scope="module")
def tables(spark):
    rnd = random.Random(4)
    draw = lambda n: " ".join(rnd.choice(["ab", "Ça", "x1", "AB", "q", "é"]) for _ in range(n))
    items = [(i, draw(n)) for i, n in enumerate([12, 5, 4, 3, 7, 6])] + [(6, "Rare"), (7, None), (8, "?!"), (9, "")]
    items += [items[0], (None, "ab ab")]
    texts = [draw(n) for n in (0, 1, 3, 4, 30, 200, 800)] + [None, "", "RARE,rare", "-", items[0][1] + "\n" + items[1][1]]
    docs = [(i, t, "other") for i, t in enumerate(texts)] + [(3, texts[3], "other"), (None, texts[5], "other")]
    return (
        docs,
        items,
        spark.createDataFrame(docs, "doc_id bigint, text string, n_hit string"),
        spark.createDataFrame(items, "item_id bigint, text string"),
    )


@pytest.mark.parametrize("block", [8_000_000, 10])
def test_matches_equal_brute_force(tables, monkeypatch, block):
    docs, items, df, benchmark = tables
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
    got = decontamination.benchmark_matches(df, benchmark, window=4).collect()
    want = [(i, *brute(t, [x for x in items if x[0] is not None], 4)) for i, t, _ in docs]
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted([(r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got], key=key) == sorted(want, key=key)
    assert all(sum(m.n_words for m in r.matches) == r.n_hit for r in got)


def test_removal_keeps_rows_as_they_are(tables, spark):
    docs, items, df, benchmark = tables
    kept = decontamination.without_benchmark(df, benchmark, window=4)
    assert kept.schema == df.schema
    want = [d for d in docs if not brute(d[1], [x for x in items if x[0] is not None], 4)[1]]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, want))
    assert decontamination.without_benchmark(df, benchmark.limit(0)).count() == len(docs)
    assert decontamination.benchmark_matches(df.limit(0), benchmark).count() == 0
