import random
import re
from collections import Counter

from geomarts.llm import spelling


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    if len(a) == len(b):
        return a[i + 1 :] == b[i + 1 :]
    a, b = sorted((a, b), key=len)
    return a[i:] == b[i + 1 :]


def brute(words, min_letters=5, min_count=3, min_ratio=2):
    n = {w: c for w, c in Counter(w for w in words if w).items() if c >= min_count and len(w) >= min_letters}
    found = {}
    for w in n:
        others = [o for o in n if near(w, o)]
        best = min(others, key=lambda o: (-n[o], o), default=None)
        found[w] = (best if best and n[best] >= min_ratio * n[w] else None, len(others))
    rows = set()
    for w, (form, count) in found.items():
        root = w
        while found[root][0]:
            root = found[root][0]
        rows.add((w, form, root, n[w], count, n[form] if form else None))
    return rows


def test_equals_comparison_of_all_words(spark):
    rnd = random.Random(5)
    base = ["".join(rnd.choice("abéß") for _ in range(rnd.randrange(4, 9))) for _ in range(60)] + ["x" * 3000, "aaaaa"]
    words = [None, "", "abcd"] * 4
    for _ in range(3000):
        w = rnd.choice(base)
        for _ in range(rnd.choice([0, 0, 0, 1, 2])):
            i = rnd.randrange(len(w))
            w = w[:i] + rnd.choice(["", w[i] * 2, "a", "ÿ", "𝔸"]) + w[i + 1 :]
        words.append(w)
    words += ["chain"] * 40 + ["chainn"] * 20 + ["chainne"] * 10 + ["chaine"] * 3
    table = spark.createDataFrame([(w, "x") for w in words], "word string, key string")
    got = spelling.spelling_variants(table)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == brute(words)
    assert any(r[1] and r[1] != r[2] for r in rows), "some chain of forms"


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_runs_of_letters(spark):
    texts = ["Größe und ÉTUDE, l'été1234 aaaaa×bb÷c Straßen-Bahnen", "", None, "word " * 20000 + "Ending", "naïve🙂coöps"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = Counter(tuple(r) for r in spelling.letter_runs(docs).collect())
    lower = lambda w: "".join(c.lower() if c.isascii() else c for c in w)
    assert got == Counter(
        (i, lower(w)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 5
    )
