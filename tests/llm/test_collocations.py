import random
import re
from collections import Counter, defaultdict

from geomarts.llm import collocations


def brute(docs, min_count, percent, top):
    total, f = Counter(), defaultdict(Counter)
    for lang, text in docs:
        lang = lang or "und"
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = [w for w in re.split(r"[ \t]+", piece) if w]
            total[lang] += len(words)
            for size in (1, 2, 3):
                f[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, counts in f.items():
        found = []
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        for p, a in frequent.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and inside(q) and 100 * b >= percent * a for q, b in frequent.items()):
                continue
            cuts = [(10**6 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return rows


def test_equals_counting_by_hand(spark):
    rnd = random.Random(3)
    words = ["A", "b", "c.", "É", "d,", "e", "f\n", "a", "the", "the", "the", "1 x", "\x01", "g\tH", "漢字"]
    docs = [(rnd.choice(["en", "de", None, "en"]), "  ".join(rnd.choices(words, k=rnd.randrange(60)))) for _ in range(400)]
    docs += [("en", None), ("en", ""), ("fr", " .. "), ("fr", "New York City"), ("xx", "one two three one " * 30000)]
    docs += [("fr", "in New York City! York")] * 12
    table = spark.createDataFrame([(i, *d, "x") for i, d in enumerate(docs)], "doc_id bigint, lang string, text string, rank string")
    for least, percent, top in ((10, 50, 2000), (3, 80, 25)):
        got = collocations.collocations(table.repartition(7), least, percent, top)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(tuple(r) for r in got.collect()) == sorted(brute(docs, least, percent, top))


def test_counts_beyond_64_bits(spark):
    count = 3 * 10**12
    row = spark.createDataFrame([(count, count + 1, count + 2)], "a bigint, l bigint, r bigint")
    assert row.select(collocations._score("l", "r")).first()[0] == 10**6 * count**2 // ((count + 1) * (count + 2))


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
