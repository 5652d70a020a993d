import random

import xxhash

from geomarts.llm import simhash


def brute_fingerprint(text, size=3):
    ws = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(ws[i : i + size]) for i in range(max(1, len(ws) - size + 1))] if ws else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_equals_bit_count():
    rnd = random.Random(1)
    texts = [" ".join(rnd.choice(["a", "B", "Éa", "d\x85"]) for _ in range(n)) for n in (0, 1, 2, 3, 4, 50)]
    for text in [*texts, None, " \t", "x y z"]:
        assert simhash.fingerprint(text) % (1 << 64) == brute_fingerprint(text)


def test_groups_equal_union_of_close_pairs(spark, monkeypatch):
    rnd = random.Random(2)
    base = [rnd.getrandbits(64) for _ in range(30)] + [0]
    marks = [0]
    for _ in range(400):
        x = rnd.choice(base + marks[-5:])
        for _ in range(rnd.randrange(4)):
            x ^= 1 << rnd.randrange(64)
        marks.append(x)
    rows = [(i, str(m)) for i, m in enumerate(marks)]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    fake = lambda docs, size: docs.selectExpr(
        "doc_id", "CAST(CASE WHEN CAST(text AS decimal(20)) >= 9223372036854775808 THEN CAST(text AS decimal(20)) - 18446744073709551616 ELSE CAST(text AS decimal(20)) END AS bigint) AS fingerprint"
    )
    monkeypatch.setattr(simhash, "fingerprints", fake)
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    group = list(range(len(marks)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(marks):
            for j, b in enumerate(marks):
                if (a ^ b).bit_count() <= 2 and group[j] > group[i]:
                    group[j], changed = group[i], True
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (signed(m), group[i]) for i, m in enumerate(marks)}


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(300))
    rows = [(5, long, "a"), (3, long, "b"), (3, long, "b"), (7, "other words here", "c"), (8, None, "d"), (9, "", "e"), (None, long, "f")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")
    kept = simhash.without_near_duplicates(docs)
    assert kept.schema == docs.schema
    assert sorted(kept.collect(), key=str) == sorted([rows[1], rows[3], rows[4], rows[6]], key=str)
    assert simhash.without_near_duplicates(docs.limit(0)).count() == 0
