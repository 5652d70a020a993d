import random

from geomarts.llm import language

# Made up for the test: two "languages" with their own syllables.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["ber", "schen", "gung", "heit"]}


def prose(rnd, lang, words):
    return " ".join("".join(rnd.choice(SYLLABLES[lang]) for _ in range(rnd.randrange(1, 4))) for _ in range(words))


def test_held_out_texts_and_odd_rows(spark):
    rnd = random.Random(3)
    train = [(i, prose(rnd, lang, 80), lang) for i, lang in enumerate(["aa", "bb"] * 40)] + [(98, None, "aa"), (99, "ka", None)]
    samples = language.language_samples(spark.createDataFrame(train, "doc_id bigint, text string, lang string"))
    assert sorted(samples) == ["aa", "bb"]
    short = spark.createDataFrame([("short text", "cc")], "text string, lang string")
    assert language.language_samples(short) == {"cc": b"short text"}
    test = [(i, prose(rnd, lang, n), lang) for i, (lang, n) in enumerate([("aa", 30), ("bb", 30), ("aa", 5000), ("bb", 20000)] * 5)]
    odd = [(100, None, "aa"), (101, "", "aa"), (102, "123 _ !? \u00bd \u00b2", "aa"), (None, test[0][1], "aa"), (0, test[0][1], "aa")]
    docs = spark.createDataFrame(test + odd, "doc_id bigint, text string, lang_pred string")
    got = language.identify_language(docs, samples).collect()
    assert len(got) == len(docs.collect())
    by_id = {r.doc_id: r for r in got}
    assert all(by_id[i].lang_pred == lang and by_id[i].accepted for i, _, lang in test)
    assert all((by_id[i].lang_pred, by_id[i].score, by_id[i].accepted) == ("und", 0.0, False) for i in (100, 101, 102))
    assert all(0 <= r.score <= 1 for r in got)
    assert language.identify_language(docs, {}).where("lang_pred != 'und'").count() == 0
    assert language.identify_language(docs.limit(0), samples).count() == 0
