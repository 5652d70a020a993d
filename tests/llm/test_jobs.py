"""The jobs over a folder of tables: folds, checksums and flags that they add to the operators' results."""

import hashlib
import random
import zlib

import pytest

from geomarts.llm import jobs
from tests.llm.test_repeats import brute_bytes, brute_words

PASSAGE = " ".join(f"shared{i}" for i in range(60))
QUESTION = "What is the name of the river that flows through the old town of Exampleton"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents made up for the test, in two languages; every third insults someone."""
    rnd = random.Random(4)
    words = {"en": "the house and a tree with many green leaves near our river".split(), "de": "das Haus und ein Baum mit vielen Blättern an dem Fluss".split()}
    rows = []
    for i in range(120):
        lang = ("en", "de")[i % 2]
        text = " ".join(rnd.choices(words[lang], k=40)) + (" you stupid idiot" if i % 3 == 0 else "")
        rows.append((i, text + (f" {PASSAGE}" if i % 10 == 0 else "") + (f" {QUESTION}" if i == 7 else ""), lang, "a.example", len(text)))
    rows += [(200, None, None, None, None), (201, "", "en", "a.example", 0), (202, "½ ² 12", "de", None, 6), (203, "word " * 200_000, "en", None, 10**6)]
    root = tmp_path_factory.mktemp("tables")
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i % 3 == 0), 1) for i in range(120)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int, quality int").write.parquet(f"{root}/labels.parquet")
    items = [("q1", QUESTION), ("q0", QUESTION.upper()), ("q2", "nothing of this stands anywhere in the corpus at all, or so we hope")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return str(root), rows


def fold(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts


def test_removed_passages_by_checksum(spark, folder):
    root, rows = folder
    short = [(i, text) for i, text, *_ in rows if i != 203]
    got = {r.doc_id: tuple(r[1:]) for r in jobs.repeated_passages(spark, root).collect()}
    assert got.pop(203)[0] == 200_000
    assert got == {i: (n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, (text, n, gone) in brute_words(short, 13).items()}
    got = {r.doc_id: tuple(r[1:]) for r in jobs.repeated_bytes(spark, root).collect()}
    assert got.pop(203)[:3] == (10**6, 10**6 - 5, 1)
    assert got == {i: (n, gone, runs, hashlib.sha256(kept).hexdigest()) for i, (kept, n, gone, runs) in brute_bytes(short, 100).items()}


def test_leaked_items_by_checksum(spark, folder):
    got = {r.doc_id: r for r in jobs.benchmark_leaks(spark, folder[0]).collect()}
    assert [i for i, r in got.items() if r.contaminated] == [7]
    assert (got[7].n_hit, got[7].n_items) == (len(QUESTION.split()), 2)
    assert got[7].items_sha256 == hashlib.sha256(b"q0,q1").hexdigest()
    assert got[200].items_sha256 == hashlib.sha256(b"").hexdigest()


def test_languages_of_held_out_documents(spark, folder):
    root, rows = folder
    got = {r.doc_id: r for r in jobs.document_languages(spark, root).collect()}
    assert {i: r.held_out for i, r in got.items()} == {r[0]: fold(r[0], 3) == 1 for r in rows}
    assert all(got[i].lang_pred == ("en", "de")[i % 2] for i in range(120))
    assert {got[i].lang_pred for i in (200, 201, 202)} == {"und"}
    assert all(0 <= r.score <= 1 for r in got.values())


def test_toxicity_of_held_out_documents(spark, folder):
    root, rows = folder
    got = {r.doc_id: r for r in jobs.toxicity_scores(spark, root).collect()}
    assert {i: r.held_out for i, r in got.items()} == {r[0]: fold(r[0], 5) == 0 for r in rows}
    assert all(r.predicted == int(r.score >= 0.5) and 0 <= r.score <= 1 for r in got.values())
    assert all(got[i].predicted == int(i % 3 == 0) for i in range(120))
