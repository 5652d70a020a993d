"""Spelling variants: words one edit apart, each led to its usual form."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.session import checkpoint_root

MIN_LETTERS = 5
MIN_COUNT = 3
MIN_RATIO = 2
# Letters fall into this many classes.  Fewer make smaller neighbourhoods, more make fewer false candidates.
SYMBOLS = 8

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
_EDITS_AT_ONCE = 1 << 21


def letter_runs(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """doc_id and ``word``: every run of at least ``min_letters`` Latin letters in the texts, A-Z lower-cased."""
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    runs = F.regexp_extract_all(lower, F.lit(f"[a-zÀ-ÿ]{{{min_letters},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def spelling_variants(
    words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, min_ratio: int = MIN_RATIO
) -> DataFrame:
    """Which words are variants of a more frequent word that differs by one letter.

    ``words`` has a row for each occurrence of a ``word``; other columns and NULL words are ignored.  Words of fewer
    than ``min_letters`` code points or ``min_count`` occurrences are left out.  Two words are near if one inserted,
    deleted or replaced code point turns one into the other.

    Output, one row per word: word, form (the near word with most occurrences, ties to the first in code-point order,
    if it has at least ``min_ratio`` times the word's own; else NULL), root (the last word when forms are followed),
    n (occurrences), n_near (near words), form_n (occurrences of the form).

    Letters are reduced to a few symbols, and the reduced words one edit away are looked up among the reduced words of
    the vocabulary; the original strings then decide.  Words of any length take part: edits are made on polynomial
    hashes, so a word has as many short keys as edits and no edited copies.
    """
    checkpoint_root(words.sparkSession)
    counted = words.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = counted.where(F.col("n") >= min_count).checkpoint()
    near = _near_words(counted).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")
    )
    enough = -F.col("best.less") >= min_ratio * F.col("n")
    found = counted.join(near, "word", "left").select(
        "word",
        F.when(enough, F.col("best.other")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, -F.col("best.less")).alias("form_n"),
    )
    found = found.checkpoint()
    roots = _last_forms(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _near_words(counted: DataFrame) -> DataFrame:
    """word, other, other_n: every pair of words one edit apart, in both directions."""
    edits = counted.mapInArrow(_keyed(_neighbourhood, "word", "n"), "word string, n bigint, changed boolean, key bigint")
    reduced = counted.mapInArrow(_keyed(_itself, "other", "other_n"), "other string, other_n bigint, changed boolean, key bigint")
    # Words that reduce to the same symbols find each other from both sides; one meeting is enough.
    once = F.col("changed") | (F.col("word") < F.col("other"))
    pairs = edits.join(reduced.drop("changed"), "key").where(once & (F.levenshtein("word", "other", 1) == 1))
    return pairs.selectExpr(
        "inline(array(struct(word, other, other_n), struct(other AS word, word AS other, n AS other_n)))"
    )


def _itself(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """The key of each reduced word, one per row of symbols."""
    power = np.full(symbols.shape[1], _BASE, np.uint64)
    power[0] = 1
    yield np.arange(len(symbols)), (symbols * np.multiply.accumulate(power)).sum(axis=1), False


def _neighbourhood(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Keys of the reduced words within one edit: (rows, keys, whether the reduced word changes).

    Of two words, one makes the edit that leads to the other: the longer one deletes a symbol (an insertion, seen from
    the shorter), and of two equally long ones that with the smaller symbol replaces it.  A run of equal symbols loses
    its first, so no key is made twice.
    """
    power = np.full(symbols.shape[1], _BASE, np.uint64)
    power[0] = 1
    power = np.multiply.accumulate(power)
    terms = symbols * power
    upto = np.cumsum(terms, axis=1)
    total = upto[:, -1:]
    yield np.arange(len(symbols)), total[:, 0], False
    opens = np.ones(symbols.shape, bool)
    opens[:, 1:] = symbols[:, 1:] != symbols[:, :-1]
    yield np.nonzero(opens)[0], (upto - terms + (total - upto) * _INVERSE)[opens], True
    for symbol in range(2, SYMBOLS + 1):
        smaller = symbols < symbol
        yield np.nonzero(smaller)[0], (total + (np.uint64(symbol) - symbols) * power)[smaller], True


def _keyed(keys: Callable, *names: str) -> Callable:
    """A task that gives each (word, n) the keys that ``keys`` makes of its symbols."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.array(batch.column(0).to_pylist(), object)
            sizes = np.array([len(w) for w in words], np.int64)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                step = max(1, _EDITS_AT_ONCE // (int(size) * SYMBOLS))
                for part in (rows[i : i + step] for i in range(0, len(rows), step)):
                    points = np.frombuffer("".join(words[part]).encode("utf-32-le"), np.uint32).reshape(-1, size)
                    for at, made, changed in keys(points.astype(np.uint64) % np.uint64(SYMBOLS) + np.uint64(1)):
                        taken = batch.take(pa.array(part[at]))
                        flags = pa.array(np.full(len(at), changed))
                        yield pa.RecordBatch.from_arrays(
                            [taken.column(0), taken.column(1), flags, pa.array(made.view(np.int64))],
                            names=[*names, "changed", "key"],
                        )

    return make


def _last_forms(links: DataFrame) -> DataFrame:
    """Follow word -> root until no root has a root of its own, doubling the steps each time."""
    links = links.checkpoint()
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(further, "root", "left_semi").isEmpty():
            return links
        links = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
