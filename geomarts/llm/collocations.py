"""Collocations: phrases of two and three words that occur together more often than their parts suggest."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomarts.llm.text import LOWER, Chunk, byte_set, chunks, mixed, range_hashes
from geomarts.session import checkpoint_root

MIN_COUNT = 10
TOP = 2000
# A phrase goes if a longer one makes up this percentage of its occurrences.
SUBSUMED_PERCENT = 50
# Scores are whole millionths.
SCALE = 1_000_000

# The next words of a prefix are dealt to so many parts, so that a prefix found everywhere is not one task's work.
_PARTS = 64
# A task packs its stripes into so many rows for each few megabytes of text, or four for each shuffle partition.
_LEAST_BUCKETS = 4096
_CHUNK_BYTES = 6 << 20
# . , ; : ! ? and line feed to carriage return end a piece; blank and tab only end a word.
_ENDS_PIECE = byte_set(*((ord(c), ord(c)) for c in ".,;:!?"), (0x0A, 0x0D))
_IN_WORD = ~(_ENDS_PIECE | byte_set((0x20, 0x20), (0x09, 0x09)))


def collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, subsumed_percent: int = SUBSUMED_PERCENT, top: int = TOP
) -> DataFrame:
    """The strongest phrases of each language.

    Words are what blanks and tabs separate, A-Z lower-cased; a phrase never crosses ``.,;:!?`` or a line end.  A
    phrase of two or three words needs ``min_count`` occurrences.  It is cut into two parts, and the score is its
    squared count over the product of the counts of its parts, in whole millionths; with three words the weaker cut
    counts, or the first if both are equal.  Phrases of which a longer one makes up ``subsumed_percent`` are left out.

    Output, at most ``top`` rows per lang (NULL is ``und``): lang, rank, phrase, a (its occurrences), l and r (those of
    its parts), n (words of the language), score; ordered by score, a (both descending) and phrase.  NULL and empty
    texts have no words; repeated rows count as often as they stand; other columns are ignored.
    """
    grown = stripes(docs, min_count).checkpoint()
    words = grown.groupBy("lang", "x").agg(F.sum("n").alias("n")).checkpoint()
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    pairs = grown.where("y IS NOT NULL").groupBy("lang", "x", "y").agg(F.sum("n").alias("a")).checkpoint()
    triples = grown.where("z IS NOT NULL").select("lang", "x", "y", "z", F.col("n").alias("a"))
    longest = (
        triples.selectExpr("lang", "a", "inline(array(struct(x AS x, y AS y), struct(y AS x, z AS y)))")
        .groupBy("lang", "x", "y").agg(F.max("a").alias("longer"))
    )

    def count(of: DataFrame, name: str, **keys: str) -> DataFrame:
        return of.select("lang", *(F.col(old).alias(new) for old, new in keys.items()), F.col("n" if of is words else "a").alias(name))

    two = pairs.join(longest, ["lang", "x", "y"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < subsumed_percent * F.col("a"))
    )
    two = two.join(count(words, "l", x="x"), ["lang", "x"]).join(count(words, "r", x="y"), ["lang", "y"])
    two = two.select("lang", F.concat_ws(" ", "x", "y").alias("phrase"), "a", "l", "r", _score("l", "r").alias("score"))
    three = triples.join(count(words, "l1", x="x"), ["lang", "x"]).join(count(words, "r2", x="z"), ["lang", "z"])
    three = three.join(count(pairs, "l2", x="x", y="y"), ["lang", "x", "y"])
    three = three.join(count(pairs, "r1", x="y", y="z"), ["lang", "y", "z"])
    cuts = [
        F.struct(_score(f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"))
        for k in (1, 2)
    ]
    three = three.select("lang", F.concat_ws(" ", "x", "y", "z").alias("phrase"), "a", F.least(*cuts).alias("cut"))
    found = two.unionByName(three.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    # The best of each part of a language first, so that no task ranks all its phrases.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    best = found.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(_PARTS)))
    for place in (["lang", "part"], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*place).orderBy(*order))).where(F.col("rank") <= top)
    return best.join(F.broadcast(sizes), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def stripes(docs: DataFrame, min_count: int) -> DataFrame:
    """How often each word is followed by which two words of its piece.

    Every task builds stripes, a word with the counts of what follows it, and Spark adds them up entry by entry.
    Output: lang, x, y, z, n.  Phrases of fewer than ``min_count`` occurrences are left out one by one, but not their
    counts: a row without ``z`` is what else follows ``x y``, one without ``y`` what else follows ``x``.  So all
    rows of ``x`` add up to its occurrences, and so do those of ``x y``.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    buckets = max(_LEAST_BUCKETS, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    made = texts.mapInArrow(_stripes(buckets), "lang string, bucket int, stripes string")
    place = ["lang", "bucket", "x"]
    stripe = made.repartition("lang", "bucket").select("lang", "bucket", F.explode(F.split("stripes", "\n")).alias("stripe"))
    after_word = F.substring("stripe", F.length("x") + 2, F.length("stripe"))
    entry = stripe.withColumn("x", F.substring_index("stripe", "\t", 1))
    entry = entry.select(*place, F.explode(F.split(after_word, "\t")).alias("entry"))
    count = F.substring_index("entry", " ", 1)
    merged = entry.select(*place, F.substring("entry", F.length(count) + 2, F.length("entry")).alias("after"), count.cast("long").alias("n"))
    merged = merged.groupBy(*place, "after").agg(F.sum("n").alias("n"))
    z = F.when((F.col("n") >= min_count) & F.contains("after", F.lit(" ")), F.substring_index("after", " ", -1))
    pairs = merged.select(*place, F.substring_index("after", " ", 1).alias("y"), z.alias("z"), "n")
    pairs = pairs.groupBy(*place, "y", "z").agg(F.sum("n").alias("n"))
    total = F.sum("n").over(Window.partitionBy(*place, "y"))
    frequent = F.when((total >= min_count) & (F.col("y") != ""), F.col("y"))
    return pairs.withColumn("y", frequent).groupBy(*place, "y", "z").agg(F.sum("n").alias("n")).drop("bucket")


def _score(left: str, right: str) -> Column:
    whole = lambda c: F.col(c).cast("decimal(16,0)")
    return F.call_function("div", F.lit(SCALE).cast("decimal(7,0)") * (whole("a") * whole("a")), whole(left) * whole(right))


def _stripes(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that makes the stripes of a few megabytes of text at a time."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            lang_of = langs.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            for chunk in chunks(batch.column("text"), _CHUNK_BYTES):
                row, words, joined = _words(chunk)
                if len(row):
                    yield _packed(words, langs.dictionary, lang_of[chunk.first + row], joined, buckets)

    return make


def _words(chunk: Chunk) -> tuple[np.ndarray, pa.DictionaryArray, np.ndarray]:
    """Of each word its row, its text, and whether another word follows in its piece."""
    data = LOWER[chunk.data]
    inside = _IN_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[chunk.starts] = True
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | edge[1:-1]
    begin = np.flatnonzero(opens)
    row = np.searchsorted(chunk.starts, begin, "right") - 1
    breaks = np.cumsum(_ENDS_PIECE[data])[begin]
    joined = np.append((row[1:] == row[:-1]) & (breaks[1:] == breaks[:-1]), False)[: len(begin)]
    # Word bytes end to end are the string array; each word starts where its first byte lands.
    at = np.append(np.cumsum(inside)[begin] - 1, inside.sum()).astype(np.int64)
    text = pa.Array.from_buffers(pa.large_binary(), len(begin), [None, pa.py_buffer(at), pa.py_buffer(data[inside])])
    return row, text.dictionary_encode(), joined


def _packed(
    words: pa.DictionaryArray, langs: pa.Array, lang: np.ndarray, joined: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Stripes as lines of a word and its entries (count and the next two words, as far as the piece goes)."""
    names = words.dictionary.cast(pa.binary()).cast(pa.string())
    word = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    size = len(names) + 1
    # The numbers of the next two words, from 1; 0 behind the end of a piece.
    y = np.where(joined, np.append(word[1:], 0) + 1, 0)
    z = np.where(joined, np.append(y[1:], 0), 0)
    pairs, at = np.unique((lang * size + word) * size + y, return_inverse=True)
    entries, counts = np.unique(at * size + z, return_counts=True)
    pair, z = pairs[entries // size], entries % size
    y, x = pair % size, pair // size
    # Hashes of texts, so that every task deals alike.
    _, ends, data = names.buffers()
    ends = np.frombuffer(ends, np.int32)[:size].astype(np.int64)
    hashes = range_hashes(np.frombuffer(data, np.uint8), ends[:-1], ends[1:])
    part = np.append(np.uint64(0), hashes % np.uint64(_PARTS))[y]
    bucket = (mixed(hashes[x % size] + part) % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((x, bucket, x // size))
    x, y, z, bucket = x[order], y[order], z[order], bucket[order]
    follow = [names.take(pa.array(w - 1, mask=w == 0)) for w in (y, z)]
    lines = pc.binary_join_element_wise(pa.array(counts[order]).cast(pa.string()), *follow, " ", null_handling="skip")
    place = (x // size) * buckets + bucket

    def begins(*keys: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.append(True, np.any([k[1:] != k[:-1] for k in keys], axis=0)))

    def joined_at(begin: np.ndarray, values: pa.Array, mark: str) -> pa.Array:
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(begin, len(values)).astype(np.int32)), values), mark)

    stripe = begins(place, x)
    stripes = pc.binary_join_element_wise(names.take(pa.array(x[stripe] % size)), joined_at(stripe, lines, "\t"), "\t")
    row = begins(place[stripe])
    place = place[stripe][row]
    return pa.RecordBatch.from_arrays(
        [langs.take(pa.array(place // buckets)), pa.array((place % buckets).astype(np.int32)), joined_at(row, stripes, "\n")],
        names=["lang", "bucket", "stripes"],
    )
