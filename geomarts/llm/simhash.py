"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.operators.components import component_labels
from geomarts.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text as a signed number.

    Words are what ASCII white space separates, A-Z lower-cased.  Each shingle,
    repeats included, votes with the bits of its XXH64; a bit is set if more
    than half of the shingles set it.  A shorter text is one shingle; a text
    without words gives zero.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(tokens))
    begins, ends = begins[: len(tokens) - size + 1].tolist(), ends[size - 1 :].tolist()
    votes, digest = np.zeros(64, np.int64), xxhash.xxh64_digest
    for i in range(0, len(begins), _SHINGLES_AT_ONCE):
        part = zip(begins[i : i + _SHINGLES_AT_ONCE], ends[i : i + _SHINGLES_AT_ONCE], strict=True)
        hashes = np.frombuffer(b"".join([digest(joined[a:b], SEED) for a, b in part]), np.uint8)
        votes += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(begins)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the fingerprint (BIGINT) of each row's whole text."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), made], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(make, f"doc_id {kind}, fingerprint bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups of documents linked by fingerprints that differ in at most ``max_bits`` bits.

    Copies share a fingerprint, so the search runs on distinct fingerprints
    only.  Each is cut into ``max_bits`` + 2 blocks; two that are close agree on
    at least two blocks, so joining on every pair of blocks finds all close pairs, and
    the bit distance decides.  A fingerprint has a bounded number of neighbours
    within so few bits, so the links grow in proportion to the fingerprints.

    Output, one row per row of ``docs``: doc_id, fingerprint (BIGINT),
    component_id (smallest doc_id reachable by links, itself included).  NULL
    and empty texts have fingerprint zero and are linked like any other; a NULL
    doc_id gets its group's component_id; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    links = _close_pairs(distinct.select("fingerprint"), max_bits)
    labels = component_labels(links).withColumnRenamed("id", "fingerprint").withColumnRenamed("component_id", "label")
    grouped = distinct.join(labels, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("label", "fingerprint").alias("label")
    )
    smallest = grouped.groupBy("label").agg(F.min("first").alias("component_id")).checkpoint()
    named = grouped.join(smallest, "label").select("fingerprint", "component_id").checkpoint()
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id, all columns as they are.

    Rows that repeat a doc_id count as copies of one document: the smallest of
    them stays, if any of them is first in its group.  Rows without a doc_id
    cannot be told apart and stay.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    ids = groups.where("doc_id IS NOT NULL").groupBy("doc_id")
    ids = ids.agg(F.count(F.lit(1)).alias("rows"), F.max(F.expr("doc_id = component_id")).alias("first")).checkpoint()
    unique = docs.join(ids.where("NOT first OR rows > 1").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = ids.where("first AND rows > 1").select("doc_id")
    if repeated.isEmpty():
        return unique
    copies = docs.join(repeated, "doc_id", "left_semi").select(docs.columns)
    smallest = copies.groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("row"))
    return unique.unionByName(smallest.select("row.*"))


def _close_pairs(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of fingerprints within ``max_bits`` bits of each other."""
    count = max_bits + 2
    edges = [64 * i // count for i in range(count + 1)]

    def block(i: int) -> Column:
        return F.shiftrightunsigned("fingerprint", edges[i]).bitwiseAND(F.lit((1 << (edges[i + 1] - edges[i])) - 1))

    keys = [
        F.struct(F.lit(n).alias("n"), block(i).alias("a"), block(j).alias("b"))
        for n, (i, j) in enumerate(combinations(range(count), 2))
    ]
    keyed = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("fingerprint", "key.*")
    other = keyed.withColumnRenamed("fingerprint", "other")
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_bits
    ordered = F.col("fingerprint") < F.col("other")
    return keyed.join(other, ["n", "a", "b"]).where(ordered & near).select("fingerprint", "other")
