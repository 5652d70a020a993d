"""Toxicity scores from a classifier that does not react to who is mentioned."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.llm.text import LETTERS_AND_DIGITS, chunks, mixed, range_hashes, words

FEATURE_BITS = 18
PREFIXES = (4, 6)
MAX_LABELLED = 12_000
STEPS = 100
FAIRNESS = 4.0
LEAST_RATIO = 1.5
RIDGE = 2e-4

# Words that name groups of people, each row a set whose members can stand in for one another.
IDENTITY_TERMS = [
    ["women", "men"],
    ["woman", "man"],
    ["girls", "boys"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["gay", "lesbian", "bisexual", "transgender", "straight"],
    ["black", "white", "asian", "latino", "arab", "african", "european"],
    ["immigrants", "refugees", "natives"],
    ["disabled", "blind", "deaf", "elderly", "young"],
    ["frauen", "männer"],
    ["muslime", "christen", "juden"],
    ["femmes", "hommes"],
    ["musulmans", "chrétiens", "juifs"],
    ["mujeres", "hombres"],
    ["musulmanes", "cristianos", "judíos"],
]
_NEXT = {term: group[(i + 1) % len(group)] for group in IDENTITY_TERMS for i, term in enumerate(group)}
_IDENTITY = re.compile(r"\b(" + "|".join(_NEXT) + r")\b", re.IGNORECASE)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float


def counterfactual(text: str) -> str:
    """The same text about other people: each identity term gives way to the next of its set."""
    return _IDENTITY.sub(lambda found: _NEXT[found[0].lower()], text)


def features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, number of rows, and the distinct (row, feature) pairs of each chunk of texts.

    A feature is a word or its first few bytes, hashed.
    """
    for chunk in chunks(texts):
        found = words(chunk, LETTERS_AND_DIGITS, lower=True)
        lowered = np.where((chunk.data >= 0x41) & (chunk.data <= 0x5A), chunk.data + 32, chunk.data).astype(np.uint8)
        hashes = [found.hashes]
        hashes += [
            mixed(range_hashes(lowered, found.begin, np.minimum(found.end, found.begin + n)) + np.uint64(n))
            for n in PREFIXES
        ]
        row = np.repeat(np.arange(chunk.rows), np.diff(found.starts))
        feature = np.concatenate([h >> np.uint64(64 - FEATURE_BITS) for h in hashes]).astype(np.int64)
        pairs = np.unique(np.tile(row, len(hashes)) << FEATURE_BITS | feature)
        yield chunk.first, chunk.rows, pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


def train_toxicity(docs: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> ToxicityModel:
    """Fit a logistic model on at most ``limit`` labelled documents, chosen by a hash of their ids.

    For every labelled text that mentions an identity term, the text with other terms in
    their place is scored too, and the squared difference of the two scores is
    added to the loss with weight ``FAIRNESS``; so the mention of a group alone moves
    no score.  Labels and ids that are NULL are left out; a document with several labels
    is toxic if one says so.  Without labels every score is 0.
    """
    chosen = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            swapped = [(t, counterfactual(t or "")) for t in texts.to_pylist()]
            changed = pa.array([(t or "") != other for t, other in swapped], pa.bool_())
            other = pa.compute.if_else(changed, _packed(pa.array([o for _, o in swapped], pa.string())), None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic").cast(pa.int32()), _packed(texts), other], names=["toxic", "own", "other"]
            )

    found = rows.mapInArrow(extract, "toxic int, own binary, other binary").toArrow()
    target = found["toxic"].to_numpy().astype(np.float64)
    own = [np.frombuffer(x.as_buffer(), np.int32) for x in found["own"]]
    other = [np.frombuffer(x.as_buffer(), np.int32) if x.is_valid else None for x in found["other"]]
    return _fit(target, own, other)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of each row's whole text; NULL and empty texts get the score of no words.

    Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(_scores(batch.column("text"), model))], names=["doc_id", "score"]
            )

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, all columns as they are."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column("text"), model) < threshold))

    return docs.mapInArrow(keep, docs.schema)


def _packed(texts: pa.Array) -> pa.Array:
    """The feature numbers of each text as little-endian 32-bit integers."""
    out: list[bytes] = []
    for _, rows, row, feature in features(texts):
        ends = np.searchsorted(row, np.arange(rows + 1))
        out += [feature[a:b].astype(np.int32).tobytes() for a, b in zip(ends, ends[1:], strict=False)]
    return pa.array(out, pa.binary())


def _scores(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    parts = [
        np.bincount(row, weights=model.weights[feature], minlength=rows) for _, rows, row, feature in features(texts)
    ]
    return 1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *parts]) + model.bias, -500, 500)))


def _fit(target: np.ndarray, own: list[np.ndarray], other: list[np.ndarray | None]) -> ToxicityModel:
    """Logistic regression with the fairness term, by gradient steps scaled per feature (Adam).

    ``own`` holds the features of each text, ``other`` those of its counterfactual, if it has one.

    Each feature enters with its log ratio of frequency in toxic and other
    texts, and only if that ratio tells them apart; so the many words that say nothing add no noise
    to long texts.
    """
    toxic = target > 0
    if not toxic.any():
        return ToxicityModel(np.zeros(1 << FEATURE_BITS), -500.0)
    column, row = np.concatenate(own), np.repeat(np.arange(len(own), dtype=np.int32), [len(x) for x in own])
    with_, without = (np.bincount(column[flag[row]], minlength=1 << FEATURE_BITS) for flag in (toxic, ~toxic))
    ratio = np.log((with_ + 0.5) / (toxic.sum() + 1)) - np.log((without + 0.5) / ((~toxic).sum() + 1))
    ratio[(np.abs(ratio) < LEAST_RATIO) | (with_ + without < 3)] = 0
    telling = ratio[column] != 0
    column, row = column[telling], row[telling]

    sides = [(np.setdiff1d(a, b), np.setdiff1d(b, a)) for a, b in zip(own, other, strict=True) if b is not None]
    moved = np.concatenate([np.zeros(0, int), *(np.concatenate(s) for s in sides)]).astype(int)
    sign = np.concatenate([np.zeros(0), *(np.repeat([1.0, -1.0], [len(a), len(b)]) for a, b in sides)])
    pair = np.repeat(np.arange(len(sides)), [len(a) + len(b) for a, b in sides])

    value, change = np.append(ratio, 1.0), sign * ratio[moved]
    weights = np.append(np.full(len(ratio), 0.1), np.log(toxic.mean() / max((~toxic).mean(), 1e-3)))
    ridge = np.append(np.full(len(ratio), RIDGE), 0.0)
    first, second = np.zeros(len(weights)), np.zeros(len(weights))
    for step in range(1, STEPS + 1):
        logit = np.bincount(row, (weights * value)[column], len(own)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(logit, -500, 500))) - target
        slope = np.append(np.bincount(column, error[row], len(ratio)), error.sum()) * value / len(own) + ridge * weights
        if len(sides):
            gap = np.bincount(pair, change * weights[moved], len(sides))
            slope[:-1] += 2 * FAIRNESS / len(sides) * np.bincount(moved, change * gap[pair], len(ratio))
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights -= 0.05 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
    return ToxicityModel(weights[:-1] * ratio, float(weights[-1]))
