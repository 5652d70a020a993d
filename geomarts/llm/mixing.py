"""Sampling rates that bring a corpus to target shares of its domains."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.llm.repeats import NO_ID
from geomarts.llm.text import free_names
from geomarts.session import checkpoint_root

BUCKETS = 4096
EVIDENCE_WORDS = 60
TOLERANCE = 2e-3
# Words, and runs of punctuation next to them: odd punctuation tells poor text apart.
_WORDS = (
    r"filter(split(lower(text), '\\s+|(?<=[\\p{L}\\p{N}])(?=\\p{Punct})|(?<=\\p{Punct})(?=[\\p{L}\\p{N}])'),"
    " w -> w != '')"
)


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """The documents with the rate at which each should be drawn so that domain totals match ``targets``.

    ``labelled`` (text, domain) trains a naive Bayes classifier on hashed words; it gives every document a
    posterior over the domains in ``targets``.  A document of t tokens and posterior p drawn at rate r adds r*t*p to the
    domains' expected totals.  Projected gradient descent fits rates that are not negative to the target totals by least
    squares, starting from 1; every step is one aggregation whose result is a number per domain.  The
    domain with the largest target sets the size of the mix: its documents are drawn about once.

    Output: all columns of ``docs``, and rate (replacing a column of that name); documents whose rate is 0 are
    left out.  Texts without words are of no domain, add nothing and keep rate 1.  Rows that repeat an id and text get the same rate.
    Target domains without labelled texts or documents are ignored, as are labelled rows without a text or with other domains.
    """
    checkpoint_root(docs.sparkSession)
    model, domains = _train(labelled, sorted(targets))
    if not domains:
        return docs.withColumn("rate", F.lit(1.0)).select(*[c for c in docs.columns if c != "rate"], "rate")
    evidence = _evidence(docs, model, domains).checkpoint()
    steps = _fit(evidence, [targets[d] for d in domains])
    *key, found = free_names(docs, "_id", "_tie", "_rate")
    rates = evidence.select("_id", "_tie", _rate(steps)).toDF(*key, found)
    rated = docs.drop("rate").withColumns(dict(zip(key, _key().values(), strict=True))).join(rates, key, "left")
    rated = rated.withColumn("rate", F.coalesce(found, F.lit(1.0))).where("rate > 0")
    return rated.select(*[c for c in docs.columns if c != "rate"], "rate")


def _key() -> dict[str, Column]:
    return {"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), "_tie": F.xxhash64("text")}


def _train(labelled: DataFrame, domains: list[str]) -> tuple[DataFrame, list[str]]:
    """Log probability of each hashed word in each domain, at most ``BUCKETS`` rows, and the domains that have labelled words."""
    words = labelled.where(F.col("domain").isin(domains)).select("domain", F.explode(F.expr(_WORDS)).alias("word"))
    counts = words.groupBy(_bucket().alias("bucket")).agg(
        *[F.count(F.when(F.col("domain") == d, 1)).alias(f"n{i}") for i, d in enumerate(domains)]
    )
    counts = counts.checkpoint()
    totals = counts.agg(*[F.coalesce(F.sum(f"n{i}"), F.lit(0)) for i in range(len(domains))]).first()
    present = [i for i, total in enumerate(totals) if total]
    logs = [
        F.log((F.col(f"n{i}") + 0.5) / (totals[i] + 0.5 * BUCKETS)).alias(f"log{place}") for place, i in enumerate(present)
    ]
    return counts.select("bucket", *logs), [domains[i] for i in present]


def _bucket() -> Column:
    return F.pmod(F.xxhash64("word"), F.lit(BUCKETS))


def _evidence(docs: DataFrame, model: DataFrame, domains: list[str]) -> DataFrame:
    """Per distinct document its number of words and its posterior over the domains.

    Long texts count as ``EVIDENCE_WORDS`` words of their average, so that mixed texts get mixed posteriors.
    """
    distinct = docs.select(*[c.alias(n) for n, c in _key().items()], "text")
    words = distinct.select("_id", "_tie", F.explode(F.expr(_WORDS)).alias("word")).withColumn("bucket", _bucket())
    found = words.join(F.broadcast(model), "bucket", "left").groupBy("_id", "_tie")
    found = found.agg(
        F.count(F.lit(1)).alias("tokens"), *[F.coalesce(F.avg(f"log{i}"), F.lit(0.0)).alias(f"log{i}") for i in range(len(domains))]
    )
    weight = F.least(F.col("tokens"), F.lit(EVIDENCE_WORDS))
    top = F.greatest(*[F.col(f"log{i}") for i in range(len(domains))], F.lit(-1e9))
    odds = [F.exp(weight * (F.col(f"log{i}") - top)) for i in range(len(domains))]
    return found.select("_id", "_tie", "tokens", F.array(*[o / sum(odds, F.lit(0.0)) for o in odds]).alias("posterior"))


def _rate(steps: list[list[float]]) -> Column:
    """A document's rate after some gradient steps, each projected to the rates that are not negative."""
    if not steps:
        return F.lit(1.0)
    slopes = F.array(*[F.array(*[F.lit(g) for g in step]) for step in steps])
    size = len(steps[0])
    return F.aggregate(
        slopes,
        F.lit(1.0),
        lambda rate, g: F.greatest(F.lit(0.0), rate - sum((F.col("posterior")[i] * g[i] for i in range(size)), F.lit(0.0))),
    )


def _fit(evidence: DataFrame, weights: list[float]) -> list[list[float]]:
    """The gradient steps: per domain its excess over the target, relative to its present size.

    Measured so, no step overshoots, and clear-cut posteriors are fitted at once.  Ends when the totals match within
    ``TOLERANCE`` of the corpus or no longer come closer.
    """

    def totals(steps: list[list[float]]) -> list[float]:
        drawn = _rate(steps) * F.col("tokens")
        row = evidence.agg(*[F.coalesce(F.sum(drawn * F.col("posterior")[i]), F.lit(0.0)) for i in range(len(weights))])
        return list(row.first())

    start = totals([])
    wanted = [w if n > 0 else 0.0 for w, n in zip(weights, start, strict=True)]
    if not sum(wanted):
        return []
    largest = wanted.index(max(wanted))
    goal = [start[largest] * w / wanted[largest] for w in wanted]
    steps: list[list[float]] = []
    now, error = start, math.inf
    while True:
        gap = [(n - g) / s if s > 0 else 0.0 for n, g, s in zip(now, goal, start, strict=True)]
        left = math.sqrt(sum(s * x * x for s, x in zip(start, gap, strict=True)) / sum(start))
        if left < TOLERANCE or left > 0.98 * error:
            return steps
        steps.append(gap)
        now, error = totals(steps), left
