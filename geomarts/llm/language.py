"""Language identification by compression."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLES = 400
SAMPLE_CHARS = 600
PIECE_BYTES = 4096
NARROW_MARGIN = 0.01

# A window that holds the whole sample text, and a search just deep enough to find its longer matches.
_SETTINGS = zstandard.ZstdCompressionParameters(
    window_log=18, chain_log=17, hash_log=17, search_log=2, min_match=4, target_length=8, strategy=zstandard.STRATEGY_LAZY
)


def language_samples(labelled: DataFrame, samples: int = SAMPLES, chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """Sample text per language from rows with a text and a lang.

    Per language at most ``samples`` excerpts of ``chars`` characters (short texts as a whole), one from
    each of as many hash classes of the texts, so the choice does not depend on
    order or partitioning and what reaches the driver is bounded by the number of languages.
    """
    begin = f"greatest(0, least(length(text) DIV 3, length(text) - {chars})) + 1"
    rows = labelled.where("lang IS NOT NULL AND length(text) > 0").select(
        "lang", F.expr(f"substring(text, {begin}, {chars})").alias("excerpt"), F.xxhash64("text").alias("place")
    )
    chosen = rows.groupBy("lang", F.pmod("place", F.lit(samples)).alias("slot")).agg(
        F.min(F.struct("place", "excerpt")).alias("best")
    )
    found: dict[str, list[str]] = {}
    for row in chosen.select("lang", "slot", "best.excerpt").orderBy("lang", "slot").toLocalIterator():
        found.setdefault(row.lang, []).append(row.excerpt)
    return {lang: "\n".join(parts).encode() for lang, parts in found.items()}


def identify_language(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """The language in whose company each whole text compresses best.

    Every language's sample text serves as a raw-content zstandard dictionary.
    A text is compressed with each, piece by piece over its whole length; the
    smallest total names the language (ties: the first name).

    Output, one row per row of ``docs``: doc_id, lang_pred, score (0 to 1, from
    the lead over the next language; 0.5 is no lead), accepted (false where that lead is
    below ``NARROW_MARGIN`` of the compressed size, so that the guess is better
    rejected).  NULL texts and texts without letters give ``und``, score 0, not
    accepted.  With no samples at all every text is ``und``.  Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = sorted(samples)
        coders = [_coder(samples[name]) for name in names]
        for batch in batches:
            rows = [_classify(text.as_py(), names, coders) for text in batch.column("text")]
            langs, scores, accepted = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(langs, pa.string()),
                    pa.array(scores, pa.float64()),
                    pa.array(accepted, pa.bool_()),
                ],
                names=["doc_id", "lang_pred", "score", "accepted"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double, accepted boolean"
    )


def _coder(sample: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=_SETTINGS)
    return zstandard.ZstdCompressor(dict_data=content, write_content_size=False, write_dict_id=False)


def _classify(text: str | None, names: list[str], coders: list[zstandard.ZstdCompressor]) -> tuple[str, float, bool]:
    if not text or not names or not any(map(str.isalpha, text)):
        return "und", 0.0, False
    data = text.encode()
    pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
    sizes = np.array([sum(len(coder.compress(piece)) for piece in pieces) for coder in coders])
    best = int(sizes.argmin())
    if len(names) == 1:
        return names[0], 1.0, True
    lead = 1 - sizes[best] / np.delete(sizes, best).min()
    return names[best], float(1 / (1 + np.exp(-min(lead / NARROW_MARGIN, 50)))), bool(lead >= NARROW_MARGIN)
