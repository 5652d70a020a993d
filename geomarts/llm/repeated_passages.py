"""Removal of word passages that stand in an earlier document, by seed and extend."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.llm.repeats import NO_ID, Windows, keyed, spans
from geomarts.llm.text import NOT_SPACE, chunks, covered, mixed, span_hashes, window_rows, words

LENGTH = 13
SEED = 4


def without_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each text without the words of passages of at least ``length`` words from a document with a smaller doc_id.

    Words are what ASCII white space separates, compared as they are.  Documents
    meet on winnowed seeds of ``SEED`` words; from each common seed the match is extended
    word by word to the left and to the right, and every extension to ``length`` words that an earlier
    document shares counts.  Such stretches join into the maximal repeats, which go.  Passages are judged on
    the texts as given.

    Output, one row per row of ``docs``: doc_id, text (remaining words joined by one
    space), n_words, n_removed.  A NULL text has no words; NULL ids come last
    in the order; rows with equal ids do not count as earlier than one another; other
    columns are ignored.
    """
    windows = Windows(length, min(SEED, length), of_words=True, within=False)

    def extended(codes: np.ndarray, starts: np.ndarray, seeds: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return _extend(codes, starts, seeds, ids, windows)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begins, ends = batch.column("begins"), batch.column("ends")
            rows: list[tuple[str, int, int]] = []
            for chunk in chunks(batch.column("text")):
                found = words(chunk, NOT_SPACE)
                for i in range(chunk.rows):
                    own = chunk.data[chunk.starts[i] : chunk.starts[i + 1]].tobytes().split()
                    begin = begins[chunk.first + i].values
                    gone = 0
                    if begin is not None:
                        flags = covered(begin.to_numpy(), ends[chunk.first + i].values.to_numpy(), len(own))
                        gone = int(flags.sum())
                        own = [own[j] for j in np.flatnonzero(~flags)]
                    rows.append((b" ".join(own).decode(), int(found.starts[i + 1] - found.starts[i]), gone))
            kept, size, removed = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(kept, pa.string()), pa.array(size, pa.int64()), pa.array(removed, pa.int64())],
                names=["doc_id", "text", "n_words", "n_removed"],
            )

    found = spans(keyed(docs), windows, extended)
    out = found.select("id", "text", "begins", "ends").mapInArrow(
        cut, "doc_id bigint, text string, n_words bigint, n_removed bigint"
    )
    return out.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def _extend(codes: np.ndarray, starts: np.ndarray, seeds: np.ndarray, ids: np.ndarray, windows: Windows) -> np.ndarray:
    """Which windows around each run's seed also stand around the same seed in an earlier document."""
    at = window_rows(starts, windows.length)
    flags = np.zeros(len(at), bool)
    first_window = np.concatenate([[0], np.cumsum(np.maximum(np.diff(starts) - windows.length + 1, 0))])
    seed = span_hashes(codes, seeds, seeds + windows.seed)
    for left in range(windows.length - windows.seed + 1):
        right = windows.length - windows.seed - left
        run = np.flatnonzero((seeds - left >= starts[:-1]) & (seeds + windows.seed + right <= starts[1:]))
        before = span_hashes(codes, seeds[run] - left, seeds[run])
        after = span_hashes(codes, seeds[run] + windows.seed, seeds[run] + windows.seed + right)
        match = mixed(mixed(seed[run] + before * np.uint64(3)) + after * np.uint64(5))
        _, first, inverse = np.unique(match, return_index=True, return_inverse=True)
        earlier = ids[run][first[inverse]] < ids[run]
        run = run[earlier]
        flags[first_window[run] + seeds[run] - left - starts[run]] = True
    return flags
