"""Removal of byte passages that occur earlier in the corpus, by a depth-limited radix sort of suffixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.llm.repeats import NO_ID, Windows, keyed, spans
from geomarts.llm.text import chunks, covered, mixed, rolling, runs, window_rows

LENGTH = 100
SEED = 24
DIGIT = 25


def without_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each text without the bytes covered by a ``length``-byte string that also starts earlier.

    Earlier means in a document with a smaller doc_id, or before it in the same document;
    strings are judged on the texts as given and never cross documents.

    Suffixes are put in order by their first ``length`` bytes only, most
    significant digit first, and a suffix that is alone in its group drops out
    after each pass.  The first digit is the anchor that a run of neighbouring
    suffixes shares, so the first pass (a shuffle) moves one small row per run; the others
    compare stretches of ``DIGIT`` bytes within a task.  Groups that are left after the last
    pass are the repeated strings, and all but the first of each go.

    Output, one row per row of ``docs``: doc_id, kept (the remaining UTF-8 bytes),
    n_bytes, n_removed, n_spans (maximal removed runs).  A NULL text is empty; NULL ids come
    last in the order; rows that repeat an id are ordered by a checksum of the text, and exact
    repeats of a row count as one document; other columns are ignored.
    """
    windows = Windows(length, min(SEED, length), of_words=False, within=True)

    def repeated(codes: np.ndarray, starts: np.ndarray, seeds: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return _repeats(codes, window_rows(starts, length), length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begins, ends = batch.column("begins"), batch.column("ends")
            rows: list[tuple[bytes, int, int, int]] = []
            for chunk in chunks(batch.column("text")):
                for i in range(chunk.rows):
                    data = chunk.data[chunk.starts[i] : chunk.starts[i + 1]]
                    begin = begins[chunk.first + i].values
                    if begin is None:
                        rows.append((data.tobytes(), len(data), 0, 0))
                        continue
                    gone = covered(begin.to_numpy(), ends[chunk.first + i].values.to_numpy(), len(data))
                    rows.append((data[~gone].tobytes(), len(data), int(gone.sum()), len(runs(gone)[0])))
            kept, size, removed, count = zip(*rows, strict=True) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (size, removed, count))],
                names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    found = spans(keyed(docs), windows, repeated)
    out = found.select("id", "text", "begins", "ends").mapInArrow(
        cut, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"
    )
    return out.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def _repeats(codes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes agree with an earlier one on ``length`` tokens, by passes over digits."""
    digit = min(DIGIT, length)
    digits = rolling(codes, digit)
    flags = np.zeros(len(at), bool)
    left, group = np.arange(len(at)), np.zeros(len(at), np.uint64)
    for depth in [*range(0, length - digit, digit), length - digit]:
        _, first, inverse, size = np.unique(
            mixed(digits[at[left] + depth] + group * np.uint64(0xC2B2AE3D27D4EB4F)),
            return_index=True,
            return_inverse=True,
            return_counts=True,
        )
        many = size[inverse] > 1
        later = first[inverse] != np.arange(len(left))
        left, group, later = left[many], inverse[many].astype(np.uint64), later[many]
    flags[left[later]] = True
    return flags
