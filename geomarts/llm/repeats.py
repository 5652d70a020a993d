"""The shared steps of finding token windows that occur more than once in a corpus.

Comparing every window of every text would shuffle many times the corpus.  But equal
windows have equal *anchors* (the seed-long part with the smallest hash), and
consecutive windows mostly share one, so a run of windows travels as one row:

1. Every run sends one small row with the hashes of its anchor and of its whole text to where
   equal anchors meet.  A run whose whole text occurs earlier repeats as a whole.  A
   run whose anchor occurs under no other text repeats nothing.
2. What is left, the runs at the edges of repeated passages, fetches its text, and the caller
   compares single windows under equal anchors.
3. The ranges found are joined to the documents.

Frequent passages stay cheap: a task settles what its own texts decide and sends on
one row per distinct text, so a passage that a third of the corpus holds gives each
task one row, and no task a crowd.  Around such a passage every text differs, so its parts
make no anchors: windows take one that is rare, and windows of frequent parts
alone meet under their own hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.llm.text import (
    NOT_SPACE,
    Chunk,
    byte_codes,
    chunks,
    member,
    mixed,
    rolling,
    sliding_minimum,
    span_hashes,
    window_rows,
    words,
)

NO_ID = (1 << 63) - 1
BLOCK_BYTES = 2 << 20
# Parts that stand in more documents than this make no anchors; one document of SAMPLE is counted to find them.
CROWD = 1 << 15
SAMPLE = 256
# The most frequent parts that tasks are told of: 8 MB, however large the corpus.
MOST_PARTS = 1 << 20

Compare = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Windows:
    """What repeats: ``length`` tokens, found through anchors of ``seed`` tokens; tokens are bytes or words.

    With ``within`` a window may also repeat inside its own document.
    """

    length: int
    seed: int
    of_words: bool
    within: bool

    def tokens(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Codes of the chunk's tokens, first token of each row, and the bytes where each token begins and ends."""
        if self.of_words:
            found = words(chunk, NOT_SPACE)
            return found.hashes, found.starts, found.begin, found.end
        at = np.arange(len(chunk.data))
        return byte_codes(chunk.data), chunk.starts, at, at + 1


def keyed(docs: DataFrame) -> DataFrame:
    """Documents under a key that tells rows apart: the id (NULL last) and, if ids repeat, a checksum of the text.

    Rows that repeat both are the same document twice and get the same result.
    """
    ids = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), "text")
    unique = ids.groupBy("id").count().where("count > 1").isEmpty()
    return ids.withColumn("tie", F.lit(0) if unique else F.hash("text"))


def spans(docs: DataFrame, windows: Windows, compare: Compare) -> DataFrame:
    """``keyed`` documents with ``begins`` and ``ends``, token ranges covered by repeated windows (NULL: none).

    ``compare(codes, starts, seeds, ids)`` gets runs of windows in corpus order, end to end,
    with the token where each run's anchor stands and the id of its document,
    and says for every window in turn whether it repeats an earlier one.
    """
    asked = docs.mapInArrow(_ask(windows, frequent_parts(docs, windows)), "key bigint, text bigint, id bigint, tie int, place bigint")
    settled = asked.repartition("key").mapInArrow(_settle(windows), "id bigint, tie int, place bigint, known boolean")
    by_doc = settled.where("NOT known").groupBy("id", "tie").agg(F.collect_list("place").alias("places"))
    fetched = docs.join(by_doc, ["id", "tie"], "left").mapInArrow(
        _contexts(windows), "key bigint, id bigint, tie int, place bigint, context binary"
    )
    found = fetched.repartition("key").mapInArrow(_compared(windows, compare), "id bigint, tie int, begin int, end int")
    start, _, count = _unpacked(F.col("place"))
    whole = settled.where("known").select(
        "id", "tie", start.cast("int").alias("begin"), (start + count + (windows.length - 1)).cast("int").alias("end")
    )
    ranges = found.union(whole).groupBy("id", "tie")
    ranges = ranges.agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))
    return docs.join(ranges, ["id", "tie"], "left")


def frequent_parts(docs: DataFrame, windows: Windows) -> np.ndarray:
    """Ascending hashes of the seed-long parts that stand in about ``CROWD`` documents or more, at most the ``MOST_PARTS`` most frequent.

    Which parts these are changes how windows meet, not what is found.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                codes, starts, _, _ = windows.tokens(chunk)
                at = window_rows(starts, windows.seed)
                hashes = rolling(codes, windows.seed)[at]
                row = np.searchsorted(starts, at, "right").astype(np.uint64)
                once = np.unique(mixed(hashes + row * np.uint64(3)), return_index=True)[1]
                part, docs_ = np.unique(hashes[once], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(part.view(np.int64)), pa.array(docs_)], names=["part", "docs"])

    sample = docs.where(F.pmod(F.xxhash64("id", "tie"), F.lit(SAMPLE)) == 0).select("text")
    counts = sample.mapInArrow(count, "part bigint, docs bigint").groupBy("part").agg(F.sum("docs").alias("docs"))
    often = counts.where(F.col("docs") >= max(CROWD // SAMPLE, 2)).orderBy(F.desc("docs"), "part").limit(MOST_PARTS)
    found = often.select("part").collect()
    return np.sort(np.array([row.part for row in found], np.int64).view(np.uint64))


def _packed(start: np.ndarray, seed: np.ndarray, count: np.ndarray) -> np.ndarray:
    """A run's first token, its anchor's distance from there and its number of windows in one number."""
    return start * (1 << 24) + seed * (1 << 12) + count


def _unpacked(place):
    """``_packed`` undone, for arrays and columns alike."""
    start = (place - place % (1 << 24)) / (1 << 24)
    return start, (place % (1 << 24) - place % (1 << 12)) / (1 << 12), place % (1 << 12)


def _rows(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch.column(n).to_numpy(zero_copy_only=False) for n in names]


def _distinct(*ordered: np.ndarray) -> np.ndarray:
    """Which entries of ordered columns differ from the one before: exact repeats of a row count once."""
    new = np.ones(len(ordered[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in ordered], axis=0)
    return new


def _whole(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    """A task's share as one table; shuffle partitions are sized to fit a task."""
    found = list(batches)
    return pa.Table.from_batches(found) if found else None


def _anchors(codes: np.ndarray, starts: np.ndarray, windows: Windows, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows that share an anchor: first window, number of windows, anchor's place and hash, and if it is frequent.

    The anchor is the part of the window with the smallest upper half of its hash, the leftmost of
    equals; so equal windows have the same anchor at the same place.  Frequent parts come last; a window
    of nothing else has its own first part as anchor and is a run by itself.
    """
    at = window_rows(starts, windows.length)
    if not len(at):
        return at, at, at, np.zeros(0, np.uint64), np.zeros(0, bool)
    hashes = rolling(codes, windows.seed)
    low = np.uint64((1 << 32) - 1)
    often = member(hashes, frequent)
    order = np.where(often, ~low, hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    place = (sliding_minimum(order, windows.length - windows.seed + 1)[at] & low).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (at[1:] != at[:-1] + 1)]))
    return at[first], np.diff(np.append(first, len(at))), place[first], hashes[place[first]], often[place[first]]


def _repeated_texts(windows: Windows, text: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which runs, in corpus order, have the text of an earlier one as a whole."""
    _, first, inverse = np.unique(text, return_index=True, return_inverse=True)
    first = first[inverse]
    return first != np.arange(len(text)) if windows.within else doc[first] < doc


def _joined(known: np.ndarray, doc: np.ndarray, tie: np.ndarray, start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ordered runs with neighbouring known single windows as one: first entry and number of windows of each."""
    single = known & (count == 1)
    new = np.ones(len(known), bool)
    same = (doc[1:] == doc[:-1]) & (tie[1:] == tie[:-1]) & (start[1:] == start[:-1] + 1) & (start[1:] % 2048 != 0)
    new[1:] = ~(single[1:] & single[:-1] & same)
    first = np.flatnonzero(new)
    return first, np.add.reduceat(count, first) if len(first) else count


def _ask(windows: Windows, frequent: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per run.

    Runs that repeat a text of their own chunk are settled; they travel, marked by text 0, under a key that spreads them.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, ties = _rows(batch, "id", "tie")
            for chunk in chunks(batch.column("text")):
                codes, starts, _, _ = windows.tokens(chunk)
                at, count, place, anchor, often = _anchors(codes, starts, windows, frequent)
                row = np.searchsorted(starts, at, "right") - 1
                doc, tie, start = ids[chunk.first + row], ties[chunk.first + row], at - starts[row]
                text = span_hashes(codes, at, at + count - 1 + windows.length) | np.uint64(1)
                anchor = np.where(often, text, anchor)
                order = np.lexsort((start, tie, doc))
                order = order[_distinct(doc[order], tie[order], start[order])]
                known = _repeated_texts(windows, text[order], doc[order])
                first, total = _joined(known, doc[order], tie[order], start[order], count[order])
                order, known = order[first], known[first]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.where(known, (doc + start)[order], anchor[order].view(np.int64))),
                        pa.array(np.where(known, 0, text[order].view(np.int64))),
                        pa.array(doc[order]),
                        pa.array(tie[order]),
                        pa.array(_packed(start[order], (place - at)[order], total)),
                    ],
                    names=["key", "text", "id", "tie", "place"],
                )

    return ask


def _settle(windows: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Runs that repeat as a whole (known), and runs whose anchor also occurs under another text."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _whole(batches)
        if table is None:
            return
        key, text, doc, tie, place = (table[n].to_numpy() for n in ("key", "text", "id", "tie", "place"))
        known = text == 0
        asked = np.flatnonzero(~known)
        _, group, size = np.unique(key[asked], return_inverse=True, return_counts=True)
        asked, group = asked[size[group] > 1], group[size[group] > 1]
        order = np.lexsort((place[asked], tie[asked], doc[asked]))
        order = order[_distinct(doc[asked[order]], tie[asked[order]], place[asked[order]])]
        asked, group = asked[order], group[order]
        both = mixed(text[asked].view(np.uint64) + key[asked].view(np.uint64) * np.uint64(3))
        again = _repeated_texts(windows, both, doc[asked])
        known[asked[again]] = True
        texts = np.bincount(group[np.unique(both, return_index=True)[1]], minlength=len(size))
        pick = np.concatenate([np.flatnonzero(known), asked[~again & (texts[group] > 1)]])
        out = pa.table({"id": doc[pick], "tie": tie[pick], "place": place[pick], "known": known[pick]})
        yield from out.to_batches(1 << 16)

    return settle


def _contexts(windows: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The text under each run that is still open, keyed by its anchor."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, ties = _rows(batch, "id", "tie")
            places = batch.column("places")
            for chunk in chunks(batch.column("text")):
                own = places.slice(chunk.first, chunk.rows)
                size = pa.compute.fill_null(pa.compute.list_value_length(own), 0).to_numpy()
                if not size.sum():
                    continue
                place = own.flatten().to_numpy()
                start, seed, count = (x.astype(np.int64) for x in _unpacked(place))
                codes, starts, begin, end = windows.tokens(chunk)
                row = np.repeat(np.arange(chunk.rows), size)
                at = starts[row] + start
                last = at + count - 1 + windows.length
                anchor = span_hashes(codes, at + seed, at + seed + windows.seed).view(np.int64)
                raw = chunk.data.tobytes()
                texts = [raw[a:b] for a, b in zip(begin[at].tolist(), end[last - 1].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchor),
                        pa.array(ids[chunk.first + row]),
                        pa.array(ties[chunk.first + row]),
                        pa.array(place),
                        pa.array(texts, pa.binary()),
                    ],
                    names=["key", "id", "tie", "place", "context"],
                )

    return fetch


def _compared(windows: Windows, compare: Compare) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Ranges of tokens covered by repeated windows, from the texts under equal anchors, some groups at a time."""

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _whole(batches)
        if table is None:
            return
        names = ("key", "id", "tie", "place")
        table = table.take(pa.compute.sort_indices(table, [(n, "ascending") for n in names]))
        table = table.filter(pa.array(_distinct(*(table[n].to_numpy() for n in names))))
        key, doc, tie, place = (table[n].to_numpy() for n in names)
        start, seed, _ = (x.astype(np.int64) for x in _unpacked(place))
        ends = np.cumsum(pa.compute.binary_length(table["context"]).to_numpy(), dtype=np.int64)
        groups = np.append(np.flatnonzero(np.append(True, key[1:] != key[:-1])), len(key))
        low = 0
        while low < len(key):
            full = np.searchsorted(ends, (ends[low - 1] if low else 0) + BLOCK_BYTES)
            next_ = np.searchsorted(groups, low, "right")
            high = int(groups[max(next_, np.searchsorted(groups, full, "right") - 1)])
            part = slice(low, high)
            yield from _block(windows, compare, table["context"][part], doc[part], tie[part], start[part], seed[part])
            low = high

    return ranges


def _block(
    windows: Windows,
    compare: Compare,
    contexts: pa.ChunkedArray,
    doc: np.ndarray,
    tie: np.ndarray,
    start: np.ndarray,
    seed: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """The ranges found among some groups of runs."""
    data = np.frombuffer(b"".join(contexts.to_pylist()), np.uint8)
    bounds = np.concatenate([[0], np.cumsum(pa.compute.binary_length(contexts).to_numpy(), dtype=np.int64)])
    codes, starts, _, _ = windows.tokens(Chunk(0, data, bounds))
    at = window_rows(starts, windows.length)
    flags = compare(codes, starts, starts[:-1] + seed, doc)
    row = np.searchsorted(starts, at, "right") - 1
    step = np.concatenate([[True], (row[1:] != row[:-1]) | (flags[1:] != flags[:-1])]) if len(at) else np.zeros(0, bool)
    first = np.flatnonzero(step)
    last = np.append(first[1:], len(at)) - 1
    first, last = first[flags[first]], last[flags[first]]
    run = row[first]
    begin = start[run] + at[first] - starts[run]
    end = begin + last - first + windows.length
    yield pa.RecordBatch.from_arrays(
        [pa.array(doc[run]), pa.array(tie[run]), pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32))],
        names=["id", "tie", "begin", "end"],
    )
