"""Find and remove documents that contain passages of a benchmark."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from geomarts.llm.text import LETTERS_AND_DIGITS, Words, chunks, covered, member, runs, words

WINDOW = 10
BLOCK_CHARS = 8_000_000


@dataclass
class Suffixes:
    """Distinct benchmark suffixes that can start a match, cut at ``lengths`` words.

    ``tokens`` holds one suffix a row, padded with zeros; ``owner_starts`` and
    ``owners`` list the items in which each occurs.
    """

    tokens: np.ndarray
    lengths: np.ndarray
    owner_starts: np.ndarray
    owners: np.ndarray
    items: list[str]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Verbatim matches of benchmark items in each document.

    Words are runs of ASCII digits, letters (A-Z lower-cased) and characters
    beyond ASCII.  A match is ``window`` consecutive words of an item, or all
    words of a shorter one.  Every task sorts the suffixes of its documents'
    words into a suffix array, a few megabytes of text at a time, and
    binary-searches every benchmark suffix in it; consecutive hits join into
    the longest matches.  The benchmark, a fixed set of items, goes to the tasks
    in blocks of bounded size; documents are never shuffled.

    Output, one row per row of ``docs``: doc_id, n_words, n_hit (words inside a
    match), item_ids (sorted as text), matches (start word and number of words
    of each maximal run of hit words).  NULL and empty texts have no words and
    match nothing; items with a NULL id or no words are left out; other columns are
    ignored.
    """
    out = docs.select("doc_id", "text")
    kind = out.schema["doc_id"].dataType.simpleString()
    blocks = list(_blocks(benchmark, window))
    schema = f"doc_id {kind}, n_words bigint, n_hit bigint, item_ids array<string>, matches array<struct<start:int,n_words:int>>"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r for found in _search(batch.column("text"), blocks, window) for r in found]
            cols = list(zip(*rows, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(cols[0], pa.int64()),
                    pa.array(cols[1], pa.int64()),
                    pa.array(cols[2], pa.list_(pa.string())),
                    pa.array(cols[3], pa.list_(pa.struct([("start", pa.int32()), ("n_words", pa.int32())]))),
                ],
                names=["doc_id", "n_words", "n_hit", "item_ids", "matches"],
            )

    return out.mapInArrow(find, schema)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no match of ``benchmark_matches``, all columns as they are."""
    blocks = list(_blocks(benchmark, window))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = [r[1] == 0 for found in _search(batch.column("text"), blocks, window) for r in found]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def _blocks(benchmark: DataFrame, window: int) -> Iterator[Suffixes]:
    """The benchmark's suffixes, for items of at most ``BLOCK_CHARS`` characters together (or one longer item)."""
    items, size = [], 0
    chosen = benchmark.selectExpr("CAST(item_id AS string) AS item", "text").where("item IS NOT NULL").distinct()
    for row in chosen.toLocalIterator():
        if items and size + len(row.text or "") > BLOCK_CHARS:
            yield _suffixes(items, window)
            items, size = [], 0
        items.append((row.item, row.text))
        size += len(row.text or "")
    if items:
        yield _suffixes(items, window)


def _suffixes(items: list[tuple[str, str | None]], window: int) -> Suffixes:
    names = sorted({item for item, _ in items})
    number = {item: i for i, item in enumerate(names)}
    tokens, lengths, owners = [np.zeros((0, window), np.uint64)], [np.zeros(0, int)], [np.zeros(0, int)]
    texts = pa.array([text for _, text in items], pa.string())
    for chunk in chunks(texts):
        found = words(chunk, LETTERS_AND_DIGITS, lower=True)
        for row in range(chunk.rows):
            own = found.hashes[found.starts[row] : found.starts[row + 1]]
            if not len(own):
                continue
            size = min(window, len(own))
            part = np.lib.stride_tricks.sliding_window_view(own, size)
            tokens.append(np.pad(part, ((0, 0), (0, window - size))))
            lengths.append(np.full(len(part), size))
            owners.append(np.full(len(part), number[items[chunk.first + row][0]]))
    table = np.column_stack([np.concatenate(tokens), np.concatenate(lengths).astype(np.uint64)])
    distinct, which = np.unique(table, axis=0, return_inverse=True) if len(table) else (table, np.zeros(0, int))
    pairs = np.unique(np.column_stack([which.ravel(), np.concatenate(owners)]), axis=0)
    starts = np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1))
    return Suffixes(distinct[:, :window], distinct[:, window].astype(int), starts, pairs[:, 1], names)


def _search(texts: pa.Array, blocks: list[Suffixes], window: int) -> Iterator[list[tuple]]:
    """For each row of each chunk: number of words, words hit, items, matches."""
    for chunk in chunks(texts):
        found = words(chunk, LETTERS_AND_DIGITS, lower=True)
        hit = np.zeros(len(found.hashes), bool)
        items: list[set[str]] = [set() for _ in range(chunk.rows)]
        for block in blocks:
            at, pattern = _occurrences(found, block, window)
            hit |= covered(at, at + block.lengths[pattern], len(hit))
            row = np.searchsorted(found.starts, at, "right") - 1
            for r, p in np.unique(np.column_stack([row, pattern]), axis=0):
                own = block.owners[block.owner_starts[p] : block.owner_starts[p + 1]]
                items[r].update(block.items[i] for i in own)
        total = np.concatenate([[0], np.cumsum(hit)])[found.starts]
        matches: list[list[dict]] = [[] for _ in range(chunk.rows)]
        for start, end in _by_row(hit, found.starts):
            row = int(np.searchsorted(found.starts, start, "right")) - 1
            matches[row].append({"start": start - int(found.starts[row]), "n_words": end - start})
        yield [
            (int(found.starts[r + 1] - found.starts[r]), int(total[r + 1] - total[r]), sorted(items[r]), matches[r])
            for r in range(chunk.rows)
        ]


def _by_row(hit: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int]]:
    begin, end = runs(hit, starts)
    return zip(begin.tolist(), end.tolist(), strict=True)


def _occurrences(found: Words, block: Suffixes, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each benchmark suffix occurs: first word and number of the suffix."""
    array, columns = _suffix_array(found, block, window)
    alive = np.arange(len(block.lengths))
    low, high = np.zeros(len(alive), int), np.full(len(alive), len(array))
    done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for depth in range(window):
        ended = (block.lengths[alive] == depth) & (low < high)
        done.append((alive[ended], low[ended], high[ended]))
        going = (block.lengths[alive] > depth) & (low < high)
        alive, low, high = alive[going], low[going], high[going]
        wanted = block.tokens[alive, depth]
        low, high = _bisect(columns[depth], wanted, low, high, False), _bisect(columns[depth], wanted, low, high, True)
    some = low < high
    done.append((alive[some], low[some], high[some]))
    pattern, low, high = (np.concatenate(x) for x in zip(*done, strict=True))
    count = high - low
    at = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))
    return array[at], np.repeat(pattern, count)


def _suffix_array(found: Words, block: Suffixes, window: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffixes of the rows' words in order of their first ``window`` words, and those words by depth.

    Suffixes that start with no benchmark suffix's first words cannot match and
    stay out.  Beyond a row's end the words count as zero.
    """
    size = len(found.hashes)
    row_end = np.repeat(found.starts[1:], np.diff(found.starts))
    padded = np.concatenate([found.hashes, np.zeros(window, np.uint64)])
    at = np.flatnonzero(member(found.hashes, np.unique(block.tokens[:, 0])))
    if window > 1:
        single = np.unique(block.tokens[block.lengths == 1, 0])
        pairs = np.unique(block.tokens[:, 0] * np.uint64(3) + block.tokens[:, 1])
        at = at[member(padded[at] * np.uint64(3) + padded[at + 1], pairs) | member(padded[at], single)]
    columns = [np.where(at + d < row_end[at], padded[at + d], np.uint64(0)) for d in range(window)]
    order = np.lexsort(columns[::-1])
    return at[order], [c[order] for c in columns]


def _bisect(values: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray, after: bool) -> np.ndarray:
    """Binary search of each wanted value between its own bounds, all at once."""
    low, high = low.copy(), high.copy()
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        right = values[middle] <= wanted[open_] if after else values[middle] < wanted[open_]
        low[open_[right]] = middle[right] + 1
        high[open_[~right]] = middle[~right]
    return low
