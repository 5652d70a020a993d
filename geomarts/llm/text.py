"""Texts as arrays: words, rolling hashes and minimizers over Arrow string columns.

Tasks receive texts in Arrow batches.  ``chunks`` cuts a batch into pieces of a
few megabytes, so the arrays derived from a piece stay small however many
documents a batch holds; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CHUNK_BYTES = 2 << 20

# Odd random codes for the 256 byte values and the odd base of the polynomial hashes.
_CODES = np.random.default_rng(20).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_WORD = (1 << 64) - 1


@dataclass
class Chunk:
    """Consecutive rows of a batch: their UTF-8 bytes end to end, and where each row starts."""

    first: int
    data: np.ndarray
    starts: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.starts) - 1


@dataclass
class Words:
    """The words of a chunk: byte ranges, 64-bit hashes, and the number of the first word of each row."""

    begin: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The rows of a string array in order, a few megabytes at a time; NULL is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    at = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
        yield Chunk(row, data[at[row] : at[last]], at[row : last + 1] - at[row])
        row = last


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that says for each byte value whether it lies in one of the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


# Digits, a-z after lower-casing, and every character beyond ASCII.
LETTERS_AND_DIGITS = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
# Everything but blank and the control characters from tab to carriage return.
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
# A-Z to a-z, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def words(chunk: Chunk, word_bytes: np.ndarray, lower: bool = False) -> Words:
    """Maximal runs of word bytes in each row; equal words have equal hashes."""
    data = LOWER[chunk.data] if lower else chunk.data
    n = len(data)
    inside = word_bytes[data]
    edges = chunk.starts[(chunk.starts > 0) & (chunk.starts < n)]
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[edges] = False
    after[edges - 1] = False
    begin, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    starts = np.searchsorted(begin, chunk.starts)
    return Words(begin, end, range_hashes(data, begin, end), starts)


def range_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; ranges are ordered and do not overlap."""
    if not len(begin):
        return np.zeros(0, np.uint64)
    size = end - begin
    inner = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
    power = np.full(int(size.max()), _BASE, np.uint64)
    power[0] = 1
    power = np.multiply.accumulate(power)
    values = _CODES[data[np.repeat(begin, size) + inner]] * power[inner]
    return mixed(np.add.reduceat(values, np.cumsum(size) - size))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the polynomial hashes over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _CODES[data]


def rolling(codes: np.ndarray, length: int, base: int = _BASE) -> np.ndarray:
    """The hash of every ``length`` consecutive codes, by doubling: one entry for each possible start."""
    if len(codes) < length:
        return np.zeros(0, np.uint64)
    out, out_length, part, part_length, power = None, 0, codes, 1, base
    rest = length
    while True:
        if rest & 1:
            if out is None:
                out, out_length = part, part_length
            else:
                n = len(codes) - out_length - part_length + 1
                out = out[:n] * np.uint64(power) + part[out_length : out_length + n]
                out_length += part_length
        rest >>= 1
        if not rest:
            return mixed(out)
        part = part[:-part_length] * np.uint64(power) + part[part_length:]
        part_length, power = 2 * part_length, power * power & _WORD


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def window_rows(starts: np.ndarray, length: int) -> np.ndarray:
    """Starts of the windows of ``length`` tokens that lie within one row; ``starts`` are the rows' first tokens."""
    count = np.maximum(np.diff(starts) - length + 1, 0)
    return np.repeat(starts[:-1] - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))


def member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values stand in an ascending array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def covered(begin: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` tokens lie in any of the ranges."""
    steps = np.bincount(begin, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0


def runs(flags: np.ndarray, starts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each maximal run of true flags, cut at ``starts``."""
    before = np.zeros(len(flags) + 1, bool)
    before[1:] = flags
    after = np.append(flags, False)
    opens, closes = after & ~before, before & ~after
    if starts is not None:
        cuts = starts[(starts > 0) & (starts < len(flags))]
        both = cuts[flags[cuts] & flags[cuts - 1]]
        opens[both] = closes[both] = True
    return np.flatnonzero(opens), np.flatnonzero(closes)


def span_hashes(codes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of codes; ranges may overlap."""
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = (np.full(len(codes) + 1, b, np.uint64) for b in (_BASE, inverse))
    up[0] = down[0] = 1
    up, down = np.multiply.accumulate(up), np.multiply.accumulate(down)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:-1], out=total[1:])
    return mixed((total[end] - total[begin]) * down[begin] + (end - begin).astype(np.uint64))


def free_names(table: DataFrame, *names: str) -> list[str]:
    """These names for columns to add for a while, with underscores behind those that the table has already."""
    taken = {column.lower() for column in table.columns}
    return [next(free for k in count() if (free := name + "_" * k).lower() not in taken) for name in names]
