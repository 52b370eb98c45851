"""Words of whole Arrow string columns as NumPy arrays.

Python tasks that look at every word of a corpus spend most of their time on
word objects.  These helpers never make any: they find the words of a batch in
its UTF-8 buffer and hash words and windows of words with prefix sums, at a few
nanoseconds per byte.  Separators are single ASCII bytes, so splitting bytes
splits code points correctly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags: True for bytes inside one of the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


WHITE_SPACE = separators((0x09, 0x0D), (0x20, 0x20))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_TABLE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and its inverse modulo 2**64 for i below ``size``."""
    known = _powers.get(base)
    if known is None or len(known[0]) < size:
        size = max(size, 1 << 16)
        tables = []
        for factor in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        known = _powers[base] = (tables[0], tables[1])
    return known


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(values: np.ndarray, begin: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """64-bit hash of ``values[begin:end]`` for each span; ``values`` are uint64."""
    power, inverse = _power_tables(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=sums[1:])
    return mix((sums[end] - sums[begin]) * inverse[begin] + (end - begin).astype(np.uint64))


class Text:
    """The words of an Arrow string array; null counts as empty.

    ``begin`` and ``end`` are byte positions in ``data``; words of row r are
    ``first[r]`` to ``first[r + 1]``; ``offsets`` are the rows' byte positions.
    """

    def __init__(self, column: pa.Array, breaks: np.ndarray = WHITE_SPACE, lower: bool = False):
        column = pc.fill_null(column, "")
        kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
        offsets = np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
        data = column.buffers()[2]
        data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
        self.offsets = offsets - offsets[0]
        self.data = LOWER[data] if lower else data
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~breaks[self.data]
        edge = np.zeros(len(data) + 1, bool)
        edge[self.offsets] = True
        self.begin = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
        self.end = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
        self.first = np.searchsorted(self.begin, self.offsets)

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.n_words)

    def spans(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of byte spans."""
        return span_hashes(_TABLE[self.data], begin, end, _BASE)

    def hashes(self) -> np.ndarray:
        """A hash of each word."""
        return self.spans(self.begin, self.end)

    def windows(self, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of ``size`` words inside one row."""
        left = np.repeat(self.first[1:], self.n_words) - np.arange(len(words))
        start = np.flatnonzero(left >= size)
        return start, span_hashes(words, start, start + size, _WORD_BASE)

    def word(self, i: int) -> str:
        return self.data[self.begin[i]:self.end[i]].tobytes().decode()


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Flags of the words covered by windows of ``size`` words."""
    change = np.zeros(total + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return np.cumsum(change[:-1]) > 0


def per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``bounds``."""
    sums = np.zeros(len(values) + 1, np.int64 if values.dtype.kind in "bui" else np.float64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def gathered(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``flat[start:start + size]`` of each pair, one after the other."""
    total = np.cumsum(sizes)
    return flat[np.repeat(starts - (total - sizes), sizes) + np.arange(total[-1] if len(total) else 0)]


def small_batches(rows: DataFrame) -> DataFrame:
    """``rows``, after limiting the session's Arrow batches to a few megabytes.

    Spark limits batches by rows alone unless told otherwise, and thousands of
    long texts at once fill the buffers on both sides of a Python task.
    """
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return rows


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``limit`` bytes of text (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < len(total):
            before = total[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(total, before + limit, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def repeated(keys: np.ndarray) -> np.ndarray:
    """Flags of the keys that occur twice or more."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys
