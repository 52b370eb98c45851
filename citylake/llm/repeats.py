"""Passages that repeat across documents, found by fixed-block anchors.

Every run of ``window`` words that also starts in a document with a smaller id
is removed.  Any two equal runs share one of the non-overlapping blocks of half
that length into which each document is cut, so:

1. the blocks are indexed and probed with every rolling window of their length;
2. around each hit, the runs of full length are looked up in turn, which extends
   the hit word by word to the maximal repeat;
3. the covered words are taken out.

Documents are dealt to units of a few megabytes, and each step sends a unit's
distinct hashes, packed, to the bucket that owns them.  A bucket answers with one
bit for each hash, so a passage that a third of all documents share costs one
entry per unit, whichever way it travels.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.llm.textscan import Text, covered
from citylake.session import table_path

WINDOW = 13
UNIT_BYTES = 8 << 20
NO_ID = np.iinfo(np.int64).max
ENTRIES = "bucket long, unit long, hashes binary, ids binary, anchors binary"
ANSWERS = "unit long, bucket long, bits binary, anchors binary"


class Unit:
    """The words of one unit of documents and their windows."""

    def __init__(self, table: pa.Table, window: int, buckets: int):
        self.text = Text(table.column("text").combine_chunks() if table.num_rows else pa.array([], pa.string()))
        self.ids = table.column("doc_id").fill_null(NO_ID).to_numpy()
        self.window, self.block, self.buckets = window, (window + 1) // 2, buckets
        self.words, self.row = self.text.hashes(), self.text.row

    def _windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        start, hashes = self.text.windows(self.words, size)
        known = self.ids[self.row[start]] != NO_ID
        return start[known], hashes[known]

    def _by_bucket(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order of distinct hashes by bucket, and where each bucket begins."""
        bucket = (hashes >> np.uint64(32)) % np.uint64(self.buckets)
        return np.argsort(bucket, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(bucket.astype(np.int64), minlength=self.buckets))])

    def probes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Starts and distinct numbers of all rolling blocks; by bucket, their packed hashes: 30 bits, then
        whether several documents of the unit hold the block and whether it is one of the index."""
        start, hashes = self._windows(self.block)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        row = self.row[start]
        several = np.zeros(len(distinct), bool)
        several[which[row != row[first][which]]] = True
        indexed = np.zeros(len(distinct), bool)
        indexed[which[(start - self.text.first[row]) % self.block == 0]] = True
        order, bounds = self._by_bucket(distinct)
        packed = (distinct & np.uint64((1 << 30) - 1)).astype(np.uint32) << np.uint32(2)
        packed |= several.astype(np.uint32) << np.uint32(1) | indexed.astype(np.uint32)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return start, place[which], packed[order], bounds

    def candidates(self, anchors: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Starts and distinct numbers of the full windows around anchors; by bucket, their hashes and smallest ids."""
        start, which, packed, bounds = self.probes()
        hit = self._bits(anchors, bounds)[which]
        near = np.zeros(len(self.words) + 1, np.int64)
        near[start[hit] + 1] = 1
        near = np.cumsum(near)
        start, hashes = self._windows(self.window)
        inside = near[start + self.window - self.block + 1] > near[start]
        start, hashes = start[inside], hashes[inside]
        distinct, which = np.unique(hashes, return_inverse=True)
        least = np.full(len(distinct), NO_ID)
        np.minimum.at(least, which, self.ids[self.row[start]])
        order, bounds = self._by_bucket(distinct)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return start, place[which], distinct[order], least[order], bounds

    @staticmethod
    def _bits(answers: dict[int, bytes], bounds: np.ndarray) -> np.ndarray:
        bits = np.zeros(bounds[-1], bool)
        for bucket, data in answers.items():
            size = bounds[bucket + 1] - bounds[bucket]
            bits[bounds[bucket]:bounds[bucket + 1]] = np.unpackbits(np.frombuffer(data, np.uint8), count=size)
        return bits

    def removed(self, anchors: dict[int, bytes], earlier: dict[int, bytes]) -> np.ndarray:
        """Flags of the words in windows that start in an earlier document, of this unit or another."""
        start, which, _, least, bounds = self.candidates(anchors)
        gone = self._bits(earlier, bounds)[which] | (self.ids[self.row[start]] > least[which])
        return covered(start[gone], self.window, len(self.words))


def _entries(unit: int, bounds: np.ndarray, columns: list[np.ndarray | None], anchors: dict[int, bytes]) -> pa.Table:
    """A row for each bucket that gets hashes or whose earlier answer must travel on."""
    used = [b for b in range(len(bounds) - 1) if bounds[b + 1] > bounds[b] or b in anchors]
    packed = [pa.array([None if c is None else c[bounds[b]:bounds[b + 1]].tobytes() for b in used], pa.binary()) for c in columns]
    return pa.table([pa.array(used, pa.int64()), pa.array([unit] * len(used), pa.int64()), *packed,
                     pa.array([anchors.get(b) for b in used], pa.binary())], ["bucket", "unit", "hashes", "ids", "anchors"])


def _joined(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    parts = [np.frombuffer(x, kind) for x in column.to_pylist()]
    return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


def _answers(table: pa.Table, flags: np.ndarray, bounds: np.ndarray, only_hits: bool) -> pa.Table:
    bits = [np.packbits(flags[a:b]).tobytes() if flags[a:b].any() else None for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    out = pa.table([table.column("unit"), table.column("bucket"), pa.array(bits, pa.binary()), table.column("anchors")],
                   ["unit", "bucket", "bits", "anchors"])
    return out.filter(pa.array([b is not None for b in bits])) if only_hits else out


def _shared_blocks(table: pa.Table) -> pa.Table:
    """Which blocks are in the index and in another document."""
    packed, bounds = _joined(table.column("hashes"), np.uint32)
    order = np.argsort(packed)
    hashes = packed[order] >> np.uint32(2)
    runs = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    marks = np.bitwise_or.reduceat(packed[order] & np.uint32(3), runs)
    size = np.diff(np.append(runs, len(order)))
    flags = np.empty(len(order), bool)
    flags[order] = np.repeat((marks & 1 > 0) & ((marks & 2 > 0) | (size > 1)), size)
    return _answers(table, flags, bounds, only_hits=True)


def _earlier_windows(table: pa.Table) -> pa.Table:
    """Which windows start in a document with a smaller id than any in their unit."""
    hashes, bounds = _joined(table.column("hashes"), np.uint64)
    ids, _ = _joined(table.column("ids"), np.int64)
    distinct, which = np.unique(hashes, return_inverse=True)
    least = np.full(len(distinct), NO_ID)
    np.minimum.at(least, which, ids)
    return _answers(table, ids > least[which], bounds, only_hits=False)


def _by_bucket(table: pa.Table, column: str) -> dict[int, bytes]:
    return {b: x for b, x in zip(table.column("bucket").to_pylist(), table.column(column).to_pylist(), strict=True) if x is not None}


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (the kept words joined by one space) of every row.

    Null texts have no words.  Rows without an id lose nothing and take nothing
    from others; rows that repeat an id count as one document.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    units = size // UNIT_BYTES + 1
    rows = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(units)).alias("unit"), F.col("doc_id").cast("long").alias("doc_id"), "text")

    def probe(key: tuple, table: pa.Table) -> pa.Table:
        _, _, packed, bounds = Unit(table, window, units).probes()
        return _entries(key[0].as_py(), bounds, [packed, None], {})

    def extend(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        anchors = _by_bucket(answers, "bits")
        if not anchors:
            return _entries(0, np.zeros(1, np.int64), [None, None], {})
        _, _, hashes, ids, bounds = Unit(table, window, units).candidates(anchors)
        return _entries(key[0].as_py(), bounds, [hashes, ids], anchors)

    def cut(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        unit = Unit(table, window, units)
        anchors, earlier = _by_bucket(answers, "anchors"), _by_bucket(answers, "bits")
        gone = unit.removed(anchors, earlier) if anchors else np.zeros(len(unit.words), bool)
        text, kept = unit.text, []
        data = text.data.tobytes()
        for at, end, a, b in zip(text.offsets[:-1].tolist(), text.offsets[1:].tolist(), text.first[:-1].tolist(), text.first[1:].tolist(), strict=True):
            words, lost = data[at:end].split(), gone[a:b]
            kept.append(b" ".join(compress(words, ~lost) if lost.any() else words))
        lost = np.concatenate([[0], np.cumsum(gone)])
        return pa.table([table.column("doc_id"), pa.array(text.n_words), pa.array(np.diff(lost[text.first])),
                         pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    by_unit = rows.groupBy("unit")
    anchors = by_unit.applyInArrow(probe, ENTRIES).groupBy("bucket").applyInArrow(_shared_blocks, ANSWERS)
    windows = by_unit.cogroup(anchors.groupBy("unit")).applyInArrow(extend, ENTRIES)
    earlier = windows.groupBy("bucket").applyInArrow(_earlier_windows, ANSWERS)
    return by_unit.cogroup(earlier.groupBy("unit")).applyInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string")


def remove_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document, as counts and a checksum of its kept words."""
    return without_repeats(spark.read.parquet(table_path(base_dir, "documents"))).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
