"""Benchmark passages in documents, also after edits.

Texts are compared as sequences of words without regard to case, and a document leaks an
item when some passage of it turns into the item with edits of a fifth of the
item's words at most.

- An edit touches three of the item's triples of consecutive words at most, so
  any such passage still holds many of them.  Only documents with that many are
  looked at, in windows of the item's size that are aligned with a shared triple.
- Each window is embedded by random walks that copy the word under the pointer
  and step on or stay by a random bit of that word and time: two sequences with a
  small edit distance get embeddings with a small Hamming distance.
- A few sampled places of each embedding form a key.  Windows that share one of
  the keys with an item of the same size are candidates.
- The edit distance of each candidate is computed in full.

Items of 3 to 7 words are too short for that and are searched for exact copies.
In scripts written without spaces every character counts as a word.

The items are taken in blocks of bounded size, each of which is compared with
all documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.llm.graphs import measured
from citylake.llm.textscan import Text, mix, separators, slices, small_batches
from citylake.session import materialize, table_path

SEPARATORS = separators((0, 47), (58, 96), (123, 127))
EDITS = 0.2
WALKS, SAMPLES = 32, 3
SEED_WORDS = 3
MIN_WORDS = 8
BLOCK_BYTES = 8 << 20
#: Full-width signs, or a character of the scripts that put no spaces between words.
UNSPACED = r"[\u3000-\u303F\uFF01-\uFF0F\uFF1A-\uFF20]|([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"


def folded(text: str = "text") -> Column:
    """A text in small letters of any alphabet, with spaces around the characters of scripts without them and for full-width signs.

    Letters that share a capital become one (ß is SS in capitals, σ and ς are both Σ).
    """
    small = F.replace(F.replace(F.lower(text), F.lit("ß"), F.lit("ss")), F.lit("ς"), F.lit("σ"))
    return F.regexp_replace(small, UNSPACED, " $1 ").alias(text)


def item_words(texts: list[str | None]) -> list[np.ndarray]:
    text = Text(pa.array(texts, pa.string()), SEPARATORS)
    return np.split(text.hashes(), text.first[1:-1])


def walk_keys(words: np.ndarray, start: np.ndarray, stop: np.ndarray, size: int) -> np.ndarray:
    """Sampled keys, one column for each walk, of the windows ``words[start:stop]``, which stand for ``size`` words."""
    random = np.random.default_rng(size)
    steps = 2 * size
    words = np.append(words, np.uint64(0))
    keys = np.zeros((len(start), WALKS), np.uint64)
    for walk in range(WALKS):
        sampled = set(random.choice(steps - steps // 8, SAMPLES, replace=False).tolist())
        times = random.integers(1, 1 << 63, steps, dtype=np.uint64) | np.uint64(1)
        at = start.copy()
        key = np.full(len(start), walk + 1, np.uint64)
        for step in range(max(sampled) + 1):
            word = words[np.where(at < stop, at, -1)]
            if step in sampled:
                key = mix(key + word)
            at += (word * times[step] >> np.uint64(63)).astype(np.int64)
        keys[:, walk] = mix(key + np.uint64(size))
    return keys


def fitting_distance(item: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits between ``item`` and any stretch of each row of ``passages``, and where that stretch ends."""
    places = np.arange(passages.shape[1] + 1)
    cost = np.zeros((len(passages), len(places)), np.int64)
    for i, word in enumerate(item):
        new = cost + 1
        new[:, 1:] = np.minimum(new[:, 1:], cost[:, :-1] + (passages != word))
        new[:, 0] = i + 1
        cost = np.minimum.accumulate(new - places, axis=1) + places
    return cost.min(axis=1), cost.argmin(axis=1)


class ItemIndex:
    """Shared triples and sampled keys of a block of items; their texts and those searched are ``folded``."""

    def __init__(self, item_ids: list[int], texts: list[str | None]):
        every = list(zip(item_ids, item_words(texts), strict=True))
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in range(SEED_WORDS, MIN_WORDS):
            own = [(self._windows(w, size)[0], i) for i, w in every if len(w) == size]
            if own:
                keys, ids = np.array([k for k, _ in own], np.uint64), np.array([i for _, i in own], np.int64)
                self.short[size] = keys[np.argsort(keys)], ids[np.argsort(keys)]
        found = [(i, w) for i, w in every if len(w) >= MIN_WORDS]
        self.ids, self.items = [i for i, _ in found], [w for _, w in found]
        sizes = np.array([len(w) for w in self.items], np.int64)
        triples = [self._triples(w) for w in self.items]
        keys = np.concatenate([*triples, np.zeros(0, np.uint64)])
        offset = np.concatenate([*(np.arange(len(t)) for t in triples), np.zeros(0, np.int64)]).astype(np.int64)
        owner = np.repeat(np.arange(len(sizes)), sizes - SEED_WORDS + 1)
        order = np.argsort(keys)
        self.sizes, self.triples, self.offset, self.owner = sizes, keys[order], offset[order], owner[order]
        self.least = np.maximum(sizes - SEED_WORDS + 1 - SEED_WORDS * (EDITS * sizes).astype(np.int64), 1)
        self.filter = np.zeros(1 << 22, bool)
        self.filter[self.triples & np.uint64((1 << 22) - 1)] = True
        tables, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for size in np.unique(sizes):
            group = np.flatnonzero(sizes == size)
            words = np.concatenate([self.items[i] for i in group])
            start = np.arange(len(group)) * size
            tables.append(walk_keys(words, start, start + size, int(size)).ravel())
            owners.append(np.repeat(group, WALKS))
        keys = np.concatenate(tables)
        order = np.argsort(keys)
        self.keys, self.owners = keys[order], np.concatenate(owners)[order]

    @staticmethod
    def _windows(words: np.ndarray, size: int) -> np.ndarray:
        """A key of every ``size`` consecutive words."""
        count = max(len(words) - size + 1, 0)
        return mix(sum(words[i:i + count] * np.uint64(2 * i + 3) for i in range(size)))

    @classmethod
    def _triples(cls, words: np.ndarray) -> np.ndarray:
        return cls._windows(words, SEED_WORDS)

    @staticmethod
    def _matches(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``wanted`` and ``keys`` of all equal pairs."""
        low, high = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, "right")
        count = high - low
        which = np.repeat(np.arange(len(wanted)), count)
        return which, np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + low[which]

    def leaks(self, text: Text) -> list[tuple[int, int, int, int, int]]:
        """(row, item id, edits, first word, last word) of the best passage for each leaked item of each row."""
        words, row = text.hashes(), text.row
        return sorted([*self._short_leaks(text, words, row), *self._long_leaks(text, words, row)])

    def _short_leaks(self, text: Text, words: np.ndarray, row: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """The first exact copy of each short item in each row."""
        found: dict[tuple[int, int], tuple[int, int, int]] = {}
        for size, (keys, ids) in self.short.items():
            which, place = self._matches(keys, self._windows(words, size))
            inside = row[which] == row[np.minimum(which + size - 1, len(row) - 1)]
            for at, item in zip(which[inside].tolist(), ids[place[inside]].tolist(), strict=True):
                first = at - int(text.first[row[at]])
                found.setdefault((int(row[at]), item), (0, first, first + size - 1))
        return [(*key, *passage) for key, passage in found.items()]

    def _long_leaks(self, text: Text, words: np.ndarray, row: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        if len(words) < SEED_WORDS or not self.items:
            return []
        triples = self._triples(words)
        at = np.flatnonzero(self.filter[triples & np.uint64((1 << 22) - 1)])
        at = at[row[at] == row[at + SEED_WORDS - 1]]
        which, seed = self._matches(self.triples, triples[at])
        _, pair, shared = np.unique(row[at[which]] * len(self.items) + self.owner[seed], return_inverse=True, return_counts=True)
        enough = shared[pair] >= self.least[self.owner[seed]]
        which, seed = which[enough], seed[enough]
        first, last = text.first[row[at[which]]], text.first[row[at[which]] + 1]
        windows = np.unique(np.stack([self.sizes[self.owner[seed]], np.maximum(at[which] - self.offset[seed], first), last]), axis=1)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for size in np.unique(windows[0]):
            _, start, last = windows[:, windows[0] == size]
            keys = walk_keys(words, start, np.minimum(start + size, last), int(size))
            which, place = self._matches(self.keys, keys.ravel())
            pairs = np.unique(np.stack([self.owners[place], which // WALKS]), axis=1)
            allowed = int(EDITS * size)
            for item in np.unique(pairs[0]):
                own = pairs[1][pairs[0] == item]
                begin = np.maximum(start[own] - allowed, text.first[row[start[own]]])
                reach = begin[:, None] + np.arange(size + 3 * allowed)
                passages = np.where(reach < last[own][:, None], words[np.minimum(reach, len(words) - 1)], np.uint64(0))
                edits, end = fitting_distance(self.items[item], passages)
                for i in np.flatnonzero(edits <= allowed):
                    stop = int(begin[i] + end[i])
                    key, r = (int(row[start[own[i]]]), int(item)), text.first[row[start[own[i]]]]
                    best[key] = min(best.get(key, (1 << 30, 0, 0)), (int(edits[i]), max(0, stop - int(size) - int(r)), stop - 1 - int(r)))
        return [(r, self.ids[item], *found) for (r, item), found in best.items()]


def leaked_passages(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document and leaked item: ``doc_id``, ``item_id``, ``edits``, ``first_word``, ``last_word``.

    Words count from 0 over the document's words of letters and digits; the span is that of the closest passage.  Null and empty texts leak
    nothing; items of fewer than 3 words are no evidence and are left out;
    repeated rows and items give repeated findings.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    dealt = items.withColumn("_block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))

    def search(block: int) -> DataFrame:
        rows = dealt.where(F.col("_block") == block).select("item_id", folded()).toPandas()
        index = ItemIndex(rows["item_id"].tolist(), rows["text"].tolist())

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches):
                found = index.leaks(Text(part.column("text"), SEPARATORS))
                columns = list(zip(*found, strict=True)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()).take(pa.array(columns[0], pa.int64())), *(pa.array(c, pa.int64()) for c in columns[1:])],
                    ["doc_id", "item_id", "edits", "first_word", "last_word"])

        return small_batches(docs).select("doc_id", folded()).mapInArrow(run, "doc_id long, item_id long, edits long, first_word long, last_word long")

    return reduce(DataFrame.union, map(search, range(blocks)))


def find_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """All benchmark items found in the ``documents`` table."""
    return leaked_passages(*(spark.read.parquet(table_path(base_dir, t)) for t in ("documents", "benchmark")))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that leak no item, with all their columns.

    Rows are told apart by a hash of id and text, which those without an id have too.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    leaked = materialize(leaked_passages(keyed.select(F.col("_row").alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("_row")).distinct())
    return keyed.join(measured(leaked), "_row", "left_anti").select(*docs.columns)
