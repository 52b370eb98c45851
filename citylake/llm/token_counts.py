"""Number of tokens of whole documents, by looking up the pieces that a tokenizer cuts texts into.

A byte-level tokenizer encodes each pre-token (a word with the space before it,
a number, a run of signs) on its own, so a text has as many tokens as its
pre-tokens together.  Most of a corpus consists of a few thousand of them:

1. Every task lists the most frequent pre-tokens of its texts.  The lists, at
   most ``LISTED`` rows a task, are summed, and the numbers of tokens of the first
   ``TABLE_WORDS`` go to all tasks as one small hash table.
2. A second pass looks each pre-token up in that table.  What is not there is
   encoded once and kept in the worker's own cache.

No pre-token of a text is ever shuffled.  The table decides only how fast the
second pass is, never what it counts.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.llm.textscan import per_row, slices, small_batches, span_hashes
from citylake.session import table_path

LISTED = 4096
TABLE_WORDS = 32_768
#: Pre-tokens that a worker keeps; it starts anew when they are more.
CACHE_WORDS = 400_000
#: Longer pre-tokens are rare and encoded each time.
CACHE_BYTES = 200
BLOCK_BYTES = 1 << 20
LIMIT = 1024

#: Kinds of bytes: letter, digit, sign, apostrophe, white space, byte of a character beyond ASCII, any other.
LETTER, DIGIT, SIGN, APOSTROPHE, SPACE, BEYOND, OTHER = range(7)
KINDS = np.full(256, OTHER, np.uint8)
for _kind, _chars in ((SIGN, range(33, 127)), (DIGIT, b"0123456789"), (APOSTROPHE, b"'"), (SPACE, b" \t\n\r"), (BEYOND, range(128, 256)),
                      (LETTER, b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")):
    KINDS[list(_chars)] = _kind
#: Between these kinds one pre-token always ends and the next begins, whatever else the text holds.
CUTS = np.zeros((7, 7), bool)
for _left, _right in ((LETTER, (DIGIT, SIGN, APOSTROPHE, SPACE)), (DIGIT, (LETTER, SIGN, APOSTROPHE, SPACE)), (SIGN, (LETTER, DIGIT, SPACE)),
                      (APOSTROPHE, (DIGIT, SPACE)), (BEYOND, (SPACE,))):
    CUTS[_left, list(_right)] = True
#: Last two bytes of the white space characters beyond ASCII, after which nothing is cut.
WIDE_SPACES = np.array([0xC285, 0xC2A0, 0x9A80, *range(0x8080, 0x808B), 0x80A8, 0x80A9, 0x80AF, 0x819F], np.uint16)

_KEYS = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0xA24BAED4963EE407


class Pieces:
    """The pre-tokens of an Arrow string array as byte spans ``begin`` to ``end`` of ``data``.

    A piece may hold more than one pre-token where a cut is not certain; it is
    then encoded as a whole, which gives the same number of tokens.
    """

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        self.data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0]
        kinds = KINDS[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[1:-1] = CUTS[kinds[:-1], kinds[1:]]
        wide = np.flatnonzero(edge[2:-1] & (kinds[1:-1] == BEYOND)) + 2
        edge[wide[np.isin(self.data[wide - 2].astype(np.uint16) << 8 | self.data[wide - 1], WIDE_SPACES)]] = False
        edge[offsets] = True
        bounds = np.flatnonzero(edge)
        self.begin, self.end = bounds[:-1], bounds[1:]
        self.first = np.searchsorted(self.begin, offsets)

    def blocks(self) -> Iterator[slice]:
        """Runs of pieces that cover about ``BLOCK_BYTES``, so that a very long text needs no more memory than others."""
        at = 0
        while at < len(self.begin):
            stop = max(at + 1, int(np.searchsorted(self.end, self.begin[at] + BLOCK_BYTES, "right")))
            yield slice(at, stop)
            at = stop

    def hashes(self, block: slice) -> np.ndarray:
        begin, end = self.begin[block], self.end[block]
        return span_hashes(_KEYS[self.data[begin[0]:end[-1]]], begin - begin[0], end - begin[0], _BASE) | np.uint64(1 << 63)

    def text(self, i: int) -> str:
        return self.data[self.begin[i]:self.end[i]].tobytes().decode()


class HashTable:
    """Small numbers by 64-bit hash (never 0) in two flat arrays, looked up for whole arrays at once."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray):
        self.mask = (1 << max(4, (2 * len(hashes)).bit_length())) - 1
        self.keys, self.values, self.probes = np.zeros(self.mask + 1, np.uint64), np.zeros(self.mask + 1, np.int32), 1
        for key, value in zip(hashes.tolist(), values.tolist(), strict=True):
            probe = 0
            while self.keys[(key + probe) & self.mask] not in (0, key):
                probe += 1
            self.keys[(key + probe) & self.mask], self.values[(key + probe) & self.mask] = key, value
            self.probes = max(self.probes, probe + 1)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The value of each hash, -1 for those not in the table."""
        place = (hashes & np.uint64(self.mask)).astype(np.int64)
        found = np.where(self.keys[place] == hashes, self.values[place], -1)
        left = np.flatnonzero((found < 0) & (self.keys[place] != 0))
        for probe in range(1, self.probes):
            at = (place[left] + probe) & self.mask
            hit = self.keys[at] == hashes[left]
            found[left[hit]] = self.values[at[hit]]
            left = left[~hit & (self.keys[at] != 0)]
        return found


class TokenCounter:
    """Counts the tokens of texts as the library for a tokenizer file does (``.json`` or ``.model``)."""

    def __init__(self, path: str):
        self.by_piece, self.special = False, []
        self.cache: dict[int, int] = {}
        if path.endswith(".model"):
            from sentencepiece import SentencePieceProcessor

            pieces = SentencePieceProcessor(model_file=path)
            self.whole = lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
            return
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.whole = lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        with open(path, encoding="utf-8") as file:
            setup = json.load(file)
        split = setup.get("pre_tokenizer") or {}
        self.by_piece = (split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
                         and split.get("use_regex", True) and not setup.get("normalizer"))
        self.special = [token["content"] for token in setup.get("added_tokens") or []]

    def _missed(self, pieces: Pieces, places: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Tokens of the pieces at ``places``, from the worker's cache or newly encoded."""
        if len(self.cache) > CACHE_WORDS:
            self.cache.clear()
        distinct, at, back = np.unique(hashes, return_index=True, return_inverse=True)
        keys = distinct.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.cache]
        if new:
            counts = self.whole([pieces.text(i) for i in places[at[new]].tolist()])
            self.cache.update(zip((keys[i] for i in new), counts, strict=True))
        return np.fromiter(map(self.cache.__getitem__, keys), np.int64, len(keys))[back]

    def count(self, texts: pa.Array, table: HashTable) -> np.ndarray:
        """The number of tokens of each text; null counts as empty."""
        texts = pc.fill_null(texts, "")
        alone = np.full(len(texts), not self.by_piece)
        for token in self.special:
            alone |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        pieces = Pieces(pc.if_else(pa.array(alone), "", texts))
        tokens = np.zeros(len(pieces.begin), np.int64)
        for block in pieces.blocks():
            hashes = pieces.hashes(block)
            found = table.find(hashes)
            missed = np.flatnonzero(found < 0)
            long = (pieces.end[block] - pieces.begin[block])[missed] > CACHE_BYTES
            short, long = missed[~long], missed[long]
            found[short] = self._missed(pieces, short + block.start, hashes[short])
            if len(long):
                found[long] = self.whole([pieces.text(i + block.start) for i in long.tolist()])
            tokens[block] = found
        total = per_row(tokens, pieces.first)
        if alone.any():
            total[alone] = self.whole(texts.filter(pa.array(alone)).to_pylist())
        return total


_counters: dict[str, TokenCounter] = {}


def counter(path: str) -> TokenCounter:
    """The worker's counter for a tokenizer file."""
    if path not in _counters:
        _counters[path] = TokenCounter(path)
    return _counters[path]


def _listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The most frequent pieces of one task's texts."""
    seen: Counter[str] = Counter()
    for part in slices(batches):
        pieces = Pieces(part.column("text"))
        for block in pieces.blocks():
            _, at, counts = np.unique(pieces.hashes(block), return_index=True, return_counts=True)
            top = np.argsort(-counts, kind="stable")[:LISTED]
            top = top[(pieces.end - pieces.begin)[at[top] + block.start] <= CACHE_BYTES]
            for i, count in zip((at[top] + block.start).tolist(), counts[top].tolist(), strict=True):
                seen[pieces.text(i)] += count
            if len(seen) > 16 * LISTED:
                seen = Counter(dict(seen.most_common(4 * LISTED)))
    top = seen.most_common(LISTED)
    yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["piece", "n"])


def frequent_pieces(docs: DataFrame, tokenizer: str, words: int = TABLE_WORDS) -> Broadcast:
    """A broadcast table of the numbers of tokens of the ``words`` most frequent pieces (about 20 bytes each)."""
    run, found = counter(tokenizer), []
    if run.by_piece:
        lists = small_batches(docs).select("text").mapInArrow(_listed, "piece string, n long")
        found = [r["piece"] for r in lists.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(words).collect()]
    # One text of one piece each, so that each has the hash it has inside a longer text.
    pieces = Pieces(pa.array(found, pa.string()))
    whole = np.flatnonzero(np.diff(pieces.first) == 1)
    at = pieces.first[whole]
    hashes = np.concatenate([np.zeros(0, np.uint64), *(pieces.hashes(b) for b in pieces.blocks())])[at]
    return docs.sparkSession.sparkContext.broadcast(HashTable(hashes, np.array(run.whole([found[i] for i in whole]), np.int64)))


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = LIMIT, words: int = TABLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every row.

    Tokens are counted without those that open or close a text; special tokens
    written in a text count as the library counts them.  Null texts are empty
    and have none, repeated rows are counted each time, an empty table gives no
    rows, and other columns are not used.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    table = frequent_pieces(docs, tokenizer, words)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            n_bytes = pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64())
            n_tokens = counter(tokenizer).count(part.column("text"), table.value)
            yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), n_bytes, pa.array(n_tokens, pa.int64()), pa.array(n_tokens > limit)],
                                             ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return small_batches(docs).select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def measure_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size in bytes and tokens of every row of the ``documents`` table."""
    return count_tokens(spark.read.parquet(table_path(base_dir, "documents")))
