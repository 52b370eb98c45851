"""Token ids of documents in binary files with compressed document boundaries.

A file holds one segment:

    header    8 little-endian int64: magic, partition, number in the partition,
              documents, documents without an id, ids, bytes per id, low bits
    doc ids   one int64 per document (0 where there is none; those come first)
    bounds    Elias-Fano code of the documents' start positions and the end
    ids       all documents' token ids, one after the other

and a closing line feed.  Segments in order of (partition, number) hold the
documents in ascending order of their id, null first.  Spark's own writer and
reader move the bytes, so the files can lie in any store that Spark reaches.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylake.llm.textscan import slices, small_batches
from citylake.session import fresh_dir, materialize, table_path

MAGIC = 0x3153444E554F4254
END_ID = 2
HEADER = 8
SEGMENT_TOKENS = 4_000_000
MEMO_WORDS = 200_000
#: A space that is not alone between two characters that are not white space.
LOOSE_SPACE = r" [\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}] "

#: Byte-level vocabularies name bytes that don't print by the characters from 256 on; a space is number 32 of them.
UNPRINTED = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_NAMES = {b: 256 + i for i, b in enumerate(UNPRINTED)}
OPENING = chr(BYTE_NAMES[32])


class EliasFano:
    """A non-decreasing sequence of n integers below 2**63 in about 2 + log2(max / n) bits each.

    The low bits of each value are stored as they are; the high bits as gaps in
    unary.  The position of every 64th mark is kept too, so the value at any
    place is read by scanning a few bytes.
    """

    EVERY = 64

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, marks: np.ndarray):
        self.count, self.low_bits, self.low, self.high, self.marks = count, low_bits, low, high, marks

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        width = max(0, int(values[-1] // len(values)).bit_length() - 1)
        low = (values[:, None] >> np.arange(width)) & 1
        places = (values >> width) + np.arange(len(values))
        bits = np.zeros(int(places[-1]) + 1, np.uint8)
        bits[places] = 1
        return cls(len(values), width, np.packbits(low.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(bits, bitorder="little"), places[::cls.EVERY].astype(np.int64))

    def __getitem__(self, i: int) -> int:
        """The value at place i, without decoding the others."""
        at = int(self.marks[i // self.EVERY])
        left, byte = i % self.EVERY, at // 8
        here = int(self.high[byte]) >> (at % 8) << (at % 8)
        while here.bit_count() <= left:
            left -= here.bit_count()
            byte += 1
            here = int(self.high[byte])
        for _ in range(left):
            here &= here - 1
        place = 8 * byte + (here & -here).bit_length() - 1
        value = (place - i) << self.low_bits
        for bit in range(self.low_bits):
            where = i * self.low_bits + bit
            value |= (int(self.low[where // 8]) >> (where % 8) & 1) << bit
        return value

    def decode(self) -> np.ndarray:
        """All values."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.count]
        low = np.unpackbits(self.low, count=self.count * self.low_bits, bitorder="little").astype(np.int64)
        low = (low.reshape(self.count, self.low_bits) << np.arange(self.low_bits)).sum(axis=1)
        return ((places - np.arange(self.count)) << self.low_bits) | low

    def to_bytes(self) -> bytes:
        head = np.array([self.count, self.low_bits, len(self.low), len(self.high), len(self.marks)], "<i8")
        return b"".join(x.tobytes() for x in (head, self.low, self.high, self.marks.astype("<i8")))

    @classmethod
    def from_bytes(cls, data: memoryview) -> tuple[EliasFano, int]:
        """The sequence and the number of bytes it takes."""
        count, width, low, high, marks = np.frombuffer(data, "<i8", 5).tolist()
        return cls(count, width, np.frombuffer(data, np.uint8, low, 40), np.frombuffer(data, np.uint8, high, 40 + low),
                   np.frombuffer(data, "<i8", marks, 40 + low + high)), 40 + low + high + 8 * marks


class Encoder:
    """Token ids of whole texts, equal to the tokenizer's own.

    A byte-level tokenizer without a normalizer never joins characters across a
    single space between two words.  Texts are cut there, and the ids of each
    distinct piece are kept in one array.  A new piece of letters is one word to
    the tokenizer's model; other new pieces are encoded in one string, where a
    token that opens with a space opens a piece.  Texts with other white space
    around a space, and texts for other tokenizers, are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            setup = json.load(file)
        split = setup.get("pre_tokenizer") or {}
        self.by_piece = (split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
                         and split.get("use_regex", True) and not setup.get("normalizer"))
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.width = 2 if max(vocabulary.values()) < 1 << 16 else 4
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith(OPENING)]] = True
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _places(self, pieces: list[str]) -> np.ndarray:
        """Where the ids of each piece, with a space before it, stand in ``starts``."""
        if len(self.place) > MEMO_WORDS:
            self.forget()
        place = self.place
        new = [p for p in dict.fromkeys(pieces) if p not in place]
        letters = [p for p in new if p.isalpha()]
        others = [p for p in new if not p.isalpha()]
        new = letters + others
        model = self.tokenizer.model
        words = [[t.id for t in model.tokenize(OPENING + (w if w.isascii() else w.encode().decode("latin-1").translate(BYTE_NAMES)))]
                 for w in letters]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        found = [self.ids, np.fromiter(chain.from_iterable(words), np.uint32, int(sizes.sum()))]
        openings, many = [self.starts[:-1], np.cumsum(sizes) - sizes + len(self.ids)], len(self.ids) + int(sizes.sum())
        for at in range(0, len(others), 5000):
            ids = self._whole([" " + " ".join(others[at:at + 5000])])[0]
            found.append(ids)
            openings.append(np.flatnonzero(self.opens[ids]) + many)
            many += len(ids)
        place.update(zip(new, range(len(place), len(place) + len(new)), strict=True))
        self.ids, self.starts = np.concatenate(found), np.concatenate([*openings, [many]])
        return np.fromiter(map(place.__getitem__, pieces), np.int64, len(pieces))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and each text's number of ids."""
        texts = pc.fill_null(texts, "")
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        loose = pc.or_(pc.match_substring_regex(texts, LOOSE_SPACE), pc.ends_with(texts, " "))
        loose = loose.to_numpy(zero_copy_only=False) | (not self.by_piece)
        split = pc.split_pattern(pc.if_else(pa.array(loose), "", texts), " ")
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))]).astype(np.int64)
        pieces = pc.list_flatten(split).dictionary_encode()
        words = pieces.dictionary.to_pylist()
        blank = words.index("") if "" in words else -1
        places = self._places([w or "a" for w in words] if blank >= 0 else words)
        alone = self._whole(pc.if_else(pa.array(loose), texts, pc.list_element(split, 0)).to_pylist())
        sizes = np.concatenate([np.diff(self.starts), [len(x) for x in alone]]).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        used = places[pieces.indices.to_numpy(zero_copy_only=False)]
        used[bounds[:-1]] = len(self.starts) - 1 + np.arange(len(texts))
        lengths = sizes[used]
        total = np.cumsum(lengths)
        flat = np.concatenate([self.ids, *alone])
        ids = flat[np.repeat(starts[used] - (total - lengths), lengths) + np.arange(total[-1])]
        return ids, np.diff(np.concatenate([[0], total])[bounds])


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def pack_segment(partition: int, number: int, doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, width: int) -> bytes:
    bounds = EliasFano.encode(np.concatenate([[0], np.cumsum(counts)]))
    head = np.array([MAGIC, partition, number, len(counts), doc_ids.null_count, len(ids), width, bounds.low_bits], "<i8")
    keys = pc.fill_null(doc_ids, 0).to_numpy(zero_copy_only=False).astype("<i8")
    return b"".join([head.tobytes(), keys.tobytes(), bounds.to_bytes(), ids.astype(f"<u{width}").tobytes()])


def unpack_segment(data: bytes) -> tuple[np.ndarray, np.ndarray, EliasFano, np.ndarray]:
    """Header, document ids, boundaries and token ids."""
    view = memoryview(data)
    head = np.frombuffer(view, "<i8", HEADER)
    if head[0] != MAGIC:
        raise ValueError("not a token file")
    at = 8 * HEADER
    keys = np.frombuffer(view, "<i8", int(head[3]), at)
    at += 8 * len(keys)
    bounds, used = EliasFano.from_bytes(view[at:])
    return head, keys, bounds, np.frombuffer(view, f"<u{head[6]}", int(head[5]), at + used)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode ``text`` of every row and write the ids, ``end_id`` closing each document.

    Null texts are empty documents, of which only the end id is left; rows with
    equal ids stay separate documents.  An empty table gives a folder without
    segments.  Other columns are not used.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        partition, number, size, held, run = TaskContext.get().partitionId(), 0, 0, [], encoder(tokenizer)

        def segment() -> pa.RecordBatch:
            keys = pa.concat_arrays([k for k, _, _ in held])
            data = pack_segment(partition, number, keys, np.concatenate([i for _, i, _ in held]),
                                np.concatenate([c for _, _, c in held]), run.width)
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["segment"])

        for part in slices(batches, limit=4 << 20):
            ids, counts = run(part.column("text"))
            ends = np.cumsum(counts)
            held.append((part.column("doc_id").cast(pa.int64()), np.insert(ids, ends, end_id).astype(f"u{run.width}"), counts + 1))
            size += len(ids) + len(counts)
            if size >= SEGMENT_TOKENS:
                yield segment()
                number, size, held = number + 1, 0, []
        if held:
            yield segment()
        run.forget()  # the worker lives on and its memory is needed by other stages

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = small_batches(docs).select("doc_id", "text", F.monotonically_increasing_id().alias("_tie"))
    (rows.repartitionByRange(parts, "doc_id", "_tie").sortWithinPartitions("doc_id", "_tie").select("doc_id", "text")
     .mapInArrow(encode, "segment binary").select(F.col("segment").cast("string").alias("value"))
     .write.option("maxRecordsPerFile", 1).text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, read from the files.

    ``start`` counts the ids of all documents before it; the checksum covers
    the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column("content"):
                head, keys, bounds, ids = unpack_segment(value.as_buffer())
                at = bounds.decode()
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
                where = np.arange(len(keys))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(keys), head[1])), pa.array(np.full(len(keys), head[2])),
                    pa.array(keys, mask=where < head[4]), pa.array(at[:-1]), pa.array(np.diff(at)), pa.array(sums, pa.int64()),
                ], ["partition", "number", "doc_id", "start", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    docs = materialize(files.mapInArrow(
        read, "partition long, number long, doc_id long, start long, n_tokens long, ids_crc32 long"))
    before = Window.orderBy("partition", "number").rowsBetween(Window.unboundedPreceding, -1)
    segments = (docs.groupBy("partition", "number").agg(F.sum("n_tokens").alias("_ids"))
                .select("partition", "number", F.coalesce(F.sum("_ids").over(before), F.lit(0)).alias("_before")))
    return docs.join(segments, ["partition", "number"]).select(
        "doc_id", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids_crc32")


def tokenized(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of ``docs`` to a new folder of the shared folder and read them back."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = fresh_dir(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer)
    return read_token_files(docs.sparkSession, path)


def tokenize_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token files of the whole ``documents`` table, and what they hold for each document."""
    return tokenized(spark.read.parquet(table_path(base_dir, "documents")))
