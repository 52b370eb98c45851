"""How two tokenizers cut the same texts, and which of their tokens belong together.

Both tokenizers see the same bytes: a space and the text.  Wherever a token of
A and a token of B end at the same byte, the text is cut; the tokens between two
cuts form a group, and the two tokens that end there are linked.  Counted over a
corpus, the links tell which token of A stands for which token of B, as needed to
carry over embeddings or labels from one vocabulary to another.

Many documents are merged at once: one state vector holds a pointer into A's
tokens and one into B's for every document, each step moves the pointer whose
token ends first (both at a cut), and documents that are through leave the
vector.  Long documents take several places in it, divided at common ends.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylake.llm.textscan import gathered, slices, small_batches
from citylake.llm.token_files import BYTE_NAMES, encoder
from citylake.session import fresh_dir, materialize, table_path

#: After so many tokens of A a document may go on in another place of the state vector.
STRETCH = 64
MEMO_WORDS = 100_000
#: Bytes of text that a task works on at once.
SLICE_BYTES = 1 << 19
#: Links whose counts go to all tasks (about 20 MB); the counts of all others are joined.
FREQUENT_LINKS = 200_000


class Vocabulary:
    """The bytes of every token id."""

    def __init__(self, tokens: dict[int, bytes]):
        self.sizes = np.zeros(max(tokens) + 1, np.int64)
        self.sizes[list(tokens)] = [len(t) for t in tokens.values()]
        self.flat = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(len(self.sizes))), np.uint8)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def spelled(self, ids: np.ndarray) -> np.ndarray:
        return gathered(self.flat, self.starts[ids], self.sizes[ids])


class ByteTokens:
    """A byte-level tokenizer; the texts get a space in front."""

    def __init__(self, path: str):
        self.run = encoder(path)
        names = {chr(i): b for b, i in BYTE_NAMES.items()} | {chr(b): b for b in range(256) if b not in BYTE_NAMES}
        tokens = self.run.tokenizer.get_vocab(with_added_tokens=False)
        self.vocabulary = Vocabulary({i: bytes(names[c] for c in token) for token, i in tokens.items() if all(c in names for c in token)})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self.run(pc.binary_join_element_wise("", texts, " "))

    def forget(self) -> None:
        self.run.forget()


class PieceTokens:
    """A piece model, which puts a space in front itself.

    Where none of its pieces goes from a character into a space, every word has
    the same pieces in all texts and is encoded once.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.run = SentencePieceProcessor(model_file=path)
        with open(path, "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        kinds = model.SentencePiece
        self.vocabulary = Vocabulary({i: bytes([int(p.piece[3:5], 16)]) if p.type == kinds.BYTE else p.piece.replace("▁", " ").encode()
                                      for i, p in enumerate(model.pieces)})
        rules = model.normalizer_spec
        self.by_word = (rules.name == "identity" and rules.add_dummy_prefix and not rules.remove_extra_whitespaces
                        and not any("▁" in p.piece.lstrip("▁") or p.type == kinds.USER_DEFINED for p in model.pieces))
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> np.ndarray:
        """Where the ids of each word stand in ``starts``."""
        if len(self.place) > MEMO_WORDS:
            self.forget()
        new = [w for w in words if w not in self.place]
        if new:
            found = self.run.encode(new, num_threads=1)
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new)), strict=True))
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int64)])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(x) for x in found])])
        return np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        whole = pc.or_(pc.match_substring(texts, "  "), pc.or_(pc.starts_with(texts, " "), pc.ends_with(texts, " ")))
        whole = whole.to_numpy(zero_copy_only=False) | (not self.by_word)
        split = pc.split_pattern(texts.filter(pa.array(~whole)), " ")
        words = pc.list_flatten(split).dictionary_encode()
        used = self._learn(words.dictionary.to_pylist())[words.indices.to_numpy(zero_copy_only=False)]
        sizes = np.diff(self.starts)[used]
        bounds = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))]).astype(np.int64)]
        alone = self.run.encode(texts.filter(pa.array(whole)).to_pylist(), num_threads=1)
        counts = np.zeros(len(texts), np.int64)
        counts[~whole], counts[whole] = np.diff(bounds), [len(x) for x in alone]
        starts = np.zeros(len(texts), np.int64)
        starts[~whole], starts[whole] = bounds[:-1], bounds[-1] + np.cumsum(counts[whole]) - counts[whole]
        flat = np.concatenate([gathered(self.ids, self.starts[used], sizes), np.fromiter(chain.from_iterable(alone), np.int64)])
        return gathered(flat, starts, counts), counts


_loaded: dict[str, ByteTokens | PieceTokens] = {}


def tokens_of(path: str) -> ByteTokens | PieceTokens:
    """The worker's tokenizer for a file."""
    if path not in _loaded:
        _loaded[path] = (PieceTokens if path.endswith(".model") else ByteTokens)(path)
    return _loaded[path]


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of A and of B that end at the same byte, in order.

    Both arrays of ends rise over all documents; ``last`` marks each document's
    last token of A, which ends where one of B does.
    """
    marks = np.arange(STRETCH - 1, len(ends_a), STRETCH)
    match = np.minimum(np.searchsorted(ends_b, ends_a[marks]), len(ends_b) - 1)
    stop = np.union1d(last, marks[ends_b[match] == ends_a[marks]]) + 1
    a = np.concatenate([[0], stop[:-1]])
    b = np.searchsorted(ends_b, np.concatenate([[0], ends_a[stop[:-1] - 1]]), "right")
    found_a, found_b = [], []
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        cut = end_a == end_b
        found_a.append(a[cut])
        found_b.append(b[cut])
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return np.sort(np.concatenate(found_a)), np.sort(np.concatenate(found_b))


_digits: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def digit_table(width: int) -> tuple[np.ndarray, np.ndarray]:
    """The digits of all numbers of at most ``width`` digits, 0 before the first, and how many each has."""
    if width not in _digits:
        numbers, tens = np.arange(10 ** width, dtype=np.int32), 10 ** np.arange(width - 1, -1, -1, dtype=np.int32)
        shown = (numbers[:, None] >= tens) | (tens == 1)
        _digits[width] = np.where(shown, numbers[:, None] // tens % 10 + ord("0"), 0).astype(np.uint8), shown.sum(axis=1)
    return _digits[width]


def written_groups(ids_a: np.ndarray, ids_b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The groups as text, ``a1,a2|b1;a3|b2,b3;``, and the length of each token's part of it, A's first, then B's."""
    group_a = np.searchsorted(cut_a, np.arange(len(ids_a)))
    group_b = np.searchsorted(cut_b, np.arange(len(ids_b)))
    place = np.concatenate([np.arange(len(ids_a)) + np.concatenate([[0], cut_b + 1])[group_a], np.arange(len(ids_b)) + cut_a[group_b] + 1])
    ids = np.concatenate([ids_a, ids_b])
    signs = np.full(len(ids), ord(","), np.uint8)
    signs[cut_a], signs[len(ids_a) + cut_b] = ord("|"), ord(";")
    width = len(str(int(ids.max())))
    table, widths = digit_table(width)
    digits = np.empty((len(ids), width + 1), np.uint8)
    digits[place, :width] = table[ids]
    digits[place, width] = signs
    return digits[digits > 0], widths[ids] + 1


def aligned_batch(texts: pa.Array, a: ByteTokens | PieceTokens, b: ByteTokens | PieceTokens) -> list[pa.Array]:
    """``n_a``, ``n_b``, ``groups`` and ``links`` of each text."""
    texts = pc.fill_null(texts, "").cast(pa.string())
    (ids_a, n_a), (ids_b, n_b) = a.encode(texts), b.encode(texts)
    size = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    row_a, row_b, rows = np.repeat(np.arange(len(texts)), n_a), np.repeat(np.arange(len(texts)), n_b), len(texts)
    good = size > 1
    for ids, row, side in ((ids_a, row_a, a), (ids_b, row_b, b)):
        good &= np.bincount(row, side.vocabulary.sizes[ids], rows).astype(np.int64) == size
    spelled = np.frombuffer("".join(f" {t}" for t in texts.filter(pa.array(good)).to_pylist()).encode(), np.uint8)
    owner, same = np.repeat(np.flatnonzero(good), size[good]), np.ones(rows, bool)
    for ids, row, side in ((ids_a, row_a, a), (ids_b, row_b, b)):
        same[owner[side.vocabulary.spelled(ids[good[row]]) != spelled]] = False
    good &= same
    keep_a, keep_b = good[row_a], good[row_b]
    ids_a, ids_b, n_a, n_b = ids_a[keep_a].astype(np.int64), ids_b[keep_b].astype(np.int64), n_a * good, n_b * good
    if not good.any():
        return [pa.array(n_a), pa.array(n_b), pa.array([""] * rows), pa.array([[]] * rows, pa.list_(pa.int64()))]
    last_a = np.cumsum(n_a)
    cut_a, cut_b = common_ends(np.cumsum(a.vocabulary.sizes[ids_a]), np.cumsum(b.vocabulary.sizes[ids_b]), last_a[good] - 1)
    text, widths = written_groups(ids_a, ids_b, cut_a, cut_b)
    per_row = np.bincount(np.concatenate([row_a[keep_a], row_b[keep_b]]), widths, rows).astype(np.int64)
    ends = np.cumsum(per_row)
    data = text.tobytes()
    groups = [data[e - w:e - 1].decode() if w else "" for e, w in zip(ends.tolist(), per_row.tolist(), strict=True)]
    offsets = np.concatenate([[0], np.searchsorted(cut_a, last_a)]).astype(np.int32)
    links = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids_a[cut_a] << 32 | ids_b[cut_b]))
    return [pa.array(n_a), pa.array(n_b), pa.array(groups, pa.string()), links]


def align_tokens(docs: DataFrame, tokenizer_a: str, tokenizer_b: str) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_a``, ``n_b``, ``groups`` and ``links``.

    ``groups`` lists the ids of A and B between two cuts, as in
    ``a1,a2|b1;a3|b2,b3``.  ``links`` holds the two ids that end at each cut as one
    number, A's times 2**32 plus B's.  Special tokens written in a text are plain
    text.  Texts that are null or empty, or that a tokenizer does not spell out
    byte by byte, have no tokens.  Repeated rows are aligned each time, an empty
    table gives no rows, and other columns are not used.
    """

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = tokens_of(tokenizer_a), tokens_of(tokenizer_b)
        for part in slices(batches, limit=SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), *aligned_batch(part.column("text"), a, b)],
                                             ["doc_id", "n_a", "n_b", "groups", "links"])
        a.forget()
        b.forget()

    return small_batches(docs).select("doc_id", "text").mapInArrow(align, "doc_id long, n_a long, n_b long, groups string, links array<long>")


def link_counts(links: DataFrame) -> DataFrame:
    """For each ``link`` its ``count`` and whether it is the ``best`` (most frequent, ties included) of its token of B."""
    of_b = Window.partitionBy(F.col("link").bitwiseAND(0xFFFFFFFF))
    return links.groupBy("link").count().withColumn("best", F.col("count") == F.max("count").over(of_b))


def summarized(aligned: DataFrame, frequent: int = FREQUENT_LINKS) -> DataFrame:
    """The sizes of each document's alignment, a checksum of its groups, and how usual its links are in all of ``aligned``.

    The most ``frequent`` links, which are most of all links, find their counts
    in a broadcast table of bounded size.  Only the others are shuffled.
    """
    spark = aligned.sparkSession
    path = fresh_dir(spark, "token-links")
    sums = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", F.size("links").cast("long").alias("n_links"),
                   sums.alias("groups_sha256"), "links").write.parquet(path)
    rows = spark.read.parquet(path)
    links = rows.select("row", F.explode("links").alias("link"))
    counts = materialize(link_counts(links))
    top = F.broadcast(counts.orderBy(F.desc("count"), "link").limit(frequent))
    totals = (F.sum("count").alias("count_sum"), F.count_if("best").alias("n_best"))
    found = materialize(links.join(top, "link", "left").groupBy("row", F.when(F.col("count").isNull(), F.col("link")).alias("link"))
                        .agg(*totals, F.count("*").alias("times")))
    rare = (found.where("link is not null").select("row", "link", "times").join(counts, "link")
            .select("row", (F.col("count") * F.col("times")).alias("count_sum"), F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best")))
    usual = found.where("link is null").select("row", "count_sum", "n_best").unionByName(rare).groupBy("row").agg(
        F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    return rows.drop("links").join(usual, "row", "left").select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def align_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every text of the ``documents`` table."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return summarized(align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")))
