"""Fixed expressions of each language: phrases whose words occur together far more often than apart.

Phrases are counted by dynamic itemset counting.  The corpus is read in shards,
one after the other and round again.  Words are counted from the start.  A longer
phrase joins in as soon as the two phrases one word shorter that it consists of
are on course for the threshold, and is counted for exactly one full cycle, so that
every shard counts once.  Phrases of all lengths are thus counted side by side, and
most of the rare ones never.

A phrase is on course once one shard holds its share of the threshold.  Any phrase
that reaches the threshold in all shards together does so in at least one, so none
is missed.  Tasks learn which phrases are on course from a bit array of fixed size;
bits that two phrases share only cause some phrases to be counted in vain.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylake.llm.textscan import Text, gathered, mix, separators, slices, small_batches, span_hashes
from citylake.session import fresh_dir, materialize, table_path

LONGEST = 4
LEAST = 30
COVERED_PERCENT = 80
TOP = 2000
SHARDS = 4
#: The bit array has 2**FILTER_BITS bits (8 MB); one more for each doubling of 30 million frequent phrases.
FILTER_BITS = 26
SLICE_BYTES = 2 << 20
NO_LANGUAGE = "und"

#: What ends a piece of text, and what ends a word.
PIECE_END = separators((0x0A, 0x0D), *((b, b) for b in b".,;:!?"))
WORD_END = separators((0x09, 0x09), (0x20, 0x20)) | PIECE_END
_BASE = 0x9FB21C651E98DF25


def language_keys(langs: pa.Array) -> np.ndarray:
    """Keys that tell the words of one language from those of others.

    They are mixed once more than words, or ``de`` in Spanish would count as ``es`` in German.
    """
    text = Text(langs)
    return mix(text.spans(text.offsets[:-1], text.offsets[1:]))


def spots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The place of each phrase in the bit array."""
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def is_set(array: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (array[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)


def phrase_spots(rows: pa.RecordBatch, bits: int) -> np.ndarray:
    """The places of counted phrases (columns ``lang`` and ``phrase``)."""
    text = Text(rows.column("phrase"), separators((0x20, 0x20)))
    langs = rows.column("lang").dictionary_encode()
    words = text.hashes() ^ language_keys(langs.dictionary)[langs.indices.to_numpy()][text.row]
    return spots(span_hashes(words, text.first[:-1], text.first[1:], _BASE), bits)


def counted_phrases(part: pa.RecordBatch, now: np.ndarray, done: np.ndarray, words_too: bool, longest: int, bits: int) -> Iterator[pa.RecordBatch]:
    """How often each phrase that is counted at present occurs in some texts.

    ``now`` marks the phrases that are on course, ``done`` those that were so a
    full cycle ago.  A phrase counts from when all phrases within it are marked:
    one alone may have been marked early by a phrase that shares its bit.
    """
    text = Text(part.column("text"), WORD_END, lower=True)
    row, total = text.row, len(text.begin)
    words = text.hashes() ^ language_keys(part.column("lang"))[row]
    breaks = np.concatenate([[0], np.cumsum(PIECE_END[text.data])])
    together = (row[1:] == row[:-1]) & (breaks[text.begin[1:]] == breaks[text.end[:-1]])
    length = text.end - text.begin
    spaced = None
    start = np.arange(total)
    for size in range(1, longest + 1):
        hashes = span_hashes(words, start, start + size, _BASE)
        if size == 1:
            counted, complete = np.full(total, words_too), np.ones(total, bool)
        else:
            complete = old[start] & old[start + 1]
            counted = ~complete
        if counted.any():
            order = np.argsort(hashes[counted])
            first, keys = start[counted][order], hashes[counted][order]
            # A new phrase starts where the hash or, should two phrases share one, the first word changes.
            new = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (words[first[1:]] != words[first[:-1]])]))
            first, times = first[new], np.diff(np.append(new, len(keys)))
            if spaced is None:  # the same bytes with one space between words, so that a phrase is one span
                between = WORD_END[text.data]
                followed = np.append(between, False)[text.end]
                at = np.cumsum(length + followed) - length - followed
                keep = ~between
                keep[text.end[followed]] = True
                spaced = np.where(between, np.uint8(0x20), text.data)[keep]
            width = at[first + size - 1] + length[first + size - 1] - at[first]
            offsets = np.concatenate([[0], np.cumsum(width)]).astype(np.int32)
            phrases = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(gathered(spaced, at[first], width)))
            yield pa.RecordBatch.from_arrays([part.column("lang").take(pa.array(row[first])), phrases, pa.array(times)], ["lang", "phrase", "n"])
        places = spots(hashes, bits)
        going, old = np.zeros(total + 1, bool), np.zeros(total + 1, bool)
        going[start], old[start] = is_set(now, places), is_set(done, places) & complete
        start = start[going[start] & going[start + 1]]
        start = start[together[start + size - 1]] if len(start) else start
        if not len(start):
            return


def phrase_size() -> Column:
    """The number of words of ``phrase``."""
    return F.size(F.split("phrase", " "))


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, shards: int = SHARDS, bits: int = FILTER_BITS) -> tuple[DataFrame, DataFrame]:
    """``lang``, ``size``, ``phrase`` and ``n`` of all phrases that occur ``least`` times, and ``lang`` and ``n`` of all words."""
    spark = docs.sparkSession
    folder = fresh_dir(spark, "phrases")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    texts.write.parquet(f"{folder}/texts")
    files = sorted(spark.read.parquet(f"{folder}/texts").inputFiles())
    shards = max(1, min(shards, len(files)))
    share, context, step = -(-least // shards), spark.sparkContext, 0
    on_course, longest_too = [np.zeros(1 << bits - 3, np.uint8)], np.zeros(1 << bits - 3, np.uint8)
    while step < shards or (on_course[step] != on_course[step - shards]).any():
        known = context.broadcast((on_course[step], on_course[step - shards] if step >= shards else on_course[0]))

        def count(batches: Iterable[pa.RecordBatch], known=known, first=step < shards) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, limit=SLICE_BYTES):
                yield from counted_phrases(part, *known.value, first, longest, bits)

        def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in batches:
                yield pa.RecordBatch.from_arrays([part.column("goes_on"), pa.array(phrase_spots(part, bits) + 1)], ["goes_on", "place"])

        shard = small_batches(spark.read.schema("lang string, text string").parquet(*files[step % shards::shards]))
        counts = f"{folder}/counts/step={step}"
        (shard.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
         .write.parquet(counts))
        known.destroy()
        found = spark.read.parquet(counts).where(F.col("n") >= share).select("lang", "phrase", (phrase_size() < longest).alias("goes_on"))
        on_course.append(on_course[step].copy())
        for block in (found.mapInArrow(places, "goes_on boolean, place long").groupBy("goes_on", F.bitmap_bucket_number("place").alias("block"))
                      .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).toLocalIterator()):
            array = on_course[-1] if block["goes_on"] else longest_too
            begin = (block["block"] - 1) * len(block["bits"])
            array[begin:begin + len(block["bits"])] |= np.frombuffer(block["bits"], np.uint8)[:len(array) - begin]
        step += 1
    known = context.broadcast(on_course[-1] | longest_too)

    def promising(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            yield part.filter(pa.array(is_set(known.value, phrase_spots(part, bits))))

    counts = spark.read.parquet(f"{folder}/counts").select("lang", "phrase", "n")
    frequent = (counts.mapInArrow(promising, counts.schema).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
                .where(F.col("n") >= least).withColumn("size", phrase_size()))
    return materialize(frequent), counts.where(~F.contains("phrase", F.lit(" "))).groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP, covered: int = COVERED_PERCENT,
                 shards: int = SHARDS, bits: int = FILTER_BITS) -> DataFrame:
    """The ``top`` phrases of each language by how closely their parts belong together.

    ``score`` compares the phrase's count ``a`` with the counts ``l`` and ``r`` of its
    two parts, at the cut where that is lowest: 2,000,000 * a / (l + r), rounded down.
    Phrases that mostly occur inside a longer one (``covered`` percent) are left out.
    ``n`` is the number of all words of the language.  Null texts are empty, a null
    language is ``und``, repeated rows count each time, an empty table gives no rows,
    equal scores are ordered by count and phrase, and other columns are not used.
    """
    counts, totals = phrase_counts(docs, longest, least, shards, bits)
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")
    cuts = phrases.select("*", cut).select("lang", "phrase", "a", "cut", F.expr("substring_index(phrase, ' ', cut)").alias("left"),
                                           F.expr("substring_index(phrase, ' ', cut - size)").alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)").alias("score")
    scored = cuts.select("lang", "phrase", "a", F.struct(score, "cut", "l", "r").alias("worst")).groupBy("lang", "phrase", "a").agg(F.min("worst").alias("worst"))

    words = F.split("phrase", " ")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: F.array_join(F.slice(words, i, n), " "))))
    around = (phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    kept = scored.join(around, ["lang", "phrase"], "left").where(F.col("around").isNull() | (100 * F.col("around") < covered * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("worst.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "worst.l", "worst.r", "n", F.col("worst.score").alias("score"))


def mine_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fixed expressions of each language of the ``documents`` table."""
    return collocations(spark.read.parquet(table_path(base_dir, "documents")))
