"""Quality rules: word counts, repetition, and the perplexity of an n-gram language model.

The model is an interpolated modified Kneser-Ney model of order 5 over the bytes
of whole texts, one for each language.  Its n-grams run across word ends, so the
order of words counts, and no letters are merged, so every alphabet does too.
Spark counts the n-grams of every reference document: one that reads like prose
by plain rules.  Copies of a text count once, so that no text sets the standard
by being common.  Documents whose perplexity lies far outside their language's
usual band are rejected, both the strange ones (symbols, shouting, tables) and
the far too predictable ones.

The model grows with the corpus and no task ever holds all of it.  Documents are
dealt into units of about 32 MB of text.  Each unit asks for the n-grams that it
holds, joins bring it their probabilities, and it looks them up in a sorted
array of hashes.

Defined results: a null text counts as an empty one, without words or perplexity,
and fails; a null language is a language of its own; repeated rows are judged
alike; an empty table gives an empty one; columns of any name pass through.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from citylake.llm.graphs import measured
from citylake.llm.textscan import Text, covered, mix, per_row, repeated, separators, slices, small_batches
from citylake.session import fresh_dir, materialize, table_path

ORDER = 5
UNIT_BYTES = 32 << 20
SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
CAPITALS = separators((65, 90))
MIN_WORDS = 50
#: Distance of the band's edges from the language's quartiles, in interquartile ranges.
REACH = 4.0
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def base_counts(text: Text) -> dict[str, np.ndarray]:
    """Per row: words, their code points, markup symbols, repeated lines, and words in repeated windows of three."""
    rows = len(text.offsets) - 1
    hashes, row = text.hashes(), text.row
    opening = (text.data & 0xC0) != 0x80
    total = np.concatenate([[0], np.cumsum(opening)])
    chars = total[text.end] - total[text.begin]
    start, windows = text.windows(hashes, 3)
    again = repeated(windows + mix(row[start]))
    breaks = np.flatnonzero(text.data == 10)
    begin = np.sort(np.concatenate([text.offsets[:-1], breaks + 1]))
    end = np.sort(np.concatenate([text.offsets[1:], breaks]))
    filled = np.searchsorted(text.begin, end) > np.searchsorted(text.begin, begin)
    begin, end = begin[filled], end[filled]
    line_row = np.searchsorted(text.offsets, begin, "right") - 1
    _, first = np.unique(text.spans(begin, end) + mix(line_row), return_index=True)
    return {
        "n_words": text.n_words,
        "word_chars": per_row(chars, text.first),
        "n_symbols": per_row(SYMBOLS[text.data], text.offsets),
        "n_dup_lines": np.bincount(line_row, minlength=rows) - np.bincount(line_row[first], minlength=rows),
        "n_repeat_words": per_row(covered(start[again], 3, len(hashes)), text.first),
    }


def fails_base(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Fewer than 50 words, or more than half of them in repeated windows."""
    return (counts["n_words"] < MIN_WORDS) | (2 * counts["n_repeat_words"] > counts["n_words"])


def reads_like_prose(text: Text, counts: dict[str, np.ndarray]) -> np.ndarray:
    """Rows whose n-grams are counted: few symbols, few capitals, little repetition."""
    capitals = per_row(CAPITALS[text.data], text.offsets)
    return ~fails_base(counts) & (20 * counts["n_symbols"] <= counts["n_words"]) & (5 * capitals <= counts["word_chars"])


def byte_grams(text: Text) -> np.ndarray:
    """The n-gram that ends at each byte; line breaks stand before the start of a row."""
    sizes = np.diff(text.offsets)
    place = np.arange(len(text.data)) + (ORDER - 1) * np.repeat(np.arange(1, len(sizes) + 1), sizes)
    padded = np.full(len(text.data) + (ORDER - 1) * len(sizes), 10, np.int64)
    padded[place] = text.data
    grams = padded.copy()
    for back in range(1, ORDER):
        grams[back:] |= padded[:-back] << (8 * back)
    return grams[place]


def _written(rows: DataFrame) -> DataFrame:
    """``rows`` as a compressed table in the shared folder."""
    path = fresh_dir(rows.sparkSession, "quality")
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _written_by_unit(rows: DataFrame) -> DataFrame:
    """``rows`` as a compressed table bucketed by ``unit``, so that grouping by unit does not move the texts again.

    The catalog knows the table only while it is opened; its files stay in the shared folder.
    """
    spark, path = rows.sparkSession, fresh_dir(rows.sparkSession, "quality")
    name = "units_" + path[-12:]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.write.option("compression", "zstd").option("path", path).bucketBy(buckets, "unit").saveAsTable(name)
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def measure(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with its counts and the unit that it is dealt to.

    Columns other than ``text`` are renamed ``c0``, ``c1``, ... by their place, so that none can clash.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    text_name, lang_name = (names[docs.columns.index(c)] for c in ("text", "lang"))
    rows = docs.toDF(*names).select(
        "*", F.xxhash64(F.coalesce(F.col(lang_name), F.lit(""))).alias("language"), F.xxhash64(text_name).alias("text_hash"))
    schema = StructType([*rows.schema.fields, *(StructField(c, LongType()) for c in (*COUNTS, "unit", "place")),
                         *(StructField(c, BooleanType()) for c in ("base_failed", "reference"))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, size, place = TaskContext.get().partitionId(), 0, 0
        for part in slices(batches, text_name):
            text = Text(part.column(text_name))
            counts = base_counts(text)
            unit = np.full(len(part), (task << 24) + size // UNIT_BYTES)
            places = (task << 36) + place + np.arange(len(part))
            size, place = size + len(text.data), place + len(part)
            added = [*(counts[c].astype(np.int64) for c in COUNTS), unit, places, fails_base(counts), reads_like_prose(text, counts)]
            yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, added)], schema.names)

    return _written_by_unit(small_batches(rows).mapInArrow(run, schema).withColumnsRenamed({text_name: "text"}))


def wanted_grams(rows: DataFrame) -> DataFrame:
    """(``unit``, ``language``, ``gram``, ``n``): the n-grams of each unit, and how often its reference texts hold them.

    Of several copies of a text in one language only the first counts.
    """
    copied = rows.where("reference").groupBy("language", "text_hash").agg(F.min("place").alias("first"), F.count("*").alias("copies"))
    copied = measured(materialize(copied.where("copies > 1").drop("copies")))
    marked = rows.join(copied, ["language", "text_hash"], "left").select(
        "unit", "language", "text", (F.col("reference") & F.coalesce(F.col("place") == F.col("first"), F.lit(True))).alias("counted"))

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, n = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        return keys[first], np.add.reduceat(n[order], first)

    def output(key: tuple[int, int], parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        grams, n = merged([(keys >> 1, n * (keys & 1)) for keys, n in parts])
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(grams), k)) for k in key] + [pa.array(grams), pa.array(n)],
                                          ["unit", "language", "gram", "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], list[tuple[np.ndarray, np.ndarray]]] = {}
        for part in slices(batches):
            text = Text(part.column("text"))
            sizes = np.diff(text.offsets)
            # The lowest bit tells n-grams that count from those that are only asked for.
            grams = byte_grams(text) << 1 | np.repeat(part.column("counted").to_numpy(zero_copy_only=False), sizes)
            units, languages = (part.column(c).to_numpy() for c in ("unit", "language"))
            for key in [k for k in held if k[0] not in units]:
                yield output(key, held.pop(key))
            for unit, language in set(zip(units.tolist(), languages.tolist())):
                own = np.sort(grams[np.repeat((units == unit) & (languages == language), sizes)])
                if len(own):
                    first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
                    parts = held.setdefault((unit, language), [])
                    parts.append((own[first], np.diff(np.append(first, len(own)))))
                    if len(parts) == 8:
                        parts[:] = [merged(parts)]
        for key, parts in held.items():
            yield output(key, parts)

    return _written(small_batches(marked).mapInArrow(count, "unit long, language long, gram long, n long"))


def _discounts(of: list[int]) -> list[float]:
    """What n-grams seen once, twice, and three times or more give up, from how many are seen 1 to 4 times."""
    y = of[0] / (of[0] + 2 * of[1]) if of[0] else 0.5
    return [min(max(k - (k + 1) * y * of[k] / of[k - 1], 0.1), k - 0.1) if of[k - 1] else 0.5 * k for k in (1, 2, 3)]


def probabilities(counts: DataFrame) -> DataFrame:
    """(``language``, ``gram``, ``p``): each n-gram's last byte after the others, for (``language``, ``gram``, ``n``).

    Shorter n-grams count the different bytes before them.  Discounts are common
    to all languages.  N-grams with ``n`` = 0 get what shorter ones leave them.
    """
    levels = {ORDER: _written(counts)}
    for order in range(ORDER - 1, 0, -1):
        shorter = (F.col("gram") % F.lit(256 ** order)).alias("gram")
        levels[order] = _written(levels[order + 1].groupBy("language", shorter).agg(F.count_if(F.col("n") > 0).alias("n")))
    seen = [level.agg(F.lit(order).alias("order"), *(F.count_if(F.col("n") == i).alias(f"n{i}") for i in range(1, 5))) for order, level in levels.items()]
    cuts = {order: _discounts(of) for order, *of in reduce(DataFrame.union, seen).collect()}
    shorter = None
    for order in range(1, ORDER + 1):
        one, two, more = cuts[order]
        cut = F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        grams = levels[order].withColumns({"cut": cut, "context": F.shiftright("gram", 8), "tail": F.col("gram") % F.lit(256 ** (order - 1))})
        contexts = grams.groupBy("language", "context").agg(F.sum("n").alias("total"), F.sum("cut").alias("rest"))
        grams = grams.join(contexts, ["language", "context"])
        grams = grams.join(shorter, ["language", "tail"]) if shorter else grams.withColumn("below", F.lit(1 / 256))
        p = F.when(F.col("total") > 0, (F.col("n") - F.col("cut") + F.col("rest") * F.col("below")) / F.col("total")).otherwise(F.col("below"))
        grams = grams.select("language", "gram", p.alias("p"))
        shorter = grams.toDF("language", "tail", "below")
    return grams


def score(docs: DataFrame, with_texts: bool = False) -> DataFrame:
    """The columns of ``docs`` as :func:`measure` names them, with the counts and ``perplexity`` of each row.

    Perplexity is per byte, and null for texts without words.
    """
    rows = measure(docs)
    wanted = wanted_grams(rows)
    known = probabilities(wanted.groupBy("language", "gram").agg(F.sum("n").alias("n")))
    answers = wanted.join(known, ["language", "gram"]).select("unit", "language", "gram", F.log2("p").cast("float").alias("bits"))
    fields = [f for f in rows.schema.fields if f.name not in ("unit", "place") and (with_texts or f.name != "text")]
    schema = StructType([*fields, StructField("perplexity", DoubleType())])

    def look_up(texts: pa.Table, model: pa.Table) -> pa.Table:
        keys = mix(model.column("gram").to_numpy()) ^ mix(model.column("language").to_numpy())
        order = np.argsort(keys)
        keys, bits = keys[order], model.column("bits").to_numpy()[order]
        parts = []
        for part in slices(texts.to_batches()):
            text = Text(part.column("text"))
            found = np.full(len(part), np.nan)
            if len(text.begin):
                sizes = np.diff(text.offsets)
                hashes = mix(byte_grams(text)) ^ np.repeat(mix(part.column("language").to_numpy()), sizes)
                total = per_row(bits[np.searchsorted(keys, hashes)].astype(np.float64), text.offsets)
                found = np.where(text.n_words > 0, np.exp2(-total / np.maximum(sizes, 1)), np.nan)
            columns = [part.column(f.name) for f in fields]
            parts.append(pa.RecordBatch.from_arrays([*columns, pa.array(found, from_pandas=True)], schema.names))
        return pa.Table.from_batches(parts)

    return _written(rows.drop("place").groupBy("unit").cogroup(answers.groupBy("unit")).applyInArrow(look_up, schema))


def judge(scored: DataFrame, reach: float = REACH) -> DataFrame:
    """Add ``lowest`` and ``highest``, the language's usual perplexities, and ``kept``.

    The band follows from the quartiles of the language's different reference
    texts.  A document in a language without any has no band and passes.
    """
    quartiles = F.percentile_approx(F.log2("perplexity"), F.array(F.lit(0.25), F.lit(0.75)), 10000)
    low, high = F.col("quartiles")[0], F.col("quartiles")[1]
    spread = F.greatest(high - low, F.lit(0.02)) * reach
    texts = scored.where("reference").groupBy("language", "text_hash").agg(F.min("perplexity").alias("perplexity"))
    bands = texts.groupBy("language").agg(quartiles.alias("quartiles")).select(
        "language", F.pow(F.lit(2.0), low - spread).alias("lowest"), F.pow(F.lit(2.0), high + spread).alias("highest"))
    usual = F.col("perplexity").between(F.col("lowest"), F.col("highest"))
    return (scored.join(measured(materialize(bands)), "language", "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(True))))


def rate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, perplexity and verdict of every document."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return judge(score(docs.select("doc_id", "lang", "text"))).select(
        F.col("c0").cast("long").alias("doc_id"), *COUNTS, "base_failed", "kept", F.col("c1").alias("lang"), "perplexity", "lowest", "highest")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    kept = judge(score(docs, with_texts=True)).where("kept")
    return kept.select(*(F.col("text" if c == "text" else f"c{i}").alias(c) for i, c in enumerate(docs.columns)))
