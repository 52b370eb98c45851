"""A factorisation machine that scores the quality of texts.

A text's features are its hashed words and statistics of its structure and size.
Besides a weight, every feature has a short vector, and each pair of features
adds the product of their values and vectors.  The sum over all pairs equals half
the square of the summed vectors less the summed squares, so scoring takes time
linear in the number of features.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.llm.graphs import measured
from citylake.llm.perplexity import CAPITALS, base_counts
from citylake.llm.textscan import Text, per_row, separators, slices, small_batches
from citylake.session import materialize, table_path

BUCKETS = 1 << 14
FACTORS = 8
#: Most labelled texts that the model is fitted on; they are drawn by a hash of their id.
SAMPLE = 8_000
STOPS = np.isin(np.arange(256), [ord(c) for c in ".?!"])
DIGITS = separators((48, 57))


def features(text: Text) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of all rows, and where each row's begin.

    Hashed words count once each and weigh 1 / sqrt(number) together; the
    statistics have the numbers from ``BUCKETS`` on.
    """
    counts, rows = base_counts(text), len(text.offsets) - 1
    row = text.row
    keys = np.unique(row * BUCKETS + (text.hashes() % np.uint64(BUCKETS)).astype(np.int64))
    owner, bucket = keys // BUCKETS, keys % BUCKETS
    distinct = np.bincount(owner, minlength=rows)
    words, size = np.maximum(counts["n_words"], 1), np.maximum(np.diff(text.offsets), 1)
    lines = per_row(text.data == 10, text.offsets) + 1
    stats = np.stack([
        np.ones(rows), np.log1p(counts["n_words"]) / 8, counts["word_chars"] / words / 10, np.minimum(counts["n_symbols"] / words, 2),
        counts["n_dup_lines"] / lines, counts["n_repeat_words"] / words, np.minimum(distinct / words, 1),
        2 * per_row(CAPITALS[text.data], text.offsets) / size, 4 * per_row(STOPS[text.data], text.offsets) / words,
        4 * per_row(DIGITS[text.data], text.offsets) / size, lines / words,
    ], axis=1)
    width = stats.shape[1]
    starts = np.cumsum(distinct + width) - distinct - width
    numbers, values = np.empty(len(keys) + rows * width, np.int64), np.empty(len(keys) + rows * width)
    own = starts[:, None] + np.arange(width)
    numbers[own], values[own] = BUCKETS + np.arange(width), stats
    place = np.arange(len(keys)) + width * (owner + 1)
    numbers[place], values[place] = bucket, 1 / np.sqrt(distinct[owner])
    return numbers, values, np.append(starts, len(numbers))


class FactorisationMachine:
    """Logistic factorisation machine, fitted by adaptive gradient steps."""

    def __init__(self, size: int, factors: int = FACTORS, seed: int = 5):
        self.weights = np.zeros(size)
        self.vectors = np.random.default_rng(seed).normal(0, 0.05, (size, factors))

    def _sums(self, numbers: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scaled = self.vectors[numbers] * values[:, None]
        sums = np.add.reduceat(scaled, starts)
        pairs = (sums ** 2 - np.add.reduceat(scaled ** 2, starts)).sum(axis=1) / 2
        return np.add.reduceat(self.weights[numbers] * values, starts) + pairs, sums

    def score(self, numbers: np.ndarray, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        if len(bounds) < 2:
            return np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self._sums(numbers, values, bounds[:-1])[0], -30, 30)))

    def fit(self, numbers: np.ndarray, values: np.ndarray, bounds: np.ndarray, labels: np.ndarray,
            epochs: int = 12, batch: int = 64, rate: float = 0.1, decay: float = 1e-5) -> None:
        random, seen_w, seen_v = np.random.default_rng(9), np.full(len(self.weights), 1e-6), np.full(self.vectors.shape, 1e-6)
        for _ in range(epochs):
            order = random.permutation(len(labels))
            for at in range(0, len(order), batch):
                rows = order[at:at + batch]
                sizes = bounds[rows + 1] - bounds[rows]
                starts = np.cumsum(sizes) - sizes
                own = np.repeat(bounds[rows] - starts, sizes) + np.arange(sizes.sum())
                n, x = numbers[own], values[own]
                score, sums = self._sums(n, x, starts)
                error = np.repeat(1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[rows], sizes) / len(rows)
                used, which = np.unique(n, return_inverse=True)
                slope_w = np.bincount(which, error * x) + decay * self.weights[used]
                each = (error * x)[:, None] * (np.repeat(sums, sizes, axis=0) - self.vectors[n] * x[:, None])
                slope_v = np.stack([np.bincount(which, e) for e in each.T], axis=1) + decay * self.vectors[used]
                seen_w[used] += slope_w ** 2
                seen_v[used] += slope_v ** 2
                self.weights[used] -= rate * slope_w / np.sqrt(seen_w[used])
                self.vectors[used] -= rate * slope_v / np.sqrt(seen_v[used])


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorisationMachine:
    """Fit on at most about ``sample`` rows of ``labels`` (``doc_id``, ``quality``); rows without either are left out."""
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("double").alias("_label"))
    share = min(1.0, sample / max(known.count(), 1))
    known = materialize(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000))

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            numbers, values, bounds = features(Text(part.column("text")))
            cut = list(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True))
            yield pa.RecordBatch.from_arrays(
                [part.column("_label"), pa.array([numbers[a:b].astype(np.int32).tobytes() for a, b in cut], pa.binary()),
                 pa.array([values[a:b].astype(np.float32).tobytes() for a, b in cut], pa.binary())], ["label", "numbers", "values"])

    rows = small_batches(docs).select("doc_id", "text").join(measured(known), "doc_id").select("_label", "text").mapInArrow(
        extract, "label double, numbers binary, values binary").toArrow().combine_chunks()
    machine = FactorisationMachine(BUCKETS + 16)
    if rows.num_rows:
        numbers, values = (np.frombuffer(b"".join(rows.column(c).to_pylist()), kind) for c, kind in (("numbers", np.int32), ("values", np.float32)))
        bounds = np.concatenate([[0], np.cumsum([len(x) // 4 for x in rows.column("numbers").to_pylist()])])
        machine.fit(numbers, values, bounds, rows.column("label").to_numpy())
    return machine


def score_quality(docs: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row; null texts score as empty ones."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), pa.array(machine.score(*features(Text(part.column("text")))))],
                                             ["doc_id", "score"])

    return small_batches(docs).select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def rate_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, from a model that never saw the labels of a fifth of them."""
    docs, labels = (spark.read.parquet(table_path(base_dir, t)) for t in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    return (score_quality(docs, fit_quality(docs, labels.where(~held_out)))
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))
