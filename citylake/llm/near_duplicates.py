"""Near-duplicate documents: MinHash candidates, sequential Bayesian pruning, exact confirmation.

Documents are linked when the Jaccard similarity of their sets of two-word
shingles reaches 0.8, and every connected group keeps its smallest id.

1. One pass over the texts gives each document a fingerprint of its set, 240
   minimum hashes in 40 bands and one byte of every hash.
2. Equal sets are one class from here on, represented by its smallest id.
3. In each bucket of a band all classes are candidates of the smallest one.
   The bytes of the two signatures are compared in batches; a pair is dropped as
   soon as its similarity is below 0.8 with all but a millionth of the posterior
   probability.  The most promising candidate of each class is confirmed on the
   full sets and the confirmed links are contracted.
4. What is left are pairs that share a bucket but not a component.  The buckets
   that still hold several components are cut into blocks of bounded size, and
   the full sets of two blocks are compared at once, so that only links come out
   and no pairs are listed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.llm.graphs import components, measured
from citylake.llm.textscan import Text, mix, repeated, slices, small_batches
from citylake.session import materialize, table_path

BANDS, ROWS = 40, 6
HASHES = BANDS * ROWS
SIMILARITY = 0.8
MISS = 1e-6
BATCH = 30
SHINGLE = 2
BLOCK = 128
CHUNK = 1 << 15


def shingles(text: Text, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each row's distinct shingles, by row; a shorter text is one shingle."""
    words = text.hashes()
    start, hashes = text.windows(words, size)
    row = text.row[start]
    short = np.flatnonzero((text.n_words > 0) & (text.n_words < size))
    if len(short):
        ends = text.first[short + 1]
        whole = mix(sum(words[np.minimum(text.first[short] + i, ends - 1)] * np.uint64(2 * i + 3) for i in range(size - 1)) + np.uint64(1))
        row, hashes = np.concatenate([row, short]), np.concatenate([hashes, whole])
    _, first = np.unique(hashes + mix(row), return_index=True)
    first = first[np.argsort(row[first], kind="stable")]
    return row[first], hashes[first]


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, the set's fingerprint, band keys and sketch for every row of ``docs``."""
    factors = np.random.default_rng(11).integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = part.num_rows
            row, hashes = shingles(Text(part.column("text"), lower=True))
            count = np.bincount(row, minlength=rows)
            filled = np.flatnonzero(count)
            starts = (np.cumsum(count) - count)[filled]
            least = np.zeros((rows, HASHES), np.uint32)
            prints = np.zeros((rows, 2), np.uint64)
            if len(filled):
                low = (hashes >> np.uint64(32)).astype(np.uint32)
                for k, factor in enumerate(factors):
                    least[filled, k] = np.minimum.reduceat(low * factor, starts)
                for k in range(2):
                    prints[filled, k] = np.add.reduceat(mix(hashes ^ np.uint64(k + 1)), starts)
            keys = np.zeros((rows, BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
            for k in range(ROWS):
                keys = mix(keys + least[:, k::ROWS])
            bands = pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64()))
            sketch = mix(least.ravel()).astype(np.uint8).reshape(rows, HASHES)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), pa.array(count.astype(np.int64)), *(pa.array(p.view(np.int64)) for p in prints.T.copy()),
                 bands, pa.array([s.tobytes() for s in sketch], pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"])

    return small_batches(docs).select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary")


def least_agreement(similarity: float = SIMILARITY, miss: float = MISS) -> np.ndarray:
    """For each number of compared bytes, the matches below which a pair is given up.

    With a flat prior the similarity's posterior after m matches of n is a Beta
    distribution.  Bytes of different hashes agree by chance once in 256.
    """
    grid = (np.arange(20000) + 0.5) / 20000
    above = grid >= similarity + (1 - similarity) / 256
    need = []
    for n in range(BATCH, HASHES + 1, BATCH):
        m = np.arange(n + 1)[:, None]
        log = m * np.log(grid) + (n - m) * np.log1p(-grid)
        weight = np.exp(log - log.max(axis=1, keepdims=True))
        need.append(int(np.argmax((weight * above).sum(axis=1) / weight.sum(axis=1) >= miss)))
    return np.array(need)


def plausible(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) that survive the comparison of their sketches, with their ``matches``."""
    need = least_agreement()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, HASHES) for c in ("x", "y"))
            alive, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for step, least in enumerate(need):
                part = slice(step * BATCH, (step + 1) * BATCH)
                matches[alive] += (left[alive, part] == right[alive, part]).sum(axis=1)
                alive = alive[matches[alive] >= least]
            yield pa.RecordBatch.from_arrays([batch.column("a").take(pa.array(alive)), batch.column("b").take(pa.array(alive)),
                                              pa.array(matches[alive])], ["a", "b", "matches"])

    return (pairs.join(sketches.select(F.col("doc_id").alias("a"), F.col("sketch").alias("x")), "a")
            .join(sketches.select(F.col("doc_id").alias("b"), F.col("sketch").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(run, "a long, b long, matches long"))


def confirmed(pairs: DataFrame, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    percent = round(100 * similarity)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text_a"):
            (row_a, a), (row_b, b) = (shingles(Text(part.column(c), lower=True)) for c in ("text_a", "text_b"))
            both = repeated(np.concatenate([a + mix(row_a), b + mix(row_b)]))[:len(a)]
            common, size_a, size_b = (np.bincount(r, minlength=part.num_rows) for r in (row_a[both], row_a, row_b))
            linked = 100 * common >= percent * (size_a + size_b - common)
            yield part.select(["a", "b"]).filter(pa.array(linked))

    used = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    texts = docs.select("doc_id", "text").join(measured(used), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return (pairs.select("a", "b").join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long"))


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of each set of ``left`` with each set of ``right``."""
    sets = left + right
    distinct, column = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    total = np.zeros((len(left), len(right)))
    for low in range(0, len(distinct), CHUNK):
        inside = (column >= low) & (column < low + CHUNK)
        has = np.zeros((len(sets), min(CHUNK, len(distinct) - low)), np.float32)
        has[owner[inside], column[inside] - low] = 1
        total += has[:len(left)] @ has[len(left):].T
    return total


def linked_across(members: DataFrame, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links (``a``, ``b``) between documents that share a bucket but not a group.

    ``members`` have ``doc_id``, ``group`` and ``main``, the group that most
    likely fills the bucket.  Buckets of the same main group are taken together,
    and every document outside that group is compared with all of theirs.
    """
    percent = round(100 * similarity)

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            row, hashes = shingles(Text(part.column("text"), lower=True))
            bounds = np.searchsorted(row, np.arange(part.num_rows + 1))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(
                [hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())], ["doc_id", "shingles"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.select(["x", "y"]).to_pylist():
                x, y = pair["x"], pair["y"]
                left, right = ([np.frombuffer(m["shingles"], np.uint64) for m in side] for side in (x, y))
                common = common_counts(left, right)
                union = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right]) - common
                groups = [np.array([m["group"] for m in side]) for side in (x, y)]
                at = np.nonzero((100 * common >= percent * union) & (groups[0][:, None] != groups[1]))
                yield pa.RecordBatch.from_arrays([pa.array([x[i]["doc_id"] for i in at[0]], pa.int64()),
                                                  pa.array([y[i]["doc_id"] for i in at[1]], pa.int64())], ["a", "b"])

    members = materialize(members.select("main", "doc_id", "group").distinct())
    used = materialize(members.select("doc_id").distinct())
    full = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(measured(used), "doc_id", "left_semi")
    full = materialize(full.dropDuplicates(["doc_id"]).mapInArrow(sets, "doc_id long, shingles binary"))
    blocks = materialize(members.groupBy("main").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")))
    placed = (members.join(measured(blocks), "main").join(full, "doc_id")
              .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))))
    held = F.collect_list(F.struct("doc_id", "group", "shingles"))
    others = placed.where("group <> main").groupBy("main", "block").agg(held.alias("x")).drop("block")
    everyone = placed.groupBy("main", "block").agg(held.alias("y")).drop("block")
    return others.join(everyone, "main").select("x", "y").mapInArrow(compare, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Null and empty texts are linked with nothing.  Rows without an id are their
    own group, with a null ``component_id``.  Rows that repeat an id are taken
    for the same document.
    """
    signed = materialize(signatures(docs))
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    classes = materialize(filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("class_id")))
    chosen = materialize(filled.join(classes.select(F.col("class_id").alias("doc_id"), "set_a", "set_b"),
                                     ["doc_id", "set_a", "set_b"], "left_semi").dropDuplicates(["doc_id"])
                         .select("doc_id", "bands", "sketch"))
    sketches = chosen.select("doc_id", "sketch")
    members = chosen.select("doc_id", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.min("doc_id").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    shared = materialize(members.join(buckets.select("bucket", "pivot"), "bucket"))
    stars = materialize(plausible(shared.where("doc_id <> pivot").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).distinct(),
                                  sketches))
    best = stars.groupBy("a").agg(F.max_by("b", F.struct("matches", -F.col("b"))).alias("b"))
    links = materialize(confirmed(materialize(best), docs))

    groups = components(links)
    placed = (shared.join(groups, shared["doc_id"] == groups["node"], "left")
              .select("bucket", "doc_id", "pivot", F.coalesce("component", "doc_id").alias("group")))
    mixed = placed.groupBy("bucket").agg(F.min_by("group", "doc_id").alias("main"), F.min("group").alias("g0"), F.max("group").alias("g1"))
    split = materialize(placed.join(mixed.where("g0 <> g1").select("bucket", "main"), "bucket"))
    more = linked_across(split, docs)
    final = components(links.union(more))

    found = signed.join(classes, ["set_a", "set_b"], "left")
    return (found.join(final, found["class_id"] == final["node"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "class_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def group_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group and verdict of every document: the smallest id of each group is kept."""
    groups = near_duplicate_groups(spark.read.parquet(table_path(base_dir, "documents")))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, one for each group, with all their columns; rows without an id stay."""
    groups = materialize(near_duplicate_groups(docs))
    dropped = materialize(groups.where("doc_id <> component_id").select("doc_id").distinct())
    kept = docs.join(measured(dropped), "doc_id", "left_anti").select(*docs.columns)
    if groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).union(kept.where("doc_id is null"))
