"""Contiguous shards of near-equal byte size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.llm.ordering import running_totals
from citylake.session import materialize, table_path


def balanced_shards(rows: DataFrame, order: list[Column], size: Column, shards: int = 16) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    The rows stand in ``order`` and are cut where the running total of ``size``
    passes equal targets, so a shard is one contiguous run and its size is off
    its target by one row at most.  A row belongs to the shard that holds its
    middle.  Sizes must not be null or negative; with sizes of 0 only, all rows
    go to shard 0.  An empty table gives an empty result.
    """
    placed = materialize(running_totals(rows.withColumn("_size", size), order,
                                        {"_before": F.col("_size"), "_place": F.lit(1).cast("long")}))
    total = placed.agg(F.sum("_size")).first()[0] or 1
    cut = placed.withColumn("shard", F.least(
        F.expr(f"((2 * _before + _size) * {shards}L) div {2 * total}L"), F.lit(shards - 1)).cast("int"))
    first = cut.groupBy("shard").agg(F.min("_place").alias("_first"))
    return (cut.join(F.broadcast(first), "shard")
            .select(*rows.columns, "shard", (F.col("_place") - F.col("_first")).alias("slot")))


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard out of 16: equal bytes, ascending ``doc_id``, null ids first.

    A document weighs its UTF-8 bytes plus one; a null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = spark.read.parquet(table_path(base_dir, "documents")).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return (balanced_shards(rows, [F.col("doc_id"), F.col("size"), F.col("text_crc32")], F.col("size"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
