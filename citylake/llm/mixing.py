"""Mixing sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylake.llm.graphs import measured
from citylake.llm.ordering import running_totals
from citylake.session import materialize, table_path

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def text_quality(size: Column, text: str = "text") -> Column:
    """A weight from 0.05 to 1, lower the more signs, capitals and repeated words a text has; 1 without words.

    Long texts repeat words by nature, so 200 different ones are as good as any number.
    """
    chars = F.greatest(F.length(text), F.lit(1))
    signs = F.regexp_count(F.col(text), F.lit(r"[#*$%&|<>{}=_/\\~^!]")) / chars
    capitals = F.regexp_count(F.col(text), F.lit(r"\p{Lu}")) / chars
    variety = F.size(F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))) / F.least(size, F.lit(200))
    weight = F.least(variety, F.lit(1.0)) * (1 - F.least(5 * signs, F.lit(1.0))) * (1 - F.least(4 * F.greatest(capitals - 0.05, F.lit(0.0)), F.lit(1.0)))
    return F.when(size > 0, F.greatest(weight, F.lit(0.05))).otherwise(1.0)


def sampling_key(quality: Column, seed: int, *identity: Column) -> Column:
    """An exponential variate with rate ``quality``, fixed by seed and identity; small keys are drawn first."""
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(draw) / quality


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                   cap: float = 2.0) -> DataFrame:
    """Add ``target`` to rows of (``source``, ``source_size``).

    Sources by code point, null last, take the weights in turn and share
    ``share`` times the total size.  No target exceeds ``cap`` times its
    source's size; what is cut off goes to the others by weight.  In ascending
    order of cap per weight the capped sources come first, so running sums find
    the common level of the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    table = F.array(*(F.lit(float(w)) for w in weights))
    rows = sizes.select("source", "source_size",
                        F.element_at(table, (F.row_number().over(by_name) - 1) % len(weights) + 1).alias("_weight"),
                        (F.col("source_size") * F.lit(cap)).alias("_cap"),
                        F.coalesce(F.sum("source_size").over(by_name.rowsBetween(Window.unboundedPreceding, -1)),
                                   F.lit(0)).alias("source_start"))
    everything = Window.partitionBy()
    by_level = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, rest = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
             / F.sum("_weight").over(rest))
    free = F.col("_cap") > F.col("_weight") * F.col("_level")
    return (rows.withColumn("_level", level)
            .withColumn("_common", F.max(F.when(free, F.col("_level"))).over(everything))
            .select("source", "source_size", "source_start",
                    F.when(free, F.col("_weight") * F.col("_common")).otherwise(F.col("_cap")).alias("target")))


def mixing_plan(rows: DataFrame, **shares) -> DataFrame:
    """Per source: its target, complete epochs and the largest key of the fractional selection.

    ``rows`` have ``source``, ``size`` and ``key``.  Complete epochs take every
    document; what is left of the target is filled in ascending order of the
    key, up to the document whose middle passes the target.  One row per source
    comes back, so the plan can be applied to any rows with the same keys.
    """
    targets = measured(materialize(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), **shares)
                          .withColumn("epochs", F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))),
                                                           F.lit(0)))
                          .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))))
    placed = running_totals(rows.select("source", "size", "key"),
                            [F.col("source").isNull(), F.col("source"), F.col("key")], {"before": F.col("size")})
    joined = placed.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
    middle = F.col("before") - F.col("source_start") + F.col("size") / 2
    cuts = joined.where(middle < F.col("rest")).groupBy("r.source").agg(F.max("key").alias("last_key"))
    return measured(materialize(targets.alias("t").join(cuts.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")), "left")
                                .select("t.source", "source_size", "target", "epochs", "last_key")))


def mix(rows: DataFrame, plan: DataFrame, key: Column) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (how often the mix takes the row)."""
    named = rows.withColumn("_key", key)
    plan = plan.withColumnRenamed("source", "_source")
    drawn = F.when(F.col("_key") <= F.col("last_key"), 1).otherwise(0)
    return (named.join(plan, named["source"].eqNullSafe(plan["_source"]))
            .select(*rows.columns, "source_size", "target", (F.col("epochs") + drawn).cast("int").alias("copies")))


def _key(size: Column, seed: int) -> Column:
    return sampling_key(text_quality(size), seed, F.col("doc_id"), F.xxhash64("text"))


def _keyed(docs: DataFrame, seed: int) -> DataFrame:
    rows = docs.select("doc_id", "source", "text", word_count().alias("size"))
    return rows.select("doc_id", "source", "size", _key(F.col("size"), seed).alias("key"))


def mix_documents(spark: SparkSession, base_dir: str, seed: int = 17) -> DataFrame:
    """How many words the mix takes from each document.

    Sources weigh 5, 2 and 1 in turn and share one and a half times all words,
    none more than twice its own.  Repeated rows share a key and are taken
    together; documents without words are taken at no cost.
    """
    rows = materialize(_keyed(spark.read.parquet(table_path(base_dir, "documents")), seed))
    return (mix(rows, mixing_plan(rows), F.col("key"))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                    "source", "copies"))


def mixed_texts(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is taken, with all their columns whatever their names.

    Null texts have no words and are taken at no cost; repeated rows share a key and are taken together.
    """
    plan = mixing_plan(materialize(_keyed(docs, seed)))
    rows = docs.select(F.struct("*").alias("_doc"), "source", _key(word_count(), seed).alias("_drawn"))
    return (mix(rows, plan, F.col("_drawn")).where(F.col("copies") > 0)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_doc.*"))
