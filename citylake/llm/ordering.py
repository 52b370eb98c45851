"""Running totals over a whole table in a given order, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylake.session import materialize


def running_totals(df: DataFrame, order: list[Column], totals: dict[str, Column]) -> DataFrame:
    """Add, for each entry of ``totals``, the sum of its column over all earlier rows.

    Rows are dealt to range partitions in ``order``; each partition's totals
    (one small row per partition) are summed up to give every partition its
    start, and a window inside each partition adds the rest.  No task sees more
    than one range.  Rows equal in ``order`` are split by their place in the
    input, so a key that repeats for ever does not fill one partition.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [f"_order{i}" for i in range(len(order))]
    values = [f"_value{i}" for i in range(len(totals))]
    names = df.columns
    rows = df.select("*", *(c.alias(k) for c, k in zip(totals.values(), values, strict=True)),
                     F.struct(*(c.alias(k) for c, k in zip(order, keys, strict=True)),
                              F.monotonically_increasing_id().alias("_tie")).alias("_at"))
    placed = materialize(rows.repartitionByRange(parts, "_at").withColumn("_part", F.spark_partition_id()))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("_part").agg(*(F.sum(v).alias(v) for v in values))
              .select("_part", *(F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"{v}_start") for v in values)))
    inside = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    return (placed.join(F.broadcast(starts), "_part")
            .select(*names, *((F.col(f"{v}_start") + F.coalesce(F.sum(v).over(inside), F.lit(0))).alias(name)
                              for v, name in zip(values, totals, strict=True))))
