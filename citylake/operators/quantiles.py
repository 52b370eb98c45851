"""Exact percentiles per group without holding a group's values in one task.

``percentile``/``median`` buffer every value of a group in one aggregation
buffer, so one hot group (a third of all rows) would have to fit in one task.
Here all target ranks of all groups are found together in two passes over the rows:

1. Per group: the count and a fixed-size quantile sketch (``percentile_approx``
   with rank error at most ``n / accuracy``), read a little below and above
   each target, which brackets the target values.
2. Per group: one aggregate keyed on (group, value) keeps the distinct values
   inside any bracket with their multiplicity and counts the rows of each gap
   between brackets in one extra bucket, so a hot group is spread over all
   tasks; the few rows left per group are then ranked.  A bracket holds about
   ``6 n / accuracy`` distinct values at most.

The number of passes does not depend on how many percentiles are asked for.

The interpolation matches Spark's ``percentile``: with ``h = (n - 1) p``, the
result is ``x[floor h]`` when ``h`` is whole, else
``(ceil h - h) * x[floor h] + (h - floor h) * x[ceil h]`` (0-based ranks).
A group in which a bracket misses its target (the sketch bound failing) is
recomputed with ``percentile``, so the result is always exact.

The per-group statistics are joined to the rows, by a broadcast while there are
few enough groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylake.session import materialize

# Sketch accuracy: the rank error of the bracketing sketch is at most n / accuracy.
DEFAULT_ACCURACY = 10000
# Bracket half-width in units of the sketch's relative rank error.
_MARGIN = 3.0
# Most groups whose statistics are broadcast; each takes a few hundred bytes.
_BROADCAST_GROUPS = 100_000


def _small(groups: DataFrame) -> DataFrame:
    """``groups``, a written table, to be broadcast if it has few enough rows."""
    return F.broadcast(groups) if groups.limit(_BROADCAST_GROUPS + 1).count() <= _BROADCAST_GROUPS else groups


def _join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL (a NULL key is a group of its own)."""
    renamed = right.select(*[F.col(c).alias(f"__key_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for c in keys:
        term = left[c].eqNullSafe(renamed[f"__key_{c}"])
        cond = term if cond is None else cond & term
    out = left.join(renamed, cond, how)
    return out if how in ("left_semi", "left_anti") else out.drop(*[f"__key_{c}" for c in keys])


def exact_percentiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                      accuracy: int = DEFAULT_ACCURACY, count: str | None = None) -> DataFrame:
    """Exact interpolated percentiles of ``value`` per group of ``keys``.

    ``probs`` maps output column names to probabilities.  NULL values are
    ignored (clean NaN first); groups without values are absent.  ``count`` names
    a column for the number of values, if wanted.
    """
    rows = df.select(*keys, F.col(value).cast("double").alias("__v")).where(F.col("__v").isNotNull())
    eps = _MARGIN / accuracy
    ordered = sorted(set(probs.values()))
    lows, highs = [max(p - eps, 0.0) for p in ordered], [min(p + eps, 1.0) for p in ordered]
    stats = materialize(rows.groupBy(*keys).agg(F.count("*").alias("__n"), F.percentile_approx("__v", lows + highs, accuracy).alias("__b")))
    tagged = _join(rows, _small(stats), keys)

    # A value outside all brackets counts in the gap that follows the last bracket below it.
    bounds = [(F.col("__b")[i], F.col("__b")[len(ordered) + i]) for i in range(len(ordered))]
    inside, below = F.lit(False), F.lit(None).cast("double")
    for low, high in bounds:
        inside = inside | F.col("__v").between(low, high)
        below = F.when(F.col("__v") > high, high).otherwise(below)
    spots = (tagged.select(*keys, "__n", F.when(inside, F.col("__v")).otherwise(below).alias("__w"), (~inside).alias("__gap"))
             .groupBy(*keys, "__n", "__w", "__gap").agg(F.count("*").alias("__c")))
    upward = (Window.partitionBy(*keys).orderBy(F.col("__w").asc_nulls_first(), "__gap")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = spots.withColumn("__upto", F.sum("__c").over(upward))

    def at(rank: Column) -> Column:
        """The first spot that reaches a 0-based rank."""
        return F.min(F.when(F.col("__upto") > rank, F.struct("__w", "__gap")))

    place = {name: (F.col("__n") - 1).cast("double") * F.lit(float(p)) for name, p in probs.items()}
    picked = ranked.groupBy(*keys, "__n").agg(*[at(rank(h)).alias(f"{side}{name}") for name, h in place.items()
                                                for side, rank in (("__x", F.floor), ("__y", F.ceil))])
    values, missed = [], F.lit(False)
    for name, h in place.items():
        x, y = F.col(f"__x{name}"), F.col(f"__y{name}")
        missed = missed | x["__gap"] | y["__gap"]
        between = (F.ceil(h) - h) * x["__w"] + (h - F.floor(h)) * y["__w"]
        values.append(F.when(F.floor(h) == F.ceil(h), x["__w"]).otherwise(between).alias(name))
    if count:
        values.append(F.col("__n").alias(count))
    out = materialize(picked.select(*keys, *values, missed.alias("__missed")))
    good = out.where(~F.col("__missed")).drop("__missed")
    again = out.where("__missed").select(*keys)
    if again.isEmpty():
        return good
    # Groups whose brackets missed a target are recomputed exactly.
    redo = (_join(rows, _small(again), keys, "left_semi").groupBy(*keys)
            .agg(*[F.percentile("__v", p).alias(name) for name, p in probs.items()], *([F.count("*").alias(count)] if count else [])))
    return good.unionByName(redo)
