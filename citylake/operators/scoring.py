"""Scores over zones: min-max scaling, weighted composites, bands and breaks.

Each zone is compared with all zones of its level.  The level-wide minimum,
maximum and "is this sub-score ever non-zero" flags come from one aggregate
per level (a handful of rows), joined back on the level key, so no window
funnels a level into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.functions.core import col_of, nan_to_null, round_to


def _with_group_stats(df: DataFrame, group_cols: list[str], aggs: list[Column]) -> tuple[DataFrame, list[str]]:
    # One statistics row per group: broadcast to the rows, never a shuffle of them.
    stats = F.broadcast(df.groupBy(*group_cols).agg(*aggs))
    if not group_cols:
        return df.crossJoin(stats), []
    return df.join(stats, on=group_cols, how="left"), group_cols


def minmax_scores(df: DataFrame, specs: dict[str, str | Column], group_cols: list[str] | None = None,
                  digits: int = 2, constant_value: float = 50.0) -> DataFrame:
    """Scale each value column of ``specs`` (output name -> value) to 0..100.

    Per group: no non-NULL value gives 0 for all; a minimum equal to the
    maximum gives ``constant_value`` for all, NULLs included; otherwise NULL
    gives 0 and v gives ``round((v - min) / (max - min) * 100, digits)``.
    NaN counts as NULL.
    """
    group_cols = list(group_cols or [])
    vals = {f"__v_{k}": nan_to_null(col_of(v)) for k, v in specs.items()}
    df = df.withColumns(vals)
    aggs = []
    for k in specs:
        aggs += [F.min(f"__v_{k}").alias(f"__min_{k}"), F.max(f"__v_{k}").alias(f"__max_{k}")]
    joined, key = _with_group_stats(df, group_cols, aggs)
    out = {}
    for k in specs:
        v, lo, hi = F.col(f"__v_{k}"), F.col(f"__min_{k}"), F.col(f"__max_{k}")
        out[k] = (F.when(lo.isNull(), F.lit(0.0))
                  .when(lo == hi, F.lit(float(constant_value)))
                  .when(v.isNull(), F.lit(0.0))
                  .otherwise(round_to((v - lo) / (hi - lo) * F.lit(100.0), digits)))
    drop = [c for k in specs for c in (f"__v_{k}", f"__min_{k}", f"__max_{k}")]
    res = joined.withColumns(out).drop(*drop)
    return res


def invert(score: Column | str, digits: int = 2) -> Column:
    """``round(100 - s, digits)``: a high value becomes a low score."""
    return round_to(F.lit(100.0) - col_of(score), digits)


def weighted_composite(df: DataFrame, weights: dict[str, float], out: str,
                       group_cols: list[str] | None = None, digits: int = 2) -> DataFrame:
    """Weighted mean of sub-score columns, leaving out any that is 0 (or NULL)
    in every zone of the group; 0 when none is kept."""
    group_cols = list(group_cols or [])
    aggs = [F.bool_or(F.coalesce(F.col(c), F.lit(0.0)) != 0).alias(f"__keep_{c}") for c in weights]
    joined, key = _with_group_stats(df, group_cols, aggs)
    num = F.lit(0.0)
    den = F.lit(0.0)
    for c, w in weights.items():
        keep = F.coalesce(F.col(f"__keep_{c}"), F.lit(False))
        num = num + F.when(keep, F.lit(float(w)) * F.coalesce(F.col(c), F.lit(0.0))).otherwise(F.lit(0.0))
        den = den + F.when(keep, F.lit(float(w))).otherwise(F.lit(0.0))
    res = joined.withColumn(out, F.when(den > 0, round_to(num / den, digits)).otherwise(F.lit(0.0)))
    res = res.drop(*[f"__keep_{c}" for c in weights])
    return res


def weighted_composites(df: DataFrame, composites: dict[str, dict[str, float]],
                        group_cols: list[str] | None = None, digits: int = 2) -> DataFrame:
    """Several :func:`weighted_composite` outputs from one aggregate and one
    join (``composites`` maps each output column to its sub-score weights).

    Chaining one composite after another joins each step back to the whole
    previous plan, which doubles the plan per step; one aggregate keeps it flat.
    """
    group_cols = list(group_cols or [])
    subs = sorted({c for w in composites.values() for c in w})
    aggs = [F.bool_or(F.coalesce(F.col(c), F.lit(0.0)) != 0).alias(f"__keep_{c}") for c in subs]
    joined, key = _with_group_stats(df, group_cols, aggs)
    out = {}
    for name, weights in composites.items():
        num = F.lit(0.0)
        den = F.lit(0.0)
        for c, w in weights.items():
            keep = F.coalesce(F.col(f"__keep_{c}"), F.lit(False))
            num = num + F.when(keep, F.lit(float(w)) * F.coalesce(F.col(c), F.lit(0.0))).otherwise(F.lit(0.0))
            den = den + F.when(keep, F.lit(float(w))).otherwise(F.lit(0.0))
        out[name] = F.when(den > 0, round_to(num / den, digits)).otherwise(F.lit(0.0))
    res = joined.withColumns(out).drop(*[f"__keep_{c}" for c in subs])
    return res


def score_bands(df: DataFrame, value: str, group_cols: list[str] | None = None) -> DataFrame:
    """Position of each value in the group's range (0..100, clamped; NULL gives
    0, a constant range 50) and its band: 4 at >= 75, 3 at >= 50, 2 at >= 25,
    1 above 0, else 0."""
    group_cols = list(group_cols or [])
    v = nan_to_null(F.col(value))
    df = df.withColumn("__v", v)
    joined, key = _with_group_stats(df, group_cols, [F.min("__v").alias("__lo"), F.max("__v").alias("__hi")])
    lo, hi, x = F.col("__lo"), F.col("__hi"), F.col("__v")
    pos = (F.when(x.isNull(), F.lit(0.0))
           .when(lo == hi, F.lit(50.0))
           .otherwise(F.least(F.greatest((x - lo) / (hi - lo) * F.lit(100.0), F.lit(0.0)), F.lit(100.0))))
    band = (F.when(F.col("position") >= 75, 4).when(F.col("position") >= 50, 3)
            .when(F.col("position") >= 25, 2).when(F.col("position") > 0, 1).otherwise(0))
    res = joined.withColumn("position", pos).withColumn("band", band).drop("__v", "__lo", "__hi")
    return res


# Legend breaks used when an indicator has no values at all.
EMPTY_BREAKS = [0.0, 40.0, 70.0, 85.0, 100.0]
# Offset of the second break when every value is the same.
CONSTANT_BREAK_STEP = 1e-6


def class_breaks(values: DataFrame, indicator_col: str, value_col: str) -> DataFrame:
    """Five legend breaks per indicator, as ``(indicator, strategy, position, break_value)``.

    Indicators whose name starts with ``score_`` use the minimum, the
    interpolated quartiles and the maximum without repeats ("quartile");
    others use four equal steps ("linear").  No values gives 0, 40, 70, 85,
    100; a constant gives ``min`` and ``min + 1e-6``.
    """
    v = nan_to_null(F.col(value_col))
    stats = values.groupBy(indicator_col).agg(
        F.min(v).alias("lo"), F.max(v).alias("hi"),
        F.percentile(v, [0.25, 0.5, 0.75]).alias("qs"))
    is_score = F.col(indicator_col).startswith("score_")
    linear = F.transform(F.sequence(F.lit(0), F.lit(4)),
                         lambda i: F.col("lo") + i.cast("double") * (F.col("hi") - F.col("lo")) / F.lit(4.0))
    quart = F.array_distinct(F.concat(F.array(F.col("lo")), F.col("qs"), F.array(F.col("hi"))))
    brk = (F.when(F.col("lo").isNull(), F.array(*[F.lit(b) for b in EMPTY_BREAKS]))
           .when(F.col("lo") == F.col("hi"), F.array(F.col("lo"), F.col("lo") + F.lit(CONSTANT_BREAK_STEP)))
           .when(is_score, quart).otherwise(linear))
    strategy = F.when(is_score, F.lit("quartile")).otherwise(F.lit("linear"))
    return stats.select(indicator_col, strategy.alias("strategy"),
                        F.posexplode(brk).alias("position", "break_value"))


def diverging_breaks(deltas: DataFrame, value_col: str) -> DataFrame:
    """Breaks -m, -0.4m, 0, 0.4m, m for deltas, m the largest absolute delta;
    -1, 0, 1 when m is 0 or missing.  Returns ``(position, break_value)``."""
    m = deltas.agg(F.max(F.abs(nan_to_null(F.col(value_col)))).alias("m"))
    mm = F.col("m")
    brk = (F.when(F.coalesce(mm, F.lit(0.0)) == 0, F.array(F.lit(-1.0), F.lit(0.0), F.lit(1.0)))
           .otherwise(F.array(-mm, F.lit(-0.4) * mm, F.lit(0.0), F.lit(0.4) * mm, mm)))
    return m.select(F.posexplode(brk).alias("position", "break_value"))
