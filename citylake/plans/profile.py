"""Profiling jobs: the numbers behind data-quality reports and exploratory charts.

Each job reads whole tables and returns a small DataFrame: one row per table,
column, group, bin or rank.  All of them are one or two aggregations whose
partial (map-side) step runs before the shuffle, so a hot group costs one row
per partition.  Rankings over many groups use ``orderBy().limit()`` (a top-k
kept per partition) before numbering, never a window over the whole input.

Where the result can be stated in plain SQL, a ``*_SQL`` constant beside the
job gives it for DuckDB over views named after the tables; tests compare the
two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructType

from citylake.functions.core import SQL_PARSE_DISTRICT, nan_to_null, parse_district, round_to, sql_round
from citylake.functions.points import point_from_wkb_hex
from citylake.operators.quantiles import exact_percentiles
from citylake.plans.common import load

# Number of hash buckets used to pick sample values of a column without
# funnelling all its distinct values into one task.
SAMPLE_BUCKETS = 64


def _is_missing(df: DataFrame, name: str) -> Column:
    """NULL cell, or NaN in a floating-point column."""
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def number_rows(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number the rows of a small, already bounded result 1..n in ``order``."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


# Dataset overview --------------------------------------------------------------

def row_marks(df: DataFrame) -> list[Column]:
    """128 bits that stand for a whole row, so that looking for repeated rows holds no texts in memory.

    Hashes pass over NULL, so which cells are NULL is hashed too.
    """
    cells = [F.col(f"`{c}`") for c in df.columns]
    missing = F.concat(*[F.when(c.isNull(), "0").otherwise("1") for c in cells])
    return [F.xxhash64(F.lit(seed), missing, *cells).alias(f"mark_{seed}") for seed in (1, 2)]


def overview(df: DataFrame, table: str, key: str | None) -> DataFrame:
    """One row: rows, columns, missing-cell percentage, repeated rows and
    repeated keys (NULL keys count as one value)."""
    cols = df.columns
    missing = sum((F.count_if(_is_missing(df, c)) for c in cols[1:]), F.count_if(_is_missing(df, cols[0])))
    row = (df.agg(F.count("*").alias("rows"), missing.alias("__missing"))
           .crossJoin(df.select(row_marks(df)).distinct().agg(F.count("*").alias("__distinct"))))
    if key:
        row = row.crossJoin(df.select(key).distinct().agg(F.count("*").alias("__keys")))
    n_cols = len(cols)
    dup_keys = F.col("rows") - F.col("__keys") if key else F.lit(0)
    return row.select(
        F.lit(table).alias("table"), F.col("rows"), F.lit(n_cols).alias("columns"),
        F.when(F.col("rows") > 0, round_to(F.lit(100.0) * F.col("__missing") / (F.col("rows") * F.lit(n_cols)), 2))
        .otherwise(F.lit(0.0)).alias("missing_pct"),
        (F.col("rows") - F.col("__distinct")).alias("dup_rows"), dup_keys.cast("long").alias("dup_keys"))


OVERVIEW_TABLES = {"mutations": "id_mutation", "buildings": "imb_id", "flow_counts": "id_site"}


def dataset_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overview of the sales, building and flow-count tables."""
    parts = [overview(load(spark, base_dir, t), t, k) for t, k in OVERVIEW_TABLES.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Column profile ----------------------------------------------------------------

def profile_columns(df: DataFrame, samples: int = 5) -> DataFrame:
    """Per column: type, missing cells, their percentage, distinct non-missing
    values, up to ``samples`` distinct values as text, and the rank by missing
    cells (most first, then name).

    The table is unpivoted to ``(column, value)`` once.  Distinct values are
    found by one aggregation keyed on ``(column, value)``, which spreads even a
    hot column over all tasks; samples are the smallest values of each of
    ``SAMPLE_BUCKETS`` hash buckets, so no task ever holds a whole column.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.when(~_is_missing(df, c), F.col(f"`{c}`").cast("string")).alias("value"))
                      for c in df.columns])
    long = df.select(F.explode(cells).alias("cell")).select("cell.column_name", "cell.value")
    distinct = long.groupBy("column_name", "value").agg(F.count("*").alias("cnt"))
    stats = distinct.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("cnt")).otherwise(F.lit(0))).alias("nulls"),
        F.sum("cnt").alias("rows"), F.count("value").alias("distinct"))
    bucket = F.pmod(F.xxhash64("value"), F.lit(SAMPLE_BUCKETS))
    w = Window.partitionBy("column_name", bucket).orderBy("value")
    picked = (distinct.where(F.col("value").isNotNull()).withColumn("__r", F.row_number().over(w))
              .where(F.col("__r") <= samples).groupBy("column_name")
              .agg(F.slice(F.array_sort(F.collect_list("value")), 1, samples).alias("samples")))
    type_rows = df.sparkSession.createDataFrame(list(types.items()), "column_name string, column_type string")
    out = (F.broadcast(type_rows).join(stats, "column_name", "left").join(picked, "column_name", "left")
           .fillna(0, subset=["nulls", "rows", "distinct"]))
    out = out.select("column_name", "column_type", F.col("nulls").cast("long").alias("nulls"),
                     F.when(F.col("rows") > 0, round_to(F.lit(100.0) * F.col("nulls") / F.col("rows"), 2))
                     .otherwise(F.lit(0.0)).alias("null_pct"),
                     F.col("distinct").cast("long").alias("distinct"),
                     F.coalesce(F.col("samples"), F.array().cast("array<string>")).alias("samples"))
    return number_rows(out, [F.col("nulls").desc(), F.col("column_name")])


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of every column of the amenities table."""
    return profile_columns(load(spark, base_dir, "amenities"))


# Numeric summary ---------------------------------------------------------------

def numeric_summary_of(df: DataFrame, value: str, group: str | None) -> DataFrame:
    """Count, mean, sample deviation, minimum, interpolated quartiles and
    maximum of ``value`` per ``group`` (NULL a group of its own; a group without
    values has a count of 0).

    Quartiles are exact and found without holding a group's values in one
    task (:mod:`citylake.operators.quantiles`).
    """
    v = nan_to_null(value)
    keys = [group] if group else ["__all"]
    rows = df.select(*([group] if group else []), v.alias("__v"))
    if not group:
        rows = rows.withColumn("__all", F.lit(0))
    moments = rows.groupBy(*keys).agg(
        F.count("__v").alias("n"), F.avg("__v").alias("mean"), F.stddev_samp("__v").alias("stddev"),
        F.min("__v").alias("min"), F.max("__v").alias("max"))
    quarts = exact_percentiles(rows, keys, "__v", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    # Join on the group with NULL as a group of its own.
    out = moments.join(quarts.select(*[F.col(c).alias(f"__q_{c}") for c in keys], "p25", "p50", "p75"),
                       [moments[c].eqNullSafe(F.col(f"__q_{c}")) for c in keys], "left")
    return out.select(*([group] if group else []), "n", "mean", "stddev", "min", "p25", "p50", "p75", "max")


def numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale value summarised per property type."""
    return numeric_summary_of(load(spark, base_dir, "mutations"), "valeur_fonciere", "type_local")


NUMERIC_SUMMARY_SQL = """
SELECT type_local, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT type_local, CASE WHEN NOT isnan(valeur_fonciere) THEN valeur_fonciere END AS v FROM mutations)
GROUP BY type_local
"""


# Top values, tags, histogram ---------------------------------------------------

def top_values_of(df: DataFrame, column: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent values (NULL included) with count and share of
    all rows; ties by value, NULL last."""
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("count"))
    total = df.agg(F.count("*").alias("__total"))
    top = counts.orderBy(F.col("count").desc(), F.col("value").asc_nulls_last()).limit(k)
    top = top.crossJoin(F.broadcast(total))
    top = top.withColumn("share", round_to(F.lit(100.0) * F.col("count") / F.col("__total"), 2))
    ranked = number_rows(top, [F.col("count").desc(), F.col("value").asc_nulls_last()])
    return ranked.select("rank", F.col("value").cast("string").alias("value"), "count", "share")


def top_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most frequent flow-count modes."""
    return top_values_of(load(spark, base_dir, "flow_counts"), "mode", 5)


TOP_VALUES_SQL = """
SELECT rank, value, count, share FROM (
  SELECT row_number() OVER (ORDER BY count DESC, value ASC NULLS LAST) AS rank, value, count,
         round_even(100.0 * count / (SELECT count(*) FROM flow_counts), 2) AS share
  FROM (SELECT mode AS value, count(*) AS count FROM flow_counts GROUP BY mode))
WHERE rank <= 5
"""


def tag_counts(df: DataFrame, column: str = "tags", sep: str = ";") -> DataFrame:
    """Occurrences of each trimmed, non-empty tag of ``sep``-separated lists."""
    tags = df.select(F.explode(F.split(F.col(column), sep)).alias("tag")).select(F.trim("tag").alias("tag"))
    return tags.where(F.col("tag") != "").groupBy("tag").agg(F.count("*").alias("count"))


def tag_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    return tag_counts(load(spark, base_dir, "amenities"))


TAG_FREQUENCIES_SQL = """
SELECT tag, count(*) AS count FROM (
  SELECT trim(unnest(string_split(tags, ';'))) AS tag FROM amenities WHERE tags IS NOT NULL)
WHERE tag <> '' GROUP BY tag
"""


def equal_width_histogram(df: DataFrame, value: str, bins: int = 20, low_exclusive: float | None = None,
                          high_inclusive: float | None = None) -> DataFrame:
    """``bins`` equal-width bins between the kept minimum and maximum, the
    maximum in the last bin; every bin reported, empty ones with 0.

    Values are kept when ``low_exclusive < v <= high_inclusive`` (either bound
    optional).  The bounds are one aggregate row broadcast to the scan.
    """
    v = nan_to_null(value)
    kept = df.select(v.alias("v")).where(F.col("v").isNotNull())
    if low_exclusive is not None:
        kept = kept.where(F.col("v") > low_exclusive)
    if high_inclusive is not None:
        kept = kept.where(F.col("v") <= high_inclusive)
    bounds = kept.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    raw_bin = F.floor((F.col("v") - F.col("lo")) / width).cast("int") + 1
    binned = (kept.crossJoin(F.broadcast(bounds))
              .select(F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins)))
                      .alias("bin"))
              .groupBy("bin").agg(F.count("*").alias("count")))
    all_bins = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    edges = all_bins.crossJoin(F.broadcast(bounds)).select(
        "bin", (F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias("lower"),
        (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias("upper"))
    return edges.join(binned, "bin", "left").fillna(0, subset=["count"]).select("bin", "lower", "upper", "count")


def histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Built surface of sales in twenty bins, kept in 0 < v <= 500 m²."""
    return equal_width_histogram(load(spark, base_dir, "mutations"), "surface_reelle_bati", 20, 0.0, 500.0)


HISTOGRAM_SQL = """
WITH k AS (SELECT surface_reelle_bati AS v FROM mutations
           WHERE surface_reelle_bati IS NOT NULL AND NOT isnan(surface_reelle_bati)
             AND surface_reelle_bati > 0 AND surface_reelle_bati <= 500),
b AS (SELECT min(v) AS lo, max(v) AS hi FROM k),
c AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((v - lo) / ((hi - lo) / 20.0)) AS INTEGER) + 1, 20) END
             AS bin, count(*) AS count FROM k, b GROUP BY 1)
SELECT g.bin, lo + (g.bin - 1) * (hi - lo) / 20.0 AS lower, lo + g.bin * (hi - lo) / 20.0 AS upper,
       coalesce(c.count, 0) AS count
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21)) g CROSS JOIN b LEFT JOIN c USING (bin)
"""


# Pivots and coverage -----------------------------------------------------------

def counts_by_year_of(df: DataFrame, date_col: str = "date_debut", dataset_col: str = "dataset_id") -> DataFrame:
    """Rows per parsed year (``yyyy-MM-dd``) and dataset, one column per
    dataset (also those without any date), zero-filled; unparseable dates are left out.

    The pivot values are the distinct dataset ids (a short list), so the
    pivot is one aggregation with known output columns.
    """
    year = F.year(F.try_to_timestamp(F.col(date_col), F.lit("yyyy-MM-dd")))
    names = sorted(r[0] for r in df.select(dataset_col).distinct().collect() if r[0] is not None)
    rows = df.select(year.alias("year"), F.col(dataset_col).alias("__ds")).where(F.col("year").isNotNull())
    out = rows.groupBy(F.col("year").cast("int").alias("year")).pivot("__ds", names).agg(F.count(F.lit(1)))
    return out.fillna(0, subset=names)


def counts_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts_by_year_of(load(spark, base_dir, "amenities"))


SERVICES_THEME = "services"


def service_density(amenities: DataFrame, theme: str = SERVICES_THEME) -> DataFrame:
    """District × service count matrix for districts 1..20, zero-filled, plus
    a row with a NULL district holding each service's total."""
    services = sorted(r["dataset_id"] for r in amenities.where(F.col("theme") == theme)
                      .select("dataset_id").distinct().collect())
    rows = (amenities.where(F.col("theme") == theme)
            .select(parse_district("arrondissement").alias("district"), "dataset_id")
            .where(F.col("district").isNotNull()))
    counts = rows.groupBy("district").pivot("dataset_id", services).agg(F.count(F.lit(1)))
    districts = amenities.sparkSession.range(1, 21).select(F.col("id").cast("int").alias("district"))
    dense = districts.join(counts, "district", "left").fillna(0, subset=services)
    totals = dense.agg(*[F.sum(s).cast("long").alias(s) for s in services]).select(
        F.lit(None).cast("int").alias("district"), *services)
    return dense.select("district", *[F.col(s).cast("long").alias(s) for s in services]).unionByName(totals)


def service_density_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return service_density(load(spark, base_dir, "amenities"))


def service_coverage_of(amenities: DataFrame, theme: str = SERVICES_THEME) -> DataFrame:
    """Per district: service rows, service types present, rows per type and
    whether that coverage is strictly below the median over the districts."""
    rows = (amenities.where(F.col("theme") == theme)
            .select(parse_district("arrondissement").alias("district"), "dataset_id")
            .where(F.col("district").isNotNull()))
    per = rows.groupBy("district").agg(F.count("*").alias("total"),
                                       F.count_distinct("dataset_id").cast("int").alias("types"))
    per = per.withColumn("coverage", round_to(F.col("total") / F.col("types"), 2))
    med = per.agg(F.median("coverage").alias("__median"))
    return (per.crossJoin(F.broadcast(med))
            .select("district", "total", "types", "coverage",
                    (F.col("coverage") < F.col("__median")).alias("under_served")))


def service_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return service_coverage_of(load(spark, base_dir, "amenities"))


# Coordinates and completeness --------------------------------------------------

def coordinate_stats_of(df: DataFrame, group: str, lat: str = "latitude", lon: str = "longitude",
                        digits: int = 6) -> DataFrame:
    """Per group: count, mean, sample deviation, minimum and maximum of
    latitude and longitude over rows with both, rounded to ``digits``."""
    rows = df.select(group, nan_to_null(lat).alias("lat"), nan_to_null(lon).alias("lon")).where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull())
    aggs = [F.count("*").alias("n")]
    for c in ("lat", "lon"):
        aggs += [round_to(F.avg(c), digits).alias(f"{c}_mean"), round_to(F.stddev_samp(c), digits).alias(f"{c}_std"),
                 round_to(F.min(c), digits).alias(f"{c}_min"), round_to(F.max(c), digits).alias(f"{c}_max")]
    return rows.groupBy(group).agg(*aggs)


def coordinate_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return coordinate_stats_of(load(spark, base_dir, "amenities"), "dataset_id")


COORDINATE_STATS_SQL = """
SELECT dataset_id, count(*) AS n,
  round_even(avg(lat) * 1e6, 0) / 1e6 AS lat_mean, round_even(stddev_samp(lat) * 1e6, 0) / 1e6 AS lat_std,
  round_even(min(lat) * 1e6, 0) / 1e6 AS lat_min, round_even(max(lat) * 1e6, 0) / 1e6 AS lat_max,
  round_even(avg(lon) * 1e6, 0) / 1e6 AS lon_mean, round_even(stddev_samp(lon) * 1e6, 0) / 1e6 AS lon_std,
  round_even(min(lon) * 1e6, 0) / 1e6 AS lon_min, round_even(max(lon) * 1e6, 0) / 1e6 AS lon_max
FROM (SELECT dataset_id, latitude AS lat, longitude AS lon FROM amenities
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude))
GROUP BY dataset_id
"""

# Columns that hold a location, in any table.
POINT_COLUMNS = ("latitude", "longitude", "coordonnees_geo", "locations", "arrgeopoint", "geo_point_2d",
                 "imb_x", "imb_y")


def cell_counts(df: DataFrame, group: Column | None) -> DataFrame:
    """Per group: all cells, non-missing cells and whether any point column has a value."""
    present = sum((F.count_if(~_is_missing(df, c)) for c in df.columns[1:]),
                  F.count_if(~_is_missing(df, df.columns[0])))
    point_cols = [c for c in df.columns if c in POINT_COLUMNS]
    any_point = F.lit(False)
    for c in point_cols:
        any_point = any_point | ~_is_missing(df, c)
    has_point = F.bool_or(any_point)
    grouped = df.groupBy(group.alias("dataset")) if group is not None else df.groupBy()
    out = grouped.agg((F.count("*") * F.lit(len(df.columns))).alias("cells"), present.alias("filled"),
                      has_point.alias("has_coordinates"))
    return out


def quality_band(completeness: Column) -> Column:
    return F.when(completeness >= 80, "good").when(completeness >= 60, "fair").otherwise("poor")


def scorecard(parts: list[DataFrame]) -> DataFrame:
    """Rows ``(category, dataset, cells, filled, has_coordinates)`` to the
    scorecard with per-category and overall totals over pooled cells."""
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    per_cat = rows.groupBy("category").agg(
        F.lit(None).cast("string").alias("dataset"), F.sum("cells").alias("cells"), F.sum("filled").alias("filled"),
        F.bool_or("has_coordinates").alias("has_coordinates"))
    overall = rows.agg(F.lit(None).cast("string").alias("category"), F.lit(None).cast("string").alias("dataset"),
                       F.sum("cells").alias("cells"), F.sum("filled").alias("filled"),
                       F.bool_or("has_coordinates").alias("has_coordinates"))
    allrows = rows.unionByName(per_cat).unionByName(overall)
    comp = F.when(F.col("cells") > 0, round_to(F.lit(100.0) * F.col("filled") / F.col("cells"), 2)).otherwise(0.0)
    return allrows.select("category", "dataset", comp.alias("completeness"), quality_band(comp).alias("band"),
                          "has_coordinates")


def completeness_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completeness per amenity dataset and per transport and green table."""
    amen = load(spark, base_dir, "amenities")
    themes = amen.groupBy(F.col("dataset_id").alias("dataset")).agg(F.first("theme").alias("category"))
    parts = [cell_counts(amen, F.col("dataset_id")).join(themes, "dataset", "left")]
    for table, category in (("rail_stations", "transport"), ("bus_stops", "transport"),
                            ("green_spaces", "qualite_vie"), ("buildings", "qualite_vie")):
        parts.append(cell_counts(load(spark, base_dir, table), None)
                     .withColumn("dataset", F.lit(table)).withColumn("category", F.lit(category)))
    parts = [p.select("category", "dataset", "cells", "filled", "has_coordinates") for p in parts]
    return scorecard(parts)


# Group measures and rankings ---------------------------------------------------

def group_stats(df: DataFrame, group: str, measure: str) -> DataFrame:
    """Per group (NULL kept): rows, sum and mean of the non-missing measure,
    ranked by sum (largest first, NULL last, ties by group)."""
    v = nan_to_null(measure)
    out = df.groupBy(group).agg(F.count("*").alias("n"), F.sum(v).alias("total"), F.avg(v).alias("mean"))
    return number_rows(out, [F.col("total").desc_nulls_last(), F.col(group).asc_nulls_last()])


def group_measure_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return group_stats(load(spark, base_dir, "flow_counts"), "voie", "nb_usagers").select(
        "voie", "n", "total", "mean", "rank")


GROUP_MEASURE_STATS_SQL = """
SELECT voie, n, total, mean, CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, voie ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT voie, count(*) AS n, sum(CASE WHEN isnan(nb_usagers) THEN NULL ELSE nb_usagers END) AS total,
             avg(CASE WHEN isnan(nb_usagers) THEN NULL ELSE nb_usagers END) AS mean FROM flow_counts GROUP BY voie)
"""


def lines_per_station_of(rail: DataFrame, top: int = 15) -> DataFrame:
    """Distinct non-null lines per station name, the ``top`` first by lines
    (descending) then name."""
    per = rail.groupBy("nom").agg(F.count_distinct("ligne").alias("lines"))
    best = per.orderBy(F.col("lines").desc(), F.col("nom").asc()).limit(top)
    return number_rows(best, [F.col("lines").desc(), F.col("nom").asc()]).select("rank", "nom", "lines")


def lines_per_station(spark: SparkSession, base_dir: str) -> DataFrame:
    return lines_per_station_of(load(spark, base_dir, "rail_stations"))


LINES_PER_STATION_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY lines DESC, nom ASC) AS INTEGER) AS rank, nom, lines
  FROM (SELECT nom, count(DISTINCT ligne) AS lines FROM rail_stations GROUP BY nom))
WHERE rank <= 15
"""


def numeric_column_totals(df: DataFrame, exclude: tuple[str, ...] = ("source_year",)) -> DataFrame:
    """Sum of every numeric column except ``exclude`` and id-like names
    (starting with ``id`` or ending with ``_id``), ranked largest first."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)
            and f.name not in exclude and not f.name.startswith("id") and not f.name.endswith("_id")]
    sums = df.agg(*[F.sum(nan_to_null(c)).cast("double").alias(c) for c in cols])
    long = sums.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("total"))
                                           for c in cols])).alias("r")).select("r.*")
    return number_rows(long, [F.col("total").desc_nulls_last(), F.col("column_name")])


def wide_column_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return numeric_column_totals(load(spark, base_dir, "mutations"))


def loose_decimal(c: str) -> Column:
    """Loose text number with a decimal comma allowed; NULL if not a number."""
    return nan_to_null(F.regexp_replace(F.trim(F.col(c)), ",", ".").try_cast("double"))


def terrace_areas(amenities: DataFrame, top: int = 12, dataset: str = "terrasses") -> DataFrame:
    """Terrace area (length × width) summed per parsed district, the ``top``
    largest districts, ties by district."""
    rows = amenities.where(F.col("dataset_id") == dataset).select(
        parse_district("arrondissement").alias("district"),
        (loose_decimal("longueur") * loose_decimal("largeur")).alias("area"))
    per = (rows.where(F.col("area").isNotNull() & F.col("district").isNotNull())
           .groupBy("district").agg(F.sum("area").alias("area")))
    best = per.orderBy(F.col("area").desc(), F.col("district")).limit(top)
    return number_rows(best, [F.col("area").desc(), F.col("district")]).select("rank", "district", "area")


def terrace_area(spark: SparkSession, base_dir: str) -> DataFrame:
    return terrace_areas(load(spark, base_dir, "amenities"))


# Codes, layers and name sets ---------------------------------------------------

def label_code_totals_of(facts: DataFrame, code: str, measure: str, labels: DataFrame) -> DataFrame:
    """Sum of ``measure`` per code (NULL codes form a group), labelled from a
    ``(code, label, order)`` list de-duplicated on code (first by order); the
    code itself labels unknown codes.  The label list is a dimension and is
    joined after the aggregation, on one row per code."""
    totals = facts.groupBy(F.col(code).alias("code")).agg(F.sum(measure).cast("long").alias("total"))
    w = Window.partitionBy("code").orderBy("order")
    uniq = (labels.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1)
            .select("code", F.col("label").alias("__label")))
    out = totals.join(uniq, "code", "left")
    return out.select("code", "total", F.coalesce(F.col("__label"), F.col("code")).alias("label"))


def label_code_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dwellings per commune code of the building register, labelled with the district name."""
    labels = (load(spark, base_dir, "zone_shapes").where(F.col("level") == "district")
              .select("code", F.col("name").alias("label"), F.col("zone_key").alias("order")))
    return label_code_totals_of(load(spark, base_dir, "buildings"), "imb_code_insee", "imb_nb_logements", labels)


LABEL_CODE_TOTALS_SQL = """
SELECT t.code, t.total, coalesce(l.name, t.code) AS label
FROM (SELECT imb_code_insee AS code, CAST(sum(imb_nb_logements) AS BIGINT) AS total FROM buildings GROUP BY 1) t
LEFT JOIN (SELECT code, arg_min(name, zone_key) AS name FROM zone_shapes WHERE level = 'district' GROUP BY code) l
  ON t.code = l.code
"""


def point_layer(df: DataFrame, service: Column) -> DataFrame:
    """``(service, lat, lon)`` of a table, with its coordinate columns detected."""
    cols = set(df.columns)
    if {"latitude", "longitude"} <= cols:
        lat, lon = nan_to_null("latitude"), nan_to_null("longitude")
    elif "arrgeopoint" in cols and isinstance(df.schema["arrgeopoint"].dataType, StructType):
        lat, lon = nan_to_null(F.col("arrgeopoint")["lat"]), nan_to_null(F.col("arrgeopoint")["lon"])
    elif "geo_point_2d" in cols:
        p = point_from_wkb_hex("geo_point_2d")
        lat, lon = p["lat"], p["lon"]
    else:
        return df.sparkSession.createDataFrame([], "service string, lat double, lon double")
    return df.select(service.alias("service"), lat.alias("lat"), lon.alias("lon")).where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull())


def union_point_layers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every point of the amenity, rail, bus and green-space tables."""
    out = point_layer(load(spark, base_dir, "amenities"), F.col("dataset_id"))
    for t in ("rail_stations", "bus_stops", "green_spaces"):
        out = out.unionByName(point_layer(load(spark, base_dir, t), F.lit(t)))
    return out


def common_names(a: DataFrame, a_col: str, b: DataFrame, b_col: str) -> DataFrame:
    """Distinct trimmed lower-case names present in both tables."""
    def names(df, c):
        n = F.lower(F.trim(F.col(c)))
        return df.select(n.alias("name")).where(F.col("name").isNotNull() & (F.col("name") != ""))
    return names(a, a_col).intersect(names(b, b_col))


def name_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    return common_names(load(spark, base_dir, "rail_stations"), "nom", load(spark, base_dir, "bus_stops"), "arrname")


NAME_OVERLAP_SQL = """
SELECT DISTINCT lower(trim(nom)) AS name FROM rail_stations WHERE nom IS NOT NULL AND trim(nom) <> ''
INTERSECT
SELECT DISTINCT lower(trim(arrname)) AS name FROM bus_stops WHERE arrname IS NOT NULL AND trim(arrname) <> ''
"""


# First non-empty source ----------------------------------------------------------

def first_nonempty(primary: DataFrame, fallback: DataFrame, names: tuple[str, str] = ("primary", "fallback"),
                   source_col: str = "source") -> DataFrame:
    """All primary rows when it has any, else all fallback rows, tagged with
    the source used.  The emptiness test is a one-row anti join
    (``primary.limit(1)``), decided on the executors, never counted."""
    probe = primary.limit(1).select(F.lit(1).alias("__any"))
    p = primary.withColumn(source_col, F.lit(names[0]))
    f = fallback.select(*primary.columns).withColumn(source_col, F.lit(names[1]))
    return p.unionByName(f.join(F.broadcast(probe), how="left_anti"))


VOIES_RECORD_SCHEMA = "struct<id_site:string,nb_usagers:double>"


def first_nonempty_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flow counts from the streamed feed when it has any, else from the table."""
    from citylake.streaming.envelopes import parse_envelopes
    msgs = parse_envelopes(load(spark, base_dir, "stream_messages"))
    rec = F.from_json("record_json", VOIES_RECORD_SCHEMA)
    primary = msgs.where(F.col("parsed") & (F.col("dataset_id") == "voies")).select(
        rec["id_site"].alias("id_site"), rec["nb_usagers"].alias("nb_usagers"))
    fallback = load(spark, base_dir, "flow_counts").select("id_site", "nb_usagers")
    return first_nonempty(primary, fallback, ("stream_messages", "flow_counts"))


_LOOSE = "(CASE WHEN isnan(TRY_CAST(replace(trim({c}), ',', '.') AS DOUBLE)) THEN NULL " \
         "ELSE TRY_CAST(replace(trim({c}), ',', '.') AS DOUBLE) END)"
TERRACE_AREA_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY area DESC, district) AS INTEGER) AS rank, district, area
  FROM (SELECT district, sum(area) AS area FROM (
          SELECT {SQL_PARSE_DISTRICT.format(c="arrondissement")} AS district,
                 {_LOOSE.format(c="longueur")} * {_LOOSE.format(c="largeur")} AS area
          FROM amenities WHERE dataset_id = 'terrasses')
        WHERE area IS NOT NULL AND district IS NOT NULL GROUP BY district))
WHERE rank <= 12
"""

SERVICE_COVERAGE_SQL = f"""
WITH per AS (
  SELECT district, count(*) AS total, CAST(count(DISTINCT dataset_id) AS INTEGER) AS types,
         {sql_round("CAST(count(*) AS DOUBLE) / count(DISTINCT dataset_id)", 2)} AS coverage
  FROM (SELECT {SQL_PARSE_DISTRICT.format(c="arrondissement")} AS district, dataset_id FROM amenities
        WHERE theme = 'services') WHERE district IS NOT NULL GROUP BY district)
SELECT district, total, types, coverage, coverage < (SELECT median(coverage) FROM per) AS under_served FROM per
"""


def _union_layers_sql() -> str:
    from citylake.functions.points import wkb_point_sql
    glon, glat = wkb_point_sql("geo_point_2d")
    num = "(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"
    return f"""
SELECT * FROM (
  SELECT dataset_id AS service, {num.format(c="latitude")} AS lat, {num.format(c="longitude")} AS lon FROM amenities
  UNION ALL SELECT 'rail_stations', {num.format(c="latitude")}, {num.format(c="longitude")} FROM rail_stations
  UNION ALL SELECT 'bus_stops', {num.format(c="arrgeopoint.lat")}, {num.format(c="arrgeopoint.lon")} FROM bus_stops
  UNION ALL SELECT 'green_spaces', {glat}, {glon} FROM green_spaces)
WHERE lat IS NOT NULL AND lon IS NOT NULL
"""


UNION_POINT_LAYERS_SQL = _union_layers_sql()
