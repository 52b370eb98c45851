"""Serving jobs: the answers an API or a dashboard asks of the KPI tables.

Each function turns whole tables into the rows a request needs, for many
zones in one call: year resolution, section fallbacks, lookups, timelines,
side-by-side comparisons, rankings, name search, child lists, legend breaks
and GeoJSON features.  Requests (zone lists, years, search terms) are small
DataFrames joined to the data; the fact tables are aggregated first, so every
join after that runs on one row per zone and year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylake.functions.core import (
    SQL_DISTRICT_FROM_CODE, SQL_NUM, SQL_PARSE_DISTRICT, district_from_address, district_from_code, parse_district, round_to,
    sql_round,
)
from citylake.functions.points import first_point, location_candidates, point_from_latlon
from citylake.operators import measures as M
from citylake.operators.quantiles import exact_percentiles
from citylake.operators.scoring import class_breaks, diverging_breaks, score_bands
from citylake.operators.zones import link_blocks_to_neighbourhoods
from citylake.plans.common import load, zones_of
from citylake.plans.gold import tree_counts_or_null

# Year used when no table has any year.
DEFAULT_YEAR = 2024


# Year rules ----------------------------------------------------------------------

def available_years(df: DataFrame, year_col: str) -> DataFrame:
    """One row: the sorted distinct years of a table as ``years``."""
    return df.agg(F.array_sort(F.collect_set(F.col(year_col).cast("int"))).alias("years"))


def resolve_years(requests: DataFrame, years: DataFrame, request_col: str = "requested",
                  default_year: int = DEFAULT_YEAR) -> DataFrame:
    """Add ``map_year`` and ``housing_year`` to each requested year.

    map_year: the latest available year at or before the request, else the
    earliest available, else the request; no request gives the latest, else
    ``default_year``.  housing_year: the latest available year at or before
    the request, else NULL; no request gives NULL.  The available years are a
    short sorted list broadcast to the requests (a backward as-of join).
    """
    r = F.col(request_col)
    ys = F.col("years")
    before = F.array_max(F.filter(ys, lambda y: y <= r))
    earliest, latest = F.array_min(ys), F.array_max(ys)
    joined = requests.crossJoin(F.broadcast(years))
    return joined.select(
        "*",
        F.when(r.isNull(), F.coalesce(latest, F.lit(default_year)))
        .otherwise(F.coalesce(before, earliest, r)).alias("map_year"),
        F.when(r.isNotNull(), before).alias("housing_year")).drop("years")


def resolve_year_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Years 2015..2030 and no year, resolved against the sales years."""
    req = spark.range(2015, 2031).select(F.col("id").cast("int").alias("requested"))
    req = req.unionByName(spark.createDataFrame([(None,)], "requested int"))
    years = available_years(load(spark, base_dir, "mutations"), "source_year")
    return resolve_years(req, years).select("requested", "map_year", "housing_year")


# Flat price tables -----------------------------------------------------------------

def flat_price_table(mutations: DataFrame, digits: int | None = None) -> DataFrame:
    """Per (district, year): exact median flat price per m² and the number of
    flat sales behind it (Vente, Appartement, surface > 0, 500..50,000 per m²;
    district from the commune code, year the file year)."""
    sales = mutations.withColumn("district", district_from_code("code_commune")).withColumn(
        "year", F.col("source_year").cast("int"))
    rows = M.flat_price_rows(sales.where(F.col("district").isNotNull()))
    counts = rows.groupBy("district", "year").agg(F.count("*").alias("flats"))
    medians = exact_percentiles(rows, ["district", "year"], "price", {"median_price": 0.5})
    out = counts.join(medians, ["district", "year"], "inner").select("district", "year", "median_price", "flats")
    if digits is not None:
        out = out.withColumn("median_price", round_to("median_price", digits))
    return out


def section_fallback(table: DataFrame, zone: str, year: str, sentinel: str, fields: list[str]) -> DataFrame:
    """Fill a zone-year's missing section from the zone's latest year whose
    sentinel is known (even a later year), only in NULL fields; adds
    ``section_year`` (the year used, or the row's own year when nothing was
    filled).  The donor rows are one aggregate per zone, joined back."""
    donors = (table.where(F.col(sentinel).isNotNull()).groupBy(zone)
              .agg(F.max_by(F.struct(F.col(year).alias("__y"), *[F.col(f).alias(f"__d_{f}") for f in fields]),
                            F.col(year)).alias("__donor")))
    joined = table.join(donors, zone, "left")
    fill = F.col(sentinel).isNull() & F.col("__donor").isNotNull()
    out = joined.select(
        *[c for c in table.columns if c not in fields],
        *[F.when(fill, F.coalesce(F.col(f), F.col("__donor")[f"__d_{f}"])).otherwise(F.col(f)).alias(f)
          for f in fields],
        F.when(fill, F.col("__donor")["__y"]).otherwise(F.col(year)).alias("section_year"))
    return out


def section_year_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """District flat prices for 2019..2025, missing years filled from the
    district's latest year with a price."""
    prices = flat_price_table(load(spark, base_dir, "mutations"))
    districts = prices.select("district").distinct()
    years = spark.range(2019, 2026).select(F.col("id").cast("int").alias("year"))
    grid = districts.crossJoin(F.broadcast(years)).join(prices, ["district", "year"], "left")
    out = section_fallback(grid, "district", "year", "median_price", ["median_price", "flats"])
    return out.select("district", "year", "median_price", "flats", "section_year")


def district_housing_kpis(mutations: DataFrame) -> DataFrame:
    """One row per district 1..20 and file year of the sales table.

    ``flats`` counts all flat sales with a surface and a value, 0 where there
    are none.  ``median_price`` is the exact median price per m² of those within
    the plausible range, null where there are none.
    """
    years = mutations.select(F.col("source_year").cast("int").alias("year")).distinct()
    grid = mutations.sparkSession.range(1, 21).select(F.col("id").cast("int").alias("district")).crossJoin(years)
    sales = (mutations.select(district_from_code("code_commune").alias("district"), F.col("source_year").cast("int").alias("year"),
                              "nature_mutation", "type_local", M.price_per_m2().alias("price"))
             .where((F.col("nature_mutation") == M.SALE_NATURE) & (F.col("type_local") == M.FLAT) & F.col("price").isNotNull()))
    counts = sales.groupBy("district", "year").agg(F.count("*").alias("flats"))
    medians = exact_percentiles(sales.where(F.col("price").between(*M.PRICE_RANGE)), ["district", "year"], "price", {"median_price": 0.5})
    return (grid.join(counts, ["district", "year"], "left").join(medians, ["district", "year"], "left")
            .select("district", "year", "median_price", F.coalesce("flats", F.lit(0)).alias("flats")))


def kpi_lookup_of(kpis: DataFrame, requests: DataFrame, zone: str = "district", year: str = "year") -> DataFrame:
    """KPI rows for ``(zone, requested_year)`` requests: the exact year, or the
    table's latest year when none is requested; unknown zones or years give
    no row.  A missing price is filled by :func:`section_fallback`."""
    latest = kpis.agg(F.max(year).alias("__latest"))
    req = requests.crossJoin(F.broadcast(latest)).select(
        zone, F.coalesce(F.col("requested_year"), F.col("__latest")).alias(year)).distinct()
    filled = section_fallback(kpis, zone, year, "median_price", ["median_price"])
    return filled.join(F.broadcast(req), [zone, year], "inner")


def kpi_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Districts 1, 7, 20 and 25, for 2023 and for the latest year."""
    kpis = district_housing_kpis(load(spark, base_dir, "mutations"))
    req = spark.createDataFrame([(d, y) for d in (1, 7, 20, 25) for y in (2023, None)],
                                "district int, requested_year int")
    return kpi_lookup_of(kpis, req).select("district", "year", "median_price", "flats", "section_year")


# Timelines, deltas, comparisons ---------------------------------------------------

def district_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return (load(spark, base_dir, "zone_shapes").where(F.col("level") == "district")
            .groupBy("district").agg(F.min_by("name", "zone_key").alias("name")))


def zone_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each district's yearly median flat price, in ascending year order."""
    prices = flat_price_table(load(spark, base_dir, "mutations"), digits=2)
    named = prices.join(F.broadcast(district_names(spark, base_dir)), "district", "left")
    w = Window.partitionBy("district").orderBy("year")
    return named.select("district", "name", "year", F.row_number().over(w).cast("int").alias("position"),
                        "median_price", "flats")


def year_delta(values: DataFrame, zone: str, year: str, value: str, earlier: int, later: int) -> DataFrame:
    """Per zone present in either year: the earlier and later value and
    ``later - earlier`` (NULL unless both are finite)."""
    picked = values.where(F.col(year).isin(earlier, later)).groupBy(zone).agg(
        F.max(F.when(F.col(year) == earlier, F.col(value))).alias("earlier"),
        F.max(F.when(F.col(year) == later, F.col(value))).alias("later"))
    def finite(c: str) -> Column:
        return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) != float("inf"))

    return picked.withColumn("delta", F.when(finite("earlier") & finite("later"),
                                             F.col("later") - F.col("earlier")))


def year_over_year_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change of the district median flat price from 2022 to 2024."""
    prices = flat_price_table(load(spark, base_dir, "mutations"))
    return year_delta(prices, "district", "year", "median_price", 2022, 2024).select(
        "district", "earlier", "later", "delta")


def tree_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tree rows per parsed district."""
    return (load(spark, base_dir, "amenities").where(F.col("dataset_id") == "arbres")
            .select(parse_district("arrondissement").alias("district")).where(F.col("district").isNotNull())
            .groupBy("district").agg(F.count("*").cast("double").alias("trees")))


# Measures compared by compare_zones: name -> True when the higher value wins.
COMPARE_MEASURES = {"trees": True, "median_price": False}


def compare_pairs(values: DataFrame, pairs: DataFrame, higher_wins: dict[str, bool], zone: str = "district") -> DataFrame:
    """Side-by-side measures of zone pairs with a winner per measure.

    ``values`` has one row per zone and a column per measure; ``pairs`` has
    ``zone_a, zone_b``.  A pair of equal zones is invalid and gives no rows.
    The winner is ``a`` or ``b`` (higher or lower wins per measure), NULL on
    a tie or when either side is NULL.
    """
    valid = pairs.where(F.col("zone_a") != F.col("zone_b"))
    long = values.select(zone, F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in higher_wins])
    ).alias("m")).select(zone, "m.measure", "m.value")
    a = long.select(F.col(zone).alias("zone_a"), "measure", F.col("value").alias("value_a"))
    b = long.select(F.col(zone).alias("zone_b"), "measure", F.col("value").alias("value_b"))
    measures = valid.sparkSession.createDataFrame([(m, hw) for m, hw in higher_wins.items()],
                                                  "measure string, higher_wins boolean")
    grid = valid.crossJoin(F.broadcast(measures))
    out = grid.join(a, ["zone_a", "measure"], "left").join(b, ["zone_b", "measure"], "left")
    va, vb, hw = F.col("value_a"), F.col("value_b"), F.col("higher_wins")
    winner = (F.when(va.isNull() | vb.isNull() | (va == vb), F.lit(None).cast("string"))
              .when((va > vb) == hw, F.lit("a")).otherwise(F.lit("b")))
    return out.select("zone_a", "zone_b", "measure", "value_a", "value_b", winner.alias("winner"))


def compare_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Districts (1, 2), (7, 15), (20, 3) and (4, 4) compared for 2023."""
    prices = flat_price_table(load(spark, base_dir, "mutations")).where(F.col("year") == 2023)
    trees = tree_counts(spark, base_dir)
    districts = spark.range(1, 21).select(F.col("id").cast("int").alias("district"))
    values = (districts.join(trees, "district", "left").fillna(0.0, subset=["trees"])
              .join(prices.select("district", "median_price"), "district", "left"))
    pairs = spark.createDataFrame([(1, 2), (7, 15), (20, 3), (4, 4)], "zone_a int, zone_b int")
    return compare_pairs(values, pairs, COMPARE_MEASURES)


# Rankings, search, children -------------------------------------------------------

def top_bottom(values: DataFrame, zone: str, value: str, k: int = 5) -> DataFrame:
    """The ``k`` highest and ``k`` lowest zones by a non-NULL value, ties by
    zone id, as ``(list, rank, zone, value)``.  Each list is a top-k kept per
    partition, never a sort of every zone in one task."""
    v = values.where(F.col(value).isNotNull())
    top = v.orderBy(F.col(value).desc(), F.col(zone)).limit(k)
    bottom = v.orderBy(F.col(value).asc(), F.col(zone)).limit(k)
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col(value).desc(), F.col(zone))))
    bottom = bottom.withColumn("rank", F.row_number().over(Window.orderBy(F.col(value).asc(), F.col(zone))))
    return (top.select(F.lit("top").alias("list"), F.col("rank").cast("int"), zone, value)
            .unionByName(bottom.select(F.lit("bottom").alias("list"), F.col("rank").cast("int"), zone, value)))


def rank_top_bottom(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blocks with the most and the fewest trees."""
    _, index = zones_of(spark, base_dir)
    trees = load(spark, base_dir, "amenities").where(F.col("dataset_id") == "arbres")
    located = index.assign(trees.select(point_from_latlon("latitude", "longitude").alias("p")), "p",
                           levels=("block",), prefix="z_")
    counts = (located.select(F.col("z_block")["zone_id"].alias("zone_id")).where(F.col("zone_id").isNotNull())
              .groupBy("zone_id").agg(F.count("*").alias("value")))
    return top_bottom(counts, "zone_id", "value")


# Zone levels from the widest to the narrowest.
LEVELS = ("district", "neighbourhood", "block")


def level_rank(level: Column) -> Column:
    """1 for districts, 2 for neighbourhoods, 3 for blocks."""
    out = F.lit(None).cast("int")
    for i, lv in reversed(list(enumerate(LEVELS, start=1))):
        out = F.when(level == lv, F.lit(i)).otherwise(out)
    return out


def search_names(zones: DataFrame, terms: DataFrame, limit: int | None = None, min_length: int = 2) -> DataFrame:
    """Zones whose name contains each trimmed term (case ignored), ranked per
    term by level, name and zone id, all or the first ``limit``; terms shorter than
    ``min_length`` find nothing.  The terms are a small broadcast table."""
    t = terms.withColumn("__needle", F.lower(F.trim("term"))).where(F.length("__needle") >= min_length)
    z = zones.select("zone_key", "zone_id", "name", "level", F.lower("name").alias("__name"))
    hits = z.join(F.broadcast(t), F.col("__name").contains(F.col("__needle")), "inner")
    w = Window.partitionBy("term").orderBy(level_rank(F.col("level")), "name", "zone_id")
    ranked = hits.withColumn("rank", F.row_number().over(w).cast("int"))
    return ((ranked if limit is None else ranked.where(F.col("rank") <= limit))
            .select("term", "rank", "zone_key", "name"))


def search_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    terms = spark.createDataFrame([("ar",), ("BEL",), (" mon",), ("x",), ("12",)], "term string")
    return search_names(load(spark, base_dir, "zone_shapes"), terms, limit=10)


# Collation for child lists: French, case and accents ignored.
NAME_COLLATION = "fr_CI_AI"


def zone_children(spark: SparkSession, base_dir: str) -> DataFrame:
    """Children of each district (its neighbourhoods) and of each
    neighbourhood (the blocks it contains), ordered by name.

    Block names ending in a number sort by that number after the collated
    text before it, so ``Rue 9`` comes before ``Rue 10``.
    """
    zones, _ = zones_of(spark, base_dir)
    hoods = (load(spark, base_dir, "zone_shapes").where(F.col("level") == "neighbourhood")
             .select(F.col("parent_id"), "zone_id", "name", F.lit(False).alias("numeric_aware"))
             .where(F.col("parent_id").isNotNull()))
    located = zones.where(F.col("level") == "block").select("zone_id", "centroid").dropDuplicates(["zone_id"])
    every = (load(spark, base_dir, "zone_shapes").where(F.col("level") == "block").select("zone_id", "name", "centre")
             .join(located, "zone_id", "left"))
    links = link_blocks_to_neighbourhoods(zones, blocks=every)
    blocks = (every.select("zone_id", "name")
              .join(links.select("zone_id", "parent_id"), "zone_id", "inner")
              .where(F.col("parent_id").isNotNull())
              .select("parent_id", "zone_id", "name", F.lit(True).alias("numeric_aware")))
    rows = hoods.unionByName(blocks)
    number = F.regexp_extract("name", r"(\d+)\s*$", 1)
    has_number = F.col("numeric_aware") & (number != "")
    stem = F.when(has_number, F.regexp_replace("name", r"\d+\s*$", "")).otherwise(F.col("name"))
    w = Window.partitionBy("parent_id").orderBy(
        F.collate(stem, NAME_COLLATION), F.when(has_number, number.try_cast("long")),
        F.collate(F.col("name"), NAME_COLLATION), F.col("zone_id"))
    return rows.select("parent_id", F.row_number().over(w).cast("int").alias("position"), "zone_id", "name")


# Legends --------------------------------------------------------------------------

def legend_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legend breaks for the 2024 district median flat price (linear, and
    quartile as a score-style indicator would use) and for its change since
    2022 (diverging)."""
    prices = flat_price_table(load(spark, base_dir, "mutations"))
    # The row without a value gives legends without any prices their default breaks.
    values = prices.where(F.col("year") == 2024).select("median_price").unionByName(spark.createDataFrame([(None,)], "median_price double"))
    linear = class_breaks(values.withColumn("indicator", F.lit("median_price")), "indicator", "median_price")
    quart = class_breaks(values.withColumn("indicator", F.lit("score_median_price")), "indicator", "median_price")
    delta = year_delta(prices, "district", "year", "median_price", 2022, 2024)
    div = diverging_breaks(delta, "delta").withColumn("strategy", F.lit("diverging"))
    cols = ["strategy", F.col("position").cast("int").alias("position"), "break_value"]
    return linear.select(*cols).unionByName(quart.select(*cols)).unionByName(div.select(*cols))


def score_bands_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position and band of each district's tree count."""
    return score_bands(tree_counts_or_null(spark, base_dir), "value").select("district", "position", "band")


# Exports --------------------------------------------------------------------------

def feature_json(geometry_json: Column, properties: Column) -> Column:
    """A GeoJSON Feature from geometry JSON text and a properties struct
    (NULL properties kept as ``null``)."""
    props = F.to_json(properties, {"ignoreNullFields": "false"})
    return F.concat(F.lit('{"type": "Feature", "geometry": '), geometry_json, F.lit(', "properties": '), props,
                    F.lit("}"))


def zone_features(zones: DataFrame, values: DataFrame, years: DataFrame, requested: int | None,
                  value_cols: list[str]) -> DataFrame:
    """Every zone with a geometry LEFT JOIN its values for the resolved year,
    as Features numbered by district (NULL last) then name."""
    req = zones.sparkSession.createDataFrame([(requested,)], "requested int")
    year = resolve_years(req, years).select(F.col("map_year").alias("year"))
    picked = values.join(F.broadcast(year), "year", "inner")
    z = zones.where(F.col("geometry").isNotNull() & (F.trim("geometry") != "")).crossJoin(F.broadcast(year))
    out = z.join(picked, ["district", "year"], "left")
    props = F.struct(F.col("zone_id"), F.col("name"), F.col("year"), *[F.col(c) for c in value_cols])
    w = Window.orderBy(F.col("district").asc_nulls_last(), F.col("name"), F.col("zone_id"))
    return out.select("zone_id", "year", *value_cols, F.row_number().over(w).cast("int").alias("position"),
                      feature_json(F.col("geometry"), props).alias("feature"))


def zone_geojson_export(spark: SparkSession, base_dir: str, requested: int | None = None) -> DataFrame:
    """District Features carrying the median income of the resolved year."""
    from citylake.plans.gold import district_income
    income = district_income(load(spark, base_dir, "incomes"))
    years = available_years(income, "year")
    districts = load(spark, base_dir, "zone_shapes").where(F.col("level") == "district").select(
        "zone_id", "name", "district", "geometry")
    return zone_features(districts, income, years, requested, ["median_income"])


def point_features(amenities: DataFrame, layer: str, district: int | None = None,
                   limit: int | None = None) -> DataFrame:
    """Located rows of one layer as point Features, optionally for one
    district, all or the first ``limit`` by record id (repeated rows once).

    Only the layer's rows are de-duplicated, and the cap is an ordered top-k,
    so no task sorts the whole layer.
    """
    rows = amenities.where(F.col("dataset_id") == layer)
    point, _ = first_point(location_candidates(rows))
    code = parse_district("arrondissement")
    d = F.coalesce(code, district_from_address(F.lit(None), ["label"]))
    label = F.when(F.length(F.trim("label")) > 0, F.trim("label")).otherwise(F.lit(layer))
    located = rows.select("record_id", label.alias("label_out"), d.alias("district"), point.alias("p")).where(
        F.col("p").isNotNull())
    if district is not None:
        located = located.where(F.col("district") == district)
    first = located.dropDuplicates(["record_id"]).orderBy("record_id")
    first = first if limit is None else first.limit(limit)
    geometry = F.to_json(F.struct(F.lit("Point").alias("type"),
                                  F.array(F.col("p")["lon"], F.col("p")["lat"]).alias("coordinates")))
    props = F.struct(F.col("record_id"), F.col("label_out").alias("label"), F.col("district"))
    return first.select("record_id", "label_out", "district", F.col("p")["lon"].alias("lon"),
                        F.col("p")["lat"].alias("lat"), feature_json(geometry, props).alias("feature"))


def point_layer_geojson_export(spark: SparkSession, base_dir: str, layer: str = "arbres",
                               district: int | None = None) -> DataFrame:
    return point_features(load(spark, base_dir, "amenities"), layer, district, limit=2000)


# Large-table quantiles -------------------------------------------------------------

# Relative rank error of the approximate quantiles (1 / accuracy).
QUANTILE_ACCURACY = 10000


def approx_quantiles(df: DataFrame, keys: list[str], value: str, probs: tuple[float, ...] = (0.25, 0.5, 0.75),
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate quantiles per group.

    ``percentile_approx`` keeps a fixed-size sketch per group and merges
    sketches across partitions, so memory does not grow with the group; the
    rank error is at most n / ``accuracy``.
    """
    q = F.percentile_approx(value, list(probs), accuracy)
    out = df.groupBy(*keys).agg(F.count("*").alias("n"), q.alias("__q"))
    names = [f"q{int(round(p * 100)):02d}" for p in probs]
    return out.select(*keys, "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def approx_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flat price per m² quartiles per district and year."""
    sales = load(spark, base_dir, "mutations").withColumn("district", district_from_code("code_commune")).withColumn(
        "year", F.col("source_year").cast("int"))
    rows = M.flat_price_rows(sales.where(F.col("district").isNotNull()))
    return approx_quantiles(rows, ["district", "year"], "price")


# Reference SQL (DuckDB) --------------------------------------------------------------

_FLAT_PRICES = f"""
SELECT district, year, median(p) AS median_price, count(*) AS flats FROM (
  SELECT {SQL_DISTRICT_FROM_CODE.format(c="code_commune")} AS district, CAST(source_year AS INTEGER) AS year,
         CASE WHEN {SQL_NUM.format(c="surface_reelle_bati")} > 0 AND {SQL_NUM.format(c="valeur_fonciere")} IS NOT NULL
              THEN valeur_fonciere / surface_reelle_bati END AS p
  FROM mutations WHERE nature_mutation = 'Vente' AND type_local = 'Appartement')
WHERE district IS NOT NULL AND p BETWEEN 500 AND 50000 GROUP BY district, year"""

YEAR_OVER_YEAR_DELTA_SQL = f"""
SELECT district, earlier, later, CASE WHEN isfinite(earlier) AND isfinite(later) THEN later - earlier END AS delta
FROM (SELECT district, max(median_price) FILTER (WHERE year = 2022) AS earlier,
             max(median_price) FILTER (WHERE year = 2024) AS later
      FROM ({_FLAT_PRICES}) WHERE year IN (2022, 2024) GROUP BY district)
"""

ZONE_TIMELINE_SQL = f"""
SELECT p.district, n.name, p.year, CAST(row_number() OVER (PARTITION BY p.district ORDER BY p.year) AS INTEGER)
       AS position, {sql_round("p.median_price", 2)} AS median_price, p.flats
FROM ({_FLAT_PRICES}) p
LEFT JOIN (SELECT district, arg_min(name, zone_key) AS name FROM zone_shapes WHERE level = 'district'
           GROUP BY district) n ON p.district = n.district
"""

RESOLVE_YEAR_ASOF_SQL = """
WITH y AS (SELECT DISTINCT CAST(source_year AS INTEGER) AS y FROM mutations WHERE source_year IS NOT NULL),
r AS (SELECT CAST(range AS INTEGER) AS requested FROM range(2015, 2031) UNION ALL SELECT NULL)
SELECT requested,
  CASE WHEN requested IS NULL THEN coalesce((SELECT max(y) FROM y), 2024)
       ELSE coalesce((SELECT max(y) FROM y WHERE y <= r.requested), (SELECT min(y) FROM y), requested) END AS map_year,
  CASE WHEN requested IS NOT NULL THEN (SELECT max(y) FROM y WHERE y <= r.requested) END AS housing_year
FROM r
"""

SEARCH_ZONES_SQL = """
WITH t AS (SELECT term, lower(trim(term)) AS needle FROM (VALUES ('ar'), ('BEL'), (' mon'), ('x'), ('12')) v(term)
           WHERE length(trim(term)) >= 2),
h AS (SELECT t.term, z.zone_key, z.name,
             row_number() OVER (PARTITION BY t.term ORDER BY CASE z.level WHEN 'district' THEN 1
                                WHEN 'neighbourhood' THEN 2 WHEN 'block' THEN 3 END, z.name, z.zone_id) AS rank
      FROM zone_shapes z JOIN t ON contains(lower(z.name), t.needle))
SELECT term, CAST(rank AS INTEGER) AS rank, zone_key, name FROM h WHERE rank <= 10
"""

SECTION_YEAR_FALLBACK_SQL = f"""
WITH k AS ({_FLAT_PRICES}),
g AS (SELECT d.district, CAST(y.range AS INTEGER) AS year, k.median_price, k.flats
      FROM (SELECT DISTINCT district FROM k) d CROSS JOIN range(2019, 2026) y
      LEFT JOIN k ON k.district = d.district AND k.year = y.range),
don AS (SELECT district, arg_max(struct_pack(y := year, p := median_price, f := flats), year) AS dn
        FROM k WHERE median_price IS NOT NULL GROUP BY district)
SELECT g.district, g.year,
  CASE WHEN g.median_price IS NULL AND dn IS NOT NULL THEN dn.p ELSE g.median_price END AS median_price,
  CASE WHEN g.median_price IS NULL AND dn IS NOT NULL THEN coalesce(g.flats, dn.f) ELSE g.flats END AS flats,
  CASE WHEN g.median_price IS NULL AND dn IS NOT NULL THEN dn.y ELSE g.year END AS section_year
FROM g LEFT JOIN don ON g.district = don.district
"""

KPI_LOOKUP_SQL = f"""
WITH s AS (SELECT {SQL_DISTRICT_FROM_CODE.format(c="code_commune")} AS district, source_year AS year, valeur_fonciere / surface_reelle_bati AS price
      FROM mutations WHERE nature_mutation = 'Vente' AND type_local = 'Appartement' AND surface_reelle_bati > 0
        AND NOT isnan(surface_reelle_bati) AND valeur_fonciere IS NOT NULL AND NOT isnan(valeur_fonciere)),
k AS (SELECT d.range AS district, y.year, median(s.price) FILTER (WHERE s.price BETWEEN 500 AND 50000) AS median_price, count(s.price) AS flats
      FROM range(1, 21) d CROSS JOIN (SELECT DISTINCT source_year AS year FROM mutations) y
      LEFT JOIN s ON s.district = d.range AND s.year = y.year GROUP BY ALL),
r AS (SELECT DISTINCT d AS district, coalesce(y, (SELECT max(year) FROM k)) AS year
      FROM (VALUES (1, 2023), (1, NULL), (7, 2023), (7, NULL), (20, 2023), (20, NULL), (25, 2023), (25, NULL)) v(d, y)),
f AS (SELECT district, max(year) AS year, arg_max(median_price, year) AS median_price FROM k WHERE median_price IS NOT NULL GROUP BY district)
SELECT k.district, k.year, coalesce(k.median_price, f.median_price) AS median_price, k.flats,
       CASE WHEN k.median_price IS NULL THEN coalesce(f.year, k.year) ELSE k.year END AS section_year
FROM k JOIN r ON k.district = r.district AND k.year = r.year LEFT JOIN f ON f.district = k.district
"""

COMPARE_ZONES_SQL = f"""
WITH t AS (SELECT district, CAST(count(*) AS DOUBLE) AS trees FROM (
             SELECT {SQL_PARSE_DISTRICT.format(c="arrondissement")} AS district FROM amenities
             WHERE dataset_id = 'arbres') WHERE district IS NOT NULL GROUP BY district),
v AS (SELECT CAST(d.range AS INTEGER) AS district, coalesce(t.trees, 0.0) AS trees, k.median_price
      FROM range(1, 21) d LEFT JOIN t ON t.district = d.range
      LEFT JOIN ({_FLAT_PRICES}) k ON k.district = d.range AND k.year = 2023),
m AS (SELECT district, 'trees' AS measure, trees AS value, true AS higher_wins FROM v
      UNION ALL SELECT district, 'median_price', median_price, false FROM v),
p AS (SELECT * FROM (VALUES (1, 2), (7, 15), (20, 3), (4, 4)) x(zone_a, zone_b) WHERE zone_a <> zone_b)
SELECT p.zone_a, p.zone_b, a.measure, a.value AS value_a, b.value AS value_b,
  CASE WHEN a.value IS NULL OR b.value IS NULL OR a.value = b.value THEN NULL
       WHEN (a.value > b.value) = a.higher_wins THEN 'a' ELSE 'b' END AS winner
FROM p JOIN m a ON a.district = p.zone_a JOIN m b ON b.district = p.zone_b AND b.measure = a.measure
"""

_EMPTY = "[0.0, 40.0, 70.0, 85.0, 100.0]"
CLASS_BREAKS_SQL = f"""
WITH k AS ({_FLAT_PRICES}),
s AS (SELECT min(median_price) AS lo, max(median_price) AS hi,
             quantile_cont(median_price, [0.25, 0.5, 0.75]) AS qs FROM k WHERE year = 2024),
d AS (SELECT max(abs(CASE WHEN isfinite(e) AND isfinite(l) THEN l - e END)) AS m
      FROM (SELECT district, max(median_price) FILTER (WHERE year = 2022) AS e,
                   max(median_price) FILTER (WHERE year = 2024) AS l
            FROM k WHERE year IN (2022, 2024) GROUP BY district)),
b AS (SELECT 'linear' AS strategy, CASE WHEN lo IS NULL THEN {_EMPTY} WHEN lo = hi THEN [lo, lo + 1e-6]
             ELSE list_transform(range(0, 5), lambda i: lo + (i * (hi - lo)) / 4.0) END AS br FROM s
      UNION ALL
      SELECT 'quartile', CASE WHEN lo IS NULL THEN {_EMPTY} WHEN lo = hi THEN [lo, lo + 1e-6]
             ELSE list_sort(list_distinct(list_concat([lo], qs, [hi]))) END FROM s
      UNION ALL
      SELECT 'diverging', CASE WHEN coalesce(m, 0.0) = 0 THEN [-1.0, 0.0, 1.0]
             ELSE [-m, -0.4 * m, 0.0, 0.4 * m, m] END FROM d)
SELECT strategy, CAST(generate_subscripts(br, 1) - 1 AS INTEGER) AS position, unnest(br) AS break_value FROM b
"""
